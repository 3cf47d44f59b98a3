"""Sources on their own: landed files by manifest, and paced API calls."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from sluice.plans import load_jobs
from sluice.sources import staging
from sluice.sources.documents import ROSTER_DOC_SCHEMA, LandedFiles
from sluice.sources.landing import CORRUPT
from tests import brute
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def test_landed_files_read_by_manifest_and_report_missing(spark):
    folder = tempfile.mkdtemp()
    load_jobs.json_scan_documents(spark, SF, folder=folder).count()
    docs = brute.table(SF, "roster_docs")
    paths = sorted({d["source_path"] for d in docs})[:5] + ["landing-nobody/character/list/20240101_data.json"]
    manifest = spark.createDataFrame([(p,) for p in paths], "source_path string")
    files = LandedFiles(spark, f"{folder}/landing", ROSTER_DOC_SCHEMA)
    got = sorted((r.source_path, r.account_id) for r in files.read(manifest).collect())
    want = sorted((d["source_path"], d["account_id"]) for d in docs if d["source_path"] in paths)
    assert got == want
    assert [r.source_path for r in files.missing(manifest).collect()] == [paths[-1]]


class CountingApi:
    """Made-up API for the test: echoes the URL and counts calls."""

    def get(self, url):
        if url.endswith("/boom"):
            raise ConnectionError("refused")
        return 200, '{"url": "%s"}' % url


def test_staging_from_files_fails_unreadable_and_missing_files(spark):
    import os

    from sluice.sources.documents import ACHIEVEMENT_DOC_SCHEMA

    folder = tempfile.mkdtemp()
    load_jobs.json_scan_documents(spark, SF, folder=folder).count()
    root = f"{folder}/landing"
    docs = brute.table(SF, "roster_docs")
    paths = sorted({d["source_path"] for d in docs})[:3]
    # deliberately truncate one landed file, as an interrupted upload would
    with open(os.path.join(root, paths[0]), "r+", encoding="utf-8") as fh:
        text = fh.read()
        fh.seek(0)
        fh.write(text[: len(text) // 2])
        fh.truncate()
    missing = "landing-nobody/character/list/20240101_data.json"
    rows = [(f"id-{i}", "character/list", p[-18:-10], p, "READY", "", None) for i, p in enumerate(paths + [missing])]
    loads = spark.createDataFrame(rows, "uuid string, data_name string, date_info string, source_path string, "
                                        "status string, msg string, update_date timestamp")
    sources = {"character/list": LandedFiles(spark, root, ROSTER_DOC_SCHEMA),
               "user/achievement": LandedFiles(spark, root, ACHIEVEMENT_DOC_SCHEMA)}
    out = {r.source_path: r for r in load_jobs.stage_loads(loads, sources, f"{folder}/stg").collect()}
    assert (out[paths[0]].new_status, out[paths[0]].message) == ("FAIL", "unreadable file")
    assert (out[missing].new_status, out[missing].message) == ("FAIL", "missing file")
    for p in paths[1:]:
        want = sum(len(d["character_list"] or []) for d in docs if d["source_path"] == p)
        assert (out[p].new_status, out[p].staged_rows) == ("STAGING", want)
    staged = staging.read_staging(spark, f"{folder}/stg", "character_list")
    assert {r.source_path for r in staged.select("source_path").distinct().collect()} <= set(paths[1:])


def test_landed_files_with_odd_names_and_no_documents(spark):
    folder = tempfile.mkdtemp()
    paths = {f"landing-{tenant}/character/list/20240301_data.json": text for tenant, text in
             {"a b": '[{"account_id": "x"}]', "50%25+c": '[{"account_id": "y"}]', "none": "[]"}.items()}
    for path, text in paths.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"))
        with open(f"{folder}/{path}", "w", encoding="utf-8") as fh:
            fh.write(text)
    wanted = spark.createDataFrame([(p,) for p in paths], "source_path string")
    docs = LandedFiles(spark, folder, ROSTER_DOC_SCHEMA).read(wanted).collect()
    assert {r.source_path: r.account_id for r in docs} == dict(zip(paths, ["x", "y", None]))
    assert len(docs) == 3 and all(r[CORRUPT] is None for r in docs)


def test_rerun_after_a_crash_between_staging_and_ledger(spark):
    from sluice.sources.ledger_store import LedgerStore
    from sluice.sources.tables import read_table

    folder = tempfile.mkdtemp()
    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    ready = store.current().where(F.col("status") == "READY")
    load_jobs.stage_loads(ready, load_jobs._sources(spark, SF), folder).collect()  # staged, ledger never updated
    first = staging.read_staging(spark, folder, "character_list").count()
    out = load_jobs.load_pending(spark, SF, now="2024-05-01 00:00:00", folder=folder).collect()
    assert staging.read_staging(spark, folder, "character_list").count() == first
    assert {r.uuid for r in out} == {r.uuid for r in ready.collect()}
