"""Jobs that write: landing files, the ledger store, staging tables and promoted tables."""

import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from sluice.operators import flatten
from sluice.operators import ledger as ledger_ops
from sluice.plans import load_jobs, snapshot_jobs
from sluice.sources import landing, staging
from sluice.sources.documents import ROSTER_DOC_SCHEMA
from sluice.sources.ledger_store import LedgerStore
from sluice.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir

SF = data_dir("sf0.01")
NOW = "2024-05-01 00:00:00"


def new_folder():
    return tempfile.mkdtemp(prefix="sluice-test-run-")


def expected_attempts(folder):
    out = {}
    for r in brute.table(folder, "snapshot_responses"):
        ok, value = brute.parse(r["body"])
        ready = r["http_status"] == 200 and ok
        path = f"landing-{r['tenant']}/{r['dataset']}/{r['logical_date'].strftime('%Y%m%d')}_data.json"
        out[r["fetch_id"]] = (path, ready, len(brute.envelope(value)) if ready else 0, r)
    return out


def test_ingest_snapshots_lands_files_and_ledger_rows(spark):
    folder = new_folder()
    result = {r.fetch_id: r for r in snapshot_jobs.ingest_snapshots(spark, SF, now=NOW, folder=folder).collect()}
    want = expected_attempts(SF)
    assert set(result) == set(want)
    for fid, (path, ready, n, raw) in want.items():
        got = result[fid]
        assert (got.source_path, got.status, got.record_count) == (path, "READY" if ready else "FAIL", n)
        if ready:
            assert got.message == ""
        else:
            assert got.message and len(got.message) <= 2000
            if raw["http_status"] not in (None, 200):
                assert got.message.startswith(f"API request failed: {raw['http_status']}")
    assert len({r.load_id for r in result.values()}) == len(result)
    counts = {r.status: r.attempts for r in snapshot_jobs.failure_counts(
        snapshot_jobs.ingest_snapshots(spark, SF, now=NOW, folder=new_folder())).collect()}
    assert counts == {"READY": sum(1 for v in want.values() if v[1]), "FAIL": sum(1 for v in want.values() if not v[1])}

    # the file of each path holds the records of its latest READY attempt
    latest = {}
    for fid, (path, ready, n, raw) in want.items():
        if ready and (path not in latest or (raw["fetched_at"], fid) > latest[path][0]):
            latest[path] = ((raw["fetched_at"], fid), n)
    files = {r.source_path: r.records for r in landing.read_json_array_sizes(spark, f"{folder}/landing").collect()}
    assert files == {p: n for p, (_, n) in latest.items()}

    # text is stored unescaped UTF-8
    some = next(p for p, n in files.items() if n and "character/list" in p)
    with open(os.path.join(folder, "landing", some), encoding="utf-8") as fh:
        text = fh.read()
    assert "\\u" not in text and json.loads(text)

    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    assert store.versions().where(F.col("version") > 0).count() == len(want)
    assert store.versions().where(F.col("version") == 0).count() == len(brute.table(SF, "load_ledger"))


def test_ledger_append_keeps_existing_rows(spark):
    folder = new_folder()
    rows = snapshot_jobs.ledger_append(spark, SF, now=NOW, folder=folder).collect()
    want = expected_attempts(SF)
    assert len(rows) == len(want) == len({r.load_id for r in rows})
    for r in rows:
        path, ready, _, raw = want[r.fetch_id]
        assert r.source_path == path and r.date_info == raw["logical_date"].strftime("%Y%m%d")
        assert r.status == ("READY" if ready else "FAIL") and (r.msg == "") == ready
        assert str(r.update_date).startswith("2024-05-01")
    current = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger")).current()
    base_ids = {r["uuid"] for r in brute.table(SF, "load_ledger")}
    assert base_ids <= {r.uuid for r in current.select("uuid").collect()}


def test_landing_write_is_idempotent(spark):
    folder = new_folder()
    first = sorted(snapshot_jobs.landing_write(spark, SF, folder=folder).collect())
    second = sorted(snapshot_jobs.landing_write(spark, SF, folder=folder).collect())
    assert first == second and first


@pytest.mark.parametrize("tables", [SF, data_dir("odd")])
def test_json_scan_round_trips_documents(spark, tables):
    folder = new_folder()
    load_jobs.json_scan_documents(spark, tables, folder=folder).count()
    back = landing.read_json_documents(spark, f"{folder}/landing", ROSTER_DOC_SCHEMA).collect()
    got = sorted((r.source_path, r.account_id, json.dumps(r.character_list and [e and e.asDict() for e in r.character_list],
                                                          ensure_ascii=False)) for r in back)
    want = sorted((r["source_path"], r["account_id"], json.dumps(r["character_list"], ensure_ascii=False))
                  for r in brute.table(tables, "roster_docs"))
    assert got == want


def test_load_pending_advances_ready_loads_and_reruns_cleanly(spark):
    folder = new_folder()
    out = load_jobs.load_pending(spark, SF, now=NOW, folder=folder).collect()
    ready = [r for r in brute.table(SF, "load_ledger") if r["status"] == "READY"]
    assert {r.uuid for r in out} == {r["uuid"] for r in ready}
    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    statuses = {r.uuid: r.status for r in store.current().collect()}
    assert all(statuses[r.uuid] == r.new_status for r in out)
    staged = staging.read_staging(spark, folder, "character_list")
    by_path = {r.source_path: r.staged_rows for r in out if r.new_status == "STAGING" and "character/list" in r.source_path}
    assert staged.count() == sum(by_path.values())
    # nothing is READY any more, so a second run stages nothing and changes nothing
    again = load_jobs.load_pending(spark, SF, now=NOW, folder=folder).collect()
    assert again == [] and staging.read_staging(spark, folder, "character_list").count() == staged.count()


def test_stage_loads_twice_replaces_rows(spark):
    folder = new_folder()
    loads = read_table(spark, SF, "load_ledger").where(F.col("status") == "READY")
    sources = load_jobs._sources(spark, SF)
    first = sorted(load_jobs.stage_loads(loads, sources, folder).collect())
    n1 = staging.read_staging(spark, folder, "user_achievement").count()
    second = sorted(load_jobs.stage_loads(loads, sources, folder).collect())
    assert first == second
    assert staging.read_staging(spark, folder, "user_achievement").count() == n1


def test_load_named_reports_unknown_ids_and_touches_only_named(spark):
    folder = new_folder()
    ledger = brute.table(SF, "load_ledger")
    named = [ledger[0]["uuid"], ledger[1]["uuid"], ledger[0]["uuid"], "no-such-load", ledger[2]["uuid"].upper()]
    ids = ledger_ops.ids_frame(spark, named)
    out = {r.uuid: r for r in load_jobs.load_named(spark, SF, ids=ids, now=NOW, folder=folder).collect()}
    assert len(out) == 4
    for bad in ("no-such-load", ledger[2]["uuid"].upper()):
        assert (out[bad].new_status, out[bad].message, out[bad].staged_rows, out[bad].source_path) == (
            "ERROR", "unknown load id", 0, None)
    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    changed = store.versions().where(F.col("version") > 0).select("uuid").collect()
    assert sorted(r.uuid for r in changed) == sorted({ledger[0]["uuid"], ledger[1]["uuid"]})


def test_ledger_mark_needs_exactly_one_row(spark):
    rows = [("a", "character/list", "20240301", "p/a", "READY", "", None),
            ("b", "character/list", "20240301", "p/b", "READY", "", None),
            ("b", "character/list", "20240302", "p/b2", "FAIL", "x", None)]
    ledger = spark.createDataFrame(rows, "uuid string, data_name string, date_info string, source_path string, "
                                         "status string, msg string, update_date timestamp")
    ids = spark.createDataFrame([("a",), ("b",), ("zz",)], "uuid string")
    after, errors = ledger_ops.ledger_mark(ledger, ids, "STAGING", F.lit(NOW).cast("timestamp"))
    assert sorted((r.uuid, r.status) for r in after.collect()) == [("a", "STAGING"), ("b", "FAIL"), ("b", "READY")]
    assert sorted((r.uuid, r.matches) for r in errors.collect()) == [("b", 2), ("zz", 0)]


def test_promote_roster_claims_merges_and_marks_done(spark):
    folder = new_folder()
    merged = load_jobs.promote_roster(spark, SF, now=NOW, folder=folder)
    assert merged.count() == merged.select("ocid").distinct().count()
    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    final = {r.uuid: r.status for r in store.current().collect()}
    for r in brute.table(SF, "load_ledger"):
        if r["status"] in ("STAGING", "PROCESSING") and r["data_name"] == "character/list":
            assert final[r["uuid"]] == "DONE"
        elif r["status"] == "STAGING":
            assert final[r["uuid"]] == "PROCESSING"
        else:
            assert final[r["uuid"]] == r["status"]
    roster_ids = {r["ocid"] for r in brute.table(SF, "character_roster")}
    assert roster_ids <= {r.ocid for r in merged.select("ocid").collect()}


def test_restaging_a_file_replaces_only_its_rows(spark):
    folder = new_folder()
    schema = "source_path string, snapshot_date date, account_id string, load_id string"
    day, other_day = dt_date(2024, 3, 1), dt_date(2024, 3, 2)
    first = [("A", day, "a1", "l1"), ("A", day, "a2", "l1"), ("B", day, "b1", "l2"), ("C", other_day, "c1", "l3")]
    staging.write_staging(spark.createDataFrame(first, schema), folder, "t")
    staging.write_staging(spark.createDataFrame([("A", day, "a3", "l4")], schema), folder, "t")
    got = sorted((r.source_path, r.account_id, r.load_id) for r in staging.read_staging(spark, folder, "t").collect())
    assert got == [("A", "a3", "l4"), ("B", "b1", "l2"), ("C", "c1", "l3")]


def test_restaging_an_emptied_file_leaves_no_rows(spark):
    folder = new_folder()
    schema = "source_path string, account_id string, character_list array<struct<ocid: string>>"

    def stage(docs):
        rows = flatten.flatten_listed(spark.createDataFrame(docs, schema), ["source_path", "account_id"], "character_list")
        counts = staging.write_staging(rows.withColumn("snapshot_date", F.lit("2024-03-01").cast("date")), folder, "t")
        return sorted(map(tuple, counts.collect()))

    assert stage([("A", "a", [("1",), None]), ("B", "b", [("2",)])]) == [("A", 2), ("B", 1)]
    assert stage([("A", "a", []), ("C", "c", None)]) == [("A", 0), ("C", 0)]
    assert [tuple(r) for r in staging.read_staging(spark, folder, "t").select("source_path", "ocid").collect()] == [("B", "2")]


def test_rows_of_an_unfinished_staging_run_are_not_read(spark):
    folder = new_folder()
    rows = spark.createDataFrame([("A", dt_date(2024, 3, 1), "a")], "source_path string, snapshot_date date, account_id string")
    staging.write_staging(rows, folder, "t")
    stopped = f"{staging.staging_location(folder, 't')}/rows/version=v000000000002-00000000"  # written, never listed
    rows.withColumn(staging.LISTED, F.lit(True)).write.parquet(stopped)
    assert staging.read_staging(spark, folder, "t").count() == 1


def dt_date(*args):
    import datetime

    return datetime.date(*args)


def test_ledger_compaction_keeps_the_current_state(spark):
    folder = new_folder()
    store = LedgerStore(spark, folder, base=read_table(spark, SF, "load_ledger"))
    ready = store.current().where(F.col("status") == "READY").limit(10)
    first = ready.withColumn("status", F.lit("STAGING")).collect()
    store.append(spark.createDataFrame(first, ready.schema))
    before = sorted(tuple(r) for r in store.current().collect())
    store.compact()
    assert sorted(tuple(r) for r in store.current().collect()) == before
    assert store.versions().count() == len(before)
    later = spark.createDataFrame([r.asDict() | {"status": "DONE"} for r in first[:3]], ready.schema)
    store.append(later)
    after = {r.uuid: r.status for r in store.current().collect()}
    assert [after[r.uuid] for r in first] == ["DONE"] * 3 + ["STAGING"] * 7
