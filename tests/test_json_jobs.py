"""Jobs over response bodies and topic messages, checked against plain-Python versions of the rules."""

import json

from sluice.plans import backfill_jobs, snapshot_jobs
from tests import brute
from tests.conftest import data_dir

SF = data_dir("sf0.01")
ODD = data_dir("odd")


def test_envelope_unwrap_matches_python(spark):
    for folder in (SF, ODD):
        got = {(r.fetch_id, r.record_no): json.loads(r.record)
               for r in snapshot_jobs.envelope_unwrap(spark, folder).collect()}
        want = {}
        for row in brute.table(folder, "snapshot_responses"):
            ok, value = brute.parse(row["body"])
            if row["http_status"] == 200 and ok:
                for i, rec in enumerate(brute.envelope(value)):
                    want[(row["fetch_id"], i)] = rec
        assert got == want


def test_message_encode_round_trips_the_plan(spark):
    planned = backfill_jobs.message_encode(spark, SF).collect()
    params = brute.table(SF, "backfill_params")
    want = sorted((r, e, d.isoformat(), ds) for r, _, e, d, ds in
                  brute.plan(params, brute.table(SF, "character_roster"), brute.table(SF, "dataset_catalogue")))
    got = []
    for m in planned:
        value = json.loads(bytes(m.msg_value).decode("utf-8"))
        assert set(value) == {"run_id", "character_name", "date", "data_nm"}
        assert bytes(m.msg_key).decode("utf-8") == value["character_name"]
        got.append((value["run_id"], value["character_name"], value["date"], value["data_nm"]))
    assert sorted(got) == want


def test_plan_backfill_rows(spark):
    rows = backfill_jobs.plan_backfill(spark, SF).collect()
    requests = sorted((r.run_id, r.character_name, r.entity_id, r.request_date, r.dataset)
                      for r in rows if r.error is None)
    want = sorted(brute.plan(brute.table(SF, "backfill_params"), brute.table(SF, "character_roster"),
                             brute.table(SF, "dataset_catalogue")))
    assert requests == want
    errors = [r for r in rows if r.error is not None]
    assert {r.error for r in errors} <= {"unknown name", "invalid date", "start after end", "end after today"}
    assert all(r.request_date is None and r.dataset is None for r in errors)


def test_dataset_select_defaults_to_all_backfill_datasets(spark):
    rows = backfill_jobs.dataset_select(spark, SF).collect()
    catalogue = {c["dataset"] for c in brute.table(SF, "dataset_catalogue") if c["family"] == "backfill"}
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.position, r.dataset))
    for p in brute.table(SF, "backfill_params"):
        got = sorted(by_run[p["run_id"]])
        if p["data_nm"]:
            assert got == list(enumerate(p["data_nm"].split(",")))
        else:
            assert {d for _, d in got} == catalogue and [i for i, _ in got] == list(range(22))
