"""Backfill progress and records against a plain Python account of requests and responses."""

import json
from collections import Counter

import pytest

from sluice.plans import backfill_jobs
from sluice.sources.tables import read_table
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def is_object(body):
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


@pytest.fixture(scope="module")
def wanted(spark):
    """Each planned request with the latest answer to it, or None."""
    grades = {r.dataset: r.skill_grades for r in read_table(spark, SF, "dataset_catalogue").collect()}
    latest = {}
    for r in read_table(spark, SF, "character_responses").collect():
        key = (r.run_id, r.ocid, r.request_date, r.dataset, r.skill_grade)
        if key not in latest or (latest[key].fetched_at, latest[key].response_id) < (r.fetched_at, r.response_id):
            latest[key] = r
    planned = {(r.run_id, r.entity_id, r.request_date, r.dataset, grade)
               for r in backfill_jobs.plan_backfill(spark, SF).where("error is null").collect()
               for grade in grades.get(r.dataset) or [None]}
    return {key: latest.get(key) for key in planned}


def test_progress_counts_requests_by_their_latest_answer(spark, wanted):
    counts = Counter()
    for (run, *_), r in wanted.items():
        state = "missing" if r is None else "done" if r.http_status == 200 and is_object(r.body) else "failed"
        counts[run, "planned"] += 1
        counts[run, state] += 1
    rows = backfill_jobs.backfill_progress(spark, SF).collect()
    assert len(rows) == read_table(spark, SF, "backfill_params").count()
    for r in rows:
        for state in ("planned", "done", "failed", "missing"):
            assert r[state] == counts[r.run_id, state]
    assert {state for _, state in counts} >= {"planned", "done", "failed"}


def test_batch_lands_each_answered_request(spark, wanted):
    rows = backfill_jobs.backfill_batch(spark, SF).collect()
    found = {(r.run_id, r.entity_id, r.request_date, r.table_name, r.skill_grade): r for r in rows}
    answered = {(*key[:3], key[3].replace("/", "_"), key[4]): r for key, r in wanted.items() if r is not None}
    assert len(found) == len(rows) and found.keys() == answered.keys()
    for key, r in answered.items():
        ok = r.http_status == 200 and is_object(r.body)
        assert found[key].ok == ok and found[key].http_status == r.http_status
        assert not ok or json.loads(found[key].record)["ocid"] == r.ocid
