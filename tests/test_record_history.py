"""Merging backfilled records into a stored history, against a plain Python version."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.plans.backfill_jobs import merge_backfill_history
from sluice.sources.record_history import RecordHistory
from sluice.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir

SF = data_dir("sf0.01")


def expected(folder):
    newest = {}
    for r in brute.table(folder, "character_responses"):
        ok, value = brute.parse(r["body"])
        if r["http_status"] != 200 or not ok or not isinstance(value, dict):
            continue
        key = (r["dataset"].replace("/", "_"), r["ocid"], r["request_date"], r["skill_grade"])
        if key not in newest or (r["fetched_at"], r["response_id"]) > (newest[key][0]["fetched_at"], newest[key][0]["response_id"]):
            newest[key] = r, value
    out = {}
    for key, (r, value) in newest.items():
        value["ocid"] = r["ocid"]
        if "date" in value and value["date"] is None:
            value["date"] = brute.seoul_midnight(r["fetched_at"])
        day = value.get("date")
        out[key] = r["response_id"], r["run_id"], day if isinstance(day, str) else None, value
    return out


def found(rows):
    rows = rows.collect()
    out = {(r.table_name, r.ocid, r.request_date, r.skill_grade): (r.response_id, r.run_id, r.record_date, json.loads(r.record))
           for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_of_all_runs(spark, tables):
    assert found(merge_backfill_history(spark, data_dir(tables))) == expected(data_dir(tables))


def test_order_and_repeats_of_merges_do_not_matter(spark):
    responses = read_table(spark, SF, "character_responses")
    history = RecordHistory(spark, tempfile.mkdtemp())
    parts = [responses.where(F.crc32("run_id") % 3 == i) for i in (2, 0, 1)]
    for part in parts:
        history.merge(part)
    assert found(history.read()) == expected(SF)
    files = {name for _, _, names in os.walk(f"{history.location}/rows") for name in names}
    assert history.merge(parts[0]).isEmpty()
    assert {name for _, _, names in os.walk(f"{history.location}/rows") for name in names} == files


def test_only_parts_with_newer_records_are_written(spark):
    schema = ("response_id long, run_id string, ocid string, dataset string, request_date date, skill_grade string, "
              "http_status int, body string, fetched_at timestamp")

    def answer(i, ocid, day, body='{"date": null}', status=200):
        return spark.sql(f"SELECT {i}L, 'r', '{ocid}', 'character/basic', date'{day}', null, {status}, '{body}', timestamp'2024-05-0{i}'").toDF(
            *[f.split()[0] for f in schema.split(", ")]).to(spark.createDataFrame([], schema).schema)

    history = RecordHistory(spark, tempfile.mkdtemp())
    history.merge(answer(2, "a", "2024-03-01").unionByName(answer(2, "a", "2024-04-01")))
    changed = history.merge(answer(1, "a", "2024-03-01").unionByName(answer(3, "a", "2024-03-01", status=500))
                            .unionByName(answer(3, "b", "2024-04-02")))
    assert [tuple(r) for r in changed.collect()] == [("character_basic", "2024-04")]
    assert sorted((r.ocid, str(r.request_date), r.response_id) for r in history.read().collect()) == [
        ("a", "2024-03-01", 2), ("a", "2024-04-01", 2), ("b", "2024-04-02", 3)]
