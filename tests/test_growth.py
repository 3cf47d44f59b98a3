"""What keeps jobs apart from the size of their input: no broadcast of large sides, no listing, few pieces of state."""

import datetime as dt
import os
import tempfile
from sluice.operators.achievements import achievement_unlocks
from sluice.plans.backfill_jobs import match_outcomes, planned_requests
from sluice.sources import landing
from sluice.sources.catalogue import Catalogue
from sluice.sources.documents import ROSTER_DOC_SCHEMA, LandedFiles
from sluice.sources.record_history import newest_objects
from sluice.sources.record_tables import member_types
from pyspark.sql import functions as F


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_unlocks_are_found_without_a_join(spark):
    day = [dt.date(2024, 1, d) for d in (1, 2, 5)]
    rows = [("a", day[0], "x", 1), ("a", day[1], "y", 2), ("a", day[2], "x", 3), ("a", day[2], "y", 2), ("b", day[2], "x", 4),
            ("a", None, "z", 5)]
    got = achievement_unlocks(spark.createDataFrame(rows, "account_id string, snapshot_date date, achievement_name string, points bigint"))
    assert "Join" not in plan_of(got)
    assert sorted(map(tuple, got.collect())) == [("a", day[1], "y", 2), ("a", day[2], "x", 3)]


def test_planned_requests_are_not_broadcast(spark):
    row = ("r", "o", dt.date(2024, 1, 1), "character/basic", None)
    plan = spark.createDataFrame([row], "run_id string, entity_id string, request_date date, dataset string, error string")
    outcomes = spark.createDataFrame([(*row, 200)] * 3, "run_id string, ocid string, request_date date, dataset string, "
                                                        "skill_grade string, http_status int")
    got = match_outcomes(planned_requests(plan, Catalogue((), {}, {}, {})), outcomes, ["http_status"])
    assert "SortMergeJoin" in plan_of(got) and "BroadcastHashJoin" not in plan_of(got)
    assert got.count() == 3


def test_files_are_written_by_many_tasks_and_read_without_a_listing(spark):
    root = tempfile.mkdtemp()
    files = spark.range(40).select(F.concat(F.lit("t/"), F.col("id"), F.lit("_data.json")).alias("source_path"),
                                   F.lit('[{"account_id":"a","character_list":[]},{"account_id":"b"}]').alias("content")).coalesce(1)
    written = landing.write_files(files, root)
    assert written.rdd.getNumPartitions() > 1
    paths = written.localCheckpoint()
    sizes = landing.array_sizes(paths.unionByName(spark.sql("SELECT 'missing' AS source_path")), root)
    documents = LandedFiles(spark, root, ROSTER_DOC_SCHEMA).read(paths)
    assert {r.records for r in sizes.collect()} == {2} and sizes.count() == 40 and documents.count() == 80
    assert "FileScan" not in plan_of(sizes) + plan_of(documents)


def test_the_newest_bodies_are_shuffled_as_text(spark):
    rows = [("character/basic", "o", dt.date(2024, 1, 1), None, i, "r", dt.datetime(2024, 1, 1, i), 200, f'{{"n":{i},"date":null}}') for i in (1, 2)]
    got = newest_objects(spark.createDataFrame(
        rows, "dataset string, ocid string, request_date date, skill_grade string, response_id bigint, run_id string, "
              "fetched_at timestamp, http_status int, body string"))
    shuffled = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert shuffled and all("body" in line and "_object" not in line for line in shuffled)
    assert [r.n for r in got.select(F.col("_object")["n"].cast("int").alias("n")).collect()] == [2]


def test_member_types_are_found_without_sorting_all_values(spark):
    rows = spark.createDataFrame([("t", '{"a": 1, "b": null, "c": 1}'), ("t", '{"a": 0.5, "c": "x"}')], "name string, content string")
    got = member_types(rows)
    assert "ObjectHashAggregate" not in plan_of(got) and "SortAggregate" not in plan_of(got)
    assert {(r.member, r["values"], r.type) for r in got.collect()} == {("a", 2, "double"), ("b", 1, "string"), ("c", 2, "json")}
