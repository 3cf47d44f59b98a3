"""Edge cases on small rows built here, including odd ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sluice.functions.json_body import as_object, envelope_records, holds_object, json_value, response_error
from sluice.functions.naming import table_name
from sluice.operators import flatten, ledger, planning, responses
from sluice.sources.catalogue import Catalogue

ROSTER = ("source_path string, account_id string, character_list array<struct<ocid: string, character_name: string, "
          "world_name: string, character_class: string, character_level: bigint>>")
CATALOGUE = Catalogue(
    datasets=("character/skill", "character/link-skill", "character/basic"),
    families={"character/skill": "backfill", "character/link-skill": "backfill", "character/basic": "backfill"},
    array_columns={}, skill_grades={"character/skill": ("0", "1", "1.5"), "character/link-skill": (),
                                    "character/basic": ()})


def test_flatten_drops_null_and_empty_lists_and_keeps_null_elements(spark):
    docs = spark.createDataFrame([("p", "a", None), ("p", "b", []), ("p", "c", [None]),
                                  ("p", "d", [("o1", "n", "w", "c", 1), ("o1", "n", "w", "c", 1)])], ROSTER)
    rows = flatten.flatten_character_list(docs).collect()
    assert [(r.account_id, r.ocid) for r in rows] == [("c", None), ("d", "o1"), ("d", "o1")]


def test_envelope_rules(spark):
    # made-up bodies, some deliberately truncated or followed by garbage
    bodies = ['{"k": [{"a": 1}, {"a": 2}]}', '{"k": []}', '{"a": 1, "b": 2}', "{}", '{"k": {"a": 1}}',
              '{"k": "[1]"}', '{"k": null}', "[1, 2]", '{"a": 1} trailing', "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [None if r.recs is None else [json.loads(x) for x in r.recs] for r in df.select(
        F.transform(envelope_records(json_value(F.col("body"))), lambda v: F.to_json(v)).alias("recs")).collect()]
    assert got == [[{"a": 1}, {"a": 2}], [], [{"a": 1, "b": 2}], [{}], [{"k": {"a": 1}}], [{"k": "[1]"}],
                   [{"k": None}], [1, 2], None, None, None]


def test_response_classification(spark):
    # made-up responses, including an HTML error page and truncated JSON
    rows = [(204, ""), (429, "slow down"), (500, "<html>x</html>"), (200, '{"a": 1'), (200, "null"), (None, None),
            (200, '{"a": 1}')]
    df = spark.createDataFrame(rows, "http_status int, body string")
    errors = [r.e for r in df.select(response_error(F.col("http_status"), F.col("body"),
                                                    json_value(F.col("body"))).alias("e")).collect()]
    assert errors[0] == "API request failed: 204, " and errors[1] == "API request failed: 429, slow down"
    assert errors[2].startswith("API request failed: 500") and errors[3].startswith("invalid JSON")
    assert errors[4] is None and errors[5].startswith("no response") and errors[6] is None


def test_error_truncate_counts_code_points(spark):
    df = spark.createDataFrame([(1, 500, "\U0001F600" * 2100), (2, 500, "short")],
                               "response_id bigint, http_status int, body string")
    rows = {r.response_id: r for r in responses.error_truncate(df).collect()}
    assert rows[1].truncated and len(rows[1].message) == 2000 and rows[1].message.endswith("\U0001F600")
    assert not rows[2].truncated and rows[2].message == "API request failed: 500, short"


def test_inject_and_date_fill(spark):
    rows = [(1, "id-1", 200, '{"ocid": "other", "date": null, "x": 1.50}', dt.datetime(2024, 1, 29, 16, 0)),
            (2, "id-2", 200, '{"x": 1}', dt.datetime(2024, 1, 29, 14, 0)),
            (3, "id-3", 200, "[1]", dt.datetime(2024, 1, 29, 14, 0))]
    df = spark.createDataFrame(rows, "response_id bigint, ocid string, http_status int, body string, fetched_at timestamp")
    injected = {r.response_id: json.loads(r.record) for r in responses.inject_entity_id(df).collect()}
    assert injected == {1: {"ocid": "id-1", "date": None, "x": 1.5}, 2: {"x": 1, "ocid": "id-2"}}
    filled = {r.response_id: (r.filled, json.loads(r.record)) for r in responses.backfill_date(df).collect()}
    # 16:00 UTC on the 29th is already the 30th in Seoul
    assert filled[1] == (True, {"ocid": "other", "date": "2024-01-30T00:00+09:00", "x": 1.5})
    assert filled[2] == (False, {"x": 1})


PARAMS = "run_id string, character_name string, from_date string, to_date string, data_nm string, logical_date date"


def params(spark, rows):
    return spark.createDataFrame(rows, PARAMS)


def test_split_defaults_and_validation(spark):
    today = dt.date(2024, 3, 5)
    df = params(spark, [
        ("r1", "a, b,,", None, "", None, today),
        ("r2", "a", "2024-02-28", "2024-03-01", "", today),
        ("r3", "a", "2024-03-04", "2024-03-01", None, today),
        ("r4", "a", None, "2024-03-01", None, today),
        ("r5", "a", "2023-02-29", "2024-03-01", None, today),
        ("r6", "a", "2024-3-1", "2024-03-06", None, today),
        ("r7", "a", "2024-001-01", "2024-03-01", None, today),
        ("r8", "a", " 2024-03-01", "2024-03-01", None, today),
    ])
    split = {r.run_id: r for r in planning.param_split(df).collect()}
    assert split["r1"].names == ["a", " b", "", ""] and split["r1"].datasets is None and split["r1"].n_names == 4
    checks = {r.run_id: r.error for r in planning.date_range_validate(df).collect()}
    assert checks == {"r1": None, "r2": None, "r3": "start after end", "r4": "start after end",
                      "r5": "invalid date", "r6": "end after today", "r7": "invalid date", "r8": "invalid date"}
    spine = [r.date_text for r in planning.date_spine(df).where("run_id = 'r2'").orderBy("request_date").collect()]
    assert spine == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_grid_resolution_and_fanout(spark):
    today = dt.date(2024, 3, 5)
    df = params(spark, [("r1", "Ann,Bob,Ann,Nobody", "2024-03-04", None, "character/skill,character/link-skill", today),
                        ("r2", "Ann", None, None, None, today)])
    roster = spark.createDataFrame([("id-9", "Ann"), ("id-2", "Ann"), ("id-5", "Bob"), ("id-7", "ann")],
                                   "ocid string, character_name string")
    plan = planning.plan_backfill(df, roster, CATALOGUE).collect()
    reqs = [r for r in plan if r.error is None]
    assert len([r for r in reqs if r.run_id == "r1"]) == 3 * 2 * 2
    assert {r.entity_id for r in reqs if r.character_name == "Ann"} == {"id-2"}
    assert [(r.run_id, r.character_name, r.error) for r in plan if r.error] == [("r1", "Nobody", "unknown name")]
    assert sorted(r.dataset for r in reqs if r.run_id == "r2") == sorted(CATALOGUE.backfill_datasets)
    fanned = planning.skill_grade_fanout(spark.createDataFrame(
        [("character/skill",), ("character/link-skill",), ("character/Skill",)], "dataset string"), CATALOGUE)
    assert sorted((r.dataset, r.skill_grade) for r in fanned.collect()) == sorted(
        [("character/skill", g) for g in ("0", "1", "1.5")] + [("character/link-skill", None), ("character/Skill", None)])


def test_backlog_reports_zero_for_missing_status(spark):
    df = spark.createDataFrame([("a", "READY")], "uuid string, status string")
    got = {r.status: r.n for r in ledger.ledger_backlog(df, ["READY", "STAGING", "READY"]).collect()}
    assert got == {"READY": 1, "STAGING": 0}


def test_long_numbers_long_strings_and_deep_arrays_are_json(spark):
    bodies = {"deep": "[" * 1100 + "]" * 1100, "digits": '{"a": ' + "1" * 1200 + "}", "long": '{"a": "' + "x" * 21_000_000 + '"}',
              "deep and cut": "[" * 1100 + "]" * 1099, "deep and more": "[" * 1100 + "]" * 1100 + "]", "digits and more": "1" * 1200 + ",1"}
    rows = spark.createDataFrame([*bodies.items()], "name string, body string").select("name", json_value(F.col("body")).isNotNull().alias("ok"))
    assert {r.name for r in rows.collect() if r.ok} == {"deep", "digits", "long"}


def test_texts_that_hold_one_object(spark):
    bodies = [' \t\r\n{"a": 1} ', "{}", '{"a": 1, "a": 2}', "{} {}", "{}]", "{}],[{}", "{},{}", "[{}]", "null", "", "{", '{"a": 1}}', "\u00a0{}", "{}, 1", None,
              '{"a": ' + "[" * 1100 + "]" * 1100 + "}"]
    body = F.col("body")
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        body, holds_object(body).alias("holds"), as_object(json_value(body)).isNotNull().alias("parsed")).collect()
    assert [r.holds for r in rows] == [r.parsed for r in rows] == [b in (*bodies[:3], bodies[-1]) for b in bodies]
