"""Changes between recorded days, and records as relational tables, against plain Python versions."""

import json
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from sluice.operators.record_changes import record_changes, same_value
from sluice.plans.backfill_jobs import backfill_tables, response_changes
from sluice.sources.record_history import newest_objects
from sluice.sources.record_tables import column_names, write_record_tables
from tests.conftest import data_dir
from tests.test_record_history import expected

RESPONSES = ("response_id long, run_id string, ocid string, dataset string, request_date date, skill_grade string, http_status int, "
             "body string, fetched_at timestamp")


def answers(spark, *bodies, dataset="character/basic"):
    at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    return newest_objects(spark.createDataFrame(
        [(i, "r", "a", dataset, date(2024, 3, 1 + 2 * i), None, 200, body, at) for i, body in enumerate(bodies)], RESPONSES))


def text(value):
    return json.dumps(value, sort_keys=True)


def value_of(found):
    return None if found is None else text(json.loads(found))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_match_plain_comparison(spark, tables):
    previous, want = {}, set()
    for (table, ocid, day, grade), (*_, record) in sorted(expected(data_dir(tables)).items(), key=lambda item: item[0][2]):
        before = previous.get((table, ocid, grade))
        for name in (record.keys() | before[1].keys() if before else set()) - {"date"}:
            old, new = (text(r[name]) if name in r else None for r in (before[1], record))
            if old != new:
                want.add((table, ocid, grade, day, name, before[0], old, new))
        previous[table, ocid, grade] = day, record
    rows = response_changes(spark, data_dir(tables)).collect()
    assert len(rows) == len(want) > 0
    assert {(*r[:6], value_of(r.old_value), value_of(r.new_value)) for r in rows} == want


def test_equal_values_written_differently_are_no_change(spark):
    same = answers(spark, '{"n": 1, "l": [1, {"a": 100, "b": null}], "t": "1"}', '{"l": [1.0, {"b": null, "a": 1e2}], "n": 1.0, "n": 10e-1, "t": "1"}')
    assert record_changes(same).isEmpty()
    rows = record_changes(answers(spark, '{"n": 1, "gone": null, "l": [1, 2]}', '{"n": true, "new": null, "l": [2, 1]}')).collect()
    assert {(r.member, r.old_value, r.new_value) for r in rows} == {
        ("n", "1", "true"), ("gone", "null", None), ("new", None, "null"), ("l", "[1,2]", "[2,1]")}
    assert {(r.previous_date, r.request_date) for r in rows} == {(date(2024, 3, 1), date(2024, 3, 3))}
    assert not same_value("[1]", "[true]") and not same_value("[]", "{}") and not same_value('{"a": 1}', '{"b": 1}')


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rows_of_all_tables(spark, tables):
    want = {}
    for (table, ocid, day, grade), (*_, record) in expected(data_dir(tables)).items():
        lists = {name: value for name, value in record.items() if isinstance(value, list)}
        want[table, ocid, day, grade, None, None] = text({name: value for name, value in record.items() if name not in lists})
        want |= {(table, ocid, day, grade, name, i): text(value) for name, values in lists.items() for i, value in enumerate(values)}
    folder = tempfile.mkdtemp()
    rows = backfill_tables(spark, data_dir(tables), folder).collect()
    assert len(rows) == len(want)
    assert {tuple(r[:6]): value_of(r.content) for r in rows} == want
    skills = spark.read.parquet(f"{folder}/backfill/tables/character_skill~skills")
    assert dict(skills.dtypes)["skill_name"] == "string"
    assert skills.count() == sum(key[0] == "character_skill" and key[4] == "skills" for key in want)


def test_columns_hold_every_value(spark):
    folder = tempfile.mkdtemp()
    big = 2 ** 60 + 1
    rows = write_record_tables(answers(
        spark, f'{{"Level": 1, "level": {big}, "f": 1, "mixed": 1, "o": {{"b": [1]}}, "a.b c": "x", "": true, "l": [null, 3, {{"k": 1}}, [2]]}}',
        '{"Level": 2, "f": 0.5, "mixed": "1", "position": "p", "exact": 0.12345678901234567891, "l": [], "größe/*": [{"ocid": "z"}]}'), folder)
    assert rows.count() == 7
    table = spark.read.parquet(f"{folder}/tables/character_basic")
    assert {c: t for c, t in table.dtypes if c not in ("ocid", "request_date", "skill_grade", "position")} == {
        "Level": "bigint", "level_2": "bigint", "f": "double", "mixed": "string", "o": "string", "a.b c": "string", "_": "boolean",
        "position_2": "string", "exact": "string", "ocid_2": "string", "rest": "string"}
    first, second = table.orderBy("request_date").collect()
    assert (first["Level"], first["level_2"], first["f"], first["mixed"], first["o"], first["a.b c"], first["_"]) == (
        1, big, 1.0, "1", '{"b":[1]}', "x", True)
    assert (second["f"], second["mixed"], second["position_2"]) == (0.5, '"1"', "p")
    assert Decimal(second["exact"]) == Decimal("0.12345678901234567891")
    elements = spark.read.parquet(f"{folder}/tables/character_basic~l").orderBy("position").collect()
    assert [(r.position, r.k, r.rest) for r in elements] == [(0, None, "null"), (1, None, "3"), (2, 1, None), (3, None, "[2]")]
    assert spark.read.parquet(f"{folder}/tables/character_basic~gr%C3%B6%C3%9Fe%2F%2A").first().ocid_2 == "z"


def test_no_records(spark):
    assert write_record_tables(answers(spark, "[]"), tempfile.mkdtemp()).isEmpty()
    assert record_changes(answers(spark, "{}")).isEmpty()


def test_names_that_differ_only_in_case_or_clash():
    assert column_names(["A", "a", "OCID", "a_2"]) == {"A": "A", "a": "a_2", "OCID": "OCID_2", "a_2": "a_2_2"}
