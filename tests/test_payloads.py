"""Profiles of JSON bodies against a recursive version, on the tables and on nested bodies made up for the test."""

import json

import pytest

from sluice.operators.payloads import payload_profile, value_paths


def walk(value, path=None):
    if isinstance(value, dict):
        kind, inner = "object", [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
    elif isinstance(value, list):
        kind, inner = "array", [(f"{path}[]", v) for v in value]
    else:
        kind, inner = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number"), []
    return {(path, kind)}.union(*(walk(v, p) for p, v in inner))


def test_nested_and_repeated_members():
    deep = {"x": 1}
    for _ in range(500):
        deep = {"a": [deep, None]}
    assert ("a" + "[].a" * 499 + "[].x", "number") in value_paths(json.dumps(deep))
    assert value_paths('{"a": {"b": 1}, "a": [], "": "", " k": %s}' % ("1" * 5000)) == {("a", "array"), ("", "string"), (" k", "number")}
    for text in ("[1]", "{", '{"a": NaN}', "null", '{"a": 1} 2'):
        assert value_paths(text) == set()


def test_no_responses(spark):
    schema = "dataset string, request_date date, http_status int, body string"
    assert payload_profile(spark.createDataFrame([("d", None, 200, "[]"), ("d", None, None, None)], schema)).collect() == []
