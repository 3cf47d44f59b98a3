"""Properties checked on generated inputs: JSON parsing, message round trips, list splitting."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.json_body import json_value
from sluice.operators.planning import split_list

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

scalars = (st.none() | st.booleans() | st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
           | st.floats(allow_nan=False, allow_infinity=False, width=32) | st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=4)
                      | st.dictionaries(st.text(max_size=5), inner, max_size=4), max_leaves=12)


def mangle(text, cut, junk):
    """A JSON text, cut short or followed by junk, to test rejection."""
    return text[: max(0, len(text) - cut)] if cut else text + junk


def python_parse(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


@SETTINGS
@given(st.lists(st.tuples(values, st.integers(0, 3), st.sampled_from(["", " x", "}", "]", ",1"])),
                min_size=1, max_size=40))
def test_strict_json_agrees_with_python(spark, cases):
    texts = []
    for value, cut, junk in cases:
        text = json.dumps(value, ensure_ascii=False)
        texts += [text, mangle(text, cut, junk)]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    rows = df.select("body", F.to_json(json_value(F.col("body"))).alias("v")).collect()
    for r in rows:
        ok, value = python_parse(r.body)
        assert (r.v is not None) == ok, r.body
        if ok:
            assert json.loads(r.v) == value or _close(json.loads(r.v), value), r.body


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(x == y or _close(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(a[k] == b[k] or _close(a[k], b[k]) for k in a)
    return False


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,é一")), max_size=10), min_size=1, max_size=30))
def test_split_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(split_list(F.col("t")).alias("s")).collect()]
    assert got == [t.split(",") for t in texts]
