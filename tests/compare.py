"""Bag comparison of query results, tolerant of the type differences between Spark and DuckDB results."""

import datetime as dt
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(pdf, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in pdf.to_dict("records")), key=repr)


def assert_same_bag(spark_pdf, sql_pdf):
    assert list(spark_pdf.columns) == list(sql_pdf.columns), (list(spark_pdf.columns), list(sql_pdf.columns))
    cols = list(spark_pdf.columns)
    a, b = bag(spark_pdf, cols), bag(sql_pdf, cols)
    if a != b:
        only_a = [r for r in a if r not in b][:3]
        only_b = [r for r in b if r not in a][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in SQL: {only_b}")
