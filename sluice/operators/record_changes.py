"""What changed in a character's records from one recorded day to the next."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ship_package


def same_value(one: str, other: str) -> bool:
    """Whether two JSON texts stand for the same value: 1 equals 1.0 and 10e-1, and the order of members doesn't matter."""
    waiting = [tuple(json.loads(text, parse_int=Decimal, parse_float=Decimal) for text in (one, other))]
    while waiting:
        a, b = waiting.pop()
        if type(a) is not type(b):
            return False
        if isinstance(a, dict):
            if a.keys() != b.keys():
                return False
            waiting += [(value, b[name]) for name, value in a.items()]
        elif isinstance(a, list):
            if len(a) != len(b):
                return False
            waiting += zip(a, b)
        elif a != b:
            return False
    return True


def record_changes(records: DataFrame) -> DataFrame:
    """One row per member that differs from the record of the previous recorded day, with both values as JSON text.

    ``records`` hold one row per table, character, skill grade and day, their members in ``_object``. A member that one of the
    two records lacks has a null value there. The member ``date`` is left out, as it differs by nature. Texts are compared
    first; only those that differ are parsed again, since equal numbers may be written differently.
    """
    ship_package(records.sparkSession)

    @F.pandas_udf("boolean")
    def same(old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series([a is not None and b is not None and same_value(a, b) for a, b in zip(old, new)], dtype=bool)

    series = Window.partitionBy("table_name", "ocid", "skill_grade").orderBy("request_date")
    members = F.transform_values(F.map_filter("_object", lambda name, _: name != "date"), lambda _, value: F.to_json(value))
    pairs = records.select("table_name", "ocid", "skill_grade", "request_date", members.alias("new")).select(
        "*", F.lag("request_date").over(series).alias("previous_date"), F.lag("new").over(series).alias("old"))
    both = F.map_zip_with("old", "new", lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")))
    differing = F.map_filter(both, lambda _, pair: ~pair["old_value"].eqNullSafe(pair["new_value"]))
    changes = pairs.select("table_name", "ocid", "skill_grade", "request_date", "previous_date",
                           F.explode(differing).alias("member", "pair"))
    return changes.select("table_name", "ocid", "skill_grade", "request_date", "member", "previous_date", "pair.*").where(
        ~same("old_value", "new_value"))
