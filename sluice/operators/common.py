"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before any later filter.

    Catalyst pushes a filter below the projections it follows and inlines
    their expressions into it, so a filter on a parsed JSON body would parse
    the body again (once per use). Rows that pass through a
    one-element generator keep later filters above it, and the expensive
    columns are computed a single time.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
