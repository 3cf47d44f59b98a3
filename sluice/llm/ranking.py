"""Numbering the rows of a large table in order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def numbered(rows: DataFrame, order: list[Column], number: str) -> DataFrame:
    """``rows`` with the column ``number``: 1, 2, 3 and so on in the given order; equal rows in any order.

    Rows are dealt over tasks by ranges of the order, which Spark takes from a sample, and numbered within each range.
    Only the sizes of the ranges, one row for each task, are added up in a single place.
    """
    part, before = f"{number}_part", f"{number}_before"
    ranges = stored(rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy(part).agg(F.count("*").alias(before))
    earlier = F.sum(before).over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(part, F.coalesce(earlier, F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return (ranges.withColumn(number, within).join(F.broadcast(sizes), part)  # as many rows as shuffle partitions
            .withColumn(number, (F.col(number) + F.col(before)).cast("long")).drop(part, before))
