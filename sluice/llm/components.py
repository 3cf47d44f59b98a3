"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to directly or through others.

    ``links`` has the columns ``a`` and ``b``. Nodes that are their own root and nodes without links are not
    returned. Each round ties every node's larger neighbours to its smallest one, then its smaller neighbours
    likewise, until only stars around the roots are left; that takes a number of rounds in the order of the
    logarithm of the number of nodes. Groups are only ever reduced to their minimum.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                   "links_0")
    state, turn = None, 0
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = now, turn + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), f"links_{turn}")
