"""Connected components over a membership relation, by label propagation.

Vertices that share a group value are linked. Each group is first reduced
to a star around its smallest vertex, so a group of k members gives k - 1
edges rather than all pairs. Labels then spread along the edges: each round
every vertex takes the smallest label among itself and its neighbours, then
jumps to its label's label. Rounds repeat until nothing changes; each round
is checkpointed to the shared folder so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(memberships: DataFrame, vertex: str, group: str, max_rounds: int = 200) -> DataFrame:
    """Columns ``vertex``, ``component_id`` (smallest vertex of the component) and ``size``."""
    spark = memberships.sparkSession
    from sluice.session import shared_root

    shared_root(spark)
    pairs = memberships.select(F.col(vertex).alias("v"), F.col(group).alias("g")).where(F.col("v").isNotNull())
    vertices = pairs.select("v").distinct()
    linked = pairs.where(F.col("g").isNotNull()).distinct()
    hubs = linked.groupBy("g").agg(F.min("v").alias("hub"))
    star = (linked.join(hubs, "g").where(F.col("v") != F.col("hub"))
            .select(F.col("v").alias("a"), F.col("hub").alias("b")).distinct())
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()

    labels = vertices.select("v", F.col("v").alias("c")).checkpoint()
    for _ in range(max_rounds):
        reached = edges.join(labels.withColumnRenamed("v", "b"), "b").select(F.col("a").alias("v"), "c")
        spread = labels.unionByName(reached).groupBy("v").agg(F.min("c").alias("c"))
        jumped = (spread.join(spread.select(F.col("v").alias("c"), F.col("c").alias("cc")), "c", "left")
                  .select("v", F.least("c", F.coalesce("cc", "c")).alias("c"))).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("c", "old"), "v").where(F.col("c") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "c")
            .select(F.col("v").alias(vertex), F.col("c").alias("component_id"), "size"))
