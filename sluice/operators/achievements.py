"""Achievement reports from landed achievement documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.dates import path_date
from sluice.operators.flatten import flatten_user_achievement


def achievements_per_day(docs: DataFrame) -> DataFrame:
    """Each account's distinct achievement names per snapshot day, with their greatest points."""
    return (flatten_user_achievement(docs)
            .where(F.col("achievement_name").isNotNull())
            .withColumn("snapshot_date", path_date(F.col("source_path")))
            .groupBy("account_id", "snapshot_date", "achievement_name")
            .agg(F.max("achievement_points").alias("points")))


def achievement_unlocks(per_day: DataFrame) -> DataFrame:
    """Names in an account's set for a day that were absent from its previous day's set.

    An account's days are numbered, so that a name is new where it wasn't seen on the day numbered one less. That takes
    one shuffle by account, and no day or name is sent anywhere as a whole.
    """
    account_days = Window.partitionBy("account_id").orderBy("snapshot_date")
    numbered = per_day.where(F.col("snapshot_date").isNotNull()).withColumn("_day", F.dense_rank().over(account_days))
    seen = F.lag("_day").over(Window.partitionBy("account_id", "achievement_name").orderBy("snapshot_date"))
    return (numbered.withColumn("_seen", seen)
            .where((F.col("_day") > 1) & (F.col("_seen").isNull() | (F.col("_seen") < F.col("_day") - 1)))
            .select("account_id", "snapshot_date", "achievement_name", "points"))


def achievement_leaderboard(per_day: DataFrame, top: int = 10) -> DataFrame:
    """Top accounts by total points per day; ties go to the smaller account id.

    ``row_number() <= top`` lets Spark keep a partial top-k per partition
    before the shuffle, so a day with many accounts never sorts them all in
    one task.
    """
    totals = (per_day.groupBy("account_id", "snapshot_date")
              .agg(F.sum(F.coalesce("points", F.lit(0))).alias("total_points")))
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("total_points"), F.asc("account_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("snapshot_date", F.col("rank").cast("int").alias("rank"), "account_id",
                    F.col("total_points").cast("bigint").alias("total_points")))
