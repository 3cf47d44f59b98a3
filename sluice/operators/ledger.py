"""Operators over the load ledger: one row per collection attempt.

Ledger columns: uuid, data_name, date_info (yyyyMMdd), source_path, status
(READY, FAIL, STAGING, PROCESSING, DONE), msg and update_date. Status
changes never rewrite rows in place; they produce new row versions (see
``sluice.sources.ledger_store``). Ids and statuses arrive as DataFrames or
short parameter lists, and matching is exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json_body import FAILURE_PREFIX
from sluice.functions.naming import table_name

LEDGER_COLUMNS = ["uuid", "data_name", "date_info", "source_path", "status", "msg", "update_date"]


def ids_frame(spark: SparkSession, ids: list[str]) -> DataFrame:
    """A one-column DataFrame of load ids from a caller's list."""
    return spark.createDataFrame([(i,) for i in ids], "uuid string")


def ledger_pending(ledger: DataFrame, status: str = "READY") -> DataFrame:
    """Loads waiting to be staged: every row whose status is exactly ``status``."""
    return ledger.where(F.col("status") == status).select("uuid", "data_name", "date_info", "source_path")


def ledger_backlog(ledger: DataFrame, statuses: list[str] = ("READY", "STAGING")) -> DataFrame:
    """Rows per given status; a status with no rows reads 0."""
    spark = ledger.sparkSession
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(statuses)], "status string")
    counts = ledger.where(F.col("status").isin(list(statuses))).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return wanted.join(counts, "status", "left").select("status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def ledger_lookup(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Table name, date and path for each distinct given id; unknown ids carry an error."""
    found = ledger.select("uuid", "data_name", "date_info", "source_path", F.lit(True).alias("_hit"))
    return (ids.select("uuid").distinct().join(found, "uuid", "left")
            .select("uuid", F.coalesce("_hit", F.lit(False)).alias("found"),
                    table_name(F.col("data_name")).alias("table_name"), "date_info", "source_path",
                    F.when(F.col("_hit").isNull(), F.lit("unknown load id")).alias("error")))


def match_counts(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """For each distinct given id, how many ledger rows carry it."""
    hits = ledger.groupBy("uuid").agg(F.count(F.lit(1)).alias("matches"))
    return (ids.select("uuid").distinct().join(hits, "uuid", "left")
            .select("uuid", F.coalesce("matches", F.lit(0)).alias("matches")))


def ledger_mark(ledger: DataFrame, ids: DataFrame, status: str, now: Column) -> tuple[DataFrame, DataFrame]:
    """Set ``status`` and ``update_date`` on ids that match exactly one row.

    Returns the ledger after the update and the ids that matched zero or
    several rows (``uuid``, ``matches``, ``error``); those change nothing.
    """
    counts = match_counts(ledger, ids)
    single = counts.where(F.col("matches") == 1).select("uuid", F.lit(True).alias("_mark"))
    marked = ledger.join(single, "uuid", "left")
    hit = F.col("_mark").isNotNull()
    after = marked.select(
        "uuid", "data_name", "date_info", "source_path",
        F.when(hit, F.lit(status)).otherwise(F.col("status")).alias("status"), "msg",
        F.when(hit, now).otherwise(F.col("update_date")).alias("update_date"))
    errors = (counts.where(F.col("matches") != 1)
              .withColumn("error", F.when(F.col("matches") == 0, F.lit("unknown load id"))
                          .otherwise(F.lit("several ledger rows"))))
    return after, errors


def ledger_claim(ledger: DataFrame, now: Column, from_status: str = "STAGING",
                 to_status: str = "PROCESSING") -> DataFrame:
    """Every ``from_status`` row moves to ``to_status`` with a new update time."""
    claimed = F.col("status") == from_status
    return ledger.select(
        "uuid", "data_name", "date_info", "source_path",
        F.when(claimed, F.lit(to_status)).otherwise(F.col("status")).alias("status"), "msg",
        F.when(claimed, now).otherwise(F.col("update_date")).alias("update_date"),
        F.coalesce(claimed, F.lit(False)).alias("claimed"))


def ledger_failure_summary(ledger: DataFrame) -> DataFrame:
    """Failed attempts per dataset, day and error class (``http_<code>`` or ``other``)."""
    code = F.regexp_extract("msg", "^" + FAILURE_PREFIX + "([0-9]{3})", 1)
    return (ledger.where(F.col("status") == "FAIL")
            .withColumn("error_class", F.when(code != "", F.concat(F.lit("http_"), code)).otherwise(F.lit("other")))
            .groupBy("data_name", "date_info", "error_class")
            .agg(F.count(F.lit(1)).alias("fails"), F.count_distinct("source_path").alias("paths")))


def duplicate_landed_loads(ledger: DataFrame) -> DataFrame:
    """Landing paths recorded by two or more ledger rows, which would stage a file twice."""
    return (ledger.groupBy("source_path")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("status")).alias("statuses"),
                 F.max_by("status", F.struct("update_date", "uuid")).alias("latest_status"))
            .where(F.col("n_rows") >= 2))


def newest_load_per_path(loads: DataFrame) -> DataFrame:
    """For each path, the uuid of its row with the latest update time (ties: greatest uuid)."""
    return loads.groupBy("source_path").agg(F.max_by("uuid", F.struct("update_date", "uuid")).alias("load_id"))
