"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "dataset_catalogue", "snapshot_responses", "roster_docs", "achievement_docs", "load_ledger",
    "character_roster", "backfill_params", "request_messages", "character_responses",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``.

    JSON bodies in it may repeat a key; the session is set to parse those too, so that results don't depend on it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
