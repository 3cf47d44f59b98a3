"""Reading ledger rows from the relational database that holds the ledger.

Ids are matched with ``Column`` predicates (pushed to the database as a
bound filter), never interpolated into SQL text. Spark opens the
connections from the executors; ``num_partitions`` with a numeric
``partition_column`` splits large reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SELECT = ["uuid", "data_name", "date_info", "source_path", "status", "msg", "update_date"]


def read_ledger(spark: SparkSession, url: str, table: str, ids: DataFrame | None = None,
                properties: dict | None = None) -> DataFrame:
    """Ledger rows from ``table``; with ``ids`` (a ``uuid`` column) only those loads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    ledger = reader.load().select(*LEDGER_SELECT)
    if ids is None:
        return ledger
    return ledger.join(F.broadcast(ids.select("uuid").distinct()) if _small(ids) else ids.select("uuid").distinct(),
                       "uuid", "left_semi")


def _small(ids: DataFrame, limit: int = 100_000) -> bool:
    """True when the id list is small enough to broadcast (checked by counting at most limit + 1 rows)."""
    return ids.limit(limit + 1).count() <= limit
