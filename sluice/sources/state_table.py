"""Current-state tables: replaced as a whole, readable at every moment.

Every write goes to a folder of its own and is then listed; readers take the newest listed one. A write that stops half way
is never listed, so the earlier state stays.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_SCHEMA = "number bigint, folder string"


class StateTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _newest(self) -> tuple[int, str] | None:
        try:
            listed = self.spark.read.schema(LIST_SCHEMA).parquet(f"{self.location}/writes")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return listed.agg(F.max(F.struct("number", "folder"))).first()[0]

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first write."""
        newest = self._newest()
        return None if newest is None else self.spark.read.parquet(f"{self.location}/{newest[1]}")

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the table by ``rows``, which may be computed from its current state."""
        newest = self._newest()
        folder = f"state-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}")
        number = newest[0] + 1 if newest else 1
        self.spark.createDataFrame([(number, folder)], LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.location}/writes")
        return self.spark.read.parquet(f"{self.location}/{folder}")
