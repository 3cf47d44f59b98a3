"""The history of backfilled records: the newest successful answer per character, day and skill grade, for each table.

Rows lie in parts, one for each table and month. Merging new responses rewrites only the parts that they change, each into
a new folder, and then lists the new folders; readers take the newest listed one of every part. So a merge that stops half
way changes nothing, and merging the same responses again writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import local_midnight_text
from sluice.functions.json_body import as_object, checked_value, fill_null_member, holds_object, set_member, string_member, to_variant
from sluice.functions.naming import table_name
from sluice.operators.common import evaluated_once
from sluice.operators.merge import latest_per_key

KEY = ["table_name", "ocid", "request_date", "skill_grade"]
ORDER = ["fetched_at", "response_id"]
PART = ["table_name", "month"]
PARTS_SCHEMA = "table_name string, month string, number bigint, folder string"
ROW_SCHEMA = ("ocid string, request_date date, skill_grade string, response_id bigint, run_id string, fetched_at timestamp, "
              "record_date string, record string, folder string, table_name string, month string")


def newest_objects(responses: DataFrame) -> DataFrame:
    """The newest success per key as members (``_object``): the requested id set, a null date filled with the day of the fetch.

    Bodies are shuffled as text and the newest parsed again, since every parsed member carries the names of all others.
    """
    successes = responses.where((F.col("http_status") == 200) & holds_object(F.col("body")))
    named = successes.select(table_name(F.col("dataset")).alias("table_name"), "ocid", "request_date", "skill_grade", "response_id",
                             "run_id", "fetched_at", "body")
    newest = latest_per_key(named, KEY, ORDER)
    newest = evaluated_once(newest.withColumn("_object", as_object(checked_value(F.col("body")))).drop("body"))
    return newest.withColumn("_object", fill_null_member(set_member(F.col("_object"), "ocid", to_variant(F.col("ocid"))), "date",
                                                         to_variant(local_midnight_text(F.col("fetched_at")))))


def successful_records(responses: DataFrame) -> DataFrame:
    """The newest success per key, as a record held as JSON text."""
    return newest_objects(responses).select(
        *KEY, "response_id", "run_id", "fetched_at", string_member(F.col("_object"), "date").alias("record_date"),
        F.to_json("_object").alias("record"), F.date_format("request_date", "yyyy-MM").alias("month"))


class RecordHistory:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _parts(self) -> DataFrame | None:
        try:
            listed = self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.location}/parts")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return listed.groupBy(*PART).agg(F.max(F.struct("number", "folder")).alias("newest")).select(*PART, "newest.*")

    def read(self) -> DataFrame:
        """All current rows, with their ``month``; a filter on ``table_name`` or ``month`` reads only those parts."""
        parts = self._parts()
        if parts is None:
            return self.spark.createDataFrame([], ROW_SCHEMA).drop("folder")
        rows = self.spark.read.schema(ROW_SCHEMA).parquet(f"{self.location}/rows")
        return rows.join(parts.select(*PART, "folder"), [*PART, "folder"], "left_semi").drop("folder")

    def merge(self, responses: DataFrame) -> DataFrame:
        """Take over every response that is newer than what is held; returns the parts that changed."""
        folder = uuid.uuid4().hex
        aside = f"{self.location}/incoming/{folder}"
        successful_records(responses).write.parquet(f"{aside}/records")
        new = self.spark.read.parquet(f"{aside}/records")
        held = self.read()
        old = held.select(*[F.col(c).alias(f"old_{c}") for c in KEY + ORDER])
        same = F.lit(True)
        for c in KEY:
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        newer = F.col("old_response_id").isNull() | (F.struct(*ORDER) > F.struct(*[F.col(f"old_{c}").alias(c) for c in ORDER]))
        new.join(old, same, "left").where(newer).select(*PART).distinct().write.parquet(f"{aside}/changed")
        changed = self.spark.read.parquet(f"{aside}/changed")
        if changed.isEmpty():
            return changed
        touched = held.unionByName(new).join(F.broadcast(changed), PART, "left_semi")  # one row a table and month
        merged = latest_per_key(touched, KEY, [*ORDER, "month"])
        (merged.hint("rebalance", *PART).withColumn("folder", F.lit(folder)).write.mode("append")
         .partitionBy("folder", *PART).parquet(f"{self.location}/rows"))
        parts = self._parts()
        number = 1 if parts is None else (parts.agg(F.max("number")).first()[0] or 0) + 1
        changed.select(*PART, F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder")).coalesce(1).write.mode(
            "append").parquet(f"{self.location}/parts")
        return changed
