"""Where landed documents come from: a folder of landed files, or a table that already holds them.

Both expose ``read(paths)``: the documents of the given source paths, with a
``source_path`` column, read in one scan however many paths there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.json_body import as_array, json_value, typed
from sluice.operators.common import evaluated_once
from sluice.sources import landing

ROSTER_DOC_SCHEMA = ("account_id string, character_list array<struct<ocid: string, character_name: string, "
                     "world_name: string, character_class: string, character_level: bigint>>")
ACHIEVEMENT_DOC_SCHEMA = ("account_id string, achievement_achieve array<struct<achievement_name: string, "
                          "achievement_grade: string, achievement_points: bigint, achieved_at: string>>")


class TableDocuments:
    """Documents held in a table with a ``source_path`` column; paths are matched by a semi-join."""

    def __init__(self, docs: DataFrame):
        self.docs = docs

    def read(self, paths: DataFrame) -> DataFrame:
        return self.docs.join(paths.select("source_path").distinct(), "source_path", "left_semi")


class LandedFiles:
    """Documents in landed JSON array files below ``root``, typed by an explicit schema.

    The manifest may name any number of files; each is opened by the task that has its row. Paths without a file are left
    out (``missing`` lists them) rather than failing the scan. A file that holds ``[]`` gives one row of nulls, and one
    that isn't a JSON array a row whose column ``_corrupt_record`` holds its text, which staging turns into a failed load.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root = spark, root
        self.schema = StructType.fromDDL(schema)

    def missing(self, paths: DataFrame) -> DataFrame:
        return landing.read_files(paths, self.root).where("content is null").select("source_path")

    def read(self, paths: DataFrame) -> DataFrame:
        files = landing.read_files(paths, self.root).where("content is not null")
        parsed = evaluated_once(files.withColumn("_records", as_array(json_value(F.col("content")))))
        corrupt = F.when(F.col("_records").isNull(), F.col("content")).alias(landing.CORRUPT)
        records = parsed.select("source_path", corrupt, F.explode_outer("_records").alias("_record"))
        return records.select("source_path", landing.CORRUPT, typed(F.col("_record"), self.schema).alias("_document")).select(
            "source_path", "_document.*", landing.CORRUPT)
