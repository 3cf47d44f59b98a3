"""Staging tables: flattened rows of landed files, one table per dataset.

Every staging run writes its rows into a folder of their own (``rows/version=...``) and then lists the files it
staged, with their row counts, below ``files``. Readers take each file's newest listed version. So staging a file again
replaces its rows, down to none, without touching what other files have; and a run that stops half way leaves rows
that no list names, which nobody reads.

``compact_staging`` frees the table of replaced rows: it copies the live rows out of folders that also hold replaced ones
and lists them there under their old version. A file's two copies are equal, so it doesn't matter which one a reader takes,
and a run that stages the file meanwhile has a newer version, which wins. Folders without replaced rows stay as they are.

Rows are rebalanced by date before the write: adaptive execution splits a day that holds a large share of the rows
over several tasks and packs small days together. They are sorted by date, so a reader of a few days skips most
row groups.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: False in the row that stands for a document without elements; such rows only show that the file was staged.
LISTED = "_listed"
FILES_SCHEMA = "source_path string, version string, compaction bigint, folder string, staged_rows bigint"
#: Folders that this process wrote, and those of them that compaction has replaced. Nothing else is ever removed.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def staging_location(root: str, table: str) -> str:
    """Folder of a dataset's staging table below ``root``."""
    return f"{root.rstrip('/')}/stg_{table}"


def _files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(FILES_SCHEMA).option("recursiveFileLookup", True).parquet(f"{location}/files")


def _newest(files: DataFrame) -> DataFrame:
    place = F.struct("version", "compaction", "folder", "staged_rows")
    return files.groupBy("source_path").agg(F.max(place).alias("newest")).select("source_path", "newest.*")


def _next_version(spark: SparkSession, location: str) -> str:
    """A name that sorts after those of all listed versions; its random end keeps concurrent runs apart."""
    try:
        last = _files(spark, location).agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    number = int(last[1:13]) + 1 if last else 1
    return f"v{number:012d}-{uuid.uuid4().hex[:8]}"


def _write_rows(rows: DataFrame, folder: str) -> None:
    rows.hint("rebalance", "snapshot_date").sortWithinPartitions("snapshot_date").write.parquet(folder)
    _written.add(folder)


def _write_list(files: DataFrame, folder: str) -> None:
    files.write.parquet(folder)
    _written.add(folder)


def write_staging(rows: DataFrame, root: str, table: str) -> DataFrame:
    """Stage ``rows`` (with ``source_path`` and ``snapshot_date``), replacing earlier rows of the same files.

    A file without rows is named by a row whose column ``_listed`` is false (see ``flatten.flatten_listed``); without
    that column all rows count. Returns ``source_path`` and ``staged_rows`` of the files staged, read from what was
    written, so ``rows`` is computed once.
    """
    spark = rows.sparkSession
    location = staging_location(root, table)
    version = _next_version(spark, location)
    if LISTED not in rows.columns:
        rows = rows.withColumn(LISTED, F.lit(True))
    folder = f"{location}/rows/version={version}"
    _write_rows(rows, folder)
    staged = (spark.read.parquet(folder).groupBy("source_path")
              .agg(F.lit(version).alias("version"), F.lit(0).cast("bigint").alias("compaction"),
                   F.lit(version).alias("folder"), F.count_if(F.col(LISTED)).alias("staged_rows")))
    _write_list(staged, f"{location}/files/{version}")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{location}/files/{version}").select("source_path", "staged_rows")


def _live_rows(newest: DataFrame, location: str) -> DataFrame:
    """The rows of the files in ``newest``, from the folders named there."""
    folders = [r.folder for r in newest.select("folder").distinct().collect()]  # one a staging run
    paths = [f"{location}/rows/version={folder}" for folder in folders] or [f"{location}/rows"]
    rows = newest.sparkSession.read.option("basePath", f"{location}/rows").parquet(*paths)
    return (rows.where(F.col(LISTED)).join(newest.select("source_path", F.col("folder").alias("version")),
                                           ["source_path", "version"], "left_semi").drop("version", LISTED))


def read_staging(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of every file's newest version."""
    location = staging_location(root, table)
    return _live_rows(_newest(_files(spark, location)), location)


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``source_path`` of every staged file and its rows in storage (``stored``), replaced ones included."""
    location = staging_location(root, table)
    stored = (spark.read.parquet(f"{location}/rows").where(F.col(LISTED)).groupBy("source_path")
              .agg(F.count(F.lit(1)).alias("stored")))
    return (_newest(_files(spark, location)).select("source_path").join(stored, "source_path", "left")
            .select("source_path", F.coalesce("stored", F.lit(0)).alias("stored")))


def compact_staging(spark: SparkSession, root: str, table: str) -> list[str]:
    """Move live rows out of folders that also hold replaced ones, and put the lists of files together into one.

    The table reads the same before, during and after. The old folders stay for readers that opened the table before;
    once those are done, ``remove_replaced`` removes the ones that this process wrote. Returned are the others, which
    earlier processes wrote: nobody needs them any more, and removing them is up to whoever runs the storage.
    """
    location = staging_location(root, table)
    files = _files(spark, location)
    newest = _newest(files)
    place = ["folder", "source_path"]
    stale = (files.select(*place).distinct().join(newest.select(*place, F.lit(1).alias("live")), place, "left")
             .groupBy("folder").agg(F.count("live").alias("live"), F.count(F.lit(1)).alias("files"))
             .where("live < files").collect())  # at most one a staging run
    if not stale:
        return []
    name = f"c{uuid.uuid4().hex}"
    moved = F.col("folder").isin([r.folder for r in stale])
    if any(r.live for r in stale):
        _write_rows(_live_rows(newest.where(moved), location).withColumn(LISTED, F.lit(True)), f"{location}/rows/version={name}")
    _write_list(newest.withColumns({"compaction": F.col("compaction") + moved.cast("bigint"),
                                    "folder": F.when(moved, F.lit(name)).otherwise(F.col("folder"))}), f"{location}/files/{name}")
    lists = {path.rsplit("/", 2)[1] for path in files.inputFiles()}
    old = [f"{location}/files/{own}" for own in sorted(lists)] + [f"{location}/rows/version={r.folder}" for r in stale]
    _replaced.setdefault(location, []).extend(folder for folder in old if folder in _written)
    return [folder for folder in old if folder not in _written]


def remove_replaced(spark: SparkSession, root: str, table: str) -> None:
    """Remove the folders of this process that ``compact_staging`` has replaced."""
    for folder in _replaced.pop(staging_location(root, table), []):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(folder)
