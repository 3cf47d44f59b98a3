"""Landing files: one single-line JSON array per source path, like the API snapshots.

Writing happens inside tasks. Rows are hash-partitioned by path and sorted
within each partition, so every path belongs to exactly one task and its
records arrive contiguously; the task streams them into a hidden temporary
file and renames it over the target, so a retried task simply rewrites the
same file and readers never see half a file. No task holds a whole file in
memory, and nothing passes through the driver.

Reading uses Spark's JSON source with an explicit schema: a line holding a
top-level array yields one row per element, and no inference pass runs.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.session import ship_package

WRITTEN_SCHEMA = "source_path string, records bigint"
READ_AT_ONCE = 16_000_000


def _filesystem(root: str):
    import pyarrow.fs as pafs

    if "://" not in root and not root.startswith("file:"):
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(root)


def write_json_arrays(records: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write ``records`` (source_path, record_no, record) as one JSON array file per path.

    A row with a null ``record`` stands for a path whose file holds ``[]``.
    Returns (source_path, records) for every file written; the write runs
    when that result is evaluated. Without ``partitions`` adaptive execution
    sizes the shuffle; one file is always one task's output.
    """
    spark = records.sparkSession
    ship_package(spark)
    rows = records.select("source_path", "record_no", "record")
    spread = rows.repartition(partitions, "source_path") if partitions else rows.repartition("source_path")
    ordered = spread.sortWithinPartitions("source_path", "record_no")

    def write_partition(batches):
        fs, base = _filesystem(root)
        state = {"path": None, "stream": None, "tmp": None, "count": 0}
        done_paths, done_counts = [], []

        def finish():
            if state["stream"] is None:
                return
            state["stream"].write(b"]")
            state["stream"].close()
            target = f"{base}/{state['path']}"
            fs.move(state["tmp"], target)
            done_paths.append(state["path"])
            done_counts.append(state["count"])
            state.update(path=None, stream=None, tmp=None, count=0)

        def start(path):
            target = f"{base}/{path}"
            parent = os.path.dirname(target)
            fs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{os.path.basename(target)}.{uuid.uuid4().hex}.tmp"
            state.update(path=path, stream=fs.open_output_stream(tmp), tmp=tmp, count=0)
            state["stream"].write(b"[")

        for batch in batches:
            paths = batch.column("source_path").to_pylist()
            texts = batch.column("record").to_pylist()
            for path, text in zip(paths, texts):
                if path != state["path"]:
                    finish()
                    start(path)
                if text is not None:
                    state["stream"].write((b"," if state["count"] else b"") + text.encode("utf-8"))
                    state["count"] += 1
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(done_paths, pa.string()), pa.array(done_counts, pa.int64())],
                                         names=["source_path", "records"])

    return ordered.mapInArrow(write_partition, WRITTEN_SCHEMA)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write ``files`` (source_path, content), one row a file.

    Returns source_path of every file written; the write runs when that result is evaluated.
    """
    ship_package(files.sparkSession)

    def write_partition(batches):
        fs, base = _filesystem(root)
        made = set()
        for batch in batches:
            for path, content in zip(batch.column("source_path").to_pylist(), batch.column("content").to_pylist()):
                target = f"{base}/{path}"
                parent = os.path.dirname(target)
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                tmp = f"{parent}/.{os.path.basename(target)}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(tmp) as stream:
                    stream.write(content.encode("utf-8"))
                fs.move(tmp, target)
            yield pa.RecordBatch.from_arrays([batch.column("source_path")], names=["source_path"])

    return _by_path(files.select("source_path", "content")).mapInArrow(write_partition, "source_path string")


def _by_path(rows: DataFrame) -> DataFrame:
    """Rows spread over a given number of tasks: files cost time by their number, and Spark would go by the rows' bytes."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_path")


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """``source_path`` and ``content`` (text) of every distinct path; content is null where there is no file.

    The paths stay in a table: each task opens the files of its own rows, so nothing is listed and the driver sees no
    path. A file is one tenant's snapshot of one day and is held as a whole. Bytes that aren't UTF-8 are replaced.
    """
    ship_package(paths.sparkSession)

    def read_partition(batches):
        fs, base = _filesystem(root)
        for batch in batches:
            names, texts, held = [], [], 0
            for path in batch.column("source_path").to_pylist():
                try:
                    with fs.open_input_stream(f"{base}/{path}") as stream:
                        text = stream.read().decode("utf-8", errors="replace")
                except FileNotFoundError:
                    text = None
                names.append(path)
                texts.append(text)
                held += len(text or "")
                if held > READ_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string())], names=["source_path", "content"])
                    names, texts, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string())], names=["source_path", "content"])

    return _by_path(paths.select("source_path").distinct()).mapInArrow(read_partition, "source_path string, content string")


def array_sizes(paths: DataFrame, root: str) -> DataFrame:
    """(source_path, records): the array size of the landed file of every path that has one."""
    return read_files(paths, root).where("content is not null").select(
        "source_path", F.json_array_length("content").cast("bigint").alias("records"))


def _relative_path(root: str):
    """``_metadata.file_path`` made relative to ``root``, whatever scheme prefix Spark adds."""
    bare = root.split("://", 1)[-1].replace("file:", "", 1).rstrip("/")
    if bare.startswith("//"):
        bare = bare[1:]
    # the metadata column is percent-encoded, where a plus sign stands for itself
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(file_path, F.locate(bare + "/", file_path) + F.lit(len(bare) + 1), F.lit(1 << 30))


CORRUPT = "_corrupt_record"


def read_json_documents(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Documents of all landed files below ``root`` with an explicit schema, plus their ``source_path``."""
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
    return reader.json(root).withColumn("source_path", _relative_path(root))


def read_json_array_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(source_path, records): the array size of every landed file below ``root``.

    A landed file is one line, so the binary-file source (one row per file)
    reads it with less per-file overhead than the line-based text source.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(root))
    bare = root.split("://", 1)[-1].replace("file:", "", 1).rstrip("/")
    rel = F.substring(F.col("path"), F.locate(bare + "/", F.col("path")) + F.lit(len(bare) + 1), F.lit(1 << 30))
    return files.select(rel.alias("source_path"),
                        F.json_array_length(F.col("content").cast("string")).cast("bigint").alias("records"))
