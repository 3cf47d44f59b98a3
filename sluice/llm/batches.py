"""Running Python over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluice.session import ship_package

#: Rows that Spark hands to a Python worker at once; texts may be long.
ROWS_PER_BATCH = 1000


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow(work, schema)`` with batches of at most ``ROWS_PER_BATCH`` rows.

    The row limit is a session setting (``spark.sql.execution.arrow.maxRecordsPerBatch``); a lower one stays.
    """
    spark = df.sparkSession
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))
    return df.mapInArrow(work, schema)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose ``column`` (strings or bytes) holds about ``limit`` bytes, or one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def joined(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows`` rows, but for the last; for short rows that numpy handles together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's strings as UTF-8 bytes, null as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def lowered_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), with A-Z in lower case.

    ``bytes.split`` and ``bytes.lower`` know ASCII only, which is the definition wanted here.
    """
    return text.lower().split()
