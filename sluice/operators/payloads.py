"""The structure of JSON bodies: which paths occur, holding which kinds of value, in how many responses."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ship_package

KINDS = {type(None): "null", bool: "boolean", float: "number", str: "string", list: "array", dict: "object"}
#: A task hands on what it has counted once it holds so many different paths.
PATHS_AT_ONCE = 200_000


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def value_paths(body: str) -> set[tuple[str, str]]:
    """(path, kind) of every value inside a JSON object at any depth; none for other text.

    A path is made of member names joined by '.', with '[]' for the elements of an array.
    """
    try:
        root = json.loads(body, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(root, dict):
        return set()
    found = set()
    waiting = [(name, value) for name, value in root.items()]
    while waiting:
        path, value = waiting.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return found


def payload_profile(responses: DataFrame) -> DataFrame:
    """Per dataset, path and kind: ``responses`` that hold such a value, with the first and last ``request_date``.

    Only status-200 bodies that are JSON objects count. Each task adds up its own responses, so what is shuffled grows
    with the number of different paths, not of values.
    """
    ship_package(responses.sparkSession)

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple, list] = {}

        def rows() -> pa.RecordBatch:
            columns = list(zip(*[(*key, *value) for key, value in counted.items()])) or [[]] * 6
            counted.clear()
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["dataset", "path", "kind", "responses", "first_date", "last_date"])

        for batch in batches:
            for dataset, day, body in zip(*(batch.column(c).to_pylist() for c in ("dataset", "request_date", "body")), strict=True):
                for path, kind in value_paths(body):
                    held = counted.setdefault((dataset, path, kind), [0, day, day])
                    held[0] += 1
                    held[1], held[2] = min(held[1], day), max(held[2], day)
                if len(counted) > PATHS_AT_ONCE:
                    yield rows()
        yield rows()

    bodies = responses.where("http_status = 200 and body is not null").select("dataset", "request_date", "body")
    partial = bodies.mapInArrow(profile, "dataset string, path string, kind string, responses long, first_date date, last_date date")
    return partial.groupBy("dataset", "path", "kind").agg(
        F.sum("responses").alias("responses"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
