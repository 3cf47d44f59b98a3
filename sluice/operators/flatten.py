"""Flattening landed documents: one row per element of a document's array.

The inner ``explode`` drops documents whose array is null or empty; a null
element still gives one row, with null element fields. Repeated documents
and elements stay (bag semantics). Only one level is flattened, and the
plan has no shuffle: it is a projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROSTER_ARRAY = "character_list"
ACHIEVEMENT_ARRAY = "achievement_achieve"


def flatten(docs: DataFrame, keep: list[str], array_col: str, outer: bool = False) -> DataFrame:
    """``keep`` columns plus the fields of each element of ``array_col``.

    With ``outer`` a document whose array is null or empty keeps one row of
    null element fields, so per-document counts can see it.
    """
    generator = F.explode_outer if outer else F.explode
    return docs.select(*keep, generator(array_col).alias("_element")).select(*keep, "_element.*")


def flatten_listed(docs: DataFrame, keep: list[str], array_col: str) -> DataFrame:
    """Like ``flatten``, but a document without elements keeps one row, whose column ``_listed`` is false.

    Staging learns from such rows that a file was read and has nothing to stage.
    """
    listed = F.coalesce(array_size(array_col) > 0, F.lit(False)).alias("_listed")
    return (docs.select(*keep, listed, F.explode_outer(array_col).alias("_element"))
            .select(*keep, "_listed", "_element.*"))


def flatten_character_list(docs: DataFrame) -> DataFrame:
    """One row per account and listed character (source_path, account_id and the character's fields)."""
    return flatten(docs, ["source_path", "account_id"], ROSTER_ARRAY)


def flatten_user_achievement(docs: DataFrame) -> DataFrame:
    """One row per account and achievement element (source_path, account_id and the element's fields)."""
    return flatten(docs, ["source_path", "account_id"], ACHIEVEMENT_ARRAY)


def array_size(col: str):
    """Elements in an array column; null for a null array, whatever the ANSI setting."""
    return F.when(F.col(col).isNotNull(), F.size(col))
