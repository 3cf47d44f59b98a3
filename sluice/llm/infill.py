"""Fill-in-the-middle training texts: a text is cut in three and its middle part moved to the end.

A text is cut either between words or between characters. Cuts between words are found as byte positions, those between
characters as character positions, and each kind is converted into the other by an index of the characters that take
several bytes (``Characters``). Stretches without such characters need plain addition only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, raw_texts, slices

IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
COLUMNS = {"n_units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
           "output": pa.binary()}


class Marks(NamedTuple):
    """Strings that open the three parts; each begins with a character that occurs nowhere else in it."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Characters:
    """Positions in a UTF-8 text: only characters of several bytes are listed, with the bytes they have over one."""

    def __init__(self, raw: np.ndarray):
        self.bytes = np.flatnonzero(raw >= 0xC0)
        first = raw[self.bytes]
        over = 1 + (first >= 0xE0) + (first >= 0xF0)
        self.over = np.concatenate([[0], np.cumsum(over)])
        self.chars = self.bytes - self.over[:-1]

    def before_byte(self, byte: int) -> int:
        """Number of characters before a byte position at which a character begins."""
        return int(byte - self.over[np.searchsorted(self.bytes, byte)])

    def to_byte(self, char: int) -> int:
        """Byte position at which a character begins."""
        return int(char + self.over[np.searchsorted(self.chars, char)])


def unit_ends(raw: np.ndarray) -> np.ndarray:
    """Byte positions after each word with the white space before it, and after white space at the end."""
    space = IS_SPACE[raw]
    last = np.append(space[1:], True)
    if len(raw):
        last[-1] = True
    return np.flatnonzero(last & (~space | (np.arange(len(raw)) == len(raw) - 1))) + 1


def draws(doc_id, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the id only; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearranged(text: bytes, draw: list[int], between: str, marks: Marks, moved_percent: int,
               suffix_first_percent: int) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    raw = np.frombuffer(text, np.uint8)
    characters = Characters(raw)
    ends = unit_ends(raw) if between == "words" else None
    n = characters.before_byte(len(text)) if ends is None else len(ends)
    if not text or draw[2] % 100 >= moved_percent or any(mark.encode() in text for mark in marks):
        return n, PLAIN, None, None, text
    low, high = sorted(d % (n + 1) for d in draw[:2])
    if ends is None:
        start, stop = characters.to_byte(low), characters.to_byte(high)
    else:
        start, stop = (int(ends[k - 1]) if k else 0 for k in (low, high))
        low, high = characters.before_byte(start), characters.before_byte(stop)
    prefix, suffix = marks.prefix.encode() + text[:start], marks.suffix.encode() + text[stop:]
    last = marks.middle.encode() + text[start:stop]
    if draw[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, low, high - low, suffix + prefix + last
    return n, PREFIX_FIRST, low, high - low, prefix + suffix + last


def fill_in_middle(docs: DataFrame, between: str = "words", marks: Marks = Marks(), moved_percent: int = 50,
                   suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """For each row ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``between`` is ``words`` or ``characters``; ``n_units`` counts them. About ``moved_percent`` of the texts are
    rearranged, of those ``suffix_first_percent`` with the suffix in front (``spm``), the rest with the prefix in front
    (``psm``). Empty texts and those that hold a mark stay as they are (``plain``, no lengths). Null texts count as
    empty. Rows with the same id get the same draws.
    """
    if between not in ("words", "characters"):
        raise ValueError(f"between is 'words' or 'characters', not {between!r}")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [rearranged(text, draws(doc_id, seed), between, marks, moved_percent, suffix_first_percent)
                    for text, doc_id in zip(raw_texts(batch), batch.column("doc_id").to_pylist(), strict=True)]
            new = [pa.array(values, kind) for values, kind in zip(zip(*rows), COLUMNS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *new[:-1], new[-1].cast(pa.string())],
                                             names=["doc_id", *COLUMNS])

    rows = docs.select("doc_id", "text")
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_units long, form string, "
                                   "prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text from which ``output`` was made."""
    def part(mark: str, following: str | None) -> Column:
        own = F.split_part(output, F.lit(following), F.lit(1)) if following else output
        return F.split_part(own, F.lit(mark), F.lit(2))

    middle = part(marks.middle, None)
    return (F.when(form == PREFIX_FIRST, F.concat(part(marks.prefix, marks.suffix), middle, part(marks.suffix, marks.middle)))
            .when(form == SUFFIX_FIRST, F.concat(part(marks.prefix, marks.middle), middle, part(marks.suffix, marks.prefix)))
            .otherwise(output))
