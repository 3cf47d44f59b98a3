"""Document quality: plain counts, and how well a public tokenizer fits the text.

Prose costs about as many tokens a character as other prose of its language. Symbols, encoded data and shouting cost
more, endless repetition has little token entropy, and broken encodings fall back to single bytes. Each language has
its own band for each of these measures, taken from the quartiles of all its documents. Copies and near copies of a text
count once there, so a text that is repeated very often doesn't narrow the band around itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, slices
from sluice.llm.tables import stored

FEWEST_WORDS = 50
#: Most words in repeated three-word windows, per cent.
MOST_REPEATED = 50
#: A band reaches so many interquartile ranges beyond the quartiles, and further for a text of fewer words than
#: ``STEADY_WORDS``: its measures vary with the square root of its length.
REACH = 2.5
STEADY_WORDS = 300
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REMEMBERED = 300_000
#: Bands of more languages than this are joined by a shuffle, in which adaptive execution splits large languages.
MOST_BROADCAST = 10_000
COUNTS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64()}
FERTILITY = {"chars_per_token": pa.float64(), "byte_share": pa.float64(), "token_entropy": pa.float64()}
#: Texts that agree in a mark count as one for the bands. A mark is the smallest hash of so many neighbouring words, so an
#: edit rarely changes all marks, while different texts rarely share one.
MARK_WORDS = 8
MARKS = {"mark_1": pa.int64(), "mark_2": pa.int64(), "mark_3": pa.int64()}
MIXERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that are found twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    n = after = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            n += i + 3 - max(i, after)
            after = i + 3
    return n


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    return sum(k - 1 for line, k in Counter(lines).items() if k > 1 and line.split())


def marks(words: np.ndarray) -> list[int]:
    """The smallest hash of ``MARK_WORDS`` neighbouring words under each of ``MIXERS``; ``words`` holds hashes of words."""
    size = min(MARK_WORDS, len(words))
    if not size:
        return [0] * len(MIXERS)
    phrases = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(phrases)]
    phrases ^= phrases >> np.uint64(32)
    mixed = phrases * MIXERS[:, None]
    mixed ^= mixed >> np.uint64(29)
    return (mixed * MIXERS[0]).min(axis=1).view(np.int64).tolist()


class Fertility:
    """Token ids of words under a SentencePiece model; those of the words met so far lie in one array."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._size = self._model.get_piece_size()
        self._bytes = np.array([self._model.is_byte(i) for i in range(self._size)])
        self._clear()

    def _clear(self) -> None:
        self._met: dict[bytes, int] = {}
        self._hashes = np.zeros(0, np.uint64)
        self._ids, self._start = np.zeros(0, np.uint16 if self._size <= 1 << 16 else np.uint32), np.zeros(1, np.int64)

    def learn(self, words: Iterable[bytes]) -> None:
        if len(self._met) > REMEMBERED:
            self._clear()
        new = [w for w in set(words) if w not in self._met]
        if new:
            ids = self._model.encode([w.decode(errors="replace") for w in new], num_threads=1)
            self._met.update(zip(new, range(len(self._met), len(self._met) + len(new)), strict=True))
            self._hashes = np.append(self._hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)))
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            self._ids = np.concatenate([self._ids, np.array([i for own in ids for i in own], self._ids.dtype)])
            self._start = np.concatenate([self._start, self._start[-1] + ends])

    def measure(self, words: list[bytes], chars: int) -> tuple[float | int | None, ...]:
        """Characters a token, share of byte tokens, entropy of the tokens in bits, and marks, of words learnt before."""
        at = np.fromiter(map(self._met.__getitem__, words), np.int64, len(words))
        start = self._start[at]
        length = self._start[at + 1] - start
        n = int(length.sum())
        if not n:
            return None, None, None, *marks(self._hashes[at])
        ids = self._ids[np.repeat(start - np.cumsum(length) + length, length) + np.arange(n)]
        counts = np.bincount(ids, minlength=self._size)
        held = counts[counts > 0] / n
        return chars / n, float(counts[self._bytes].sum() / n), float(-(held * np.log2(held)).sum()), *marks(self._hashes[at])


@lru_cache(2)
def _fertility(model: bytes) -> Fertility:
    return Fertility(model)


def measured(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` (which has ``text`` and none of the new names) with the columns of ``COUNTS``, ``FERTILITY`` and ``MARKS``.

    Words lie between ASCII white space. Fertility is null for a text without words; null texts count as empty.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    columns = COUNTS | FERTILITY | MARKS

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = _fertility(model.value)
        for batch in slices(batches, "text"):
            rows = []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            split = [text.encode().split() for text in texts]
            fertility.learn(w for words in split for w in words)
            for text, words in zip(texts, split, strict=True):
                chars = len(text) - sum(map(text.count, SPACES))
                rows.append((len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text.encode()),
                             repeated_words(words), *fertility.measure(words, chars)))
            new = [pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *columns])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return map_batches(docs, work, kept + ", ".join(f"{c} {'double' if c in FERTILITY else 'long'}" for c in columns))


def base_failed() -> Column:
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judged(measures: DataFrame, language: str, reach: float = REACH) -> DataFrame:
    """``measures`` (a stored result of ``measured``, read twice) with ``base_failed`` and ``kept``.

    A document is kept if it passes the plain rules and its fertility lies within the bands of its language. Bands
    come from the documents that pass the plain rules, one of each group of copies. A null language is a language of its
    own.
    """
    rows = measures.withColumn("base_failed", base_failed())
    own = F.coalesce(F.col(language).cast("string"), F.lit(""))
    different = rows.where(~F.col("base_failed")).select(own.alias("band_of"), *MARKS, *FERTILITY)
    for mark in MARKS:
        others = [c for c in different.columns if c not in ("band_of", mark)]
        different = (different.groupBy("band_of", mark).agg(F.min(F.struct(*others)).alias("one"))
                     .select("band_of", mark, "one.*"))
    quartiles = (different.groupBy("band_of")
                 .agg(*[F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"{c}_quartiles") for c in FERTILITY]))
    quartiles = stored(quartiles, "quality_bands")
    if quartiles.count() <= MOST_BROADCAST:  # documents stay where they are, however many share a language
        quartiles = F.broadcast(quartiles)
    rows = rows.join(quartiles, own == F.col("band_of"), "left")
    outside = F.lit(False)
    noise = F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    for c in FERTILITY:
        low, high = F.col(f"{c}_quartiles")[0], F.col(f"{c}_quartiles")[1]
        width = reach * noise * F.greatest(high - low, 0.01 * high, F.lit(0.005))  # some width even if quartiles agree
        outside = outside | ~F.col(c).between(low - width, high + width)
    return (rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .drop("band_of", *MARKS, *[f"{c}_quartiles" for c in FERTILITY]))


def verdicts(docs: DataFrame, model_file: str) -> DataFrame:
    """For each row its ``doc_id``, counts, ``base_failed``, ``kept`` and fertility."""
    rows = measured(docs.select("doc_id", "lang", "text"), model_file).drop("text")
    return (judged(stored(rows, "quality_measures"), "lang")
            .select("doc_id", *COUNTS, "base_failed", "kept", *FERTILITY))


def keep_good(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, unchanged."""
    names = [f"column_{i}" for i in range(len(docs.columns))]  # no clash with the measures
    text, language = (names[docs.columns.index(c)] for c in ("text", "lang"))
    rows = measured(docs.toDF(*names).withColumnRenamed(text, "text"), model_file)
    kept = judged(stored(rows, "measured_documents"), language).where("kept").withColumnRenamed("text", text)
    return kept.select(*names).toDF(*docs.columns)
