"""Drawing documents that resemble a target corpus, by importance weights over hashed word sequences.

A feature is a run of one to three words; its bucket is a checksum of its text. Buckets that are more common in the
target than in the documents have positive gains. A document's weight is the sum of its features' gains, and Gumbel noise
turns the highest sums into a sample without replacement in proportion to the weights.

The texts of a batch are joined with separators and searched in one pass; sequences that would cross a separator are
masked. Checksums of sequences are put together from those of their words, so that no sequence is ever spelled out.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, raw_texts, slices
from sluice.llm.ranking import numbered
from sluice.llm.tables import stored

BUCKETS = 10_000
LONGEST = 3
FEWEST_WORDS = 20
REMEMBERED = 500_000
#: Letters in lower case, digits and everything outside ASCII make words; the rest becomes a space.
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
BETWEEN_TEXTS = b"\n"
PIECE = re.compile(rb"[^ \n]+|\n")
#: Zero bytes up to this number are appended to a checksum by one look-up, more by one for each further bit.
SHORT = 64


@lru_cache(1)
def _zero_bytes() -> tuple[np.ndarray, np.ndarray]:
    """What n appended zero bytes make of each byte of a CRC-32: for n below ``SHORT``, and for powers of two from there on."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    short = np.zeros((SHORT, 4, 256), np.uint32)
    short[0] = np.arange(256, dtype=np.uint32) << np.array([0, 8, 16, 24], np.uint32)[:, None]
    for n in range(1, SHORT):
        short[n] = (short[n - 1] >> 8) ^ step[short[n - 1] & 255]
    powers = [(short[-1] >> 8) ^ step[short[-1] & 255]]
    while len(powers) < 32:
        powers.append(_look_up(powers[-1], powers[-1]))
    return short, np.array(powers)


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from those of each; ``length`` is that of the second in bytes."""
    short, powers = _zero_bytes()
    n = length % SHORT
    moved = short[n, 0, first & 255] ^ short[n, 1, first >> 8 & 255] ^ short[n, 2, first >> 16 & 255] ^ short[n, 3, first >> 24]
    for bit, table in enumerate(powers):
        on = length // SHORT >> bit & 1 > 0
        if not on.any():
            if not (length // SHORT >> bit).any():
                break
            continue
        moved[on] = _look_up(table, moved[on])
    return moved ^ second


class Features:
    """Buckets of the word sequences of texts; the checksums of the words met so far are remembered."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self._clear()

    def _clear(self) -> None:
        self._met = {BETWEEN_TEXTS: 0}
        self._alone, self._after = np.zeros(1, np.uint32), np.zeros(1, np.uint32)  # as first word; after a space
        self._length = np.zeros(1, np.int64)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        if len(self._met) > REMEMBERED:
            self._clear()
        new = [*set(pieces).difference(self._met)]
        if new:
            self._met.update(zip(new, range(len(self._met), len(self._met) + len(new)), strict=True))
            self._alone = np.append(self._alone, np.fromiter(map(zlib.crc32, new), np.uint32, len(new)))
            self._after = np.append(self._after, np.fromiter((zlib.crc32(b" " + w) for w in new), np.uint32, len(new)))
            self._length = np.append(self._length, np.fromiter(map(len, new), np.int64, len(new)) + 1)
        return np.fromiter(map(self._met.__getitem__, pieces), np.int64, len(pieces))

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and bucket of every feature, and the number of words of each text."""
        pieces = PIECE.findall(BETWEEN_TEXTS.join(text.translate(TO_WORDS) for text in texts))
        numbers = self._numbers(pieces)
        is_word = numbers > 0
        words = numbers[is_word]
        ends = np.flatnonzero(~is_word) - np.arange(len(texts) - 1)  # in words
        text = np.searchsorted(ends, np.arange(len(words)), side="right")
        crc = self._alone[words]
        owners, found = [text], [crc]
        for more in range(1, LONGEST):
            following = words[more:]
            crc = joined_crc(crc[:len(following)], self._after[following], self._length[following])
            inside = text[more:] == text[:len(following)]
            owners.append(text[more:][inside])
            found.append(crc[inside])
        return (np.concatenate(owners), (np.concatenate(found) % self.buckets).astype(np.int64),
                np.bincount(text, minlength=len(texts)))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(buckets), np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(features.of(raw_texts(batch))[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in map_batches(docs.select("text"), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n  # one row a bucket
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down; add-one smoothing."""
    n = len(documents)
    all_documents, all_target = float(documents.sum()) + n, float(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id, seed: int) -> int:
    """Thousand times a Gumbel variate, rounded down, that depends on seed and id only; a null id counts as an empty one."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, fewest_words: int = FEWEST_WORDS,
             buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """For each row ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, the place in the sample.

    The sample has ``percent`` of the documents with ``fewest_words`` or more, those of the highest scores; of equal ones
    the smaller ``doc_id`` comes first, a null one last. Documents that aren't drawn have no rank. ``docs`` and ``target``
    have a column ``text``; null texts hold nothing. An empty target is one in which all buckets are equally likely.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, gains = Features(buckets), sent.value.astype(float)
        for batch in slices(batches, "text"):
            text, bucket, words = features.of(raw_texts(batch))
            weight = np.bincount(text, gains[bucket], batch.num_rows).astype(np.int64)
            noise = np.array([gumbel_noise(doc_id, seed) for doc_id in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(np.bincount(text, minlength=batch.num_rows), pa.int64()),
                 pa.array(weight), pa.array(weight + noise)], names=["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select("doc_id", "text")
    weighed = map_batches(rows, weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                       "n_words long, n_features long, weight long, score long")
    enough = F.coalesce(F.col("n_words") >= fewest_words, F.lit(False))
    ranked = numbered(stored(weighed.withColumn("enough", enough), "weighed"),  # ranges are taken from a first look at the rows
                      [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = percent * ranked.where("enough").count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("enough") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
