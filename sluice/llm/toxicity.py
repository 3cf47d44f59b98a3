"""Severity of toxic language by ordinal regression.

A cumulative-link model shares one weight for each text feature among ordered thresholds: the chance that a text's
grade exceeds j is the logistic function of its weighted features less threshold j. Features are words and the letter
sequences in them, so inflected and compound forms of an insult count too; a feature's value is the number of a
text's distinct words that hold it.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, raw_texts, slices

#: The model is fitted on at most so many labelled documents, picked by a hash of their ids.
MOST_LABELLED = 20_000
MOST_FEATURES = 1_000
#: Least standard score of a feature's difference between toxic and other documents, and documents that hold it.
LEAST_SCORE, LEAST_DOCUMENTS = 5.0, 4
#: Toxic documents are spread over so many grades by how many of their words hold toxic features; others have grade 0.
TOXIC_GRADES = 3
STEPS, RATE, SHRINK = 500, 0.05, 1e-4
PASSAGE_WORDS = 100
REMEMBERED = 500_000
#: Features are counted in portions of about so many, which bounds a task's memory.
FEATURES_AT_ONCE = 1_000_000
#: Bytes of words: letters in lower case and everything outside ASCII but punctuation and spaces (``BETWEEN_WORDS``).
TO_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))
BETWEEN_WORDS = re.compile("[\x85\u200b%s]+" % "".join(
    c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c)[0] in "PZ"))


def passages(text: bytes) -> list[set[bytes]]:
    """The distinct words of each passage; an empty text has one passage without words."""
    if not text.isascii():
        text = BETWEEN_WORDS.sub(" ", text.decode(errors="replace")).encode()
    words = text.lower().translate(TO_LETTERS).split()
    return [set(words[i:i + PASSAGE_WORDS]) for i in range(0, len(words) or 1, PASSAGE_WORDS)]


def word_features(word: bytes, known: Container[str] | None = None) -> set[str]:
    """The word with its bounds, and all its sequences of four and five letters; only those in ``known``, if given.

    In scripts without spaces a word may be as long as a text.
    """
    own = f"^{word.decode(errors='replace')}$"
    found = chain([own], (own[i:i + n] for n in (4, 5) for i in range(len(own) - n + 1)))
    return set(found) if known is None else {f for f in found if f in known}


@dataclass(frozen=True)
class Severity:
    """``thresholds`` rise; ``weights`` by feature."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def word(self, word: bytes) -> float:
        return sum(map(self.weights.__getitem__, word_features(word, self.weights)))

    def chances(self, score: np.ndarray) -> np.ndarray:
        """For each threshold the chance that the grade lies above it."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - np.asarray(score)[:, None], -500, 500)))


def fit_grades(rows_held: np.ndarray, features: np.ndarray, values: np.ndarray, n_features: int, grades: np.ndarray,
               steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of ``grades`` (0, 1, ... as many as needed).

    The first three arrays list the features that documents hold: document, feature and value.
    Thresholds are kept in order by learning the first one and the logarithms of their distances. Adam steps.
    """
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    params = np.concatenate([np.zeros(n_features), [2.0], np.zeros(top - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(params[-top + 1:]) if top > 1 else np.zeros(0)
        cuts = params[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows_held, params[features] * values, n)
        # P(grade <= j) with 0 and 1 at the ends; its slope is p (1 - p)
        below = np.column_stack([np.zeros(n), 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -500, 500))), np.ones(n)])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        to_score = (slope[rows, grades + 1] - slope[rows, grades]) / chance
        to_cuts = np.zeros((n, top + 2))
        to_cuts[rows, grades + 1] -= slope[rows, grades + 1] / chance
        to_cuts[rows, grades] += slope[rows, grades] / chance
        by_cut = to_cuts[:, 1:-1].sum(axis=0) / max(n, 1)
        by_gap = gaps * np.cumsum(by_cut[::-1])[::-1][1:]
        grad = np.concatenate([np.bincount(features, to_score[rows_held] * values, n_features) / max(n, 1) + SHRINK * params[:n_features], [by_cut.sum()], by_gap])
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        params -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    gaps = np.exp(params[-top + 1:]) if top > 1 else np.zeros(0)
    return params[:n_features], params[n_features] + np.concatenate([[0], np.cumsum(gaps)])


def severity_grades(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for what isn't toxic; the rest in ``TOXIC_GRADES`` equal parts by ``counts``, ties together."""
    grades = np.zeros(len(toxic), np.int64)
    if toxic.any():
        cuts = np.quantile(counts[toxic], np.arange(1, TOXIC_GRADES) / TOXIC_GRADES)
        grades[toxic] = 1 + np.searchsorted(cuts, counts[toxic], side="left")
    return np.unique(grades, return_inverse=True)[1] if (grades == 0).any() else grades  # no empty grades


def fit(docs: DataFrame, labels: DataFrame, flag: str = "toxic") -> Severity:
    """Learns from documents that ``labels`` flags with 1 (toxic) or 0; null flags are left out.

    Of several flags for a document the largest counts. Without both kinds of document nothing is toxic.
    """
    picked = (labels.where(F.col(flag).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(flag).cast("int")).alias("flag"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "flag")  # MOST_LABELLED rows

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        n = [0, 0]

        def counted() -> pa.RecordBatch:
            names = [*held[0].keys() | held[1].keys(), ""]
            columns = [pa.array([*(c[f] for f in names[:-1]), k], pa.int64()) for c, k in zip(held, n, strict=True)]
            n[:] = 0, 0
            for c in held:
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(names), *columns], names=["feature", "other", "toxic"])

        for batch in slices(batches, "text"):
            for text, flagged in zip(raw_texts(batch), batch.column("flag").to_pylist(), strict=True):
                held[flagged > 0].update(set().union(*map(word_features, set().union(*passages(text)))))
                n[flagged > 0] += 1
                if len(held[0]) + len(held[1]) > FEATURES_AT_ONCE:
                    yield counted()
        yield counted()

    counts = map_batches(sample, count, "feature string, other long, toxic long").groupBy("feature").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).persist()
    total = counts.where("feature = ''").first()
    if not total or not total.toxic or not total.other:
        counts.unpersist()
        return Severity({}, (20.0,))
    share = (F.col("other") + F.col("toxic") + 1) / (total.other + total.toxic + 2)
    difference = F.col("toxic") / total.toxic - F.col("other") / total.other
    score = difference / F.sqrt(share * (1 - share) * (1 / total.other + 1 / total.toxic))
    names = [r.feature for r in counts.where((F.col("feature") != "") & (F.col("other") + F.col("toxic") >= LEAST_DOCUMENTS))
             .withColumn("score", score).where(F.col("score") >= LEAST_SCORE)
             .orderBy(F.desc("score"), "feature").limit(MOST_FEATURES).collect()]
    counts.unpersist()
    place = {name: i for i, name in enumerate(names)}

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[bytes, list[int]] = {}
        for batch in slices(batches, "text"):
            rows, words = [], []
            for text in raw_texts(batch):
                parts = passages(text)
                if len(met) > REMEMBERED:
                    met.clear()
                for word in set().union(*parts).difference(met):
                    met[word] = [place[f] for f in word_features(word, place)]
                held = max(([met[word] for word in own if met[word]] for own in parts), key=len)
                rows.append(Counter(f for features in held for f in features))
                words.append(len(held))
            yield pa.RecordBatch.from_arrays(
                [batch.column("flag"), pa.array([[*r] for r in rows], pa.list_(pa.int32())),
                 pa.array([[*r.values()] for r in rows], pa.list_(pa.int32())), pa.array(words, pa.int32())],
                names=["flag", "places", "counts", "words"])

    rows = map_batches(sample, look_up, "flag int, places array<int>, counts array<int>, words int").collect()
    documents = np.repeat(np.arange(len(rows)), [len(row.places) for row in rows])
    features = np.array([f for row in rows for f in row.places], np.int64)
    values = np.array([k for row in rows for k in row.counts], float)
    grades = severity_grades(np.array([r.words for r in rows]), np.array([r.flag > 0 for r in rows]))
    weights, thresholds = fit_grades(documents, features, values, len(names), grades)
    return Severity(dict(zip(names, map(float, weights), strict=True)), tuple(map(float, thresholds)))


def score(docs: DataFrame, model: Severity) -> DataFrame:
    """By its worst passage for each row ``doc_id``, ``expected_severity`` (0 to the highest grade), ``severity``, the likeliest grade, and
    ``toxic``, whether a grade above 0 is more likely than not. Null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met = sent.value, {}
        for batch in slices(batches, "text"):
            scores = []
            for text in raw_texts(batch):
                parts = passages(text)
                if len(met) > REMEMBERED:
                    met.clear()
                for word in set().union(*parts).difference(met):
                    met[word] = own.word(word)
                scores.append(max(sum(map(met.__getitem__, words)) for words in parts))
            above = own.chances(np.array(scores))
            each = -np.diff(np.column_stack([np.ones(len(scores)), above, np.zeros(len(scores))]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1), pa.int32()),
                 pa.array(above[:, 0] > 0.5)], names=["doc_id", "expected_severity", "severity", "toxic"])

    rows = docs.select("doc_id", "text")
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                   "expected_severity double, severity int, toxic boolean")
