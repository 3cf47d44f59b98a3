"""A subword language model that sums over all segmentations of a text.

The probability of a word is the sum, over every way to cut it into pieces of an existing vocabulary, of the product
of the pieces' probabilities. It is found by a forward recursion in log space, for many words at once. The
vocabulary's own scores are the starting point; ``PASSES`` passes of expectation-maximisation over the words of the
training documents adapt them. A word that the training documents hold also stands for itself: its count, less
``DISCOUNT``, has its share of the probability, and the lattice gets the share that was taken off, so that every word
has some. Languages use words differently, so a language's own counts are added to ``LANGUAGE_WEIGHT`` tokens that
follow the common distribution. A text repeats its words as well: each token is drawn from ``TEXT_WEIGHT`` tokens that
follow its language and from the tokens before it. The product over the words and one end is the text's probability;
it does not depend on their order, so counts of each text's words suffice.

Each distinct word is scored once. Frequent words, of which there can be at most ``FREQUENT`` (a word counts in each
language by itself), are then looked up while documents are read; only rare ones meet their documents in a join, so no
key of that join is hot.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import joined, lowered_words, map_batches, raw_texts, slices
from sluice.llm.int_table import IntTable
from sluice.llm.pieces import SPACE, Pieces, read_pieces
from sluice.llm.tables import stored

PASSES = 2
#: A word is frequent if it makes up at least one in so many training tokens, so there are no more such words.
FREQUENT = 300_000
#: Taken off each word's count in favour of words that were not seen.
DISCOUNT = 0.75
#: Longer words (in bytes) are never looked up, which bounds the size of what is sent to the workers.
LONGEST_FREQUENT = 64
#: Languages with at least one in so many training tokens have counts of their own, so there are no more such languages.
LANGUAGES = 1000
#: Tokens from all languages that a language's own counts are added to.
LANGUAGE_WEIGHT = 30_000.0
#: Tokens from a text's language that the text's own words are added to.
TEXT_WEIGHT = 3_000.0
#: The end of a text among words; no word holds white space.
END = b"\n"
#: Weight, in tokens, of the vocabulary's own scores against what the training documents show.
PRIOR = 1000.0
CELLS = 1 << 19
WORDS_AT_ONCE = 100_000
DISTINCT_AT_ONCE = 400_000


class Lattice:
    """Pieces in a prefix tree whose edges are looked up an array at a time. ``byte``: log-probability of a byte."""

    def __init__(self, names: tuple[str, ...]):
        nodes: dict[int, int] = {}
        ends = {}
        for i, name in enumerate(names):
            node = 0
            for c in name:
                node = nodes.setdefault(node << 21 | ord(c), len(nodes) + 1)
            ends[node] = i
        self._next = IntTable(np.fromiter(nodes, np.int64, len(nodes)), np.fromiter(nodes.values(), np.int32, len(nodes)))
        self._piece = np.full(len(nodes) + 1, -1, np.int32)
        self._piece[list(ends)] = list(ends.values())
        self._longest = max(map(len, names))

    def _matches(self, chars: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """End, rows and pieces of what the vocabulary holds from ``start`` on."""
        rows = np.arange(len(chars))
        nodes = np.zeros(len(chars), np.int64)
        for end in range(start + 1, min(start + self._longest, chars.shape[1]) + 1):
            nodes = self._next.get(nodes << 21 | chars[rows, end - 1])
            on = nodes >= 0
            rows, nodes = rows[on], nodes[on].astype(np.int64)
            if not len(rows):
                return
            piece = self._piece[nodes]
            held = piece >= 0
            if held.any():
                yield end, rows[held], piece[held]

    def score(self, words: list[str], scores: np.ndarray, byte: float,
              weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word; with ``weights``, also how often each piece (last: a byte) is expected.

        Words of the same length share a matrix.
        """
        out = np.empty(len(words))
        expected = None if weights is None else np.zeros(len(scores) + 1)
        length = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(length, kind="stable")
        cuts = np.flatnonzero(np.diff(length[order])) + 1
        for same in np.split(order, cuts) if len(order) else ():
            n = max(1, int(length[same[0]]))
            for part in (same[i:i + max(1, CELLS // n)] for i in range(0, len(same), max(1, CELLS // n))):
                chars = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), "<u4").reshape(len(part), -1)
                out[part] = self._forward(chars.astype(np.int64), scores, byte,
                                          None if weights is None else weights[part], expected)
        return out, expected

    def _forward(self, chars: np.ndarray, scores: np.ndarray, byte: float, weights, expected) -> np.ndarray:
        n, width = chars.shape
        alpha = np.full((width + 1, n), -np.inf)
        alpha[0] = 0
        size = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        edges = []
        for start in range(width):
            alone = np.ones(n, bool)
            for end, rows, piece in self._matches(chars, start):
                alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + scores[piece])
                if end == start + 1:
                    alone[rows] = False
                if weights is not None:
                    edges.append((start, end, rows, piece))
            rows = np.flatnonzero(alone)  # characters that are no piece are spelled in bytes
            if len(rows):
                alpha[start + 1, rows] = np.logaddexp(alpha[start + 1, rows], alpha[start, rows] + byte * size[rows, start])
                if weights is not None:
                    edges.append((start, start + 1, rows, None))
        if weights is not None:
            beta = np.full((width + 1, n), -np.inf)
            beta[width] = 0
            for start, end, rows, piece in reversed(edges):
                own = byte * size[rows, start] if piece is None else scores[piece]
                after = own + beta[end, rows]
                beta[start, rows] = np.logaddexp(beta[start, rows], after)
                share = np.exp(alpha[start, rows] + after - alpha[width, rows]) * weights[rows]
                if piece is None:
                    expected[-1] += (share * size[rows, start]).sum()
                else:
                    expected += np.bincount(piece, share, len(expected))
        return alpha[width]


@lru_cache(2)
def _lattice(names: tuple[str, ...]) -> Lattice:
    return Lattice(names)


def _tokens(text: bytes) -> list[bytes]:
    return [*lowered_words(text), END]


def _spelled(words: pa.Array) -> list[str]:
    return [SPACE + word.decode(errors="replace") for word in words.to_pylist()]


def count_words(docs: DataFrame) -> DataFrame:
    """``language``, ``word`` (lower-cased bytes, or ``END``) and ``own``, its count there.

    Only rows where ``learn`` is true count; words of other rows alone have a count of 0.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter[bytes]] = defaultdict(Counter)
        seen: defaultdict[str, set[bytes]] = defaultdict(set)

        def flush() -> Iterator[pa.RecordBatch]:
            for language in {*counts, *seen}:
                found = counts[language]
                rest = seen[language].difference(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * (len(found) + len(rest)), pa.string()),
                     pa.array([*found, *rest], pa.binary()),
                     pa.array([*found.values(), *[0] * len(rest)], pa.int64())], names=["language", "word", "own"])
            counts.clear()
            seen.clear()

        for batch in slices(batches, "text"):
            for text, learn, language in zip(raw_texts(batch), batch.column("learn").to_pylist(),
                                             batch.column("language").to_pylist(), strict=True):
                (counts if learn else seen)[language].update(_tokens(text))
            if sum(map(len, counts.values())) + sum(map(len, seen.values())) > DISTINCT_AT_ONCE:
                yield from flush()
        yield from flush()

    return (map_batches(docs.select("language", "text", "learn"), work, "language string, word binary, own long")
            .groupBy("language", "word").agg(F.sum("own").alias("own")))


def fit_scores(words: DataFrame, pieces: Pieces, ends: int, passes: int = PASSES) -> tuple[np.ndarray, float, float]:
    """Natural log-probabilities of the pieces, of a byte and of the end of a text, from ``word`` and its count ``n``.

    Tasks send one expected count for each piece they met, so what reaches the driver is bounded by the vocabulary.
    """
    context = words.sparkSession.sparkContext
    prior = np.exp(np.array([*pieces.scores, pieces.unknown]))
    prior *= PRIOR / prior.sum()
    model = np.array([*pieces.scores, pieces.unknown])
    end = math.log(1 / 1000)
    for _ in range(passes):
        sent = context.broadcast((pieces.names, model))

        def work(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, scores = sent.value
            expected = np.zeros(len(scores))
            for batch in joined(batches, WORDS_AT_ONCE):
                weights = np.ones(batch.num_rows)  # unseen words resemble distinct words, not running text
                expected += _lattice(names).score(_spelled(batch.column("word")), scores[:-1], scores[-1], weights)[1]
            held = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(expected[held])], names=["piece", "n"])

        found = map_batches(words.where((F.col("n") > 0) & (F.col("word") != END)).select("word"), work, "piece int, n double")
        counts = prior.copy()
        for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():
            counts[row.piece] += row.n
        total = math.log(counts.sum() + ends + 1)
        model, end = np.log(counts) - total, math.log(ends + 1) - total
    return model[:-1], float(model[-1]), end


def _word_scores(counted: DataFrame, words: DataFrame, pieces: Pieces, total: int, distinct: int,
                 passes: int) -> DataFrame:
    """``count_words`` rows with the count ``n`` in all languages and ``ln``, the log-probability in their own."""
    ends = words.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    scores, byte, end = fit_scores(words, pieces, ends, passes)
    sent = words.sparkSession.sparkContext.broadcast((pieces.names, scores, byte))
    tokens, free = max(total, 1), DISCOUNT * distinct / total if total else 1.0

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, single = sent.value
        for batch in joined(batches, WORDS_AT_ONCE):
            spelled = _lattice(names).score(_spelled(batch.column("word")), own, single)[0]
            spelled[np.array([w == END for w in batch.column("word").to_pylist()], bool)] = end
            counted = np.maximum(batch.column("n").to_numpy() - DISCOUNT, 1e-300) / tokens
            common = np.logaddexp(spelled + math.log(free), np.log(counted))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(common)], names=["word", "n", "common"])

    sizes = (counted.groupBy("language").agg(F.sum("own").alias("size"))
             .where((F.col("size") > 0) & (F.col("size") * LANGUAGES >= total)))
    size, weight = F.coalesce("size", F.lit(0)), F.lit(LANGUAGE_WEIGHT)
    own = F.when(F.col("size").isNotNull() & (F.col("own") > 0),
                 F.log(F.col("own") + weight * F.exp("common"))).otherwise(F.log(weight) + F.col("common"))
    return (counted.join(map_batches(words, work, "word binary, n long, common double"), "word")
            .join(F.broadcast(sizes), "language", "left")
            .select("language", "word", "own", "n", (own - F.log(size + weight)).alias("ln")))


def score_texts(docs: DataFrame, learn, model_file: str, language=None, passes: int = PASSES) -> DataFrame:
    """Scores every row of ``docs`` with a model that has learnt from the rows where the column ``learn`` is true.

    ``language``: a column with each row's language; null, or a name of over 64 bytes, counts as one more language.
    Result, a row for each input row: ``doc_id``; ``held_out``; ``n_tokens`` (words and one end); ``n_known``, those
    that training rows hold; ``train_tokens``; ``base_score``, log10 of the text's probability under word counts with
    one added to each; ``score``, log10 of its probability under the subword lattice. Null texts count as empty.
    Without training rows the vocabulary's own scores are used.
    """
    spark = docs.sparkSession
    language = F.lit("") if language is None else language.cast("string")
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.when(F.octet_length(language) <= LONGEST_FREQUENT, language).otherwise("").alias("language"))
    counted = stored(count_words(rows), "language_words")
    words = stored(counted.groupBy("word").agg(F.sum("own").alias("n")), "word_counts")
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    space = math.log10(total + distinct + 1)
    scored = stored(_word_scores(counted, words, read_pieces(model_file), total, distinct, passes), "word_scores")
    frequent = (F.col("own") * FREQUENT >= total) & (F.col("own") > 0) & (F.octet_length("word") <= LONGEST_FREQUENT)
    held: defaultdict[str, dict] = defaultdict(dict)
    for r in scored.where(frequent).toLocalIterator():
        own = TEXT_WEIGHT * math.exp(r.ln)
        held[r.language][bytes(r.word)] = (math.log10(r.n + 1) - space, math.log(TEXT_WEIGHT) + r.ln, own,
                                           math.lgamma(own + 1))
    known = spark.sparkContext.broadcast(dict(held))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over a text's frequent words, and one for each of its other words."""
        lgamma = math.lgamma
        for batch in slices(batches, "text"):
            place, word, times, sums = [], [], [], []
            for i, (text, lang) in enumerate(zip(raw_texts(batch), batch.column("language").to_pylist(), strict=True)):
                held = known.value.get(lang, {})
                n_known, tokens, base, score = 0, 0, 0.0, 0.0
                for w, k in Counter(_tokens(text)).items():
                    tokens += k
                    if w in held:
                        plain, first, own, start = held[w]
                        n_known += k
                        base += plain * k
                        score += first if k == 1 else first + lgamma(own + k) - start
                    else:
                        place.append(i)
                        word.append(w)
                        times.append(k)
                        sums.append((None, None, None))
                place.append(i)
                word.append(None)
                times.append(tokens)
                sums.append((n_known, base, score + lgamma(TEXT_WEIGHT) - lgamma(TEXT_WEIGHT + tokens)))
            at = pa.array(place, pa.int32())
            n_known, base, score = zip(*sums, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("doc_id", "learn", "row", "language")),
                 pa.array(word, pa.binary()), pa.array(times, pa.int64()),
                 pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                names=["doc_id", "learn", "row", "language", "word", "times", "n_known", "base_score", "ln"])

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    parts = stored(map_batches(numbered, look_up,
                               f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, learn boolean, row long, "
                               "language string, word binary, times long, n_known long, base_score double, ln double"),
                   "text_parts")
    times, own = F.col("times"), F.lit(TEXT_WEIGHT) * F.exp("ln")
    again = F.when(times > 1, F.aggregate(F.sequence(F.lit(1).cast("long"), times - 1), F.lit(0.0),
                                          lambda s, i: s + F.log(own + i))).otherwise(0.0)
    rare = (parts.where("word is not null").select("row", "language", "word", "times")
            .join(scored.where(~frequent), ["language", "word"])
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare_known"),
                                F.sum(times * (F.log10(F.col("n") + 1) - space)).alias("rare_base"),
                                F.sum(math.log(TEXT_WEIGHT) + F.col("ln") + again).alias("rare_ln")))
    return (parts.where("word is null").join(rare, "row", "left")
            .select("doc_id", (~F.col("learn")).alias("held_out"), times.alias("n_tokens"),
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
                    ((F.col("ln") + F.coalesce("rare_ln", F.lit(0.0))) / math.log(10)).alias("score")))
