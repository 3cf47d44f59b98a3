"""Passages that repeat across or within documents, and texts with only their first occurrence left.

A window is ``WINDOW`` consecutive words. Every window holds the 8-word phrase of the smallest hash in it, its seed, so
equal windows have equal seeds. A first pass over the texts counts seeds; a second sends the text around each seed that
may recur, a segment of at most 32 words, to the task of that seed. There segments are searched for recurring windows:
those found twice are compiled into an Aho-Corasick automaton whose letters stand for words, and all segments of the
task stream through it. Every occurrence but the first, by document and position, is covered.

Many copies of a passage don't meet in one task: each task of the second pass sends equal segments once and settles the
others itself, and around seeds that are very frequent single windows are sent, so only equal windows meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, raw_texts, slices
from sluice.llm.tables import stored

# A place is (id, content, first word, end), with the id as ``_in_order`` gives it.
WINDOW = 20
SEED_WORDS = 8
#: Seeds are counted by the last bits of their hash, so the map of recurring ones that every worker gets has at most
#: 2 ** 28 bits (32 MB). Chance meetings there only send segments that recur nowhere.
MOST_SLOT_BITS = 28
BLOCK_BITS = 15
#: A seed is very frequent from so many occurrences on, and from this share of all.
FREQUENT, FREQUENT_SHARE = 2_000, 1 / 50_000
SEGMENTS_AT_ONCE = 100_000
#: Characters that may stand for words: those of Unicode without surrogates and NUL.
MOST_LETTERS = 0x110000 - 0x800 - 1


def _in_order(doc_id) -> tuple:
    """Ids that can be compared with each other, null after all others."""
    return doc_id is None, doc_id


def _segments(split: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """For consecutive windows with a common seed: text, first window, end of the last window, and the seed's hash."""
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    digest = xxhash.xxh64_intdigest
    words = np.fromiter((digest(w) for own in split for w in own), np.uint64, int(sizes.sum()))
    none = np.zeros(0, np.int64)
    if len(words) < WINDOW:
        return none, none, none, none.view(np.uint64)
    seeds = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for j in range(SEED_WORDS):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(seeds)]
    seeds ^= seeds >> np.uint64(29)
    seeds *= np.uint64(0xBF58476D1CE4E5B9)
    seeds ^= seeds >> np.uint64(32)
    n = len(words) - WINDOW + 1
    least, at = seeds[:n].copy(), np.arange(n)
    for j in range(1, WINDOW - SEED_WORDS + 1):
        other = seeds[j:j + n]
        lower = other < least  # the first of equal ones stays
        least[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + j
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(split)), sizes)[:n]
    inside = np.flatnonzero(np.arange(n) + WINDOW <= (starts + sizes)[text])
    if not len(inside):
        return none, none, none, none.view(np.uint64)
    new = np.append(True, (at[inside[1:]] != at[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]]))
    first = inside[new]
    last = inside[np.append(new[1:], True)]
    return text[first], first - starts[text[first]], last - starts[text[first]] + WINDOW, least[first]


def _recurring(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bit map of the slots met twice or more, and the very frequent slots."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16_000_000):
            seeds = _segments([text.split() for text in raw_texts(batch)])[3]
            slots, n = np.unique(seeds & np.uint64((1 << MOST_SLOT_BITS) - 1), return_counts=True)
            slots = slots.astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(slots >> BLOCK_BITS), pa.array(slots & (1 << BLOCK_BITS) - 1),
                                              pa.array(n.astype(np.int32))], names=["block", "slot", "n"])

    def to_maps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        for batch in batches:
            blocks, slots = (batch.column(c).to_numpy() for c in ("block", "slot"))
            for block in np.unique(blocks):
                held = maps.setdefault(int(block), np.zeros(1 << BLOCK_BITS, bool))
                held[slots[blocks == block]] = True
        yield pa.RecordBatch.from_arrays([pa.array([*maps], pa.int32()),
                                          pa.array([np.packbits(m).tobytes() for m in maps.values()], pa.binary())],
                                         names=["block", "bits"])

    counts = stored(map_batches(docs.select("text"), count, "block int, slot int, n int").repartition("block")
                    .groupBy("block", "slot").agg(F.sum("n").alias("n")).where("n > 1"), "recurring_seeds")
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = max(FREQUENT, int(total * FREQUENT_SHARE))
    frequent = [r.block << BLOCK_BITS | r.slot for r in counts.where(F.col("n") > least).collect()]  # at most 1 / share
    bits = np.zeros((1 << MOST_SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    maps = map_batches(counts.select("block", "slot").repartition("block"), to_maps, "block int, bits binary")
    for row in maps.toLocalIterator():  # together at most as large as ``bits``
        bits[row.block] |= np.frombuffer(row.bits, np.uint8)
    return bits.ravel(), np.array(sorted(frequent), np.int64)


def _spelling(words: list[bytes], most_letters: int) -> tuple[dict[bytes, str], int]:
    """Letters for each of the different ``words``, and how many each has.

    That is one, or two where there are more words than letters. Second letters are never first ones, so a search can't
    begin within a word.
    """
    def letter(n: int) -> str:
        return chr(n + 1 if n + 1 < 0xD800 else n + 0x801)

    if len(words) <= most_letters:
        return {word: letter(n) for n, word in enumerate(words)}, 1
    half = most_letters // 2
    return {word: letter(n // half) + letter(half + n % half) for n, word in enumerate(words)}, 2


def _find(occurrences: list[tuple], contents: list[bytes], most_letters: int = MOST_LETTERS) -> Iterator[tuple]:
    """Windows of ``contents`` that occur at an earlier of ``occurrences`` too, as (occurrence, offset).

    Contents are distinct and in the order of their occurrences.
    """
    split = [content.split(b" ") for content in contents]
    letters, width = _spelling([*{word: None for words in split for word in words}], most_letters)
    spelled = ["".join(map(letters.__getitem__, words)) for words in split]
    del split, letters
    size = WINDOW * width
    first: dict[str, tuple] = {}
    again = set()
    for text, (*document, start, _) in zip(spelled, occurrences, strict=True):
        for i in range(len(text) // width - WINDOW + 1):
            window = text[i * width:i * width + size]
            place = (*document, start + i)
            held = first.setdefault(window, place)
            if held != place:
                again.add(window)
                if place < held:
                    first[window] = place
    if not again:
        return
    automaton = ahocorasick.Automaton()
    for window in again:
        automaton.add_word(window, first[window])
    automaton.make_automaton()
    for text, occurrence in zip(spelled, occurrences, strict=True):
        *document, start, _ = occurrence
        for end, place in automaton.iter(text):
            offset = (end + 1) // width - WINDOW
            if place != (*document, start + offset):
                yield occurrence, offset


def _covered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` and the word ranges (``start``, ``stop``) that repeat an earlier occurrence."""
    bits, frequent = _recurring(docs)
    sent = docs.sparkSession.sparkContext.broadcast((bits, frequent))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["seed", "doc_id", "content", "start", "stop", "words"]

    def batch_of(rows: list[tuple], like: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * len(names)
        columns[1] = [doc_id for _, doc_id in columns[1]]
        kinds = (pa.int64(), like, pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, often = sent.value
        for batch in slices(batches, "text", 16_000_000):
            split = [text.split() for text in raw_texts(batch)]
            text, start, stop, seed = _segments(split)
            slot = (seed & np.uint64((1 << MOST_SLOT_BITS) - 1)).astype(np.int64)
            on = (held[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)
            single = np.isin(slot[on], often)
            ids, contents = [*map(_in_order, batch.column("doc_id").to_pylist())], batch.column("content").to_pylist()
            first: dict[bytes, tuple] = {}
            rows, own, joined, ends = [], None, b"", []
            for t, a, b, key, alone in zip(*(x[on].tolist() for x in (text, start, stop, seed.view(np.int64))),
                                           single.tolist(), strict=True):
                if t != own:
                    own, joined = t, b" ".join(split[t])
                    ends = [-1, *accumulate(map(len, split[t]), lambda end, n: end + 1 + n)]
                for c, d in ((i, i + WINDOW) for i in range(a, b - WINDOW + 1)) if alone else ((a, b),):
                    words = joined[ends[c] + 1:ends[d]]
                    place = (ids[t], contents[t], c, d)
                    if alone:
                        key = xxhash.xxh64_intdigest(words) - (1 << 63)
                    before = first.setdefault(words, (place, key))[0]
                    if before != place:  # the later one repeats the earlier
                        if place < before:
                            first[words] = place, key
                            place = before
                        rows.append((hash(place[1:]), *place, None))
            rows += [(key, *place, words) for words, (place, key) in first.items()]
            yield batch_of(rows, batch.column("doc_id").type)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, tuple] = {}  # segments that share their seed with different ones
        own: dict[bytes, tuple] = {}  # those of the current seed
        seed = like = None

        def found() -> pa.RecordBatch:
            rows = [(0, *occurrence[:2], occurrence[2] + i, occurrence[2] + i + WINDOW, None)
                    for occurrence, i in _find([*first.values()], [*first])]
            first.clear()
            return batch_of(rows, like)

        for batch in batches:
            like = batch.column("doc_id").type
            rows = []
            for key, doc_id, *place, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = (_in_order(doc_id), *place)
                if words is None:
                    rows.append((key, *place, None))
                    continue
                if key != seed:
                    if len(own) > 1:  # a segment alone with its seed shares no window with another
                        first.update(own)
                    own.clear()
                    seed = key
                    if len(first) > SEGMENTS_AT_ONCE:
                        yield found()
                if own.setdefault(words, place) != place:  # rows come in order
                    rows.append((key, *place, None))
            yield batch_of(rows, like)
        if len(own) > 1:
            first.update(own)
        if first:
            yield found()

    schema = f"seed long, doc_id {id_type}, content long, start int, stop int, words binary"
    ordered = (map_batches(docs, send, schema).repartition("seed")
               .sortWithinPartitions("seed", F.asc_nulls_last("doc_id"), "content", "start"))
    return map_batches(ordered, search, schema).select("doc_id", "content", "start", "stop")


def without_repeats(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    Words lie between ASCII white space. A word goes if a window over it equals one that starts earlier: in a smaller
    ``doc_id``, or before it in the same document. A null ``doc_id`` comes after all others. Rows with the same id (or
    both without one) and the same text are one document; of different texts with the same id, the order is fixed but
    arbitrary. Null texts count as empty.
    """
    rows = docs.select("doc_id", "text").withColumn("content", F.xxhash64("text"))
    covered = (_covered(rows).groupBy(F.col("doc_id").alias("covered_id"), F.col("content").alias("covered_content"))
               .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, ranges in zip(raw_texts(batch), batch.column("ranges").to_pylist(), strict=True):
                words, left, at = text.split(), [], 0
                for r in ranges or ():
                    left += words[at:r["start"]]
                    at = max(at, r["stop"])
                left += words[at:]
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("covered_id")) & F.col("content").eqNullSafe(F.col("covered_content"))
    return map_batches(rows.join(covered, same, "left").select("doc_id", "text", "ranges"), cut,
                       f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
