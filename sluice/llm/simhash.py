"""Near-duplicate texts by SimHash fingerprints.

A fingerprint bit tells whether most of a text's shingles hash to a 1 there. Texts are linked if their fingerprints
differ in few bits. To find links without comparing all pairs, the 64 bits are cut into parts. If two fingerprints
differ in at most d bits and each part i allows t_i of them, with the t_i + 1 adding up to d + 1, then some part
differs in at most its t_i bits. Bits that tend to agree share a part, and the t_i are those with the least expected
work, so parts may allow different numbers of bits or none at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import lowered_words, map_batches, raw_texts, slices
from sluice.llm.components import components
from sluice.llm.tables import stored

SHINGLE = 4
MOST_BITS = 4
SEED = 42
BITS = 64
#: Time to move one key to its task, in comparisons of two fingerprints.
KEY_COST = 200
#: A part's value that so many fingerprints share is dealt out to several tasks, block against block.
BLOCK = 20_000
#: There are never more such values than this, as a value needs that share of all keys.
MOST_SHARED = 50_000
ROWS_AT_ONCE = 1 << 20


def fingerprint(words: list[bytes], shingle: int = SHINGLE) -> int:
    """0 without words; with fewer words than a shingle has, all of them form one."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        digest = xxhash.xxh64_intdigest
        starts = [0, *(end + 1 for end in ends)]
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])]
    values = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(values[i:i + 65536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(values), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print`` (a signed long) of each row; null texts count as empty."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(lowered_words(text), shingle) for text in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "print"])

    rows = docs.select("doc_id", "text")
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column("print").to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS + 1), pa.int32()),
                                          pa.array(np.append(total.ravel(), n))], names=["at", "n"])

    found = np.zeros(BITS * BITS + 1)
    for row in map_batches(prints.select("print"), work, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
        found[row.at] = row.n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of similar size, each filled with what correlates most with its members."""
    mean = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def plan_parts(n: int, together: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[list[int], int]]:
    """Groups of bits, each with the number of bits that may differ there, of the least expected work.

    The chance that two fingerprints differ in at most t bits of a group follows from how often each bit is set.
    """
    mean = np.diag(together) / max(n, 1)
    differs = 2 * mean * (1 - mean)
    best = (np.inf, [])
    for parts in range(1, most_bits + 2):
        plans = {0: (0.0, [])}  # by the sum of t + 1 so far
        for group in group_bits(together, n, parts):
            chance = np.zeros(most_bits + 2)
            chance[0] = 1
            for bit in group:
                chance[1:] = chance[1:] * (1 - differs[bit]) + chance[:-1] * differs[bit]
                chance[0] *= 1 - differs[bit]
            keys, costs = 0.0, [0.0]
            for t in range(most_bits + 1):
                keys += np.prod([(len(group) - i) / (i + 1) for i in range(t)])
                costs.append(n * keys * KEY_COST + n * n * chance[:t + 1].sum())
            longer = {}
            for used, (cost, chosen) in plans.items():
                for more, own in enumerate(costs[:most_bits + 2 - used]):
                    if cost + own < longer.get(used + more, (np.inf,))[0]:
                        longer[used + more] = (cost + own, [*chosen, (group, more - 1)])
            plans = longer
        best = min(best, plans[most_bits + 1], key=lambda plan: plan[0])
    return [(group, t) for group, t in best[1] if t >= 0]


def _keys(parts: list[tuple[list[int], int]]):
    """For fingerprints, their keys: part and value, and whether the value has bits changed (a probe) or not."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for number, (group, t) in enumerate(parts):
                mask = np.uint64(sum(1 << b for b in group))
                values = (prints.view(np.uint64) & mask).view(np.int64)
                for changed in range(t + 1):
                    for bits in combinations(group, changed):
                        flip = np.uint64(sum(1 << b for b in bits))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(prints), number, np.int32)),
                             pa.array((values.view(np.uint64) ^ flip).view(np.int64)),
                             pa.array(np.full(len(prints), changed > 0)), pa.array(prints)],
                            names=["part", "value", "probe", "print"])

    return work


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    other = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[other], nodes[root[other]]


def _compare(most_bits: int):
    """Links within runs of equal keys; rows come sorted by key, with plain values before probes."""

    def links(keys: np.ndarray, probe: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        end = np.repeat(np.append(run[1:], len(keys)), np.diff(np.append(run, len(keys))))
        rows = np.flatnonzero(~probe & (end - np.arange(len(keys)) > 1))
        found, held, step = [], 0, 1
        while len(rows):
            near = np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits
            if near.any():
                found.append((prints[rows[near]], prints[rows[near] + step]))
                held += int(near.sum())
                if held > ROWS_AT_ONCE:
                    found = [_forest(*map(np.concatenate, zip(*found)))]
                    held = 0
            step += 1
            rows = rows[rows + step < end[rows]]
        return _forest(*map(np.concatenate, zip(*found))) if found else (prints[:0], prints[:0])

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        n = 0

        def flush(last: bool):
            keys = np.concatenate([h[0] for h in held])
            probe, prints = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            cut = len(keys) if last else int(np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))[-1])
            held[:] = [(keys[cut:], probe[cut:], prints[cut:])]
            a, b = links(keys[:cut], probe[:cut], prints[:cut]) if cut else (prints[:0], prints[:0])
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("part", "value", "blocks")])
            held.append((keys, batch.column("probe").to_numpy(zero_copy_only=False),
                         batch.column("print").to_numpy().view(np.uint64)))
            n += len(keys)
            if n > ROWS_AT_ONCE:
                yield flush(False)
                n = 0
        if held:
            yield flush(True)

    return work


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a`` and ``b``: links that connect the same fingerprints as all pairs within ``most_bits`` would.

    ``prints`` is stored and has distinct values in ``print``. No value of a part meets all its fingerprints in one
    task if they are many: they form blocks, and each pair of blocks is a task of its own.
    """
    n, together = bit_statistics(prints)
    keys = map_batches(prints.select("print"), _keys(plan_parts(n, together, most_bits)),
                       "part int, value long, probe boolean, print long")
    least = max(BLOCK, n * (most_bits + 1) // MOST_SHARED)
    shared = (keys.where("not probe").groupBy("part", "value").count().where(F.col("count") > least)
              .select("part", "value", F.ceil(F.col("count") / least).cast("int").alias("of")))
    own = F.pmod(F.xxhash64("print"), F.col("of")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("of") - 1),
                        lambda other: F.least(own, other) * F.col("of") + F.greatest(own, other))
    dealt = (keys.join(F.broadcast(shared), ["part", "value"], "left")  # at most MOST_SHARED rows
             .withColumn("blocks", F.explode(F.when(F.col("of").isNull(), F.array(F.lit(0))).otherwise(pairs))))
    ordered = (dealt.repartition("part", "value", "blocks").sortWithinPartitions("part", "value", "blocks", "probe")
               .select("part", "value", "blocks", "probe", "print"))
    return map_batches(ordered, _compare(most_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """For each row ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    The latter is the smallest ``doc_id`` that can be reached over links, the own one included.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(links(prints, most_bits))
    rooted = (prints.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("print", "component_id")
    return (rows.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
