"""Fingerprints and components against a plain computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from sluice.llm import simhash


def plain_fingerprint(text, k=4):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints):
    """Smallest linked print of each, by flooding over all pairs."""
    root = {}
    for start in sorted(prints):
        if start not in root:
            reached = [start]
            for x in reached:
                root[x] = start
                reached += [y for y in prints if y not in root and y not in reached and (x ^ y).bit_count() <= 4]
    return root


def made_up_prints(rng, n):
    """Random values, chains that drift a few bits a step, and one dense cluster; some bits are rarely set."""
    values = {rng.getrandbits(64) & rng.getrandbits(64) | rng.getrandbits(20) for _ in range(n)}
    for step in (1, 3, 4, 5):
        x = rng.getrandbits(64)
        for _ in range(20):
            for b in rng.sample(range(64), step):
                x ^= 1 << b
            values.add(x)
    centre = rng.getrandbits(64)
    values |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(80)}
    return values


WIDE_PARTS = [([*range(0, 22)], 1), ([*range(22, 43)], 0), ([*range(43, 64)], 1)]  # as for very many texts


@pytest.mark.parametrize("parts,block", [(None, 20_000), (WIDE_PARTS, 20_000), (None, 7), (WIDE_PARTS, 7)])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, parts, block):
    if parts:
        monkeypatch.setattr(simhash, "plan_parts", lambda *args: parts)
    monkeypatch.setattr(simhash, "BLOCK", block)  # tiny blocks: most values are dealt out
    prints = made_up_prints(random.Random(1), 500)
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "print long").persist()
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.links(rows).collect()]
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    assert root == plain_roots(prints)


def test_thresholds_cover_every_difference():
    rng = np.random.default_rng(0)
    bits = (rng.random((5000, 64)) < np.linspace(.05, .5, 64)).astype(float)
    for n in (10, 10_000, 10 ** 7, 10 ** 10):
        parts = simhash.plan_parts(n, bits.T @ bits * n / 5000)
        assert sum(t + 1 for _, t in parts) == 5
        used = [b for group, _ in parts for b in group]
        assert len(used) == len(set(used))


def test_near_duplicates(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    edited = [*base[:150], "changed", *base[151:]]
    texts = [None, "", "One two", "one TWO", " ".join(base), "\n".join(base).upper(), " ".join(edited),
             " ".join(rng.choice(words) for _ in range(100)), "\t \n", "é É"]
    rows = [(i + 3, t, "x") for i, t in enumerate(texts)] + [(7, texts[4], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    prints = {plain_fingerprint(t) for _, t, _ in rows}
    root = plain_roots(prints)
    wanted = []
    for i, t, _ in rows:
        p = plain_fingerprint(t)
        wanted.append((i, f"{p:016x}", min(j for j, u, _ in rows if root[plain_fingerprint(u)] == root[p])))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == sorted(wanted)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
