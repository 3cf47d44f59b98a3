"""Importance weights against a version that spells every word sequence; the texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from sluice.llm.ranking import numbered
from sluice.llm.resampling import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, score string"


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_version(rows, target, percent):
    held, wanted = Counter(), Counter()
    for _, text in rows:
        held.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    held_n, wanted_n = held.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * held_n / ((held[b] + 1) * wanted_n))) for b in held}
    out, drawable = [], []
    for i, text in rows:
        n, own = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain.get, own))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(own), weight, score, None])
        if n >= 20:
            drawable.append(out[-1])
    drawable.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(drawable[:percent * len(drawable) // 100], 1):
        row[4] = place
    return out


def in_order(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_weights_scores_and_sample(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gAmma", "ÄÖ", "äö", "한국", "x1", "İ", "a" * 70, "b" * 700, "é" * 5000, "z"]
    gaps = [" ", "\n", "-", "\x00", "_", ", "]

    def text():
        return "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([0, 1, 2, 19, 20, 21, 60])))

    rows = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "\n \x00"), (None, "z " * 30), (5, "z " * 25), (5, "z " * 25)]
    target = ["Alpha beta beta x1", "x1 beta beta", None, ""]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA).repartition(4)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    assert in_order(resample(docs, benchmark, percent=30).collect()) == in_order(plain_version(rows, target, 30))


def test_nothing_to_draw_from_or_towards(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).collect() == []
    made = resample(spark.createDataFrame([(1, "z " * 20, 0, "")], SCHEMA), empty, percent=100).collect()
    assert (made[0].n_features, made[0]["rank"]) == (57, 1)


def test_rows_are_numbered_across_tasks(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    made = numbered(rows, [F.desc("v")], "place").collect()
    assert sorted((r.place, r.v) for r in made) == [(i + 1, 4999 - i) for i in range(5000)]
