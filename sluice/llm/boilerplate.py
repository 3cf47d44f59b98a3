"""Lines that many sites share, and texts without them.

Navigation, cookie and copyright lines stand on many sites; a quoted line stands on few. The number of distinct sites
of each line is estimated with HyperLogLog sketches, which merge before and after the shuffle. Only lines whose
estimate is close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored

#: A line is boilerplate from so many sites on.
FEWEST_SITES = 10
#: Shorter lines (in words) say too little to be boilerplate.
FEWEST_WORDS = 3
#: Scripts that put no spaces between words, and how many of their letters say as much as ``FEWEST_WORDS`` words.
UNSPACED = {r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}": 6,
            r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}": 12}
#: Base-2 logarithm of a sketch's registers; the estimate's standard error is 1.04 / sqrt(2 ** 10), about 3 %.
SKETCH_SIZE = 10
#: Relative distance from the threshold within which lines are counted exactly, over four standard errors.
UNSURE = 0.15


def line_key(line: Column) -> Column:
    """128 bits, so that different lines of even a huge corpus don't meet."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def _counts(line: Column) -> Column:
    enough = line.rlike(rf"[^\x20\x09-\x0D]+([\x20\x09-\x0D]+[^\x20\x09-\x0D]+){{{FEWEST_WORDS - 1}}}")
    for script, letters in UNSPACED.items():
        enough = enough | line.rlike(rf"^(?:[^{script}]*+[{script}]){{{letters}}}")
    return enough


def shared_lines(lines: DataFrame, fewest_sites: int = FEWEST_SITES) -> DataFrame:
    """``key`` and ``n_sites`` of the lines on ``fewest_sites`` sites or more; ``lines`` (stored) has ``key`` and ``site``.

    ``n_sites`` is exact near the threshold and an estimate above.
    """
    estimates = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("n_sites"))
    low, high = int(fewest_sites * (1 - UNSURE)), fewest_sites * (1 + UNSURE)
    spread = stored(estimates.where(F.col("n_sites") >= low), "line_spread")
    unsure = spread.where(F.col("n_sites") <= high).select("key")
    exact = (lines.join(unsure, "key", "left_semi").groupBy("key").agg(F.count_distinct("site").alias("n_sites"))
             .where(F.col("n_sites") >= fewest_sites))
    return exact.unionByName(spread.where(F.col("n_sites") > high))


def without_boilerplate(docs: DataFrame, site: str = "source", fewest_sites: int = FEWEST_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and the column ``lines_removed`` (replaced if present).

    Rows stay even if no line is left; null texts stay null. Rows without a site don't count towards a line's sites.
    """
    names = [c for c in docs.columns if c != "lines_removed"]
    own = {c: f"column_{i}" for i, c in enumerate(names)}  # no clash with the columns made here
    rows = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in own.items()])
    text = F.col(own["text"])
    lines = (rows.select(F.col(own["doc_id"]).alias("doc"), F.col(own[site]).cast("string").alias("site"),
                         F.explode(F.split(text, "\n", -1)).alias("line")).where(_counts(F.col("line")))
             .select("doc", "site", line_key(F.col("line")).alias("key")))
    lines = stored(lines, "line_keys")
    gone = (lines.join(shared_lines(lines.where("site is not null"), fewest_sites), "key")
            .groupBy("doc").agg(F.collect_set("key").alias("lines_gone")))
    left = F.when(F.col("lines_gone").isNotNull(),
                  F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains("lines_gone", line_key(line))))
    removed = F.size(F.split(text, "\n", -1)) - F.size("lines_left")
    return (rows.join(gone, F.col(own["doc_id"]).eqNullSafe(F.col("doc")), "left").withColumn("lines_left", left)
            .withColumn("lines_removed", F.when(F.col("lines_left").isNotNull(), removed).otherwise(0).cast("long"))
            .withColumn(own["text"], F.when(F.col("lines_removed") > 0, F.array_join("lines_left", "\n")).otherwise(text))
            .select(*own.values(), "lines_removed").toDF(*names, "lines_removed"))
