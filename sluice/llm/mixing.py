"""Mixing sources to target weights, with a limit on how often a source is repeated.

Each source gets words in proportion to its weight. A source that would be repeated more often than allowed is clamped
there, and what it leaves goes to the others by weight, until none is above its limit. A source's words then come from
whole repetitions of all its documents and one more, partial, repetition in a seeded order that ends at the target. Only
column expressions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"
#: Documents of a source are dealt over so many parts by a hash, so that a large source has no common key.
PARTS = 1 << 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty. Long texts need no list of their words."""
    each_as_one = F.regexp_replace(text, WORD, "x")
    return F.coalesce(F.octet_length(F.translate(each_as_one, SPACES, "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``; stored) with ``target``.

    Targets add up to ``total_share`` times all sizes, or to less if even ``most_epochs`` of every source aren't enough.
    Null or negative weights count as 0. Each round sends one row of sums to the driver.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    most = most_epochs * F.col("source_size")
    wanted = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1  # words for each unit of weight; sources at their limit
    while True:
        above = weight * level > most
        sums = sources.agg(F.count_if(above).alias("clamped"), F.sum(F.when(above, most)).alias("held"),
                           F.sum(F.when(~above, weight)).alias("weight")).first()
        if sums.clamped == clamped or not sums.weight:
            break
        clamped = sums.clamped
        level = max(level, (wanted - (sums.held or 0)) / sums.weight)
    return sources.withColumn("target", F.least(most, weight * level))


def mix(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, most_epochs: float = 2, seed: int = 42) -> DataFrame:
    """For each row ``doc_id``, ``size``, ``source_size``, ``target`` (both of its source) and ``taken``, all in words.

    ``weights`` has one row for each ``source``, which may be null; sources without one aren't taken. ``taken`` is
    ``size`` times the whole repetitions, and in the last one as much as is still missing: all of a document, nothing,
    or, for one document of each source, its first words. So a source's words add up to its target, rounded. Null texts
    count as empty. Equal rows can't be told apart, so which of them is repeated more often is open; otherwise every run
    takes the same.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"))
                  .withColumn("part", F.pmod("draw", F.lit(PARTS))), "sizes")
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "part_sizes")
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    known = weights.select(F.col("source").alias("weighed"), "weight")
    sources = stored(sources.join(known, F.col("source").eqNullSafe(F.col("weighed")), "left").drop("weighed"), "sources")
    targets = stored(source_targets(sources, total_share, most_epochs), "targets")

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    missing = F.round("target").cast("long") - whole * F.col("source_size")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # at most PARTS rows
    quotas = (parts.withColumn("earlier", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
              .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "earlier"))
    same = F.col("source").eqNullSafe(F.col("of"))
    quotas = quotas.join(targets.withColumnRenamed("source", "in"), F.col("of").eqNullSafe(F.col("in"))).select(
        "of", "of_part", "source_size", "target", whole.alias("whole"), (missing - F.col("earlier")).alias("left"))
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = F.greatest(F.least("size", F.col("left") - F.coalesce("passed", F.lit(0))), F.lit(0))
    return (rows.withColumn("passed", F.sum("size").over(within))
            .join(quotas, same & (F.col("part") == F.col("of_part")))
            .select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + last).cast("long").alias("taken")))


def repeated_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mix: ``doc_id``, ``copy`` (1, 2, ...) and ``text``; the last copy may hold the first words only.

    ``mixed`` is the result of ``mix`` for the same documents, whose ids must be unique here.
    """
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    copies = mixed.where("taken > 0").select(
        "doc_id", "size", "taken", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")).alias("copy"))
    return (docs.select("doc_id", "text").join(copies, "doc_id")
            .select("doc_id", "copy", F.when(words < F.col("size"), first_words).otherwise(F.col("text")).alias("text")))
