"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

They read ``documents`` (doc_id, text, lang, source), and ``labels`` or ``benchmark`` where needed. Vocabulary files lie
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (boilerplate, byte_bpe, infill, lattice_lm, leaks, licenses, mixing, quality, repeats, resampling,
                        simhash, token_counts, toxicity)
from sluice.llm.ranking import numbered
from sluice.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document how many words repeat earlier passages, and a digest of the rest."""
    return (repeats.without_repeats(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def expected_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic severity of every document, learnt from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them, picked by a checksum of the id, is held out."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return lattice_lm.score_texts(read_table(spark, tables_dir, "documents"), learn, tokenizer_file("piece_bpe_32k.model"),
                                  F.col("lang"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.summary(read_table(spark, tables_dir, "documents"))


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share, and how many were removed."""
    return (boilerplate.without_boilerplate(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "lines_removed", "text"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of subword tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    return quality.verdicts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form as a fill-in-the-middle example, with digests of the example and of the text made from it."""
    return (infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
            .select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                    F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn, in their order."""
    docs = read_table(spark, tables_dir, "documents")
    places = numbered(docs.select("source").distinct(), [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") - 1).cast("int") % 3 + 1)
    return mixing.mix(docs, places.select("source", weight.alias("weight")))


def target_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weights of every document towards the benchmark texts, and a sample drawn by them."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
