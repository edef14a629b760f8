"""The corpus jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planwise.llm import (
    byte_pairs,
    contamination,
    near_duplicates,
    overlap_join,
    page_language,
    quality_network,
    quality_rules,
    repeated_lines,
    sharding,
)
from planwise.llm.checkpoints import saved

#: Shards of equal weight that documents are dealt over.
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A fixed fold of a document: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that another document keeps, and how many lines went."""
    return repeated_lines.without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard by its id alone, and where it goes when one more shard is added."""
    return sharding.assign_shards(_table(spark, folder, "documents"), "doc_id", "text", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is good, learned from labels outside a held-out quarter."""
    labels = _table(spark, folder, "labels").where(_remainder(4) != 2)
    scored = quality_network.score_quality(_table(spark, folder, "documents"), labels)
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of exact and near duplicates, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which one."""
    return contamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(spark, path))
    return byte_pairs.with_tokens(_table(spark, folder, "documents"), coder, carry=["doc_id"]).select(
        "doc_id", "tokens.n_tokens", F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules learned from labels keep it."""
    measured = quality_rules.with_statistics(_table(spark, folder, "documents"), carry=["doc_id"])
    measured = saved(measured)
    rules = quality_rules.fit_rules(measured, _table(spark, folder, "labels"))
    counts = [f"statistics.{c}" for c in quality_rules.COUNTS[:5]]
    return quality_rules.judge(measured, rules).select("doc_id", *counts, "base_failed", "kept", "rule")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, its declaration, its address and its host."""
    return page_language.identify_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of four-word shingles, and the component that links of 85 % similarity put it in."""
    return overlap_join.linked_components(_table(spark, folder, "documents"))
