"""Turns raw documents into token ids for training, in five stages.

Every stage takes (spark, docs, folder) and returns what it keeps; `folder` has the other tables that a
stage needs. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwise.llm import byte_pairs, contamination, near_duplicates, quality_rules, repeated_lines
from planwise.llm.text_arrays import free_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that neither the fixed limits nor the rules learned from labels reject."""
    return quality_rules.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document has too; `n_chars` follows the text."""
    removed = free_name(docs, "_removed")
    left = repeated_lines.without_repeated_lines(docs, removed=removed)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item in them."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang, and each text's token count and ids, which are checked by decoding them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(spark, path))
    coded = byte_pairs.with_tokens(docs.select("doc_id", "source", "lang", "text"), coder, name="tokens")
    same = F.col("tokens.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "source", "lang", "tokens.n_tokens", "tokens.ids", same.alias("decodes"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each written to the shared checkpoint folder and read again by the next."""
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
