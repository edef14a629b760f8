"""Filters over documents keep columns of any name with their values."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ["_id", "_digest", "_hash", "_key", "_passages", "_statistics", "_removed", "key", "digest", "node", "found", "removed_lines"]


@pytest.mark.parametrize("stage", range(4))
def test_columns_pass_a_stage(spark, corpus, stage):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 100")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES])
    left = corpus_pipeline.STAGES[stage][1](spark, docs, folder)
    assert left.columns == docs.columns
    rows = left.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)
