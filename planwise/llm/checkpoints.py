"""Cutting a plan's lineage through the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def saved(rows: DataFrame) -> DataFrame:
    """`rows` written once to the checkpoint folder, so that a lost executor costs no recomputation.

    The folder is the one the cluster names in ``spark.checkpoint.dir``; without it this fails.
    """
    if not rows.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like `saved`, for large rows: a compressed Parquet table in a new folder below the checkpoint folder."""
    folder = rows.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/table-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
