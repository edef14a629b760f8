"""Global ranking with running totals, without sorting all rows in one task.

A rank over all rows needs one total order. Rows are range-partitioned by the full sort key (value,
then tie): Spark samples the key to choose split points, so each task holds one contiguous slice of
the order of similar size, even when a large share of rows carries the same value. Ranks and running
sums are computed inside each slice in parallel, and each slice's offset (rows and value in all slices
before it) comes from a per-slice aggregate with one row per slice. Only that aggregate, whose size is
the number of shuffle partitions, is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_running_total(df: DataFrame, value: str, tie: str) -> DataFrame:
    """Adds rank (1 = greatest value, ties by `tie` ascending), running_value (sum of values up to and
    including this row in rank order) and total_value."""
    order = [F.col(value).desc(), F.col(tie).asc()]
    # Slices are numbered in order; coalescing adjacent slices keeps them contiguous. They are written
    # once with their numbers, so the ranks and the offsets below can't see different slices.
    sliced = df.repartitionByRange(*order).withColumn("_b", F.spark_partition_id()).checkpoint()
    inner = Window.partitionBy("_b").orderBy(*order)
    within = sliced.withColumn("_rn", F.row_number().over(inner)).withColumn(
        "_run", F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    stats = sliced.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy(F.col("_b")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = stats.select(
        "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(everything).alias("total_value"),
    )
    out = within.join(F.broadcast(offsets), "_b")
    return out.select(
        *df.columns,
        (F.col("_n_before") + F.col("_rn")).alias("rank"),
        (F.col("_s_before") + F.col("_run")).alias("running_value"),
        "total_value",
    )
