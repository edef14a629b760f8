"""Approximate distribution statistics for large histories: mergeable sketches, one pass, no sort.

Percentiles use Spark's quantile summaries (Greenwald-Khanna) with a rank error of at most 1/accuracy
of the group size and return values present in the data; distinct counts use HyperLogLog sketches
(DataSketches), which merge across partitions without collecting the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.analytics import completed_orders

# Rank error bound of the percentile summaries: 1/accuracy of the group size (0.01%).
PERCENTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch size; relative standard error about 0.4%.
HLL_LG_CONFIG_K = 16


def approx_cycle_time_percentiles(current_orders: DataFrame) -> DataFrame:
    """Per material: exact completed-order count and approximate median and 90th percentile cycle days."""
    q = F.percentile_approx("cycle", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = (
        completed_orders(current_orders)
        .filter(F.col("material_id").isNotNull())
        .groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("material_id", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
    )
    return conform(out, "material_id string, orders bigint, p50_days int, p90_days int")


def approx_lead_time_percentiles(lead_times: DataFrame) -> DataFrame:
    """Per material: exact line count, min and max and approximate 10th/50th/90th percentile lead time."""
    q = F.percentile_approx("planned_delivery_time", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    out = (
        lead_times.filter(F.col("material_id").isNotNull() & F.col("planned_delivery_time").isNotNull())
        .groupBy("material_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            q.alias("q"),
            F.min("planned_delivery_time").alias("min_days"),
            F.max("planned_delivery_time").alias("max_days"),
        )
        .select(
            "material_id",
            "lines",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
            "min_days",
            "max_days",
        )
    )
    return conform(out, "material_id string, lines bigint, p10 int, p50 int, p90 int, min_days int, max_days int")


def approx_release_coverage(forecast: DataFrame) -> DataFrame:
    """Per forecast release: exact row count and approximate distinct materials and markets."""
    out = forecast.groupBy(F.col("file_year").alias("release_year"), F.col("file_period").alias("release_period")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("material_id", HLL_LG_CONFIG_K)).alias("materials"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Market", HLL_LG_CONFIG_K)).alias("markets"),
    )
    return conform(out, "release_year int, release_period int, rows bigint, materials bigint, markets bigint")
