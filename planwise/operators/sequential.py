"""Period-by-period recursions per material, written as window aggregates.

Both recursions below have closed forms in running sums, minima and maxima over a material's
periods, so they run as ordinary Spark windows (one partition per material, its periods in order)
instead of per-material Python loops.

* Lost-sales projection: inv_t = max(0, inv_{t-1} + p_t - s_t). With S_t = inv_0 + sum of
  (p - s) up to t, inv_t = S_t - min(0, min_{k<=t} S_k).
* First-expiry-first-out consumption: batches are consumed and expire in the same order (expiry,
  then batch code), so the state is one pointer P into the cumulative stock. With E_t = stock
  expiring before period t starts, d_t = demand, D_t = cumulative demand and Q = total stock:
  P_t = min(Q, D_t + max(0, max_{k<=t}(E_k - D_{k-1}))); expired_t = max(0, E_t - P_{t-1}),
  consumed_t = P_t - max(P_{t-1}, E_t), remaining_t = Q - P_t.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.calendar import CurrentPeriod

KEYS = ["material_id", "fiscal_year", "fiscal_period"]


def _future_periods(projection: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Projection rows from the current period on, non-NULL materials, one row per key (summed)."""
    return (
        projection.filter((F.col("first_day_of_period") >= cur.first_day) & F.col("material_id").isNotNull())
        .groupBy(*KEYS)
        .agg(
            F.min("first_day_of_period").alias("first_day_of_period"),
            F.sum("production_forecast").alias("production_forecast"),
            F.sum("sales_forecast").alias("sales_forecast"),
            F.sum(F.when(F.col("first_day_of_period") == cur.first_day, F.col("starting_inventory"))).alias("opening"),
        )
    )


def constrained_inventory_projection(projection: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Forecast inventory that never goes below zero; demand beyond available stock is lost sales."""
    rows = _future_periods(projection, cur)
    per_material = Window.partitionBy("material_id")
    ordered = per_material.orderBy("fiscal_year", "fiscal_period")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("production_forecast") - F.col("sales_forecast")
    rows = rows.withColumn("inv0", F.coalesce(F.max("opening").over(per_material), F.lit(0)))
    rows = rows.withColumn("level", F.col("inv0") + F.sum(x).over(upto))
    rows = rows.withColumn("inventory", F.col("level") - F.least(F.lit(0), F.min("level").over(upto)))
    prev = F.coalesce(F.lag("inventory").over(ordered), F.col("inv0"))
    avail = prev + F.col("production_forecast")
    out = rows.select(
        *KEYS,
        "production_forecast",
        "sales_forecast",
        "inventory",
        F.greatest(F.lit(0), F.col("sales_forecast") - avail).alias("lost_sales"),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, production_forecast decimal(38,4), "
            "sales_forecast decimal(38,4), inventory decimal(38,4), lost_sales decimal(38,4)",
        )
    )


def fefo_batch_consumption(projection: DataFrame, batches: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Forecast demand consumed from current batches first-expiry-first-out; what expires unused per period.

    Batches are summed per (material, expiry) first, so a material's window holds at most its distinct
    expiry dates plus its periods, however many batch rows it has.
    """
    stock = (
        batches.filter(
            (F.col("si_date") == cur.first_day)
            & (F.col("unrestricted") > 0)
            & F.col("shell_life_exp_date").isNotNull()
        )
        .groupBy("material_id", F.col("shell_life_exp_date").alias("d"))
        .agg(F.sum("unrestricted").cast("decimal(38,4)").alias("q"))
    )
    periods = _future_periods(projection, cur).select(
        *KEYS,
        F.col("first_day_of_period").alias("d"),
        F.greatest(F.lit(0), F.col("sales_forecast")).alias("demand"),
    )
    # One event sequence per material: periods before batches on the same day (expiry strictly before).
    events = stock.select(
        "material_id",
        "d",
        F.lit(1).alias("kind"),
        "q",
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit(None).cast("int").alias("fiscal_period"),
        F.lit(None).cast("decimal(38,4)").alias("demand"),
    ).unionByName(periods.withColumn("kind", F.lit(0)).withColumn("q", F.lit(0).cast("decimal(38,4)")))
    per_material = Window.partitionBy("material_id")
    in_order = per_material.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("expired_before", F.sum("q").over(in_order)).withColumn(
        "total", F.sum("q").over(per_material)
    )
    rows = events.filter((F.col("kind") == 0) & (F.col("total") > 0))
    ordered = per_material.orderBy("d")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("D", F.sum("demand").over(upto))
    rows = rows.withColumn("gap", F.col("expired_before") - (F.col("D") - F.col("demand")))
    rows = rows.withColumn(
        "P", F.least(F.col("total"), F.col("D") + F.greatest(F.lit(0), F.max("gap").over(upto)))
    )
    prev = F.coalesce(F.lag("P").over(ordered), F.lit(0))
    out = rows.select(
        *KEYS,
        "demand",
        (F.col("P") - F.greatest(prev, F.col("expired_before"))).alias("consumed"),
        F.greatest(F.lit(0), F.col("expired_before") - prev).alias("expired_qty"),
        (F.col("total") - F.col("P")).alias("remaining"),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, demand decimal(38,4), consumed decimal(38,4), "
            "expired_qty decimal(38,4), remaining decimal(38,4)",
        )
    )
