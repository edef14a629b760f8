"""Obsolescence: when current batch stock becomes obsolete, and the projection net of it.

A batch row counts as obsolete in a candidate period f (a period starting on or after the current
one, from `first_year` on) when at most twelve month boundaries separate f from its expiry. Rather
than pairing every row with every candidate period, each row carries a threshold month
``t = month_index(expiry) - 12`` and qualifies exactly in the candidates whose month index is at
least t. The first such candidate depends on t alone, so it is resolved once per distinct t (a set
bounded by the calendar's months) and equi-joined back: no row expansion at any scale.

Because qualification is monotone in f, a row qualifies at its batch's first period exactly when its
own first period equals the batch's, which is how rows qualifying only later are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

KEYS = ["material_id", "fiscal_year", "fiscal_period"]
OBSOLESCENCE_HORIZON_MONTHS = 12


def month_index(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c) * 12 + F.month(c) - 1


def candidate_periods(calendar: FiscalCalendar, cur: CurrentPeriod, first_year: int) -> DataFrame:
    """Periods starting on or after the current period's first day, from first_year on."""
    return (
        calendar.periods()
        .filter((F.col("first_day_of_period") >= cur.first_day) & (F.col("fiscal_year") >= first_year))
        .select("fiscal_year", "fiscal_period", "first_day_of_period", month_index("first_day_of_period").alias("mi"))
    )


def batch_obsolescence_period(
    batches: DataFrame,
    calendar: FiscalCalendar,
    cur: CurrentPeriod,
    first_year: int = 2025,
    horizon_months: int = OBSOLESCENCE_HORIZON_MONTHS,
) -> DataFrame:
    """Batch rows on hand at the current snapshot, placed in their batch's first obsolescence period."""
    rows = batches.filter(
        (F.col("si_date") == cur.first_day)
        & (F.col("unrestricted") > 0)
        & F.col("shell_life_exp_date").isNotNull()
    ).withColumn("t", month_index("shell_life_exp_date") - horizon_months)
    candidates = candidate_periods(calendar, cur, first_year)
    thresholds = rows.select("t").distinct()
    # First candidate per distinct threshold: a join of two calendar-bounded sets.
    first_for_t = (
        thresholds.join(F.broadcast(candidates), F.col("mi") >= F.col("t"))
        .groupBy("t")
        .agg(F.min(F.struct("first_day_of_period", "fiscal_year", "fiscal_period")).alias("p"))
    )
    placed = rows.join(F.broadcast(first_for_t), "t").select(
        "material_id",
        "batch",
        "unrestricted",
        "unrestricted_amount",
        "shell_life_exp_date",
        F.col("p.first_day_of_period").alias("first_day_of_period"),
        F.col("p.fiscal_year").alias("fiscal_year"),
        F.col("p.fiscal_period").alias("fiscal_period"),
    )
    batch_first = placed.groupBy("material_id", "batch").agg(F.min("first_day_of_period").alias("batch_first_day"))
    b = batch_first.select(
        F.col("material_id").alias("b_material_id"), F.col("batch").alias("b_batch"), "batch_first_day"
    )
    same_batch = placed["material_id"].eqNullSafe(b["b_material_id"]) & (placed["batch"] == b["b_batch"])
    kept = placed.join(b, same_batch).filter(F.col("first_day_of_period") == F.col("batch_first_day"))
    return cur.guard(
        conform(
            kept,
            "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, batch string, "
            "unrestricted decimal(18,3), unrestricted_amount decimal(18,2), shell_life_exp_date date",
        )
    )


def obsolescence_by_period(batch_periods: DataFrame) -> DataFrame:
    """Obsolete quantity and value per material and period, each truncated toward zero."""
    out = batch_periods.groupBy(*KEYS).agg(
        F.sum("unrestricted").cast("bigint").alias("obsolescence_qty"),
        F.sum("unrestricted_amount").cast("bigint").alias("obsolescence_amount"),
    )
    return conform(
        out,
        "material_id string, fiscal_year int, fiscal_period int, obsolescence_qty bigint, obsolescence_amount bigint",
    )


def _rows_before(n: int | None) -> Window:
    w = Window.partitionBy("material_id").orderBy(
        "fiscal_year", "fiscal_period", "first_day_of_period", "starting_inventory", "sales_plan", "sales_forecast"
    )
    return w.rowsBetween(Window.unboundedPreceding if n is None else -n, -1)


def _running() -> Window:
    return (
        Window.partitionBy("material_id")
        .orderBy("fiscal_year", "fiscal_period")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_obsolescence(projection: DataFrame, obsolescence: DataFrame) -> DataFrame:
    p = projection.select(
        *KEYS,
        "first_day_of_period",
        "starting_inventory",
        "sales_plan",
        "production_plan",
        "sales_forecast",
        "production_forecast",
        F.col("inventoy_plan").alias("inventory_units_plan"),
        F.col("inventoy_forecast").alias("inventory_units_forecast"),
    )
    return p.join(obsolescence, KEYS, "left").repartition("material_id")


def _net_inventory(cur: CurrentPeriod, prod: str, sales: str, cum_sales: str, units: str) -> Column:
    fd = F.col("first_day_of_period")
    h = F.when(
        fd >= cur.first_day,
        zero("starting_inventory")
        + F.col(prod)
        - F.col(sales)
        - zero("obsolescence_qty")
        + zero(cum_sales),
    ).otherwise(F.lit(0))
    return F.when(fd < cur.first_day, F.col(units)).otherwise(F.sum(h).over(_running()))


def _last_obs_period() -> Column:
    return F.max(F.when(F.col("obsolescence_qty").isNotNull(), F.col("fiscal_period"))).over(_rows_before(None))


OUTPUT_HEAD = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "starting_inventory decimal(38,4), sales_plan decimal(38,4), production_plan decimal(38,4), "
    "inventoy_plan decimal(38,4), sales_forecast decimal(38,4), production_forecast decimal(38,4), "
    "inventoy_forecast decimal(38,4), last_obs_period int"
)


def inventory_with_obsolescence(
    projection: DataFrame,
    obsolescence: DataFrame,
    cur: CurrentPeriod,
    horizon_months: int = OBSOLESCENCE_HORIZON_MONTHS,
) -> DataFrame:
    """Projected inventory net of obsolete stock, adding back the demand consumed in the k periods since
    the last obsolescence period (k = period - last obsolescence period, 1..12).

    One window collects the demand of the last twelve rows, of which the last k are summed.
    """
    df = _with_obsolescence(projection, obsolescence).select(
        "*",
        _last_obs_period().alias("last_obs_period"),
        F.collect_list(F.struct("sales_plan", "sales_forecast")).over(_rows_before(horizon_months)).alias("recent"),
    )
    k = F.col("fiscal_period") - F.coalesce(F.col("last_obs_period"), F.lit(1))
    counted = F.col("obsolescence_qty").isNotNull() & k.between(1, horizon_months) & (F.size("recent") > 0)
    last_k = F.slice("recent", F.greatest(F.size("recent") - k, F.lit(0)) + 1, F.greatest(k, F.lit(0)))

    def demand_since(flow: str) -> Column:
        return F.when(counted, F.aggregate(last_k, F.lit(0).cast("decimal(38,4)"), lambda total, row: (total + row[flow]).cast("decimal(38,4)")))

    df = df.withColumn("cumulative_sales_plan", demand_since("sales_plan")).withColumn(
        "cumulative_sales_forecast", demand_since("sales_forecast")
    )
    out = df.select(
        *KEYS,
        "first_day_of_period",
        "starting_inventory",
        "sales_plan",
        "production_plan",
        _net_inventory(cur, "production_plan", "sales_plan", "cumulative_sales_plan", "inventory_units_plan").alias(
            "inventoy_plan"
        ),
        "sales_forecast",
        "production_forecast",
        _net_inventory(
            cur, "production_forecast", "sales_forecast", "cumulative_sales_forecast", "inventory_units_forecast"
        ).alias("inventoy_forecast"),
        "last_obs_period",
        "cumulative_sales_plan",
        "cumulative_sales_forecast",
        "obsolescence_qty",
        "obsolescence_amount",
    )
    return cur.guard(
        conform(
            out,
            OUTPUT_HEAD + ", cumulative_sales_plan decimal(38,4), cumulative_sales_forecast decimal(38,4), "
            "obsolescence_qty bigint, obsolescence_amount bigint",
        )
    )


def inventory_with_obsolescence_netted(
    projection: DataFrame, obsolescence: DataFrame, cur: CurrentPeriod
) -> DataFrame:
    """Projected inventory net of obsolescence, all earlier demand netted against cumulative obsolescence.

    Flows are empty before the current period. With c = demand of all earlier periods and o = running
    obsolete quantity (both only on rows with obsolescence), m = least(c, o) ignoring NULL, the rolling
    columns are c - m and o - m.
    """
    fd = F.col("first_day_of_period")
    df = _with_obsolescence(projection, obsolescence)
    flows = ["sales_plan", "production_plan", "sales_forecast", "production_forecast"]
    df = df.select(
        *[c for c in df.columns if c not in flows],
        *[F.when(fd >= cur.first_day, F.col(f)).alias(f) for f in flows],
    )
    has_obs = F.col("obsolescence_qty").isNotNull()
    df = df.select(
        "*",
        _last_obs_period().alias("last_obs_period"),
        F.when(has_obs, F.sum("sales_plan").over(_rows_before(None))).alias("cumulative_sales_plan"),
        F.when(has_obs, F.sum("sales_forecast").over(_rows_before(None))).alias("cumulative_sales_forecast"),
        F.when(has_obs, F.sum("obsolescence_qty").over(_running())).alias("cumulative_obsolescence_qty"),
    )
    c, o = F.col("cumulative_sales_plan"), F.col("cumulative_obsolescence_qty")
    m = F.least(c, o)
    out = df.select(
        *KEYS,
        "first_day_of_period",
        "starting_inventory",
        "sales_plan",
        "production_plan",
        _net_inventory(cur, "production_plan", "sales_plan", "cumulative_sales_plan", "inventory_units_plan").alias(
            "inventoy_plan"
        ),
        "sales_forecast",
        "production_forecast",
        _net_inventory(
            cur, "production_forecast", "sales_forecast", "cumulative_sales_forecast", "inventory_units_forecast"
        ).alias("inventoy_forecast"),
        "last_obs_period",
        "cumulative_sales_plan",
        (c - m).alias("rolling_cumulative_sales_plan"),
        "cumulative_sales_forecast",
        "obsolescence_qty",
        "cumulative_obsolescence_qty",
        (o - m).alias("rolling_cumulative_obsolescence_qty"),
        "obsolescence_amount",
    )
    return cur.guard(
        conform(
            out,
            OUTPUT_HEAD + ", cumulative_sales_plan decimal(38,4), rolling_cumulative_sales_plan decimal(38,4), "
            "cumulative_sales_forecast decimal(38,4), obsolescence_qty bigint, cumulative_obsolescence_qty bigint, "
            "rolling_cumulative_obsolescence_qty decimal(38,4), obsolescence_amount bigint",
        )
    )
