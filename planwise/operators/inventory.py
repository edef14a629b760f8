"""Inventory projection: opening stock, the supply/demand combine and three projection variants.

All projections are window computations over one material's periods. After the combine, a material
has one row per (period x fan-out), a few hundred at most even for the busiest material, so a
window partitioned by material is bounded regardless of how skewed the raw sources are. The
combine is repartitioned by material once so every window of a projection reuses that exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

KEYS = ["material_id", "fiscal_year", "fiscal_period"]
FLOWS = ["sales_plan", "sales_forecast", "production_plan", "production_forecast"]

COMBINE_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "sales_plan decimal(38,4), sales_forecast decimal(38,4), production_plan decimal(38,4), "
    "production_forecast decimal(38,4), starting_inventory decimal(38,4)"
)


def opening_stock(stock: DataFrame, calendar: FiscalCalendar, first_year: int = 2025) -> DataFrame:
    """Stock rows dated on a period's first day (from first_year on), one output row per stock row."""
    starts = calendar.first_days().filter(F.col("fiscal_year") >= first_year)
    rows = stock.filter(F.col("material_id").isNotNull()).join(F.broadcast(starts), "date")
    out = rows.select(
        "material_id",
        "date",
        "fiscal_year",
        "fiscal_period",
        F.col("unrestricted_inventory").alias("starting_inventory"),
    )
    return conform(
        out,
        "material_id string, date date, fiscal_year int, fiscal_period int, starting_inventory decimal(18,3)",
    )


def supply_demand_combine(
    plan_shifted: DataFrame,
    forecast_shifted: DataFrame,
    sales: DataFrame,
    stock: DataFrame,
    full_stock: bool = False,
) -> DataFrame:
    """Shifted plan, shifted order forecast and sales fact full-joined per material and period, with
    opening stock attached; every flow zero-filled.

    Keys and first day come from the first present of plan, forecast, sales. Stock is left-joined
    (keys only in stock never appear) or, with `full_stock`, full-joined, in which case a stock row
    without partner yields a row with empty keys carrying its stock.
    """
    pp = plan_shifted.select(*KEYS, F.col("first_day_of_period").alias("fd_pp"), F.col("units_plan").alias("production_plan"))
    pf = forecast_shifted.select(
        *KEYS, F.col("first_day_of_period").alias("fd_pf"), F.col("units_forecast").alias("production_forecast")
    )
    s = sales.select(
        *KEYS,
        F.col("first_day_of_period").alias("fd_s"),
        F.col("units_plan").alias("sales_plan"),
        F.col("units_forecast").alias("sales_forecast"),
    )
    flows = (
        pp.join(pf, KEYS, "full")
        .join(s, KEYS, "full")
        .withColumn("first_day_of_period", F.coalesce("fd_pp", "fd_pf", "fd_s"))
    )
    o = stock.select(
        F.col("material_id").alias("o_material_id"),
        F.col("fiscal_year").alias("o_fiscal_year"),
        F.col("fiscal_period").alias("o_fiscal_period"),
        "starting_inventory",
    )
    cond = (
        (flows["material_id"] == o["o_material_id"])
        & (flows["fiscal_year"] == o["o_fiscal_year"])
        & (flows["fiscal_period"] == o["o_fiscal_period"])
    )
    joined = flows.join(o, cond, "full" if full_stock else "left")
    out = joined.select(
        *KEYS,
        "first_day_of_period",
        *[zero(f).alias(f) for f in FLOWS],
        zero("starting_inventory").alias("starting_inventory"),
    )
    return conform(out, COMBINE_COLUMNS)


def _by_material() -> Window:
    return Window.partitionBy("material_id").orderBy("fiscal_year", "fiscal_period")


def _next_row(*tie_breakers: str) -> Window:
    """Row order within a material; peers ordered by their values so lead/lag are deterministic."""
    return Window.partitionBy("material_id").orderBy(
        "fiscal_year", "fiscal_period", "first_day_of_period", "starting_inventory", *FLOWS, *tie_breakers
    )


def inventory_projection_v2(combined: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Current stock plus running production minus sales across years; past periods show the next
    period's actual opening stock.

    Law: for consecutive future periods inventory(t) = inventory(t-1) + production(t) - sales(t).
    """
    fd = F.col("first_day_of_period")
    future = fd >= cur.first_day
    df = combined.repartition("material_id")
    stock_now = F.when(fd == cur.first_day, F.col("starting_inventory"))
    df = df.select(
        *KEYS,
        "first_day_of_period",
        *[F.when(future, F.col(f)).otherwise(F.lit(0)).alias(f) for f in FLOWS],
        stock_now.alias("starting_inventory"),
        F.lead("starting_inventory").over(_next_row()).alias("next_stock"),
    )
    running = _by_material().rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def projected(prod: str, sales: str) -> Column:
        g = F.when(future, zero("starting_inventory") + F.col(prod) - F.col(sales)).otherwise(F.lit(0))
        return F.when(fd < cur.first_day, F.col("next_stock")).otherwise(F.sum(g).over(running))

    out = df.select(
        *KEYS,
        "first_day_of_period",
        *FLOWS,
        "starting_inventory",
        projected("production_plan", "sales_plan").alias("inventoy_plan"),
        projected("production_forecast", "sales_forecast").alias("inventoy_forecast"),
    )
    return cur.guard(
        conform(
            out,
            COMBINE_COLUMNS + ", inventoy_plan decimal(38,4), inventoy_forecast decimal(38,4)",
        )
    )


def _stock_level(cur: CurrentPeriod) -> Column:
    """Actual opening stock before the current period; from then on the material's greatest opening
    stock over current and later periods."""
    fd = F.col("first_day_of_period")
    later_max = F.max(F.when(fd >= cur.first_day, F.col("starting_inventory"))).over(Window.partitionBy("material_id"))
    return F.when(fd < cur.first_day, F.col("starting_inventory")).otherwise(later_max)


def _within_year_running(col: Column) -> Column:
    w = (
        Window.partitionBy("material_id", "fiscal_year")
        .orderBy("fiscal_period")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(col).over(w)


def inventory_projection_v1(combined: DataFrame, prices: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Stock plus cumulative production minus sales within each fiscal year, valued at the month's price.

    Past periods show the next period's stock; the `_starting_inventory` columns carry the previous
    period's projection forward.
    """
    fd = F.col("first_day_of_period")
    price = prices.select(
        "material_id",
        F.col("price_year").alias("fiscal_year"),
        F.col("price_month").alias("fiscal_period"),
        "asp_logic",
    )
    df = (
        combined.join(price, KEYS, "left")
        .filter(F.col("material_id").isNotNull() & ~F.col("material_id").startswith("4"))
        .repartition("material_id")
    )
    fut = {f: F.when(fd >= cur.first_day, F.col(f)).otherwise(F.lit(0)) for f in FLOWS}
    df = df.select(
        "*",
        *[_within_year_running(fut[f]).alias(f"cum_{f}") for f in FLOWS],
        _stock_level(cur).alias("stock"),
    )
    order = _next_row("asp_logic")
    plan_level = F.col("stock") + F.col("cum_production_plan") - F.col("cum_sales_plan")
    fc_level = F.col("stock") + F.col("cum_production_forecast") - F.col("cum_sales_forecast")
    next_stock = F.lead("stock").over(order)
    out = df.select(
        *KEYS,
        "first_day_of_period",
        *FLOWS,
        F.when(fd >= cur.first_day, F.col("stock")).alias("starting_inventory"),
        F.when(fd == cur.first_day, F.col("stock"))
        .when(fd > cur.first_day, F.lag(fc_level).over(order))
        .alias("forecast_starting_inventory"),
        F.when(fd == cur.first_day, F.col("stock"))
        .when(fd > cur.first_day, F.lag(plan_level).over(order))
        .alias("plan_starting_inventory"),
        F.when(fd >= cur.first_day, plan_level).otherwise(next_stock).alias("inventory_units_plan"),
        F.when(fd >= cur.first_day, fc_level).otherwise(next_stock).alias("inventory_units_forecast"),
        "asp_logic",
    )
    out = out.withColumn(
        "inventory_amount_plan", (F.col("asp_logic") * F.col("inventory_units_plan")).cast("double")
    ).withColumn("inventory_amount_forecast", (F.col("asp_logic") * F.col("inventory_units_forecast")).cast("double"))
    return cur.guard(
        conform(
            out,
            COMBINE_COLUMNS
            + ", forecast_starting_inventory decimal(38,4), plan_starting_inventory decimal(38,4), "
            "inventory_units_plan decimal(38,4), inventory_units_forecast decimal(38,4), "
            "inventory_amount_plan double, inventory_amount_forecast double",
        )
    )


def inventory_projection_dev(combined_full_stock: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Earlier projection exposing each flow's within-year running sum, stock-only rows kept.

    Stock-only rows have no keys and no first day, so all their running sums are zero; they need neither
    a window nor a join, so the keyless group never collapses into one task. The material's stock level
    over later periods is a grouped maximum joined back null-safely. The input is read three times, so it
    is written to the checkpoint folder once.
    """
    fd = F.col("first_day_of_period")
    combined_full_stock = combined_full_stock.checkpoint()
    keyed = combined_full_stock.filter(F.col("fiscal_year").isNotNull())
    keyless = combined_full_stock.filter(F.col("fiscal_year").isNull())
    later = (
        combined_full_stock.groupBy("material_id")
        .agg(F.max(F.when(fd >= cur.first_day, F.col("starting_inventory"))).alias("later_stock"))
        .withColumnRenamed("material_id", "l_material_id")
    )
    fut = {f: F.when(fd >= cur.first_day, F.col(f)).otherwise(F.lit(0)) for f in FLOWS}
    keyed = keyed.repartition("material_id", "fiscal_year").select(
        "*", *[_within_year_running(fut[f]).alias(f"{f}_running_sum") for f in FLOWS]
    )
    keyed = keyed.join(later, keyed["material_id"].eqNullSafe(later["l_material_id"]), "left").drop("l_material_id")
    keyless = keyless.select(
        "*",
        *[F.lit(0).cast("decimal(38,4)").alias(f"{f}_running_sum") for f in FLOWS],
        later.filter(F.col("l_material_id").isNull()).select("later_stock").scalar().alias("later_stock"),
    )
    rows = keyed.unionByName(keyless)
    stock = F.when(fd < cur.first_day, F.col("starting_inventory")).otherwise(F.col("later_stock"))
    out = rows.select(
        *KEYS,
        "first_day_of_period",
        *[c for f in FLOWS for c in (F.col(f), F.col(f"{f}_running_sum"))],
        stock.alias("starting_inventory"),
    )
    out = out.withColumn(
        "inventoy_plan",
        F.col("starting_inventory") + F.col("production_plan_running_sum") - F.col("sales_plan_running_sum"),
    ).withColumn(
        "inventoy_forecast",
        F.col("starting_inventory") + F.col("production_forecast_running_sum") - F.col("sales_forecast_running_sum"),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
            "sales_plan decimal(38,4), sales_plan_running_sum decimal(38,4), sales_forecast decimal(38,4), "
            "sales_forecast_running_sum decimal(38,4), production_plan decimal(38,4), "
            "production_plan_running_sum decimal(38,4), production_forecast decimal(38,4), "
            "production_forecast_running_sum decimal(38,4), starting_inventory decimal(38,4), "
            "inventoy_plan decimal(38,4), inventoy_forecast decimal(38,4)",
        )
    )
