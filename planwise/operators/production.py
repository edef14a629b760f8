"""Production supply: lead-time shifted plan and orders, the production fact, listing and audits.

Supply becomes available after the supplier lead time, so plan and order quantities are moved to
the fiscal period in which output arrives. The shift depends only on (material, source period) for
the plan and on (material, start date) for orders, so rows are summed to that grain first (a
map-side partial aggregate) and only the much smaller result is joined to lead times and the
calendar. Calendar-derived lookups are bounded by the calendar and are broadcast; the per-material
lead-time table grows with the catalog and is left to the planner (AQE broadcasts it when small
and splits skewed partitions otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import (
    YIELD_FACTOR,
    conform,
    not_excluded,
    plain_lead_days,
    scaled_lead_days,
)
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

SHIFTED_PLAN_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, units_plan decimal(38,2)"
)


def _lead(lead_time: DataFrame) -> DataFrame:
    return lead_time.select("material_id", "planned_delivery_time")


def _target_period(calendar: FiscalCalendar) -> DataFrame:
    """target_date -> the fiscal period containing it."""
    return calendar.day_periods().withColumnRenamed("date", "target_date")


def shift_plan(
    plan_rows: DataFrame,
    lead_time: DataFrame,
    calendar: FiscalCalendar,
    offset: str = "half_period",
    scale_lead: bool = True,
) -> DataFrame:
    """Plan units moved from their period to the period where output becomes available.

    target = first day of the plan period + offset + lead days, where offset is the period's
    half-period count (``"half_period"``) or a fixed 15 days (``"fixed"``), and lead days are the
    latest lead time either scaled from working days (x 7/5) or taken as is. Rows whose period or
    target date is outside the calendar drop. One row per (material_id, target period).
    """
    per_period = plan_rows.groupBy("material_id", "fiscal_year", "fiscal_period").agg(
        F.sum("units_plan").alias("units_plan")
    )
    anchored = per_period.join(F.broadcast(calendar.periods()), ["fiscal_year", "fiscal_period"])
    with_lead = anchored.join(_lead(lead_time), "material_id", "left")
    lead_days = scaled_lead_days("planned_delivery_time") if scale_lead else plain_lead_days("planned_delivery_time")
    offset_days = F.col("period_days_count") if offset == "half_period" else F.lit(15)
    moved = with_lead.select(
        "material_id",
        "units_plan",
        F.date_add("first_day_of_period", offset_days + lead_days).alias("target_date"),
    )
    # dealt out by the keys of later joins; the rows are already summed per source period
    shifted = moved.join(F.broadcast(_target_period(calendar)), "target_date").repartition("material_id", "fiscal_year", "fiscal_period")
    out = shifted.groupBy("material_id", "fiscal_year", "fiscal_period", "first_day_of_period").agg(
        F.sum("units_plan").alias("units_plan")
    )
    return conform(out, SHIFTED_PLAN_COLUMNS)


def plan_shifted_v1(plan_pmn_date: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar, first_year: int = 2025):
    """Plan of the latest PMN date (valid, non-excluded materials, target year >= first_year), shifted by
    half a period plus the scaled lead time."""
    rows = plan_pmn_date.filter(not_excluded("material_id") & (F.col("fiscal_year") >= first_year))
    return shift_plan(rows, lead_time, calendar, offset="half_period", scale_lead=True)


def plan_shifted_v2(plan_per_site: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Plan of each site's latest file, shifted by 15 days plus the unscaled lead time; no filters."""
    return shift_plan(plan_per_site, lead_time, calendar, offset="fixed", scale_lead=False)


def shift_orders(
    order_rows: DataFrame,
    lead_time: DataFrame,
    calendar: FiscalCalendar,
    scale_lead: bool,
    yield_factor=YIELD_FACTOR,
    split: tuple[str, ...] = (),
) -> DataFrame:
    """Order quantity moved from the basic start date by the lead time to the period of availability,
    times the yield factor (None for none). NULL starts and targets outside the calendar drop. Text columns
    in `split` are further keys."""
    per_start = (
        order_rows.filter(F.col("bsc_start").isNotNull())
        .groupBy("material_id", *split, "bsc_start")
        .agg(F.sum("order_quantity").alias("q"))
    )
    with_lead = per_start.join(_lead(lead_time), "material_id", "left")
    lead_days = scaled_lead_days("planned_delivery_time") if scale_lead else plain_lead_days("planned_delivery_time")
    moved = with_lead.select("material_id", *split, "q", F.date_add("bsc_start", lead_days).alias("target_date"))
    # dealt out by the keys of later joins; the rows are already summed per start date
    shifted = moved.join(F.broadcast(_target_period(calendar)), "target_date").repartition("material_id", "fiscal_year", "fiscal_period")
    qty = F.col("q") * F.lit(yield_factor) if yield_factor is not None else F.col("q")
    out = shifted.groupBy("material_id", *split, "fiscal_year", "fiscal_period", "first_day_of_period").agg(
        F.sum(qty).alias("units_forecast")
    )
    scale = 4 if yield_factor is not None else 3
    further = "".join(f"{c} string, " for c in split)
    return conform(
        out,
        f"material_id string, {further}fiscal_year int, fiscal_period int, first_day_of_period date, "
        f"units_forecast decimal(38,{scale})",
    )


def forecast_shifted_v1(orders_latest: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar, first_year: int = 2025):
    """Latest-extract orders (valid, non-excluded materials, start year >= first_year), yield-discounted,
    moved by the scaled lead time."""
    rows = orders_latest.filter(not_excluded("material_id") & (F.year("bsc_start") >= first_year))
    return shift_orders(rows, lead_time, calendar, scale_lead=True)


def forecast_shifted_v2(orders_latest: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """All latest-extract orders, yield-discounted, moved by the unscaled lead time."""
    return shift_orders(orders_latest, lead_time, calendar, scale_lead=False)


def forecast_shifted_dev(orders_latest: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """As forecast_shifted_v2 without the yield factor."""
    return shift_orders(orders_latest, lead_time, calendar, scale_lead=False, yield_factor=None)


def _start_period(orders: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Orders with the fiscal period of their basic start (rows outside the calendar drop)."""
    starts = calendar.day_periods().select(
        F.col("date").alias("bsc_start"), "fiscal_year", "fiscal_period"
    )
    return orders.join(F.broadcast(starts), "bsc_start")


def _actual_output(cur: CurrentPeriod) -> Column:
    """Delivered quantity of orders started before the current period and finished after their start."""
    return F.when(
        (F.col("bsc_start") < cur.first_day) & (F.col("act_finish_date") > F.col("bsc_start")),
        F.col("del_quantity"),
    )


FACT_PRODUCTION_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "units_plan decimal(38,4), units_plan_with_actual decimal(38,4), units_forecast decimal(38,4), "
    "units_forecast_with_actual decimal(38,4), units_actual decimal(38,4), amount_plan double, "
    "amount_plan_with_actual double, amount_forecast double, amount_forecast_with_actual double, "
    "amount_actual double, last_coid_file string"
)


def order_groups(orders_latest: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod, first_year: int) -> DataFrame:
    """Yield-adjusted order forecast and actual output per material, order file and start period."""
    orders = _start_period(orders_latest.filter(not_excluded("material_id")), calendar).filter(
        F.col("fiscal_year") >= first_year
    )
    return orders.groupBy("material_id", "file_name", "fiscal_year", "fiscal_period").agg(
        F.sum(F.col("order_quantity") * F.lit(YIELD_FACTOR)).alias("units_forecast"),
        F.sum(_actual_output(cur)).alias("units_actual"),
    )


def last_order_file(groups: DataFrame) -> DataFrame:
    """One row with the greatest order file name of some order groups."""
    return groups.agg(F.max("file_name"))


def _plan_with_orders(plan: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Every plan row next to the order group of its key, and the groups without any plan row.

    This is a full outer join in two parts: the left join lets adaptive execution split a key with many
    plan rows over several tasks, which it can't do in a full join. NULL keys match nothing.
    """
    unplanned = groups.join(plan.select(*keys).distinct(), keys, "left_anti")
    return plan.join(groups, keys, "left").unionByName(unplanned, allowMissingColumns=True)


def fact_production(
    plan_pmn_date: DataFrame,
    orders_latest: DataFrame,
    prices: DataFrame,
    calendar: FiscalCalendar,
    cur: CurrentPeriod,
    first_year: int = 2025,
) -> DataFrame:
    """Production fact per material and period: plan rows (not aggregated) full-joined with
    yield-adjusted order forecast and actual output per order file; before the current period the
    `_with_actual` columns switch to actual output; amounts at the month's selling price (several
    prices give several rows); last_coid_file = the greatest order file name in the result."""
    plan = plan_pmn_date.filter(not_excluded("material_id") & (F.col("fiscal_year") >= first_year)).select(
        "material_id", "fiscal_year", "fiscal_period", "units_plan"
    )
    grouped_orders = order_groups(orders_latest, calendar, cur, first_year)
    last_file = last_order_file(grouped_orders).scalar()
    keys = ["material_id", "fiscal_year", "fiscal_period"]
    joined = _plan_with_orders(plan, grouped_orders, keys)
    periods = calendar.periods().select("fiscal_year", "fiscal_period", "first_day_of_period")
    dated = joined.join(F.broadcast(periods), ["fiscal_year", "fiscal_period"])
    price = prices.select(
        "material_id",
        F.col("price_year").alias("fiscal_year"),
        F.col("price_month").alias("fiscal_period"),
        "asp_logic",
    )
    priced = dated.join(price, keys, "left")
    future = F.col("first_day_of_period") >= cur.first_day
    out = priced.select(
        *keys,
        "first_day_of_period",
        "units_plan",
        F.when(future, F.col("units_plan")).otherwise(F.col("units_actual")).alias("units_plan_with_actual"),
        "units_forecast",
        F.when(future, F.col("units_forecast")).otherwise(F.col("units_actual")).alias("units_forecast_with_actual"),
        "units_actual",
        "asp_logic",
    )
    amounts = [
        (F.col(u) * F.col("asp_logic")).cast("double").alias(u.replace("units", "amount"))
        for u in ["units_plan", "units_plan_with_actual", "units_forecast", "units_forecast_with_actual", "units_actual"]
    ]
    out = out.select("*", *amounts).withColumn("last_coid_file", last_file)
    return cur.guard(conform(out, FACT_PRODUCTION_COLUMNS))


def produced_materials(
    plan_pmn_date: DataFrame, orders_latest: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod, first_year: int = 2025
) -> DataFrame:
    """Distinct material ids of the production fact, read from its plan and orders without building it."""
    periods = calendar.periods().select("fiscal_year", "fiscal_period")
    planned = plan_pmn_date.join(F.broadcast(periods), ["fiscal_year", "fiscal_period"])
    ordered = _start_period(orders_latest, calendar)
    ids = [
        rows.filter(not_excluded("material_id") & (F.col("fiscal_year") >= first_year)).select("material_id")
        for rows in (planned, ordered)
    ]
    return cur.guard(ids[0].unionByName(ids[1]).distinct())


def fact_production_archive(
    plan_pmn_date: DataFrame,
    orders_latest: DataFrame,
    calendar: FiscalCalendar,
    cur: CurrentPeriod,
    first_year: int = 2025,
) -> DataFrame:
    """Earlier production fact: plan rows, order quantity starting from the current period and actual
    output per material and period; no yield, no price, no material prefix rule."""
    plan = plan_pmn_date.filter(F.col("fiscal_year") >= first_year).select(
        "material_id", "fiscal_year", "fiscal_period", "units_plan"
    )
    orders = _start_period(orders_latest, calendar).filter(F.col("fiscal_year") >= first_year)
    groups = orders.groupBy("material_id", "fiscal_year", "fiscal_period").agg(
        F.sum(F.when(F.col("bsc_start") >= cur.first_day, F.col("order_quantity"))).alias("units_forecast"),
        F.sum(_actual_output(cur)).alias("units_actual"),
    )
    keys = ["material_id", "fiscal_year", "fiscal_period"]
    periods = calendar.periods().select("fiscal_year", "fiscal_period", "first_day_of_period")
    out = _plan_with_orders(plan, groups, keys).join(F.broadcast(periods), ["fiscal_year", "fiscal_period"])
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
            "units_plan decimal(38,4), units_forecast decimal(38,4), units_actual decimal(38,4)",
        )
    )


def production_listing(plan_per_key: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Latest plan rows per key in calendar periods with source site code and a placeholder forecast of 100."""
    periods = calendar.periods().select("fiscal_year", "fiscal_period", "first_day_of_period")
    rows = plan_per_key.filter(F.col("material_id").isNotNull()).join(
        F.broadcast(periods), ["fiscal_year", "fiscal_period"]
    )
    out = rows.select(
        "material_id",
        "fiscal_period",
        "fiscal_year",
        "first_day_of_period",
        "units_plan",
        F.lit(100).alias("units_forecast"),
        F.substring("doc_name", 1, 3).alias("source"),
    )
    return conform(
        out,
        "material_id string, fiscal_period int, fiscal_year int, first_day_of_period date, "
        "units_plan decimal(18,2), units_forecast int, source string",
    )


def lead_time_audit_orders(
    orders_latest: DataFrame,
    lead_time: DataFrame,
    calendar: FiscalCalendar,
    cur: CurrentPeriod,
    first_year: int = 2025,
) -> DataFrame:
    """Each latest-extract order next to its lead-time shifted start and period, with the quantity
    it contributes (yield-adjusted order quantity from the current period, delivered before)."""
    days = calendar.day_periods()
    original = days.select(
        F.col("date").alias("bsc_start"),
        F.col("first_day_of_period").alias("original_first_day_of_period"),
        F.col("fiscal_year").alias("original_fiscal_year"),
        F.col("fiscal_period").alias("original_fiscal_period"),
    )
    shifted = days.select(
        F.col("date").alias("otif_bsc_start"),
        F.col("first_day_of_period").alias("otif_first_day_of_period"),
        F.col("fiscal_year").alias("otif_fiscal_year"),
        F.col("fiscal_period").alias("otif_fiscal_period"),
    )
    rows = (
        orders_latest.join(_lead(lead_time), "material_id", "left")
        .join(F.broadcast(original), "bsc_start")
        .filter(F.col("original_fiscal_year") >= first_year)
        .withColumn("fixed_planned_delivery_time", scaled_lead_days("planned_delivery_time"))
        .withColumn("otif_bsc_start", F.date_add("bsc_start", F.col("fixed_planned_delivery_time")))
        .join(F.broadcast(shifted), "otif_bsc_start")
    )
    quantity = F.when(F.col("bsc_start") >= cur.first_day, F.col("order_quantity") * F.lit(YIELD_FACTOR)).when(
        (F.col("bsc_start") < cur.first_day) & (F.col("act_finish_date") > F.col("bsc_start")),
        F.col("del_quantity"),
    )
    out = rows.select(
        "material_id",
        F.col("bsc_start").alias("original_bsc_start"),
        "original_first_day_of_period",
        "original_fiscal_year",
        "original_fiscal_period",
        F.col("planned_delivery_time").alias("original_planned_delivery_time"),
        "fixed_planned_delivery_time",
        "otif_bsc_start",
        "otif_first_day_of_period",
        "otif_fiscal_year",
        "otif_fiscal_period",
        quantity.alias("production_forecast"),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, original_bsc_start date, original_first_day_of_period date, "
            "original_fiscal_year int, original_fiscal_period int, original_planned_delivery_time int, "
            "fixed_planned_delivery_time int, otif_bsc_start date, otif_first_day_of_period date, "
            "otif_fiscal_year int, otif_fiscal_period int, production_forecast decimal(38,4)",
        )
    )


def lead_time_audit_plan(plan_per_site: DataFrame, lead_time: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Each latest-per-site plan row next to its lead-time shifted period (first day + 15 + scaled
    lead), the mid-period day and the half-period based date the audit also shows."""
    periods = calendar.periods().select(
        "fiscal_year",
        "fiscal_period",
        F.col("first_day_of_period").alias("original_first_day_of_period"),
        "period_days_count",
    )
    shifted = calendar.day_periods().select(
        F.col("date").alias("shifted_date"),
        F.col("first_day_of_period").alias("otif_first_day_of_period"),
        F.col("fiscal_year").alias("otif_fiscal_year"),
        F.col("fiscal_period").alias("otif_fiscal_period"),
    )
    fixed = scaled_lead_days("planned_delivery_time")
    anchor = F.col("original_first_day_of_period")
    rows = (
        plan_per_site.join(F.broadcast(periods), ["fiscal_year", "fiscal_period"])
        .join(_lead(lead_time), "material_id", "left")
        .withColumn("fixed_planned_delivery_time", fixed)
        .withColumn("shifted_date", F.date_add(anchor, F.lit(15) + F.col("fixed_planned_delivery_time")))
        .join(F.broadcast(shifted), "shifted_date")
    )
    out = rows.select(
        "material_id",
        F.col("fiscal_year").alias("original_fiscal_year"),
        F.col("fiscal_period").alias("original_fiscal_period"),
        "original_first_day_of_period",
        F.date_add(anchor, F.expr("period_days_count div 2").cast("int")).alias("mid_day_of_period"),
        F.col("planned_delivery_time").alias("original_planned_delivery_time"),
        "fixed_planned_delivery_time",
        F.date_add(anchor, F.col("period_days_count") + F.col("fixed_planned_delivery_time")).alias("otif_date"),
        "otif_first_day_of_period",
        "otif_fiscal_year",
        "otif_fiscal_period",
        F.col("units_plan").alias("production_plan"),
    )
    return conform(
        out,
        "material_id string, original_fiscal_year int, original_fiscal_period int, "
        "original_first_day_of_period date, mid_day_of_period date, original_planned_delivery_time int, "
        "fixed_planned_delivery_time int, otif_date date, otif_first_day_of_period date, otif_fiscal_year int, "
        "otif_fiscal_period int, production_plan decimal(18,2)",
    )
