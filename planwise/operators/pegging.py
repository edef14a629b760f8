"""Which stock batch or production order covers which period's demand.

Supply and demand of a material are each laid end to end, so the n-th unit of one meets the n-th unit of the
other. Both lists of end points are put in one order. Between two neighbouring points there is one supply and
one demand: those that end next. Looking from the greatest point down, that is the last one seen, so one
window finds all pairs and no supply is ever joined to demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import YIELD_FACTOR, conform, plain_lead_days
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

UNITS = "decimal(38,4)"


def open_order_supply(orders: DataFrame, lead_time: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Open orders of the newest extract (one row each) with their usable units and the day these are available."""
    waiting = orders.filter("material_id is not null and act_finish_date is null and bsc_start is not null and order_quantity > 0")
    ready = F.date_add("bsc_start", plain_lead_days("planned_delivery_time"))
    return waiting.join(lead_time.select("material_id", "planned_delivery_time"), "material_id", "left").select(
        "material_id",
        "order_id",
        F.greatest(ready, F.lit(cur.as_of)).alias("available_date"),
        (F.col("order_quantity") * F.lit(YIELD_FACTOR)).cast(UNITS).alias("units"),
    )


def usable_batches(batches: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Units and earliest expiry of each batch on hand in the current snapshot that hasn't expired."""
    unexpired = F.col("shell_life_exp_date").isNull() | (F.col("shell_life_exp_date") >= cur.first_day)
    rows = batches.filter((F.col("si_date") == cur.first_day) & (F.col("unrestricted") > 0) & F.col("material_id").isNotNull() & unexpired)
    return rows.groupBy("material_id", "batch").agg(F.sum("unrestricted").cast(UNITS).alias("units"), F.min("shell_life_exp_date").alias("expiry"))


def _ends(rows: DataFrame, order: list[Column | str], name: str, *columns: str) -> DataFrame:
    """Where each row's units end when all of a material are laid in a row, and its `columns` as a struct."""
    before = Window.partitionBy("material_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("material_id", F.sum("units").over(before).cast(UNITS).alias("end"), F.struct(*columns).alias(name))


def supply_pegging(batches: DataFrame, orders: DataFrame, forecast: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """One row for each period and supply that share units of a material.

    Batches go first, by expiry, then orders by the day they are available. `batches` is the result of
    :func:`usable_batches`, `orders` that of :func:`open_order_supply`. Demand that nothing covers has no
    supply, and supply that nobody needs has no period. `problem` tells that an order comes after the period,
    or that a batch expires before it.
    """
    none = {t: F.lit(None).cast(t) for t in ("date", "bigint", "string")}
    supply = batches.select(
        "material_id", "units", F.lit("batch").alias("supply_type"), F.col("batch").alias("supply_id"), none["date"].alias("available_date"), "expiry", none["bigint"].alias("number")
    ).unionByName(
        orders.select(
            "material_id", "units", F.lit("order").alias("supply_type"), F.col("order_id").cast("string").alias("supply_id"), "available_date", none["date"].alias("expiry"), F.col("order_id").alias("number")
        )
    )
    places = ["supply_type", F.asc_nulls_last("expiry"), "available_date", "number", "supply_id"]
    periods = F.broadcast(calendar.periods_ahead(cur).select("fiscal_year", "fiscal_period"))
    demand = (
        forecast.filter("material_id is not null and forecast > 0")
        .join(periods, ["fiscal_year", "fiscal_period"])
        .groupBy("material_id", "fiscal_year", "fiscal_period")
        .agg(F.sum("forecast").cast(UNITS).alias("units"), F.min("first_day_of_period").alias("first_day"))
    )
    supplied = _ends(supply, places, "supply", "supply_type", "supply_id", "available_date", "expiry")
    needed = _ends(demand, ["fiscal_year", "fiscal_period"], "demand", "fiscal_year", "fiscal_period", "first_day")
    points = supplied.unionByName(needed, allowMissingColumns=True)
    down = Window.partitionBy("material_id").orderBy(F.desc("end"))
    here = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shared = points.select(
        "material_id",
        F.last("supply", ignorenulls=True).over(here).alias("supply"),
        F.last("demand", ignorenulls=True).over(here).alias("demand"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))).alias("pegged_units"),
    ).filter("pegged_units > 0")
    last_days = calendar.days().groupBy("fiscal_year", "fiscal_period").agg(F.max("date").alias("last_day"))
    rows = shared.select("material_id", "demand.*", "supply.*", "pegged_units").join(F.broadcast(last_days), ["fiscal_year", "fiscal_period"], "left")
    problem = F.when(F.col("available_date") > F.col("last_day"), "late").when(F.col("expiry") < F.col("first_day"), "expired")
    return cur.guard(
        conform(
            rows.withColumn("problem", problem),
            "material_id string, fiscal_year int, fiscal_period int, supply_type string, supply_id string, available_date date, "
            f"pegged_units {UNITS}, problem string",
        )
    )


def order_reschedule_messages(pegging: DataFrame, orders: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """What to do with each open order, by the earliest period whose demand it covers.

    An order that covers none is to be cancelled; one available after that period is to be sped up, and one
    available before it can wait.
    """
    periods = calendar.days().groupBy("fiscal_year", "fiscal_period").agg(F.min("date").alias("needed_date"), F.max("date").alias("last_day"))
    used = pegging.filter("supply_type = 'order'").join(F.broadcast(periods), ["fiscal_year", "fiscal_period"], "left")
    per_order = used.groupBy(F.col("supply_id").cast("bigint").alias("order_id")).agg(
        F.min("needed_date").alias("needed_date"),
        F.min("last_day").alias("last_day"),
        F.sum(F.when(F.col("fiscal_year").isNull(), F.col("pegged_units")).otherwise(0)).alias("unused_units"),
    )
    message = (
        F.when(F.col("needed_date").isNull(), "cancel")
        .when(F.col("available_date") > F.col("last_day"), "expedite")
        .when(F.col("available_date") < F.col("needed_date"), "delay")
        .otherwise("keep")
    )
    return cur.guard(
        conform(
            orders.join(per_order, "order_id").withColumn("message", message),
            f"order_id bigint, material_id string, available_date date, needed_date date, units {UNITS}, unused_units {UNITS}, message string",
        )
    )
