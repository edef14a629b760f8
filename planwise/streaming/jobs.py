"""Streaming planning jobs: current order records, the period demand forecast, and alerts for overdue orders
and expiring batches.

Each job takes a streaming DataFrame of raw source rows (any arrival order, late rows included) and a
state folder, starts the stream and returns the StreamingQuery; a companion function reads the
current result. States merge commutatively (greatest version wins), so a late row of an older
extract or release can never replace newer state, and the final result equals the batch job over
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planwise.functions.columns import months_crossed
from planwise.operators.calendar import FiscalCalendar
from planwise.operators.lateness import overdue_orders
from planwise.operators.latest import ORDER_STATE as STATE_COLUMNS
from planwise.operators.sales import orders_forecast_from_weeks
from planwise.sources.tables import trim_id
from planwise.streaming.state import KeyedTable, current_state, start_keyed_state

ORDER_STATE = KeyedTable("production_orders", ("order_id",))
EXTRACT_STATE = KeyedTable("order_states", ("order_id", "doc_date"))
FORECAST_STATE = KeyedTable("forecast_weeks", ("material_id", "ForecastWeek", "ForecastYear"))
# A batch's alert belongs to its earliest alerting snapshot.
ALERT_STATE = KeyedTable("batch_alerts", ("material_id", "batch"), prefer="-unix_date(si_date)")

ORDER_VERSION = ["doc_date", "loaded_at", "file_name", "material_id", "bsc_start", "act_finish_date",
                 "order_quantity", "del_quantity"]


def start_order_state(orders: DataFrame, root: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep one current record per production order: the row with the greatest (doc_date, loaded_at,
    file_name), remaining columns breaking full ties."""
    rows = orders.select(
        "order_id",
        trim_id("material_id").alias("material_id"),
        "doc_date",
        "bsc_start",
        "act_finish_date",
        "order_quantity",
        "del_quantity",
        "file_name",
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )
    best = rows.groupBy("order_id").agg(F.max(F.struct(*ORDER_VERSION)).alias("best"))
    flat = best.select("order_id", *[F.col(f"best.{c}").alias(c) for c in ORDER_VERSION])
    return start_keyed_state(flat, root, ORDER_STATE, trigger_once)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current order table maintained by :func:`start_order_state`."""
    state = current_state(spark, root, ORDER_STATE)
    return state.select(
        "order_id", "material_id", "doc_date", "bsc_start", "act_finish_date", "order_quantity", "del_quantity",
        "file_name", "loaded_at",
    )


def start_overdue_alerts(orders: DataFrame, root: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep each order's state in each extract, from which :func:`current_overdue_alerts` tells who is overdue.

    An alert depends on all extracts up to its day, so rows that arrive late can move or withdraw it."""
    version = ["loaded_at", "file_name", *STATE_COLUMNS]
    rows = orders.withColumns({"material_id": trim_id("material_id"), "loaded_at": F.col("loaded_at").cast("timestamp")})
    best = rows.groupBy("order_id", "doc_date").agg(F.max(F.struct(*version)).alias("best"))
    flat = best.select("order_id", "doc_date", *[F.col(f"best.{c}").alias(c) for c in version])
    return start_keyed_state(flat, root, EXTRACT_STATE, trigger_once)


def current_overdue_alerts(spark: SparkSession, root: str, lead_time: DataFrame) -> DataFrame:
    """One alert per production order that passed its due date unfinished, by all extracts so far."""
    return overdue_orders(current_state(spark, root, EXTRACT_STATE), lead_time)


def start_forecast_state(releases: DataFrame, root: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep, per (material, week, year), the greatest value of the newest release seen so far."""
    rows = releases.filter(F.col("Material").isNotNull()).select(
        trim_id("Material").alias("material_id"),
        "ForecastWeek",
        "ForecastYear",
        F.col("FileYear").cast("int").alias("file_year"),
        F.col("FilePeriod").cast("int").alias("file_period"),
        "ForecastValue",
    )
    best = rows.groupBy("material_id", "ForecastWeek", "ForecastYear").agg(
        F.max(F.struct("file_year", "file_period", "ForecastValue")).alias("best")
    )
    flat = best.select(
        "material_id", "ForecastWeek", "ForecastYear",
        F.col("best.file_year").alias("file_year"),
        F.col("best.file_period").alias("file_period"),
        F.col("best.ForecastValue").alias("ForecastValue"),
    )
    return start_keyed_state(flat, root, FORECAST_STATE, trigger_once)


def current_orders_forecast(spark: SparkSession, root: str, calendar: FiscalCalendar) -> DataFrame:
    """The period demand forecast from the week state kept by :func:`start_forecast_state`."""
    weeks = current_state(spark, root, FORECAST_STATE)
    return orders_forecast_from_weeks(weeks.select("material_id", "ForecastWeek", "ForecastYear", "ForecastValue"), calendar)


def start_batch_alerts(batches: DataFrame, root: str, horizon_months: int = 12, trigger_once: bool = True) -> StreamingQuery:
    """Keep one alert per batch: its first alerting snapshot with that day's earliest expiry and quantity.

    A row alerts when it is on hand (unrestricted > 0), has an expiry, and at most `horizon_months`
    month boundaries separate the snapshot from the expiry (expired rows alert too)."""
    e, s = F.col("shell_life_exp_date"), F.col("si_date")
    alerting = batches.filter(
        F.col("material_id").isNotNull()
        & (F.col("unrestricted") > 0)
        & e.isNotNull()
        & (months_crossed(s, e) <= horizon_months)
    ).withColumn("material_id", trim_id("material_id"))
    per_date = alerting.groupBy("material_id", "batch", "si_date").agg(
        F.min("shell_life_exp_date").alias("earliest_expiry"),
        F.sum("unrestricted").alias("alert_qty"),
    )
    return start_keyed_state(per_date, root, ALERT_STATE, trigger_once)


def current_batch_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per batch that ever alerted: its first alerting snapshot with that day's figures."""
    return current_state(spark, root, ALERT_STATE).select(
        "material_id",
        "batch",
        F.col("si_date").alias("alert_date"),
        "earliest_expiry",
        F.col("alert_qty").cast("decimal(38,3)").alias("alert_qty"),
    )
