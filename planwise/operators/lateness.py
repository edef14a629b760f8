"""How late orders finished against the lead time that was planned when they started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, scaled_lead_days


def known_at(rows: DataFrame, values: DataFrame, date: str, value: str) -> DataFrame:
    """`rows` (material_id, `date` and others) with the newest `known` of `values` (material_id, day, `value`)
    up to that date: a struct of `day` and `value`, or NULL.

    Both are put in one order within each material and month; what earlier months left comes from one row
    per material and month. So a material with many rows is spread over its months, and no row is paired
    with more than one value.
    """
    month = F.trunc("day", "month").alias("month")
    per_day = values.groupBy("material_id", "day").agg(F.max(value).alias(value))
    told = per_day.select("material_id", "day", month, F.struct("day", value).alias("told"))
    asked = rows.select("material_id", F.col(date).alias("day"), F.struct(*rows.columns).alias("asked")).withColumn("month", month)
    in_order = Window.partitionBy("material_id", "month").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = told.unionByName(asked, allowMissingColumns=True).withColumn("here", F.last("told", ignorenulls=True).over(in_order))
    # every month in which anything happens, with the newest value of the months before
    months = both.groupBy("material_id", "month").agg(F.max("told").alias("newest"))
    earlier = Window.partitionBy("material_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(F.col("material_id").alias("_material"), F.col("month").alias("_month"), F.last("newest", ignorenulls=True).over(earlier).alias("before"))
    found = both.filter("asked is not null").join(months, F.col("material_id").eqNullSafe(F.col("_material")) & (F.col("month") == F.col("_month")), "left")
    return found.select("asked.*", F.coalesce("here", "before").alias("known"))


def order_lateness(orders: DataFrame, lead_times: DataFrame) -> DataFrame:
    """Days between each order's finish and its due date, for orders with a known start (one row each).

    The due date is the start plus the newest lead time scheduled by then, in calendar days. Orders without
    a material, or whose material had no lead time yet, have none.
    """
    started = orders.filter("bsc_start is not null").select("order_id", "material_id", "bsc_start", "act_finish_date")
    planned = lead_times.filter("material_id is not null and scheduled_date is not null")
    planned = planned.select("material_id", F.col("scheduled_date").alias("day"), "planned_delivery_time")
    rows = known_at(started, planned, "bsc_start", "planned_delivery_time")
    rows = rows.withColumn("planned_delivery_time", F.when(F.col("material_id").isNotNull(), F.col("known.planned_delivery_time")))
    due = F.when(F.col("planned_delivery_time").isNotNull(), F.date_add("bsc_start", scaled_lead_days("planned_delivery_time")))
    late = F.when(F.col("act_finish_date") >= F.col("bsc_start"), F.datediff("act_finish_date", "due_date"))
    return conform(
        rows.withColumn("due_date", due).withColumn("days_late", late),
        "order_id bigint, material_id string, bsc_start date, act_finish_date date, planned_delivery_time int, due_date date, days_late int",
    )


#: Days after the due date in which the extract that reports a finish may still arrive.
REPORT_DAYS = 7


def overdue_orders(states: DataFrame, lead_time: DataFrame) -> DataFrame:
    """One row per order that was ever overdue, as it stood on the first such day.

    `states` holds each order's state per extract. A state lasts until the order's next one, or else until
    the last extract of all, so an order also becomes overdue when extracts stop naming it. It is overdue
    from REPORT_DAYS after its due date (start plus lead time in calendar days) while no finish is known.
    """
    until = F.lead("doc_date").over(Window.partitionBy("order_id").orderBy("doc_date"))
    last = states.agg(F.max("doc_date")).scalar()
    rows = states.withColumn("until", F.coalesce(until, F.date_add(last, 1))).filter("bsc_start is not null and act_finish_date is null")
    rows = rows.join(lead_time.select("material_id", "planned_delivery_time"), "material_id", "left")
    rows = rows.withColumn("due_date", F.date_add("bsc_start", scaled_lead_days("planned_delivery_time")))
    rows = rows.withColumn("alert_date", F.greatest("doc_date", F.date_add("due_date", REPORT_DAYS))).filter("alert_date < until")
    columns = ["material_id", "bsc_start", "due_date", "alert_date", "order_quantity"]
    first = rows.groupBy("order_id").agg(F.min_by(F.struct(*columns), "alert_date").alias("first"))
    return conform(
        first.select("order_id", "first.*"),
        "order_id bigint, material_id string, bsc_start date, due_date date, alert_date date, order_quantity decimal(18,3)",
    )
