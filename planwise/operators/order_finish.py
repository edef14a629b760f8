"""How long production orders take, learned from finished ones.

An order is expected to take the median time of all orders, drawn towards its material's own median and that
of its size class. How strongly is learned: the weights are those with which the latest orders of the
training part are predicted best from the earlier ones. Where a material tells nothing, the weight of its own
median comes out as 0 and the prediction is the plain median.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero

#: Part of the finished orders, the latest to start, that is held out.
HELD_OUT = 5
#: How many orders of one material (or size) weigh as much as the median of all; None: its own median is not used.
STRENGTHS = [None, 300, 100, 30, 10, 3, 1]


def finished_orders(orders: DataFrame) -> DataFrame:
    """Orders of `orders` (one row each) with a known duration: order_id, material_id, bsc_start, size and days."""
    done = orders.filter((F.col("bsc_start").isNotNull()) & (F.col("act_finish_date") >= F.col("bsc_start")))
    return done.select("order_id", "material_id", "bsc_start", _size().alias("size"), F.datediff("act_finish_date", "bsc_start").alias("days"))


def _size() -> Column:
    """The order's quantity as a power of two, rounded down."""
    return F.floor(F.log2(F.greatest(zero("order_quantity"), F.lit(1)).cast("double"))).cast("int")


def with_latest(finished: DataFrame) -> DataFrame:
    """`finished` with `late`: whether an order is among the latest fifth by start and id.

    Orders are counted per start date first; only those of one date are put in order.
    """
    dates = finished.groupBy("bsc_start").agg(F.count(F.lit(1)).alias("n"))
    later = Window.orderBy(F.desc("bsc_start")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy("bsc_start")
    left = F.floor(F.sum("n").over(every) / HELD_OUT) - F.coalesce(F.sum("n").over(later), F.lit(0))
    dates = dates.select("bsc_start", "n", left.alias("left")).withColumn("whole", F.col("left") >= F.col("n"))
    rows = finished.join(F.broadcast(dates), "bsc_start")
    cut = rows.filter((F.col("left") > 0) & ~F.col("whole"))
    place = F.row_number().over(Window.partitionBy("bsc_start").orderBy(F.desc("order_id")))
    cut = cut.withColumn("late", place <= F.col("left"))
    rest = rows.filter((F.col("left") <= 0) | F.col("whole")).withColumn("late", F.col("whole") & (F.col("left") > 0))
    return cut.unionByName(rest).drop("n", "left", "whole")


def _with_medians(orders: DataFrame, known: DataFrame) -> DataFrame:
    """`orders` with the median days of all `known` orders, of the material's and of the size's, with counts.

    Days are few different numbers, so an exact median needs little memory for any number of orders.
    """
    for key in ("material_id", "size"):
        own = known.groupBy(F.col(key).alias("_key")).agg(F.median("days").alias(f"{key}_median"), F.count(F.lit(1)).alias(f"{key}_count"))
        orders = orders.join(own, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    return orders.withColumn("median", known.agg(F.median("days")).scalar())


def _expected(strengths: tuple[int | None, int | None]) -> Column:
    days = F.col("median")
    for key, strength in zip(("material_id", "size"), strengths, strict=True):
        if strength is not None:
            count = zero(f"{key}_count")
            days = days + F.coalesce(F.col(f"{key}_median") - F.col("median"), F.lit(0)) * count / (count + strength)
    return days


def learned_strengths(finished: DataFrame) -> tuple[int | None, int | None]:
    """The strengths with which the latest fifth of `finished` is predicted best from the rest."""
    parts = with_latest(finished)
    tried = _with_medians(parts.filter("late"), parts.filter("not late"))
    choices = list(product(STRENGTHS, STRENGTHS))
    errors = tried.agg(*[F.avg(F.abs(F.col("days") - _expected(c))).alias(str(i)) for i, c in enumerate(choices)]).first()
    return min(choices, key=lambda c: (errors[choices.index(c)] or 0.0, choices.index(c)))


def open_order_finish_forecast(orders: DataFrame) -> DataFrame:
    """The expected finish of each open order with a known start, not before its start or its latest extract.

    `orders` has one row for each order. The latest fifth of the finished orders is kept for
    :func:`held_out_errors`; without any finished order the expected finish is NULL.
    """
    known = with_latest(finished_orders(orders)).filter("not late").drop("late").checkpoint()
    waiting = orders.filter(F.col("bsc_start").isNotNull() & F.col("act_finish_date").isNull()).withColumn("size", _size())
    days = F.round(_expected(learned_strengths(known))).cast("int")
    finish = F.when(F.col("median").isNotNull(), F.greatest(F.date_add("bsc_start", days), F.col("bsc_start"), F.col("doc_date")))
    return conform(
        _with_medians(waiting, known).withColumn("expected_finish", finish),
        "order_id bigint, material_id string, bsc_start date, doc_date date, expected_finish date",
    )


def held_out_errors(orders: DataFrame) -> DataFrame:
    """One row: the held-out orders, and by how many days the forecast and the plain median miss on average."""
    parts = with_latest(finished_orders(orders)).checkpoint()
    known = parts.filter("not late").drop("late")
    tried = _with_medians(parts.filter("late"), known)
    return tried.agg(
        F.count(F.lit(1)).alias("held_out_orders"),
        F.avg(F.abs(F.col("days") - F.round(_expected(learned_strengths(known))))).alias("forecast_error_days"),
        F.avg(F.abs(F.col("days") - F.col("median"))).alias("median_error_days"),
    )
