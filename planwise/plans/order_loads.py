"""Loads of order extracts merged into a stored order table, and a log of what each load changed.

The table is split by ranges of order ids. A merge compares the loads with the stored rows and writes only
those parts anew that get a new or changed order; all others keep their files. Many loads can be merged at
once: what each of them changed follows from the order of the loads, without merging them one by one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planwise.operators.latest import ORDER_ROW, ORDER_VERSION
from planwise.plans.publish import default_root
from planwise.plans.store import TableStore, new_run_id
from planwise.sources.tables import PlanningSources

TABLE, LOG = "production_orders", "load_log"
#: Order ids per part of the table. It has to stay the same for one table.
PART_ORDERS = 1_000_000


def load_log(loads: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What each load (order_id, load_date, rows, best) does to the table, loads merged by ascending date.

    An order has at most one row for each load here.
    """
    if stored is not None:
        loads = loads.unionByName(stored, allowMissingColumns=True)
    earlier = Window.partitionBy("order_id").orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    new, held = (F.struct(*[F.col(f"{row}.{c}") for c in ORDER_VERSION]) for row in ("best", "held"))
    return (
        loads.withColumn("held", F.max("best").over(earlier))
        .filter(F.col("load_date").isNotNull())
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if(F.col("held").isNull()).alias("new_orders"),
            F.count_if(F.col("held").isNotNull() & (new > held)).alias("changed_orders"),
            F.count_if(F.col("held").isNotNull() & (new < held)).alias("late_orders"),
        )
    )


def merge_order_loads(spark: SparkSession, orders: DataFrame, root: str, part_orders: int = PART_ORDERS) -> DataFrame:
    """Merge the loads in `orders` (one per calendar day of loaded_at) into the table under `root`; returns the log.

    The log is written first: after a stop in between, the same loads can be merged again and aren't
    counted twice. A day that is in the log keeps its line; further rows of it still reach the table.
    """
    store = TableStore(spark, root)
    stored = None
    if store.current_paths(TABLE):
        stored = store.read(TABLE).select("order_id", F.struct(*ORDER_ROW).alias("best"))
    loads = orders.groupBy("order_id", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct(*ORDER_ROW)).alias("best")
    )
    log = load_log(loads, stored)
    if store.current_paths(LOG):
        log = log.join(store.read(LOG), "load_date", "left_anti")
    run_id = new_run_id()
    store.write(LOG, log, run_id, part_key=run_id)

    part = F.floor(F.col("order_id") / part_orders).cast("long").alias("part")
    newest = loads.groupBy("order_id").agg(F.max("best").alias("best"))
    changes = newest
    if stored is not None:
        held = stored.withColumnRenamed("best", "held")
        changes = newest.join(held, "order_id", "left").filter(F.col("held").isNull() | (F.col("best") > F.col("held"))).drop("held")
    # one number for each part of the table, not for each order
    touched = [r["part"] for r in changes.select(part).distinct().collect()]
    if touched:
        rows = newest if stored is None else newest.unionByName(stored)
        merged = rows.withColumn("part", part).filter(F.col("part").isin(touched)).groupBy("part", "order_id").agg(F.max("best").alias("best"))
        store.write_parts(TABLE, merged.select("part", "order_id", "best.*"), run_id, "part")
    return store.read(LOG)


def order_load_log(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge each day's loaded order rows into the stored order table and return what each load changed.

    Without `root` a new table is started.
    """
    root = root or f"{default_root(spark, 'order_loads')}/{uuid.uuid4().hex}"
    return merge_order_loads(spark, PlanningSources(spark, source_dir).production_orders(), root)
