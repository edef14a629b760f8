"""Latest-value selection: lead time, plan and order snapshots, stock counts, current order records.

Two shapes cover every case, both safe under a hot key:

* "value on the row with the greatest X" is a grouped aggregate: the greatest value per (key, X),
  then ``max_by(value, X)`` per key. Both are hash aggregates combined map-side, so a material holding
  a third of the rows costs partial aggregates, never one task holding the whole group;
* "all rows dated on the latest date" filters on the maximum. A global maximum is an uncorrelated
  scalar subquery (pushed into the Parquet scan); a maximum per key is a grouped aggregate joined
  back on (key, date), which AQE can broadcast or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform

PLAN_COLUMNS = (
    "material_id string, pil_material_id string, fiscal_year int, fiscal_period int, "
    "units_plan decimal(18,2), doc_date date, doc_name string, site string"
)
ORDER_COLUMNS = (
    "order_id bigint, material_id string, doc_date date, bsc_start date, act_finish_date date, "
    "order_quantity decimal(18,3), del_quantity decimal(18,3), file_name string, loaded_at timestamp"
)


def latest_by_date(rows: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Per key: the greatest date and the greatest value (NULL lowest) among the key's rows on it.

    Undated rows count only for a key without any dated row. Two hash aggregations: the greatest
    value per (key, date), then the value at the greatest date (dates are unique per key by then).
    """
    per_date = rows.groupBy(key, date).agg(F.max(value).alias(value))
    return per_date.groupBy(key).agg(
        F.max(date).alias(date),
        F.when(F.max(date).isNull(), F.max(F.when(F.col(date).isNull(), F.col(value))))
        .otherwise(F.max_by(value, date))
        .alias(value),
    )


def latest_lead_time(lead_times: DataFrame) -> DataFrame:
    """Per material: planned_delivery_time on its row with the greatest scheduled_date.

    Ties on the date go to the greatest lead time (NULL lowest); undated rows win only when the
    material has no dated row. Repeated rows change nothing.
    """
    latest = latest_by_date(
        lead_times.filter(F.col("material_id").isNotNull()), "material_id", "scheduled_date", "planned_delivery_time"
    )
    return latest.select("material_id", "planned_delivery_time", "scheduled_date")


def latest_plan_snapshot_pmn_date(plan: DataFrame, site: str = "PMN") -> DataFrame:
    """Plan rows of any site dated on the latest doc_date of `site` (empty if the site has none)."""
    latest = plan.filter(F.col("site") == site).agg(F.max("doc_date")).scalar()
    return plan.filter(F.col("doc_date") == latest)


def latest_plan_snapshot_per_site(plan: DataFrame) -> DataFrame:
    """Plan rows from each site's latest doc_date; all revisions sharing that date are kept.

    The maxima are one row per site, however many plan rows there are, so they are broadcast. A shuffle
    would send every plan row, and all rows of a site's date to one task.
    """
    latest = plan.groupBy("site").agg(F.max("doc_date").alias("doc_date"))
    return conform(plan.join(F.broadcast(latest), ["site", "doc_date"], "left_semi"), PLAN_COLUMNS)


def plan_key(plan: DataFrame) -> DataFrame:
    """Adds plan_key = pil_material_id followed by material_id, NULL read as empty text."""
    return plan.withColumn(
        "plan_key",
        F.concat(F.coalesce("pil_material_id", F.lit("")), F.coalesce("material_id", F.lit(""))),
    )


def latest_plan_snapshot_per_key(plan: DataFrame) -> DataFrame:
    """Plan rows from the latest doc_date per (combined material key, target period)."""
    keyed = plan_key(plan)
    keys = ["plan_key", "fiscal_year", "fiscal_period"]
    latest = keyed.groupBy(*keys).agg(F.max("doc_date").alias("doc_date"))
    return conform(keyed.join(latest, keys + ["doc_date"], "left_semi"), PLAN_COLUMNS)


def latest_order_snapshot(orders: DataFrame) -> DataFrame:
    """Order rows of the latest weekly extract (regular and re-extracted files of that date)."""
    latest = orders.agg(F.max("doc_date")).scalar()
    return orders.filter(F.col("doc_date") == latest)


def latest_stock_per_material(stock: DataFrame) -> DataFrame:
    """Per material: its latest snapshot date and the greatest count on that date (NULL lowest)."""
    latest = latest_by_date(
        stock.filter(F.col("material_id").isNotNull()), "material_id", "date", "unrestricted_inventory"
    )
    return latest.select("material_id", "date", "unrestricted_inventory")


# What can change about an order from one extract to the next.
ORDER_STATE = ["bsc_start", "act_finish_date", "order_quantity", "del_quantity", "material_id"]


def order_states(orders: DataFrame) -> DataFrame:
    """The state of each order in each extract: its row of that date loaded last (file name, then the
    values themselves, break ties). The states of some states and new rows are those of all their rows."""
    best = F.max(F.struct("loaded_at", "file_name", *ORDER_STATE)).alias("best")
    return orders.groupBy("order_id", "doc_date").agg(best).select("order_id", "doc_date", "best.*")


def production_order_history(states: DataFrame) -> DataFrame:
    """Periods in which an order stayed as it was, numbered per order; the last one has no end.

    A window holds one order's states, at most one for each extract.
    """
    by_date = Window.partitionBy("order_id").orderBy("doc_date")
    state = F.struct(*ORDER_STATE)
    changes = states.withColumn("before", F.lag(state).over(by_date)).filter(~F.col("before").eqNullSafe(state))
    return conform(
        changes.select(
            "*",
            F.row_number().over(by_date).alias("version"),
            F.col("doc_date").alias("valid_from"),
            F.lead("doc_date").over(by_date).alias("valid_to"),
        ),
        "order_id bigint, version int, valid_from date, valid_to date, material_id string, bsc_start date, "
        "act_finish_date date, order_quantity decimal(18,3), del_quantity decimal(18,3)",
    )


# What tells which of an order's rows is the current one: the newest extract, then the values themselves.
ORDER_VERSION = ["doc_date", "loaded_at", "file_name"]
ORDER_ROW = [*ORDER_VERSION, "material_id", "bsc_start", "act_finish_date", "order_quantity", "del_quantity"]


def current_production_orders(orders: DataFrame) -> DataFrame:
    """One current record per order: the row with the greatest (doc_date, loaded_at, file_name).

    Full-row ties (repeated rows) are broken on the remaining columns so the choice is
    deterministic; merging extracts one by one under the same order gives the same table.
    """
    best = orders.groupBy("order_id").agg(F.max(F.struct(*ORDER_ROW)).alias("best"))
    return best.select(
        "order_id",
        F.col("best.material_id").alias("material_id"),
        F.col("best.doc_date").alias("doc_date"),
        F.col("best.bsc_start").alias("bsc_start"),
        F.col("best.act_finish_date").alias("act_finish_date"),
        F.col("best.order_quantity").alias("order_quantity"),
        F.col("best.del_quantity").alias("del_quantity"),
        F.col("best.file_name").alias("file_name"),
        F.col("best.loaded_at").alias("loaded_at"),
    )
