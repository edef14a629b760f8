"""What current stock and open orders leave uncovered: value at risk, stock coverage, replenishment, gaps.

The period-after-period rules (what one period leaves, the next one starts with) are written in closed
form over running sums and running minima or maxima of one material's future periods. Those periods are
bounded by the calendar, so a window per material stays small however many source rows a material has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import YIELD_FACTOR, conform, not_excluded, zero
from planwise.functions.ranking import ranked_running_total
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar
from planwise.operators.latest import latest_stock_per_material

KEYS = ["material_id", "fiscal_year", "fiscal_period"]
PERIOD = ["fiscal_year", "fiscal_period"]

# Limits of the demand classes: average interval between periods with demand, squared variation of its size.
INTERVAL_LIMIT = 1.32
VARIATION_LIMIT = 0.49


def _not_negative(value: Column | str, kind: str) -> Column:
    """The value, with NULL and negative values read as 0."""
    return F.greatest(zero(value), F.lit(0)).cast(kind)


def _upto_now() -> Window:
    return Window.partitionBy("material_id").orderBy("ahead").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def current_stock(stock: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Per material counted up to the current period's first day: its latest count (NULL or negative: 0)."""
    counted = latest_stock_per_material(stock.filter(F.col("date") <= cur.first_day))
    return counted.select("material_id", _not_negative("unrestricted_inventory", "decimal(18,3)").alias("current_stock"))


def outlook(
    forecast: DataFrame, supply: DataFrame, stock: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """Demand, supply and today's stock for every period from the current one to a material's last forecast.

    `forecast` is the demand forecast per period, `supply` the orders by period of availability, `stock`
    the result of :func:`current_stock`. `ahead` numbers the periods from 1; whatever is missing is 0.
    Each forecast brings along the periods without one before it, so the forecast is computed once.
    """
    periods = F.broadcast(calendar.periods_ahead(cur))
    demand = forecast.filter(F.col("material_id").isNotNull()).join(periods.select("ahead", *PERIOD), PERIOD)
    demand = demand.groupBy("material_id", "ahead").agg(F.sum("forecast").alias("forecast"))
    before = F.lag("ahead", 1, 0).over(Window.partitionBy("material_id").orderBy("ahead"))
    every = demand.withColumn("since", before + 1).withColumnRenamed("ahead", "due")
    every = every.select("*", F.explode(F.sequence("since", "due")).alias("ahead"))
    every = every.withColumn("forecast", F.when(F.col("ahead") == F.col("due"), F.col("forecast")))
    rows = (
        every.join(periods, "ahead")
        .join(supply.select(*KEYS, "units_forecast"), KEYS, "left")
        .join(stock, "material_id", "left")
    )
    return rows.select(
        *KEYS,
        "first_day_of_period",
        "ahead",
        _not_negative("forecast", "decimal(38,2)").alias("demand"),
        zero("units_forecast").cast("decimal(38,4)").alias("supply"),
        zero("current_stock").cast("decimal(18,3)").alias("current_stock"),
    )


def forecast_value_at_risk(outlook_rows: DataFrame, prices: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Forecast units that neither stock nor orders cover, valued at the month's greatest price and ranked.

    Unmet demand is lost, not carried over. The level without that rule is a running sum; what it ever
    fell below zero is the demand lost so far, which is added back.
    """
    level = outlook_rows.withColumn(
        "level", F.col("current_stock") + F.sum(F.col("supply") - F.col("demand")).over(_upto_now())
    )
    left = level.withColumn("left", F.col("level") - F.least(F.lit(0), F.min("level").over(_upto_now())))
    before = F.coalesce(F.lag("left").over(Window.partitionBy("material_id").orderBy("ahead")), F.col("current_stock"))
    risk = left.withColumn("available", before + F.col("supply")).withColumn(
        "units_at_risk", F.col("demand") - F.col("available")
    )
    price = prices.groupBy(
        "material_id", F.col("price_year").alias("fiscal_year"), F.col("price_month").alias("fiscal_period")
    ).agg(F.max("asp_logic").alias("asp_logic"))
    # 19 digits times 18 digits is the widest product that keeps all eight decimals.
    value = (F.col("units_at_risk").cast("decimal(19,4)") * F.col("asp_logic")).cast("decimal(38,8)")
    valued = risk.filter(F.col("units_at_risk") > 0).join(price, KEYS, "left").withColumn("value_at_risk", value)
    placed = ranked_running_total(valued, "value_at_risk", "material_id")
    # Equal values share the first of their places; rows without a price match none.
    shared = placed.groupBy("value_at_risk").agg(F.min("rank").alias("rank"))
    return cur.guard(
        conform(
            placed.drop("rank").join(shared, "value_at_risk", "left"),
            "material_id string, fiscal_year int, fiscal_period int, demand decimal(38,2), available decimal(38,4), "
            "units_at_risk decimal(38,4), asp_logic decimal(18,4), value_at_risk decimal(38,8), rank bigint",
        )
    )


def demand_classes(actual: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """smooth, erratic, intermittent or lumpy, per material that ever sold before the current period.

    Periods count from a material's first sale to the last closed period, those without sales included.
    """
    sold = actual.filter(F.col("material_id").isNotNull()).groupBy(*KEYS).agg(F.sum("units").alias("units"))
    sold = sold.filter(F.col("units") > 0).join(F.broadcast(calendar.periods_back(cur)), PERIOD)
    units = F.col("units").cast("double")
    shape = sold.groupBy("material_id").agg(
        (F.max("back") / F.count(F.lit(1))).alias("interval"),
        (F.var_pop(units) / F.pow(F.avg(units), 2)).alias("variation"),
    )
    often, steady = F.col("interval") < INTERVAL_LIMIT, F.col("variation") < VARIATION_LIMIT
    return shape.select(
        "material_id",
        F.when(often & steady, "smooth").when(often, "erratic").when(steady, "intermittent").otherwise("lumpy").alias("demand_class"),
    )


def safety_stock_coverage(
    outlook_rows: DataFrame, stock: DataFrame, classes: DataFrame, targets: DataFrame, cur: CurrentPeriod
) -> DataFrame:
    """How many periods of forecast demand each material's stock covers, next to its class's target.

    0 without stock, NULL where the stock outlasts the forecast (which is never below a target).
    """
    needed = outlook_rows.withColumn("needed", F.sum("demand").over(_upto_now()))
    met = F.col("needed") <= F.col("current_stock")
    rest = (F.col("current_stock") - (F.col("needed") - F.col("demand"))).cast("double")
    share = F.try_divide(rest, F.col("demand").cast("double"))
    covered = needed.groupBy("material_id").agg(
        F.count_if(met).alias("full"), F.min(F.when(~met, F.struct("ahead", share.alias("share")))).alias("next")
    )
    rows = stock.join(covered, "material_id", "full").join(classes, "material_id", "left")
    rows = rows.join(F.broadcast(targets), "demand_class", "left")
    on_hand = zero("current_stock")
    rows = rows.withColumn(
        "coverage_periods", F.when(on_hand == 0, F.lit(0.0)).otherwise(F.col("full") + F.col("next.share"))
    )
    below = F.coalesce(F.col("coverage_periods") < F.col("target_periods"), F.lit(False))
    return cur.guard(
        conform(
            rows.withColumn("current_stock", on_hand).withColumn(
                "below_target", F.when(F.col("target_periods").isNotNull(), below)
            ),
            "material_id string, current_stock decimal(18,3), coverage_periods double, demand_class string, "
            "target_periods decimal(18,2), below_target boolean",
        )
    )


def replenishment_proposals(
    outlook_rows: DataFrame, coverage: DataFrame, lead_time: DataFrame, cur: CurrentPeriod
) -> DataFrame:
    """Units to produce per material and period so that no period closes below its coverage target.

    A period closes with what is left or with its target, whichever is more. In closed form: the running
    sum of supply minus demand, plus the greatest of today's stock and all targets so far, each less the
    running sum at its period.
    """
    n = zero("target_periods")
    later = Window.partitionBy("material_id").orderBy("ahead").rowsBetween(1, Window.unboundedFollowing)
    rows = outlook_rows.join(coverage.select("material_id", "target_periods"), "material_id", "left")
    rows = rows.withColumn("whole", F.floor(n).cast("int")).withColumn("later", F.collect_list("demand").over(later))
    whole_periods = F.aggregate(
        F.slice("later", 1, F.col("whole")),
        F.lit(0).cast("decimal(38,4)"),
        lambda total, demand: (total + demand).cast("decimal(38,4)"),
    )
    part = zero(F.get("later", F.col("whole"))) * (n - F.col("whole")).cast("decimal(3,2)")
    rows = rows.withColumn("target_stock", (whole_periods + part).cast("decimal(38,4)"))
    rows = rows.withColumn("net", F.sum(F.col("supply") - F.col("demand")).over(_upto_now()))
    start = F.greatest(F.col("current_stock"), F.max(F.col("target_stock") - F.col("net")).over(_upto_now()))
    rows = rows.withColumn("closing_stock", (F.col("net") + start).cast("decimal(38,4)"))
    before = F.lag("closing_stock").over(Window.partitionBy("material_id").orderBy("ahead"))
    unaided = F.coalesce(before, F.col("current_stock")) + F.col("supply") - F.col("demand")
    rows = rows.withColumn("proposed_qty", F.col("closing_stock") - unaided).filter(F.col("proposed_qty") > 0)
    rows = rows.join(lead_time.select("material_id", "planned_delivery_time"), "material_id", "left")
    rows = rows.withColumn("start_by", F.date_sub("first_day_of_period", zero("planned_delivery_time")))
    return cur.guard(
        conform(
            rows.withColumn("overdue", F.col("start_by") < F.lit(cur.as_of)),
            "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, demand decimal(38,2), "
            "supply decimal(38,4), target_stock decimal(38,4), proposed_qty decimal(38,4), "
            "closing_stock decimal(38,4), start_by date, overdue boolean",
        )
    )


def release_stability_index(waterfall: DataFrame) -> DataFrame:
    """How far the forecast of one material and period moved over its releases, against its average.

    One row per key with at least two releases that name it; a release without the key is skipped.
    """
    order = Window.partitionBy(*KEYS).orderBy("release_year", "release_period")
    moves = waterfall.filter(F.col("forecast").isNotNull()).withColumn(
        "move", F.abs(F.col("forecast") - F.lag("forecast").over(order))
    )
    release = F.struct("release_year", "release_period")
    per_key = moves.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("releases"),
        F.min_by("forecast", release).alias("first_forecast"),
        F.max_by("forecast", release).alias("last_forecast"),
        F.sum("move").alias("total_movement"),
        F.sum("forecast").alias("total"),
    )
    average = F.abs(F.col("total").cast("double") / F.col("releases"))
    step = F.col("total_movement").cast("double") / (F.col("releases") - 1)
    return conform(
        per_key.filter(F.col("releases") > 1).withColumn("instability", F.when(F.col("total") != 0, step / average)),
        "material_id string, fiscal_year int, fiscal_period int, releases bigint, first_forecast decimal(38,2), "
        "last_forecast decimal(38,2), total_movement decimal(38,2), instability double",
    )


def plan_release_gap(
    plan_per_site: DataFrame, open_orders: DataFrame, order_sites: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """Planned units of each site's latest plan minus the usable units of its released orders.

    Per site, material and period from the current one on; orders without a known site form rows of
    their own, with an empty site. `open_orders` has one row per order.
    """
    keys = ["site", *KEYS]
    periods = F.broadcast(calendar.periods_ahead(cur).select(*PERIOD))
    planned = (
        plan_per_site.filter(not_excluded("material_id"))
        .join(periods, PERIOD)
        .select(*keys, zero("units_plan").alias("planned"), F.lit(0).alias("ordered"), F.lit(0).alias("orders"))
    )
    starts = F.broadcast(calendar.day_periods().select(F.col("date").alias("bsc_start"), *PERIOD))
    ordered = (
        open_orders.filter(not_excluded("material_id"))
        .join(starts, "bsc_start")
        .join(periods, PERIOD)
        .join(order_sites.select("order_id", "site"), "order_id", "left")
        .select(
            *keys,
            F.lit(0).alias("planned"),
            (zero("order_quantity") * F.lit(YIELD_FACTOR)).alias("ordered"),
            F.lit(1).alias("orders"),
        )
    )
    both = planned.unionByName(ordered).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ["planned", "ordered", "orders"]])
    return cur.guard(
        conform(
            both.withColumn("to_order", F.col("planned") - F.col("ordered")),
            "site string, material_id string, fiscal_year int, fiscal_period int, planned decimal(38,2), "
            "ordered decimal(38,4), orders bigint, to_order decimal(38,4)",
        )
    )
