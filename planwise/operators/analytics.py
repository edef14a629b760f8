"""Planning reports built on the facts and projections: accuracy, adherence, exceptions, roll-ups.

Every report is a grouped aggregate or a window over small per-key groups (a key's periods, a
material-year's channels, a plan key's files). The one ranking over all materials (ABC classes)
uses a two-level running total so the materials are never sorted in one task. Windows without a
partition run only on calendar-bounded period lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, months_crossed
from planwise.functions.ranking import ranked_running_total
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar
from planwise.operators.sales import weeks_to_periods
from planwise.sources.tables import trim_id

KEYS = ["material_id", "fiscal_year", "fiscal_period"]


def _before_current(cur: CurrentPeriod) -> Column:
    """(fiscal_year, fiscal_period) strictly before the current period."""
    return (F.col("fiscal_year") < cur.fiscal_year) | (
        (F.col("fiscal_year") == cur.fiscal_year) & (F.col("fiscal_period") < cur.fiscal_period)
    )


def price_fanout_report(prices: DataFrame) -> DataFrame:
    """Material-months with more than one price row: row count, distinct prices and their range."""
    out = (
        prices.groupBy("material_id", "price_year", "price_month")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count_distinct("asp_logic").alias("distinct_asp_logic"),
            F.min("asp_logic").alias("min_asp_logic"),
            F.max("asp_logic").alias("max_asp_logic"),
        )
        .filter(F.col("price_rows") > 1)
        .select(
            F.col("material_id").alias("material"),
            F.col("price_year").alias("year"),
            F.col("price_month").alias("month"),
            "price_rows",
            "distinct_asp_logic",
            "min_asp_logic",
            "max_asp_logic",
        )
    )
    return conform(
        out,
        "material string, year int, month int, price_rows bigint, distinct_asp_logic bigint, "
        "min_asp_logic decimal(18,4), max_asp_logic decimal(18,4)",
    )


def forecast_before_period(forecast: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Per (material, fiscal_year, fiscal_period): the demand forecast as known before the period began,
    i.e. from the newest release dated strictly before the target period (greatest value per release
    and week, markets not summed)."""
    weeks = weeks_to_periods(forecast.filter(F.col("material_id").isNotNull()), calendar.week_map())
    release = F.col("file_year").cast("long") * 1000 + F.col("file_period")
    target = F.col("fiscal_year").cast("long") * 1000 + F.col("fiscal_period")
    known = weeks.filter(release < target).withColumn("release", release)
    wkeys = ["material_id", "ForecastWeek", "ForecastYear", "fiscal_year", "fiscal_period"]
    per_release = known.groupBy(*wkeys, "release").agg(F.max("ForecastValue").alias("v"))
    newest = per_release.groupBy(*wkeys).agg(F.max_by("v", "release").alias("v"))
    return newest.groupBy(*KEYS).agg(F.sum("v").alias("forecast_units"))


def forecast_accuracy(actual_pivot: DataFrame, forecast: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod):
    """Actual units of each past period against the forecast released before the period began."""
    actual = (
        actual_pivot.filter(F.col("units").isNotNull() & _before_current(cur))
        .groupBy(*KEYS)
        .agg(F.sum("units").alias("actual_units"))
    )
    joined = actual.join(forecast_before_period(forecast, calendar), KEYS, "left")
    abs_error = F.abs(F.col("forecast_units") - F.col("actual_units"))
    out = joined.select(
        *KEYS,
        "actual_units",
        "forecast_units",
        abs_error.alias("abs_error"),
        F.when(F.col("actual_units") != 0, abs_error.cast("double") / F.abs(F.col("actual_units")).cast("double")).alias(
            "pct_error"
        ),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, actual_units decimal(38,2), "
            "forecast_units decimal(38,2), abs_error decimal(38,2), pct_error double",
        )
    )


def forecast_bias_by_hierarchy(accuracy: DataFrame, master: DataFrame) -> DataFrame:
    """Forecast bias per product hierarchy level 1 and year over materials that had a forecast."""
    levels = master.select(trim_id("material").alias("material_id"), "product_hierarchy_level_1")
    rows = accuracy.filter(F.col("forecast_units").isNotNull()).join(levels, "material_id", "left")
    out = rows.groupBy("product_hierarchy_level_1", "fiscal_year").agg(
        F.count_distinct("material_id").alias("materials"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
    )
    bias = F.when(
        F.col("actual_units") != 0,
        (F.col("forecast_units") - F.col("actual_units")).cast("double") / F.col("actual_units").cast("double"),
    )
    return conform(
        out.withColumn("bias", bias),
        "product_hierarchy_level_1 string, fiscal_year int, materials bigint, actual_units decimal(38,2), "
        "forecast_units decimal(38,2), bias double",
    )


def production_plan_adherence(
    plan: DataFrame, current_orders: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """Planned units (latest plan file of each site dated before the period began) against delivered
    output (orders finishing in the period, not before their start) for every past period."""
    periods = calendar.periods().filter(F.col("first_day_of_period") < cur.first_day)
    files = plan.select("site", "doc_date").distinct()
    # Latest file of each site before each past period: two small sets (files x calendar periods).
    latest_file = (
        files.join(F.broadcast(periods), F.col("doc_date") < F.col("first_day_of_period"))
        .groupBy("site", "fiscal_year", "fiscal_period")
        .agg(F.max("doc_date").alias("doc_date"))
    )
    per_file = plan.groupBy("site", "doc_date", *KEYS).agg(F.sum("units_plan").alias("planned"))
    planned = (
        per_file.join(latest_file, ["site", "fiscal_year", "fiscal_period", "doc_date"])
        .groupBy(*KEYS)
        .agg(F.sum("planned").alias("planned"))
    )
    finish = calendar.day_periods().select(F.col("date").alias("act_finish_date"), "fiscal_year", "fiscal_period")
    produced = (
        current_orders.filter(F.col("act_finish_date") >= F.col("bsc_start"))
        .join(F.broadcast(finish), "act_finish_date")
        .join(F.broadcast(periods.select("fiscal_year", "fiscal_period")), ["fiscal_year", "fiscal_period"], "left_semi")
        .groupBy(*KEYS)
        .agg(F.sum(F.coalesce("del_quantity", F.lit(0))).alias("produced"))
    )
    both = (
        planned.select(*KEYS, "planned", F.lit(None).cast("decimal(38,3)").alias("produced"))
        .unionByName(produced.select(*KEYS, F.lit(None).cast("decimal(38,2)").alias("planned"), "produced"))
        .groupBy(*KEYS)
        .agg(F.coalesce(F.sum("planned"), F.lit(0)).alias("planned"), F.coalesce(F.sum("produced"), F.lit(0)).alias("produced"))
    )
    out = both.withColumn(
        "adherence",
        F.when(F.col("planned") != 0, F.col("produced").cast("double") / F.col("planned").cast("double")),
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, planned decimal(38,2), "
            "produced decimal(38,3), adherence double",
        )
    )


def completed_orders(current_orders: DataFrame) -> DataFrame:
    """Current order records that finished on or after their start, with cycle days."""
    return current_orders.filter(
        F.col("act_finish_date").isNotNull()
        & F.col("bsc_start").isNotNull()
        & (F.col("act_finish_date") >= F.col("bsc_start"))
    ).withColumn("cycle", F.datediff("act_finish_date", "bsc_start"))


def cycle_time_vs_lead_time(current_orders: DataFrame, lead_time: DataFrame) -> DataFrame:
    """Per material: completed orders, exact lower-median and maximum cycle days against the latest
    planned delivery time.

    The exact median keeps one counter per distinct cycle length of a material (whole days), so a
    material's memory is bounded by its distinct cycle lengths, not by its order count.
    """
    per_material = (
        completed_orders(current_orders)
        .filter(F.col("material_id").isNotNull())
        .groupBy("material_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cycle)").alias("median_cycle_days"),
            F.max("cycle").alias("max_cycle_days"),
        )
    )
    out = per_material.join(lead_time.select("material_id", "planned_delivery_time"), "material_id", "left")
    out = out.withColumn("gap_days", F.col("median_cycle_days") - F.col("planned_delivery_time"))
    return conform(
        out,
        "material_id string, orders bigint, median_cycle_days int, max_cycle_days int, "
        "planned_delivery_time int, gap_days int",
    )


def stockout_first_period(projection: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Per material: first future period with negative projected inventory and the lowest projection,
    under plan and under forecast."""
    rows = projection.filter((F.col("first_day_of_period") >= cur.first_day) & F.col("material_id").isNotNull())
    fd = F.col("first_day_of_period")
    out = rows.groupBy("material_id").agg(
        F.min(F.when(F.col("inventoy_plan") < 0, fd)).alias("first_negative_plan"),
        F.min("inventoy_plan").alias("min_inventory_plan"),
        F.min(F.when(F.col("inventoy_forecast") < 0, fd)).alias("first_negative_forecast"),
        F.min("inventoy_forecast").alias("min_inventory_forecast"),
    )
    return conform(
        out,
        "material_id string, first_negative_plan date, min_inventory_plan decimal(38,4), "
        "first_negative_forecast date, min_inventory_forecast decimal(38,4)",
    )


def inventory_value_rollup(projection_v1: DataFrame, master: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Projected forecast inventory units and value per future period by hierarchy level 1 and 2, with
    level-1 subtotals and a period total (grouping sets)."""
    levels = master.select(
        trim_id("material").alias("material_id"), "product_hierarchy_level_1", "product_hierarchy_level_2"
    )
    rows = projection_v1.filter(F.col("first_day_of_period") >= cur.first_day).join(levels, "material_id", "left")
    rows.createOrReplaceTempView("_rollup_rows")
    out = rows.sparkSession.sql(
        """
        SELECT fiscal_year, fiscal_period,
               2 - grouping(product_hierarchy_level_1) - grouping(product_hierarchy_level_2) AS grouping_level,
               product_hierarchy_level_1, product_hierarchy_level_2,
               sum(inventory_units_forecast) AS units, sum(inventory_amount_forecast) AS amount
        FROM _rollup_rows
        GROUP BY fiscal_year, fiscal_period, GROUPING SETS (
            (product_hierarchy_level_1, product_hierarchy_level_2), (product_hierarchy_level_1), ())
        """
    )
    return conform(
        out,
        "fiscal_year int, fiscal_period int, grouping_level int, product_hierarchy_level_1 string, "
        "product_hierarchy_level_2 string, units decimal(38,4), amount double",
    )


def obsolescence_by_value_stream(obsolescence: DataFrame, master: DataFrame) -> DataFrame:
    """Obsolete quantity and value per value stream and period."""
    streams = master.select(trim_id("material").alias("material_id"), "value_stream")
    out = (
        obsolescence.join(streams, "material_id", "left")
        .groupBy("value_stream", "fiscal_year", "fiscal_period")
        .agg(
            F.count_distinct("material_id").alias("materials"),
            F.sum("obsolescence_qty").alias("obsolescence_qty"),
            F.sum("obsolescence_amount").alias("obsolescence_amount"),
        )
    )
    return conform(
        out,
        "value_stream string, fiscal_year int, fiscal_period int, materials bigint, obsolescence_qty bigint, "
        "obsolescence_amount bigint",
    )


def batch_expiry_aging(batches: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Current batch stock per material in buckets of months left to expiry."""
    rows = batches.filter((F.col("si_date") == cur.first_day) & F.col("material_id").isNotNull())
    e = F.col("shell_life_exp_date")
    m = months_crossed(cur.first_day, e)
    bucket = (
        F.when(e.isNull(), "unknown")
        .when(e < cur.first_day, "expired")
        .when(m <= 3, "0-3")
        .when(m <= 6, "4-6")
        .when(m <= 12, "7-12")
        .otherwise("over_12")
    )
    out = rows.groupBy("material_id", bucket.alias("bucket")).agg(
        F.sum("unrestricted").alias("qty"),
        F.sum("unrestricted_amount").alias("amount"),
        F.count_distinct("batch").alias("batches"),
    )
    return cur.guard(
        conform(out, "material_id string, bucket string, qty decimal(38,3), amount decimal(38,2), batches bigint")
    )


def expired_stock_on_hand(batches: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Batches held at the current snapshot although past expiry on the as-of date."""
    as_of = F.lit(cur.as_of)
    rows = batches.filter(
        (F.col("si_date") == cur.first_day) & (F.col("unrestricted") > 0) & (F.col("shell_life_exp_date") < as_of)
    )
    out = rows.groupBy("material_id", "batch", "shell_life_exp_date").agg(
        F.sum("unrestricted").alias("qty"), F.sum("unrestricted_amount").alias("amount")
    )
    out = out.withColumn("days_expired", F.datediff(as_of, "shell_life_exp_date"))
    return cur.guard(
        conform(
            out,
            "material_id string, batch string, shell_life_exp_date date, qty decimal(38,3), amount decimal(38,2), "
            "days_expired int",
        )
    )


def _periods_back(calendar: FiscalCalendar, cur: CurrentPeriod, n: int) -> DataFrame:
    """The n periods just before the current one: fiscal_year, fiscal_period (calendar-bounded)."""
    before = calendar.periods().filter(F.col("first_day_of_period") < cur.first_day)
    w = Window.orderBy(F.col("first_day_of_period").desc())
    return before.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= n).select("fiscal_year", "fiscal_period")


def _periods_ahead(calendar: FiscalCalendar, cur: CurrentPeriod, n: int) -> DataFrame:
    """The current period and the n-1 following: fiscal_year, fiscal_period (calendar-bounded)."""
    after = calendar.periods().filter(F.col("first_day_of_period") >= cur.first_day)
    w = Window.orderBy("first_day_of_period")
    return after.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= n).select("fiscal_year", "fiscal_period")


def abc_classification(actual_pivot: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """Materials classed A/B/C by cumulative share of net sales over the twelve periods before the current.

    Rank is by value descending, then material id; A up to 80% cumulative share, B up to 95%, C above;
    the top material is always A.
    """
    window = _periods_back(calendar, cur, 12)
    values = (
        actual_pivot.filter(F.col("material_id").isNotNull())
        .join(F.broadcast(window), ["fiscal_year", "fiscal_period"], "left_semi")
        .groupBy("material_id")
        .agg(F.sum("sales").alias("value"))
        .filter(F.col("value") > 0)
    )
    ranked = ranked_running_total(values, "value", "material_id")
    share = F.col("running_value").cast("double") / F.col("total_value").cast("double")
    out = ranked.select(
        "material_id",
        "value",
        F.col("rank"),
        share.alias("cum_share"),
    ).withColumn(
        "class",
        F.when((F.col("rank") == 1) | (F.col("cum_share") <= 0.8), "A").when(F.col("cum_share") <= 0.95, "B").otherwise("C"),
    )
    return cur.guard(conform(out, "material_id string, value decimal(38,2), rank int, cum_share double, class string"))


def top_obsolescence_materials(
    obsolescence: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod, top: int = 20, periods: int = 12
) -> DataFrame:
    """The `top` materials by stock value becoming obsolete over the next `periods` periods (current
    included). A distributed top-k: each partition keeps its best `top` rows before the merge."""
    window = _periods_ahead(calendar, cur, periods)
    per_material = (
        obsolescence.join(F.broadcast(window), ["fiscal_year", "fiscal_period"], "left_semi")
        .groupBy("material_id")
        .agg(F.sum("obsolescence_amount").alias("obsolescence_amount"), F.sum("obsolescence_qty").alias("obsolescence_qty"))
    )
    best = per_material.orderBy(F.col("obsolescence_amount").desc_nulls_last(), F.col("material_id").asc_nulls_last()).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(
            Window.orderBy(F.col("obsolescence_amount").desc_nulls_last(), F.col("material_id").asc_nulls_last())
        ),
    )
    return cur.guard(
        conform(ranked, "rank int, material_id string, obsolescence_amount bigint, obsolescence_qty bigint")
    )


def plan_waterfall(plan: DataFrame) -> DataFrame:
    """Per site and plan file date: planned units per material and target period next to the same
    site's previous file that planned that key, and the change."""
    per_file = plan.groupBy("site", "doc_date", *KEYS).agg(F.sum(F.coalesce("units_plan", F.lit(0))).alias("units"))
    w = Window.partitionBy("site", *KEYS).orderBy("doc_date")
    out = per_file.withColumn("previous_units", F.lag("units").over(w)).withColumn(
        "change", F.col("units") - F.coalesce("previous_units", F.lit(0))
    )
    return conform(
        out,
        "site string, doc_date date, material_id string, fiscal_year int, fiscal_period int, units decimal(38,2), "
        "previous_units decimal(38,2), change decimal(38,2)",
    )


def forecast_release_waterfall(forecast: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Per monthly release: forecast per material and fiscal period (markets and weeks summed) next to
    the previous release's value for that key, and the change."""
    rows = weeks_to_periods(forecast.filter(F.col("material_id").isNotNull()), calendar.week_map())
    per_release = rows.groupBy(
        F.col("file_year").alias("release_year"), F.col("file_period").alias("release_period"), *KEYS
    ).agg(F.sum("ForecastValue").alias("forecast"))
    w = Window.partitionBy(*KEYS).orderBy("release_year", "release_period")
    out = per_release.withColumn("previous_forecast", F.lag("forecast").over(w)).withColumn(
        "change", F.col("forecast") - F.coalesce("previous_forecast", F.lit(0))
    )
    return conform(
        out,
        "release_year int, release_period int, material_id string, fiscal_year int, fiscal_period int, "
        "forecast decimal(38,2), previous_forecast decimal(38,2), change decimal(38,2)",
    )


def sales_channel_mix(actual: DataFrame) -> DataFrame:
    """Share of each channel in a material's actual net sales per year."""
    per_channel = (
        actual.filter((F.col("acount") == "NORMALIZED_NET_SALES") & F.col("material_id").isNotNull())
        .groupBy("material_id", "year", "channel")
        .agg(F.sum("amount").alias("net_sales"))
    )
    total = F.sum("net_sales").over(Window.partitionBy("material_id", "year"))
    out = per_channel.withColumn(
        "share", F.when(total != 0, F.col("net_sales").cast("double") / total.cast("double"))
    )
    return conform(out, "material_id string, year int, channel string, net_sales decimal(38,2), share double")


def plan_vs_actual_sales_variance(plan_pivot: DataFrame, actual_pivot: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Plan against actual units and net sales per material and past period (0 where a side is missing)."""
    plan = plan_pivot.filter(_before_current(cur)).select(
        *KEYS,
        F.col("units").alias("plan_units"),
        F.col("sales").alias("plan_sales"),
        F.lit(None).cast("decimal(38,2)").alias("actual_units"),
        F.lit(None).cast("decimal(38,2)").alias("actual_sales"),
    )
    actual = actual_pivot.filter(_before_current(cur)).select(
        *KEYS,
        F.lit(None).cast("decimal(38,2)").alias("plan_units"),
        F.lit(None).cast("decimal(38,2)").alias("plan_sales"),
        F.col("units").alias("actual_units"),
        F.col("sales").alias("actual_sales"),
    )
    sums = plan.unionByName(actual).groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["plan_units", "actual_units", "plan_sales", "actual_sales"]]
    )
    out = sums.withColumn("units_variance", F.col("actual_units") - F.col("plan_units")).withColumn(
        "sales_variance", F.col("actual_sales") - F.col("plan_sales")
    )
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, plan_units decimal(38,2), "
            "actual_units decimal(38,2), plan_sales decimal(38,2), actual_sales decimal(38,2), "
            "units_variance decimal(38,2), sales_variance decimal(38,2)",
        )
    )


def price_volume_mix(actual_pivot: DataFrame, master: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """Net sales of the last twelve closed periods against the twelve before, per product category.

    For materials sold in both years, the change comes from their prices, from the total volume at the old
    average price, and from the mix: volume that moved to dearer or cheaper materials. What other materials
    gained or lost is the effect of the assortment. The four add up to the whole change, but for rounding.
    """
    years = calendar.periods_back(cur).filter("back <= 24").withColumn("now", F.col("back") <= 12)
    rows = actual_pivot.join(F.broadcast(years), ["fiscal_year", "fiscal_period"])
    sums = [F.sum(F.when(F.col("now") == now, F.col(c)).otherwise(0)).alias(f"{c}_{int(now)}") for c in ("units", "sales") for now in (False, True)]
    levels = master.select(trim_id("material").alias("material_id"), "product_hierarchy_level_1")
    per = rows.groupBy("material_id").agg(*sums).na.fill(0).join(levels, "material_id", "left")
    both = (F.col("units_0") > 0) & (F.col("units_1") > 0)
    u0, u1, s0, s1 = (F.when(both, F.col(c)).otherwise(0).cast("double") for c in ("units_0", "units_1", "sales_0", "sales_1"))
    at_old_price = F.when(both, u1 * s0 / u0).otherwise(0.0)
    out = per.groupBy("product_hierarchy_level_1").agg(
        F.sum("sales_0").alias("sales_before"),
        F.sum("sales_1").alias("sales_now"),
        F.sum(s1 - at_old_price).alias("price"),
        F.sum(at_old_price - s0).alias("volume_and_mix"),
        F.coalesce(F.try_divide((F.sum(u1) - F.sum(u0)) * F.sum(s0), F.sum(u0)), F.lit(0.0)).alias("volume"),
        F.sum(F.when(both, 0).otherwise(F.col("sales_1") - F.col("sales_0"))).cast("double").alias("assortment"),
    )
    effects = {"price": F.col("price"), "volume": F.col("volume"), "mix": F.col("volume_and_mix") - F.col("volume"), "assortment": F.col("assortment")}
    return cur.guard(
        conform(
            out.withColumns({f"{k}_effect": F.round(v, 2) for k, v in effects.items()}),
            "product_hierarchy_level_1 string, sales_before decimal(38,2), sales_now decimal(38,2), price_effect double, "
            "volume_effect double, mix_effect double, assortment_effect double",
        )
    )


def monthly_actual_units(actual_pivot: DataFrame) -> DataFrame:
    """Actual units per (material, year, month), non-NULL materials and units only."""
    return (
        actual_pivot.filter(F.col("units").isNotNull() & F.col("material_id").isNotNull())
        .groupBy("material_id", F.col("fiscal_year").alias("year"), F.col("fiscal_period").alias("month"))
        .agg(F.sum("units").alias("units"))
    )


def seasonality_index(actual_pivot: DataFrame, min_months: int = 12) -> DataFrame:
    """Per material with at least `min_months` months of actuals: average units per calendar month over
    years, relative to the material's average over all its months."""
    monthly = monthly_actual_units(actual_pivot)
    per_material = Window.partitionBy("material_id")
    rows = monthly.withColumn("n_months", F.count(F.lit(1)).over(per_material)).withColumn(
        "overall", F.avg(F.col("units").cast("double")).over(per_material)
    )
    rows = rows.filter(F.col("n_months") >= min_months)
    out = rows.groupBy("material_id", "month").agg(
        F.avg(F.col("units").cast("double")).alias("avg_units"), F.first("overall").alias("overall")
    )
    out = out.withColumn("index", F.when(F.col("overall") != 0, F.col("avg_units") / F.col("overall")))
    return conform(out, "material_id string, month int, avg_units double, index double")


def weekly_order_completions(current_orders: DataFrame) -> DataFrame:
    """Per week of actual finish (weeks start on Monday): orders completed, delivered and ordered
    quantity and the delivered share. Orders without a finish or finishing before their start are
    left out."""
    finished_before_start = F.coalesce(F.col("act_finish_date") < F.col("bsc_start"), F.lit(False))
    done = current_orders.filter(F.col("act_finish_date").isNotNull() & ~finished_before_start)
    out = done.groupBy(F.date_trunc("week", "act_finish_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("del_quantity", F.lit(0))).alias("delivered"),
        F.sum("order_quantity").alias("ordered"),
    )
    out = out.withColumn(
        "yield_ratio", F.when(F.col("ordered") != 0, F.col("delivered").cast("double") / F.col("ordered").cast("double"))
    )
    return conform(out, "week_start date, orders bigint, delivered decimal(38,3), ordered decimal(38,3), yield_ratio double")
