"""Demand models learnt from actual monthly units: a per-material statistical forecast and demand-pattern classes.

Both start from the same zero-filled history: actual units per material and fiscal period before the
current period, from the material's first period with actuals up to the last closed period (a month
without a row is a month without demand). Periods are numbered in calendar order from the fiscal
calendar, so the history and the forecast horizon never assume a fixed number of periods per year.

Scale: the raw actuals are pre-aggregated to one row per material and period (map-side partial
aggregation, so a material holding a large share of the rows collapses before the shuffle); every
step after that works on materials x periods, which the calendar bounds. Per-material fits are
grouped aggregates (Spark's ``regr_slope`` / ``regr_intercept``) and windows partitioned by material;
only the calendar's period list is broadcast.

Forecast model, per material:

* ``intermittent`` (average demand interval ADI >= 1.32 periods): a flat Croston-style rate, the
  weighted mean of all periods (zeros included) times the bias correction 0.95;
* ``trend`` / ``seasonal_trend``: a damped linear trend (damping 0.9) fitted by weighted least squares
  on all deseasonalised periods, times the seasonal index of the target period's position in the year;
  never below zero. The indices come from a ratio-to-moving-average decomposition, so a trend does not
  leak into them; ``trend`` is a history too short to hold any such ratio.

All closed history counts. A period's weight halves with every twelve periods of age, and slope and
indices lean towards no trend and no season the more, the fewer observations they rest on; no length of
history switches the model.

Demand classes follow Syntetos and Boylan: ADI below 1.32 and squared coefficient of variation of
the non-zero demand sizes (CV2) below 0.49 is smooth, ADI low / CV2 high erratic, ADI high / CV2 low
intermittent, both high lumpy. Seasonality and trend labels come from the same fit; a material is
only called seasonal when it has demand in most periods (ADI below the cut-off).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

# Syntetos-Boylan cut-offs: average demand interval and squared CV of non-zero demand sizes.
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49
# Croston bias correction (1 - alpha/2 with smoothing alpha = 0.1) and trend damping per period.
SBA_FACTOR = 0.95
DAMPING = 0.9
# Weight of a period relative to the one after it; observations of "no season" that each index holds.
DECAY = 0.5 ** (1 / 12)
SEASON_PRIOR = 0.1
HALF_YEAR = 6
HORIZON = 18
# Label thresholds: relative trend per period and seasonal amplitude (std of the indices).
TREND_LABEL_CUTOFF = 0.01
SEASONAL_LABEL_CUTOFF = 0.25

FORECAST_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, horizon int, "
    "forecast_units double, model string, history_periods int"
)
PATTERN_COLUMNS = (
    "material_id string, history_periods int, demand_periods int, mean_units double, adi double, cv2 double, "
    "trend_per_period double, seasonal_amplitude double, forecast_ratio double, demand_class string, "
    "seasonality string, trend string, policy_group string"
)


def numbered_periods(calendar: FiscalCalendar) -> DataFrame:
    """Every fiscal period with its position t in calendar order (1, 2, ...). Calendar-bounded."""
    order = Window.orderBy("first_day_of_period")
    return calendar.periods().select(
        "fiscal_year", "fiscal_period", "first_day_of_period", F.row_number().over(order).alias("t")
    )


def last_closed_t(calendar: FiscalCalendar, cur: CurrentPeriod) -> int:
    """Position of the last period before the current one: the number of calendar periods starting
    before it (a count over the period list, resolved once like the current period)."""
    if not cur.found:
        return 0
    return calendar.periods().filter(F.col("first_day_of_period") < cur.first_day).count()


def monthly_history(actual_pivot: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """Zero-filled actual units per material and closed period.

    Columns: material_id, t, fiscal_period, units (double), end_t (last closed period).
    """
    periods = F.broadcast(numbered_periods(calendar))
    closed = actual_pivot.filter(
        F.col("material_id").isNotNull()
        & F.col("units").isNotNull()
        & (F.col("first_day_of_period") < cur.first_day)
    )
    per_period = closed.groupBy("material_id", "fiscal_year", "fiscal_period").agg(
        F.sum("units").cast("double").alias("units")
    )
    per_period = per_period.join(periods.select("fiscal_year", "fiscal_period", "t"), ["fiscal_year", "fiscal_period"])
    end_t = F.lit(last_closed_t(calendar, cur))
    span = per_period.groupBy("material_id").agg(F.min("t").alias("first_t"))
    dense = span.select("material_id", F.explode(F.sequence("first_t", end_t)).alias("t"), end_t.alias("end_t"))
    dense = dense.join(periods.select("t", "fiscal_period"), "t")
    return dense.join(per_period.select("material_id", "t", "units"), ["material_id", "t"], "left").select(
        "material_id", "t", "fiscal_period", F.coalesce("units", F.lit(0.0)).alias("units"), "end_t"
    )


def _with_seasonal_index(history: DataFrame) -> DataFrame:
    """History rows with n (history length), mean and the seasonal index of each row's period position.

    Classical ratio-to-moving-average decomposition: each period's units over the centred 2x12 moving
    average around it (periods with a full window only), averaged per position in the year and
    scaled so the positions average 1. Each index is averaged with `SEASON_PRIOR` observations of 1, so it
    is 1 without any ratio.
    All steps are windows over one material's periods.
    """
    per_material = Window.partitionBy("material_id")
    ordered = per_material.orderBy("t")
    around = ordered.rowsBetween(-HALF_YEAR, HALF_YEAR)
    per_position = Window.partitionBy("material_id", "fiscal_period")
    rows = history.withColumn("n", F.count(F.lit(1)).over(per_material)).withColumn(
        "mean", F.avg("units").over(per_material)
    )
    ends = F.lag("units", HALF_YEAR).over(ordered) + F.lead("units", HALF_YEAR).over(ordered)
    moving = (F.sum("units").over(around) - F.lit(0.5) * ends) / F.lit(2.0 * HALF_YEAR)
    full = F.count(F.lit(1)).over(around) == 2 * HALF_YEAR + 1
    rows = rows.withColumn("_ratio", F.when(full & (moving > 0), F.col("units") / moving))
    rows = rows.withColumn("_raw", F.avg("_ratio").over(per_position)).withColumn(
        "_weight", F.lit(1.0) / F.count(F.lit(1)).over(per_position)
    )
    scale = F.sum(F.col("_raw") * F.col("_weight")).over(per_material) / F.sum(
        F.when(F.col("_raw").isNotNull(), F.col("_weight"))
    ).over(per_material)
    seen = F.count("_ratio").over(per_position)
    index = (seen * F.coalesce(F.col("_raw") / scale, F.lit(1.0)) + SEASON_PRIOR) / (seen + SEASON_PRIOR)
    return (
        rows.withColumn("season_index", F.when(scale > 0, index).otherwise(F.lit(1.0)))
        .withColumn("ratios", F.count("_ratio").over(per_material))
        .drop("_ratio", "_raw", "_weight")
    )


def seasonal_indices(indexed: DataFrame) -> DataFrame:
    """Per material and period position: the seasonal index (from :func:`_with_seasonal_index` rows)."""
    return indexed.groupBy("material_id", "fiscal_period").agg(F.first("season_index").alias("season_index"))


def demand_fit(indexed: DataFrame) -> DataFrame:
    """One row per material: the statistics both models use.

    n, end_t, mean, demand_periods (non-zero), size_mean / size_sd (non-zero sizes), ratios (seasonal
    observations), recent_mean (weighted), slope per period and level_end (weighted least squares on all
    deseasonalised periods, read at the last one) and the seasonal amplitude (standard deviation of the
    twelve position indices).
    """
    age = (F.col("end_t") - F.col("t")).cast("double")
    rows = indexed.withColumn("_w", F.pow(F.lit(DECAY), age)).withColumn("_x", -age)
    deseasonalised = F.when(F.col("season_index") > 0, F.col("units") / F.col("season_index")).otherwise(F.col("units"))
    demand = F.col("units") > 0
    fit = rows.groupBy("material_id").agg(
        F.first("n").alias("n"),
        F.first("end_t").alias("end_t"),
        F.first("mean").alias("mean"),
        F.sum(demand.cast("int")).alias("demand_periods"),
        F.avg(F.when(demand, F.col("units"))).alias("size_mean"),
        F.stddev_pop(F.when(demand, F.col("units"))).alias("size_sd"),
        F.first("ratios").alias("ratios"),
        (F.sum(F.col("_w") * F.col("units")) / F.sum("_w")).alias("recent_mean"),
        F.sum("_w").alias("_sw"),
        F.sum(F.col("_w") * F.col("_x")).alias("_sx"),
        F.sum(F.col("_w") * F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(F.col("_w") * deseasonalised).alias("_sy"),
        F.sum(F.col("_w") * F.col("_x") * deseasonalised).alias("_sxy"),
    )
    spread = F.col("_sw") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    full_slope = F.when(F.col("n") > 1, (F.col("_sw") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / spread).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", full_slope * (F.col("n") - 1) / (F.col("n") + 1))
    fit = fit.withColumn("level_end", (F.col("_sy") - F.col("slope") * F.col("_sx")) / F.col("_sw")).drop("_sw", "_sx", "_sxx", "_sy", "_sxy")
    amplitude = seasonal_indices(rows).groupBy("material_id").agg(F.stddev_pop("season_index").alias("seasonal_amplitude"))
    return fit.join(amplitude, "material_id", "left")


def _adi() -> Column:
    return F.col("n").cast("double") / F.col("demand_periods")


def _model() -> Column:
    return (
        F.when(_adi() >= ADI_CUTOFF, F.lit("intermittent"))
        .when(F.col("ratios") > 0, F.lit("seasonal_trend"))
        .otherwise(F.lit("trend"))
    )


def statistical_demand_forecast(
    actual_pivot: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod, horizon: int = HORIZON
) -> DataFrame:
    """Forecast units per material for the `horizon` periods from the current one (see the module notes)."""
    indexed = _with_seasonal_index(monthly_history(actual_pivot, calendar, cur))
    fit = demand_fit(indexed).filter(F.col("demand_periods") > 0).withColumn("model", _model())
    indices = seasonal_indices(indexed)
    periods = F.broadcast(numbered_periods(calendar))
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).withColumn("t", F.col("end_t") + F.col("horizon"))
    ahead = ahead.join(periods, "t")
    ahead = ahead.join(indices, ["material_id", "fiscal_period"], "left")
    h = F.col("horizon").cast("double")
    damped_steps = F.lit(DAMPING) * (F.lit(1.0) - F.pow(F.lit(DAMPING), h)) / F.lit(1.0 - DAMPING)
    trend_path = F.col("level_end") + F.col("slope") * damped_steps
    seasonal = F.coalesce("season_index", F.lit(1.0))
    value = (
        F.when(F.col("model") == "intermittent", F.lit(SBA_FACTOR) * F.col("recent_mean"))
        .otherwise(trend_path * seasonal)
    )
    out = ahead.withColumn("forecast_units", F.greatest(value, F.lit(0.0))).withColumn("history_periods", F.col("n"))
    return cur.guard(conform(out, FORECAST_COLUMNS))


def demand_patterns(
    actual_pivot: DataFrame, period_forecast: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """One row per material with closed-period demand: demand-shape features and the policy group.

    forecast_ratio compares the released forecast for the current and later periods (mean per
    period) with the mean actual history: above 1 the forecast expects growth. policy_group joins the
    demand class, the seasonality label and the trend label.
    """
    fit = demand_fit(_with_seasonal_index(monthly_history(actual_pivot, calendar, cur))).filter(F.col("demand_periods") > 0)
    ahead = (
        period_forecast.filter(F.col("material_id").isNotNull() & (F.col("first_day_of_period") >= cur.first_day))
        .groupBy("material_id")
        .agg(F.avg(F.col("forecast").cast("double")).alias("forecast_mean"))
    )
    rows = fit.join(ahead, "material_id", "left")
    cv2 = F.when(F.col("size_mean") > 0, F.pow(F.col("size_sd") / F.col("size_mean"), 2))
    trend_rel = F.when(F.col("mean") > 0, F.col("slope") / F.col("mean"))
    rows = rows.select(
        "*",
        _adi().alias("adi"),
        F.coalesce(cv2, F.lit(0.0)).alias("cv2"),
        trend_rel.alias("trend_per_period"),
        F.when(F.col("mean") > 0, F.col("forecast_mean") / F.col("mean")).alias("forecast_ratio"),
    )
    demand_class = (
        F.when((F.col("adi") < ADI_CUTOFF) & (F.col("cv2") < CV2_CUTOFF), F.lit("smooth"))
        .when(F.col("adi") < ADI_CUTOFF, F.lit("erratic"))
        .when(F.col("cv2") < CV2_CUTOFF, F.lit("intermittent"))
        .otherwise(F.lit("lumpy"))
    )
    seasonality = F.when(
        (F.col("adi") < ADI_CUTOFF) & (F.col("seasonal_amplitude") >= SEASONAL_LABEL_CUTOFF),
        F.lit("seasonal"),
    ).otherwise(F.lit("non_seasonal"))
    trend = (
        F.when(F.col("trend_per_period") >= TREND_LABEL_CUTOFF, F.lit("growing"))
        .when(F.col("trend_per_period") <= -TREND_LABEL_CUTOFF, F.lit("declining"))
        .otherwise(F.lit("flat"))
    )
    rows = rows.select(
        "*",
        demand_class.alias("demand_class"),
        seasonality.alias("seasonality"),
        trend.alias("trend"),
    ).select(
        "*",
        F.concat_ws("/", "demand_class", "seasonality", "trend").alias("policy_group"),
        F.col("n").alias("history_periods"),
        F.col("mean").alias("mean_units"),
    )
    return cur.guard(conform(rows, PATTERN_COLUMNS))
