"""Demand side: weekly forecast releases, commercial plan/actual/forecast pivots and the sales fact.

Forecast releases are re-issued every month for the same weeks; only the newest release of each
(material, week, year) counts. That choice is one grouped ``max(struct(release, value))`` per key,
combined map-side, so a material with a tenth of all rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

NET_SALES = "NORMALIZED_NET_SALES"
UNITS = "NORMALIZED_UNITS"
PIVOT_ACCOUNTS = [NET_SALES, UNITS]
KEYS = ["material_id", "fiscal_year", "fiscal_period"]


def newest_release_weeks(forecast: DataFrame, split: tuple[str, ...] = ()) -> DataFrame:
    """One row per (material_id, ForecastWeek, ForecastYear): the greatest ForecastValue (NULL lowest)
    of the newest release (greatest FileYear, then FilePeriod). Markets are not summed; load time and
    arrival order play no part. Rows without a material are ignored. Columns in `split` are further keys.

    Two hash aggregations: the greatest value per (week key, release), then the value of the newest
    release per week key (releases are unique per key after the first step).
    """
    keys = ["material_id", *split, "ForecastWeek", "ForecastYear"]
    release = (F.col("file_year").cast("long") * 1000 + F.col("file_period")).alias("release")
    per_release = (
        forecast.filter(F.col("material_id").isNotNull())
        .groupBy(*keys, release)
        .agg(F.max("ForecastValue").alias("ForecastValue"))
    )
    return per_release.groupBy(*keys).agg(F.max_by("ForecastValue", "release").alias("ForecastValue"))


def weeks_to_periods(weeks: DataFrame, week_map: DataFrame) -> DataFrame:
    """Weekly rows placed in the fiscal period of their week (weeks outside the calendar drop).
    fiscal_year is the forecast year; the period and its first day come from the week map."""
    wm = week_map.select(
        "year_week", F.col("fiscal_period"), F.col("first_day_of_period")
    )
    return weeks.withColumn("year_week", F.col("ForecastYear") * 100 + F.col("ForecastWeek")).join(
        F.broadcast(wm), "year_week"
    ).withColumn("fiscal_year", F.col("ForecastYear"))


def newest_release_periods(forecast: DataFrame, week_map: DataFrame) -> DataFrame:
    """Units of the newest release of each week, summed per material and fiscal period.

    A week lies in one period, so releases are dealt out by material and period once: choosing the
    newest release, summing the weeks and later joins on these keys all find their rows together.
    """
    placed = weeks_to_periods(forecast.filter(F.col("material_id").isNotNull()), week_map).repartition(*KEYS)
    weeks = newest_release_weeks(placed, ("fiscal_year", "fiscal_period", "first_day_of_period"))
    return weeks.groupBy(*KEYS, "first_day_of_period").agg(F.sum("ForecastValue").alias("units"))


ORDERS_FORECAST_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, forecast decimal(38,2)"
)


def orders_forecast(forecast: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Demand forecast per material and fiscal period from the newest release of each week."""
    periods = newest_release_periods(forecast, calendar.week_map())
    return conform(periods.withColumnRenamed("units", "forecast"), ORDERS_FORECAST_COLUMNS)


def orders_forecast_per_site(forecast: DataFrame, market_sites: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """The demand forecast of each site: what `orders_forecast` gives for only the markets it supplies."""
    weeks = newest_release_weeks(forecast.join(market_sites, "Market"), ("site",))
    placed = weeks_to_periods(weeks, calendar.week_map())
    out = placed.groupBy(*KEYS, "site").agg(F.sum("ForecastValue").alias("forecast"))
    return conform(out, "material_id string, site string, fiscal_year int, fiscal_period int, forecast decimal(38,2)")


def orders_forecast_from_weeks(weeks: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Kept weekly values (material_id, ForecastWeek, ForecastYear, ForecastValue) summed per period."""
    placed = weeks_to_periods(weeks, calendar.week_map())
    out = placed.groupBy(*KEYS, "first_day_of_period").agg(F.sum("ForecastValue").alias("forecast"))
    return conform(out, ORDERS_FORECAST_COLUMNS)


def _price_by_month(prices: DataFrame, price_col: str) -> DataFrame:
    return prices.select(
        "material_id",
        F.col("price_year").alias("fiscal_year"),
        F.col("price_month").alias("fiscal_period"),
        F.col(price_col).alias("asp_logic"),
    )


def forecast_release_amount(
    forecast: DataFrame,
    calendar: FiscalCalendar,
    prices: DataFrame,
    first_year: int | None = 2025,
    from_date=None,
    price_col: str = "asp_logic",
    by_period: DataFrame | None = None,
) -> DataFrame:
    """Forecast units per material and period from the newest release, valued at the month's price.

    Weekly rows are summed to (material, period) before meeting the price table; a material-month
    with two prices therefore yields two rows carrying the same units, as a row-level join would.
    With `from_date`, calendar days before it are dropped before weeks map to periods. Without it, the
    result of :func:`orders_forecast` can be given as `by_period` instead of summing the releases again.
    """
    if by_period is not None:
        per_period = by_period.withColumnRenamed("forecast", "units")
        if first_year is not None:
            per_period = per_period.filter(F.col("fiscal_year") >= first_year)
    else:
        if first_year is not None:
            forecast = forecast.filter(F.col("ForecastYear") >= first_year)
        per_period = newest_release_periods(forecast, calendar.week_map(from_date))
    priced = per_period.join(_price_by_month(prices, price_col), KEYS, "left")
    out = priced.groupBy(*KEYS, "first_day_of_period", "asp_logic").agg(
        F.sum("units").alias("units_forecast")
    )
    out = out.withColumn("amount_forecast", (F.col("asp_logic") * F.col("units_forecast")).cast("double"))
    return conform(
        out,
        "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
        "asp_logic decimal(18,4), units_forecast decimal(38,2), amount_forecast double",
    )


def sales_forecast_release_amount(forecast, calendar, prices, first_year: int = 2025, by_period=None) -> DataFrame:
    return forecast_release_amount(forecast, calendar, prices, first_year=first_year, by_period=by_period)


PIVOT_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "sales decimal(38,2), units decimal(38,2)"
)


def _match_fiscal_date(commercial: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Commercial rows of the two pivot accounts matched to the calendar day of fiscal_date_int."""
    days = calendar.days().select(F.col("fiscaldateint").alias("fiscal_date_int"), F.col("date").alias("matched_date"))
    return commercial.filter(F.col("acount").isin(PIVOT_ACCOUNTS)).join(F.broadcast(days), "fiscal_date_int")


def account_pivot(commercial: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Net sales and units side by side per (material, month, year, matched day), all channels summed.

    Rows are dealt out by material and period, as joins of the result need them.
    """
    rows = _match_fiscal_date(commercial, calendar).withColumnsRenamed(
        {"year": "fiscal_year", "month": "fiscal_period", "matched_date": "first_day_of_period"}
    )
    pivoted = (
        rows.repartition(*KEYS)
        .groupBy(*KEYS, "first_day_of_period")
        .pivot("acount", PIVOT_ACCOUNTS)
        .agg(F.sum("amount"))
        .withColumnRenamed(NET_SALES, "sales")
        .withColumnRenamed(UNITS, "units")
    )
    return conform(pivoted, PIVOT_COLUMNS)


def latest_scenario_forecast(commercial_forecast: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Commercial forecast of the latest cycle per target month (across years, scenarios and materials),
    net sales and units side by side.

    The per-month maxima (one row per month value) are joined back without a hint; adaptive
    execution broadcasts them once their measured size is under the broadcast threshold.
    """
    rows = _match_fiscal_date(commercial_forecast, calendar)
    latest = rows.groupBy("month").agg(F.max("scenario_period").alias("scenario_period"))
    kept = rows.join(latest, ["month", "scenario_period"], "left_semi")
    pivoted = (
        kept.groupBy(
            F.col("matched_date").alias("Date"),
            "scenario",
            "scenario_period",
            "scenario_version",
            "period",
            "year",
            "month",
            F.col("fiscal_date_int").cast("string").alias("fiscal_date_int"),
            "material_id",
        )
        .pivot("acount", PIVOT_ACCOUNTS)
        .agg(F.sum("amount"))
        .withColumnRenamed(NET_SALES, "sales")
        .withColumnRenamed(UNITS, "units")
    )
    return conform(
        pivoted,
        "Date date, scenario string, scenario_period int, scenario_version string, period int, year int, "
        "month int, fiscal_date_int string, sales decimal(38,2), units decimal(38,2), material_id string",
    )


def _side(df: DataFrame, tag: str, cols: dict[str, str]) -> DataFrame:
    """Key columns plus the given value columns renamed, and the side's first day tagged."""
    return df.select(
        *KEYS,
        F.col("first_day_of_period").alias(f"fd_{tag}"),
        *[F.col(src).alias(dst) for src, dst in cols.items()],
    )


def _combine_sales(forecast: DataFrame, plan: DataFrame, actual: DataFrame) -> DataFrame:
    """Full outer join of forecast, plan and actual on the period key; keys and first day come from
    the first present side (NULL keys never match, as in SQL)."""
    f = _side(forecast, "f", {"units_forecast": "units_forecast", "amount_forecast": "amount_forecast"})
    p = _side(plan, "p", {"units": "units_plan", "sales": "amount_plan"})
    a = _side(actual, "a", {"units": "units_actual", "sales": "amount_actual"})
    joined = f.join(p, KEYS, "full").join(a, KEYS, "full")
    return joined.withColumn("first_day_of_period", F.coalesce("fd_f", "fd_p", "fd_a"))


FACT_SALES_COLUMNS = (
    "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "units_plan decimal(38,2), units_plan_with_actual decimal(38,2), units_forecast decimal(38,2), "
    "units_forecast_with_actual decimal(38,2), units_actual decimal(38,2), amount_plan double, "
    "amount_plan_with_actual double, amount_forecast double, amount_forecast_with_actual double, "
    "amount_actual double"
)


def fact_sales(
    forecast_amount: DataFrame,
    plan_pivot: DataFrame,
    actual_pivot: DataFrame,
    produced: DataFrame,
    cur: CurrentPeriod,
    first_year: int = 2025,
) -> DataFrame:
    """Sales fact for produced materials: forecast, plan and actual units and amounts per period,
    switched to actuals before the current period."""
    plan = plan_pivot.filter(F.col("fiscal_year") >= first_year)
    actual = actual_pivot.filter(F.col("fiscal_year") >= first_year)
    combined = _combine_sales(forecast_amount, plan, actual).join(produced, "material_id", "left_semi")
    future = F.col("first_day_of_period") >= cur.first_day

    def switched(x: str, actual_col: str) -> Column:
        return F.when(future, F.col(x)).otherwise(F.col(actual_col))

    out = combined.select(
        *KEYS,
        "first_day_of_period",
        "units_plan",
        switched("units_plan", "units_actual").alias("units_plan_with_actual"),
        "units_forecast",
        switched("units_forecast", "units_actual").alias("units_forecast_with_actual"),
        "units_actual",
        "amount_plan",
        switched("amount_plan", "amount_actual").alias("amount_plan_with_actual"),
        "amount_forecast",
        switched("amount_forecast", "amount_actual").alias("amount_forecast_with_actual"),
        "amount_actual",
    )
    return cur.guard(conform(out, FACT_SALES_COLUMNS))


def fact_sales_archive(
    forecast: DataFrame,
    plan_pivot: DataFrame,
    actual_pivot: DataFrame,
    calendar: FiscalCalendar,
    prices: DataFrame,
    cur: CurrentPeriod,
    first_year: int = 2025,
) -> DataFrame:
    """Earlier sales fact: forecast only from the current period on (older price column), plan from
    first_year, actuals of first_year only; all materials, no actual switch."""
    f = forecast_release_amount(forecast, calendar, prices, first_year=None, from_date=cur.first_day_value, price_col="asp")
    plan = plan_pivot.filter(F.col("fiscal_year") >= first_year)
    actual = actual_pivot.filter(F.col("fiscal_year") == first_year)
    out = _combine_sales(f, plan, actual)
    return cur.guard(
        conform(
            out,
            "material_id string, fiscal_year int, fiscal_period int, first_day_of_period date, "
            "units_plan decimal(38,2), units_forecast decimal(38,2), units_actual decimal(38,2), "
            "amount_plan double, amount_forecast double, amount_actual double",
        )
    )


def final_sales(forecast_by_period: DataFrame, plan_pivot: DataFrame) -> DataFrame:
    """Demand forecast next to the commercial plan per material and period (full outer join)."""
    f = forecast_by_period.select(*KEYS, F.col("forecast").alias("units_forecast"))
    p = plan_pivot.select(*KEYS, F.col("sales").alias("sales_plan"), F.col("units").alias("units_plan"))
    return conform(
        f.join(p, KEYS, "full"),
        "material_id string, fiscal_year int, fiscal_period int, units_forecast decimal(38,2), "
        "sales_plan decimal(38,2), units_plan decimal(38,2)",
    )
