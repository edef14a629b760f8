"""Fiscal calendar: period enrichment, the current period and the week-to-period map.

The calendar has one row per day and does not grow with the business data (a few hundred rows per
year), so the period tables derived from it are small by construction and are broadcast to the
fact tables they annotate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 6, 15)

CALENDAR_PERIODS_COLUMNS = (
    "date date, fiscal_year int, fiscal_period int, first_day_of_period date, "
    "is_first_day_of_period int, period_days_count int"
)


def period_table(calendar: DataFrame) -> DataFrame:
    """One row per fiscal period: fiscal_year, fiscal_period, first_day_of_period, period_days_count.

    period_days_count is the number of days integer-divided by two, minus one (the half-period offset).
    """
    return calendar.groupBy("fiscal_year", "fiscal_period").agg(
        F.min("date").alias("first_day_of_period"),
        (F.expr("count(date) div 2") - 1).cast("int").alias("period_days_count"),
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Every calendar column plus first_day_of_period, is_first_day_of_period and period_days_count."""
    periods = period_table(calendar)
    return calendar.join(F.broadcast(periods), ["fiscal_year", "fiscal_period"]).withColumn(
        "is_first_day_of_period", (F.col("date") == F.col("first_day_of_period")).cast("int")
    )


def fiscal_calendar_periods(calendar: DataFrame) -> DataFrame:
    """Each calendar day with its integer period keys, the period's first day, a first-day flag
    derived from the dates (not the stored flag) and the half-period offset."""
    return calendar_days(calendar).select(
        "date",
        "fiscal_year",
        "fiscal_period",
        "first_day_of_period",
        "is_first_day_of_period",
        "period_days_count",
    )


def day_periods(calendar: DataFrame) -> DataFrame:
    """Calendar day -> (fiscal_year, fiscal_period, first_day_of_period); for date lookups."""
    return fiscal_calendar_periods(calendar).select("date", "fiscal_year", "fiscal_period", "first_day_of_period")


def first_days(calendar: DataFrame) -> DataFrame:
    """The first day of every period with its keys: date, fiscal_year, fiscal_period."""
    return period_table(calendar).select(
        F.col("first_day_of_period").alias("date"), "fiscal_year", "fiscal_period"
    )


def current_fiscal_period(calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The period containing `as_of`: one row (date = its first day, fiscal_year, fiscal_period);
    no row when `as_of` is not a calendar date."""
    return (
        fiscal_calendar_periods(calendar)
        .filter(F.col("date") == F.lit(as_of))
        .select(F.col("first_day_of_period").alias("date"), "fiscal_year", "fiscal_period")
    )


@dataclass(frozen=True)
class CurrentPeriod:
    """The current fiscal period as literal columns, resolved once when a job is built.

    Comparisons with literals reach the Parquet scan (and partition pruning) as plain filters. All
    three are NULL when `as_of` lies outside the calendar; jobs then return no rows (see :meth:`guard`).
    """

    first_day: Column
    fiscal_year: Column
    fiscal_period: Column
    as_of: dt.date
    found: bool
    first_day_value: dt.date | None = None

    @classmethod
    def of_values(cls, as_of: dt.date, first_day, fiscal_year, fiscal_period) -> "CurrentPeriod":
        return cls(
            first_day=F.lit(first_day).cast("date"),
            fiscal_year=F.lit(fiscal_year).cast("int"),
            fiscal_period=F.lit(fiscal_period).cast("int"),
            as_of=as_of,
            found=first_day is not None,
            first_day_value=first_day,
        )

    @classmethod
    def of(cls, calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> "CurrentPeriod":
        row = current_fiscal_period(calendar, as_of).first()
        return cls.of_values(as_of, *(row if row is not None else (None, None, None)))

    def guard(self, df: DataFrame) -> DataFrame:
        """Empty the result when there is no current period."""
        return df if self.found else df.filter(F.lit(False))


def week_period_map(calendar: DataFrame, from_date: Column | None = None) -> DataFrame:
    """Each week key (year*100 + week) mapped to the period of its earliest day.

    A week spanning two periods belongs to the earlier one. With `from_date`, days before it are
    removed first, so a week keeps only the periods of its remaining days.
    """
    return weeks_of_days(calendar_days(calendar), from_date)


def weeks_of_days(days: DataFrame, from_date: Column | None = None) -> DataFrame:
    """week_period_map over already enriched calendar days."""
    if from_date is not None:
        days = days.filter(F.col("date") >= from_date)
    earliest = days.groupBy("YearWeekINT").agg(
        F.min(F.struct("date", "fiscal_year", "fiscal_period", "first_day_of_period")).alias("d")
    )
    return earliest.select(
        F.col("YearWeekINT").alias("year_week"),
        F.col("d.fiscal_year").alias("fiscal_year"),
        F.col("d.fiscal_period").alias("fiscal_period"),
        F.col("d.first_day_of_period").alias("first_day_of_period"),
    )


class FiscalCalendar:
    """The enriched calendar and its lookups (days, periods, week map), built once per job.

    The calendar holds one row per day and does not grow with the business data (a few hundred
    rows per year), so its lookups are cached in executor memory after first use and broadcast to the
    facts they annotate; the current period is resolved once into literals.
    """

    def __init__(self, calendar: DataFrame):
        self._days = calendar_days(calendar).cache()
        self._periods = period_table(calendar).cache()
        self._weeks = weeks_of_days(self._days).cache()

    def days(self) -> DataFrame:
        """One row per day: date, fiscal_year, fiscal_period, first_day_of_period, period_days_count,
        is_first_day_of_period, YearWeekINT, fiscaldateint."""
        return self._days

    def periods(self) -> DataFrame:
        """One row per period: fiscal_year, fiscal_period, first_day_of_period, period_days_count."""
        return self._periods

    def day_periods(self) -> DataFrame:
        return self._days.select("date", "fiscal_year", "fiscal_period", "first_day_of_period")

    def first_days(self) -> DataFrame:
        return self._periods.select(F.col("first_day_of_period").alias("date"), "fiscal_year", "fiscal_period")

    def week_map(self, from_date: dt.date | None = None) -> DataFrame:
        """Week key -> period of the week's earliest day (on or after `from_date` when given)."""
        if from_date is None:
            return self._weeks
        return weeks_of_days(self._days, F.lit(from_date))

    def periods_ahead(self, cur: CurrentPeriod) -> DataFrame:
        """The periods from the current one on, numbered from 1 (`ahead`), with their first day."""
        return self._periods.filter(F.col("first_day_of_period") >= cur.first_day).select(
            F.row_number().over(Window.orderBy("first_day_of_period")).alias("ahead"),
            "fiscal_year",
            "fiscal_period",
            "first_day_of_period",
        )

    def periods_back(self, cur: CurrentPeriod) -> DataFrame:
        """The periods before the current one, numbered backwards from 1 (`back`)."""
        return self._periods.filter(F.col("first_day_of_period") < cur.first_day).select(
            F.row_number().over(Window.orderBy(F.col("first_day_of_period").desc())).alias("back"),
            "fiscal_year",
            "fiscal_period",
        )

    def current(self, as_of: dt.date = DEFAULT_AS_OF) -> CurrentPeriod:
        """The period containing `as_of` as literals (not found: all NULL)."""
        row = (
            self._days.filter(F.col("date") == F.lit(as_of))
            .select("first_day_of_period", "fiscal_year", "fiscal_period")
            .first()
        )
        return CurrentPeriod.of_values(as_of, *(row if row is not None else (None, None, None)))
