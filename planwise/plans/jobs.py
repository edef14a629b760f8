"""Planning jobs: each takes a Spark session and the folder holding the planning sources and returns
the job's result as a DataFrame. Building a job resolves the current period; jobs that learn from the data or
write steps to the checkpoint folder say so.

The as-of date stands for "today" and is always a parameter; the wall clock is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwise.operators import analytics as ana
from planwise.operators import approximate as approx
from planwise.operators import backtest
from planwise.operators import calendar as cal
from planwise.operators import capacity, consensus
from planwise.operators import demand
from planwise.operators import inventory as inv
from planwise.operators import lateness, latest, level_shifts
from planwise.operators import materials as mat
from planwise.operators import obsolescence as obs
from planwise.operators import order_finish, pegging
from planwise.operators import production as prod
from planwise.operators import sales
from planwise.operators import sequential as seq
from planwise.operators import site_supply, stockout
from planwise.operators import supply_risk as risk
from planwise.sources.tables import MATERIAL_COLUMNS, KnownSources, PlanningSources, trim_id

DEFAULT_AS_OF = cal.DEFAULT_AS_OF
FIRST_YEAR = 2025
#: Past dates whose projections are computed at the same time.
REPLAYS_AT_ONCE = 4

#: Rows chosen over the whole catalog, by the job that returns them; several views start from each.
SELECTIONS: dict[str, Callable[[PlanningSources], DataFrame]] = {
    "latest_plan_snapshot_pmn_date": lambda src: latest.latest_plan_snapshot_pmn_date(src.production_plan()),
    "latest_plan_snapshot_per_site": lambda src: latest.latest_plan_snapshot_per_site(src.production_plan()),
    "latest_plan_snapshot_per_key": lambda src: latest.latest_plan_snapshot_per_key(src.production_plan()),
    "latest_order_snapshot": lambda src: latest.latest_order_snapshot(src.production_orders()),
}


class PlanningContext:
    """Sources plus the as-of parameters, with the shared intermediate results every job composes."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date = DEFAULT_AS_OF,
        first_year: int = FIRST_YEAR,
        materials: list[str] | DataFrame | None = None,
        extra_dirs: tuple[str, ...] | list[str] = (),
        sources: PlanningSources | None = None,
    ):
        self.spark = spark
        self.src = sources or PlanningSources(spark, source_dir, materials, extra_dirs)
        self.as_of = as_of
        self.first_year = first_year
        self.calendar = cal.FiscalCalendar(self.src.calendar())
        self.cur = self.calendar.current(as_of)
        # Views already written as tables in the current publication run, by view name. Later views
        # read them instead of recomputing their plans, which also ends their lineage at a table.
        self.published: dict[str, DataFrame] = {}
        # Selections written as tables in the same way, over all materials.
        self.selected: dict[str, DataFrame] = {}

    def _reused(self, view: str, build: Callable[[], DataFrame]) -> DataFrame:
        if view in self.published:
            return self.published[view]
        return build()

    def selection(self, name: str) -> DataFrame:
        """The rows of one of SELECTIONS, whatever materials the sources are narrowed to."""
        return self.selected[name] if name in self.selected else SELECTIONS[name](self.src)

    # Shared building blocks --------------------------------------------------------------------
    def lead_time(self) -> DataFrame:
        return latest.latest_lead_time(self.src.lead_times())

    def plan_pmn_date(self) -> DataFrame:
        return self.src.narrowed(self.selection("latest_plan_snapshot_pmn_date"))

    def plan_per_site(self) -> DataFrame:
        return self.src.narrowed(self.selection("latest_plan_snapshot_per_site"))

    def plan_per_key(self) -> DataFrame:
        return self.selection("latest_plan_snapshot_per_key")

    def orders_latest(self) -> DataFrame:
        return self.src.narrowed(self.selection("latest_order_snapshot"))

    def fact_production(self) -> DataFrame:
        return self._reused(
            "fact_production",
            lambda: prod.fact_production(
                self.plan_pmn_date(), self.orders_latest(), self.src.unit_prices(), self.calendar, self.cur, self.first_year
            ),
        )

    def produced_materials(self) -> DataFrame:
        return prod.produced_materials(
            self.plan_pmn_date(), self.orders_latest(), self.calendar, self.cur, self.first_year
        )

    def plan_pivot(self) -> DataFrame:
        return self._reused("sales_plan_pivot", lambda: sales.account_pivot(self.src.commercial_plan(), self.calendar))

    def orders_forecast(self) -> DataFrame:
        return self._reused("orders_forecast", lambda: sales.orders_forecast(self.src.forecast_releases(), self.calendar))

    def actual_pivot(self) -> DataFrame:
        return sales.account_pivot(self.src.commercial_actual(), self.calendar)

    def forecast_amount(self) -> DataFrame:
        return sales.sales_forecast_release_amount(
            self.src.forecast_releases(),
            self.calendar,
            self.src.unit_prices(),
            self.first_year,
            by_period=self.published.get("orders_forecast"),
        )

    def fact_sales(self) -> DataFrame:
        return self._reused(
            "fact_sales",
            lambda: sales.fact_sales(
                self.forecast_amount(),
                self.plan_pivot(),
                self.actual_pivot(),
                self.produced_materials(),
                self.cur,
                self.first_year,
            ),
        )

    def fact_sales_archive(self) -> DataFrame:
        return sales.fact_sales_archive(
            self.src.forecast_releases(),
            self.plan_pivot(),
            self.actual_pivot(),
            self.calendar,
            self.src.unit_prices(),
            self.cur,
            self.first_year,
        )

    def opening_stock(self) -> DataFrame:
        return inv.opening_stock(self.src.stock_snapshots(), self.calendar, self.first_year)

    def combine(self) -> DataFrame:
        return inv.supply_demand_combine(
            prod.plan_shifted_v2(self.plan_per_site(), self.lead_time(), self.calendar),
            prod.forecast_shifted_v2(self.orders_latest(), self.lead_time(), self.calendar),
            self.fact_sales(),
            self.opening_stock(),
        )

    def combine_v1(self) -> DataFrame:
        return inv.supply_demand_combine(
            prod.plan_shifted_v1(self.plan_pmn_date(), self.lead_time(), self.calendar, self.first_year),
            prod.forecast_shifted_v1(self.orders_latest(), self.lead_time(), self.calendar, self.first_year),
            self.fact_sales(),
            self.opening_stock(),
        )

    def combine_full_stock(self) -> DataFrame:
        return inv.supply_demand_combine(
            prod.plan_shifted_v2(self.plan_per_site(), self.lead_time(), self.calendar),
            prod.forecast_shifted_dev(self.orders_latest(), self.lead_time(), self.calendar),
            self.fact_sales_archive(),
            self.opening_stock(),
            full_stock=True,
        )

    def projection_v2(self) -> DataFrame:
        return self._reused("inventory_projection_v2", lambda: inv.inventory_projection_v2(self.combine(), self.cur))

    def projection_v1(self) -> DataFrame:
        return inv.inventory_projection_v1(self.combine_v1(), self.src.unit_prices(), self.cur)

    def batch_periods(self) -> DataFrame:
        return obs.batch_obsolescence_period(self.src.batch_stock(), self.calendar, self.cur, self.first_year)

    def obsolescence(self) -> DataFrame:
        return obs.obsolescence_by_period(self.batch_periods())

    def with_obsolescence_netted(self) -> DataFrame:
        return obs.inventory_with_obsolescence_netted(self.projection_v2(), self.obsolescence(), self.cur)

    def current_stock(self) -> DataFrame:
        return risk.current_stock(self.src.stock_snapshots(), self.cur)

    def outlook(self) -> DataFrame:
        supply = prod.forecast_shifted_v2(self.orders_latest(), self.lead_time(), self.calendar)
        return risk.outlook(self.orders_forecast(), supply, self.current_stock(), self.calendar, self.cur)

    def stock_coverage(self) -> DataFrame:
        classes = risk.demand_classes(self.actual_pivot(), self.calendar, self.cur)
        return risk.safety_stock_coverage(
            self.outlook(), self.current_stock(), classes, self.src.setting("coverage_targets"), self.cur
        )

    def current_orders(self) -> DataFrame:
        return latest.current_production_orders(self.src.production_orders())


def _ctx(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> PlanningContext:
    return PlanningContext(spark, source_dir, as_of, first_year)


# Calendar ------------------------------------------------------------------------------------------


def fiscal_calendar_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily calendar with integer period keys, period first day, first-day flag and half-period offset."""
    return cal.fiscal_calendar_periods(PlanningSources(spark, source_dir).calendar())


def current_fiscal_period(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fiscal period containing as_of: its first day, year and period (empty outside the calendar)."""
    return cal.current_fiscal_period(PlanningSources(spark, source_dir).calendar(), as_of)


def week_period_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week key -> fiscal period of the week's earliest day."""
    return cal.week_period_map(PlanningSources(spark, source_dir).calendar())


# Latest snapshots ----------------------------------------------------------------------------------


def latest_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest planned delivery time per material."""
    return latest.latest_lead_time(PlanningSources(spark, source_dir).lead_times())


def latest_plan_snapshot_pmn_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan rows of any site dated on the latest PMN plan date."""
    return latest.latest_plan_snapshot_pmn_date(PlanningSources(spark, source_dir).production_plan())


def latest_plan_snapshot_per_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan rows from each site's latest plan date."""
    return latest.latest_plan_snapshot_per_site(PlanningSources(spark, source_dir).production_plan())


def latest_plan_snapshot_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan rows from the latest plan date per combined material key and target period."""
    return latest.latest_plan_snapshot_per_key(PlanningSources(spark, source_dir).production_plan())


def latest_order_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production order rows of the latest weekly extract."""
    return latest.latest_order_snapshot(PlanningSources(spark, source_dir).production_orders())


def latest_stock_per_material(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent stock count per material."""
    return latest.latest_stock_per_material(PlanningSources(spark, source_dir).stock_snapshots())


def current_production_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per production order from the weekly extracts."""
    return latest.current_production_orders(PlanningSources(spark, source_dir).production_orders())


def opening_stock(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Stock on each period's first day as that period's opening inventory."""
    return _ctx(spark, source_dir, as_of, first_year).opening_stock()


# Production ----------------------------------------------------------------------------------------


def plan_shifted_v1(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Latest PMN-date plan moved by half a period plus the scaled lead time."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.plan_shifted_v1(c.plan_pmn_date(), c.lead_time(), c.calendar, first_year)


def plan_shifted_v2(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Latest per-site plan moved by 15 days plus the unscaled lead time."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.plan_shifted_v2(c.plan_per_site(), c.lead_time(), c.calendar)


def forecast_shifted_v1(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Latest-extract orders, yield-discounted, moved by the scaled lead time."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.forecast_shifted_v1(c.orders_latest(), c.lead_time(), c.calendar, first_year)


def forecast_shifted_v2(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Latest-extract orders, yield-discounted, moved by the unscaled lead time."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.forecast_shifted_v2(c.orders_latest(), c.lead_time(), c.calendar)


def forecast_shifted_dev(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Latest-extract orders moved by the unscaled lead time, no yield factor."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.forecast_shifted_dev(c.orders_latest(), c.lead_time(), c.calendar)


def fact_production(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Production fact: plan, yield-adjusted order forecast and actual output per material and period."""
    return _ctx(spark, source_dir, as_of, first_year).fact_production()


def fact_production_archive(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Earlier production fact without yield or price."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.fact_production_archive(c.plan_pmn_date(), c.orders_latest(), c.calendar, c.cur, first_year)


def production_listing(spark, source_dir) -> DataFrame:
    """Latest plan per material key and period with source site code and placeholder forecast."""
    c = _ctx(spark, source_dir)
    return prod.production_listing(c.plan_per_key(), c.calendar)


def lead_time_audit_orders(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Row-level audit of the order lead-time shift."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return prod.lead_time_audit_orders(c.orders_latest(), c.lead_time(), c.calendar, c.cur, first_year)


def lead_time_audit_plan(spark, source_dir) -> DataFrame:
    """Row-level audit of the plan lead-time shift."""
    c = _ctx(spark, source_dir)
    return prod.lead_time_audit_plan(c.plan_per_site(), c.lead_time(), c.calendar)


# Sales ---------------------------------------------------------------------------------------------


def orders_forecast(spark, source_dir) -> DataFrame:
    """Demand forecast per material and fiscal period from the newest release of each week."""
    src = PlanningSources(spark, source_dir)
    return sales.orders_forecast(src.forecast_releases(), cal.FiscalCalendar(src.calendar()))


def sales_forecast_release_amount(spark, source_dir, first_year=FIRST_YEAR) -> DataFrame:
    """Newest-release forecast units per material and period valued at the month's price."""
    src = PlanningSources(spark, source_dir)
    return sales.sales_forecast_release_amount(
        src.forecast_releases(), cal.FiscalCalendar(src.calendar()), src.unit_prices(), first_year
    )


def sales_plan_pivot(spark, source_dir) -> DataFrame:
    """Commercial plan with net sales and units side by side."""
    src = PlanningSources(spark, source_dir)
    return sales.account_pivot(src.commercial_plan(), cal.FiscalCalendar(src.calendar()))


def sales_actual_pivot(spark, source_dir) -> DataFrame:
    """Commercial actuals with net sales and units side by side."""
    src = PlanningSources(spark, source_dir)
    return sales.account_pivot(src.commercial_actual(), cal.FiscalCalendar(src.calendar()))


def latest_scenario_forecast(spark, source_dir) -> DataFrame:
    """Commercial forecast of the latest cycle per target month."""
    src = PlanningSources(spark, source_dir)
    return sales.latest_scenario_forecast(src.commercial_forecast(), cal.FiscalCalendar(src.calendar()))


def fact_sales(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Sales fact for produced materials with actual switch before the current period."""
    return _ctx(spark, source_dir, as_of, first_year).fact_sales()


def fact_sales_archive(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Earlier sales fact: future-only forecast, plan and actuals for all materials."""
    return _ctx(spark, source_dir, as_of, first_year).fact_sales_archive()


def final_sales(spark, source_dir) -> DataFrame:
    """Demand forecast next to the commercial plan per material and period."""
    src = PlanningSources(spark, source_dir)
    calendar = cal.FiscalCalendar(src.calendar())
    return sales.final_sales(
        sales.orders_forecast(src.forecast_releases(), calendar),
        sales.account_pivot(src.commercial_plan(), calendar),
    )


# Materials -----------------------------------------------------------------------------------------


def dim_material(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Material dimension of produced materials."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return mat.dim_material(c.src.material_master(), c.produced_materials())


def material_families(spark, source_dir) -> DataFrame:
    """Materials that stand for one product, by the second-site ids they share."""
    return mat.material_families(PlanningSources(spark, source_dir).production_plan())


def dim_material_by_source(spark, source_dir) -> DataFrame:
    """Material dimension split per planning source."""
    src = PlanningSources(spark, source_dir)
    return mat.dim_material_by_source(src.material_master(), src.production_plan())


# Inventory -----------------------------------------------------------------------------------------


def supply_demand_combine(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Shifted plan and orders, sales fact and opening stock per material and period, zero-filled."""
    return _ctx(spark, source_dir, as_of, first_year).combine()


def supply_demand_combine_full_stock(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Earlier combine with unyielded orders, archive sales and stock full-joined."""
    return _ctx(spark, source_dir, as_of, first_year).combine_full_stock()


def inventory_projection_v1(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Within-year cumulative projection valued at price."""
    return _ctx(spark, source_dir, as_of, first_year).projection_v1()


def inventory_projection_v2(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Cross-year running projection from current stock."""
    return _ctx(spark, source_dir, as_of, first_year).projection_v2()


def inventory_projection_dev(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Earlier projection with each flow's running sum exposed."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return inv.inventory_projection_dev(c.combine_full_stock(), c.cur)


# Obsolescence --------------------------------------------------------------------------------------


def batch_obsolescence_period(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Current batch rows in their batch's first obsolescence period."""
    return _ctx(spark, source_dir, as_of, first_year).batch_periods()


def obsolescence_by_period(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Obsolete quantity and value per material and period."""
    return _ctx(spark, source_dir, as_of, first_year).obsolescence()


def inventory_with_obsolescence(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Projection net of obsolescence with demand since the last obsolescence period added back."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return obs.inventory_with_obsolescence(c.projection_v2(), c.obsolescence(), c.cur)


def inventory_with_obsolescence_netted(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Projection net of obsolescence with all earlier demand netted against cumulative obsolescence."""
    return _ctx(spark, source_dir, as_of, first_year).with_obsolescence_netted()


# Reports -------------------------------------------------------------------------------------------


def price_fanout_report(spark, source_dir) -> DataFrame:
    """Material-months carrying more than one price row."""
    return ana.price_fanout_report(PlanningSources(spark, source_dir).unit_prices())


def forecast_accuracy(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Actual units of past periods against the forecast released before each period."""
    c = _ctx(spark, source_dir, as_of)
    return ana.forecast_accuracy(c.actual_pivot(), c.src.forecast_releases(), c.calendar, c.cur)


def forecast_bias_by_hierarchy(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast bias per product hierarchy level and year."""
    c = _ctx(spark, source_dir, as_of)
    accuracy = ana.forecast_accuracy(c.actual_pivot(), c.src.forecast_releases(), c.calendar, c.cur)
    return ana.forecast_bias_by_hierarchy(accuracy, c.src.material_master())


def production_plan_adherence(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Planned against delivered production per material and past period."""
    c = _ctx(spark, source_dir, as_of)
    return ana.production_plan_adherence(c.src.production_plan(), c.current_orders(), c.calendar, c.cur)


def cycle_time_vs_lead_time(spark, source_dir) -> DataFrame:
    """Actual production cycle time per material against its latest planned delivery time."""
    src = PlanningSources(spark, source_dir)
    return ana.cycle_time_vs_lead_time(
        latest.current_production_orders(src.production_orders()), latest.latest_lead_time(src.lead_times())
    )


def stockout_first_period(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """First future period of negative projected inventory per material."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return ana.stockout_first_period(c.projection_v2(), c.cur)


def inventory_value_rollup(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Projected inventory value by product hierarchy with subtotals per future period."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return ana.inventory_value_rollup(c.projection_v1(), c.src.material_master(), c.cur)


def obsolescence_by_value_stream(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Obsolete stock value per value stream and period."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return ana.obsolescence_by_value_stream(c.obsolescence(), c.src.material_master())


def batch_expiry_aging(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current batch stock per material by months left to expiry."""
    c = _ctx(spark, source_dir, as_of)
    return ana.batch_expiry_aging(c.src.batch_stock(), c.cur)


def expired_stock_on_hand(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batches on hand at the current snapshot although already expired."""
    c = _ctx(spark, source_dir, as_of)
    return ana.expired_stock_on_hand(c.src.batch_stock(), c.cur)


def abc_classification(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A/B/C classes by share of net sales over the last twelve periods."""
    c = _ctx(spark, source_dir, as_of)
    return ana.abc_classification(c.actual_pivot(), c.calendar, c.cur)


def top_obsolescence_materials(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """The twenty materials with the most stock value becoming obsolete in the next twelve periods."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return ana.top_obsolescence_materials(c.obsolescence(), c.calendar, c.cur)


def plan_waterfall(spark, source_dir) -> DataFrame:
    """Change of planned units per plan file against the site's previous file."""
    return ana.plan_waterfall(PlanningSources(spark, source_dir).production_plan())


def forecast_release_waterfall(spark, source_dir) -> DataFrame:
    """Change of the period forecast per release against the previous release."""
    src = PlanningSources(spark, source_dir)
    return ana.forecast_release_waterfall(src.forecast_releases(), cal.FiscalCalendar(src.calendar()))


def sales_channel_mix(spark, source_dir) -> DataFrame:
    """Share of each channel in a material's yearly actual net sales."""
    return ana.sales_channel_mix(PlanningSources(spark, source_dir).commercial_actual())


def plan_vs_actual_sales_variance(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Commercial plan against actuals per material and past period."""
    c = _ctx(spark, source_dir, as_of)
    return ana.plan_vs_actual_sales_variance(c.plan_pivot(), c.actual_pivot(), c.cur)


def price_volume_mix(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Why net sales changed over a year: price, volume, mix and assortment, per product category."""
    c = _ctx(spark, source_dir, as_of)
    return ana.price_volume_mix(c.actual_pivot(), c.src.material_master(), c.calendar, c.cur)


def seasonality_index(spark, source_dir) -> DataFrame:
    """Seasonality index of actual units per material and calendar month."""
    src = PlanningSources(spark, source_dir)
    return ana.seasonality_index(sales.account_pivot(src.commercial_actual(), cal.FiscalCalendar(src.calendar())))


def orphan_material_report(spark, source_dir) -> DataFrame:
    """Material ids used by planning sources but missing from the material master."""
    src = PlanningSources(spark, source_dir)
    used = {
        name: src.clean(name).select(F.col(col).alias("material_id"))
        for name, col in MATERIAL_COLUMNS.items()
        if name != "material_master"
    }
    return mat.orphan_material_report(src.material_master(), used)


def material_projection_check(
    spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR, materials: list[str] | tuple[str, ...] = ("3000000",)
) -> DataFrame:
    """Obsolescence-netted projection for a list of materials, as planners spot-check them.

    Every per-material source is narrowed to the list before any join, after the catalog-wide
    selections (latest plan and order files) that do not depend on the material.
    """
    wanted = sorted({m.rstrip(" ") for m in materials})
    c = PlanningContext(spark, source_dir, as_of, first_year, materials=wanted)
    rows = c.with_obsolescence_netted().filter(F.col("material_id").isin(wanted))
    return rows.select(
        *inv.KEYS, "first_day_of_period", "starting_inventory", "inventoy_plan", "inventoy_forecast", "obsolescence_qty"
    ).orderBy(*inv.KEYS)


def constrained_inventory_projection(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """Forecast inventory floored at zero with lost sales per period."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return seq.constrained_inventory_projection(c.projection_v2(), c.cur)


def fefo_batch_consumption(spark, source_dir, as_of=DEFAULT_AS_OF, first_year=FIRST_YEAR) -> DataFrame:
    """First-expiry-first-out consumption of current batches by forecast demand."""
    c = _ctx(spark, source_dir, as_of, first_year)
    return seq.fefo_batch_consumption(c.projection_v2(), c.src.batch_stock(), c.cur)


def approx_cycle_time_percentiles(spark, source_dir) -> DataFrame:
    """Approximate median and 90th percentile production cycle time per material."""
    src = PlanningSources(spark, source_dir)
    return approx.approx_cycle_time_percentiles(latest.current_production_orders(src.production_orders()))


def approx_lead_time_percentiles(spark, source_dir) -> DataFrame:
    """Approximate spread of planned delivery time per material."""
    return approx.approx_lead_time_percentiles(PlanningSources(spark, source_dir).lead_times())


def approx_release_coverage(spark, source_dir) -> DataFrame:
    """Approximate distinct materials and markets per forecast release."""
    return approx.approx_release_coverage(PlanningSources(spark, source_dir).forecast_releases())


def weekly_order_completions(spark, source_dir) -> DataFrame:
    """Orders completed per week of actual finish, from the current order records."""
    src = PlanningSources(spark, source_dir)
    return ana.weekly_order_completions(latest.current_production_orders(src.production_orders()))


# Supply risk ---------------------------------------------------------------------------------------


def forecast_value_at_risk(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Forecast units that neither stock nor open orders cover, valued at price and ranked."""
    c = _ctx(spark, source_dir, as_of)
    return risk.forecast_value_at_risk(c.outlook(), c.src.unit_prices(), c.cur)


def safety_stock_coverage(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Periods of forecast demand that current stock covers, against the target of the demand class."""
    return _ctx(spark, source_dir, as_of).stock_coverage()


def replenishment_proposals(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What to produce, and when to start, so that stock meets demand and its coverage target."""
    c = _ctx(spark, source_dir, as_of)
    return risk.replenishment_proposals(c.outlook(), c.stock_coverage(), c.lead_time(), c.cur)


def capacity_levelled_plan(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The proposals fitted into what each production line can make, with what can't be made in time."""
    c = _ctx(spark, source_dir, as_of)
    proposals = risk.replenishment_proposals(c.outlook(), c.stock_coverage(), c.lead_time(), c.cur)
    open_orders = prod.forecast_shifted_v2(c.orders_latest(), c.lead_time(), c.calendar)
    orders = latest.current_production_orders(c.src.production_orders())
    return capacity.capacity_levelled_plan(proposals, orders, open_orders, c.src.material_master(), c.calendar, c.cur)


def consensus_demand_forecast(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Demand forecast, commercial forecast and commercial plan merged into one forecast that adds up."""
    c = _ctx(spark, source_dir, as_of)
    scenario = sales.latest_scenario_forecast(c.src.commercial_forecast(), c.calendar)
    return consensus.consensus_demand_forecast(c.orders_forecast(), scenario, c.plan_pivot(), c.src.material_master(), c.cur)


def release_stability_index(spark, source_dir) -> DataFrame:
    """How much each material's forecast of one period moved over the releases."""
    return risk.release_stability_index(forecast_release_waterfall(spark, source_dir))


def plan_release_gap(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Planned units of each site not yet covered by the orders of the newest extract."""
    c = _ctx(spark, source_dir, as_of)
    newest = latest.current_production_orders(c.orders_latest())
    return risk.plan_release_gap(c.plan_per_site(), newest, c.src.setting("order_sites"), c.calendar, c.cur)


def stockout_probability(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each material is to have run out by the end of each future period."""
    c = _ctx(spark, source_dir, as_of)
    accuracy = ana.forecast_accuracy(c.actual_pivot(), c.src.forecast_releases(), c.calendar, c.cur)
    return stockout.stockout_probability(c.outlook(), stockout.past_ratios(accuracy), c.cur)


def site_supply_balance(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stock per material, site and period, with transfers from sites with stock left to sites that run short."""
    c = _ctx(spark, source_dir, as_of)
    counts = c.src.setting("site_stock_snapshots").withColumn("material_id", trim_id("material_id"))
    placed = c.orders_latest().join(c.src.setting("order_sites").filter("site is not null"), "order_id")
    supply = prod.shift_orders(placed, c.lead_time(), c.calendar, scale_lead=False, split=("site",))
    demand = sales.orders_forecast_per_site(c.src.forecast_releases(), c.src.setting("market_sites"), c.calendar)
    return site_supply.site_supply_balance(site_supply.site_opening_stock(counts, c.cur), supply, demand, c.calendar, c.cur)


def open_order_finish_forecast(spark, source_dir) -> DataFrame:
    """When each open production order is expected to finish, learned from finished orders when the job is built."""
    orders = latest.current_production_orders(PlanningSources(spark, source_dir).production_orders())
    return order_finish.open_order_finish_forecast(orders)


def order_finish_errors(spark, source_dir) -> DataFrame:
    """How far that expectation is off on the latest finished orders, next to always expecting the median."""
    orders = latest.current_production_orders(PlanningSources(spark, source_dir).production_orders())
    return order_finish.held_out_errors(orders)


def order_lateness(spark, source_dir) -> DataFrame:
    """Days by which each order missed the lead time planned when it started."""
    src = PlanningSources(spark, source_dir)
    return lateness.order_lateness(latest.current_production_orders(src.production_orders()), src.lead_times())


def _pegged(c: PlanningContext) -> tuple[DataFrame, DataFrame]:
    orders = pegging.open_order_supply(latest.current_production_orders(c.orders_latest()), c.lead_time(), c.cur)
    batches = pegging.usable_batches(c.src.batch_stock(), c.cur)
    return pegging.supply_pegging(batches, orders, c.orders_forecast(), c.calendar, c.cur), orders


def supply_pegging(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which batch or open order covers which period's demand, and where that goes wrong."""
    return _pegged(_ctx(spark, source_dir, as_of))[0]


def order_reschedule_messages(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open orders to speed up, delay, keep or cancel."""
    c = _ctx(spark, source_dir, as_of)
    return pegging.order_reschedule_messages(*_pegged(c), c.calendar, c.cur)


def projection_backtest(spark, source_dir, dates: list[dt.date] | None = None) -> DataFrame:
    """Past projections, each from only what was known on its date, against the stock counted later.

    `dates` are the 15th of each month from July 2024 to May 2025 by default. Each date's projection is
    written to the checkpoint folder, so the result doesn't carry the plans of all dates.
    """
    dates = dates or [dt.date(2024 + m // 12, m % 12 + 1, 15) for m in range(6, 17)]

    def replay(as_of: dt.date) -> DataFrame:
        c = PlanningContext(spark, source_dir, as_of, as_of.year, sources=KnownSources(spark, source_dir, as_of))
        return backtest.from_now_on(c.projection_v2(), c.calendar, c.cur).checkpoint()

    # dates don't depend on each other, so some are planned while others run
    with ThreadPoolExecutor(REPLAYS_AT_ONCE) as pool:
        replayed = reduce(DataFrame.unionByName, pool.map(replay, dates))
    return backtest.against_counts(replayed, PlanningSources(spark, source_dir).stock_snapshots())


# Demand models -------------------------------------------------------------------------------------


def statistical_demand_forecast(spark, source_dir, as_of=DEFAULT_AS_OF, horizon: int = demand.HORIZON) -> DataFrame:
    """Per material: units forecast for the next `horizon` periods from its closed actual history."""
    src = PlanningSources(spark, source_dir)
    calendar = cal.FiscalCalendar(src.calendar())
    cur = calendar.current(as_of)
    return demand.statistical_demand_forecast(sales.account_pivot(src.commercial_actual(), calendar), calendar, cur, horizon)


def demand_level_shifts(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per material: the levels that its monthly demand went through."""
    c = _ctx(spark, source_dir, as_of)
    return level_shifts.demand_level_shifts(c.actual_pivot(), c.calendar, c.cur)


def demand_pattern_clustering(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per material: demand-shape features (interval, variability, trend, seasonality, expected growth)
    and the planning-policy group they place it in."""
    src = PlanningSources(spark, source_dir)
    calendar = cal.FiscalCalendar(src.calendar())
    cur = calendar.current(as_of)
    return demand.demand_patterns(
        sales.account_pivot(src.commercial_actual(), calendar),
        sales.orders_forecast(src.forecast_releases(), calendar),
        calendar,
        cur,
    )


# Published views -----------------------------------------------------------------------------------

# The views published for one as-of date, each built from a planning context; the material column of
# each view is `material_id` except where VIEW_MATERIAL_COLUMNS names another. A view comes after the
# views it reads (fact tables, pivots, projection), so a publication run can hand them over as tables.
PUBLISHED_VIEW_BUILDERS = {
    "fact_production": lambda c: c.fact_production(),
    "dim_material": lambda c: mat.dim_material(c.src.material_master(), c.produced_materials()),
    "sales_plan_pivot": lambda c: c.plan_pivot(),
    "orders_forecast": lambda c: c.orders_forecast(),
    "fact_sales": lambda c: c.fact_sales(),
    "latest_scenario_forecast": lambda c: sales.latest_scenario_forecast(c.src.commercial_forecast(), c.calendar),
    "final_sales": lambda c: sales.final_sales(c.orders_forecast(), c.plan_pivot()),
    "production_listing": lambda c: prod.production_listing(c.plan_per_key(), c.calendar),
    "inventory_projection_v2": lambda c: c.projection_v2(),
    "inventory_with_obsolescence_netted": lambda c: c.with_obsolescence_netted(),
}
VIEW_MATERIAL_COLUMNS = {"dim_material": "material"}
