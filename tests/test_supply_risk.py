"""Stock coverage, value at risk and replenishment against a walk through each material's periods."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planwise.operators import latest, supply_risk
from planwise.plans import jobs, publish

CURRENT = dt.date(2025, 6, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def materials(spark, source):
    """Per material: its stock and its (period, demand, supply) from the current period to its last forecast."""
    calendar = sorted(
        (r.first_day_of_period, (r.fiscal_year, r.fiscal_period))
        for r in jobs.PlanningContext(spark, source).calendar.periods().collect()
        if r.first_day_of_period >= CURRENT
    )
    periods = [key for _, key in calendar]
    demand = {(r.material_id, r.fiscal_year, r.fiscal_period): r.forecast for r in jobs.orders_forecast(spark, source).collect()}
    supply = {(r.material_id, r.fiscal_year, r.fiscal_period): r.units_forecast for r in jobs.forecast_shifted_v2(spark, source).collect()}
    counts = defaultdict(list)
    for r in jobs.PlanningContext(spark, source).src.stock_snapshots().collect():
        if r.material_id is not None and r.date <= CURRENT:
            counts[r.material_id].append((r.date, r.unrestricted_inventory or Decimal(0)))
    stock = {m: max(Decimal(0), max(rows)[1]) for m, rows in counts.items()}
    last = {}
    for m, year, period in demand:
        if (year, period) in periods:
            last[m] = max(last.get(m, 0), periods.index((year, period)))
    return stock, {
        m: (stock.get(m, Decimal(0)), [(p, max(Decimal(0), demand.get((m, *p)) or 0), supply.get((m, *p)) or 0) for p in periods[: n + 1]])
        for m, n in last.items()
    }


def test_outlook_fills_periods_without_a_forecast(spark, data_root):
    c = jobs.PlanningContext(spark, os.path.join(data_root, "sf0.001"))
    # Made-up forecasts for the test: gaps, a repeated row, an empty value, a row without a material and a past period.
    rows = [("A", 2025, 7, 5), ("A", 2025, 9, 2), ("A", 2025, 9, 2), ("B", 2025, 6, None), (None, 2025, 6, 1), ("C", 2025, 5, 1)]
    forecast = spark.createDataFrame(rows, "material_id string, fiscal_year int, fiscal_period int, forecast int")
    supply = spark.createDataFrame([("A", 2025, 8, 3)], "material_id string, fiscal_year int, fiscal_period int, units_forecast int")
    stock = spark.createDataFrame([("A", 4)], "material_id string, current_stock int")
    found = supply_risk.outlook(forecast, supply, stock, c.calendar, c.cur)
    got = sorted(tuple(r) for r in found.select("material_id", "fiscal_period", "ahead", "demand", "supply", "current_stock").collect())
    assert got == [("A", 6, 1, 0, 0, 4), ("A", 7, 2, 5, 0, 4), ("A", 8, 3, 0, 3, 4), ("A", 9, 4, 4, 0, 4), ("B", 6, 1, 0, 0, 0)]


def test_outlook_reads_the_forecast_once(spark, data_root, capsys):
    jobs.PlanningContext(spark, os.path.join(data_root, "sf0.001")).outlook().explain()
    assert len(re.findall(r"FileScan parquet \[[^]]*ForecastWeek", capsys.readouterr().out)) == 1


def test_units_at_risk_follow_from_what_each_period_leaves(spark, source, materials):
    expected = {}
    for material, (left, rows) in materials[1].items():
        for period, demand, supply in rows:
            available = left + supply
            if demand > available:
                expected[(material, *period)] = (demand, available, demand - available)
            left = max(Decimal(0), available - demand)
    got = jobs.forecast_value_at_risk(spark, source).collect()
    assert {(r.material_id, r.fiscal_year, r.fiscal_period): (r.demand, r.available, r.units_at_risk) for r in got} == expected
    assert len(got) == len(expected) > 0
    values = sorted((r.value_at_risk for r in got if r.value_at_risk is not None), reverse=True)
    for r in got:
        assert r.rank == (None if r.value_at_risk is None else 1 + values.index(r.value_at_risk))
        assert r.asp_logic is None or r.value_at_risk == r.units_at_risk * r.asp_logic


def test_coverage_counts_the_periods_that_stock_meets(spark, source, materials):
    stock, outlook = materials
    got = {r.material_id: r for r in jobs.safety_stock_coverage(spark, source).collect()}
    assert set(got) == set(stock) | set(outlook)
    for material, row in got.items():
        left, expected = stock.get(material, Decimal(0)), 0.0
        assert row.current_stock == left
        for _, demand, _ in outlook.get(material, (0, []))[1] if left else []:
            if demand > left:
                expected += float(left / demand)
                break
            left, expected = left - demand, expected + 1
        else:
            expected = None if left or row.current_stock else 0.0
        assert row.coverage_periods == (None if expected is None else pytest.approx(expected)), material
        if row.target_periods is None:
            assert row.below_target is None
        else:
            assert row.below_target == (expected is not None and expected < row.target_periods)


def test_with_all_proposals_no_period_closes_below_its_target(spark, source, materials):
    targets = {r.material_id: r.target_periods or Decimal(0) for r in jobs.safety_stock_coverage(spark, source).collect()}
    expected = {}
    for material, (left, rows) in materials[1].items():
        whole, part = divmod(targets[material], 1)
        for i, (period, demand, supply) in enumerate(rows):
            later = [d for _, d, _ in rows[i + 1 :]] + [Decimal(0)] * (int(whole) + 1)
            target = sum(later[: int(whole)]) + part * later[int(whole)]
            proposed = max(Decimal(0), demand + target - left - supply)
            left = left + supply + proposed - demand
            assert left >= target
            if proposed > 0:
                expected[(material, *period)] = (target, proposed, left)
    got = jobs.replenishment_proposals(spark, source).collect()
    assert {(r.material_id, r.fiscal_year, r.fiscal_period): (r.target_stock, r.proposed_qty, r.closing_stock) for r in got} == expected
    assert all(r.overdue == (r.start_by < jobs.DEFAULT_AS_OF) for r in got)


def test_movement_over_releases(spark, source):
    releases = defaultdict(list)
    for r in jobs.forecast_release_waterfall(spark, source).collect():
        if r.forecast is not None:
            releases[(r.material_id, r.fiscal_year, r.fiscal_period)].append((r.release_year, r.release_period, r.forecast))
    got = {(r.material_id, r.fiscal_year, r.fiscal_period): r for r in jobs.release_stability_index(spark, source).collect()}
    assert set(got) == {k for k, rows in releases.items() if len(rows) > 1}
    for key, row in got.items():
        values = [v for *_, v in sorted(releases[key])]
        moved = sum(abs(b - a) for a, b in zip(values, values[1:]))
        assert (row.releases, row.first_forecast, row.last_forecast, row.total_movement) == (len(values), values[0], values[-1], moved)
        average = abs(sum(values)) / len(values)
        assert row.instability == (pytest.approx(float(moved / (len(values) - 1) / average)) if average else None)


def test_demand_classes_by_interval_and_variation(spark, data_root):
    context = jobs.PlanningContext(spark, os.path.join(data_root, "sf0.001"))
    # Made-up monthly units from January to May 2025; no entry: no sale in that month.
    sold = {"A": [5, 5, 5, 5, 5], "B": [1, 50, 1, 1, 1], "C": [5, None, None, 5, None], "D": [1, None, None, 50, None], "E": [-3]}
    rows = [(m, 2025, i + 1, Decimal(u)) for m, units in sold.items() for i, u in enumerate(units) if u is not None]
    actual = spark.createDataFrame(rows, "material_id string, fiscal_year int, fiscal_period int, units decimal(38,2)")
    got = {r.material_id: r.demand_class for r in supply_risk.demand_classes(actual, context.calendar, context.cur).collect()}
    assert got == {"A": "smooth", "B": "erratic", "C": "intermittent", "D": "lumpy"}


def test_plan_release_gap_counts_every_plan_row_and_each_order_once(spark, source):
    context = jobs.PlanningContext(spark, source)
    counted = F.col("material_id").isNotNull() & ~F.col("material_id").startswith("4")
    plan = context.plan_per_site().filter(counted & (F.col("fiscal_year") * 100 + F.col("fiscal_period") >= 202506))
    newest = {}
    for r in sorted(context.orders_latest().collect(), key=lambda r: (r.loaded_at, r.file_name)):
        newest[r.order_id] = r
    orders = [r for r in newest.values() if r.material_id and r.material_id[0] != "4" and r.bsc_start and r.bsc_start >= CURRENT]
    total = jobs.plan_release_gap(spark, source).agg(F.sum("planned"), F.sum("orders"), F.sum("to_order"), F.sum("ordered")).first()
    assert total[0] == plan.agg(F.sum("units_plan")).first()[0]
    assert total[1] == len(orders)
    assert total[2] == total[0] - total[3]


ORDERS = "order_id bigint, material_id string, doc_date date, bsc_start date, act_finish_date date, order_quantity decimal(18,3), del_quantity decimal(18,3), file_name string, loaded_at timestamp"


def test_a_late_extract_corrects_the_order_history(spark):
    def extract(day, quantity, loaded):
        # A made-up order that keeps its dates while its quantity changes.
        return (1, "M", dt.date(2025, 5, day), dt.date(2025, 6, 1), None, Decimal(quantity), None, "f", dt.datetime(2025, 5, loaded))

    def history(rows):
        states = latest.order_states(spark.createDataFrame(rows, ORDERS))
        return [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, int(r.order_quantity)) for r in latest.production_order_history(states).orderBy("version").collect()]

    known = [extract(5, 10, 5), extract(12, 10, 12), extract(26, 20, 26), extract(26, 20, 26)]
    assert history(known) == [(1, 5, 26, 10), (2, 26, None, 20)]
    assert history([extract(19, 15, 30), *known]) == [(1, 5, 19, 10), (2, 19, 26, 15), (3, 26, None, 20)]


def test_stored_order_tables_merge_later_extracts(spark, data_root, tmp_path):
    whole = os.path.join(data_root, "sf0.001")
    orders = spark.read.parquet(f"{whole}/production_orders.parquet")
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    orders.filter("hash(file_name) % 2 = 0").write.parquet(f"{early}/production_orders.parquet")
    orders.filter("hash(file_name) % 2 != 0").write.parquet(f"{late}/production_orders.parquet")
    for merge in (publish.merge_production_orders, publish.merge_order_history):
        root = str(tmp_path / merge.__name__)
        merge(spark, late, root)
        merged = merge(spark, early, root)
        at_once = merge(spark, whole, f"{root}-at-once")
        assert sorted(merged.collect(), key=str) == sorted(at_once.select(*merged.columns).collect(), key=str)
