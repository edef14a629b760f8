"""The within-year projections, and the combine that keeps stock without partners, by plain loops."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from planwise.plans import jobs

TODAY = dt.date(2025, 6, 1)
KEYS = ("material_id", "fiscal_year", "fiscal_period")
FLOWS = ("sales_plan", "sales_forecast", "production_plan", "production_forecast")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def key(row):
    return tuple(row[k] for k in KEYS)


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_stock_without_partner_keeps_only_its_quantity(spark, source):
    c = jobs.PlanningContext(spark, source)
    parts = [
        (jobs.plan_shifted_v2(spark, source), {"production_plan": "units_plan"}),
        (jobs.forecast_shifted_dev(spark, source), {"production_forecast": "units_forecast"}),
        (jobs.fact_sales_archive(spark, source), {"sales_plan": "units_plan", "sales_forecast": "units_forecast"}),
    ]
    by_key = []
    for table, columns in parts:
        found = defaultdict(list)
        for i, r in enumerate(table.collect()):
            # a row without a material has no partner, not even another such row
            own = key(r) if None not in key(r) else (i, len(by_key))
            found[own].append((key(r), r.first_day_of_period, {new: r[old] or Decimal(0) for new, old in columns.items()}))
        by_key.append(found)
    stock = defaultdict(list)
    for r in c.opening_stock().collect():
        stock[key(r)].append(r.starting_inventory or Decimal(0))
    expected, matched = [], set()
    for k in {k for found in by_key for k in found}:
        rows = [(None, None, {})]
        for found in by_key:
            rows = [(a[0] or b[0], a[1] or b[1], a[2] | b[2]) for a in rows for b in found.get(k, [(None, None, {})])]
        matched.add(k)
        for own, day, flows in rows:
            expected += [(*own, day, *[flows.get(f, Decimal(0)) for f in FLOWS], n) for n in stock.get(k, [Decimal(0)])]
    for k in stock.keys() - matched:
        expected += [(None, None, None, None, *[Decimal(0)] * 4, n) for n in stock[k]]
    found = [tuple(x.normalize() if isinstance(x, Decimal) else x for x in r) for r in jobs.supply_demand_combine_full_stock(spark, source).collect()]
    expected = [tuple(x.normalize() if isinstance(x, Decimal) else x for x in r) for r in expected]
    assert ordered(found) == ordered(expected)
    assert any(r[0] is None and r[1] is None for r in found)


def running(rows, today=TODAY):
    """Each row's sums of future flows over its year up to its period, rows of one period included."""
    sums = []
    for r in rows:
        year = [x for x in rows if x.fiscal_year == r.fiscal_year and r.fiscal_year and x.fiscal_period <= r.fiscal_period]
        sums.append({f: sum((x[f] for x in year if x.first_day_of_period >= today), Decimal(0)) for f in FLOWS})
    return sums


def grouped(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.material_id].append(r)
    return out


def test_projection_with_running_sums_and_stock_only_rows(spark, source):
    expected = []
    for rows in grouped(jobs.supply_demand_combine_full_stock(spark, source).collect()).values():
        later = [r.starting_inventory for r in rows if r.first_day_of_period and r.first_day_of_period >= TODAY]
        for r, sums in zip(rows, running(rows), strict=True):
            stock = r.starting_inventory if r.first_day_of_period and r.first_day_of_period < TODAY else max(later, default=None)
            levels = [None if stock is None else stock + sums[f"production_{x}"] - sums[f"sales_{x}"] for x in ("plan", "forecast")]
            expected.append((*key(r), r.first_day_of_period, *[v for f in FLOWS for v in (r[f], sums[f])], stock, *levels))
    found = [tuple(x.normalize() if isinstance(x, Decimal) else x for x in r) for r in jobs.inventory_projection_dev(spark, source).collect()]
    expected = [tuple(x.normalize() if isinstance(x, Decimal) else x for x in r) for r in expected]
    assert ordered(found) == ordered(expected) != []


def test_valued_projection_starts_where_the_last_period_ended(spark, source):
    given = grouped(jobs.PlanningContext(spark, source).combine_v1().collect())
    prices = defaultdict(list)
    for r in jobs.PlanningContext(spark, source).src.unit_prices().collect():
        prices[r.material_id, r.price_year, r.price_month].append(r.asp_logic)
    found, checked = grouped(jobs.inventory_projection_v1(spark, source).collect()), 0
    assert set(found) == {m for m in given if m is not None and not m.startswith("4")}
    for material, got in found.items():
        rows = sorted(given[material], key=lambda r: (r.fiscal_year, r.fiscal_period))
        assert len(got) == sum(max(1, len(prices[key(r)])) for r in rows)
        if len(got) != len({key(r) for r in rows}):
            continue  # rows of one period have no order of their own
        got.sort(key=lambda r: (r.fiscal_year, r.fiscal_period))
        later = max((r.starting_inventory for r in rows if r.first_day_of_period >= TODAY), default=None)
        stock = [r.starting_inventory if r.first_day_of_period < TODAY else later for r in rows]
        before = {}
        for i, (r, out, sums) in enumerate(zip(rows, got, running(rows), strict=True)):
            price, future = (prices[key(r)] or [None])[0], r.first_day_of_period >= TODAY
            assert [out[f] for f in FLOWS] == [r[f] for f in FLOWS]
            assert out.starting_inventory == (stock[i] if future else None)
            for x in ("plan", "forecast"):
                level = stock[i] + sums[f"production_{x}"] - sums[f"sales_{x}"]
                units = level if future else stock[i + 1] if i + 1 < len(rows) else None
                assert out[f"inventory_units_{x}"] == units
                start = stock[i] if r.first_day_of_period == TODAY else before.get(x) if future else None
                assert out[f"{x}_starting_inventory"] == start
                amount = None if price is None or units is None else float(price * units)
                assert out[f"inventory_amount_{x}"] == (amount if amount is None else pytest.approx(amount))
                before[x] = level
                checked += 1
    assert checked > 50
