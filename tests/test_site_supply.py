"""Stock per site against a walk through the periods, and the laws that transfers keep."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest

from planwise.operators import production, sales, site_supply
from planwise.operators.calendar import CurrentPeriod
from planwise.operators.site_supply import share_out
from planwise.plans import jobs

CURRENT = dt.date(2025, 6, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def inputs(spark, source):
    """Opening stock, supply and demand by material and site, each site computed from its own rows."""
    c = jobs.PlanningContext(spark, source)
    counts = defaultdict(list)
    for r in c.src.setting("site_stock_snapshots").collect():
        if r.material_id is not None and r.date <= CURRENT:
            counts[r.material_id.rstrip(" ")].append((r.date, r.site, r.unrestricted_inventory or Decimal(0)))
    opening = {}
    for material, rows in counts.items():
        for site in ("PIL", "PMN"):
            found = [n for day, own, n in rows if own == site and day == max(rows)[0]]
            if found:
                opening[material, site] = max(Decimal(0), *found)
    supply, demand = {}, {}
    for site in ("PIL", "PMN"):
        orders = c.orders_latest().join(c.src.setting("order_sites").filter(f"site = '{site}'"), "order_id", "left_semi")
        for r in production.forecast_shifted_v2(orders, c.lead_time(), c.calendar).collect():
            supply[r.material_id, site, r.fiscal_year, r.fiscal_period] = r.units_forecast or Decimal(0)
        markets = c.src.setting("market_sites").filter(f"site = '{site}'")
        for r in sales.orders_forecast(c.src.forecast_releases().join(markets, "Market", "left_semi"), c.calendar).collect():
            demand[r.material_id, site, r.fiscal_year, r.fiscal_period] = max(Decimal(0), r.forecast or Decimal(0))
    periods = sorted((r.fiscal_year, r.fiscal_period) for r in c.calendar.periods().collect() if r.first_day_of_period >= CURRENT)
    return opening, supply, demand, periods


def test_periods_follow_from_what_the_one_before_leaves(spark, source):
    opening, supply, demand, periods = inputs(spark, source)
    flows = [k for k in {**supply, **demand} if k[0] is not None and k[2:] in periods]
    sites, last = defaultdict(set), defaultdict(int)
    for material, site, *period in flows:
        sites[material].add(site)
        last[material] = max(last[material], periods.index(tuple(period)))
    for material, site in opening:
        sites[material].add(site)
    expected = {}
    for material, end in last.items():
        stock = {s: opening.get((material, s), Decimal(0)) for s in sorted(sites[material])}
        for period in periods[: end + 1]:
            available = {s: stock[s] + supply.get((material, s, *period), 0) for s in stock}
            left = {s: available[s] - demand.get((material, s, *period), 0) for s in stock}
            got, given = defaultdict(Decimal), defaultdict(Decimal)
            for short in stock:
                for rich in stock:
                    moved = max(Decimal(0), min(-left[short], left[rich]))
                    left[short] += moved
                    left[rich] -= moved
                    got[short] += moved
                    given[rich] += moved
            for s in stock:
                stock[s] = max(Decimal(0), left[s])
                key = (material, s, *period)
                expected[key] = (available[s], demand.get(key, 0), got[s], given[s], stock[s], max(Decimal(0), -left[s]))
    found = jobs.site_supply_balance(spark, source).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_transfers_keep_their_laws(spark, source):
    periods = defaultdict(list)
    for r in jobs.site_supply_balance(spark, source).collect():
        periods[r.material_id, r.fiscal_year, r.fiscal_period].append(r)
    for rows in periods.values():
        assert sum(r.transfer_in for r in rows) == sum(r.transfer_out for r in rows)
        assert not (any(r.unmet for r in rows) and any(r.closing_stock for r in rows))


def test_stock_counts_of_the_latest_day(spark):
    # Made-up counts for the test: a repeated row, empty and negative counts, rows without a material or site,
    # a site that was not counted on the last day, and a later count than the current period.
    rows = [
        ("A", "PIL", dt.date(2025, 5, 1), 9), ("A", "PMN", dt.date(2025, 5, 20), 4), ("A", "PMN", dt.date(2025, 5, 20), 4),
        ("A", "PMN", dt.date(2025, 5, 20), None), ("A", "PMN", dt.date(2025, 6, 2), 7), ("B", "PIL", dt.date(2025, 5, 2), None),
        ("B", "PMN", dt.date(2025, 5, 2), -3), ("B", "PMN", dt.date(2025, 5, 1), 8), (None, "PIL", dt.date(2025, 5, 2), 1),
        ("C", None, dt.date(2025, 5, 2), 1),
    ]
    counts = spark.createDataFrame(rows, "material_id string, site string, date date, unrestricted_inventory int")
    found = site_supply.site_opening_stock(counts, CurrentPeriod.of_values(CURRENT, CURRENT, 2025, 6)).collect()
    assert sorted(map(tuple, found)) == [("A", "PMN", 4), ("B", "PIL", 0), ("B", "PMN", 0)]


def test_sources_are_read_once(spark, data_root, capsys):
    jobs.site_supply_balance(spark, os.path.join(data_root, "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet \[[^]]*ForecastValue", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[[^]]*unrestricted_inventory", plan)) == 1


def test_shortages_are_met_in_the_order_of_sites():
    moves = share_out([Decimal(-5), Decimal(4), Decimal(-3), Decimal(2), Decimal(0)])
    assert moves == [(5, 0), (0, 4), (1, 0), (0, 2), (0, 0)]


def test_many_materials_are_passed_on_in_parts():
    entries = [{"ahead": k, "site": "PIL", "opening": Decimal(9), "supply": Decimal(0), "demand": Decimal(k)} for k in range(1, 31)]
    batch = pa.RecordBatch.from_pylist([{"material_id": f"M{k}", "entries": entries} for k in range(1000)])
    parts = list(site_supply._balanced([batch]))
    assert max(map(len, parts)) < site_supply.PART_ROWS + len(entries)
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["material_id"] for r in rows] == [f"M{k}" for k in range(1000) for _ in entries]
    assert [r["closing_stock"] for r in rows[:5]] == [8, 6, 3, 0, 0]
