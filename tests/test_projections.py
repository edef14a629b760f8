"""Inventory projections against a walk through each material's periods, one after another."""

from collections import defaultdict
from decimal import Decimal

import pytest

from planwise.plans import jobs

PLAN = ("plan", "production_plan", "sales_plan", "inventoy_plan")
FORECAST = ("forecast", "production_forecast", "sales_forecast", "inventoy_forecast")


@pytest.fixture(scope="module")
def today(spark, sf001):
    return jobs.current_fiscal_period(spark, sf001).first()["date"]


def by_material(rows):
    """Each material's rows in period order; materials with two rows in one period are left to other tests."""
    out = defaultdict(list)
    for r in rows:
        if r["material_id"] is not None:
            out[r["material_id"]].append(r.asDict())
    for rs in out.values():
        rs.sort(key=lambda r: (r["fiscal_year"], r["fiscal_period"]))
    return {m: rs for m, rs in out.items() if len({(r["fiscal_year"], r["fiscal_period"]) for r in rs}) == len(rs)}


@pytest.fixture(scope="module")
def projection(spark, sf001):
    return by_material(jobs.inventory_projection_v2(spark, sf001).collect())


def test_projection_carries_stock_from_period_to_period(spark, sf001, today, projection):
    given = by_material(jobs.supply_demand_combine(spark, sf001).collect())
    assert len(given) > 20 and given.keys() == projection.keys()
    for material, rows in given.items():
        for _, made, sold, level in (PLAN, FORECAST):
            stock = Decimal(0)
            for k, (row, got) in enumerate(zip(rows, projection[material], strict=True)):
                if row["first_day_of_period"] < today:
                    assert got[level] == (rows[k + 1]["starting_inventory"] if k + 1 < len(rows) else None)
                    assert got[made] == got[sold] == 0
                    continue
                if row["first_day_of_period"] == today:
                    stock += row["starting_inventory"] or 0
                stock += row[made] - row[sold]
                assert got[level] == stock


def expected_obsolete(spark, sf001):
    return {(r["material_id"], r["fiscal_year"], r["fiscal_period"]): r["obsolescence_qty"] for r in jobs.obsolescence_by_period(spark, sf001).collect()}


@pytest.mark.parametrize("netted", [False, True])
def test_obsolete_stock_leaves_and_demand_before_it_returns(spark, sf001, today, projection, netted):
    job = jobs.inventory_with_obsolescence_netted if netted else jobs.inventory_with_obsolescence
    got, lost = by_material(job(spark, sf001).collect()), expected_obsolete(spark, sf001)
    returned_somewhere = 0
    for material in got.keys() & projection.keys():
        for name, made, sold, level in (PLAN, FORECAST):
            stock, latest, obsolete_so_far = Decimal(0), None, 0
            rows = projection[material]
            for k, (row, out) in enumerate(zip(rows, got[material], strict=True)):
                quantity = lost.get((material, row["fiscal_year"], row["fiscal_period"]))
                returned = None
                future = [r[sold] for r in rows[:k] if not netted or r["first_day_of_period"] >= today]
                if quantity is not None:
                    obsolete_so_far += quantity
                    span = row["fiscal_period"] - (latest or 1)
                    if netted:
                        returned = sum(future) if future else None
                    elif 1 <= span <= 12 and k:
                        returned = sum(future[-span:])
                assert out[f"cumulative_sales_{name}"] == returned
                assert out["last_obs_period"] == latest
                if netted and name == "plan":
                    both = [x for x in (returned, obsolete_so_far if quantity is not None else None) if x is not None]
                    assert out["rolling_cumulative_obsolescence_qty"] == (None if quantity is None else obsolete_so_far - min(both))
                    assert out["rolling_cumulative_sales_plan"] == (None if returned is None else returned - min(both))
                if row["first_day_of_period"] < today:
                    assert out[level] == row[level]
                else:
                    stock += (row["starting_inventory"] or 0) + row[made] - row[sold] - (quantity or 0) + (returned or 0)
                    assert out[level] == stock
                returned_somewhere += bool(returned)
                if quantity is not None:
                    latest = max(latest or 0, row["fiscal_period"])
    assert returned_somewhere


def test_stock_below_zero_becomes_lost_sales(spark, sf001, today, projection):
    got = by_material(jobs.constrained_inventory_projection(spark, sf001).collect())
    short = 0
    for material, rows in projection.items():
        rows = [r for r in rows if r["first_day_of_period"] >= today]
        stock = next((r["starting_inventory"] or 0 for r in rows if r["first_day_of_period"] == today), 0)
        for row, out in zip(rows, got.get(material, []), strict=True):
            left = stock + row["production_forecast"] - row["sales_forecast"]
            stock = max(0, left)
            assert (out["inventory"], out["lost_sales"]) == (stock, max(0, -left))
            short += left < 0
    assert short


def test_first_stockout_is_the_first_period_below_zero(spark, sf001, today, projection):
    got = {r["material_id"]: r for r in jobs.stockout_first_period(spark, sf001).collect()}
    for material, rows in projection.items():
        rows = [r for r in rows if r["first_day_of_period"] >= today]
        assert (material in got) == bool(rows)
        for name, _, _, level in (PLAN, FORECAST) if rows else ():
            assert got[material][f"min_inventory_{name}"] == min(r[level] for r in rows)
            assert got[material][f"first_negative_{name}"] == next((r["first_day_of_period"] for r in rows if r[level] < 0), None)


def test_chosen_columns_have_their_declared_types_and_order(spark, sf001):
    plan = "material_id string, pil_material_id string, fiscal_year int, fiscal_period int, units_plan decimal(18,2), doc_date date, doc_name string, site string"
    declared = {
        jobs.latest_plan_snapshot_per_site: plan,
        jobs.latest_plan_snapshot_per_key: plan,
        jobs.opening_stock: "material_id string, date date, fiscal_year int, fiscal_period int, starting_inventory decimal(18,3)",
    }
    for job, columns in declared.items():
        assert ", ".join(f"{n} {t}" for n, t in job(spark, sf001).dtypes) == columns
