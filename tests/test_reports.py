"""Jobs without a SQL statement, checked against brute-force computations and stated error bounds."""

import math
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from planwise.plans import jobs
from planwise.plans.jobs import PlanningContext


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    return PlanningContext(spark, sf001)


def test_fefo_matches_step_by_step_simulation(spark, sf001, ctx):
    got = {
        (r.material_id, r.fiscal_year, r.fiscal_period): (r.demand, r.consumed, r.expired_qty, r.remaining)
        for r in jobs.fefo_batch_consumption(spark, sf001).collect()
    }
    cur = ctx.cur.first_day_value
    batches = defaultdict(list)
    for r in (
        ctx.src.batch_stock()
        .filter((F.col("si_date") == cur) & (F.col("unrestricted") > 0) & F.col("shell_life_exp_date").isNotNull())
        .collect()
    ):
        batches[r.material_id].append([r.shell_life_exp_date, r.batch, r.unrestricted])
    periods = defaultdict(dict)
    for r in ctx.projection_v2().filter(F.col("first_day_of_period") >= cur).collect():
        if r.material_id is None:
            continue
        k = (r.fiscal_year, r.fiscal_period)
        fd, sf = periods[r.material_id].get(k, (r.first_day_of_period, Decimal(0)))
        periods[r.material_id][k] = (fd, sf + r.sales_forecast)
    expected = {}
    for m, bs in batches.items():
        if m not in periods:
            continue
        stock = sorted(bs, key=lambda b: (b[0], b[1]))
        for (fy, fp), (fd, sf) in sorted(periods[m].items()):
            demand = max(Decimal(0), sf)
            expired = Decimal(0)
            for b in stock:
                if b[0] < fd and b[2] > 0:
                    expired += b[2]
                    b[2] = Decimal(0)
            need, consumed = demand, Decimal(0)
            for b in stock:
                take = min(need, b[2])
                b[2] -= take
                need -= take
                consumed += take
            expected[(m, fy, fp)] = (demand, consumed, expired, sum(b[2] for b in stock))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert tuple(float(x) for x in got[k]) == pytest.approx(tuple(float(x) for x in v)), k


def _rank_ok(values, value, q):
    """`value` occurs in `values` at an ascending rank within 1% of n (at least one) of q * n."""
    values = sorted(values)
    n = len(values)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - q * n) <= tol + 1 for r in ranks)


def test_lead_time_percentiles_within_rank_error(spark, sf001, ctx):
    lines = defaultdict(list)
    for r in ctx.src.lead_times().filter(F.col("planned_delivery_time").isNotNull()).collect():
        if r.material_id is not None:
            lines[r.material_id].append(r.planned_delivery_time)
    rows = jobs.approx_lead_time_percentiles(spark, sf001).collect()
    assert {r.material_id for r in rows} == set(lines)
    for r in rows:
        v = lines[r.material_id]
        assert r.lines == len(v) and r.min_days == min(v) and r.max_days == max(v)
        assert _rank_ok(v, r.p10, 0.1) and _rank_ok(v, r.p50, 0.5) and _rank_ok(v, r.p90, 0.9)


def test_cycle_time_percentiles_within_rank_error(spark, sf001, ctx):
    cycles = defaultdict(list)
    for r in ctx.current_orders().collect():
        if r.material_id and r.bsc_start and r.act_finish_date and r.act_finish_date >= r.bsc_start:
            cycles[r.material_id].append((r.act_finish_date - r.bsc_start).days)
    rows = jobs.approx_cycle_time_percentiles(spark, sf001).collect()
    assert {r.material_id for r in rows} == set(cycles)
    for r in rows:
        v = cycles[r.material_id]
        assert r.orders == len(v)
        assert _rank_ok(v, r.p50_days, 0.5) and _rank_ok(v, r.p90_days, 0.9)


def test_release_coverage_within_two_percent(spark, data_root):
    source = f"{data_root}/sf0.1"
    exact = duckdb.sql(
        f"""SELECT CAST(FileYear AS INT) y, CAST(FilePeriod AS INT) p, COUNT(*) n,
                   COUNT(DISTINCT rtrim(Material)) m, COUNT(DISTINCT Market) k
            FROM read_parquet('{source}/forecast_releases.parquet') GROUP BY ALL"""
    ).fetchall()
    got = {(r.release_year, r.release_period): r for r in jobs.approx_release_coverage(spark, source).collect()}
    assert len(got) == len(exact)
    for y, p, n, m, k in exact:
        r = got[(y, p)]
        assert r.rows == n
        for est, true in ((r.materials, m), (r.markets, k)):
            assert est == true if true < 1000 else abs(est - true) <= 0.02 * true


def test_value_rollup_matches_direct_sums(spark, sf001, ctx):
    v1 = ctx.projection_v1().filter(F.col("first_day_of_period") >= ctx.cur.first_day)
    master = ctx.src.material_master().select(
        F.rtrim("material").alias("material_id"), "product_hierarchy_level_1", "product_hierarchy_level_2"
    )
    rows = v1.join(master, "material_id", "left").collect()
    expected = defaultdict(lambda: [Decimal(0), 0.0, False, False])
    for r in rows:
        for key in (
            (r.fiscal_year, r.fiscal_period, 2, r.product_hierarchy_level_1, r.product_hierarchy_level_2),
            (r.fiscal_year, r.fiscal_period, 1, r.product_hierarchy_level_1, None),
            (r.fiscal_year, r.fiscal_period, 0, None, None),
        ):
            e = expected[key]
            if r.inventory_units_forecast is not None:
                e[0] += r.inventory_units_forecast
                e[2] = True
            if r.inventory_amount_forecast is not None:
                e[1] += r.inventory_amount_forecast
                e[3] = True
    got = {
        (r.fiscal_year, r.fiscal_period, r.grouping_level, r.product_hierarchy_level_1, r.product_hierarchy_level_2): r
        for r in jobs.inventory_value_rollup(spark, sf001).collect()
    }
    assert set(got) == set(expected)
    for k, (u, a, has_u, has_a) in expected.items():
        assert (got[k].units is None) == (not has_u)
        if has_u:
            assert got[k].units == u
        if has_a:
            assert math.isclose(got[k].amount, a, rel_tol=1e-9, abs_tol=1e-6)


def test_projection_law_for_consecutive_future_periods(spark, sf001, ctx):
    rows = ctx.projection_v2().filter(F.col("first_day_of_period") >= ctx.cur.first_day).collect()
    by_material = defaultdict(list)
    for r in rows:
        by_material[r.material_id].append(r)
    checked = 0
    for rs in by_material.values():
        keys = [(r.fiscal_year, r.fiscal_period) for r in rs]
        if len(set(keys)) != len(keys):
            continue
        rs.sort(key=lambda r: (r.fiscal_year, r.fiscal_period))
        for prev, r in zip(rs, rs[1:]):
            assert r.inventoy_plan == prev.inventoy_plan + r.production_plan - r.sales_plan
            assert r.inventoy_forecast == prev.inventoy_forecast + r.production_forecast - r.sales_forecast
            checked += 1
    assert checked > 0


def test_material_list_does_not_change_values(spark, sf001):
    chosen = ["3000000", "30000103 "]
    narrow = jobs.material_projection_check(spark, sf001, materials=chosen).collect()
    whole = (
        jobs.inventory_with_obsolescence_netted(spark, sf001)
        .filter(F.col("material_id").isin([m.rstrip() for m in chosen]))
        .select(
            "material_id", "fiscal_year", "fiscal_period", "first_day_of_period", "starting_inventory",
            "inventoy_plan", "inventoy_forecast", "obsolescence_qty",
        )
        .collect()
    )
    assert sorted(map(tuple, narrow), key=str) == sorted(map(tuple, whole), key=str)
    assert len(narrow) > 0
