"""Levelled production against a walk through the periods, from the last one back."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from planwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_make_what_they_can(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    line = {r.material.rstrip(" "): r.value_stream for r in jobs.PlanningContext(spark, source).src.material_master().collect()}
    need, busy, made = (defaultdict(Decimal) for _ in range(3))
    for r in jobs.replenishment_proposals(spark, source).collect():
        need[r.material_id, 12 * r.fiscal_year + r.fiscal_period] += r.proposed_qty
    for r in jobs.forecast_shifted_v2(spark, source).collect():
        busy[line.get(r.material_id), 12 * r.fiscal_year + r.fiscal_period] += r.units_forecast or 0
    now = 12 * 2025 + 6
    for r in jobs.current_production_orders(spark, source).collect():
        if r.act_finish_date and r.bsc_start and r.act_finish_date >= r.bsc_start:
            month = 12 * r.act_finish_date.year + r.act_finish_date.month
            if now - 12 <= month < now:
                made[line.get(r.material_id), month] += r.del_quantity or 0
    most = defaultdict(Decimal)
    for (name, _), units in made.items():
        most[name] = max(most[name], units)
    expected, passed = {}, {}
    for month in range(max(m for _, m in need), now - 1, -1):
        load = {m: float(need.get((m, month), 0)) + passed.get(m, 0) for m in {m for m, _ in need}}
        total = defaultdict(float)
        for m, units in load.items():
            total[line.get(m)] += units
        passed = {}
        for m, units in load.items():
            name = line.get(m)
            free = max(0.0, float(most[name] - busy[name, month]))
            planned = units * free / total[name] if total[name] > free + 1e-6 else units
            passed[m] = units - planned
            if units > 1e-6:
                expected[m, *divmod(month - 1, 12)] = (name, float(need.get((m, month), 0)), planned, passed[m])
    found = jobs.capacity_levelled_plan(spark, source).collect()
    got = {(r.material_id, r.fiscal_year, r.fiscal_period - 1): (r.value_stream, float(r.need), r.planned, r.passed_back) for r in found}
    assert len(got) == len(found) and got.keys() == expected.keys() and len(got) > 50
    for key, (name, *units) in expected.items():
        assert got[key][0] == name and got[key][1:] == pytest.approx(units, rel=1e-6, abs=1e-3)
    assert any(r.passed_back > 0 for r in found)
