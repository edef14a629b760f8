"""The merged forecast against a general least-squares solution, period by period."""

import os
from collections import defaultdict

import numpy as np
import pytest

from planwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_move_as_little_as_possible(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    names = {r.material.rstrip(" "): (r.product_hierarchy_level_1, r.product_hierarchy_level_2) for r in jobs.PlanningContext(spark, source).src.material_master().collect()}
    trees, units = defaultdict(dict), defaultdict(float)
    for r in jobs.orders_forecast(spark, source).collect():
        if (r.fiscal_year, r.fiscal_period) >= (2025, 6) and r.forecast and r.forecast > 0:
            trees[r.fiscal_year, r.fiscal_period][r.material_id] = float(r.forecast)
    for r in jobs.latest_scenario_forecast(spark, source).collect():
        units[r.year, r.month, names.get(r.material_id, (None, None))] += float(r.units or 0)
    for r in jobs.sales_plan_pivot(spark, source).collect():
        units[r.fiscal_year, r.fiscal_period, names.get(r.material_id, (None, None))[:1]] += float(r.units or 0)
    expected = {}
    for period, leaves in trees.items():
        path = {m: names.get(m, (None, None)) for m in leaves}
        nodes = [*leaves, *sorted({p for p in path.values()}, key=str), *sorted({p[:1] for p in path.values()}, key=str)]
        # every node as a sum of materials; the best materials solve weighted normal equations
        above = np.array([[n == m or n == path[m] or n == path[m][:1] for m in leaves] for n in nodes], float)
        below = above @ np.array(list(leaves.values()))
        own = np.array([units[(*period, n)] if isinstance(n, tuple) else 0 for n in nodes])
        base = np.where(own > 1e-6, own, below)
        best = above @ np.linalg.solve(above.T @ (above / base[:, None]), above.T @ np.ones(len(nodes)))
        for n, b, x in zip(nodes, base, best, strict=True):
            if isinstance(n, tuple):
                key = (f"level_{len(n)}", *n, *[None] * (3 - len(n)))
            else:
                key = ("material", *path[n], n)
            expected[(*key, *period)] = (b, x)
    found = {tuple(r)[:6]: (float(r.base), r.reconciled) for r in jobs.consensus_demand_forecast(spark, source).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    keys = list(found)
    assert np.allclose([found[k] for k in keys], [expected[k] for k in keys], rtol=1e-6)
