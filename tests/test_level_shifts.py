"""Levels of demand against a search through all ways to cut a series."""

import itertools
import math
import os
import random

import numpy as np
import pytest

from planwise.operators.level_shifts import level_starts
from planwise.plans import jobs


def searched(units):
    n, variance = len(units), np.var(units)
    found = []
    for cuts in range(n // 3 if n >= 6 else 1):
        for inner in itertools.combinations(range(1, n), cuts):
            edges = [0, *inner, n]
            if cuts == 0 or all(b - a >= 3 for a, b in itertools.pairwise(edges)):
                apart = sum(((units[a:b] - units[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges))
                found.append((apart + cuts * 2 * math.log(n) * variance, edges[:-1]))
    least = min(cost for cost, _ in found) + 1e-9 * n * variance
    return min((len(starts), starts) for cost, starts in found if cost <= least)[1]


def test_levels_are_those_of_an_exhaustive_search():
    pick, cut = random.Random(6), 0
    for _ in range(400):
        levels = [pick.choice([0, 5, 40, 100]) for _ in range(3)]
        units = np.array([levels[i // pick.choice([4, 5])] + pick.choice([0, 0, 1, 8]) for i in range(pick.randint(1, 12))], float)
        assert level_starts(units) == searched(units)
        cut += len(level_starts(units)) > 1
    assert cut > 50
    assert level_starts(np.full(40, 7.0)) == [0]
    assert level_starts(np.array([0.0, 0, 0, 9, 9, 9, 0, 0, 0, 9, 9, 9])) == searched(np.array([0.0, 0, 0, 9, 9, 9, 0, 0, 0, 9, 9, 9]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_cover_each_series_from_its_first_sale(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    sold = {}
    for r in jobs.sales_actual_pivot(spark, source).collect():
        if r.material_id is not None and (r.fiscal_year, r.fiscal_period) < (2025, 6):
            key = (r.material_id, 12 * r.fiscal_year + r.fiscal_period)
            sold[key] = sold.get(key, 0) + (r.units or 0)
    first = {}
    for (material, month), units in sold.items():
        if units > 0:
            first[material] = min(month, first.get(material, month))
    expected = []
    for material, month in first.items():
        units = np.array([max(0.0, float(sold.get((material, m), 0))) for m in range(month, 12 * 2025 + 6)])
        starts = level_starts(units)
        for i, (a, b) in enumerate(itertools.pairwise([*starts, len(units)]), 1):
            expected.append((material, i, month + a, b - a, round(units[a:b].mean(), 6)))
    found = jobs.demand_level_shifts(spark, source).collect()
    got = [(r.material_id, r.level, 12 * r.first_day_of_period.year + r.first_day_of_period.month, r.periods, round(r.mean_units, 6)) for r in found]
    assert sorted(got) == sorted(expected) != []
