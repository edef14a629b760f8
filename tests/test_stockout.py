"""The chance of running out against full enumeration of all drawn ratios."""

import itertools
import os
import random

import numpy as np
import pytest

from planwise.operators import stockout
from planwise.plans import jobs


def enumerated(levels, demand, ratios):
    found = []
    for i in range(len(levels)):
        draws = itertools.product(ratios or [1.0], repeat=i + 1)
        sums = [sum(r * d for r, d in zip(draw, demand)) for draw in draws]
        found.append(sum(s > levels[i] + 1e-7 for s in sums) / len(sums))
    return found


@pytest.mark.parametrize("error", [0.04, 0.3])
def test_chances_are_those_of_all_draws(error):
    pick = random.Random(8)
    for _ in range(60):
        periods = pick.randint(1, 5)
        demand = [pick.choice([0.0, pick.uniform(1, 100), 10.0]) for _ in range(periods)]
        ratios = [pick.choice([0.0, 1.0, pick.uniform(0, 3)]) for _ in range(pick.randint(0, 6))]
        levels = np.cumsum([pick.choice([0.0, 10.0, pick.uniform(0, 120)]) for _ in range(periods)])
        found = stockout.chances_to_run_out(levels, np.array(demand), np.array(ratios), error)
        assert np.abs(found - enumerated(levels, demand, ratios)).max() <= error


def test_merging_moves_little_probability():
    random_values = np.random.default_rng(1)
    amounts, chances = random_values.exponential(size=5000), random_values.exponential(size=5000) ** 3
    chances /= chances.sum()
    fewer, share = stockout.merged(amounts, chances, 0.01)
    assert len(fewer) < 500 and share.sum() == pytest.approx(1)
    for x in random_values.exponential(size=300):
        assert abs(chances[amounts <= x].sum() - share[fewer <= x].sum()) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_row_for_each_period_of_the_outlook(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    outlook = {tuple(r) for r in jobs.PlanningContext(spark, source).outlook().select("material_id", "fiscal_year", "fiscal_period").collect()}
    found = jobs.stockout_probability(spark, source).collect()
    assert {tuple(r[:3]) for r in found} == outlook and len(found) == len(outlook) > 0
    assert all(0 <= r.stockout_probability <= 1 for r in found)
    assert all(r.stockout_probability in (0.0, 1.0) for r in found if not r.past_ratios)
