"""When batches become obsolete, and its reports, by a loop over every batch row and period."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from planwise.plans import jobs

TODAY = dt.date(2025, 6, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def placed(spark, source):
    """The rows of each batch that count in the first period in which any row of the batch does."""
    context = jobs.PlanningContext(spark, source)
    periods = sorted((r.first_day_of_period, r.fiscal_year, r.fiscal_period) for r in context.calendar.periods().collect())
    batches = defaultdict(list)
    for r in context.src.batch_stock().collect():
        if r.si_date == TODAY and r.unrestricted > 0 and r.shell_life_exp_date:
            batches[r.material_id, r.batch].append(r)
    rows = []
    for (material, batch), own in batches.items():
        for day, year, period in periods:
            if day < TODAY:
                continue
            near = [r for r in own if 12 * (r.shell_life_exp_date.year - day.year) + r.shell_life_exp_date.month - day.month <= 12]
            if near:
                rows += [(material, year, period, day, batch, r.unrestricted, r.unrestricted_amount, r.shell_life_exp_date) for r in near]
                break
    return rows


@pytest.fixture(scope="module")
def per_period(placed):
    groups = defaultdict(list)
    for row in placed:
        groups[row[:3]].append(row)
    totals = {}
    for key, rows in groups.items():
        amounts = [r[6] for r in rows if r[6] is not None]
        totals[key] = (int(sum(r[5] for r in rows)), int(sum(amounts)) if amounts else None)
    return totals


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_each_batch_counts_in_its_first_period(spark, source, placed):
    assert ordered(jobs.batch_obsolescence_period(spark, source).collect()) == ordered(placed) != []


def test_sums_per_period_are_cut_to_whole_units(spark, source, per_period):
    assert ordered(jobs.obsolescence_by_period(spark, source).collect()) == ordered((*k, *v) for k, v in per_period.items())


def test_value_streams(spark, source, per_period):
    master = jobs.PlanningContext(spark, source).src.material_master().collect()
    stream = {r.material.rstrip(" "): r.value_stream for r in master}
    groups = defaultdict(list)
    for (material, *period), sums in per_period.items():
        groups[stream.get(material), *period].append((material, *sums))
    expected = []
    for key, rows in groups.items():
        amounts = [a for *_, a in rows if a is not None]
        expected.append((*key, len({m for m, *_ in rows if m is not None}), sum(q for _, q, _ in rows), sum(amounts) if amounts else None))
    assert ordered(jobs.obsolescence_by_value_stream(spark, source).collect()) == ordered(expected)


def test_top_materials_of_the_next_twelve_periods(spark, source, per_period):
    groups = defaultdict(list)
    for (material, year, period), sums in per_period.items():
        if (2025, 6) <= (year, period) < (2026, 6):
            groups[material].append(sums)
    totals = []
    for material, rows in groups.items():
        amounts = [a for _, a in rows if a is not None]
        totals.append((sum(amounts) if amounts else None, material, sum(q for q, _ in rows)))
    totals.sort(key=lambda t: (t[0] is None, -(t[0] or 0), t[1] is None, t[1] or ""))
    expected = [(i, material, amount, quantity) for i, (amount, material, quantity) in enumerate(totals[:20], 1)]
    assert sorted(map(tuple, jobs.top_obsolescence_materials(spark, source).collect())) == expected


def test_cumulative_values_are_decimals(placed):
    assert all(isinstance(row[5], Decimal) for row in placed)
