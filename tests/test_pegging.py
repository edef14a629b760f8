"""Supply pegged to demand unit by unit, and what follows for open orders."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from planwise.plans import jobs

AS_OF, TODAY = dt.date(2025, 6, 15), dt.date(2025, 6, 1)
NEVER = dt.date(9999, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lists(spark, source):
    """Supply in its order and demand by period, for each material."""
    c = jobs.PlanningContext(spark, source)
    lead = {r.material_id: r.planned_delivery_time or 0 for r in c.lead_time().collect()}
    batches = defaultdict(list)
    for r in c.src.batch_stock().collect():
        if r.material_id is not None and r.si_date == TODAY and r.unrestricted > 0 and (r.shell_life_exp_date or NEVER) >= TODAY:
            batches[r.material_id, r.batch].append(r)
    supply, demand = defaultdict(list), defaultdict(list)
    for (material, batch), rows in batches.items():
        expiry = min(r.shell_life_exp_date or NEVER for r in rows)
        supply[material].append(((0, expiry, batch), "batch", batch, None, sum(r.unrestricted for r in rows)))
    current = jobs.current_production_orders(spark, source).collect()
    newest = max(r.doc_date for r in current)
    for r in current:
        if r.doc_date == newest and r.material_id is not None and r.bsc_start and not r.act_finish_date and r.order_quantity > 0:
            day = max(AS_OF, r.bsc_start + dt.timedelta(lead.get(r.material_id, 0)))
            supply[r.material_id].append(((1, day, r.order_id), "order", str(r.order_id), day, r.order_quantity * Decimal("0.9")))
    for r in jobs.orders_forecast(spark, source).collect():
        if r.material_id is not None and r.first_day_of_period >= TODAY and (r.forecast or 0) > 0:
            demand[r.material_id].append((r.first_day_of_period, r.fiscal_year, r.fiscal_period, r.forecast))
    return supply, demand


def test_the_nth_unit_covers_the_nth_unit(spark, source, lists):
    supply, demand = lists
    expected = []
    for material in supply.keys() | demand.keys():
        have, need = ([list(x) for x in sorted(side[material], key=lambda x: x[0])] for side in lists)
        while have or need:
            units = min([x[0][-1] for x in (have, need) if x])
            place, kind, name, day, _ = have[0] if have else [None] * 5
            first, year, period, _ = need[0] if need else [None] * 4
            problem = None
            if have and need:
                late = day and day >= (first + dt.timedelta(31)).replace(day=1)
                problem = "late" if late else "expired" if kind == "batch" and place[1] < first else None
            expected.append((material, year, period, kind, name, day, units, problem))
            for side in (have, need):
                if side:
                    side[0][-1] -= units
                    if not side[0][-1]:
                        side.pop(0)
    found = jobs.supply_pegging(spark, source).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((*e[:6], e[6].quantize(Decimal("0.0001")), e[7]) for e in expected), key=str)
    assert {r.problem for r in found} >= {None, "late"}


def test_messages_follow_from_the_first_period_that_needs_an_order(spark, source, lists):
    pegged = defaultdict(list)
    for r in jobs.supply_pegging(spark, source).collect():
        if r.supply_type == "order":
            pegged[int(r.supply_id)].append(r)
    found = {r.order_id: r for r in jobs.order_reschedule_messages(spark, source).collect()}
    assert found.keys() == pegged.keys() != set()
    for order, rows in pegged.items():
        periods = [(r.fiscal_year, r.fiscal_period) for r in rows if r.fiscal_year]
        got, own = found[order], rows[0].available_date
        assert got.units == sum(r.pegged_units for r in rows)
        assert got.unused_units == sum(r.pegged_units for r in rows if not r.fiscal_year)
        assert got.needed_date == (dt.date(*min(periods), 1) if periods else None)
        months = periods and (own.year - min(periods)[0]) * 12 + own.month - min(periods)[1]
        assert got.message == ("cancel" if not periods else "expedite" if months > 0 else "delay" if months < 0 else "keep")
        assert (got.message == "cancel") == (got.unused_units == got.units)
