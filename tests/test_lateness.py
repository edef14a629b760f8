"""Due dates from the lead times known at each order's start."""

import os
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from planwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_lead_times_known_at_the_start_count(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    planned = defaultdict(list)
    for r in jobs.PlanningContext(spark, source).src.lead_times().collect():
        if r.material_id is not None and r.scheduled_date:
            days = r.planned_delivery_time
            planned[r.material_id].append((r.scheduled_date, days is not None, days or 0))
    expected = []
    for r in jobs.current_production_orders(spark, source).collect():
        if not r.bsc_start:
            continue
        _, known, days = max((p for p in planned[r.material_id] if p[0] <= r.bsc_start), default=(None, False, 0))
        due = r.bsc_start + timedelta(int((Decimal(days) * 7 / 5).quantize(Decimal(1), ROUND_HALF_UP))) if known else None
        late = (r.act_finish_date - due).days if due and r.act_finish_date and r.act_finish_date >= r.bsc_start else None
        expected.append((r.order_id, r.material_id, r.bsc_start, r.act_finish_date, days if known else None, due, late))
    found = jobs.order_lateness(spark, source).collect()
    assert sorted(map(tuple, found)) == sorted(expected) != []
    assert any(r.days_late is not None for r in found)
