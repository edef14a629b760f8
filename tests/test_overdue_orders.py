"""Overdue alerts of a stream against a day-by-day replay, with a stop and rows that arrive late."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from planwise.operators.latest import latest_lead_time
from planwise.plans import jobs
from planwise.sources.tables import SOURCE_SCHEMAS, PlanningSources, read_raw
from planwise.streaming import jobs as streams


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_equal_a_replay_of_all_days(spark, data_root, folder, tmp_path):
    source, incoming, state = os.path.join(data_root, folder), str(tmp_path / "in"), str(tmp_path / "state")
    rows = read_raw(spark, source, "production_orders")
    lead_time = latest_lead_time(PlanningSources(spark, source).lead_times())

    def stream():
        files = spark.readStream.schema(SOURCE_SCHEMAS["production_orders"]).option("recursiveFileLookup", "true").parquet(incoming)
        streams.start_overdue_alerts(files, state).awaitTermination()
        return sorted(map(tuple, streams.current_overdue_alerts(spark, state, lead_time).collect()))

    # newer extracts come first; after the stop come older ones and repeated rows
    rows.filter("doc_date >= '2024-10-01'").write.parquet(f"{incoming}/a")
    stream()
    rows.filter("doc_date < '2025-01-01'").write.parquet(f"{incoming}/b")
    found = stream()
    assert stream() == found

    days = {r.material_id: r.planned_delivery_time or 0 for r in lead_time.collect()}
    states = defaultdict(list)
    for r in jobs.latest.order_states(PlanningSources(spark, source).production_orders()).collect():
        states[r.order_id].append(r)
    last = max(r.doc_date for some in states.values() for r in some)
    expected = []
    for order, some in states.items():
        some.sort(key=lambda r: r.doc_date)
        day, at = some[0].doc_date, 0
        while day <= last:
            while at + 1 < len(some) and some[at + 1].doc_date <= day:
                at += 1
            r = some[at]
            if r.bsc_start and not r.act_finish_date:
                lead = (Decimal(days.get(r.material_id, 0)) * 7 / 5).quantize(Decimal(1), ROUND_HALF_UP)
                due = r.bsc_start + dt.timedelta(int(lead))
                if due + dt.timedelta(7) <= day:
                    expected.append((order, r.material_id, r.bsc_start, due, day, r.order_quantity))
                    break
            day += dt.timedelta(1)
    assert found == sorted(expected) != []
