"""Loads merged one after another, all at once, and again."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from planwise.operators.latest import current_production_orders
from planwise.plans import order_loads
from planwise.plans.store import TableStore
from planwise.sources.tables import PlanningSources


def _by_hand(rows):
    """The log of loads merged row by row."""
    loads, table, log = defaultdict(list), {}, []
    for r in rows:
        loads[r.loaded_at.date()].append(r)
    for day in sorted(loads):
        best = {}
        for r in loads[day]:
            version = (r.doc_date, r.loaded_at, r.file_name)
            best[r.order_id] = max(best.get(r.order_id, version), version)
        new = sum(i not in table for i in best)
        changed = sum(i in table and v > table[i] for i, v in best.items())
        late = sum(i in table and v < table[i] for i, v in best.items())
        log.append((day, len(loads[day]), new, changed, late))
        table |= {i: max(v, table.get(i, v)) for i, v in best.items()}
    return log


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_tells_what_each_load_changed(spark, data_root, folder, tmp_path):
    source = os.path.join(data_root, folder)
    orders = PlanningSources(spark, source).production_orders()
    expected = _by_hand(orders.collect())
    assert sorted(map(tuple, order_loads.order_load_log(spark, source, str(tmp_path)).collect())) == expected
    current = current_production_orders(orders)
    stored = TableStore(spark, str(tmp_path)).read(order_loads.TABLE).select(current.columns)
    assert stored.exceptAll(current).count() == current.exceptAll(stored).count() == 0
    assert sum(r[2] for r in expected) == current.count()


def test_merges_touch_only_what_changes(spark, sf001, tmp_path):
    orders = PlanningSources(spark, sf001).production_orders()
    root, store = str(tmp_path), TableStore(spark, str(tmp_path))
    first = orders.filter("loaded_at < '2025-01-01'")
    order_loads.merge_order_loads(spark, first, root, part_orders=500)
    before = store.current_paths(order_loads.TABLE)
    assert len(before) > 3

    # again: nothing new
    log = order_loads.merge_order_loads(spark, first, root, part_orders=500).collect()
    assert store.current_paths(order_loads.TABLE) == before and len({r.load_date for r in log}) == len(log)

    # a newer row of one order
    one = first.orderBy("order_id").limit(1).withColumns({"doc_date": F.lit("2026-01-05").cast("date"), "loaded_at": F.lit("2026-01-05 06:00").cast("timestamp")})
    log = order_loads.merge_order_loads(spark, one, root, part_orders=500).orderBy("load_date").collect()
    after = store.current_paths(order_loads.TABLE)
    assert tuple(log[-1])[1:] == (1, 0, 1, 0)
    assert len({k for k in after if after[k] != before[k]}) == 1
