"""What is learned from finished orders; the orders are made up for the tests."""

import datetime as dt
import os
import random

import pytest

from planwise.operators import order_finish
from planwise.plans import jobs

START = dt.date(2025, 1, 1)
ORDERS = "order_id long, material_id string, bsc_start date, act_finish_date date, doc_date date, order_quantity int"


def orders(spark, days, count=600):
    """Finished orders that take `days(material, quantity)`, and an open one of each material."""
    pick = random.Random(3)
    rows = []
    for i in range(count):
        material, quantity, start = f"M{i % 6}", pick.choice([10, 5000]), START + dt.timedelta(pick.randrange(100))
        rows.append((i, material, start, start + dt.timedelta(days(i % 6, quantity) + pick.randrange(3)), START + dt.timedelta(150), quantity))
    rows += [(count + m, f"M{m}", START + dt.timedelta(200), None, START + dt.timedelta(150), 10) for m in range(6)]
    return spark.createDataFrame(rows, ORDERS)


def test_materials_that_differ_are_told_apart(spark):
    table = orders(spark, lambda material, quantity: 5 * material)
    found = {r.order_id - 600: (r.expected_finish - r.bsc_start).days for r in order_finish.open_order_finish_forecast(table).collect()}
    assert all(abs(found[m] - 5 * m - 1) <= 2 for m in range(6))
    errors = order_finish.held_out_errors(table).first()
    assert errors.held_out_orders == 120
    assert errors.forecast_error_days < 0.4 * errors.median_error_days


def test_the_latest_fifth_is_held_out(spark):
    table = orders(spark, lambda material, quantity: 4, 99)
    parts = order_finish.with_latest(order_finish.finished_orders(table)).collect()
    ranked = sorted(parts, key=lambda r: (r.bsc_start, r.order_id))
    assert [r.late for r in ranked] == [False] * 80 + [True] * 19


def test_no_finish_without_finished_orders(spark):
    table = orders(spark, lambda material, quantity: 1, 0)
    assert [r.expected_finish for r in order_finish.open_order_finish_forecast(table).collect()] == [None] * 6


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_the_forecast_is_as_good_as_the_median(spark, data_root, folder):
    errors = jobs.order_finish_errors(spark, os.path.join(data_root, folder)).first()
    assert errors.forecast_error_days <= 1.05 * errors.median_error_days


def test_one_row_for_each_open_order(spark, data_root):
    source = os.path.join(data_root, "odd")
    waiting = [r for r in jobs.current_production_orders(spark, source).collect() if r.bsc_start and not r.act_finish_date]
    found = jobs.open_order_finish_forecast(spark, source).collect()
    assert sorted(r[:4] for r in found) == sorted((r.order_id, r.material_id, r.bsc_start, r.doc_date) for r in waiting)
    assert all(r.expected_finish >= max(r.bsc_start, r.doc_date) for r in found)
