"""Streaming jobs over small made-up extracts arriving out of order, with a stop and restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from planwise.operators.calendar import FiscalCalendar
from planwise.operators.latest import current_production_orders
from planwise.operators.sales import orders_forecast
from planwise.sources.tables import SOURCE_SCHEMAS, PlanningSources, clean_source
from planwise.streaming import jobs as sj
from planwise.streaming import state as stream_state

D = dt.date
T = dt.datetime


def _stream(spark, folder, table):
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _drop(spark, folder, table, name, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{name}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Made-up production order extract rows for the tests.
ORDER_FILES = [
    [
        (1, "M1 ", D(2025, 5, 5), D(2025, 5, 1), None, Decimal("100.000"), None, "COID_20250505.csv", T(2025, 5, 5, 6)),
        (2, "M2", D(2025, 5, 5), D(2025, 5, 2), None, Decimal("50.000"), None, "COID_20250505.csv", T(2025, 5, 5, 6)),
    ],
    [
        (1, "M1", D(2025, 5, 12), D(2025, 5, 1), D(2025, 5, 10), Decimal("100.000"), Decimal("95.000"), "COID_20250512.csv", T(2025, 5, 12, 6)),
        (2, "M2", D(2025, 5, 12), D(2025, 5, 2), None, Decimal("60.000"), None, "COID_20250512.csv", T(2025, 5, 12, 6)),
    ],
    [
        # A re-extract of the older week that arrives after the newer week: it must not win.
        (1, "M1", D(2025, 5, 5), D(2025, 5, 1), None, Decimal("120.000"), None, "COID_20250505_reextract.csv", T(2025, 5, 20, 6)),
        (3, None, D(2025, 5, 12), None, None, Decimal("5.000"), None, "COID_20250512.csv", T(2025, 5, 20, 6)),
        (3, None, D(2025, 5, 12), None, None, Decimal("5.000"), None, "COID_20250512.csv", T(2025, 5, 20, 6)),
    ],
]


@pytest.mark.parametrize("merge_every", [1, 2, 20])
def test_order_state_equals_batch_result_across_a_restart(spark, monkeypatch, merge_every):
    monkeypatch.setattr(stream_state, "MERGE_EVERY", merge_every)
    work = tempfile.mkdtemp(prefix="run-")
    incoming, state = f"{work}/in", f"{work}/state"
    _drop(spark, incoming, "production_orders", "f0", ORDER_FILES[0])
    _drop(spark, incoming, "production_orders", "f1", ORDER_FILES[1])
    sj.start_order_state(_stream(spark, incoming, "production_orders"), state).awaitTermination()
    first = _rows(sj.current_orders(spark, state))
    assert [r[0] for r in first] == [1, 2]
    # Stop happened; more rows arrive; the same checkpoint resumes.
    _drop(spark, incoming, "production_orders", "f2", ORDER_FILES[2])
    sj.start_order_state(_stream(spark, incoming, "production_orders"), state).awaitTermination()
    got = _rows(sj.current_orders(spark, state))
    everything = spark.createDataFrame([r for f in ORDER_FILES for r in f], SOURCE_SCHEMAS["production_orders"])
    expected = current_production_orders(
        clean_source("production_orders", everything).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    )
    assert got == _rows(expected)
    by_id = {r[0]: r for r in got}
    assert by_id[1][2] == D(2025, 5, 12) and by_id[1][1] == "M1"
    assert by_id[2][5] == Decimal("60.000")


def test_forecast_state_ignores_late_rows_of_older_releases(spark, data_root):
    calendar = FiscalCalendar(PlanningSources(spark, os.path.join(data_root, "sf0.001")).calendar())
    work = tempfile.mkdtemp(prefix="run-")
    incoming, state = f"{work}/in", f"{work}/state"
    # Made-up forecast release rows: the May release, then June written '06', then a late May row.
    files = [
        [("M1", "US", 23, 2025, Decimal("10.00"), "2025", "5", T(2025, 5, 3)),
         ("M1", "CA", 23, 2025, Decimal("4.00"), "2025", "5", T(2025, 5, 3))],
        [("M1", "US", 23, 2025, Decimal("7.00"), "2025", "06", T(2025, 6, 3)),
         ("M1", "US", 24, 2025, None, "2025", "6", T(2025, 6, 3)),
         (None, "US", 24, 2025, Decimal("9.00"), "2025", "6", T(2025, 6, 3))],
        [("M1", "US", 23, 2025, Decimal("99.00"), "2025", "5", T(2025, 7, 30)),
         ("M1 ", "MX", 24, 2025, Decimal("3.00"), "2025", "6", T(2025, 7, 30))],
    ]
    for i, rows in enumerate(files):
        _drop(spark, incoming, "forecast_releases", f"f{i}", rows)
    sj.start_forecast_state(_stream(spark, incoming, "forecast_releases"), state).awaitTermination()
    got = _rows(sj.current_orders_forecast(spark, state, calendar))
    everything = spark.createDataFrame([r for f in files for r in f], SOURCE_SCHEMAS["forecast_releases"])
    src = everything.selectExpr(
        "rtrim(Material) AS material_id", "Market", "ForecastWeek", "ForecastYear", "ForecastValue",
        "CAST(FileYear AS INT) AS file_year", "CAST(FilePeriod AS INT) AS file_period", "loaded_at",
    )
    assert got == _rows(orders_forecast(src, calendar))
    assert sum(r[4] for r in got) == Decimal("10.00")


@pytest.mark.parametrize("merge_every", [1, 20])
def test_batch_alerts_use_the_earliest_alerting_snapshot_whatever_the_arrival_order(spark, monkeypatch, merge_every):
    monkeypatch.setattr(stream_state, "MERGE_EVERY", merge_every)
    work = tempfile.mkdtemp(prefix="run-")
    incoming, state = f"{work}/in", f"{work}/state"
    # Made-up batch snapshots; the August snapshot arrives before the July one.
    aug = [("M1", "B1", "PMN1", "0001", D(2024, 8, 1), Decimal("5.000"), None, D(2025, 6, 30))]
    jul = [
        ("M1", "B1", "PMN1", "0001", D(2024, 7, 1), Decimal("3.000"), None, D(2025, 7, 31)),
        ("M1", "B1", "PMN1", "0002", D(2024, 7, 1), Decimal("2.000"), None, D(2025, 6, 30)),
        ("M1", "B1", "PMN1", "0002", D(2024, 7, 1), Decimal("2.000"), None, D(2025, 6, 30)),
        ("M1", "B2", "PMN1", "0001", D(2024, 7, 1), Decimal("0.000"), None, D(2024, 8, 31)),
        ("M2", "B3", "PMN1", "0001", D(2024, 7, 1), Decimal("1.000"), None, None),
    ]
    _drop(spark, incoming, "batch_stock", "a", aug)
    sj.start_batch_alerts(_stream(spark, incoming, "batch_stock"), state).awaitTermination()
    _drop(spark, incoming, "batch_stock", "b", jul)
    sj.start_batch_alerts(_stream(spark, incoming, "batch_stock"), state).awaitTermination()
    got = _rows(sj.current_batch_alerts(spark, state))
    assert got == [("M1", "B1", D(2024, 7, 1), D(2025, 6, 30), Decimal("7.000"))]
