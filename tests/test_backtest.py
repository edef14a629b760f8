"""Replayed projections against projections over folders that hold only what was known."""

import datetime as dt
import os

from pyspark.sql import functions as F

from planwise.plans import jobs

AS_OF = dt.date(2024, 12, 15)
KNOWN = {
    "production_plan": "doc_date <= '2024-12-15'",
    "stock_snapshots": "date <= '2024-12-15'",
    "lead_times": "scheduled_date is null or scheduled_date <= '2024-12-15'",
    "production_orders": "to_date(loaded_at) <= '2024-12-15'",
    "forecast_releases": "to_date(loaded_at) <= '2024-12-15'",
    "commercial_actual": "year < 2024 or (year = 2024 and month < 12)",
}


def test_only_what_was_known_counts(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ["fiscal_calendar", "unit_prices", "commercial_plan", *KNOWN]:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.filter(KNOWN.get(name, "true")).write.parquet(f"{tmp_path}/{name}.parquet")
    projected = {
        (r.material_id, r.fiscal_year, r.fiscal_period): (r.inventoy_plan, r.inventoy_forecast)
        for r in jobs.inventory_projection_v2(spark, str(tmp_path), AS_OF, 2024).filter("material_id is not null").collect()
        if (r.fiscal_year, r.fiscal_period) >= (2024, 12)
    }
    counts = {}
    stock = spark.read.parquet(f"{source}/stock_snapshots.parquet").groupBy(F.rtrim("material_no"), "date").agg(F.max("unrestricted_inventory"))
    for material, day, units in stock.collect():
        counts[material, day] = units
    expected = set()
    for (material, year, period), (plan, forecast) in projected.items():
        ahead = 12 * (year - 2024) + period - 12
        counted = counts.get((material, dt.date(year + period // 12, period % 12 + 1, 1)))
        if counted is not None:
            expected.add((AS_OF, material, year, period, ahead, plan, forecast, counted, plan - counted, forecast - counted))
    found = jobs.projection_backtest(spark, source, [AS_OF]).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 0


def test_forecast_releases_are_dealt_out_once(spark, data_root, capsys):
    jobs.orders_forecast(spark, os.path.join(data_root, "sf0.001")).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(material_id") == 1
