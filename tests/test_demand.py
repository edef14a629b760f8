"""Demand models: features against a brute-force pandas computation, forecasts on made-up series with a
known shape, and held-out accuracy against a naive flat forecast."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from planwise.operators import demand
from planwise.operators.calendar import FiscalCalendar
from planwise.plans import jobs
from planwise.sources.tables import PlanningSources

AS_OF = dt.date(2025, 6, 15)


@pytest.fixture(scope="module")
def calendar(spark, data_root):
    return FiscalCalendar(PlanningSources(spark, os.path.join(data_root, "sf0.001")).calendar())


def _pivot(spark, calendar, series):
    """An actual-units table from {material: [(year, period, units), ...]}."""
    rows = [(m, y, p, float(u)) for m, points in series.items() for y, p, u in points]
    df = spark.createDataFrame(rows, "material_id string, fiscal_year int, fiscal_period int, units double")
    firsts = calendar.periods().select("fiscal_year", "fiscal_period", "first_day_of_period")
    return df.join(firsts, ["fiscal_year", "fiscal_period"]).withColumn("sales", F.lit(None).cast("decimal(38,2)"))


def _months(first, count):
    y, p = first
    for _ in range(count):
        yield y, p
        y, p = (y + 1, 1) if p == 12 else (y, p + 1)


SEASON = [0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.2, 1.1, 1.0, 0.9, 0.8, 0.7]


def _made_up_series():
    # Made-up demand histories for the test: a seasonal series with a mild upward trend, a flat
    # series, and an intermittent one with demand in one period of four.
    seasonal = [(y, p, (100 + 2 * i) * SEASON[p - 1]) for i, (y, p) in enumerate(_months((2023, 1), 29))]
    flat = [(y, p, 50) for y, p in _months((2024, 6), 12)]
    sparse = [(y, p, 40 if i % 4 == 0 else 0) for i, (y, p) in enumerate(_months((2023, 1), 29))]
    return {"SEASONAL": seasonal, "FLAT": flat, "SPARSE": [r for r in sparse if r[2] > 0]}


def test_forecast_follows_a_known_seasonal_trend(spark, calendar):
    cur = calendar.current(AS_OF)
    out = demand.statistical_demand_forecast(_pivot(spark, calendar, _made_up_series()), calendar, cur).toPandas()
    assert set(out.material_id) == {"SEASONAL", "FLAT", "SPARSE"}
    for _, g in out.groupby("material_id"):
        assert sorted(g.horizon) == list(range(1, 19))
    s = out[out.material_id == "SEASONAL"].set_index("horizon")
    assert set(s.model) == {"seasonal_trend"}
    assert s.loc[1, "fiscal_year"] == 2025 and s.loc[1, "fiscal_period"] == 6
    for h in range(1, 19):
        period = int(s.loc[h, "fiscal_period"])
        damped_steps = sum(demand.DAMPING**i for i in range(1, h + 1))
        expected = (100 + 2 * 28 + 2 * damped_steps) * SEASON[period - 1]
        assert abs(s.loc[h, "forecast_units"] / expected - 1) < 0.05
    f = out[out.material_id == "FLAT"]
    assert set(f.model) == {"trend"} and all(abs(v - 50) < 1e-6 for v in f.forecast_units)
    sp = out[out.material_id == "SPARSE"]
    assert set(sp.model) == {"intermittent"}
    # Demand of 40 in every fourth of 29 periods; the newest period weighs most.
    weights = [demand.DECAY ** (28 - i) for i in range(29)]
    rate = sum(40 * w for i, w in enumerate(weights) if i % 4 == 0) / sum(weights)
    assert all(abs(v - 0.95 * rate) < 1e-6 for v in sp.forecast_units)


def test_held_out_error_beats_a_flat_mean_on_a_seasonal_series(spark, calendar):
    # Made-up four-year history with trend, seasonality and a little alternating noise; the model is
    # fitted on the first two years and scored on the next twelve periods.
    points = [
        (y, p, (100 + 1.5 * i) * SEASON[p - 1] * (1.03 if i % 2 else 0.97))
        for i, (y, p) in enumerate(_months((2023, 1), 48))
    ]
    full = _pivot(spark, calendar, {"SEASONAL": points})
    cut = calendar.current(dt.date(2025, 1, 15))
    fc = demand.statistical_demand_forecast(full, calendar, cut, horizon=12).toPandas()
    assert set(fc.model) == {"seasonal_trend"}
    truth = {(y, p): u for y, p, u in points}
    fc["actual"] = [truth[(y, p)] for y, p in zip(fc.fiscal_year, fc.fiscal_period)]
    history = [u for y, p, u in points if (y, p) < (2025, 1)]
    naive = sum(history[-12:]) / 12
    model_error = (fc.forecast_units - fc.actual).abs().sum() / fc.actual.sum()
    naive_error = (naive - fc.actual).abs().sum() / fc.actual.sum()
    assert model_error < 0.08 and model_error < naive_error / 2


def test_short_history_beats_its_flat_mean(spark, calendar):
    # Made-up growing series of eight periods; the next four are held out.
    points = [(y, p, 100 + 6 * i) for i, (y, p) in enumerate(_months((2024, 5), 12))]
    fc = demand.statistical_demand_forecast(_pivot(spark, calendar, {"NEW": points}), calendar, calendar.current(dt.date(2025, 1, 15)), horizon=4).toPandas()
    truth = {(y, p): u for y, p, u in points}
    actual = [truth[(y, p)] for y, p in zip(fc.fiscal_year, fc.fiscal_period)]
    flat = sum(u for _, _, u in points[:8]) / 8
    assert sum(abs(a - b) for a, b in zip(fc.forecast_units, actual)) < sum(abs(flat - b) for b in actual) / 2


def test_real_forecast_covers_every_material_with_closed_history(spark, sf001):
    out = jobs.statistical_demand_forecast(spark, sf001).toPandas()
    con = duckdb.connect()
    expected = con.sql(
        f"""SELECT count(DISTINCT trim(material_id, ' ')) FROM read_parquet('{sf001}/commercial_actual.parquet')
            WHERE acount = 'NORMALIZED_UNITS' AND material_id IS NOT NULL AND amount IS NOT NULL
              AND make_date(year, month, 1) < DATE '2025-06-01'
              AND fiscal_date_int IN (SELECT fiscaldateint FROM read_parquet('{sf001}/fiscal_calendar.parquet'))"""
    ).fetchall()[0][0]
    assert out.material_id.nunique() == expected
    assert len(out) == 18 * expected
    assert (out.forecast_units >= 0).all() and out.forecast_units.notna().all()


def test_pattern_features_match_a_brute_force_computation(spark, sf001):
    got = jobs.demand_pattern_clustering(spark, sf001).toPandas().set_index("material_id")
    con = duckdb.connect()
    raw = con.sql(
        f"""SELECT rtrim(material_id, ' ') AS m, year, month, sum(amount)::DOUBLE AS units
            FROM read_parquet('{sf001}/commercial_actual.parquet')
            WHERE acount = 'NORMALIZED_UNITS' AND material_id IS NOT NULL AND amount IS NOT NULL
              AND make_date(year, month, 1) < DATE '2025-06-01'
              AND fiscal_date_int IN (SELECT fiscaldateint FROM read_parquet('{sf001}/fiscal_calendar.parquet'))
            GROUP BY ALL"""
    ).df()
    end = 2025 * 12 + 5
    checked = 0
    for m, g in raw.groupby("m"):
        t = g.year * 12 + g.month
        first = int(t.min())
        dense = pd.Series(0.0, index=range(first, end + 1))
        for ti, u in zip(t, g.units):
            dense[int(ti)] += u
        n = len(dense)
        nonzero = dense[dense > 0]
        row = got.loc[m]
        assert row.history_periods == n
        assert row.demand_periods == len(nonzero)
        assert math.isclose(row.mean_units, dense.mean(), rel_tol=1e-9)
        assert math.isclose(row.adi, n / len(nonzero), rel_tol=1e-9)
        cv2 = (nonzero.std(ddof=0) / nonzero.mean()) ** 2
        assert math.isclose(row.cv2, cv2, rel_tol=1e-6, abs_tol=1e-12)
        low_adi, low_cv = row.adi < 1.32, row.cv2 < 0.49
        expected = {(True, True): "smooth", (True, False): "erratic", (False, True): "intermittent"}.get(
            (low_adi, low_cv), "lumpy"
        )
        assert row.demand_class == expected
        assert row.policy_group.startswith(expected + "/")
        checked += 1
    assert checked == len(got)
