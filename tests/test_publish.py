"""Jobs that write tables: schema checks, quarantine counts, restart and rerun semantics."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from planwise.plans import jobs, publish
from planwise.plans.store import TableStore


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ingest_reports_every_source_and_reruns_identically(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    first = _rows(publish.ingest_planning_sources(spark, sf0001, root))
    again = _rows(publish.ingest_planning_sources(spark, sf0001, root))
    assert first == again and len(first) == 12
    assert all(r[1] == r[2] for r in first)
    store = TableStore(spark, root)
    plan = store.read("production_plan")
    assert plan.count() == pq.ParquetFile(f"{sf0001}/production_plan.parquet").metadata.num_rows
    assert plan.filter("material_id LIKE '% '").count() == 0


def test_ingest_with_a_changed_column_type_writes_nothing(spark, sf0001):
    bad = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(sf0001):
        table = pq.read_table(os.path.join(sf0001, name))
        if name == "lead_times.parquet":
            # Made-up drift for the test: the lead time delivered as text.
            table = table.set_column(1, "planned_delivery_time", table.column(1).cast("string"))
        pq.write_table(table, os.path.join(bad, name))
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(publish.SchemaMismatch):
        publish.ingest_planning_sources(spark, bad, root)
    assert not os.path.exists(os.path.join(root, "_manifest"))
    assert os.listdir(root) == []


@pytest.mark.parametrize("change", ["extra", "missing"])
def test_ingest_checks_every_file_of_a_source(spark, sf0001, change):
    bad = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(sf0001):
        if name != "lead_times.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(bad, name))
    table = pq.read_table(os.path.join(sf0001, "lead_times.parquet"))
    # Made-up drift for the test: only the second of three files has another set of columns.
    other = table.append_column("note", table.column(0)) if change == "extra" else table.drop_columns("scheduled_date")
    os.mkdir(os.path.join(bad, "lead_times.parquet"))
    for i, part in enumerate([table, other, table]):
        pq.write_table(part, os.path.join(bad, "lead_times.parquet", f"{i}.parquet"))
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(publish.SchemaMismatch, match="1.parquet"):
        publish.ingest_planning_sources(spark, bad, root)
    assert os.listdir(root) == []


def test_validation_counts_match_direct_counts(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    got = {(r.source, r.check): r.violations for r in publish.validate_planning_sources(spark, sf001, root).collect()}
    con = duckdb.connect()

    def t(name):
        return f"read_parquet('{sf001}/{name}.parquet')"

    def q(sql):
        return con.sql(sql).fetchall()[0][0]

    assert got[("production_plan", "null_material")] == q(f"SELECT count(*) FROM {t('production_plan')} WHERE material_id IS NULL")
    assert got[("lead_times", "repeated_row")] == q(
        f"SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t('lead_times')})) FROM {t('lead_times')}"
    )
    assert got[("unit_prices", "price_duplicate")] == q(
        f"SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM {t('unit_prices')} GROUP BY rtrim(material), year(date), month(date))"
    )
    assert got[("production_orders", "finish_before_start")] == q(
        f"SELECT count(*) FROM {t('production_orders')} WHERE act_finish_date < bsc_start"
    )
    assert got[("forecast_releases", "negative_quantity")] == q(
        f"SELECT count(*) FROM {t('forecast_releases')} WHERE ForecastValue < 0"
    )
    assert got[("commercial_actual", "not_first_day")] == q(
        f"SELECT count(*) FROM {t('commercial_actual')} c JOIN {t('fiscal_calendar')} f ON f.fiscaldateint = c.fiscal_date_int "
        "WHERE day(f.date) <> 1"
    )
    assert all(v >= 0 for v in got.values()) and ("fiscal_calendar", "repeated_row") in got
    quarantine = TableStore(spark, root).read("quarantine")
    assert set(quarantine.columns) >= {"source", "check", "row", "copies"}


def test_publication_stopped_midway_resumes_to_the_same_tables(spark, sf0001, monkeypatch):
    whole = tempfile.mkdtemp(prefix="run-")
    expected = _rows(publish.publish_planning_views(spark, sf0001, root=whole))
    resumed = tempfile.mkdtemp(prefix="run-")
    views = dict(publish.PUBLISHED_VIEWS)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setitem(publish.PUBLISHED_VIEWS, "final_sales", stop)
    with pytest.raises(RuntimeError):
        publish.publish_planning_views(spark, sf0001, root=resumed, run_id="r1")
    monkeypatch.setattr(publish, "PUBLISHED_VIEWS", views)
    assert _rows(publish.publish_planning_views(spark, sf0001, root=resumed, run_id="r1")) == expected
    # A rerun replaces: counts stay the same, rows are not appended.
    assert _rows(publish.publish_planning_views(spark, sf0001, root=resumed)) == expected
    for view in views:
        a = TableStore(spark, whole).read(view)
        b = TableStore(spark, resumed).read(view)
        assert _rows(a) == _rows(b.select(*a.columns)), view
    fact = TableStore(spark, resumed).read("fact_sales")
    assert "as_of" in fact.columns and fact.select("as_of").distinct().count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_views_equal_the_jobs_computed_from_sources(spark, data_root, folder):
    # Later views are built from the tables of earlier ones; each must still equal its own job.
    source, root = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, source, root=root)
    context = jobs.PlanningContext(spark, source)
    for view, build in jobs.PUBLISHED_VIEW_BUILDERS.items():
        direct = build(context)
        table = TableStore(spark, root).read(view)
        assert table.count() == direct.count(), view
        assert _rows(table.select(*direct.columns)) == _rows(direct), view


def test_history_rerun_of_one_month_replaces_only_that_month(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    months = [dt.date(2025, 5, 15), dt.date(2025, 6, 15)]
    both = publish.projection_snapshot_history(spark, sf0001, months, root=root)
    counts = {r[0]: r[1] for r in both.groupBy("as_of").count().collect()}
    again = publish.projection_snapshot_history(spark, sf0001, [dt.date(2025, 6, 15)], root=root)
    assert {r[0]: r[1] for r in again.groupBy("as_of").count().collect()} == counts


def test_quarantine_holds_each_extra_price_with_its_date(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    counts = {(r.source, r.check): r.violations for r in publish.validate_planning_sources(spark, odd, str(tmp_path), "first").collect()}
    held = TableStore(spark, str(tmp_path)).read_run("quarantine", "first").filter("check = 'price_duplicate'").collect()
    prices = Counter()
    for r in spark.read.parquet(f"{odd}/unit_prices.parquet").collect():
        prices[r.material.rstrip(" "), r.date.year, r.date.month] += 1
    extra = {k: n - 1 for k, n in prices.items() if n > 1}
    found = Counter()
    for r in held:
        row = json.loads(r.row)
        year, month, _ = map(int, row["date"].split("-"))
        found[row["material"].rstrip(" "), year, month] += r.copies
    assert found == extra and sum(extra.values()) == counts["unit_prices", "price_duplicate"] > 0
