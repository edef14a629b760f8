"""Incremental refresh: merged views equal a full recomputation over old plus new rows, only the
touched materials change, and a stopped refresh resumes to the same tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from planwise.plans import jobs, publish, refresh
from planwise.plans.store import TableStore


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _full(spark, base, changes, view):
    ctx = jobs.PlanningContext(spark, base, extra_dirs=(changes,))
    return jobs.PUBLISHED_VIEW_BUILDERS[view](ctx)


def _assert_equal_to_full(spark, base, changes, root):
    for view in jobs.PUBLISHED_VIEW_BUILDERS:
        expected = _full(spark, base, changes, view)
        got = TableStore(spark, root).read(view).drop("as_of").select(*expected.columns)
        assert _rows(got) == _rows(expected), view


def _few_material_changes(spark, base):
    """New actuals and a new lead-time line for two materials, and one forecast row without a material."""
    changes = tempfile.mkdtemp(prefix="changes-")
    actual = spark.read.parquet(f"{base}/commercial_actual.parquet")
    two = [r[0] for r in actual.select("material_id").distinct().orderBy("material_id").limit(2).collect()]
    # Made-up late corrections for the test: more units and sales for those two materials.
    actual.filter(F.col("material_id").isin(two)).withColumn("amount", (F.col("amount") + F.lit(7)).cast("decimal(18,2)")).write.parquet(
        f"{changes}/commercial_actual.parquet"
    )
    leads = spark.read.parquet(f"{base}/lead_times.parquet")
    leads.filter(F.col("material") == two[0]).withColumn("scheduled_date", F.lit("2030-01-01").cast("date")).withColumn(
        "planned_delivery_time", F.lit(99)
    ).write.parquet(f"{changes}/lead_times.parquet")
    releases = spark.read.parquet(f"{base}/forecast_releases.parquet")
    releases.limit(1).withColumn("Material", F.lit(None).cast("string")).write.parquet(f"{changes}/forecast_releases.parquet")
    return changes, two


def test_refresh_of_a_few_materials_equals_full_recomputation(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=root)
    changes, two = _few_material_changes(spark, sf0001)
    listed = {r[0] for r in refresh.changed_materials(spark, sf0001, changes).collect()}
    assert listed == set(two) | {None}
    summary = {r.view_name: r for r in refresh.refresh_published_views(spark, sf0001, changes, root).collect()}
    assert set(summary) == set(jobs.PUBLISHED_VIEW_BUILDERS)
    assert all(r.materials_recomputed <= 2 for r in summary.values())
    assert summary["sales_plan_pivot"].materials_recomputed == 0
    _assert_equal_to_full(spark, sf0001, changes, root)
    for view, r in summary.items():
        assert r.row_count == _full(spark, sf0001, changes, view).count(), view


def test_refresh_with_new_plan_file_and_order_extract_equals_full_recomputation(spark, sf0001):
    changes = tempfile.mkdtemp(prefix="changes-")
    plan = spark.read.parquet(f"{sf0001}/production_plan.parquet")
    newest = plan.filter(F.col("site") == "PMN").agg(F.max("doc_date")).collect()[0][0]
    # Made-up new plan file for the test: the newest PMN file again, a month later, ten percent higher.
    plan.filter((F.col("site") == "PMN") & (F.col("doc_date") == F.lit(newest))).withColumn(
        "doc_date", F.date_add("doc_date", 31)
    ).withColumn("units_plan", (F.col("units_plan") * 1.1).cast("decimal(18,2)")).write.parquet(
        f"{changes}/production_plan.parquet"
    )
    orders = spark.read.parquet(f"{sf0001}/production_orders.parquet")
    last = orders.agg(F.max("loaded_at")).collect()[0][0]
    # Made-up next weekly extract: the last extract a week later, half of it delivered in full.
    orders.filter(F.col("loaded_at") == F.lit(last)).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 7 DAYS")).withColumn(
        "doc_date", F.date_add("doc_date", 7)
    ).withColumn("file_name", F.concat(F.col("file_name"), F.lit("-next"))).withColumn(
        "del_quantity", F.when(F.col("order_id") % 2 == 0, F.col("order_quantity")).otherwise(F.col("del_quantity"))
    ).write.parquet(f"{changes}/production_orders.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=root)
    summary = {r.view_name: r for r in refresh.refresh_published_views(spark, sf0001, changes, root).collect()}
    assert summary["fact_production"].materials_recomputed > 0
    _assert_equal_to_full(spark, sf0001, changes, root)


def test_new_order_extract_alone_renames_the_newest_file_everywhere(spark, sf0001):
    changes = tempfile.mkdtemp(prefix="changes-")
    orders = spark.read.parquet(f"{sf0001}/production_orders.parquet")
    last = orders.agg(F.max("doc_date")).collect()[0][0]
    # Made-up next weekly extract: the last one again, a week later; materials with a plan only have no row in it.
    orders.filter(F.col("doc_date") == F.lit(last)).withColumn("doc_date", F.date_add("doc_date", 7)).withColumn(
        "file_name", F.lit("ZZZ_next.csv")
    ).write.parquet(f"{changes}/production_orders.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=root)
    refresh.refresh_published_views(spark, sf0001, changes, root).collect()
    _assert_equal_to_full(spark, sf0001, changes, root)


def test_later_views_read_the_refreshed_ones(spark, sf0001, monkeypatch):
    changes, _ = _few_material_changes(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=root)
    computed, fact_sales = [], jobs.sales.fact_sales
    monkeypatch.setattr(jobs.sales, "fact_sales", lambda *args: computed.append(1) or fact_sales(*args))
    refresh.refresh_published_views(spark, sf0001, changes, root)
    assert len(computed) == 1


def test_sources_that_several_views_start_from_are_reduced_once(spark, sf0001, monkeypatch):
    changes, _ = _few_material_changes(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=root)
    done = []
    for module, name in [
        (jobs.latest, "latest_order_snapshot"),
        (jobs.latest, "latest_plan_snapshot_pmn_date"),
        (jobs.sales, "newest_release_periods"),
    ]:
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, name=name, step=step: done.append(name) or step(*args))
    refresh.refresh_published_views(spark, sf0001, changes, root)
    assert sorted(done) == ["latest_order_snapshot", "latest_plan_snapshot_pmn_date", "newest_release_periods"]


def test_stopped_refresh_resumes_to_the_same_tables(spark, sf0001, monkeypatch):
    changes, _ = _few_material_changes(spark, sf0001)
    whole = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=whole)
    expected = _rows(refresh.refresh_published_views(spark, sf0001, changes, whole))
    resumed = tempfile.mkdtemp(prefix="run-")
    publish.publish_planning_views(spark, sf0001, root=resumed)
    builders = dict(jobs.PUBLISHED_VIEW_BUILDERS)

    def stop(ctx):
        raise RuntimeError("stopped")

    monkeypatch.setitem(jobs.PUBLISHED_VIEW_BUILDERS, "final_sales", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_published_views(spark, sf0001, changes, resumed, run_id="r1")
    monkeypatch.setattr(jobs, "PUBLISHED_VIEW_BUILDERS", builders)
    assert _rows(refresh.refresh_published_views(spark, sf0001, changes, resumed, run_id="r1")) == expected
    for view in builders:
        a = TableStore(spark, whole).read(view)
        b = TableStore(spark, resumed).read(view).select(*a.columns)
        assert _rows(a) == _rows(b), view
