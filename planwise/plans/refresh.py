"""Incremental refresh of the published planning views when new source rows arrive.

New deliveries are kept in their own folder (one Parquet table per source that received rows, same
layout as the source folder). The refresh

1. finds the materials the new rows can change: the materials of the new rows themselves, plus, for
   each catalog-wide selection (latest plan file of the PMN site, of each site and of each plan key,
   latest order extract, latest forecast cycle per month), the materials whose selected rows differ
   between the old and the combined sources (repeated rows count);
2. writes those selections and the material list once to the table store, so every view and a restarted
   run use the same ones and their lineage is cut;
3. recomputes each view over the combined sources narrowed to those materials (semi-joins, nothing
   collected), and merges it per material into the published version: published rows of other
   materials are kept as they are, rows of the listed materials are replaced;
4. publishes the merged view as a new version and records, per view, how many materials' rows
   changed and the row count. Each view is computed once: the comparison and the views after it read
   the version just written.

Every view's rows for one material depend only on that material's source rows and on the
catalog-wide selections, so the merged view equals a full recomputation. A change to the fiscal
calendar changes every material; the views are then recomputed whole.

Restart: pass the run id of a stopped refresh; views it already published are not recomputed, and
running the same refresh again gives the same tables (the recomputation is from the sources, never a
delta applied twice).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwise.operators import production
from planwise.operators import sales
from planwise.operators.calendar import FiscalCalendar
from planwise.plans import jobs
from planwise.plans.publish import default_root, write_selections
from planwise.plans.store import TableStore, new_run_id
from planwise.sources.tables import MATERIAL_COLUMNS, PlanningSources, keep_materials, path_exists, source_path, trim_id

SUMMARY_COLUMNS = "view_name string, materials_recomputed bigint, row_count bigint"
PLAN_SELECTIONS = ["latest_plan_snapshot_pmn_date", "latest_plan_snapshot_per_site", "latest_plan_snapshot_per_key"]


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one side has more often than the other, found in one grouping of both."""
    sides = before.withColumn("_surplus", F.lit(1)).unionByName(after.withColumn("_surplus", F.lit(-1)))
    return sides.groupBy(*before.columns).agg(F.sum("_surplus").alias("_surplus")).filter("_surplus != 0").drop("_surplus")


def _both_ways(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Material ids (from `columns`) of rows in one selection and not the other, copies counted."""
    ids = F.explode(F.array(*[trim_id(c) for c in columns])).alias("material_id")
    return _differing(before, after).select(ids)


def changed_materials(
    spark: SparkSession,
    source_dir: str,
    changes_dir: str,
    applied_dirs: tuple[str, ...] = (),
    selected: dict[str, DataFrame] | None = None,
) -> DataFrame | None:
    """Material ids whose view rows the new rows in `changes_dir` can change (NULL included when rows
    without a material arrive); None when the fiscal calendar changed, i.e. every material. `selected` has
    selections over the combined sources that are already written."""
    def arrived(name: str) -> bool:
        return path_exists(spark, source_path(changes_dir, name))

    if arrived("fiscal_calendar"):
        return None
    old = PlanningSources(spark, source_dir, extra_dirs=applied_dirs)
    new = PlanningSources(spark, source_dir, extra_dirs=applied_dirs + (changes_dir,))
    delivered = PlanningSources(spark, changes_dir)

    def reselected(name: str, columns: list[str]) -> DataFrame:
        after = (selected or {}).get(name)
        return _both_ways(jobs.SELECTIONS[name](old), jobs.SELECTIONS[name](new) if after is None else after, columns)

    parts = [
        delivered.raw(name).select(trim_id(col).alias("material_id"))
        for name, col in MATERIAL_COLUMNS.items()
        if arrived(name)
    ]
    if arrived("production_plan"):
        parts.append(delivered.raw("production_plan").select(trim_id("pil_material_id").alias("material_id")))
        for name in PLAN_SELECTIONS:
            parts.append(reselected(name, ["material_id", "pil_material_id"]))
    if arrived("production_orders"):
        parts.append(reselected("latest_order_snapshot", ["material_id"]))
    if arrived("commercial_forecast"):
        calendar = FiscalCalendar(old.calendar())
        parts.append(
            _both_ways(
                sales.latest_scenario_forecast(old.commercial_forecast(), calendar),
                sales.latest_scenario_forecast(new.commercial_forecast(), calendar),
                ["material_id"],
            )
        )
    if not parts:
        return spark.createDataFrame([], "material_id string")
    return reduce(DataFrame.unionByName, parts).distinct()


def refresh_published_views(
    spark: SparkSession,
    source_dir: str,
    changes_dir: str,
    root: str | None = None,
    as_of: dt.date = jobs.DEFAULT_AS_OF,
    first_year: int = jobs.FIRST_YEAR,
    applied_dirs: tuple[str, ...] | list[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Merge the views published under `root` (built from `source_dir` plus `applied_dirs`, for
    `as_of`) with the new rows in `changes_dir`. Returns one row per view: view_name,
    materials_recomputed (materials whose rows changed) and row_count after the refresh."""
    root = root or default_root(spark, "views")
    run_id = run_id or new_run_id()
    applied = tuple(applied_dirs)
    store = TableStore(spark, root)
    whole = path_exists(spark, source_path(changes_dir, "fiscal_calendar"))
    everything = jobs.PlanningContext(spark, source_dir, as_of, first_year, extra_dirs=applied + (changes_dir,))
    # without new plan rows, only one view reads each of the other plan selections
    new_plan = path_exists(spark, source_path(changes_dir, "production_plan"))
    write_selections(everything, store, run_id, ["latest_order_snapshot", *(PLAN_SELECTIONS if new_plan else PLAN_SELECTIONS[:1])])
    if not whole and not store.finished("_refresh_materials", run_id):
        changed = changed_materials(spark, source_dir, changes_dir, applied, everything.selected)
        store.write("_refresh_materials", changed, run_id)
    listed = None if whole else spark.read.parquet(_newest_path(store, "_refresh_materials", run_id))
    ctx = jobs.PlanningContext(spark, source_dir, as_of, first_year, materials=listed, extra_dirs=applied + (changes_dir,))
    ctx.selected = everything.selected
    newest_file = None if whole else F.lit(_newest_order_file(everything))
    for view, build in jobs.PUBLISHED_VIEW_BUILDERS.items():
        if store.finished(f"_refresh_summary/{view}", run_id):
            continue
        column = jobs.VIEW_MATERIAL_COLUMNS.get(view, "material_id")
        published = store.read(view)
        computed = build(ctx)
        fresh = computed.withColumn("as_of", F.lit(as_of)).select(*published.columns)
        if listed is None:
            before, after, kept = published, fresh, None
        else:
            before = keep_materials(published, listed, column)
            after = keep_materials(fresh, listed, column)
            kept = keep_materials(published, listed, column, keep=False)
        if kept is not None and "last_coid_file" in published.columns:
            # names the newest order file of the whole catalog, so it changes on every row
            after, kept = (rows.withColumn("last_coid_file", newest_file) for rows in (after, kept))
        merged = after if kept is None else kept.unionByName(after)
        parts = ["fiscal_year"] if "fiscal_year" in published.columns else None
        rows = store.write(view, merged, run_id, partition_by=parts)
        written = spark.read.parquet(_newest_path(store, view, run_id))
        after = written if listed is None else keep_materials(written, listed, column)
        ctx.published[view] = after.select(*[F.col(n).cast(t).alias(n) for n, t in computed.dtypes])
        changed = _differing(before, after.select(*before.columns)).agg(F.count_distinct(column).alias("materials_recomputed"))
        summary = changed.select(
            F.lit(view).alias("view_name"), "materials_recomputed", F.lit(rows).cast("bigint").alias("row_count")
        )
        store.write(f"_refresh_summary/{view}", summary, run_id)
    summaries = [
        spark.read.parquet(_newest_path(store, f"_refresh_summary/{view}", run_id)) for view in jobs.PUBLISHED_VIEW_BUILDERS
    ]
    return reduce(DataFrame.unionByName, summaries).selectExpr(
        "view_name", "CAST(materials_recomputed AS BIGINT) AS materials_recomputed", "row_count"
    )


def _newest_order_file(whole: jobs.PlanningContext) -> str | None:
    """The greatest order file name in the production fact over the whole catalog."""
    groups = production.order_groups(whole.orders_latest(), whole.calendar, whole.cur, whole.first_year)
    return production.last_order_file(groups).first()[0]


def _newest_path(store: TableStore, table: str, run_id: str) -> str:
    """The folder this run wrote for a table (the newest of the run when it wrote it more than once)."""
    for entry in store.entries(table):
        if entry.run_id == run_id:
            return entry.path
    raise FileNotFoundError(f"{table} was not written by run {run_id}")
