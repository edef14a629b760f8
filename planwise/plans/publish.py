"""Jobs that write tables: typed ingestion, data-quality quarantine, view publication, projection history.

All of them write through :class:`~planwise.plans.store.TableStore`, so reruns replace and restarts
resume without deleting anything. Each returns a small summary DataFrame read back from what was
written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from planwise.operators.calendar import FiscalCalendar
from planwise.operators import inventory, latest
from planwise.plans import jobs
from planwise.plans.store import TableStore, new_run_id
from planwise.session import shared_dir
from planwise.sources.tables import (
    MATERIAL_COLUMNS,
    SOURCE_SCHEMAS,
    PlanningSources,
    clean_source,
    source_path,
    source_schema,
    trim_id,
)


def default_root(spark: SparkSession, name: str) -> str:
    """Tables of a job under the session's shared folder when the caller gives no location."""
    return f"{shared_dir(spark)}/planwise/{name}"


# Ingestion -----------------------------------------------------------------------------------------


class SchemaMismatch(ValueError):
    pass


def _columns(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _differing_files(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The files whose footer names other columns or types than declared."""
    for block in files:
        found = []
        for uri in block["uri"]:
            system, path = FileSystem.from_uri(uri)
            with system.open_input_file(path) as file:
                found.append(_columns(from_arrow_schema(ParquetFile(file).schema.to_arrow_schema(), True)))
        yield block.assign(found=found).query("found != declared")


def check_schemas(spark: SparkSession, source_dir: str) -> None:
    """Fail, before anything is written, if any file's columns or types differ from its source's declaration.

    Tasks read the footers of all files; only some of the differing ones are brought back for the message.
    """
    files = [
        (uri, _columns(source_schema(name)))
        for name in SOURCE_SCHEMAS
        for uri in spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name)).inputFiles()
    ]
    listed = spark.createDataFrame(files, "uri string, declared string")
    differing = listed.mapInPandas(_differing_files, "uri string, declared string, found string").take(10)
    if differing:
        raise SchemaMismatch("; ".join(f"{d.uri}: found {d.found}, declared {d.declared}" for d in differing))


def ingest_planning_sources(spark: SparkSession, source_dir: str, root: str | None = None, run_id: str | None = None):
    """Load every raw source with its declared schema into typed tables (ids trimmed, fiscal text as
    integers, every row kept) and report rows read and written per source."""
    root = root or default_root(spark, "ingested")
    run_id = run_id or new_run_id()
    store = TableStore(spark, root)
    check_schemas(spark, source_dir)
    src = PlanningSources(spark, source_dir)
    summary = []
    for name in SOURCE_SCHEMAS:
        raw = src.raw(name)
        read = raw.count()
        written = store.write(name, clean_source(name, raw), run_id)
        summary.append((name, read, written))
    return spark.createDataFrame(summary, "source string, rows_read bigint, rows_written bigint")


# Order tables --------------------------------------------------------------------------------------


def _merge_orders(spark, source_dir, root, name, reduce_rows: Callable[[DataFrame], DataFrame]) -> TableStore:
    """Reduce the extracts of a folder, together with the table stored before, to a new version of it."""
    store = TableStore(spark, root or f"{default_root(spark, name)}/{uuid.uuid4().hex}")
    rows = reduce_rows(PlanningSources(spark, source_dir).production_orders())
    if store.current_paths(name):
        rows = reduce_rows(rows.unionByName(store.read(name)))
    store.write(name, rows, new_run_id())
    return store


def merge_production_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge order extracts into the stored order table, one current record per order, and return it.

    Extracts may come in any order and more than once. Without `root` a new table is started.
    """
    store = _merge_orders(spark, source_dir, root, "production_orders", latest.current_production_orders)
    return store.read("production_orders")


def merge_order_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge order extracts into the stored change history of all orders and return the history.

    The table `order_states` keeps what the history is made from, so a late extract corrects it. Without
    `root` a new history is started.
    """
    store = _merge_orders(spark, source_dir, root, "order_states", latest.order_states)
    store.write("order_history", latest.production_order_history(store.read("order_states")), new_run_id())
    return store.read("order_history")


# Validation ----------------------------------------------------------------------------------------

NEGATIVE_QUANTITY = {
    "production_plan": "units_plan",
    "production_orders": "order_quantity",
    "stock_snapshots": "unrestricted_inventory",
    "batch_stock": "unrestricted",
    "forecast_releases": "ForecastValue",
}
COMMERCIAL = ["commercial_plan", "commercial_actual", "commercial_forecast"]


def _offending(source: str, check: str, rows: DataFrame, copies=None, columns=None) -> DataFrame:
    """Offending rows as (source, check, row as JSON, copies): copies counts the violations a row stands for."""
    return rows.select(
        F.lit(source).alias("source"),
        F.lit(check).alias("check"),
        F.to_json(F.struct(*[F.col(c) for c in (columns or rows.columns)])).alias("row"),
        (copies if copies is not None else F.lit(1)).cast("bigint").alias("copies"),
    )


def quality_checks(spark: SparkSession, source_dir: str) -> tuple[list[tuple[str, str]], DataFrame]:
    """The fixed list of (source, check) pairs and the offending rows of all of them.

    Repeated rows and duplicate prices are found with grouped counts: one quarantine row per distinct
    row, carrying how many extra copies it stands for, so a heavily repeated row is never expanded.
    """
    src = PlanningSources(spark, source_dir)
    cal = FiscalCalendar(src.calendar())
    days = cal.days().select(F.col("fiscaldateint").alias("_fdi"), "is_first_day_of_period")
    known = src.material_master().select(trim_id("material").alias("_known")).distinct()
    pairs: list[tuple[str, str]] = []
    parts: list[DataFrame] = []

    def add(source: str, check: str, rows: DataFrame, copies=None, columns=None) -> None:
        pairs.append((source, check))
        parts.append(_offending(source, check, rows, copies, columns))

    for name in SOURCE_SCHEMAS:
        raw = src.raw(name)
        col = MATERIAL_COLUMNS.get(name)
        if col:
            add(name, "null_material", raw.filter(F.col(col).isNull()))
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        add(name, "repeated_row", groups, F.col("_n") - 1, raw.columns)
        if name in NEGATIVE_QUANTITY:
            add(name, "negative_quantity", raw.filter(F.col(NEGATIVE_QUANTITY[name]) < 0))
        if col and name != "material_master":
            ids = raw.withColumn("_id", trim_id(col))
            add(
                name,
                "unknown_material",
                ids.filter(F.col("_id").isNotNull()).join(known, F.col("_id") == F.col("_known"), "left_anti").drop("_id"),
            )
    prices = src.raw("unit_prices")
    month = Window.partitionBy(trim_id("material"), F.year("date"), F.month("date")).orderBy(*prices.columns)
    beyond_first = F.col("_n") - (F.row_number().over(month) == 1).cast("int")
    same = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_extra", beyond_first)
    add("unit_prices", "price_duplicate", same.filter(F.col("_extra") > 0), F.col("_extra"), prices.columns)
    orders = src.raw("production_orders")
    add("production_orders", "finish_before_start", orders.filter(F.col("act_finish_date") < F.col("bsc_start")))
    for name in COMMERCIAL:
        c = src.raw(name)
        add(name, "unmatched_fiscal_date", c.join(F.broadcast(days), c["fiscal_date_int"] == F.col("_fdi"), "left_anti"))
        matched = c.join(F.broadcast(days), c["fiscal_date_int"] == F.col("_fdi"))
        add(name, "not_first_day", matched.filter(F.col("is_first_day_of_period") == 0).drop("_fdi", "is_first_day_of_period"))
    return pairs, reduce(DataFrame.unionByName, parts)


def validate_planning_sources(spark: SparkSession, source_dir: str, root: str | None = None, run_id: str | None = None):
    """Count violations per (source, check), 0 included, and quarantine the offending rows (with source
    and check) in a table; the sources themselves are not touched."""
    root = root or default_root(spark, "quality")
    run_id = run_id or new_run_id()
    store = TableStore(spark, root)
    pairs, offending = quality_checks(spark, source_dir)
    store.write("quarantine", offending, run_id, partition_by=["source", "check"])
    counts = store.read_run("quarantine", run_id).groupBy("source", "check").agg(F.sum("copies").alias("violations"))
    listing = spark.createDataFrame(pairs, "source string, check string").distinct()
    return listing.join(counts, ["source", "check"], "left").select(
        "source", "check", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


# Publication ---------------------------------------------------------------------------------------

# Views published for one as-of date, each with the job that computes it.
def _published(build: Callable[[jobs.PlanningContext], DataFrame]) -> Callable[..., DataFrame]:
    def view(
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date,
        first_year: int,
        context: jobs.PlanningContext | None = None,
    ) -> DataFrame:
        return build(context or jobs.PlanningContext(spark, source_dir, as_of, first_year))

    return view


PUBLISHED_VIEWS: dict[str, Callable[..., DataFrame]] = {
    view: _published(build) for view, build in jobs.PUBLISHED_VIEW_BUILDERS.items()
}


def write_selections(context: jobs.PlanningContext, store: TableStore, run_id: str, names: list[str]) -> None:
    """Write selections over the whole catalog as tables, which the context's views then start from."""
    for name in names:
        table = f"_selected/{name}"
        if not store.finished(table, run_id):
            store.write(table, jobs.SELECTIONS[name](context.src), run_id)
        context.selected[name] = store.read_run(table, run_id)


def publish_planning_views(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = jobs.DEFAULT_AS_OF,
    first_year: int = jobs.FIRST_YEAR,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Compute every planning view for one as-of date and publish each as a table (partitioned by
    fiscal_year where it has one, as_of recorded on every row).

    Pass the `run_id` of a stopped run to resume it: views that run already published are skipped.
    Each view written is handed to the views after it as its table, so the projection and the fact
    tables are computed once per run and later views start from files, not from their whole lineage.
    The plan and order rows that several views start from are chosen once and written too.
    """
    root = root or default_root(spark, "views")
    run_id = run_id or new_run_id()
    store = TableStore(spark, root)
    context = jobs.PlanningContext(spark, source_dir, as_of, first_year)
    write_selections(context, store, run_id, ["latest_plan_snapshot_pmn_date", "latest_order_snapshot"])
    counts = []
    for view, fn in PUBLISHED_VIEWS.items():
        df = fn(spark, source_dir, as_of, first_year, context=context).withColumn("as_of", F.lit(as_of))
        if store.finished(view, run_id):
            rows = store.read_run(view, run_id).count()
        else:
            parts = ["fiscal_year"] if "fiscal_year" in df.columns else None
            rows = store.write(view, df, run_id, partition_by=parts)
        table = store.read_run(view, run_id)
        # Same columns, order and types as the computed view (partition columns come back last).
        context.published[view] = table.select(*[F.col(n).cast(t).alias(n) for n, t in df.dtypes if n != "as_of"])
        counts.append((view, rows))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def read_published_view(spark: SparkSession, root: str, view: str) -> DataFrame:
    """The current published version of a view."""
    return TableStore(spark, root).read(view)


# Projection history --------------------------------------------------------------------------------


def monthly_as_of_dates(first: dt.date, last: dt.date, day: int = 15) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, day))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def projection_snapshot_history(
    spark: SparkSession,
    source_dir: str,
    as_of_dates: list[dt.date] | None = None,
    first_year: int = jobs.FIRST_YEAR,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """History of inventory projections, one per as-of date, merged by as-of: running one date again
    replaces that date's rows only, whatever the order in which dates are run.

    Supply and demand per period don't depend on the date, so a run computes and writes them once.
    """
    root = root or default_root(spark, "history")
    run_id = run_id or new_run_id()
    dates = as_of_dates or monthly_as_of_dates(dt.date(2024, 7, 15), dt.date(2025, 6, 15))
    store = TableStore(spark, root)
    context = jobs.PlanningContext(spark, source_dir, dates[0], first_year)
    current = {as_of: context.calendar.current(as_of) for as_of in dates}
    if not store.finished("supply_and_demand", run_id):
        inside = next((as_of for as_of in dates if current[as_of].found), dates[0])
        flows = jobs.supply_demand_combine(spark, source_dir, inside, first_year)
        store.write("supply_and_demand", flows, run_id)
    flows = store.read_run("supply_and_demand", run_id)
    for as_of in dates:
        key = as_of.isoformat()
        if store.finished("projection_history", run_id, key):
            continue
        proj = inventory.inventory_projection_v2(flows, current[as_of]).select(
            F.lit(as_of).alias("as_of"),
            "material_id",
            "fiscal_year",
            "fiscal_period",
            "first_day_of_period",
            "inventoy_plan",
            "inventoy_forecast",
        )
        store.write("projection_history", proj, run_id, part_key=key)
    return store.read("projection_history")
