"""Planning source tables: declared schemas, raw reads and the cleaned, typed view of each.

Every job reads its inputs through :class:`PlanningSources`. The raw Parquet files are read with
their declared schema (so column pruning and predicate pushdown reach the scan), and the cleaned
view applies the boundary rules once:

* material ids lose trailing blanks (``'30012345 '`` and ``'30012345'`` are one material);
* fiscal text columns (``FiscalYear``, ``FiscalPeriod``, ``FileYear``, ``FilePeriod``) become
  integers, so ``'06'`` equals ``'6'``;
* every other value, repeated rows included, is kept as delivered.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of each raw source, as delivered in Parquet.
SOURCE_SCHEMAS: dict[str, str] = {
    "fiscal_calendar": (
        "date date, FiscalYear string, FiscalPeriod string, first_day_of_period int, "
        "YearWeekINT int, fiscaldateint int"
    ),
    "material_master": (
        "material string, ndc_name string, RevisedNDCUnique string, material_desc string, ndc string, "
        "RevisedNDC string, product_hierarchy_level_1 string, product_hierarchy_level_2 string, "
        "product_hierarchy_level_3 string, bplan_product_category string, bplan_product_subcategory string, "
        "bplan_product_family string, bplan_segment string, bplan_product_catgory_groups string, "
        "value_stream string, is_made_to_order string, material_status string, material_category string"
    ),
    "lead_times": "material string, planned_delivery_time int, scheduled_date date",
    "unit_prices": "material string, date date, asp_logic decimal(18,4), asp decimal(18,4)",
    "production_plan": (
        "material_id string, pil_material_id string, fiscal_year int, fiscal_period int, "
        "units_plan decimal(18,2), doc_date date, doc_name string, site string"
    ),
    "production_orders": (
        "order_id bigint, material_id string, doc_date date, bsc_start date, act_finish_date date, "
        "order_quantity decimal(18,3), del_quantity decimal(18,3), file_name string, loaded_at timestamp_ntz"
    ),
    "stock_snapshots": "material_no string, date date, unrestricted_inventory decimal(18,3)",
    "batch_stock": (
        "material_id string, batch string, plant string, storage_location string, si_date date, "
        "unrestricted decimal(18,3), unrestricted_amount decimal(18,2), shell_life_exp_date date"
    ),
    "forecast_releases": (
        "Material string, Market string, ForecastWeek int, ForecastYear int, ForecastValue decimal(18,2), "
        "FileYear string, FilePeriod string, loaded_at timestamp_ntz"
    ),
    "commercial_plan": (
        "material_id string, channel string, year int, month int, fiscal_date_int int, acount string, "
        "amount decimal(18,2), doc_name string"
    ),
    "commercial_actual": (
        "material_id string, channel string, year int, month int, fiscal_date_int int, acount string, "
        "amount decimal(18,2)"
    ),
    "commercial_forecast": (
        "scenario string, scenario_period int, scenario_version string, period int, year int, month int, "
        "fiscal_date_int int, acount string, material_id string, channel string, amount decimal(18,2)"
    ),
}

# Tables kept beside the delivered sources: what holds for an order, a market, a site or a demand class.
SETTING_SCHEMAS: dict[str, str] = {
    "coverage_targets": "demand_class string, target_periods decimal(18,2)",
    "order_sites": "order_id bigint, site string",
    "market_sites": "Market string, site string",
    "site_stock_snapshots": "material_id string, site string, date date, unrestricted_inventory decimal(18,3)",
}

# Raw column holding the material id of each source that has one.
MATERIAL_COLUMNS: dict[str, str] = {
    "material_master": "material",
    "lead_times": "material",
    "unit_prices": "material",
    "production_plan": "material_id",
    "production_orders": "material_id",
    "stock_snapshots": "material_no",
    "batch_stock": "material_id",
    "forecast_releases": "Material",
    "commercial_plan": "material_id",
    "commercial_actual": "material_id",
    "commercial_forecast": "material_id",
}

# Fiscal text columns read as integers.
NUMERIC_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "fiscal_calendar": ("FiscalYear", "FiscalPeriod"),
    "forecast_releases": ("FileYear", "FilePeriod"),
}


def trim_id(col: Column | str) -> Column:
    """A material id with trailing blanks removed (NULL stays NULL)."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def source_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_raw(spark: SparkSession, source_dir: str, name: str, extra_dirs: tuple[str, ...] = ()) -> DataFrame:
    """The source exactly as delivered, read with its declared schema.

    With `extra_dirs`, the source's rows in those folders (where it has any) are read with it as one
    table: later deliveries kept beside the original files.
    """
    paths = [source_path(source_dir, name)]
    paths += [source_path(d, name) for d in extra_dirs if path_exists(spark, source_path(d, name))]
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(*paths)


def clean_source(name: str, raw: DataFrame) -> DataFrame:
    """Typed view of a raw source: ids trimmed in place, fiscal text as int, nothing dropped."""
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if MATERIAL_COLUMNS.get(name) == field.name:
            c = trim_id(c)
        elif field.name in NUMERIC_TEXT_COLUMNS.get(name, ()):
            c = c.cast("int")
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def keep_materials(df: DataFrame, materials: DataFrame, column: str = "material_id", keep: bool = True) -> DataFrame:
    """Rows of `df` whose `column` is (keep) or is not (not keep) among the `material_id`s of
    `materials`; NULL counts as one more material id. A semi- or anti-join, nothing collected."""
    ids = materials.select(F.col("material_id").alias("_listed_id"))
    return df.join(ids, df[column].eqNullSafe(ids["_listed_id"]), "left_semi" if keep else "left_anti")


class PlanningSources:
    """Lazily loaded planning sources under one folder, in raw and in cleaned working form.

    The working forms rename a few columns so every job speaks the same vocabulary:
    ``material_id`` for the material, ``fiscal_year``/``fiscal_period`` for integer fiscal keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        materials: list[str] | DataFrame | None = None,
        extra_dirs: tuple[str, ...] | list[str] = (),
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.materials = materials
        self.extra_dirs = tuple(extra_dirs)
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name, self.extra_dirs)
        return self._raw[name]

    def setting(self, name: str) -> DataFrame:
        """A table of SETTING_SCHEMAS, as it is."""
        return self.spark.read.schema(SETTING_SCHEMAS[name]).parquet(source_path(self.source_dir, name))

    def clean(self, name: str) -> DataFrame:
        return clean_source(name, self.raw(name))

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Rows of the chosen materials only, when the sources are narrowed to a material list.

        Only for sources whose every use is per material; catalog-wide selections (latest plan and
        order files) narrow their result instead. A short list is an IN filter; a DataFrame of
        material ids (any size) is a semi-join, NULL matching NULL.
        """
        if self.materials is None:
            return df
        if isinstance(self.materials, DataFrame):
            return keep_materials(df, self.materials)
        return df.filter(F.col("material_id").isin(self.materials))

    # Working forms -------------------------------------------------------------------------

    def calendar(self) -> DataFrame:
        c = self.raw("fiscal_calendar")
        return c.select(
            "date",
            F.col("FiscalYear").cast("int").alias("fiscal_year"),
            F.col("FiscalPeriod").cast("int").alias("fiscal_period"),
            F.col("first_day_of_period").alias("first_day_flag"),
            "YearWeekINT",
            "fiscaldateint",
        )

    def material_master(self) -> DataFrame:
        return self.raw("material_master")

    def lead_times(self) -> DataFrame:
        r = self.raw("lead_times")
        return self.narrowed(
            r.select(trim_id("material").alias("material_id"), "planned_delivery_time", "scheduled_date")
        )

    def unit_prices(self) -> DataFrame:
        r = self.raw("unit_prices")
        return self.narrowed(r.select(
            trim_id("material").alias("material_id"),
            "date",
            F.year("date").alias("price_year"),
            F.month("date").alias("price_month"),
            "asp_logic",
            "asp",
        ))

    def production_plan(self) -> DataFrame:
        return self.clean("production_plan")

    def production_orders(self) -> DataFrame:
        return self.clean("production_orders").withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))

    def stock_snapshots(self) -> DataFrame:
        r = self.raw("stock_snapshots")
        return self.narrowed(r.select(trim_id("material_no").alias("material_id"), "date", "unrestricted_inventory"))

    def batch_stock(self) -> DataFrame:
        return self.narrowed(self.clean("batch_stock"))

    def forecast_releases(self) -> DataFrame:
        r = self.raw("forecast_releases")
        return self.narrowed(r.select(
            trim_id("Material").alias("material_id"),
            "Market",
            "ForecastWeek",
            "ForecastYear",
            "ForecastValue",
            F.col("FileYear").cast("int").alias("file_year"),
            F.col("FilePeriod").cast("int").alias("file_period"),
            F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        ))

    def commercial_plan(self) -> DataFrame:
        return self.narrowed(self.clean("commercial_plan"))

    def commercial_actual(self) -> DataFrame:
        return self.narrowed(self.clean("commercial_actual"))

    def commercial_forecast(self) -> DataFrame:
        return self.clean("commercial_forecast")


class KnownSources(PlanningSources):
    """The sources as they were on a past day: without rows dated or loaded later.

    Undated lead times stay. Actuals count as known once their month is over; sources without a date of
    their own are whole.
    """

    KNOWN_BY = {
        "production_plan": "doc_date",
        "stock_snapshots": "date",
        "lead_times": "scheduled_date",
        "production_orders": "loaded_at",
        "forecast_releases": "loaded_at",
    }

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date):
        super().__init__(spark, source_dir)
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        if name == "commercial_actual":
            return rows.filter(F.col("year") * 12 + F.col("month") < self.as_of.year * 12 + self.as_of.month)
        if name not in self.KNOWN_BY:
            return rows
        day = F.col(self.KNOWN_BY[name])
        # as a bound on the column itself, the filter reaches the files
        known = day < F.lit(self.as_of + dt.timedelta(days=1))
        return rows.filter(known | day.isNull() if name == "lead_times" else known)
