"""Material dimension: the produced catalog, the per-source split and orphan ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.functions.linked import linked_groups
from planwise.sources.tables import trim_id

DIM_MATERIAL_COLUMNS = [
    "ndc_name",
    "material",
    "pil_material_id",
    "material_source",
    "RevisedNDCUnique",
    "material_desc",
    "ndc",
    "RevisedNDC",
    "product_hierarchy_level_1",
    "product_hierarchy_level_2",
    "product_hierarchy_level_3",
    "bplan_product_category",
    "bplan_product_subcategory",
    "bplan_product_family",
    "bplan_segment",
    "bplan_product_catgory_groups",
    "value_stream",
    "is_made_to_order",
    "material_status",
    "material_category",
]


def _dimension(master: DataFrame, material, pil, source) -> DataFrame:
    cols = {"material": material, "pil_material_id": pil, "material_source": source}
    return master.select(*[cols.get(c, F.col(c)).alias(c) for c in DIM_MATERIAL_COLUMNS])


def dim_material(master: DataFrame, produced: DataFrame) -> DataFrame:
    """Master rows of produced materials, attribute text byte for byte; id and source columns empty."""
    kept = master.join(
        produced.select(F.col("material_id").alias("_mid")),
        trim_id(master["material"]) == F.col("_mid"),
        "left_semi",
    )
    none = F.lit(None).cast("string")
    return _dimension(kept, F.col("material"), none, none)


def dim_material_by_source(master: DataFrame, plan: DataFrame) -> DataFrame:
    """Material dimension with one member per planning source for materials planned from several.

    The id map is taken from the plan's distinct (material, second-site id) pairs. Sources are the
    first three letters of the plan document name. A member's key is ``material_source`` and its
    label PMN when unmapped or planned at PMN, PIL otherwise.
    """
    mapping = (
        plan.filter(F.col("material_id").isNotNull() & F.col("pil_material_id").isNotNull())
        .select(F.col("material_id").alias("m_material"), F.col("pil_material_id").alias("m_pil"))
        .distinct()
    )
    sources = (
        plan.filter(F.col("material_id").isNotNull())
        .select(
            F.col("material_id").alias("s_material"),
            F.col("pil_material_id").alias("s_pil"),
            F.substring("doc_name", 1, 3).alias("s_source"),
        )
        .distinct()
    )
    counts = sources.groupBy("s_material").agg(F.count(F.lit(1)).alias("n"))
    multi = sources.join(counts.filter(F.col("n") > 1), "s_material", "left_semi")
    key = trim_id(master["material"])
    joined = master.join(mapping, key == F.col("m_material"), "left").join(
        multi, key == F.col("s_material"), "left"
    )
    material = F.when(F.col("s_material").isNotNull(), F.concat(F.col("material"), F.lit("_"), F.col("s_source"))).otherwise(
        F.col("material")
    )
    source = F.when(F.col("m_pil").isNull() | (F.col("s_source") == "PMN"), F.lit("PMN")).otherwise(F.lit("PIL"))
    return _dimension(joined, material, F.col("m_pil"), source)


def orphan_material_report(master: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, trimmed non-NULL material ids missing from the material master, with row counts.

    Each source is counted per id first (map-side combine) and only the distinct ids meet the master.
    """
    known = master.select(trim_id("material").alias("material_id")).distinct()
    parts = [
        df.filter(F.col("material_id").isNotNull())
        .groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit(name))
        for name, df in sources.items()
    ]
    counted = reduce(DataFrame.unionByName, parts)
    return counted.join(known, "material_id", "left_anti").select("source", "material_id", "rows")


def material_families(plan: DataFrame) -> DataFrame:
    """Each planned material's family: the materials that share second-site ids with it, also through others.

    A family is named by its smallest material id. Materials without a second-site id stand alone.
    """
    pairs = plan.select("material_id", F.rtrim("pil_material_id").alias("pil")).filter("material_id is not null").distinct().checkpoint()
    first = pairs.filter("pil is not null").groupBy("pil").agg(F.min("material_id").alias("a"))
    groups = linked_groups(pairs.join(first, "pil").select("a", F.col("material_id").alias("b")))
    placed = pairs.join(groups.toDF("material_id", "root"), "material_id", "left").withColumn("family_id", F.coalesce("root", "material_id"))
    sizes = placed.groupBy("family_id").agg(F.count_distinct("material_id").alias("materials"), F.count_distinct("pil").alias("pil_ids"))
    return conform(
        placed.select("material_id", "family_id").distinct().join(sizes, "family_id"),
        "material_id string, family_id string, materials bigint, pil_ids bigint",
    )
