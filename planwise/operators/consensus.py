"""One forecast out of three: units per material, product group and category that add up.

The three sources name different levels of the product hierarchy and never agree. Each value is moved as
little as possible, measured by its squared change over its own size, until every group equals the sum of
its members. For such weights the best values follow in one pass up the hierarchy, which gives each group
what it and its members settle on, and one pass down, which shares that out in proportion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.calendar import CurrentPeriod
from planwise.sources.tables import trim_id

PERIOD = ["fiscal_year", "fiscal_period"]
LEVEL_1 = "product_hierarchy_level_1"
LEVEL_2 = "product_hierarchy_level_2"


def _groups(members: DataFrame, units: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """The groups that have members, with sums over these and `base`: the group's own units where they are
    positive, else the forecast of its materials."""
    both = members.select(*keys, *sums).unionByName(units.select(*keys, "units"), allowMissingColumns=True)
    totals = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.sum("units").alias("units"))
    own = F.when(F.col("units") > 0, F.col("units")).otherwise(F.col("forecast"))
    return totals.filter(F.col("forecast").isNotNull()).withColumn("base", own.cast("decimal(38,2)"))


def _inside(members: DataFrame, groups: DataFrame, keys: list[str], values: list[Column]) -> DataFrame:
    """Each member with values of its group; unknown (NULL) names match each other."""
    named = groups.select(*[F.col(k).alias(f"group_{k}") for k in keys], *values)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys])
    return members.join(named, same).drop(*[f"group_{k}" for k in keys])


def consensus_demand_forecast(
    forecast: DataFrame, scenario: DataFrame, plan: DataFrame, master: DataFrame, cur: CurrentPeriod
) -> DataFrame:
    """Reconciled units per period from the current one on, for each material with a forecast and its groups.

    Materials start from the demand forecast, level 2 from the commercial forecast and level 1 from the
    commercial plan. Materials missing from the master form one group without names. Each level goes through
    the checkpoint folder, as both passes read it.
    """
    names = master.select(trim_id("material").alias("material_id"), LEVEL_1, LEVEL_2)
    ahead = forecast.filter((F.col("first_day_of_period") >= cur.first_day) & (F.col("forecast") > 0))
    materials = ahead.groupBy("material_id", *PERIOD).agg(F.sum("forecast").alias("forecast"))
    materials = materials.join(names, "material_id", "left").checkpoint()
    monthly = scenario.groupBy("material_id", F.col("year").alias("fiscal_year"), F.col("month").alias("fiscal_period"))
    planned = plan.groupBy("material_id", *PERIOD).agg(F.sum("units").alias("units")).join(names, "material_id", "left")
    expected = monthly.agg(F.sum("units").alias("units")).join(names, "material_id", "left")

    # Up: between its own value and its members' sum, a group settles on a weighted harmonic mean.
    base, below = F.col("base").cast("double"), F.col("forecast").cast("double")
    level_2 = _groups(materials, expected, [LEVEL_1, LEVEL_2, *PERIOD], ["forecast"])
    level_2 = level_2.withColumn("settled", 2 * base * below / (base + below)).checkpoint()
    level_1 = _groups(level_2, planned, [LEVEL_1, *PERIOD], ["forecast", "settled"])
    level_1 = level_1.withColumn("reconciled", 3 * base * F.col("settled") / (2 * base + F.col("settled"))).checkpoint()

    # Down: members share what their group settled on.
    share = (F.col("reconciled") / F.col("settled")).alias("share")
    level_2 = _inside(level_2, level_1, [LEVEL_1, *PERIOD], [share]).withColumn("reconciled", F.col("settled") * F.col("share"))
    share = (F.col("reconciled") / F.col("forecast").cast("double")).alias("share")
    materials = _inside(materials, level_2, [LEVEL_1, LEVEL_2, *PERIOD], [share]).withColumn("base", F.col("forecast"))
    materials = materials.withColumn("reconciled", F.col("forecast").cast("double") * F.col("share"))
    columns = [LEVEL_1, LEVEL_2, "material_id", *PERIOD, "base", "reconciled"]
    parts = [
        rows.select(F.lit(level).alias("level"), *[c for c in columns if c in rows.columns])
        for level, rows in (("material", materials), ("level_2", level_2), ("level_1", level_1))
    ]
    return cur.guard(
        conform(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts),
            f"level string, {LEVEL_1} string, {LEVEL_2} string, material_id string, fiscal_year int, "
            "fiscal_period int, base decimal(38,2), reconciled double",
        )
    )
