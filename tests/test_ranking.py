"""Global ranking with running totals against one single-task window over the whole order."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from planwise.functions.ranking import ranked_running_total


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    """Several slices, with Spark free to reuse a shuffle or not."""
    settings = {"spark.sql.exchange.reuse": request.param, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rank_and_running_total_with_a_hot_value(spark, exchange_reuse):
    # Made-up rows for the test: a third share one value, the rest repeat a few hundred values.
    rows = [(f"m{i:05d}", 100.0) for i in range(3000)] + [(f"n{i:05d}", float(i % 977 + 1)) for i in range(6000)]
    df = spark.createDataFrame(rows, "material_id string, value double").repartition(7)
    got = ranked_running_total(df, "value", "material_id")
    whole = Window.orderBy(F.col("value").desc(), F.col("material_id").asc())
    expected = df.select(
        "material_id",
        F.row_number().over(whole).cast("int").alias("rank"),
        F.sum("value").over(whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_value"),
    )
    cols = ["material_id", "rank", "running_value"]
    assert got.count() == len(rows)
    assert got.select(*cols).exceptAll(expected).count() == 0
    assert {r[0] for r in got.select("total_value").distinct().collect()} == {sum(v for _, v in rows)}
