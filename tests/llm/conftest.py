import pytest
from pyspark.sql import types as T
from texts import odd_texts, prose

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) rows."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def corpus(spark, documents, tmp_path_factory):
    """A folder of tables: good prose, labelled poor documents, copies, and odd rows; with its texts."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(odd_texts()))
    for k in range(100, 400):
        texts[k] = prose(k, 60 + k % 90)
    for k in range(400, 500):
        texts[k] = " ".join(prose(k, 60 + k % 50).upper().split()[: 40 + k % 60] + ["$$$ CLICK!!"] * 12)
    rows = [*texts.items(), (None, prose(7, 70)), (100, texts[100])]
    documents(rows).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 400), 0) for k in texts if k >= 100] + [(None, 1, 0), (101, None, None), (99_999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(0, prose(900, 30)), (1, None), (2, "too short"), (3, prose(901, 45))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), rows


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A folder whose tables have no rows."""
    folder = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)
