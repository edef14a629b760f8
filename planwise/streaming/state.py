"""Tables that a stream keeps current: one row per key, merged as micro-batches arrive.

A stream keeps one current value per key in Spark's state store (a streaming aggregation in update
mode). Each micro-batch writes the keys it changed to a folder of its own, and every MERGE_EVERY batches
these changes are merged into the stored table. A reader takes the table and the few changes since.

Why this survives a stop: the checkpoint records which offsets and which state version belong to each
committed batch. After a restart the last uncommitted batch runs again with the same id and the same
input, so its rows are exact copies of rows already written, and one row per key is kept anyway. Nothing
is overwritten or deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planwise.plans.store import TableStore

# Batches between two merges of the changes into the stored table.
MERGE_EVERY = 20


@dataclass(frozen=True)
class KeyedTable:
    """A table's name and keys. Of a key's rows the one with the greatest `prefer` (an SQL expression)
    stays, and among equals that of the newest batch."""

    name: str
    keys: tuple[str, ...]
    prefer: str = "0"

    def newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.keys]
        version = F.struct(F.expr(self.prefer), "batch_id")
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), version).alias("row")).select(*self.keys, "row.*")


def _merged(spark: SparkSession, root: str, table: KeyedTable) -> DataFrame:
    """One row per key out of the stored table and the changes written since, with its batch id."""
    store = TableStore(spark, f"{root}/{table.name}")
    changes = spark.read.parquet(f"{store.root}/changes").withColumn("batch_id", F.col("batch_id").cast("long"))
    stored = store.entries("table")[:1]
    if stored:
        changes = changes.filter(F.col("batch_id") > int(stored[0].run_id)).unionByName(store.read("table"))
    return table.newest(changes)


def start_keyed_state(updates: DataFrame, root: str, table: KeyedTable, trigger_once: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode and keep `table` under `root` current with its results."""
    folder = f"{root}/{table.name}"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folder}/changes/batch_id={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            spark = batch.sparkSession
            TableStore(spark, folder).write("table", _merged(spark, root, table), str(batch_id))

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(merge_batch)
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_state(spark: SparkSession, root: str, table: KeyedTable) -> DataFrame:
    """The table as of the last finished batch, one row per key."""
    return _merged(spark, root, table).drop("batch_id")
