"""Published tables: write-once run folders plus an append-only manifest.

Every write of a table goes to a fresh folder ``<root>/<table>/run=<run_id>`` and, once Spark's
commit of that folder has finished, one row is appended to the manifest ``<root>/_manifest``. The
current version of a table is the newest manifest entry for it; for tables kept per partition key
(e.g. one projection per as-of date) it is the newest entry per key. Nothing is ever overwritten or
deleted, so:

* a rerun replaces a table (or one key of it) by adding a newer entry, never by appending rows;
* a run stopped midway leaves at most uncommitted or unlisted folders, which no reader sees, and a
  restart with the same run id skips the tables that run already finished;
* readers never observe a half-written table.

Old run folders can be removed by retention housekeeping outside the jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "table_name string, part_key string, run_id string, path string, row_count bigint, written_at timestamp"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Tables under one root folder (a shared location on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def manifest(self) -> DataFrame:
        if not self._fs_exists(self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def entries(self, table: str) -> list:
        """Manifest rows of one table, newest first (a handful of rows, sorted here rather than by a shuffle)."""
        rows = self.manifest().filter(F.col("table_name") == table).withColumn("age", -F.unix_micros("written_at"))
        return sorted(sorted(rows.collect(), key=lambda e: e.run_id, reverse=True), key=lambda e: e.age)

    def finished(self, table: str, run_id: str, part_key: str = "") -> bool:
        return any(e.run_id == run_id and e.part_key == part_key for e in self.entries(table))

    def write(
        self,
        table: str,
        df: DataFrame,
        run_id: str,
        part_key: str = "",
        partition_by: list[str] | None = None,
    ) -> int:
        """Write `df` as a new version of `table` (or of one key of it) and list it; returns its row count."""
        suffix = f"/key={part_key}" if part_key else ""
        path = f"{self.root}/{table}{suffix}/run={run_id}-{uuid.uuid4().hex[:6]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.spark.createDataFrame(
            [(table, part_key, run_id, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            MANIFEST_SCHEMA,
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return rows

    def write_parts(self, table: str, df: DataFrame, run_id: str, part: str) -> None:
        """Write new versions of the parts of `table` that `df` (with at least one row) holds, named by its integer column `part`.

        All other parts keep their files. Nothing is listed, so nothing changes, until all parts are written.
        """
        path = f"{self.root}/{table}/run={run_id}-{uuid.uuid4().hex[:6]}"
        df.write.mode("errorifexists").partitionBy(part).parquet(path)
        entries = self.spark.read.parquet(path).groupBy(F.col(part).cast("string").alias("part_key")).agg(F.count(F.lit(1)).alias("row_count"))
        listed = entries.select(
            F.lit(table).alias("table_name"),
            "part_key",
            F.lit(run_id).alias("run_id"),
            F.concat(F.lit(f"{path}/{part}="), "part_key").alias("path"),
            "row_count",
            F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).alias("written_at"),
        )
        listed.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def current_paths(self, table: str) -> dict[str, str]:
        """Newest listed folder per key of a table."""
        latest: dict[str, str] = {}
        for e in self.entries(table):
            latest.setdefault(e.part_key, e.path)
        return latest

    def read_run(self, table: str, run_id: str) -> DataFrame:
        """The version of a table (all its keys) written by one run."""
        paths: dict[str, str] = {}
        for e in self.entries(table):
            if e.run_id == run_id:
                paths.setdefault(e.part_key, e.path)
        if not paths:
            raise FileNotFoundError(f"table {table} has no version of run {run_id} under {self.root}")
        return self.spark.read.option("mergeSchema", "false").parquet(*paths.values())

    def read(self, table: str) -> DataFrame:
        """The current version of a table (all its keys)."""
        paths = list(self.current_paths(table).values())
        if not paths:
            raise FileNotFoundError(f"table {table} has no published version under {self.root}")
        return self.spark.read.option("mergeSchema", "false").parquet(*paths)
