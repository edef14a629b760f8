"""Helpers to compare a Spark result with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

PLANNING_TABLES = [
    "fiscal_calendar", "material_master", "lead_times", "unit_prices", "production_plan", "production_orders",
    "stock_snapshots", "batch_stock", "forecast_releases", "commercial_plan", "commercial_actual",
    "commercial_forecast",
]


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every planning table registered as a view."""
    con = duckdb.connect()
    for t in PLANNING_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, dtypes: list[tuple[str, str]]) -> list[tuple]:
    """Rows of a statement with the given columns; decimals in the given type, to be compared exactly."""
    columns = [f'CAST("{c}" AS {t}) AS "{c}"' if t.startswith("decimal") else f'"{c}"' for c, t in dtypes]
    return [tuple(_norm(x) for x in r) for r in con.sql(f"SELECT {', '.join(columns)} FROM ({sql.rstrip().rstrip(';')})").fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    ex_a = list(only_a.elements())[:limit]
    ex_b = list(only_b.elements())[:limit]
    return (
        f"spark rows {len(spark_rows)}, sql rows {len(duck_rows)}; only in spark {sum(only_a.values())}: {ex_a}; "
        f"only in sql {sum(only_b.values())}: {ex_b}"
    )
