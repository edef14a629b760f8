"""Column expressions shared by the planning jobs. All are built-in Spark expressions (codegen, no UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of ordered quantity expected to come out of production.
YIELD_FACTOR = Decimal("0.9")

# The material id prefix excluded from the planning projections.
EXCLUDED_MATERIAL_PREFIX = "4"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from start to end: (year(e)-year(s))*12 + month(e)-month(s).

    Jan 31 -> Feb 1 counts 1, unlike Spark's months_between which counts elapsed months.
    """
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def scaled_lead_days(working_days: Column | str) -> Column:
    """Working-day lead time turned into calendar days: round(days * 7 / 5), half away from zero; 0 if NULL."""
    d = col(working_days).cast("decimal(12,0)")
    return F.coalesce(F.round(d * 7 / 5, 0).cast("int"), F.lit(0))


def plain_lead_days(working_days: Column | str) -> Column:
    """Lead time taken as calendar days unchanged; 0 if NULL."""
    return F.coalesce(col(working_days), F.lit(0))


def not_excluded(material: Column | str, prefix: str = EXCLUDED_MATERIAL_PREFIX) -> Column:
    """True for a non-NULL material not starting with the excluded prefix (NULL counts as excluded)."""
    m = col(material)
    return m.isNotNull() & ~m.startswith(prefix)


def when_future(value: Column | str, first_day: Column | str, cur: Column, otherwise=None) -> Column:
    """value on periods starting at or after the current period, `otherwise` before."""
    v = col(value)
    e = F.when(col(first_day) >= cur, v)
    return e.otherwise(otherwise) if otherwise is not None else e


def zero(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns named in a DDL list, in that order, cast to the listed types."""
    out = []
    for part in _split_ddl(ddl):
        name, typ = part.split(" ", 1)
        out.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*out)


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur.strip())
    return parts
