"""When each material's demand settled at a new level.

A series is cut into levels so that the squared distances from each level's mean, plus a price for each cut,
are least. The best way to cut what follows a period doesn't depend on what came before it, so the costs of
all ends of the series are computed once, from the shortest on. A series has one entry for each calendar
period, so each material is one small row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

#: Fewest periods of a level.
SHORTEST = 3
#: Costs that differ by less than this share of all squared distances are equal.
EQUAL = 1e-9


def level_starts(units: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels of a series begin. Of equally good ways the one with fewest cuts holds, then the one
    with the earliest first cut, then the earliest second, and so on."""
    n, variance = len(units), float(np.var(units))
    most = n // shortest
    if most < 2 or variance == 0:
        return [0]
    sums, squares = (np.concatenate([[0.0], np.cumsum((units - units.mean()) ** p)]) for p in (1, 2))

    def apart(a: int, b: int) -> float:
        return squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)

    # rest[k][i]: least cost of units[i:] in k levels
    rest = np.full((most + 1, n + 1), np.inf)
    rest[0][n] = 0.0
    for k in range(1, most + 1):
        for i in range(n - k * shortest + 1):
            rest[k][i] = min(apart(i, j) + rest[k - 1][j] for j in range(i + shortest, n + 1))
    price = 2 * math.log(n) * variance
    limit = min(rest[k][0] + price * (k - 1) for k in range(1, most + 1)) + EQUAL * n * variance
    levels = next(k for k in range(1, most + 1) if rest[k][0] + price * (k - 1) <= limit)
    starts, spent = [0], price * (levels - 1)
    for k in range(levels - 1, 0, -1):
        i = starts[-1]
        j = next(j for j in range(i + shortest, n) if spent + apart(i, j) + rest[k][j] <= limit)
        spent += apart(i, j)
        starts.append(j)
    return starts


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made: list[tuple] = []
        for material, sold in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            first = max(s["back"] for s in sold)
            units = np.zeros(first)
            for s in sold:
                units[first - s["back"]] = s["units"]
            starts = level_starts(units)
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(units)], strict=True), 1):
                made.append((material, i, first - a, b - a, float(units[a:b].mean())))
        if made:
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made), types, strict=True)], names=["material_id", "level", "back", "periods", "mean_units"]
            )


def demand_level_shifts(actual: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod) -> DataFrame:
    """Each level of each material's monthly units, from its first sale to the last closed period.

    Periods without sales, or with more returned than sold, count as 0.
    """
    back = calendar.periods_back(cur)
    sold = actual.filter("material_id is not null").groupBy("material_id", "fiscal_year", "fiscal_period").agg(F.sum("units").alias("units"))
    sold = sold.filter(zero("units") > 0).join(F.broadcast(back), ["fiscal_year", "fiscal_period"])
    listed = sold.groupBy("material_id").agg(F.collect_list(F.struct("back", F.col("units").cast("double").alias("units"))).alias("sold"))
    found = listed.mapInArrow(_levels, "material_id string, level int, back int, periods int, mean_units double")
    days = back.join(calendar.periods().select("fiscal_year", "fiscal_period", "first_day_of_period"), ["fiscal_year", "fiscal_period"])
    return cur.guard(
        conform(
            found.join(F.broadcast(days.select("back", "first_day_of_period")), "back"),
            "material_id string, level int, first_day_of_period date, periods int, mean_units double",
        )
    )
