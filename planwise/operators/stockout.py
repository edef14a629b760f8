"""How likely a material is to run out, given how far its past forecasts missed.

Real demand of a period is its forecast times one of the material's past ratios of actual to forecast units,
drawn anew for each period. The distribution of the summed demand is built up period by period as a list of
amounts with their probabilities. When the list grows, neighbouring amounts are merged into groups of little
probability. A merge moves the distribution by no more than one group's probability at any amount, and later
periods can't make that larger, so all merges together stay within `ERROR`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform
from planwise.operators.calendar import CurrentPeriod

#: What a probability may be off by, at most.
ERROR = 0.04
#: Amounts closer than this share of their size are the same; it covers rounding only.
SAME = 1e-11


def merged(amounts: np.ndarray, chances: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The distribution with neighbouring amounts merged into groups of probability `most` or less each.

    Amounts likelier than that stay as they are.
    """
    order = np.argsort(amounts, kind="stable")
    amounts, chances = amounts[order], chances[order]
    # two neighbours in the same half step of the summed probability are together within `most`
    step = np.floor((np.cumsum(chances) - chances / 2) / (most / 2))
    large = chances > most / 2
    cut = np.concatenate([[True], (step[1:] != step[:-1]) | large[1:] | large[:-1]])
    begin = np.flatnonzero(cut)
    total = np.add.reduceat(chances, begin)
    return np.add.reduceat(amounts * chances, begin) / total, total


def chances_to_run_out(levels: np.ndarray, demand: np.ndarray, ratios: np.ndarray, error: float = ERROR) -> np.ndarray:
    """For each period the probability that all demand so far exceeds `levels`, the stock and supply so far."""
    values, counts = np.unique(ratios if len(ratios) else np.ones(1), return_counts=True)
    shares = counts / counts.sum()
    amounts, chances, found = np.zeros(1), np.ones(1), np.zeros(len(levels))
    for i, (level, units) in enumerate(zip(levels, demand, strict=True)):
        if units > 0:
            amounts = np.add.outer(amounts, units * values).ravel()
            chances = np.multiply.outer(chances, shares).ravel()
            if len(amounts) > 2 * len(demand) / error:
                amounts, chances = merged(amounts, chances, error / len(demand))
        over = amounts > level + SAME * (abs(level) + amounts)
        found[i] = 1.0 if over.all() else min(chances[over].sum(), 1.0)
    return found


def past_ratios(accuracy: DataFrame) -> DataFrame:
    """Per material, actual over forecast units of each past period that had a forecast; not below 0."""
    ratio = F.greatest(F.col("actual_units").cast("double") / F.col("forecast_units").cast("double"), F.lit(0.0))
    known = accuracy.filter(F.col("forecast_units") > 0)
    return known.groupBy("material_id").agg(F.collect_list(ratio).alias("ratios"))


def _estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["material_id", "ahead", "past_ratios", "stockout_probability"]
    for batch in batches:
        made: list[list] = [[], [], [], []]
        for material, periods, ratios in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            levels, demand = (np.array([p[c] for p in periods]) for c in ("level", "demand"))
            made[0] += [material] * len(periods)
            made[1] += [p["ahead"] for p in periods]
            made[2] += [len(ratios or [])] * len(periods)
            made[3] += chances_to_run_out(levels, demand, np.array(ratios or [])).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(made, [pa.string(), pa.int32(), pa.int64(), pa.float64()], strict=True)], names=names)


def stockout_probability(outlook_rows: DataFrame, ratios: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """The probability that stock and supply don't meet demand up to the end of each period, within `ERROR`.

    `outlook_rows` has demand, supply and stock per material and period, `ratios` the result of
    :func:`past_ratios`. A material without ratios is taken to need just what is forecast. Its periods are
    bounded by the calendar, so each material is one small row.
    """
    so_far = Window.partitionBy("material_id").orderBy("ahead").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = (F.col("current_stock") + F.sum("supply").over(so_far)).cast("double")
    rows = outlook_rows.select("material_id", "ahead", level.alias("level"), F.col("demand").cast("double").alias("demand"))
    listed = rows.groupBy("material_id").agg(F.sort_array(F.collect_list(F.struct("ahead", "level", "demand"))).alias("periods"))
    found = listed.join(ratios, "material_id", "left").mapInArrow(
        _estimated, "material_id string, ahead int, past_ratios bigint, stockout_probability double"
    )
    return cur.guard(
        conform(
            found.join(outlook_rows.select("material_id", "ahead", "fiscal_year", "fiscal_period"), ["material_id", "ahead"]),
            "material_id string, fiscal_year int, fiscal_period int, past_ratios bigint, stockout_probability double",
        )
    )
