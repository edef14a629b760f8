"""Stock per site, period after period, with transfers from sites that have stock left to those that run short.

What a site can give depends on all sites' balances in the period, and the next period starts with what is
left, so a material's periods are walked through in order. By then each material is one row, whose list has
at most one entry for each site and calendar period, and one for each site's stock, however many source rows
it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar

PERIOD = ["fiscal_year", "fiscal_period"]
FLOWS = "material_id string, ahead int, site string, available decimal(38,4), demand decimal(38,2), "
MOVES = "transfer_in decimal(38,4), transfer_out decimal(38,4), closing_stock decimal(38,4), unmet decimal(38,4)"

#: Rows that are held as Python objects before they are passed on.
PART_ROWS = 5_000

#: A site's period without orders or forecast.
NOTHING = {"supply": Decimal(0), "demand": Decimal(0)}


def site_opening_stock(stock: DataFrame, cur: CurrentPeriod) -> DataFrame:
    """Each site's greatest count on the material's latest day with any count, up to the current period's
    first day; NULL or negative counts are 0. A site without a count on that day has no row.

    Each site is reduced to its own latest day first, so the window has one row per site of a material.
    """
    known = stock.filter(F.col("material_id").isNotNull() & F.col("site").isNotNull() & (F.col("date") <= cur.first_day))
    per_day = known.groupBy("material_id", "site", "date").agg(F.max("unrestricted_inventory").alias("opening"))
    per_site = per_day.groupBy("material_id", "site").agg(F.max("date").alias("date"), F.max_by("opening", "date").alias("opening"))
    latest = F.max("date").over(Window.partitionBy("material_id"))
    return per_site.withColumn("latest", latest).filter("date = latest").select(
        "material_id", "site", F.greatest(zero("opening"), F.lit(0)).cast("decimal(18,3)").alias("opening")
    )


def share_out(balances: list[Decimal]) -> list[tuple[Decimal, Decimal]]:
    """What each site gets and gives: shortages are met from surpluses, both in the order of the sites."""
    missing = sum((-b for b in balances if b < 0), Decimal(0))
    spare = sum((b for b in balances if b > 0), Decimal(0))
    to_get = to_give = min(missing, spare)
    moves = []
    for balance in balances:
        got = min(max(-balance, Decimal(0)), to_get)
        given = min(max(balance, Decimal(0)), to_give)
        to_get, to_give = to_get - got, to_give - given
        moves.append((got, given))
    return moves


def _walk(material: str, entries: list[dict]) -> Iterator[tuple]:
    """Every period and site of one material, in order, up to its last entry; `entries` needs no order."""
    stock, flows = defaultdict(Decimal), {}
    for e in entries:
        stock[e["site"]] = max(stock[e["site"]], e["opening"])
        flows[e["ahead"], e["site"]] = e
    sites = sorted(stock)
    for ahead in range(1, max(ahead for ahead, _ in flows) + 1):
        own = [flows.get((ahead, site), NOTHING) for site in sites]
        available = [stock[site] + e["supply"] for site, e in zip(sites, own, strict=True)]
        balances = [a - e["demand"] for a, e in zip(available, own, strict=True)]
        for site, e, a, balance, (got, given) in zip(sites, own, available, balances, share_out(balances), strict=True):
            stock[site] = max(Decimal(0), balance - given)
            yield material, ahead, site, a, e["demand"], got, given, stock[site], max(Decimal(0), -balance - got)


def _balanced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    four = pa.decimal128(38, 4)
    types = [pa.string(), pa.int32(), pa.string(), four, pa.decimal128(38, 2), *[four] * 4]
    names = [c.split()[0] for c in (FLOWS + MOVES).split(", ")]
    for batch in batches:
        rows = []
        for k in range(len(batch)):
            with localcontext(prec=38):
                rows.extend(_walk(*(c[k].as_py() for c in batch.columns)))
            if rows and (len(rows) >= PART_ROWS or k == len(batch) - 1):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)
                rows = []


def site_supply_balance(
    opening: DataFrame, supply: DataFrame, demand: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """Every period of every material and site, from the current one to the material's last demand or supply.

    `opening` is the result of :func:`site_opening_stock`, `supply` the orders by site and period of
    availability (`units_forecast`), `demand` the forecast by site (`forecast`). A site has rows if it has any
    of the three.

    All three are already summed per site and period, so they are dealt out by material once, for both the
    sums and the lists.
    """
    periods = F.broadcast(calendar.periods_ahead(cur).select("ahead", *PERIOD))
    flows = (
        supply.select("material_id", "site", *PERIOD, zero("units_forecast").alias("supply"), F.lit(0).alias("demand"))
        .unionByName(demand.select("material_id", "site", *PERIOD, F.lit(0).alias("supply"), F.greatest(zero("forecast"), F.lit(0)).alias("demand")))
        .filter(F.col("material_id").isNotNull() & F.col("site").isNotNull())
        .join(periods, PERIOD)
        .drop(*PERIOD)
    )
    rows = flows.unionByName(opening.withColumn("ahead", F.lit(0)), allowMissingColumns=True).repartition("material_id")
    types = {"opening": "decimal(18,3)", "supply": "decimal(38,4)", "demand": "decimal(38,2)"}
    amounts = [F.coalesce(F.sum(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in types.items()]
    entries = rows.groupBy("material_id", "site", "ahead").agg(*amounts)
    listed = entries.groupBy("material_id").agg(F.collect_list(F.struct("ahead", "site", *types)).alias("entries"))
    moved = listed.mapInArrow(_balanced, FLOWS + MOVES)
    return cur.guard(
        conform(
            moved.join(periods, "ahead"),
            "material_id string, site string, fiscal_year int, fiscal_period int, available decimal(38,4), demand decimal(38,2), " + MOVES,
        )
    )
