"""Production proposals fitted into what each production line can make.

A line that is asked for more than it can make in a period passes the rest back to the period before.
All materials of a line are cut by the same share, so the shares come from the lines alone: a few rows per
line and period. A material's load is then what it needs in each later period times the share of it
that the periods between pass back. No material's rows are walked through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwise.functions.columns import conform, zero
from planwise.operators.calendar import CurrentPeriod, FiscalCalendar
from planwise.sources.tables import trim_id

PERIOD = ["fiscal_year", "fiscal_period"]
#: A line can make what it made in the best of so many past periods.
PERIODS_BACK = 12


def passed_shares(lines: DataFrame) -> DataFrame:
    """For each line and period with work: which share of it is passed back, and from where work arrives.

    Takes need, busy and capacity per `value_stream` and `ahead` (capacity at 0, for all periods). Returns
    value_stream, needed_in, ahead, `arrives` (the share of the need of period `needed_in` that reaches
    period `ahead`) and `passed` (the share of its work that `ahead` passes on).
    """
    line = Window.partitionBy("value_stream")
    last = F.max(F.when(F.col("need") > 0, F.col("ahead"))).over(line)
    grid = lines.filter("need > 0").groupBy("value_stream").agg(F.max("ahead").alias("last"))
    grid = grid.select("value_stream", F.explode(F.sequence(F.lit(1), "last")).alias("ahead"))
    sums = [F.sum(c).alias(c) for c in ("need", "busy", "capacity")]
    rows = lines.unionByName(grid, allowMissingColumns=True).groupBy("value_stream", "ahead").agg(*sums)
    rows = rows.select("*", last.alias("last"), F.max("capacity").over(line).alias("most")).filter("ahead between 1 and last")
    free = F.greatest(zero("most") - zero("busy"), F.lit(0))

    # What is left over, from the last period back: the sum of shortages since spare time last ran out.
    back = line.orderBy(F.col("ahead").desc())
    rows = rows.withColumn("short", F.sum((zero("need") - free).cast("decimal(38,4)")).over(back))
    rows = rows.withColumn("left", F.col("short") - F.least(F.lit(0), F.min("short").over(back)))
    work = zero("need") + zero(F.lag("left").over(back))
    rows = rows.withColumn("passed", F.when(work > 0, F.col("left").cast("double") / work.cast("double")).otherwise(0.0))
    rows = rows.withColumn("steps", F.collect_list(F.struct("ahead", "passed")).over(back))
    arrivals = F.transform(
        "steps",
        lambda step, k: F.struct(
            step["ahead"].alias("needed_in"),
            F.aggregate(F.slice("steps", k + 1, F.size("steps") - k - 1), F.lit(1.0), lambda share, s: share * s["passed"]).alias("arrives"),
        ),
    )
    return rows.select("value_stream", "ahead", "passed", F.inline(arrivals)).filter("arrives > 0")


def capacity_levelled_plan(
    proposals: DataFrame, orders: DataFrame, open_orders: DataFrame, master: DataFrame, calendar: FiscalCalendar, cur: CurrentPeriod
) -> DataFrame:
    """What each material's line makes of it in each period, and what it passes to the period before.

    What the current period passes back can't be made in time. `orders` are current order records, whose
    past output tells a line's capacity; `open_orders` (units_forecast per material and period) take up
    part of it. Materials without a known line share one. Needs, and the sums of lines, go through the
    checkpoint folder, as they are read more than once.
    """
    names = master.select(trim_id("material").alias("material_id"), "value_stream")
    ahead = F.broadcast(calendar.periods_ahead(cur).drop("first_day_of_period"))
    past = F.broadcast(calendar.periods_back(cur).filter(F.col("back") <= PERIODS_BACK))
    days = F.broadcast(calendar.day_periods().select(F.col("date").alias("act_finish_date"), *PERIOD))
    needs = proposals.groupBy("material_id", *PERIOD).agg(F.sum("proposed_qty").alias("need")).join(ahead, PERIOD)
    needs = needs.join(names, "material_id", "left").checkpoint()
    busy = open_orders.join(ahead, PERIOD).join(names, "material_id", "left")
    made = orders.filter("act_finish_date >= bsc_start").join(days, "act_finish_date").join(past, PERIOD)
    made = made.join(names, "material_id", "left").groupBy("value_stream", "back").agg(F.sum("del_quantity").alias("made"))
    parts = [
        needs.groupBy("value_stream", "ahead").agg(F.sum("need").alias("need")),
        busy.groupBy("value_stream", "ahead").agg(F.sum("units_forecast").alias("busy")),
        made.groupBy("value_stream").agg(F.max("made").alias("capacity")).withColumn("ahead", F.lit(0)),
    ]
    shares = passed_shares(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).checkpoint())

    arriving = shares.withColumnsRenamed({"value_stream": "line", "ahead": "made_in"})
    work = needs.join(arriving, F.col("value_stream").eqNullSafe(F.col("line")) & (F.col("ahead") == F.col("needed_in")))
    loads = work.groupBy("material_id", "value_stream", F.col("made_in").alias("ahead")).agg(
        F.sum(F.when(F.col("ahead") == F.col("made_in"), F.col("need"))).alias("need"),
        F.sum(F.col("need").cast("double") * F.col("arrives")).alias("load"),
        F.first("passed").alias("passed"),
    )
    rows = loads.filter("load > 0").join(ahead, "ahead").withColumn("passed_back", F.col("load") * F.col("passed"))
    return cur.guard(
        conform(
            rows.withColumn("planned", F.col("load") - F.col("passed_back")).withColumn("need", zero("need")),
            "material_id string, fiscal_year int, fiscal_period int, value_stream string, need decimal(38,4), "
            "planned double, passed_back double",
        )
    )
