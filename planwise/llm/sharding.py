"""Weighted rendezvous hashing: every record finds its shard from its key alone.

A record goes to the shard with the highest score ``-weight / ln(u)``, where ``u`` in (0, 1) is a hash
of key and shard. Shard k's score does not depend on how many shards there are, so one more shard
only takes records to itself and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups per shard in which positions are counted in parallel.
SLOT_GROUPS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key, each shard drawing keys in proportion to its weight.

    All null keys share one shard. Equal scores go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        uniform = (bits.cast("double") + F.lit(0.5)) * F.lit(2.0**-52)
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return scores[0]["shard"] if len(scores) == 1 else F.array_max(F.array(*scores))["shard"]


def assign_shards(records: DataFrame, key: str, text: str, weights: Sequence[float]) -> DataFrame:
    """One row per record: key, `size`, `text_crc32`, `shard`, `slot` and `grown_shard`.

    `size` is the text's UTF-8 bytes plus one; a null text has none, like an empty one. `slot` counts
    the records of a shard from 0 without gaps, in an order that only keys and texts decide.
    `grown_shard` is the shard after one more of average weight is added. Repeated records are counted
    before the shuffle and take consecutive slots. Other columns of `records` are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    counted = (
        records.select(
            F.col(key).alias("key"),
            (F.octet_length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
        )
        .groupBy("key", "size", "text_crc32")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("shard", rendezvous_shard(F.col("key"), weights))
        .withColumn("slot_group", F.pmod(F.xxhash64("key", "size", "text_crc32"), F.lit(SLOT_GROUPS)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    group_starts = (
        counted.groupBy("shard", "slot_group")
        .agg(F.sum("copies").alias("group_copies"))
        .select("shard", "slot_group", F.coalesce(F.sum("group_copies").over(before), F.lit(0)).alias("group_start"))
    )
    inside = (
        Window.partitionBy("shard", "slot_group")
        .orderBy("key", "size", "text_crc32")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = counted.withColumn("until", F.sum("copies").over(inside)).join(group_starts, ["shard", "slot_group"])
    last = F.col("group_start") + F.col("until") - 1
    return placed.select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        "shard",
        F.explode(F.sequence(last - F.col("copies") + 1, last)).alias("slot"),
        rendezvous_shard(F.col("key"), grown).alias("grown_shard"),
    )
