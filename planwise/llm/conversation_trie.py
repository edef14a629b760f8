"""A prefix tree of conversations: which of them begin alike, and how many tokens a shared prefix saves.

Equal conversations are put together first, as one sequence with a weight and the list of those that end
there. An anti-join drops sequences that others begin with; what is left are the tree's leaves. A node's
figures are then sums over the sequences that pass through it, so nothing walks the tree:

* With weights, the bytes from a node downwards add up over all sequences through it.
* Counting every node once instead, each belongs to the leaf with the smallest id below it. A leaf's own
  nodes are the end of its path, so one number for each leaf is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwise.llm.checkpoints import saved, written

#: Ids that are put into one piece of text at once.
PIECE = 10_000

_STEPS = "conv_id bigint, depth bigint, node binary, parent binary, bytes bigint, upto bigint, last boolean"


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of conversations whose turns follow each other, named by a chain of digests."""
    names = [c.split()[0] for c in _STEPS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    conv_id, started, depth, node, upto, held = None, False, 0, b"", 0, None
    for batch in batches:
        made = []
        for own, turn, size in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
            if not started or own != conv_id:
                if held:
                    made.append((*held, True))
                conv_id, started, depth, node, upto = own, True, 0, b"", 0
                held = (conv_id, 0, node, None, 0, 0)
            if turn is not None:
                made.append((*held, False))
                depth, upto, parent, node = depth + 1, upto + size, node, hashlib.sha256(node + turn).digest()
                held = (conv_id, depth, node, parent, size, upto)
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names=names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*held, True), types)], names=names)


def prefix_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes and the ends of the prefix tree of `turns` (conv_id, position, role, text).

    A conversation is its turns in the order of `position`, then role and text; null roles and texts count as
    empty. A row without a position is no turn, but tells that there is such a conversation, which may have no
    turns at all. Rows without a conv_id are left out. Other columns aren't read.

    Nodes: `node` and `parent` (digests; the root's are empty and null), `conv_id` (the smallest that begins
    so), `depth`, `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` (below it or itself) and
    `saved_tokens`: bytes of text that needn't be read again, with those of all nodes below.
    Ends: `node` and `conv_id` of every conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    source = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.when(F.col("position").isNotNull(), turn).alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
        "position", role.alias("role"), text.alias("text"),
    )
    ordered = source.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("position"), "role", "text")
    steps = written(ordered.select("conv_id", "turn", "bytes").mapInArrow(_steps, _STEPS))

    ends = steps.where("last").select("node", "conv_id")
    sequences = written(steps.where("last").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.first("upto").alias("total")))
    paths = steps.join(sequences.select("conv_id", "weight", "total"), "conv_id")
    inner = paths.where("not last").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    paths = written(paths.join(leaves, "conv_id", "left").withColumn("before", F.col("upto") - F.col("bytes")))

    first = paths.where("leaf").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min_by(F.col("total") - F.col("before"), "conv_id").alias("below"))
    owned = saved(first.groupBy("conv_id").agg(F.max("below").alias("owned")))
    members, leaf = F.sum("weight"), F.when(F.col("leaf"), F.col("conv_id"))
    once = F.min_by(F.col("total") - F.col("before") - F.col("owned"), leaf) + F.sum("owned")
    nodes = saved(
        paths.join(owned, "conv_id", "left").groupBy("node").agg(
            F.first("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            members.alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            (F.sum(F.col("weight") * (F.col("total") - F.col("before"))) - once).alias("saved_tokens"),
        )
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return whole.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            rows = zip(*(c.to_pylist() for c in batch.slice(at, PIECE).columns), strict=True)
            made = [(node, (ids := [i for _, i in own])[0], ",".join(map(str, ids))) for node, own in groupby(rows, key=lambda r: r[0])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), [pa.binary(), pa.int64(), pa.string()])], names=["node", "least", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for node, pieces in groupby(rows, key=lambda r: r[0]):
        digest, joint = hashlib.sha256(), ""
        for _, ids in pieces:
            digest.update((joint + ids).encode())
            joint = ","
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 digest of each node's conversation ids in ascending order, joined by commas.

    Ids are sorted and written as text in ranges, so many equal conversations are spread over tasks; only the
    pieces of text meet in one task, as a stream.
    """
    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(_pieces, "node binary, least bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "least").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")
