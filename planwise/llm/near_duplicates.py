"""Near-duplicate documents: ProbMinHash signatures, banding, and exact comparison of what meets.

A document is a set of five-word shingles weighted by how often each occurs. Every shingle sends
arrivals of a Poisson process, the faster the heavier it is, and each arrival picks a place of the
signature at random; a place keeps the shingle that arrived first. Two signatures agree in a place with
the probability Jaccard similarity of their documents. A shingle stops as soon as its next arrival comes
later than all that are kept, so long documents cost little more than one arrival per shingle.

Places are put together in bands. Documents that agree in a whole band meet in a bucket:

1. everyone in a bucket is compared with its first member, and what is similar is joined;
2. where a bucket still holds members of different classes, all of those are compared with each other,
   in blocks of limited size, so that a bucket of any size is spread over many tasks.

Exact copies are put together before, so they count as one text in a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.checkpoints import saved, written
from planwise.llm.components import connected_components
from planwise.llm.shingles import hashes_of, owners_of, similarities, weighted_shingles
from planwise.llm.text_arrays import blocks, free_name, mixed, with_text_columns

#: Documents at least this similar are near duplicates.
SIMILARITY = 0.8
#: Bands of a signature and places in a band: of pairs at the least similarity 999 in 1000 meet.
BANDS, PLACES = 24, 6
#: Bytes of text in one of the two blocks that a task compares with each other.
BLOCK_TEXT = 1 << 22

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(shingles: np.ndarray, weights: np.ndarray, size: int, places: int = BANDS * PLACES) -> np.ndarray:
    """For each of `size` texts the hashes of the shingles that arrived first, one for each place.

    Texts without shingles keep zeros.
    """
    time = np.full(size * places, np.inf)
    kept = np.zeros(size * places, np.uint64)
    owner, hashes = owners_of(shingles), hashes_of(shingles)
    clock, seed, weights = np.zeros(len(hashes)), hashes, weights.astype(float)
    latest = np.full(size, np.inf)
    while len(hashes):
        seed = seed + _STEP
        random = mixed(seed)
        clock = clock - np.log(((random >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52) / weights
        live = clock < latest[owner]
        owner, hashes, clock, seed, weights, random = (x[live] for x in (owner, hashes, clock, seed, weights, random))
        cell = owner * places + (random & np.uint64(0xFFF)).astype(np.int64) % places
        np.minimum.at(time, cell, clock)
        won = clock == time[cell]
        kept[cell[won]] = hashes[won]
        changed = np.flatnonzero(np.bincount(owner[won], minlength=1))
        latest[changed] = time.reshape(size, places)[changed].max(axis=1)
    return kept.reshape(size, places)


def _band_keys(texts: pa.Array) -> list[pa.Array]:
    shingles, weights = weighted_shingles(texts)
    signed = signatures(shingles, weights, len(texts)).reshape(len(texts), BANDS, PLACES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signed.shape[:2])
    for k in range(PLACES):
        keys = mixed(keys * _STEP + signed[:, :, k])
    filled = np.bincount(owners_of(shingles), minlength=len(texts)) > 0
    at = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(at), pa.array(keys[filled].ravel().astype(np.int64)))]


_BANDS = T.StructType([T.StructField("bands", T.ArrayType(T.LongType()))])


def _similar_pairs(pairs: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b, text_a, text_b) that are near duplicates."""

    def run(batches):
        for batch in batches:
            for i, j in blocks(batch.column(2), 1 << 20):
                part = batch.slice(i, j - i)
                for k, n in blocks(part.column(3), 1 << 20):
                    some = part.slice(k, n - k)
                    found = pa.array(similarities(some.column(2), some.column(3)) >= SIMILARITY)
                    yield some.select(["a", "b"]).filter(found)

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _links_in_group(table: pa.Table) -> pa.Table:
    """Near duplicates of different classes in a pair of blocks, as few links as join the same classes."""
    table = table.combine_chunks()
    nodes, labels, own, side, other = (table.column(c).to_numpy().copy() for c in ("node", "class", "block", "i", "j"))
    order = np.argsort(own, kind="stable")
    nodes, labels, own = nodes[order], labels[order], own[order]
    shingles, weights = weighted_shingles(table.column("text").take(pa.array(order)).combine_chunks())
    _, slots = np.unique(hashes_of(shingles), return_inverse=True)
    first = np.searchsorted(owners_of(shingles), np.arange(len(nodes) + 1))
    total = np.add.reduceat(weights, first[:-1])
    mine = np.zeros(slots.max() + 1, np.int64)
    links = []
    border = np.searchsorted(own, other[0]) if side[0] != other[0] else 0
    for a in range(border or len(nodes) - 1):
        start = max(a + 1, border)
        if (labels[start:] == labels[a]).all():
            continue
        mine[slots[first[a] : first[a + 1]]] = weights[first[a] : first[a + 1]]
        common = np.add.reduceat(np.minimum(mine[slots[first[start] :]], weights[first[start] :]), first[start:-1] - first[start])
        near = common >= SIMILARITY * (total[a] + total[start:] - common)
        for b in np.flatnonzero(near) + start:
            if labels[b] != labels[a]:
                links.append((nodes[a], nodes[b]))
                labels[labels == labels[b]] = labels[a]
        mine[slots[first[a] : first[a + 1]]] = 0
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _links_in_buckets(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between members (band, node) of one bucket that are in different classes so far."""
    labelled = members.join(classes.withColumnRenamed("root", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed_buckets = (
        labelled.join(texts.select("node", F.octet_length("text").alias("size")), "node")
        .groupBy("band")
        .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.sum("size").alias("size"))
        .where("low < high")
        .select("band", F.ceil(F.col("size") / BLOCK_TEXT).cast("int").alias("parts"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    spread = (
        labelled.join(written(mixed_buckets), "band")
        .withColumn("block", block)
        .select("band", "node", "class", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to"))
        .withColumns({"i": F.least("block", "to"), "j": F.greatest("block", "to")})
    )
    return spread.join(texts, "node").groupBy("band", "i", "j").applyInArrow(_links_in_group, "a bigint, b bigint")


def text_classes(docs: DataFrame) -> DataFrame:
    """One row for each distinct text of `docs` (doc_id, text): `digest`, `doc_id` and `class_id`.

    `digest` is the text's MD5 (null: that of an empty text), `doc_id` the smallest id that has it and
    `class_id` the smallest id in its class of near duplicates. `lead` marks one text of each class.
    """
    content = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", content.alias("text"), F.unhex(F.md5(content)).alias("digest"))
    signed = with_text_columns(source, "text", "signature", _BANDS, _band_keys, carry=["doc_id", "digest"])
    distinct = written(
        signed.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature.bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = distinct.select("node", F.explode("bands").alias("band"))
    buckets = written(members.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = members.join(buckets, "band")
    pairs = written(met.where("node != b").select(F.col("node").alias("a"), "b").distinct())
    suspects = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    found = distinct.select("node", "digest", F.col("doc_id").alias("id")).join(suspects, "node")
    texts = written(
        source.join(found, (source["digest"] == found["digest"]) & source["doc_id"].eqNullSafe(found["id"]))
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )
    with_texts = pairs.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b"
    )
    links = saved(_similar_pairs(with_texts))
    classes = connected_components(links)
    rest = written(met.where("n > 2 and node != b").select("band", "node"))
    more = _links_in_buckets(rest, classes, texts)
    classes = connected_components(links.union(more))
    labelled = distinct.join(classes, "node", "left").select("digest", "doc_id", "node", F.coalesce("root", "node").alias("root"))
    labelled = saved(labelled)
    ids = labelled.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(ids, "root").select("digest", "doc_id", "class_id", (F.col("node") == F.col("root")).alias("lead"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """`doc_id` and `class_id` for every row of `docs` (doc_id, text).

    Documents are in one class if a chain of texts links them, each at least `SIMILARITY` like the next.
    The class is named by its smallest doc_id; a document without near duplicates is a class of its own.
    Null and empty texts are copies of one another. Rows that repeat an id are judged each by its own
    text. Other columns of `docs` are not read.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return docs.select("doc_id", digest.alias("digest")).join(text_classes(docs).select("digest", "class_id"), "digest").select("doc_id", "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of `docs` (doc_id, text and any others) from each class of near duplicates.

    It is a row with the smallest doc_id among the copies of one text of the class.
    """
    same, first = free_name(docs, "_digest"), free_name(docs, "_id")
    leads = text_classes(docs).where("lead").select(F.col("digest").alias(same), F.col("doc_id").alias(first))
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return docs.join(leads, (digest == F.col(same)) & F.col("doc_id").eqNullSafe(F.col(first))).dropDuplicates([same]).drop(same, first)
