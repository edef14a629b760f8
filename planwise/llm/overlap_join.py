"""Documents linked by the four-word shingles they share, found through inverted lists.

Two documents are linked when their sets of shingles have a Jaccard similarity of `PERCENT` or more. A
document's partners are those that stand on enough of the inverted lists of its shingles. The search
merges the short lists with a heap, skipping documents that can't reach the count any more, and looks
candidates up in the long lists by binary search.

Such a search needs its documents in one place, so Spark first brings together those that can be linked:

1. Exact copies become one text.
2. Hashes are divided into more ranges than linked sets can have differences, so two linked sets are the
   same in some range. Its content is a key; texts with a common key meet at the smallest of them. Passages
   that many documents share make no key of their own, as the rest of the range differs.
3. Every meeting is searched from its smallest text first. Only texts that this leaves outside that text's
   component are searched for afterwards, so a large group of near copies isn't compared pair by pair.

Meetings are cut into blocks of limited size, and small ones share a task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.checkpoints import saved, written
from planwise.llm.components import connected_components
from planwise.llm.text_arrays import blocks, mixed, with_text_columns

#: Least Jaccard similarity of linked documents, in percent.
PERCENT = 85
#: Words in a shingle.
WIDTH = 4
#: Bytes of text that a search holds at once; a longer text is searched by itself with its partners.
BLOCK_TEXT = 1 << 22
#: Bytes of keys that are sorted at once.
SLICE_BYTES = 1 << 25
#: Parts of all hashes in which shingles are counted, to tell texts apart that can't be linked.
PARTS = 64
#: Entries of short lists above which they are counted at once. In a large group of near copies all lists are
#: long and hold nearly the same texts, so a merge has nothing to skip.
CROWDED = 1000
#: Cost of a binary search for each halving of a list, against merging one entry.
PROBE_COST = 0.0085

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of some texts, ascending within a text, and each text's first one.

    Words are lower-cased (A-Z) and end at ASCII white space. Fewer than four words are one shingle; a null
    text or one without words has none.
    """
    # taken, as ascii_lower misplaces the texts of a sliced array
    whole = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
    split = pc.ascii_split_whitespace(pc.ascii_lower(whole))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False).astype(bool)
    first = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy()]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[coded.indices.to_numpy()]
    count = np.diff(first)
    count = np.where(count == 0, 0, np.maximum(count - WIDTH + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    end = np.repeat(first[1:], count)
    total = np.zeros(len(at), np.uint64)
    for k in range(WIDTH):
        inside = np.flatnonzero(at + k < end)
        total[inside] = mixed(total[inside] * _FACTOR + hashes[at[inside] + k])
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][count > 0]] = True
    return total[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def size_classes(largest: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest set size of each class, how many shingles linked sets of the class can differ by, and its ranges.

    A set's partners are in its own class or the next.
    """
    limits = [1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 5 // 4, limits[-1] * 100 // percent))
    limits = np.array([*limits, max(limits[-1] + 1, limits[-1] * 5 // 4, limits[-1] * 100 // percent)])
    apart = (100 - percent) * 2 * limits // (100 + percent)
    return limits, apart, np.where(apart == 0, 1, apart + 2 + apart // 8)


def range_keys(sets: np.ndarray, first: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of some sets, and the index of the set that each belongs to. Linked sets have a key in common.

    A set gives the content of each range of hashes that isn't empty. One with so few such ranges that its
    differences could touch them all gives its empty ranges too.
    """
    sizes = np.diff(first)
    limits, apart, ranges = size_classes(int(sizes.max(initial=1)), percent)
    home = np.searchsorted(limits, sizes)
    near = sizes * 100 // percent > limits[home]
    filled = np.flatnonzero(sizes)
    owner = np.concatenate([filled, np.flatnonzero((sizes > 0) & near)])
    group = np.concatenate([home[filled], home[owner[len(filled) :]] + 1])
    length = sizes[owner]
    start = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(start[-1]) + np.repeat(first[owner] - start[:-1], length)
    values = sets[at]
    copy = np.repeat(np.arange(len(owner)), length)
    place = ((values >> np.uint64(32)) * ranges[group].astype(np.uint64)[copy] >> np.uint64(32)).astype(np.int64)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begin = np.flatnonzero(np.concatenate([[True], (copy[1:] != copy[:-1]) | (place[1:] != place[:-1])]))
    content = np.add.reduceat(mixed(values), begin)
    copy, place = copy[begin], place[begin]
    held = np.bincount(copy, minlength=len(owner))
    for few in np.flatnonzero((held <= apart[group]) & (held < ranges[group])):
        empty = np.setdiff1d(np.arange(ranges[group[few]]), place[copy == few])
        content = np.append(content, np.zeros(len(empty), np.uint64))
        copy, place = np.append(copy, np.full(len(empty), few)), np.append(place, empty)
    name = group[copy].astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)
    return mixed(content + mixed(name + np.uint64(1))), owner[copy]


_COUNTS = T.StructType([T.StructField("n", T.LongType()), T.StructField("parts", T.ArrayType(T.IntegerType()))])


def _counts(texts: pa.Array) -> list[pa.Array]:
    """How many shingles each text has, and how many in each of `PARTS` equal parts of all hashes."""
    sets, first = shingle_sets(texts)
    cell = np.repeat(np.arange(len(texts)), np.diff(first)) * PARTS + (sets % np.uint64(PARTS)).astype(np.int64)
    parts = np.bincount(cell, minlength=len(texts) * PARTS).astype(np.int32)
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * PARTS, parts)]


def _packed_keys(slices: int):
    """Sorts the keys of a block of texts into slices.

    Texts of the block that have a key in common are passed on as they are (in slices below 0), and only the
    first of them goes on to meet those of other blocks, so a key that many texts have stays small.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in blocks(batch.column(1)):
                part = batch.slice(i, j - i)
                keys, owner = range_keys(*shingle_sets(part.column(1)))
                if not len(keys):
                    continue
                nodes = part.column(0).to_numpy()[owner]
                order = np.lexsort((nodes, keys))
                keys, nodes = keys[order], nodes[order]
                lead = np.concatenate([[True], keys[1:] != keys[:-1]])
                common = ~lead | np.concatenate([~lead[1:], [False]])
                where = (keys >> np.uint64(32)).astype(np.int64) * slices >> 32
                made = [(-1 - int(where[common][0]), keys[common], nodes[common])] if common.any() else []
                keys, nodes, where = keys[lead], nodes[lead], where[lead]
                cuts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1], [True]]))
                made += [(int(where[a]), keys[a:b], nodes[a:b]) for a, b in zip(cuts, cuts[1:])]
                columns = [pa.array([m[0] for m in made]), *(pa.array([m[k].tobytes() for m in made], pa.binary()) for k in (1, 2))]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "keys", "nodes"])

    return pack


def _met(table: pa.Table) -> pa.Table:
    """Keys of one slice that several texts have, with those texts."""
    keys, nodes = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("keys", "nodes"))
    if table.column("slice")[0].as_py() >= 0:
        order = np.argsort(keys, kind="stable")
        keys, nodes = keys[order], nodes[order]
        same = keys[1:] == keys[:-1]
        common = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        keys, nodes = keys[common], nodes[common]
    return pa.table({"key": keys, "node": nodes})


def on_lists(lists: list[list[int]], need: int) -> dict[int, int]:
    """Documents on at least `need` of some ascending lists, and on how many, by a merge that skips the rest."""
    heap = [(x[0], i) for i, x in enumerate(lists)]
    heapify(heap)
    at, found = [0] * len(lists), {}
    while len(heap) >= need:
        doc, taken = heap[0][0], []
        while heap and heap[0][0] == doc:
            taken.append(heappop(heap)[1])
        if len(taken) >= need:
            found[doc] = len(taken)
            target = doc + 1
        else:
            while len(taken) < need - 1:
                taken.append(heappop(heap)[1])
            target = heap[0][0]
        for i in taken:
            at[i] = bisect_left(lists[i], target, at[i])
            if at[i] < len(lists[i]):
                heappush(heap, (lists[i][at[i]], i))
    return found


def linked_texts(texts: pa.Array, queries: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each index in `queries` that has partners among `texts`, the indices of all of them."""
    sets, first = shingle_sets(texts)
    sizes = np.diff(first)
    docs = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(sets, kind="stable")
    begin = np.flatnonzero(np.concatenate([[True], sets[order[1:]] != sets[order[:-1]]])) if len(sets) else np.zeros(0, np.int64)
    length = np.diff(np.append(begin, len(sets)))
    number = np.empty(len(sets), np.int64)
    number[order] = np.repeat(np.arange(len(begin)), length)
    entries = docs[order]
    places = np.sort(number) * len(sizes) + entries
    for query in queries.tolist():
        need = -(-percent * int(sizes[query]) // 100)
        lists = number[first[query] : first[query + 1]]
        lists = lists[length[lists] > 1]
        if not need or len(lists) < need:
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        aside = min(need - 1, int(need / (PROBE_COST * math.log2(length[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        if length[short].sum() > CROWDED:
            count = np.bincount(np.concatenate([entries[begin[x] : begin[x] + length[x]] for x in lists]), minlength=len(sizes))
            count[query] = 0
            found = np.flatnonzero(count >= need)
            count = count[found]
        else:
            hits = on_lists([entries[begin[x] : begin[x] + length[x]].tolist() for x in short], need - aside)
            hits.pop(query, None)
            found, count = np.array(list(hits), np.int64), np.array(list(hits.values()), np.int64)
            wanted = (long[:, None] * len(sizes) + found).ravel()
            place = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            count += (places[place] == wanted).reshape(len(long), len(found)).sum(axis=0)
        partners = found[100 * count >= percent * (sizes[query] + sizes[found] - count)]
        if len(partners):
            yield query, partners


def _links_in_slot(table: pa.Table) -> pa.Table:
    """Links from the queries of one slot, as few as join the same texts."""
    table = table.combine_chunks()
    nodes, flags = table.column("node").to_numpy(), table.column("query").to_numpy()
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for query, partners in linked_texts(table.column("text").combine_chunks(), np.flatnonzero(flags)):
        for other in partners.tolist():
            a, b = root(query), root(other)
            if a != b:
                parent[a] = b
                links.append((nodes[query], nodes[other]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) from each query of `meetings` (lead, node, query) to all texts of the same meeting.

    A large meeting is cut into blocks of queries and blocks of texts, and each pair of them is searched.
    """
    meetings = meetings.join(texts.select("node", "size"), "node")
    asked = F.sum(F.when(F.col("query"), F.col("size")).otherwise(0))
    parts = written(
        meetings.groupBy("lead").agg(F.sum("size").alias("bytes"), asked.alias("asked"))
        .withColumns({"rows": F.ceil(F.col("bytes") / BLOCK_TEXT).cast("int"), "columns": F.ceil(F.greatest("asked", F.lit(1)) / BLOCK_TEXT).cast("int")})
    )
    volume = parts.agg(F.sum(F.col("bytes") * F.col("columns") + F.col("asked") * F.col("rows"))).first()[0] or 0
    divided = meetings.join(parts, "lead").withColumn("hash", F.xxhash64("node"))
    row, column = F.pmod("hash", "rows").cast("int"), F.pmod("hash", "columns").cast("int")
    sought = divided.select("lead", "node", F.lit(False).alias("query"), row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    seekers = divided.where("query").select("lead", "node", "query", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"))
    slot = F.pmod(F.xxhash64("lead", "row", "column"), F.lit(volume // BLOCK_TEXT + 1))
    # written first: its size then tells whether it can be sent to the texts instead of moving them
    placed = written(sought.unionByName(seekers).groupBy(slot.alias("slot"), "node").agg(F.max("query").alias("query")))
    return placed.join(texts.select("node", "text"), "node").groupBy("slot").applyInArrow(_links_in_slot, "a bigint, b bigint")


def _possible_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of `pairs` (lead, node) that can be linked by their counts of shingles in parts of all hashes.

    What two counts differ by is the least that the sets differ by in that part.
    """
    counts = texts.select("node", "n", "parts")
    apart = F.aggregate(F.zip_with("parts", "lead_parts", lambda a, b: F.abs(a - b)), F.lit(0), lambda a, b: a + b)
    return (
        pairs.join(counts, "node")
        .join(counts.toDF("lead", "lead_n", "lead_parts"), "lead")
        .where(apart * (100 + PERCENT) <= (F.col("n") + F.col("lead_n")) * (100 - PERCENT))
        .select("lead", "node")
    )


def linked_components(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for every row of `docs` (doc_id, text).

    A component is all documents that chains of links reach; its id is the smallest doc_id among them. A
    document without words has no shingles and is a component of its own, as is one without any link. Equal
    texts are linked. Rows that repeat an id are judged each by its own text. Other columns aren't read.
    """
    content = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    source = docs.select("doc_id", content.alias("text"), digest.alias("digest"))
    copies = source.groupBy("digest").agg(F.first("text").alias("text"), F.min("doc_id").alias("doc_id"))
    counted = with_text_columns(copies, "text", "shingles", _COUNTS, _counts)
    distinct = written(counted.select("digest", "doc_id", "text", "shingles.*").withColumn("node", F.monotonically_increasing_id()))
    # a shingle stands in about 0.45 keys of 16 bytes
    slices = int((distinct.agg(F.sum("n")).first()[0] or 0) * 7 // SLICE_BYTES) + 1
    packed = distinct.where("n > 0").select("node", "text").mapInArrow(_packed_keys(slices), "slice bigint, keys binary, nodes binary")
    members = written(packed.groupBy("slice").applyInArrow(_met, "key bigint, node bigint"))
    leads = members.groupBy("key").agg(F.min("node").alias("lead"))
    meetings = written(members.join(leads, "key").select("lead", "node").distinct())
    met = written(meetings.select("node").distinct())
    texts = written(
        distinct.join(met, "node").select("node", "text", "n", "parts", F.octet_length("text").cast("long").alias("size"))
    )
    near = _possible_links(meetings.where("lead != node"), texts)
    asked = near.select("lead", F.col("lead").alias("node"), F.lit(True).alias("query")).distinct()
    links = saved(_links(written(near.withColumn("query", F.lit(False)).unionByName(asked)), texts))
    classes = connected_components(links)
    joined = (
        meetings.join(classes.withColumnRenamed("root", "own"), "node", "left")
        .join(classes.select(F.col("node").alias("lead"), F.col("root").alias("theirs")), "lead", "left")
        .select("lead", "node", (F.coalesce("own", "node") != F.coalesce("theirs", "lead")).alias("query"))
    )
    joined = written(joined)
    # two texts that meet have been compared already
    open_ones = joined.groupBy("lead").agg(F.max("query").alias("open"), F.count(F.lit(1)).alias("met")).where("open and met > 2")
    more = _links(joined.join(open_ones.select("lead"), "lead"), texts)
    classes = connected_components(links.union(more))
    labelled = written(distinct.select("digest", "doc_id", "n", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = labelled.join(labelled.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root")
    found = docs.select("doc_id", digest.alias("digest")).join(named.select("digest", "n", "component_id"), "digest")
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
