"""Removes passages of several lines that repeat across documents.

A line ends at a line break or after a punctuation mark, since the same passage is often wrapped in
another way. A hash that rolls over the hashes of lines tells where chunks begin: at a line whose chunk has
a smaller hash than that of the line before or after. So boundaries depend on the nearby lines alone, and
two documents with a common passage cut it alike, wherever it stands, once it has room for two chunks.

Chunks that several documents have are found by their hashes. What is removed is decided by bytes: a
document's chunk has to equal that of the document which keeps it, and the lines around it go as well as
far as they are equal. A document never loses lines of a chunk that it keeps for others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.checkpoints import written
from planwise.llm.text_arrays import TextBlock, blocks, byte_class, free_name, mixed, with_text_columns

#: Words that a chunk needs, besides two lines, so that chance repetitions stay.
LEAST_WORDS = 10

_STOP = byte_class(b".,;:!?")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Lines:
    """The lines of a block of texts, and the chunks that they form."""

    def __init__(self, texts: pa.Array):
        self.block = block = TextBlock(texts)
        data = block.data
        stops = data == 10
        stops[1:] |= (data[1:] == 32) & _STOP[data[:-1]]
        breaks = np.flatnonzero(stops)
        #: Each line's first byte, the end of its content, and the next line's first byte.
        self.starts = np.union1d(breaks + 1, block.offsets[:-1]).astype(np.int64)
        self.starts = self.starts[self.starts < len(data)]
        self.next = np.append(self.starts[1:], len(data))[: len(self.starts)]
        self.ends = self.next - stops[self.next - 1]
        self.first = np.searchsorted(self.starts, block.offsets)
        words = np.searchsorted(block.words()[0], np.append(self.starts, len(data)))
        n = np.arange(len(self.starts))
        last = np.repeat(self.first[1:], np.diff(self.first))
        until = np.maximum(n + 2, np.searchsorted(words, words[:-1] + LEAST_WORDS))
        #: The line after each line's chunk, and whether the text has enough lines for the chunk.
        self.until = np.minimum(until, last)
        self.whole = until <= last
        flat = data.copy()
        flat[self.next[self.ends < self.next] - 1] = 10
        #: The texts with a line break after each line, whatever ended it.
        self.flat = flat.tobytes()

    def hashes(self) -> np.ndarray:
        """A hash of each chunk, at the line where it begins; 0 at lines where none does."""
        n = len(self.starts)
        powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, f, np.uint64)), dtype=np.uint64) for f in (_FACTOR, _INVERSE))
        total = np.append(np.uint64(0), np.cumsum(self.block.hashes(self.starts, self.ends) * powers[:n], dtype=np.uint64))
        rolled = mixed((total[self.until] - total[:-1]) * inverse[:n])
        # Neighbours in the same text that could begin a chunk too; a line without any begins one.
        inner = np.ones(n + 1, bool)
        inner[self.first] = False
        pair = inner[1:-1] & self.whole[:-1] & self.whole[1:]
        alone, least = np.ones(n, bool), np.zeros(n, bool)
        alone[:-1] &= ~pair
        alone[1:] &= ~pair
        least[:-1] |= pair & (rolled[:-1] <= rolled[1:])
        least[1:] |= pair & (rolled[1:] <= rolled[:-1])
        return np.where(self.whole & (alone | least), rolled, np.uint64(0)).astype(np.int64)

    def content(self, start: int, end: int) -> bytes:
        """The lines from `start` to before `end`, with line breaks between them."""
        return self.flat[self.starts[start] : self.ends[end - 1]] if start < end else b""


def chunk_hashes(texts: pa.Array) -> list[pa.Array]:
    """The hashes of each text's chunks that can be looked for, each once."""
    lines = Lines(texts)
    hashes = lines.hashes()
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.first))[hashes != 0]
    hashes = hashes[hashes != 0]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(at), pa.array(hashes[new]))]


_HASHES = T.StructType([T.StructField("chunks", T.ArrayType(T.LongType()))])


def _kept_passages(texts: pa.Array, wanted: list[list[int]]) -> list[list[tuple]]:
    """For each text the wanted chunks: hash, the line before, their lines, and the lines after.

    Around a chunk stand as many lines as a common passage can have there without another chunk.
    """
    lines = Lines(texts)
    hashes = lines.hashes()
    begins = np.flatnonzero(hashes)
    cuts = np.searchsorted(begins, lines.first)
    out = []
    for k, some in enumerate(wanted):
        left, found, last = set(some), [], lines.first[k + 1] - 1
        here = begins[cuts[k] : cuts[k + 1]]
        for c, h in zip(here.tolist(), hashes[here].tolist(), strict=True):
            if h in left:
                left.remove(h)
                end = lines.until[c]
                before = lines.content(c - 1, c) if c > lines.first[k] and not hashes[c - 1] else b""
                after = lines.content(end, lines.until[min(c + (1 if hashes[c + 1] else 2), last)])
                found.append((h, before, lines.content(c, end), after))
        out.append(found)
    return out


def _without(lines: Lines, hashes: np.ndarray, k: int, passages: dict[int, tuple]) -> tuple[bytes, int]:
    """Text number k without the passages that equal the given ones, and how many lines went.

    A passage of None is one that this text keeps for others.
    """
    top, end = int(lines.first[k]), int(lines.first[k + 1])
    gone, kept = np.zeros(end - top, bool), np.zeros(end - top, bool)
    begins = np.flatnonzero(hashes[top:end]) + top
    for c, h in zip(begins.tolist(), hashes[begins].tolist(), strict=True):
        if h not in passages:
            continue
        before, inside, after = passages[h]
        at = int(lines.until[c])
        if inside is None:
            kept[c - top : at - top] = True
            continue
        if lines.content(c, at) != inside:
            continue
        gone[c - top : at - top] = True
        if before and c > top and lines.content(c - 1, c) == before:
            gone[c - 1 - top] = True
        for line in after.split(b"\n"):
            if at >= end or not line or lines.content(at, at + 1) != line:
                break
            gone[at - top] = True
            at += 1
    gone &= ~kept
    # Runs of lines that stay, each copied at once.
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]))) + top
    data, until = lines.block.data, np.append(lines.starts, len(lines.block.data))
    return b"".join(data[until[a] : until[b]].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)), int(gone.sum())


def _key(text: Column) -> Column:
    """Which document a row belongs to; one without an id stands for itself."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))


def without_repeated_lines(docs: DataFrame, removed: str = "removed_lines") -> DataFrame:
    """`docs` (doc_id, text and any others) without passages that another document has too.

    A chunk of lines stays whole in the document with the smallest doc_id and goes from all others;
    repetitions inside one document stay. Of a long passage that several documents have in part, the
    chunks may stay in different ones. Rows that repeat an id count as one document. `removed` is the number of
    lines that went; a column of that name is replaced. Null texts stay null, and a text may become empty.
    """
    columns = [c for c in docs.columns if c != removed]
    docs = docs.select(columns)
    keyed = docs.select(_key(F.col("text")).alias("key"), "text")
    marks = written(with_text_columns(keyed, "text", "found", _HASHES, chunk_hashes, carry=["key"]))
    chunks = marks.select("key", F.explode("found.chunks").alias("chunk"))
    repeated = written(
        chunks.groupBy("chunk").agg(F.min("key").alias("keeper"), F.max("key").alias("last")).where("keeper < last").select("chunk", "keeper")
    )

    def keep(batches):
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                part = batch.slice(a, b - a)
                found = [p for some in _kept_passages(part.column(0), part.column(1).to_pylist()) for p in some]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], t) for k, t in enumerate([pa.int64(), *[pa.binary()] * 3])], names=names)

    names = ["chunk", "before", "inside", "after"]
    keepers = repeated.groupBy(F.col("keeper").alias("key")).agg(F.collect_list("chunk").alias("wanted"))
    passages = (
        keyed.join(keepers, "key").select("text", "wanted").mapInArrow(keep, "chunk bigint, before binary, inside binary, after binary").dropDuplicates(["chunk"])
    )
    losers = chunks.join(repeated, "chunk").where("key != keeper").select("key", "chunk")
    lost = losers.join(written(passages), "chunk").unionByName(repeated.select(F.col("keeper").alias("key"), "chunk"), allowMissingColumns=True)
    lost = lost.groupBy("key").agg(F.collect_list(F.struct(*names)).alias("passages"), F.count("inside").alias("n")).where("n > 0").drop("n")

    text_at, out = columns.index("text"), T.StructType([*docs.schema, T.StructField(removed, T.LongType())])

    def cut(batches):
        for batch in batches:
            for a, b in blocks(batch.column(text_at)):
                part = batch.slice(a, b - a)
                texts, counts = part.column(text_at), np.zeros(len(part), np.int64)
                hit = np.flatnonzero(part.column(len(columns)).is_valid().to_numpy(zero_copy_only=False) & texts.is_valid().to_numpy(zero_copy_only=False))
                if len(hit):
                    lines = Lines(texts.take(pa.array(hit)))
                    hashes, changed = lines.hashes(), texts.to_pylist()
                    for k, (row, some) in enumerate(zip(hit, part.column(len(columns)).take(pa.array(hit)).to_pylist(), strict=True)):
                        text, counts[row] = _without(lines, hashes, k, {p["chunk"]: (p["before"], p["inside"], p["after"]) for p in some})
                        changed[row] = text.decode()
                    texts = pa.array(changed, texts.type)
                arrays = part.columns[: len(columns)]
                arrays[text_at] = texts
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts)], names=out.names)

    key, passages = free_name(docs, "_key"), free_name(docs, "_passages")
    return docs.withColumn(key, _key(F.col("text"))).join(lost.toDF(key, passages), key, "left").drop(key).mapInArrow(cut, out)
