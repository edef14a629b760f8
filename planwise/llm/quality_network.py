"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector; a word's context vector is the sum of
the random vectors of its neighbours over the whole corpus. Words share a fixed number of hash slots,
so the table of context vectors keeps its size however large the corpus is. Beside its spelling, each
word has a form (capitals, digits, attached symbols, length, repetition of the word before), which is
indexed in the same way. A document is the mean of its words' and forms' context vectors. A two-layer
network turns it into a probability, whose temperature is calibrated on rows it was not trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.checkpoints import saved
from planwise.llm.text_arrays import TextBlock, blocks, byte_class, mixed, owners, with_text_columns

#: Hash slots of words; one more set of slots holds the word forms.
WORD_SLOTS = 2048
FORM_SLOTS = 512
#: Length of context vectors.
DIMENSIONS = 24
#: Neighbours on each side that count as context.
REACH = 2
#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000

_CLASSES = [byte_class(bytes(range(65, 91))), byte_class(b"0123456789"), byte_class(b"#*$%&|<>"), byte_class(b"!?")]
_SLOTS = WORD_SLOTS + FORM_SLOTS


def _slots(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word slot and the form slot of each word, and each text's first word."""
    starts, ends, first = block.words()
    hashes = block.hashes(starts, ends)
    length = ends - starts
    form = np.minimum(length, 15).astype(np.int64) // 4
    for members in _CLASSES:
        total = np.concatenate([[0], np.cumsum(members[block.data], dtype=np.int64)])
        n = total[ends] - total[starts]
        form = form * 3 + np.where(n == 0, 0, np.where(2 * n < length, 1, 2))
    again = np.zeros(len(hashes), np.int64)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][first[:-1] < len(hashes)]] = 0
    form = form * 2 + again
    forms = WORD_SLOTS + (mixed(form.astype(np.uint64)) % np.uint64(FORM_SLOTS)).astype(np.int64)
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), forms, first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two dimensions of each slot's random vector, and their signs."""
    h = mixed(np.arange(1, _SLOTS * 2 + 1, dtype=np.uint64)).reshape(_SLOTS, 2)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where((h >> np.uint64(40)) & np.uint64(1), 1.0, -1.0)


def context_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """One context vector of length 1 for each slot, summed over all texts."""
    names = [f"v{k}" for k in range(DIMENSIONS)]

    def run(batches):
        where, sign = _index_vectors()
        total = np.zeros(_SLOTS * DIMENSIONS)
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                words, forms, first = _slots(TextBlock(batch.column(0).slice(a, b - a)))
                text_of = owners(first)
                for gap in range(1, REACH + 1):
                    same = text_of[gap:] == text_of[:-gap]
                    for slots in (words, forms):
                        left, right = slots[:-gap][same], slots[gap:][same]
                        for centre, near in ((left, right), (right, left)):
                            for k in range(2):
                                cells = centre * DIMENSIONS + where[near, k]
                                total += np.bincount(cells, sign[near, k], _SLOTS * DIMENSIONS)
        table = total.reshape(_SLOTS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c) for c in table[used].T]], names=["slot", *names])

    schema = ", ".join(["slot bigint", *[f"{n} double" for n in names]])
    rows = (
        docs.select(F.col(text)).mapInArrow(run, schema).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    )
    table = np.zeros((_SLOTS, DIMENSIONS))
    table[rows["slot"].to_numpy()] = rows[names].to_numpy()
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)


def with_vector(docs: DataFrame, text: str, name: str, table: np.ndarray) -> DataFrame:
    """doc_id and a struct with the pooled vector `v` of each whole text (zeros for one without words)."""

    def compute(texts: pa.Array) -> list:
        words, forms, first = _slots(TextBlock(texts))
        n = np.maximum(np.diff(first), 1)[:, None]
        pooled = []
        for slots in (words, forms):
            sums = np.vstack([np.zeros(DIMENSIONS), np.cumsum(table[slots], axis=0)])
            pooled.append((sums[first[1:]] - sums[first[:-1]]) / n)
        pooled.append(np.log1p(np.diff(first))[:, None] / 10)
        flat = np.hstack(pooled)
        at = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        return [pa.ListArray.from_arrays(at, pa.array(flat.ravel().astype(np.float32)))]

    schema = T.StructType([T.StructField("v", T.ArrayType(T.FloatType()))])
    return with_text_columns(docs, text, name, schema, compute, carry=["doc_id"])


@dataclass
class Network:
    """A two-layer network over standardised inputs, with its temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -60, 60)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Adam on the log loss of four fifths of the rows, then the temperature that suits the rest best.

    Without rows the network gives 0.5 for everything.
    """
    width = x.shape[1]
    rng = np.random.default_rng(seed)
    net = Network(np.zeros(width), np.ones(width), rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), 0.0)
    if not len(x):
        return net
    held = np.arange(len(x)) % 5 == 4
    held &= len(x) >= 5
    net.mean, net.scale = x[~held].mean(axis=0), x[~held].std(axis=0) + 1e-6
    z, t = (x[~held] - net.mean) / net.scale, y[~held].astype(float)
    state = {k: [0.0, 0.0] for k in ("w1", "b1", "w2", "b2")}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(z))
        for rows in np.array_split(order, max(1, len(z) // 256)):
            step += 1
            h = np.tanh(z[rows] @ net.w1 + net.b1)
            error = 1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -60, 60))) - t[rows]
            back = error[:, None] * net.w2 * (1 - h * h)
            n = len(rows)
            grads = {"w1": z[rows].T @ back / n + 1e-4 * net.w1, "b1": back.mean(axis=0), "w2": h.T @ error / n + 1e-4 * net.w2, "b2": error.mean()}
            for k, g in grads.items():
                m = state[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                setattr(net, k, getattr(net, k) - 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8))
    if held.any():
        logits, t = net.logits(x[held]), y[held]

        def loss(temperature: float) -> float:
            return float(np.logaddexp(0, np.where(t == 1, -logits, logits) / temperature).mean())

        net.temperature = min(np.geomspace(0.25, 16, 49), key=loss)
    return net


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", limit: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and `score`, the probability that a document is good, for every row of `docs`.

    `labels` (doc_id, quality 0 or 1) holds the rows to learn from; at most `limit` of them, those with
    the smallest hash of doc_id, are used. Rows with nulls in `labels` are left out. A null text scores
    like an empty one. Other columns of `docs` are not read.
    """
    source = docs.select("doc_id", F.col(text).alias("text"))
    pooled = saved(with_vector(source, "text", "pooled", context_vectors(source, "text")))
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (
        pooled.select("doc_id", F.col("pooled.v").alias("v"))
        .join(marked, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "v")
        .limit(limit)
        .toPandas()
    )
    width = 2 * DIMENSIONS + 1
    x = np.stack(rows["v"].to_list()).astype(float) if len(rows) else np.zeros((0, width))
    net = fit_network(x, rows["quality"].to_numpy())

    def run(batches):
        for batch in batches:
            v = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.probability(v))], names=["doc_id", "score"])

    schema = T.StructType([source.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return pooled.select("doc_id", F.col("pooled.v")).mapInArrow(run, schema)
