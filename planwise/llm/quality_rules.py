"""Decision lists for document quality, learned from labelled statistics.

Sequential covering grows one rule at a time, a conjunction of thresholds that separates poor
documents from good ones on two thirds of the labelled rows, and prunes it on the last third. Rules
that stay precise there enter the list, and the rows they cover leave the training set. The finished
list is an ordinary Spark ``CASE`` expression that anybody can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.text_arrays import SEPARATORS, TextBlock, byte_class, free_name, owners, windows, with_text_columns

#: Most labelled documents that the rules are learned from.
TRAINING_ROWS = 20_000
#: Share of poor documents among those a rule covers, on rows it was not grown on.
MIN_PRECISION = 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks"]
STATISTICS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

_SEPARATOR = byte_class(SEPARATORS)
_SYMBOL = byte_class(b"#*$%&|<>")
_UPPER = byte_class(bytes(range(65, 91)))
_DIGIT = byte_class(b"0123456789")
_MARK = byte_class(b"!?")
_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is its key found twice or more in its text; is it there before this item."""
    order = np.lexsort((keys, texts))
    k, t = keys[order], texts[order]
    same = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """The `COUNTS` of each text."""
    block = TextBlock(texts)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    inside = ~_SEPARATOR[block.data]

    line_start, line_end, line_first = block.lines()
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = owners(line_first)[filled]
    _, later = _repeated(block.hashes(line_start[filled], line_end[filled]), line_text)

    triples, triple_first = windows(block.hashes(starts, ends), first, 3)
    twice, _ = _repeated(triples, owners(triple_first))
    at = np.flatnonzero(twice)
    at = at + np.repeat(first[:-1] - triple_first[:-1], np.diff(triple_first))[at]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at + k] = True
    return [
        n_words,
        block.count(inside & ~_CONTINUATION[block.data]),
        block.count(_SYMBOL[block.data]),
        np.bincount(line_text[later], minlength=block.size),
        np.bincount(owners(first)[covered], minlength=block.size),
        block.count(_UPPER[block.data]),
        block.count(_DIGIT[block.data]),
        block.count(_MARK[block.data]),
    ]


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics", carry: list[str] | None = None) -> DataFrame:
    """`docs` with a struct of `COUNTS` over each whole text; a null text counts as an empty one."""
    return with_text_columns(docs, text, name, STATISTICS, text_statistics, carry)


def features(statistics: Column) -> dict[str, Column]:
    """What the rules compare with thresholds: shares that do not depend on a document's length."""
    words = F.greatest(statistics["n_words"], F.lit(1))
    chars = F.greatest(statistics["word_chars"], F.lit(1))
    return {
        "symbols_per_word": statistics["n_symbols"] / words,
        "marks_per_word": statistics["n_marks"] / words,
        "upper_share": statistics["n_upper"] / chars,
        "digit_share": statistics["n_digits"] / chars,
        "repeat_share": statistics["n_repeat_words"] / words,
        "dup_lines_per_word": statistics["n_dup_lines"] / words,
        "chars_per_word": statistics["word_chars"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """`feature` >= `threshold` if `above`, else `feature` < `threshold`."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _covers(rule: Rule, names: list[str], x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        v = x[:, names.index(c.feature)]
        hit &= (v >= c.threshold) if c.above else (v < c.threshold)
    return hit


def _best_condition(names: list[str], x: np.ndarray, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain for poor documents among the rows given."""
    p, n = poor.sum(), len(poor)
    best: tuple[float, Condition | None] = (1e-9, None)
    if not p or p == n:
        return best
    for j, name in enumerate(names):
        order = np.argsort(x[:, j], kind="stable")
        v, hits = x[order, j], np.cumsum(poor[order])
        cut = np.flatnonzero(v[1:] > v[:-1]) + 1
        for above in (True, False):
            pos = p - hits[cut - 1] if above else hits[cut - 1]
            size = n - cut if above else cut
            gain = pos * (np.log2(np.maximum(pos, 1e-9) / size) - np.log2(p / n))
            if len(gain) and gain.max() > best[0]:
                at = cut[gain.argmax()]
                best = (float(gain.max()), Condition(name, above, float((v[at - 1] + v[at]) / 2)))
    return best


def learn_rules(names: list[str], x: np.ndarray, poor: np.ndarray, max_rules: int = 16, max_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules, each of which marks documents as poor.

    Without labelled rows, or with rows of one class only, the list is empty.
    """
    rules: list[Rule] = []
    held = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    while len(rules) < max_rules and poor[left & ~held].any():
        grow = left & ~held
        rule: Rule = ()
        while len(rule) < max_conditions:
            rows = grow & _covers(rule, names, x)
            _, condition = _best_condition(names, x[rows], poor[rows])
            if condition is None:
                break
            rule = (*rule, condition)
        test = left & held

        def precision(r: Rule) -> tuple[float, int]:
            hit = test & _covers(r, names, x)
            return (poor[hit].sum() / hit.sum() if hit.any() else 0.0), -len(r)

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=precision)
        if precision(rule)[0] < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, names, x)
    return rules


def rule_expression(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The number of the first rule that covers a row, from 1; 0 if none does."""
    out = None
    for number, rule in enumerate(rules, 1):
        test = F.lit(True)
        for c in rule:
            test = test & ((values[c.feature] >= c.threshold) if c.above else (values[c.feature] < c.threshold))
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(0) if out is None else out.otherwise(0)


def fit_rules(measured: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> list[Rule]:
    """Rules learned from at most `limit` rows of `measured` (doc_id, statistics) that `labels` covers.

    `labels` has doc_id and quality, 1 for good and 0 for poor; rows with nulls are left out. The rows
    are those with the smallest hash of doc_id, so a rerun learns the same rules.
    """
    values = features(F.col("statistics"))
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (
        measured.select("doc_id", *[v.alias(n) for n, v in values.items()])
        .join(marked, "doc_id")
        .orderBy(F.xxhash64("doc_id"), *values)
        .limit(limit)
        .toPandas()
    )
    return learn_rules(list(values), rows[list(values)].to_numpy(float), rows["quality"].to_numpy() == 0)


def base_failure(statistics: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word runs."""
    return (statistics["n_words"] < 50) | (100 * statistics["n_repeat_words"] > 50 * statistics["n_words"])


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """`measured` (with `statistics`) and its verdict: `base_failed`, the `rule` that fired (0: none), `kept`."""
    s = F.col("statistics")
    return (
        measured.withColumn("base_failed", base_failure(s))
        .withColumn("rule", rule_expression(rules, features(s)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, that the fixed limits and the learned rules keep.

    The rules are learned from those documents that `labels` covers. Null texts count as empty and go.
    """
    known = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    rules = fit_rules(with_statistics(known, carry=["doc_id"]), labels)
    name = free_name(docs, "_statistics")
    measured = with_statistics(docs, name=name)
    s = F.col(name)
    return measured.where(~base_failure(s) & (rule_expression(rules, features(s)) == 0)).drop(name)
