"""The language of web pages: Bayes' rule over text, declared language, address suffix and host.

The text's likelihood comes from byte trigrams of texts in known languages. What a site usually writes
is a prior that is smoothed in steps: all pages, then the address suffix (``fr`` of ``example.fr``), then
the host, each step leaning on the one before as long as it has few pages. How often pages in a language
declare it, or another one, is counted from the pages themselves.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planwise.llm.checkpoints import saved
from planwise.llm.text_arrays import TextBlock, blocks, owners, windows, with_text_columns

#: Hash slots of byte trigrams.
SLOTS = 1 << 13
#: Trigrams of one text count as at most this many independent ones.
EVIDENCE = 40.0
#: Pages that a host or suffix needs to outweigh what it leans on.
LEANING = 5.0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every byte trigram, and each text's first one."""
    block = TextBlock(texts, lower=True)
    hashes, first = windows(block.data.astype(np.uint64), block.offsets, 3)
    return (hashes % np.uint64(SLOTS)).astype(np.int64), first


def trigram_profiles(docs: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray]:
    """The languages of `docs`, sorted, and the log probability of each trigram slot in each of them.

    Texts without a language are left out. The table grows with the number of languages only.
    """

    def run(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                slots, first = _trigrams(batch.column(0).slice(a, b - a))
                names = batch.column(1).slice(a, b - a).dictionary_encode()
                cells = np.repeat(names.indices.to_numpy(zero_copy_only=False), np.diff(first)) * SLOTS + slots
                for name, n in zip(names.dictionary.to_pylist(), np.bincount(cells, minlength=len(names.dictionary) * SLOTS).reshape(-1, SLOTS), strict=True):
                    total[name] = total.get(name, 0) + n
        for name, n in total.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slots), pa.string()), pa.array(slots), pa.array(n[slots])], names=["lang", "slot", "n"])

    rows = (
        docs.where(F.col(lang).isNotNull())
        .select(text, lang)
        .mapInArrow(run, "lang string, slot bigint, n bigint")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), SLOTS), 0.5)
    counts[np.searchsorted(languages, rows["lang"].to_numpy(str)) if len(rows) else [], rows["slot"].to_numpy(int)] += rows["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, navigation and tags."""
    hidden = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(hidden, r"<[^>]*>", " ")


def _normalised(values: list[Column]) -> list[Column]:
    total = reduce(Column.__add__, values)
    return [v / total for v in values]


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, host, `declared` language, `text_lang`, and the most probable `lang` with its `probability`.

    `pages` has page_id, url and html; `docs` has texts with their lang. Null or malformed addresses
    share one empty host; an unknown or missing declaration is a value of its own; a page without text
    is judged by the rest. Of equally probable languages the first in the alphabet is taken. Without
    any text in a known language, `lang` is null. Other columns of `pages` are not read.
    """
    languages, table = trigram_profiles(docs, "text", "lang")
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    source = pages.select("page_id", host.alias("host"), declared.alias("declared"), visible_text(F.col("html")).alias("text"))
    if not languages:
        return source.select("page_id", "host", "declared", *[F.lit(None).cast(t).alias(n) for n, t in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))])

    def compute(texts: pa.Array) -> list:
        slots, first = _trigrams(texts)
        sums = np.zeros((len(first) - 1, len(languages)))
        for k, row in enumerate(table):
            sums[:, k] = np.bincount(owners(first), row[slots], len(first) - 1)
        n = np.maximum(np.diff(first), 1)[:, None]
        logs = sums / n * np.minimum(n, EVIDENCE)
        likely = np.exp(logs - logs.max(axis=1, keepdims=True))
        return list((likely / likely.sum(axis=1, keepdims=True)).T)

    fields = [f"p{k}" for k in range(len(languages))]
    schema = T.StructType([T.StructField(f, T.DoubleType()) for f in fields])
    judged = saved(
        with_text_columns(source, "text", "by_text", schema, compute, ["page_id", "host", "declared"])
        .select("page_id", "host", F.substring_index("host", ".", -1).alias("suffix"), "declared", "by_text.*")
    )
    known = F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("")

    def sums(*by: Column | str) -> DataFrame:
        return judged.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s_{f}") for f in fields])

    said = {r["known"]: np.array([r[f"s_{f}"] for f in fields]) for r in sums(known.alias("known")).collect()}
    total = sum(said.values(), np.zeros(len(fields)))
    everywhere = (total + 1) / (total.sum() + len(fields))
    # a language's pages declare it with some thousandths of doubt, whatever the counts say
    chance = {
        d: [float(x) for x in (n + np.where(np.array(languages) == d, 10.0, 0.1)) / (total + 10)] for d, n in said.items()
    }
    suffixes = sums("suffix").select("suffix", *[((F.col(f"s_{f}") + LEANING * float(e)) / (F.col("n") + LEANING)).alias(f"x_{f}") for f, e in zip(fields, everywhere, strict=True)])
    joined = judged.join(sums("host"), "host").join(suffixes, "suffix")
    scores = []
    for k, f in enumerate(fields):
        # the page itself is taken out of what its host tells
        prior = (F.greatest(F.col(f"s_{f}") - F.col(f), F.lit(0.0)) + LEANING * F.col(f"x_{f}")) / (F.col("n") - 1 + LEANING)
        by_declaration = reduce(lambda c, d: c.when(known == d, F.lit(chance[d][k])), chance, F.when(F.lit(False), F.lit(0.0)))
        scores.append((F.col(f) + 1e-12) * prior * by_declaration)

    def first_best(values: list[Column]) -> Column:
        return F.element_at(F.array(*map(F.lit, languages)), F.array_position(F.array(*values), F.greatest(*values) if len(values) > 1 else values[0]).cast("int"))

    out = joined.select("page_id", "host", "declared", first_best([F.col(f) for f in fields]).alias("text_lang"), F.array(*_normalised(scores)).alias("q"))
    return out.select(
        "page_id", "host", "declared", "text_lang",
        F.element_at(F.array(*map(F.lit, languages)), F.array_position("q", F.array_max("q")).cast("int")).alias("lang"),
        F.array_max("q").alias("probability"),
    )
