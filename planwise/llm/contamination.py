"""Finds benchmark items in documents with SimHash fingerprints of windows as long as the items.

All steps are DataFrame expressions:

1. A window of a document can only be similar to an item if they share a run of five words. Documents'
   runs are looked up among those of the items, which tells where a window may begin and how long it is.
2. Every such window gets a 64-bit SimHash of its words. Fingerprints are cut into four blocks of 16
   bits: of two fingerprints that differ in 11 bits or fewer, one block differs in two bits or fewer.
   Items are therefore listed under each value of a block within two bits of their own, and a window
   finds all items within the radius by its own four values.
   Fingerprints of similar windows can differ in more bits. A window therefore also finds the items with
   which it shares one of a few chosen shingles, as every item of the required similarity does.
3. What is found is compared by the exact similarity of weighted five-word shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwise.llm.checkpoints import written
from planwise.llm.text_arrays import free_name

#: Words in a shingle.
WIDTH = 5
#: Windows at least this similar to an item count as copies of it.
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 11

#: All numbers of 16 bits with at most two bits set.
_FLIPS = [0, *[1 << a for a in range(16)], *[1 << a | 1 << b for a in range(16) for b in range(a)]]


def _words(text: Column) -> Column:
    """The lower-case words between white space."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """The hash of each run of five words; none for fewer words. `words` is the name of a column."""
    run = ", ".join(f"get({words}, i + {k})" for k in range(WIDTH))
    return F.expr(f"transform(if(size({words}) < {WIDTH}, array(), sequence(0, size({words}) - {WIDTH})), i -> xxhash64({run}))")


def simhash(words: str) -> Column:
    """A 64-bit fingerprint: each bit is what most words' hashes have there. `words` is the name of a column."""
    return F.expr(
        f"""aggregate(sequence(0, 63), struct(0L as bits, transform({words}, w -> xxhash64(w)) as hashes), (s, k) -> struct(
            s.bits | if(2 * aggregate(s.hashes, 0, (n, h) -> n + getbit(h, k)) > size(s.hashes), shiftleft(1L, k), 0L) as bits,
            s.hashes as hashes), s -> s.bits)"""
    )


def _counted(shingles: str) -> Column:
    """Shingles numbered by how often they were there before, so that sets of them keep weights."""
    return F.expr(f"transform({shingles}, (s, i) -> struct(s, size(filter(slice({shingles}, 1, i), x -> x = s)) as n))")


def _keys(counted: str) -> Column:
    """The numbered shingles with the smallest hashes, so many that two sets of the required similarity share one.

    Similar sets have all but a fifth of each in common, so the smallest common one is among these in both.
    """
    return F.expr(f"slice(array_sort(transform({counted}, c -> xxhash64(c))), 1, size({counted}) - cast(ceil({SIMILARITY} * size({counted})) as int) + 1)")


def _keyed(rows: DataFrame, name: str, words: str) -> DataFrame:
    """The column `name` of `rows` with each `key` of its words."""
    shingles = rows.select(name, _shingles(words).alias("shingles")).select(name, _counted("shingles").alias("shingles"))
    return shingles.select(name, F.explode(_keys("shingles")).alias("key"))


def _blocks(fingerprint: Column) -> Column:
    """The four blocks of 16 bits, each with its place."""
    return F.array(*[F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(0xFFFF)) + (k << 16) for k in range(4)])


def similar_items(passages: DataFrame, items: DataFrame) -> DataFrame:
    """`passage`, `item_id` and `similarity` for all items close to a passage.

    `passages` has `passage` (words between single blanks), `items` has item_id and `item` (its words).
    """
    known = items.select("item_id", "item", simhash("item").alias("item_print"))
    listed = known.select("*", F.explode(_blocks(F.col("item_print"))).alias("own")).select(
        "*", F.explode(F.array(*map(F.lit, _FLIPS))).alias("flip")
    )
    listed = written(listed.select("item_id", "item_print", F.col("own").bitwiseXOR(F.col("flip").cast("long")).alias("block")))
    split = passages.select("passage", F.split("passage", " ").alias("words"))
    printed = split.select("passage", simhash("words").alias("print"))
    sharing = _keyed(split, "passage", "words").join(_keyed(items, "item_id", "item"), "key").select("passage", "item_id")
    close = (
        printed.select("*", F.explode(_blocks(F.col("print"))).alias("block"))
        .join(listed, "block")
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("passage", "item_id")
        .union(sharing)
        .distinct()
    )
    both = (
        close.join(known.select("item_id", "item"), "item_id")
        .withColumn("words", F.split("passage", " "))
        .select("passage", "item_id", _shingles("words").alias("a"), _shingles("item").alias("b"))
        .select("passage", "item_id", _counted("a").alias("a"), _counted("b").alias("b"))
        .withColumn("common", F.size(F.array_intersect("a", "b")))
    )
    similarity = F.col("common") / (F.size("a") + F.size("b") - F.col("common"))
    return both.select("passage", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`text_hash`, `item_id` and `similarity` for each text of `docs` and each item of `benchmark` in it.

    `docs` has a text, `benchmark` has item_id and text. `text_hash` is the text's `xxhash64`, and
    `similarity` that of the closest window. Items and texts of fewer than five words, null ones too, are
    in nothing and have nothing. Copies of a text have one row together. Other columns are not read.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("item")).where(F.size("item") >= WIDTH).distinct()
    runs = items.select(F.size("item").alias("size"), F.posexplode(_shingles("item")).alias("offset", "run"))
    runs = written(runs.select("run", "offset", "size").distinct())
    texts = docs.select(F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    windows = (
        texts.select("text_hash", F.posexplode(_shingles("words")).alias("at", "run"))
        .join(runs, "run")
        .select("text_hash", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size")
        .distinct()
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    )
    held = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(written(windows), "text_hash")
    cut = held.select("text_hash", _words(F.col("text")).alias("words"), "windows").select(
        "text_hash", F.explode(F.expr("transform(windows, w -> array_join(slice(words, w.start + 1, w.size), ' '))")).alias("passage")
    )
    cut = written(cut.distinct())
    found = written(similar_items(cut.select("passage").distinct(), items))
    return cut.join(found, "passage").groupBy("text_hash", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`doc_id`, `item_id` and `similarity` for each document and each benchmark item that it contains.

    See `contaminated` for what counts. Rows that repeat a document are listed as often as they are there.
    """
    found = contaminated(docs, benchmark)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, "text_hash").select("doc_id", "item_id", "similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, whose text contains no item of `benchmark`."""
    name = free_name(docs, "_hash")
    found = contaminated(docs, benchmark).select(F.col("text_hash").alias(name)).distinct()
    return docs.join(found, F.xxhash64("text") == F.col(name), "left_anti")
