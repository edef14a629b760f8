"""The corpus jobs against plain Python versions, over a small folder with odd rows."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from planwise.llm import byte_pairs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(doc_id, n):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n


def grouped(rows, *columns):
    """Rows by doc_id; a repeated id has several."""
    out = collections.defaultdict(list)
    for r in rows:
        out[r["doc_id"]].append(tuple(r[c] for c in columns))
    return {k: sorted(v, key=repr) for k, v in out.items()}


def expected(rows, compute):
    out = collections.defaultdict(list)
    for i, t in rows:
        out[i].append(compute(i, t))
    return {k: sorted(v, key=repr) for k, v in out.items()}


def test_tokens_are_those_of_tiktoken(spark, corpus):
    folder, rows = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def plain(_, text):
        ids = library.encode_ordinary(text or "")
        return len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    found = queries.token_digests(spark, folder).collect()
    assert grouped(found, "n_tokens", "ids_sha256", "decoded_sha256") == expected(rows, plain)


def test_quality_counts_are_those_of_plain_loops(spark, corpus):
    folder, rows = corpus

    def plain(_, text):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        triples = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(again), failed

    found = queries.quality_verdicts(spark, folder).collect()
    assert grouped(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected(rows, plain)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[k] for k in range(100, 400)) and not any(kept[k] for k in range(400, 500))
    assert not any(r["kept"] for r in found if r["base_failed"])


def test_held_out_documents_are_scored_by_quality(spark, corpus):
    folder, rows = corpus
    found = queries.quality_scores(spark, folder).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) and r["predicted"] == int(r["score"] >= 0.7) for r in found)
    tested = [(r["doc_id"] < 400, r["score"]) for r in found if r["held_out"] and r["doc_id"] >= 100]
    assert sum(good == (s >= 0.5) for good, s in tested) >= 0.95 * len(tested) > 50


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark, corpus):
    folder, rows = corpus
    found = queries.document_shards(spark, folder).collect()
    assert grouped(found, "size", "text_crc32") == expected(rows, lambda _, t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())))
    slots = collections.defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], queries.SHARDS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(queries.SHARDS))
    assert 0 < sum(r["grown_shard"] == queries.SHARDS for r in found) < len(found) / 6
