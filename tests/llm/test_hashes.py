"""Texts whose polynomial hashes would be equal are told apart."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from planwise.llm import byte_pairs, quality_rules
from planwise.llm.text_arrays import TextBlock


@pytest.fixture(scope="module")
def twins():
    """A word of `a` and `b` that repeats no pattern three times (the Thue-Morse word), and the one with both swapped."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_ranges_are_hashed_alike_wherever_they_stand():
    pick = np.random.default_rng(2)
    data = "".join(map(chr, pick.integers(97, 100, 600_000)))
    block = TextBlock(pa.array([data, data[5000:400_000]]))
    starts = pick.integers(5000, 390_000, 500)
    ends = starts + pick.choice([0, 1, 7, 256, 257, 3000], 500)
    assert (block.hashes(starts, ends) == block.hashes(starts + 595_000, ends + 595_000)).all()
    whole = [data[a:b] for a, b in zip(starts, ends, strict=True)]
    assert len(set(whole)) == len(set(block.hashes(starts, ends).tolist()))


def test_twins_are_two_tokens_sequences(twins):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, first = byte_pairs.BytePairs(ranks).encode_texts(pa.array(twins))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t) for t in twins]


def test_twins_are_no_repeats(spark, documents, twins):
    a, b = twins
    texts = [f"{a}\n{b}", f"{a}\n{a}", f"x {a} y x {b} y", f"x {a} y x {a} y"]
    found = quality_rules.with_statistics(documents(list(enumerate(texts)))).orderBy("doc_id").select("statistics.n_dup_lines", "statistics.n_repeat_words")
    assert [tuple(r) for r in found.collect()] == [(0, 0), (1, 0), (0, 0), (0, 6)]
