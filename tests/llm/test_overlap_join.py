"""Linked documents against a comparison of all pairs, and each step of the search by itself."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from texts import odd_texts, prose

from planwise.llm import overlap_join


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}


def plain_components(rows):
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        smallest[r] = min(doc_id, smallest.get(r, doc_id))
    return sorted((d, len(s), smallest[r]) for (d, _), s, r in zip(rows, sets, root, strict=True))


def edited(text, changes, pick):
    words = text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"changed{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones, short ones that differ by a word, chains of edits, and a shared passage."""
    pick = random.Random(5)
    texts = odd_texts()[:9]
    texts += [prose(k, 8 + k % 7) + tail for k in range(30) for tail in ("", " more", " more words")]
    for k in range(40):
        text = prose(k, 60 + 10 * k)
        for _ in range(5):
            texts.append(text)
            text = edited(text, pick.randrange(1, 2 + k // 6), pick)
    texts += [prose(700, 90) + " " + prose(k, 60) for k in range(800, 840)]
    order = pick.sample(range(1000), len(texts))
    return list(zip(order, texts, strict=True))


def test_components_are_those_of_all_pairs(spark, documents, rows):
    found = overlap_join.linked_components(documents(rows).repartition(5)).collect()
    assert sorted(map(tuple, found)) == plain_components(rows)


def test_large_meetings_are_searched_in_blocks(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_TEXT", 2000)
    monkeypatch.setattr(overlap_join, "SLICE_BYTES", 5000)
    monkeypatch.setattr(overlap_join, "CROWDED", 3)
    found = overlap_join.linked_components(documents(rows).repartition(3)).collect()
    assert sorted(map(tuple, found)) == plain_components(rows)


def test_no_documents(spark, documents):
    assert overlap_join.linked_components(documents([])).collect() == []


def test_linked_sets_share_a_key():
    pick = np.random.default_rng(3)
    sets, first = [], [0]
    for size in [*range(6, 60), *range(60, 900, 37)] * 3:
        common = pick.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        fewer = size * 85 // 100 + (size * 85 % 100 > 0)
        sets += [np.sort(common), np.sort(common[:fewer])]
        first += [first[-1] + size, first[-1] + size + fewer]
    keys, owner = overlap_join.range_keys(np.concatenate(sets), np.array(first))
    held = [set() for _ in sets]
    for key, i in zip(keys.tolist(), owner.tolist(), strict=True):
        held[i].add(key)
    assert all(a & b for a, b in zip(held[::2], held[1::2], strict=True))


def test_merge_counts_lists_that_hold_a_document():
    pick = random.Random(2)
    for _ in range(300):
        lists = [sorted(pick.sample(range(30), pick.randint(1, 20))) for _ in range(pick.randint(1, 8))]
        need = pick.randint(1, len(lists))
        counts = {d: sum(d in x for x in lists) for d in range(30)}
        assert overlap_join.on_lists(lists, need) == {d: n for d, n in counts.items() if n >= need}


def test_words_end_at_ascii_blanks_only():
    texts = pa.array(["A b\x1cc D\x85 É x", None, " \n", "a  B\x1cc d\x85 É x", "a b"])
    sets, first = overlap_join.shingle_sets(texts)
    assert np.diff(first).tolist() == [len(plain_set(t)) for t in texts.to_pylist()]
    assert sets[first[0] : first[1]].tolist() == sets[first[3] : first[4]].tolist()
    part, _ = overlap_join.shingle_sets(texts[3:])
    assert part.tolist() == sets[first[3] :].tolist()
