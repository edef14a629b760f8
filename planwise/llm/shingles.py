"""Weighted five-word shingles of texts, and how similar two texts are by them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from planwise.llm.text_arrays import TextBlock, mixed

#: Words in a shingle.
WIDTH = 5
#: Bits of a shingle's hash; the other bits of a number hold the text that it belongs to.
HASH_BITS = 47
_MASK = np.uint64((1 << HASH_BITS) - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some texts, and how often each is in its text.

    A shingle is its text's index and its hash in one number; the numbers ascend. A text of one to four
    words is one shingle; a text without words, or a null one, has none.
    """
    block = TextBlock(texts)
    starts, ends, first = block.words()
    hashes = block.hashes(starts, ends)
    words = np.diff(first)
    counts = np.where(words == 0, 0, np.maximum(words - WIDTH + 1, 1))
    owner = np.repeat(np.arange(block.size), counts)
    offsets = np.concatenate([[0], np.cumsum(counts)])[:-1]
    at = np.arange(len(owner)) + np.repeat(first[:-1] - offsets, counts)
    total = np.zeros(len(at), np.uint64)
    if (words[words > 0] >= WIDTH).all():
        for k in range(WIDTH):
            total = total * _FACTOR + hashes[at + k]
    else:
        last = first[1:][owner]
        for k in range(WIDTH):
            inside = at + k < last
            total[inside] = total[inside] * _FACTOR + hashes[at[inside] + k]
    keys = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | mixed(total) & _MASK)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.diff(np.append(new, len(keys)))


def owners_of(shingles: np.ndarray) -> np.ndarray:
    """The index of the text that each shingle belongs to."""
    return (shingles >> np.uint64(HASH_BITS)).astype(np.int64)


def hashes_of(shingles: np.ndarray) -> np.ndarray:
    """The hash of each shingle, the same in every text."""
    return shingles & _MASK


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each text on the left to the one beside it on the right.

    It is the sum of the smaller weights over the sum of the larger ones; 0 if neither text has words.
    """
    a, wa = weighted_shingles(left)
    b, wb = weighted_shingles(right)
    both, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount(owners_of(both), np.minimum(wa[at], wb[bt]), len(left))
    total = np.bincount(owners_of(a), wa, len(left)) + np.bincount(owners_of(b), wb, len(left)) - common
    return common / np.maximum(total, 1)
