"""Byte-level BPE with a segment tree per piece of text, for many pieces at once.

A segment tree over a piece's byte positions keeps, in its root, the lowest rank of all neighbouring
pairs and the leftmost place that has it. A merge changes one pair's token and the ranks of the two
pairs beside it, so it costs a logarithmic number of node updates instead of a new scan of the piece.
Pieces of similar length are merged side by side in numpy, and each distinct piece of a block of texts
is encoded once.
"""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from planwise.llm.text_arrays import SEPARATORS, TextBlock, byte_class, with_text_columns

#: How the rank files' vocabularies split a text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces up to this length are merged side by side, longer ones each on their own.
SIDE_BY_SIDE = 256
#: Distinct stretches of text whose ids a worker remembers before it starts anew.
REMEMBERED = 1 << 20

_NONE = np.int64(1 << 62)
_SPACE = byte_class(SEPARATORS)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank per line) and their ids."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return {base64.b64decode(a): int(b) for a, b in (line.value.split() for line in lines if line.value.strip())}


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places of ASCII white space after a character that is surely none, in Unicode's sense either."""
    space = _SPACE[data]
    last, second, third = (np.concatenate([np.zeros(k, np.uint8), data[:-k]])[: len(data)] for k in (1, 2, 3))
    doubtful = (last < 33) | ((last >= 128) & ((second == 0xC2) | (third >= 0xE1) & (third <= 0xE3)))
    return np.flatnonzero(space & ~doubtful)


class BytePairs:
    """Encodes and decodes with the vocabulary of a rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of ids whose bytes together are a token, sorted, and that token."""
        found = {}
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                a, b = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if a is not None and b is not None:
                    found[a << 32 | b] = rank
        keys = np.fromiter(found, np.int64, len(found))
        order = np.argsort(keys)
        return keys[order], np.fromiter(found.values(), np.int64, len(found))[order]

    @cached_property
    def _joined(self) -> dict[int, int]:
        return dict(zip(*(x.tolist() for x in self._pairs), strict=True))

    @cached_property
    def _texts(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            out[rank] = token
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of ids merges into, or a rank beyond all others."""
        keys, merged = self._pairs
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[at] == pair) & (left >= 0) & (right >= 0), merged[at], _NONE)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merges rows of ids, padded with -1; places that were merged away become -1 too."""
        rows, width = ids.shape
        out = ids.copy()
        place = np.arange(width)
        after = np.broadcast_to(place + 1, ids.shape).copy()
        before = np.broadcast_to(place - 1, ids.shape).copy()
        shift = np.int64(width.bit_length())
        # a node holds rank and place in one number, so that the minimum is the leftmost lowest rank
        tree = np.full((rows, 2 * width), _NONE)
        if width > 1:
            rank = self._rank(ids[:, :-1], ids[:, 1:])
            tree[:, width : 2 * width - 1] = np.where(rank < _NONE, rank << shift | place[:-1], _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        alive = np.arange(rows)
        while True:
            root = tree[alive, 1]
            going = root < _NONE
            alive, root = alive[going], root[going]
            if not len(alive):
                return out
            at = root & ((1 << shift) - 1)
            gone = after[alive, at]
            new = root >> shift
            out[alive, at], out[alive, gone] = new, -1
            right = after[alive, gone]
            after[alive, at] = right
            inside = right < width
            before[alive[inside], right[inside]] = at[inside]
            left = before[alive, at]
            right_id = np.where(inside, out[alive, np.minimum(right, width - 1)], -1)
            left_id = np.where(left >= 0, out[alive, np.maximum(left, 0)], -1)
            pair = self._rank(new, right_id)
            self._update(tree, alive, at, np.where(pair < _NONE, pair << shift | at, _NONE))
            self._update(tree, alive, gone, np.full(len(alive), _NONE))
            has = left >= 0
            pair = self._rank(left_id[has], new[has])
            self._update(tree, alive[has], left[has], np.where(pair < _NONE, pair << shift | left[has], _NONE))

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
        """Sets one leaf of each row's tree and the nodes above it."""
        node = place + tree.shape[1] // 2
        tree[rows, node] = value
        for _ in range((tree.shape[1] // 2).bit_length() - 1):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one long piece, whose single merges are too small for numpy."""
        joined, size, none = self._joined, len(ids), int(_NONE)
        width, shift = 1 << (size - 1).bit_length(), size.bit_length()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        tree = [none] * (2 * width)

        def leaf(left: int) -> int:
            right = after[left] if left >= 0 else size
            rank = joined.get(ids[left] << 32 | ids[right]) if right < size else None
            return none if rank is None else rank << shift | left

        tree[width : width + size] = map(leaf, range(size))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            at, rank = tree[1] & ((1 << shift) - 1), tree[1] >> shift
            gone = after[at]
            ids[at], ids[gone], after[at] = rank, -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            for place, value in ((gone, none), (at, leaf(at)), (before[at], leaf(before[at]))):
                if place >= 0:
                    node = place + width
                    tree[node] = value
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and where each piece's ids start (one more at the end)."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        if not starts[-1]:
            return np.zeros(0, np.int64), starts
        data = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        kept = np.full(len(data), -1, np.int64)
        widths = np.where(sizes > 1, 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64), 1)
        for width in np.unique(widths):
            every = np.flatnonzero((widths == width) & (sizes > 0))
            if width > SIDE_BY_SIDE:
                for a, b in zip(starts[every], starts[every + 1], strict=True):
                    kept[a:b] = self._merge_long(data[a:b].tolist())
                continue
            for some in np.array_split(every, len(every) * width // (1 << 19) + 1):
                place = starts[some][:, None] + np.arange(width)
                inside = np.arange(width) < sizes[some][:, None]
                ids = np.where(inside, data[np.minimum(place, len(data) - 1)], -1)
                kept[place[inside]] = self._merge(ids)[inside] if width > 1 else ids[inside]
        total = np.concatenate([[0], np.cumsum(kept >= 0)])
        return kept[kept >= 0], total[starts]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids start (one more at the end).

        Texts are cut before white space that follows other characters, where every match of the split
        pattern ends too. Of equal stretches (by 64-bit hash), one is split and encoded.
        """
        block = TextBlock(texts)
        starts = np.union1d(_cuts(block.data), block.offsets[:-1][np.diff(block.offsets) > 0]).astype(np.int64)
        ends = np.append(starts[1:], len(block.data))[: len(starts)]
        hashes, sample, refs = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._forget()
        before = len(self._known)
        slots = np.fromiter((self._known.setdefault(h, len(self._known)) for h in hashes.tolist()), np.int64, len(hashes))
        new = sample[slots >= before]
        data = block.data.tobytes()
        pieces = [self._split.findall(data[a:b].decode()) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        made, at = self.encode_pieces([p.encode() for some in pieces for p in some])
        last = at[np.cumsum([len(some) for some in pieces], dtype=np.int64)]
        self._first = np.concatenate([self._first, last + len(self._ids)])
        self._ids = np.concatenate([self._ids, made])

        refs = slots[refs]
        n = np.diff(self._first)[refs]
        until = np.concatenate([[0], np.cumsum(n)])
        flat = self._ids[np.arange(until[-1]) + np.repeat(self._first[refs] - until[:-1], n)]
        return flat, until[np.searchsorted(starts, block.offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._texts.__getitem__, ids.tolist()))


TOKENS = T.StructType(
    [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]
)


def with_tokens(docs: DataFrame, coder: BytePairs, text: str = "text", name: str = "tokens", carry: list[str] | None = None) -> DataFrame:
    """`docs` with each whole text's `n_tokens`, its `ids` (little-endian unsigned 32-bit) and what they decode to.

    A null text counts as an empty one: no tokens.
    """

    def compute(texts: pa.Array) -> list:
        ids, first = coder.encode_texts(texts)
        packed = ids.astype("<u4").tobytes()
        spans = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
        return [
            np.diff(first),
            pa.array([packed[4 * a : 4 * b] for a, b in spans], pa.binary()),
            pa.array([coder.decode(ids[a:b]) for a, b in spans], pa.binary()),
        ]

    return with_text_columns(docs, text, name, TOKENS, compute, carry)
