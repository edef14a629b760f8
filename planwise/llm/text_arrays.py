"""Texts of an Arrow column as flat numpy arrays: words, hashes and counts without a loop over rows.

A `TextBlock` holds the UTF-8 bytes of some consecutive texts. Every array it returns is flat, with
offsets that tell which part belongs to which text, so one numpy call serves all texts of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21
#: Space, tab, newline, vertical tab, form feed and carriage return end a word.
SEPARATORS = b" \t\n\v\f\r"

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SEPARATOR = byte_class(SEPARATORS)
#: Bytes above which a range gets a digest of its own, and bytes whose short ranges are hashed at once.
LONG_RANGE, PIECE_BYTES = 256, 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class TextBlock:
    """The UTF-8 bytes of consecutive texts; a null text counts as an empty one."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.size = len(texts)
        _, offsets, data = texts.buffers()
        if self.size and offsets is not None:
            at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + self.size + 1]
        else:
            at = np.zeros(1, np.int64)
        self.offsets = at - at[0]
        held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = held[at[0] : at[-1]]
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of flagged bytes within a text, and each text's first run."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(self.size + 1, np.int64)
        borders = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before = np.concatenate([[False], inside[:-1]])
        before[borders] = False
        after = np.concatenate([inside[1:], [False]])
        after[borders - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and the index of each text's first word (one more at the end)."""
        return self.runs(~_SEPARATOR[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the newline-separated lines, empty ones included, and each text's first line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        first = np.searchsorted(breaks, self.offsets) + np.arange(self.size + 1)
        return starts, ends, first

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges: equal for equal bytes, wherever they stand.

        Short ranges are hashed side by side as polynomials. Long ones could be built so that those are equal
        (a Thue-Morse word and its complement are), so they get a BLAKE2 digest each.
        """
        out = np.zeros(len(starts), np.uint64)
        powers, inverses = (_powers(base, min(len(self.data) + 1, PIECE_BYTES + LONG_RANGE)) for base in (_FACTOR, _INVERSE))
        long = ends - starts > LONG_RANGE
        for i in np.flatnonzero(long):
            out[i] = int.from_bytes(blake2b(self.data[starts[i] : ends[i]], digest_size=8).digest())
        short = np.flatnonzero(~long)
        if (np.diff(starts[short]) < 0).any():
            short = short[np.argsort(starts[short], kind="stable")]
        at, done = starts[short], 0
        while done < len(short):
            first = at[done]
            until = int(np.searchsorted(at, first + PIECE_BYTES))
            some = short[done:until]
            data = self.data[first : first + PIECE_BYTES + LONG_RANGE].astype(np.uint64)
            prefix = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=prefix[1:])
            begin, size = starts[some] - first, ends[some] - starts[some]
            out[some] = mixed((prefix[begin + size] - prefix[begin]) * inverses[begin] + size.astype(np.uint64))
            done = until
        return out


def owners(first: np.ndarray) -> np.ndarray:
    """For flat items with offsets `first`, the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` consecutive items within a text, and each text's first run."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + hashes[at + k]
    return mixed(total), offsets


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of an Arrow column with about `limit` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield first, i
            first, held = i, 0
        held += int(n) + 16
    if first < len(sizes):
        yield first, len(sizes)


def free_name(rows: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `rows` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(
    rows: DataFrame,
    text: str,
    name: str,
    schema: T.StructType,
    compute: Callable[[pa.Array], list],
    carry: list[str] | None = None,
) -> DataFrame:
    """The columns `carry` of `rows` (default: all) and a struct `name` that `compute` derives from the texts.

    `compute` gets an Arrow array of some texts and returns one array for each field of `schema`.
    A column that is already called `name` is replaced.
    """
    kept = [c for c in (rows.columns if carry is None else carry) if c != name]
    source = rows.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    out = T.StructType([source.schema[c] for c in kept] + [T.StructField(name, schema)])
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in schema]
    text_at = source.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(text_at)):
                part = batch.slice(a, b - a)
                made = [
                    x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type)
                    for x, f in zip(compute(part.column(text_at)), fields, strict=True)
                ]
                struct = pa.StructArray.from_arrays(made, fields=fields)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], struct], names=[*kept, name])

    return source.mapInArrow(run, out)
