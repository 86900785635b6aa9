"""Words of whole Arrow text columns as numpy arrays: boundaries and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are handled in blocks of some 64 KB, so
memory stays bounded whatever the size of a batch; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
#: An odd base of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so equal results mean equal values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of BASE and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                                  for b in (BASE, INVERSE))
        return self.up, self.down


_POWERS = Powers()


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], the same wherever the run stands."""
    up, down = _POWERS.of(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])])
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Block:
    """Words of the texts in rows [row, row + len(bounds) - 1) of a column.

    Text i is data[edges[i]:edges[i + 1]] and has the words bounds[i] to
    bounds[i + 1]; word w is data[start[w]:end[w]].
    """

    row: int
    data: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.start, self.end)


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """The words of a string column, block by block; null counts as empty.

    ``lower`` lower-cases the letters A to Z only.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        text = whole[at[row]:at[last]]
        text = _LOWER[text] if lower else text
        word = np.zeros(len(text) + 2, bool)
        word[1:-1] = ~_SPACE[text]
        edges = at[row:last + 1] - at[row]
        # A text's end also ends its last word.
        begins = word[1:-1] & ~word[:-2]
        ends = word[1:-1] & ~word[2:]
        inner = edges[(edges > 0) & (edges < len(text))]
        begins[inner] |= word[1:-1][inner]
        ends[inner - 1] |= word[1:-1][inner - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Block(row, text, edges, start, end, np.searchsorted(start, edges))
        row = last
