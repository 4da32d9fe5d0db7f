"""Vectorised access to the texts of one Arrow batch: words, characters and span hashes.

Python tasks of this package read documents as Arrow batches.  ``text_blocks``
cuts a batch into blocks of neighbouring documents, each about a megabyte of
UTF-8 (a longer document is a block by itself), so memory follows the longest
single text and never the table.  Within a block one running sum gives the
hash of any span, so hashing all words, word windows or character n-grams
takes a few numpy operations and no Python loop.

Words are runs of bytes outside space and 0x09-0x0D.  A-Z are lower-cased, and
0x09-0x0D become spaces.
Null texts count as empty.  The span hash is 64 bits wide, equal on every
machine, and not meant to resist texts built to collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all bits, one-to-one."""
    values = np.asarray(values, dtype=np.uint64)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32
_CODE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class TextBlock:
    """Some documents' texts as one byte array.

    ``raw`` is the text as it is and ``data`` its form for comparing.  ``rows``
    is the slice of the batch's rows, ``starts`` holds where each document
    begins, with the total length last.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, rows: slice):
        self.raw = data
        self.data = _LOWER[data]
        self.starts = starts
        self.rows = rows
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and each document's first word (total last)."""
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        np.not_equal(self.data, 32, out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = ~inside[1:] & inside[:-1]
        # Two words of neighbouring documents touch where no space divides them.
        edges = self.starts[1:-1]
        edges = edges[inside[edges] & inside[edges + 1]] if n else edges[:0]
        begins[edges] = True
        ends[edges] = True
        first = np.flatnonzero(begins)
        return first, np.flatnonzero(ends), np.searchsorted(first, self.starts)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` up to ``last`` (exclusive), for arrays of spans."""
        up, down = _Powers.upto(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_CODE[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[last] - self._sums[first]) * down[first])

    def characters(self) -> np.ndarray:
        """Byte position of every character, with the total length last."""
        at = np.flatnonzero((self.data & 0xC0) != 0x80)
        return np.append(at, len(self.data))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole documents."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row],
                        slice(row, end))
        row = end


def per_document(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty) -> np.ndarray:
    """Reduce runs of ``values`` that begin at ``first`` (total last); ``empty`` where a run has none."""
    out = np.full(len(first) - 1, empty, dtype=values.dtype)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = reduce.reduceat(values, first[:-1][full])
    return out
