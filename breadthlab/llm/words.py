"""Words and word windows of many texts at once, as numpy arrays over Arrow's own buffers.

A batch of texts is one run of UTF-8 bytes with offsets. Everything here works on that
run: which bytes belong to words, where words start, a 64-bit hash of every word and of
every window of consecutive words. Texts are taken in blocks of some hundred kilobytes, so memory
follows the block (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
WINDOW_HASH = np.uint64(0x9E3779B97F4A7C15)
_ODD = 0xD6E8FEB86659FD93
_INVERSE = pow(_ODD, -1, 1 << 64)


def byte_class(excluded: str) -> np.ndarray:
    """Which of the 256 byte values are inside words, given the ASCII characters that are not."""
    table = np.ones(256, dtype=bool)
    table[list(excluded.encode("ascii"))] = False
    return table


#: Words are separated by spaces, tabs and line breaks.
NOT_SPACE = byte_class(" \t\n\v\f\r")
#: Words are letters a-z, digits and everything outside ASCII (after lower-casing).
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not (chr(c).isdigit() or "a" <= chr(c) <= "z")))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finalizer: every input bit reaches every output bit)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(_ODD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up = np.full(size, _ODD, dtype=np.uint64)
            down = np.full(size, _INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of a block of texts.

    rows: the block's rows in the batch; data, offsets: its bytes and where each text starts;
    starts, ends: byte positions of the words; bounds: text i has the words bounds[i]:bounds[i+1];
    hashes: a 64-bit hash of each word; sums: running sums from which spans of bytes are hashed.
    """

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of each word's first `size` bytes; shorter words have their own hash."""
        return hash_spans(self.sums, self.starts, np.minimum(self.starts + size, self.ends))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of `size` words inside one text, and the index of its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        total = self.hashes[:n].copy()
        for k in range(1, size):
            total *= WINDOW_HASH
            total += self.hashes[k : k + n]
        last = np.repeat(self.bounds[1:], self.counts)[:n]
        first = np.flatnonzero(np.arange(size, size + n) <= last)
        return mix(total[first] ^ np.uint64(size)), first


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and offsets of consecutive texts, about `limit` bytes at a time; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        low, high = offsets[start], offsets[end]
        yield slice(start, end), data[low:high], offsets[start : end + 1] - low
        start = end


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool) -> Iterator[Words]:
    """The words of each block of texts; `lower` folds A-Z to a-z first."""
    for rows, data, offsets in blocks(texts):
        if lower:
            data = _LOWER[data]
        inner = np.concatenate([inside[data], [False]])
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begin = inner[:-1].copy()
        begin[1:] &= ~inner[:-2]
        begin[edges] = inner[edges]
        finish = inner[:-1] & ~inner[1:]
        before = edges[edges > 0] - 1
        finish[before] = inner[before]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
        up, _ = _Powers.upto(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
        hashes = hash_spans(total, starts, ends)
        yield Words(rows, data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes, total)
