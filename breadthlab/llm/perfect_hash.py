"""A minimal perfect hash over 64-bit keys: n different keys map to the numbers 0 to n - 1.

Each level gives every key left a bit of its own if no other key hashes to it; keys that
collide go on to the next level. A key's number is the count of set bits before its bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from breadthlab.llm.words import mix

BITS_PER_KEY = 2
_LEVEL = 0x9E3779B97F4A7C15


def positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys hash to among the bits of one level."""
    return (mix(keys ^ np.uint64((level + 1) * _LEVEL & ((1 << 64) - 1))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """bits: one flag for each place of all levels in turn; sizes: places of each level.

    before counts the set flags ahead of each place, so a lookup takes constant time.
    """

    bits: np.ndarray
    sizes: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.cumsum(self.bits) - self.bits
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index different keys."""
        levels = []
        while len(keys):
            size = BITS_PER_KEY * len(keys)
            at = positions(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.concatenate([np.empty(0, bool), *levels]), np.array([len(x) for x in levels], dtype=np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key that was not indexed gets -1 or any number."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, start) in enumerate(zip(self.sizes, self.starts, strict=True)):
            at = start + positions(keys[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.before[at[hit]]
            left = left[~hit]
        return found
