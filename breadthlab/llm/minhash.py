"""Shingle sets, MinHash signatures and a sequential Bayesian test of their similarity.

Two texts are compared by the share of distinct word shingles they have in common. A
signature holds one byte for each of many hash functions, of the smallest hash any shingle
has; two signatures agree in a byte about as often as the texts share shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa

from breadthlab.llm.words import NOT_SPACE, Words, mix, split_words

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 8
HASHES = BANDS * ROWS
BATCH = 32

_ODD = np.random.default_rng(5).integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_PLACES = np.random.default_rng(6).integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block of texts, in text order, and where each text's start.

    A text with fewer than `size` words, but not none, has one shingle: all its words.
    """
    counts = words.counts
    found = [words.windows(size)]
    for short in range(1, size):
        if (counts == short).any():
            hashes, first = words.windows(short)
            whole = counts[np.searchsorted(words.bounds, first, side="right") - 1] == short
            found.append((hashes[whole], first[whole]))
    hashes, first = (np.concatenate(part) for part in zip(*found, strict=True))
    if len(found) > 1:
        order = np.argsort(first, kind="stable")
        hashes, first = hashes[order], first[order]
    return hashes, np.searchsorted(first, words.bounds)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    for words in split_words(texts, NOT_SPACE, lower=True):
        hashes, starts = shingles(words)
        for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            part = np.sort(hashes[low:high])
            yield part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) > 1 else part


def smallest(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text with shingles, the smallest value of each hash function: (texts, HASHES)."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    begin = starts[:-1][np.diff(starts) > 0]
    found = np.empty((HASHES, len(begin)), dtype=np.uint32)
    values = np.empty_like(short)
    for row, odd in enumerate(_ODD):
        np.multiply(short, odd, out=values)
        np.minimum.reduceat(values, begin, out=found[row])
    return found.T


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a text's smallest hashes: (texts, BANDS)."""
    parts = found.reshape(len(found), BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix((mix(parts) * _PLACES).sum(axis=2, dtype=np.uint64))


def fingerprint(texts: pa.Array) -> pa.StructArray:
    """Size and digest of each text's shingle set, its band keys and its signature.

    A text without words has size 0 and nulls.
    """
    sizes, digests, keys, signatures, filled = [], [], [], [], []
    for words in split_words(texts, NOT_SPACE, lower=True):
        hashes, starts = shingles(words)
        has = np.diff(starts) > 0
        filled.append(has)
        if has.any():
            found = smallest(hashes, starts)
            keys.append(band_keys(found))
            signatures.append((found & np.uint32(255)).astype(np.uint8))
    for found in shingle_sets(texts):
        sizes.append(len(found))
        digests.append(int(mix(found).sum(dtype=np.uint64)) if len(found) else 0)
    empty = ~np.concatenate([[], *filled]).astype(bool)
    keys = np.concatenate([np.empty((0, BANDS), np.uint64), *keys])
    signatures = np.concatenate([np.empty((0, HASHES), np.uint8), *signatures])
    ends = np.concatenate([[0], np.cumsum(~empty)])
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(np.array(digests, dtype=np.uint64).astype(np.int64), mask=empty),
            pa.ListArray.from_arrays(
                pa.array((ends * BANDS).astype(np.int32)), pa.array(keys.astype(np.int64).ravel()), mask=pa.array(empty)
            ),
            pa.Array.from_buffers(
                pa.binary(), len(empty), [None, pa.py_buffer((ends * HASHES).astype(np.int32)), pa.py_buffer(signatures)]
            ),
        ],
        names=["n_shingles", "digest", "bands", "signature"],
    )


FINGERPRINT_TYPE = "struct<n_shingles: bigint, digest: bigint, bands: array<bigint>, signature: binary>"


def rejected(bounds: list[int], similarity: float) -> float:
    """The probability that a pair of this similarity has too few matches after any batch."""
    batch = np.array([comb(BATCH, k) * similarity**k * (1 - similarity) ** (BATCH - k) for k in range(BATCH + 1)])
    left = np.ones(1)
    for bound in bounds:
        left = np.convolve(left, batch)
        left[:bound] = 0
    return 1 - float(left.sum())


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch of compared bytes, the fewest matches that keep a pair in the race.

    With fewer, the posterior probability that the similarity is at least `similarity` is too
    small (from a uniform prior; unequal shingles agree in a byte once in 256). How small it
    may be is set so that all batches together reject at most a share `miss` of the pairs
    whose similarity is just `similarity`.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    log_hit, log_miss = np.log(grid + (1 - grid) / 256), np.log((1 - grid) * 255 / 256)
    posteriors = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(seen + 1)[:, None]
        weight = matches * log_hit + (seen - matches) * log_miss
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        posteriors.append(weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1))
    least = miss
    while rejected(bounds := [int(np.argmax(p >= least)) for p in posteriors], similarity) > miss:
        least /= 2
    return bounds


def matrix(values: pa.Array, kind: type, width: int) -> np.ndarray:
    """Rows of `width` numbers from a column of binary values or of lists."""
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(-1, width)


def survivors(signatures: np.ndarray, i: np.ndarray, j: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Which pairs of signatures (rows i and j) stay plausible through every batch of bytes."""
    left, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int64)
    for number, bound in enumerate(bounds):
        part = signatures[:, number * BATCH : (number + 1) * BATCH]
        matches = matches + (part[i[left]] == part[j[left]]).sum(axis=1)
        left, matches = left[matches >= bound], matches[matches >= bound]
    return left


def plausible(one: pa.Array, other: pa.Array, bounds: list[int]) -> pa.Array:
    """Whether the signatures of each row stay plausible as a pair."""
    signatures = np.concatenate([matrix(x, np.uint8, HASHES) for x in (one, other)])
    rows = np.arange(len(one))
    kept = np.zeros(len(one), dtype=bool)
    kept[survivors(signatures, rows, rows + len(one), bounds)] = True
    return pa.array(kept)


def alike(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets of shingle hashes have at least `percent` percent in common, exactly."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    both = np.concatenate([one, other])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= percent * (len(both) - common)


def joining_links(members: pa.Table, bounds: list[int], percent: int) -> pa.Table:
    """Links a and b between nodes of a bucket, one for each two groups that they join.

    Pairs lie in different groups and, if the members come from two blocks, in different
    blocks. Those with plausible signatures are compared on their full shingle sets, unless
    links found before have joined their groups. A pair that shares several bands is compared
    for the first of them only.
    """
    node, root, block = (members[c].to_numpy() for c in ("node", "root", "block"))
    i, j = np.triu_indices(len(node), 1)
    open_pair = root[i] != root[j]
    if block.min() != block.max():
        open_pair &= block[i] != block[j]
    i, j = i[open_pair], j[open_pair]
    kept = survivors(matrix(members["signature"].combine_chunks(), np.uint8, HASHES), i, j, bounds)
    i, j = i[kept], j[kept]
    bands = matrix(members["bands"].combine_chunks(), np.int64, BANDS)
    first = (bands[i] == bands[j]).argmax(axis=1)
    here = bands[i, first] == members["bucket"][0].as_py()
    group, sets, links = {}, members["shingles"], []

    def find(x: int) -> int:
        while (above := group.get(x, x)) != x:
            group[x] = group.get(above, above)
            x = above
        return x

    for a, b in zip(i[here].tolist(), j[here].tolist(), strict=True):
        one, other = find(int(root[a])), find(int(root[b]))
        if one != other and alike(*(np.frombuffer(sets[x].as_buffer(), np.uint64) for x in (a, b)), percent):
            group[one] = other
            links.append((int(node[a]), int(node[b])))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def packed_shingles(texts: pa.Array) -> pa.Array:
    """Each text's sorted set of shingle hashes, as bytes."""
    return pa.array([found.tobytes() for found in shingle_sets(texts)], pa.binary())


def similar(one: pa.Array, other: pa.Array, percent: int) -> pa.Array:
    """Which pairs of shingle sets have at least `percent` percent in common, exactly."""
    pairs = zip(one, other, strict=True)
    return pa.array([alike(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in pairs], pa.bool_())
