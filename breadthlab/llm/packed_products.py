"""Exact inner products of integer vectors, several at a time in one 64-bit number.

The components of several vectors at one place are made non-negative by a common offset and
packed into separate fields of one number. A multiplication by an anchor's component then
multiplies all of them, and the sums over all places hold every inner product in its field.
Fields are wide enough for any sum, so nothing carries over and the products are exact.
"""

from __future__ import annotations

import numpy as np


def field_bits(anchors: np.ndarray, biased: np.ndarray) -> tuple[int, int]:
    """The largest absolute value that any sum can have, and the bits of a field that holds it."""
    reach = max((sum(abs(x) for x in row) for row in anchors.tolist()), default=0) * int(biased.max(initial=0))
    return reach, max(1, (2 * reach).bit_length())


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every vector, both given as rows of whole numbers."""
    lowest = vectors.min(initial=0)
    biased = (vectors - lowest).astype(np.uint64)
    reach, bits = field_bits(anchors, biased)
    if bits > 63:
        raise ValueError("inner products of these vectors don't fit into 64 bits")
    fields = 64 // bits
    groups = -(-len(vectors) // fields)
    padded = np.zeros((groups * fields, vectors.shape[1]), dtype=np.uint64)
    padded[: len(vectors)] = biased
    shifts = np.arange(fields, dtype=np.uint64) * np.uint64(bits)
    packed = (padded.reshape(groups, fields, vectors.shape[1]) << shifts[:, None]).sum(axis=1, dtype=np.uint64)
    total = anchors.astype(np.uint64) @ packed.T + (np.uint64(reach) << shifts).sum(dtype=np.uint64)
    mask = np.uint64((1 << bits) - 1)
    products = ((total[:, :, None] >> shifts) & mask).reshape(len(anchors), groups * fields)[:, : len(vectors)]
    return products.astype(np.int64) - reach + lowest * anchors.sum(axis=1)[:, None]
