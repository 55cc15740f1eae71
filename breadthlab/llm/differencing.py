"""Splitting sizes into parts of nearly equal sum by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq


def members(tree: tuple | int | None) -> list[int]:
    """The item numbers in a tree of pairs."""
    found, waiting = [], [tree]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node)
        elif node is not None:
            found.append(node)
    return found


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part, from 0 to parts - 1, of each size.

    Every size begins as a partial partition with itself in one part. The two partial
    partitions with the largest spread are combined again and again, the largest part of
    one with the smallest of the other.
    """
    if not sizes:
        return []
    rest = (0,) * (parts - 1)
    heap = [(-size, number, [(size, number), *((x, None) for x in rest)]) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = [
            (a + b, x if y is None else y if x is None else (x, y))
            for (a, x), (b, y) in zip(one, reversed(other), strict=True)
        ]
        joined.sort(key=lambda part: -part[0])
        least = joined[-1][0]
        joined = [(size - least, tree) for size, tree in joined]
        heapq.heappush(heap, (-joined[0][0], number, joined))
        number += 1
    chosen = [0] * len(sizes)
    for part, (_, tree) in enumerate(heap[0][2]):
        for item in members(tree):
            chosen[item] = part
    return chosen
