"""Byte-pair merges over many pieces of text at once, through an index of pair positions.

All pieces lie one after the other in one array of symbols. The index maps every mergeable
pair, by its rank, to all positions where it stands. The lowest rank that is present anywhere is
applied to all its positions together; each merge makes new pairs with its neighbours, whose
positions are added to the lists of their ranks. Positions whose pair is gone are recognised
when their rank's turn comes. This ends with what merging piece by piece gives, as a piece's own
lowest rank is always applied before its higher ones.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np


class PairMerges:
    """The merges of a tokenizer's model, as read from its JSON file.

    `extra` gives further symbols, as character and id, that stand alone and never merge.
    """

    def __init__(self, model: dict, extra: dict[str, int]) -> None:
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair models are supported")
        ids, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.first, self.second = (np.array([ids[pair[side]] for pair in pairs], dtype=np.int64) for side in (0, 1))
        self.merged = np.array([ids["".join(pair)] for pair in pairs], dtype=np.int64)
        self.size = max(ids.values()) + 1
        lowest_use = np.full(self.size, len(pairs))
        np.minimum.at(lowest_use, np.concatenate([self.first, self.second]), np.tile(np.arange(len(pairs)), 2))
        if (lowest_use[self.merged] < np.arange(len(pairs))).any():
            raise ValueError("a merge comes before the one that makes its part")
        keys = self.first * self.size + self.second
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        letters = {**{text: number for text, number in ids.items() if len(text) == 1}, **extra}
        self.inner = np.full(1 + max(map(ord, letters)), -1, dtype=np.int64)
        self.last = self.inner.copy()
        for letter, number in letters.items():
            self.inner[ord(letter)] = number
            self.last[ord(letter)] = ids.get(letter + ending, number)

    def ranked(self, places: np.ndarray, symbols: np.ndarray, after: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The ranks of the pairs that begin at `places`, each with its places in ascending order."""
        one, other = symbols[places], symbols[after[places]]
        keys = np.where((one >= 0) & (other >= 0), one * self.size + other, -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        ranks, places = self.ranks[at[known]], places[known]
        if not len(ranks):
            return []
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.concatenate([[0], np.flatnonzero(ranks[1:] != ranks[:-1]) + 1])
        ends = [*starts[1:].tolist(), len(ranks)]
        return [(rank, places[a:b]) for rank, a, b in zip(ranks[starts].tolist(), starts.tolist(), ends, strict=True)]

    def apply(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each piece has. No piece is empty."""
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        end = len(letters)
        symbols = np.append(self.inner[letters], -1)
        symbols[ends - 1] = self.last[letters[ends - 1]]
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[ends - 1] = after[end] = before[0] = before[ends[:-1]] = end
        index = {rank: [places] for rank, places in self.ranked(np.arange(end), symbols, after)}
        active = list(index)
        heapify(active)
        while active:
            rank = heappop(active)
            first, second = self.first[rank], self.second[rank]
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] == first) & (symbols[after[at]] == second)]
            if first == second and len(at) > 1:
                # In a run of equal symbols, every other pair overlaps the one before it.
                number = np.arange(len(at))
                begins = np.concatenate([[True], after[at[:-1]] != at[1:]])
                at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            for new, places in self.ranked(np.unique(np.concatenate([at, before[at]])), symbols, after):
                if new not in index:
                    heappush(active, new)
                    index[new] = []
                index[new].append(places)
        kept = symbols[:-1] >= 0
        counts = np.diff(np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])])
        return symbols[:-1][kept], counts
