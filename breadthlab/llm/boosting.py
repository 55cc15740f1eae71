"""Gradient-boosted decision trees for yes/no questions, on few features and many rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH, TREES, BINS, RATE, SMOOTH = 3, 60, 32, 0.3, 1.0


@dataclass
class BoostedTrees:
    """Complete trees of DEPTH levels: per inner node a feature and a limit, per leaf a value."""

    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit TREES trees one after the other to what the earlier ones leave unexplained."""
        model, score = cls(), np.zeros(len(rows))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        binned = [np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)]
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = labels - chance, chance * (1 - chance)
            feature, limit = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
            at = np.zeros(len(rows), np.int64)
            for node in range(2**DEPTH - 1):
                inside = np.flatnonzero(at == node)
                feature[node], limit[node] = best_split(binned, cuts, slope, curve, inside)
                at[inside] = 2 * node + 1 + (rows[inside, feature[node]] > limit[node])
            at -= 2**DEPTH - 1
            leaf = RATE * np.bincount(at, slope, 2**DEPTH) / (np.bincount(at, curve, 2**DEPTH) + SMOOTH)
            score += leaf[at]
            model.features.append(feature)
            model.limits.append(limit)
            model.leaves.append(leaf)
        return model

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of yes for each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            total += leaf[at - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def best_split(
    binned: list[np.ndarray], cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, inside: np.ndarray
) -> tuple[int, float]:
    """The feature and limit that explain most of the slopes of the rows `inside`."""
    best, chosen = 1e-9, (0, np.inf)
    for feature, (bins, cut) in enumerate(zip(binned, cuts, strict=True)):
        if not len(cut) or not len(inside):
            continue
        left, weight = (np.cumsum(np.bincount(bins[inside], x[inside], len(cut) + 1)) for x in (slope, curve))
        right, heavier = left[-1] - left, weight[-1] - weight
        gain = left**2 / (weight + SMOOTH) + right**2 / (heavier + SMOOTH) - left[-1] ** 2 / (weight[-1] + SMOOTH)
        if gain[:-1].max() > best:
            place = int(gain[:-1].argmax())
            best, chosen = gain[place], (feature, cut[place])
    return chosen
