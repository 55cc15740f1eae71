"""A convolutional text classifier in numpy: hashed word embeddings, several widths, max pooling.

A word is the sum of the embeddings of itself and of its beginnings, so inflected forms of a
word are alike. A filter of width w looks at w consecutive words. As it is linear in the
embeddings, its share for every hash is tabulated, and applying it is a table lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from breadthlab.llm.words import Words, mix

BUCKETS, EMBEDDING, FILTERS = 1 << 16, 12, 8
#: Besides the whole word, its first bytes in these numbers.
PREFIXES = (4, 5, 6, 7)
#: Hashes seen in fewer training texts are ignored.
LEAST_TEXTS = 8
WIDTHS = (1, 2, 3)
OFFSETS = [(width, place) for width in WIDTHS for place in range(width)]
EPOCHS, BATCH, RATE = 4, 64, 0.05
#: Small samples are read more often, until this many batches were seen.
LEAST_BATCHES = 375


@dataclass
class Texts:
    """Hashed words of several texts; text i has the rows buckets[bounds[i]:bounds[i+1]]."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Texts:
        """Each text's words among empty ones (bucket 0), so that no filter sees words of two texts."""
        pad = max(WIDTHS)
        bounds = words.bounds + pad * np.arange(len(words.bounds))
        buckets = np.zeros((bounds[-1], 1 + len(PREFIXES)), dtype=np.uint16)
        owners = np.repeat(np.arange(len(words.counts)), words.counts)
        hashes = np.stack([words.hashes, *[words.prefixes(size) + np.uint64(size) for size in PREFIXES]], axis=1)
        buckets[np.arange(len(owners)) + pad * owners + pad - 1] = 1 + (mix(hashes) % np.uint64(BUCKETS - 1)).astype(np.uint16)
        return cls(buckets, bounds)

    def pick(self, rows: np.ndarray) -> Texts:
        """Some of the texts."""
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], sizes)
        return Texts(self.buckets[at], bounds)


class TextCnn:
    """The network: embeddings, one matrix per width and place, and the output layer."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        self.embeddings = random.normal(0, 0.03, (BUCKETS, EMBEDDING)).astype(np.float32)
        self.embeddings[0] = 0
        self.filters = random.normal(0, 0.3, (len(OFFSETS), EMBEDDING, FILTERS)).astype(np.float32)
        self.output = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)

    def tables(self) -> np.ndarray:
        """Each bucket's share in each filter at each place: (places, buckets, filters)."""
        return self.embeddings @ self.filters

    def responses(self, tables: np.ndarray, texts: Texts) -> list[np.ndarray]:
        """Per width, every filter's response at every position."""
        found = []
        for width in WIDTHS:
            total = np.zeros((len(texts.buckets), FILTERS), dtype=np.float32)
            for table, (of, place) in zip(tables, OFFSETS, strict=True):
                if of == width:
                    for column in texts.buckets[place:].T:
                        total[: len(total) - place] += table[column]
            found.append(total)
        return found

    def logits(self, tables: np.ndarray, texts: Texts) -> np.ndarray:
        """The output for each text."""
        if len(texts.bounds) < 2:
            return np.empty(0, dtype=np.float32)
        pooled = [np.maximum.reduceat(r, texts.bounds[:-1], axis=0) for r in self.responses(tables, texts)]
        return np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.bias

    def fit(self, texts: Texts, labels: np.ndarray, seed: int = 4) -> TextCnn:
        """Train on labelled texts; both labels weigh the same in all."""
        random, state = np.random.default_rng(seed), [np.full_like(p, 1e-4) for p in self.parameters()]
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for low, high in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            seen[np.unique(texts.buckets[low:high])] += 1
        rare = seen < LEAST_TEXTS
        self.embeddings[rare] = 0
        texts = Texts(np.where(rare[texts.buckets], np.uint16(0), texts.buckets), texts.bounds)
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        weights = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        for _ in range(max(EPOCHS, -(-LEAST_BATCHES * BATCH // len(labels)))):
            order = random.permutation(len(labels))
            for start in range(0, len(order), BATCH):
                rows = order[start : start + BATCH]
                for value, slope, seen in zip(
                    self.parameters(), self.slopes(texts.pick(rows), labels[rows], weights[rows]), state, strict=True
                ):
                    seen += slope * slope
                    value -= RATE * slope / np.sqrt(seen)
        return self

    def parameters(self) -> list[np.ndarray]:
        """Everything that is learnt."""
        return [self.embeddings, self.filters, self.output, self.bias]

    def slopes(self, texts: Texts, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """The gradient of the logistic loss; it reaches only the words at which a filter peaks."""
        count, peaks, pooled = len(labels), [], []
        for response in self.responses(self.tables(), texts):
            most = np.maximum.reduceat(response, texts.bounds[:-1], axis=0)
            column, at = np.nonzero((response == np.repeat(most, np.diff(texts.bounds), axis=0)).T)
            owner = np.searchsorted(texts.bounds, at, side="right") - 1
            first = np.unique(column * count + owner, return_index=True)[1]
            peaks.append(at[first].reshape(FILTERS, count).T)
            pooled.append(most)
        hidden = np.concatenate(pooled, axis=1)
        active = np.maximum(hidden, 0)
        error = weights * (1 / (1 + np.exp(-(active @ self.output + self.bias))) - labels) / count
        back = (error[:, None] * self.output * (hidden > 0)).astype(np.float32)
        embeddings, filters = np.zeros_like(self.embeddings), np.zeros_like(self.filters)
        for number, (width, place) in enumerate(OFFSETS):
            slot = WIDTHS.index(width)
            part = back[:, slot * FILTERS : (slot + 1) * FILTERS]
            buckets = texts.buckets[np.minimum(peaks[slot] + place, len(texts.buckets) - 1)]
            filters[number] = np.einsum("tf,tfse->ef", part, self.embeddings[buckets])
            share = part[:, :, None, None] * self.filters[number].T[None, :, None, :]
            share = np.broadcast_to(share, (*buckets.shape, EMBEDDING))
            np.add.at(embeddings, buckets.ravel(), share.reshape(-1, EMBEDDING))
        embeddings[0] = 0
        return [embeddings, filters, (active.T @ error).astype(np.float32), np.array([error.sum()], dtype=np.float32)]
