"""A bidirectional LSTM in numpy that labels every block of a page in the light of all others.

A block's input is the sum of learnt vectors for the hashed tags and class names of its path,
for all its distinct hashed words, and for a few measures of its text. Words weigh less the more there
are, by the square root of their number, so a few telling ones still count in a long block.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from breadthlab.llm.html_blocks import Block

#: Of all hashes, the first NAMES are for tags and class names, the others for words.
BUCKETS, NAMES, INPUT, HIDDEN, MEASURES = 1 << 15, 1 << 11, 16, 16, 4
PAGES, EPOCHS, RATE = 32, 8, 0.01
#: Words found in fewer training pages are ignored.
LEAST_PAGES = 60


@lru_cache(maxsize=100_000)
def word_bucket(word: str) -> int:
    """The hash of a word of a text."""
    return NAMES + zlib.crc32(word.encode()) % (BUCKETS - NAMES)


@lru_cache(maxsize=20_000)
def path_buckets(path: tuple[str, ...]) -> tuple[int, ...]:
    """Hashes of the tags and class names of a path."""
    return tuple(zlib.crc32(name.encode()) % NAMES for name in dict.fromkeys(re.findall(r"[a-z0-9]+", " ".join(path))))


def block_input(block: Block) -> tuple[tuple[int, ...], list[int], tuple[float, ...]]:
    """Hashes of a block's path, hashes of all its distinct words, and measures of its text."""
    size, words = len(block.text), dict.fromkeys(block.text.lower().split())
    sentences = block.text.count(". ") + block.text.endswith((".", "!", "?"))
    return (
        path_buckets(block.path),
        [word_bucket(word.strip(".,:;!?()")) for word in words],
        (1.0, np.log1p(size) / 5, min(1.0, block.linked / size), min(3, sentences) / 3),
    )


@dataclass
class Batch:
    """Blocks of several pages: which vectors each sums up, with weights, and where its page has it."""

    rows: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    measures: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: list[list[tuple]]) -> Batch:
        rows, buckets, weights, measures = [], [], [], []
        for path, words, measured in (block for page in pages for block in page):
            rows += [len(measures)] * (len(path) + len(words))
            buckets += [*path, *words]
            weights += [1.0] * len(path) + [1 / max(1, len(words)) ** 0.5] * len(words)
            measures.append(measured)
        return cls(
            np.array(rows, np.int64),
            np.array(buckets, np.int64),
            np.array(weights, np.float32),
            np.array(measures, np.float32).reshape(-1, MEASURES),
            np.array([len(page) for page in pages]),
        )

    def places(self, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Step and page of each block, reading pages from their start or their end."""
        page = np.repeat(np.arange(len(self.lengths)), self.lengths)
        step = np.arange(len(page)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        return (self.lengths[page] - 1 - step if backwards else step), page


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """The network. Parameters of the two directions are stacked."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        shapes = {
            "vectors": (BUCKETS, INPUT),
            "measured": (MEASURES, INPUT),
            "inner": (2, INPUT, 4 * HIDDEN),
            "recurrent": (2, HIDDEN, 4 * HIDDEN),
            "shift": (2, 4 * HIDDEN),
            "output": (2 * HIDDEN,),
            "bias": (1,),
        }
        self.values = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        self.values["vectors"] *= 0.1

    def inputs(self, batch: Batch) -> np.ndarray:
        """One vector per block."""
        total = batch.measures @ self.values["measured"]
        np.add.at(total, batch.rows, self.values["vectors"][batch.buckets] * batch.weights[:, None])
        return total

    def run(self, batch: Batch, found: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states of one direction by block, and what going back needs of each step."""
        step, page = batch.places(backwards=way == 1)
        steps, pages = int(batch.lengths.max()), len(batch.lengths)
        gates = np.zeros((steps, pages, 4 * HIDDEN), np.float32)
        gates[step, page] = found @ self.values["inner"][way] + self.values["shift"][way]
        hidden, cell, kept = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32), []
        states = np.empty((steps, pages, HIDDEN), np.float32)
        for number in range(steps):
            z = gates[number] + hidden @ self.values["recurrent"][way]
            opened = sigmoid(z[:, : 3 * HIDDEN])
            new = np.tanh(z[:, 3 * HIDDEN :])
            take, keep, show = np.split(opened, 3, axis=1)
            before, previous = cell, hidden
            cell = keep * cell + take * new
            shown = np.tanh(cell)
            hidden = show * shown
            states[number] = hidden
            kept.append((take, keep, show, new, before, previous, shown))
        return states[step, page], kept

    def scores(self, batch: Batch) -> np.ndarray:
        """The probability that each block is main text."""
        found = self.inputs(batch)
        both = np.concatenate([self.run(batch, found, way)[0] for way in (0, 1)], axis=1)
        return sigmoid(both @ self.values["output"] + self.values["bias"])

    def slopes(self, batch: Batch, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean logistic loss over the batch's blocks."""
        found, slopes = self.inputs(batch), {name: np.zeros_like(value) for name, value in self.values.items()}
        ways = [self.run(batch, found, way) for way in (0, 1)]
        both = np.concatenate([states for states, _ in ways], axis=1)
        error = (sigmoid(both @ self.values["output"] + self.values["bias"]) - labels) / len(labels)
        slopes["output"], slopes["bias"] = both.T @ error, np.array([error.sum()])
        back = error[:, None] * self.values["output"]
        inputs = np.zeros_like(found)
        for way, (_, kept) in enumerate(ways):
            step, page = batch.places(backwards=way == 1)
            outer = np.zeros((len(kept), len(batch.lengths), HIDDEN), np.float32)
            outer[step, page] = back[:, way * HIDDEN : (way + 1) * HIDDEN]
            gates = np.empty((len(kept), len(batch.lengths), 4 * HIDDEN), np.float32)
            hidden = cell = np.zeros((len(batch.lengths), HIDDEN), np.float32)
            for number in range(len(kept) - 1, -1, -1):
                take, keep, show, new, before, previous, shown = kept[number]
                hidden = hidden + outer[number]
                cell = cell + hidden * show * (1 - shown * shown)
                z = [cell * new * take * (1 - take), cell * before * keep * (1 - keep)]
                z = np.concatenate([*z, hidden * shown * show * (1 - show), cell * take * (1 - new * new)], axis=1)
                gates[number] = z
                slopes["recurrent"][way] += previous.T @ z
                hidden, cell = z @ self.values["recurrent"][way].T, cell * keep
            own = gates[step, page]
            slopes["inner"][way], slopes["shift"][way] = found.T @ own, own.sum(axis=0)
            inputs += own @ self.values["inner"][way].T
        slopes["measured"] = batch.measures.T @ inputs
        np.add.at(slopes["vectors"], batch.buckets, inputs[batch.rows] * batch.weights[:, None])
        return slopes

    def fit(self, pages: list[list[tuple]], labels: list[list[bool]], seed: int = 8) -> BlockLabeller:
        """Train on pages whose blocks are labelled, with Adam."""
        random, count = np.random.default_rng(seed), 0
        seen = np.zeros(BUCKETS, np.int64)
        for page in pages:
            seen[np.unique([x for path, words, _ in page for x in (*path, *words)]).astype(np.int64)] += 1
        ignored = (seen < LEAST_PAGES) & (np.arange(BUCKETS) >= NAMES)
        self.values["vectors"][ignored] = 0
        first, second = ({name: np.zeros_like(v) for name, v in self.values.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = np.argsort([len(page) * random.uniform(0.8, 1.25) for page in pages])
            groups = [order[start : start + PAGES] for start in range(0, len(order), PAGES)]
            for group in random.permutation(len(groups)):
                chosen, count = groups[group], count + 1
                told = np.concatenate([labels[i] for i in chosen]).astype(np.float32)
                slopes = self.slopes(Batch.of([pages[i] for i in chosen]), told)
                slopes["vectors"][ignored] = 0
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope * slope - second[name])
                    rate = RATE * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
                    self.values[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
        return self
