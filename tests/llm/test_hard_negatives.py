"""Hard negatives against a comparison of all rows in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from breadthlab.llm import hard_negatives as module
from breadthlab.llm.hard_negatives import hard_negatives
from breadthlab.llm.packed_products import inner_products

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string, row_block int"


def by_all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    """anchor, positive, rank, negative and their scores, by sorting all rows for each anchor."""
    whole = {}
    for vec_id, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = set()
    for anchor in whole:
        if anchor % every:
            continue
        label, vector = whole[anchor]
        scores = {other: sum(a * b for a, b in zip(vector, whole[other][1])) for other in whole if other != anchor}
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [x for x in ranked if whole[x][0] == label][:5]:
            p = scores[positive]
            fit = [x for x in ranked if whole[x][0] != label and 30 * p <= 100 * scores[x] <= 90 * p][:10]
            found |= {(anchor, positive, i + 1, x, p, scores[x]) for i, x in enumerate(fit)}
    return found


@pytest.fixture
def odd_rows() -> list[tuple]:
    made = random.Random(3)
    rows = [(i, min(made.randrange(6), 3), [made.uniform(-0.4, 0.5) for _ in range(8)], "r", 1) for i in range(300)]
    rows += [(300 + i, 3, [0.25] * 8, None, None) for i in range(12)] + [(320 + i, 2, [0.25] * 7, None, None) for i in range(12)]
    rows += [(400, None, [0.1] * 8, "r", 1), (410, 1, None, "r", 1), (420, 1, [None] * 8, "r", 1), (430, 1, [], "r", 1)]
    return rows + [(440, 1, [0.1] * 7 + [x], "r", 1) for x in (float("nan"),)] + [(450, 1, [float("-inf")] * 8, "r", 1)]


def test_equals_all_pairs_whatever_the_blocks(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(module, "ROW_BLOCK", 90)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 20)
    result = hard_negatives(spark.createDataFrame(odd_rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    found = [tuple(row[c] for c in columns) for row in result]
    assert len(found) == len(set(found)) and set(found) == by_all_pairs(odd_rows, 10)


def test_repeated_rows_take_part_once(spark, odd_rows):
    twice = spark.createDataFrame(odd_rows + odd_rows, SCHEMA)
    once = spark.createDataFrame(odd_rows, SCHEMA)
    found, expected = (sorted(hard_negatives(rows, F.col("vec_id") % 50 == 0).collect()) for rows in (twice, once))
    assert found == expected


def test_no_rows_give_none(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("largest", [1, 200, 1 << 20, 1 << 27])
def test_products_are_exact(largest):
    made = np.random.default_rng(largest)
    one, other = (made.integers(-largest, largest, (n, 16)) for n in (7, 50))
    assert (inner_products(one, other) == one @ other.T).all()
    assert inner_products(one, other[:0]).shape == (7, 0)


def test_products_that_do_not_fit_are_an_error():
    with pytest.raises(ValueError):
        inner_products(np.full((1, 4), 1 << 40), np.array([[0] * 4, [1 << 40] * 4]))
