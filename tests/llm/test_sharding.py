"""Shards of equal size, with equal texts together."""

from __future__ import annotations

import random
from collections import defaultdict

from breadthlab.llm.differencing import difference
from breadthlab.llm.frames import numbered
from breadthlab.llm.sharding import assign_shards
from pyspark.sql import functions as F


def test_difference_splits_evenly():
    made = random.Random(3)
    sizes = [made.randint(1, 1000) for _ in range(2000)]
    sums = [0] * 7
    for size, part in zip(sizes, difference(sizes, 7), strict=True):
        sums[part] += size
    assert max(sums) - min(sums) <= 1
    assert difference([], 3) == [] and sorted(difference([5, 5, 5], 3)) == [0, 1, 2]


def test_equal_texts_share_a_shard(odd_documents, odd_rows):
    result = assign_shards(odd_documents, shards=4)
    assert result.columns == [*odd_documents.columns, "shard_"]
    shards = defaultdict(set)
    rows = result.collect()
    for row in rows:
        shards[row.text or ""].add(row.shard_)
    assert len(rows) == len(odd_rows) and all(len(x) == 1 for x in shards.values())
    assert {x for s in shards.values() for x in s} == {0, 1, 2, 3}


def test_no_documents_have_no_shards(no_documents):
    assert assign_shards(no_documents).collect() == []


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("part"), (F.col("id") % 7).alias("size"))
    found = sorted((r.part, r.place, r.size) for r in numbered(rows, "place", ["part"], ["size"], F.col("id")).collect())
    for part in range(3):
        own = [(place, size) for p, place, size in found if p == part]
        assert [place for place, _ in own] == list(range(len(own)))
        assert [size for _, size in own] == sorted(size for _, size in own)
