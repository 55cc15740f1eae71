"""Targets by weight, and samples that meet them."""

from __future__ import annotations

from collections import Counter

from breadthlab.llm.mixing import mix_sources, repeating_weights, source_targets, with_copies
from pyspark.sql import functions as F


def test_targets_stop_at_twice_the_size():
    sizes = {"a": 100, "b": 1000, None: 400}
    weights = repeating_weights(list(sizes))
    assert weights == {"a": 3, "b": 1, None: 2}
    assert source_targets(sizes, weights, 1.5) == {"a": 200, "b": 2250 - 200 - 800, None: 800}
    assert source_targets({"a": 0}, {"a": 1}, 1.5) == {"a": 0}


def test_sources_come_near_their_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.col("id") % 2).cast("string")).alias("source"), (F.col("id") % 97 + 1).alias("size")
    )
    taken, mix = with_copies(docs, "size", F.col("doc_id"))
    sums = taken.groupBy("source").agg(
        F.sum(F.col(mix)["copies"] * F.col("size")).alias("taken"),
        F.max(F.col(mix)["target"]).alias("target"),
        F.max(F.col(mix)["copies"]).alias("most"),
    )
    for row in sums.collect():
        assert abs(row.taken / row.target - 1) < 0.005 and row.most <= 2


def test_the_mix_is_the_same_again(odd_documents):
    first, second = (Counter(map(tuple, mix_sources(odd_documents).collect())) for _ in range(2))
    assert first == second and max(first.values()) <= 6
