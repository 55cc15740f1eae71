"""Connected components of a graph whose edges lie in a DataFrame.

Alternates two steps on all edges until nothing changes: each node's larger neighbours are
linked to its smallest neighbour, then its smaller ones (and itself) to the smallest of them.
The edges end as one star per component, around its smallest node. Edges stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (columns a and b, in any order) but the smallest of its component.

    Returns node and root, the smallest node reachable from it.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        count = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == before or not count[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = count
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("least"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where(b != F.col("least")).select(b.alias("a"), F.col("least").alias("b"))
        edges = written(smaller.union(least).distinct(), "links")
