"""Prepare a text corpus for training: the stages from raw documents to balanced shards.

Each stage reads what its predecessor kept and is written as Parquet before the next begins,
so a lost executor never costs more than the current stage. Stages take the session, the
documents and the folder with the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breadthlab.llm.decontaminate import decontaminate
from breadthlab.llm.frames import written
from breadthlab.llm.mixing import mix_sources
from breadthlab.llm.near_duplicates import keep_one_of_each
from breadthlab.llm.quality import keep_good
from breadthlab.llm.sharding import assign_shards
from breadthlab.sources.tables import read_table


def reject_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule or whose perplexity is far from their language's."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source up to its target, some of them twice."""
    return mix_sources(docs)


def deal_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard; shards are nearly equal in bytes."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", reject_bad),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", deal_out),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
