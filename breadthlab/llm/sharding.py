"""Deal documents out to shards of nearly equal size in bytes, equal texts together.

Documents with equal texts form a group, which is never divided. Groups of at least a
thousandth of a shard count as single items; all smaller ones are gathered by their hash
into at most 1000 bundles a shard. This leaves a bounded number of items, whatever the
input, which Karmarkar-Karp differencing splits into shards of nearly equal sums. A group
larger than a shard's share gets a shard in which little or nothing else lies.

A document's size is its text's UTF-8 bytes plus 8 for its framing. Defined results: null
texts count as empty; repeated rows are members of one group; no rows give no shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.differencing import difference
from breadthlab.llm.frames import free_name, numbered, small_table, written
from breadthlab.sources.tables import read_table

SHARDS = 24
ITEMS_PER_SHARD = 1000
FRAME_BYTES = 8


def stored_bytes(text: Column) -> Column:
    """Bytes that a text takes in a shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + FRAME_BYTES


def text_group(text: Column) -> Column:
    """The same number for equal texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shard_table(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each item: single (whether it is a group or a bundle), item and shard.

    `sizes` has group and size, one row per document. The result has at most
    2 * ITEMS_PER_SHARD * shards rows.
    """
    bundles = shards * ITEMS_PER_SHARD
    groups = written(sizes.groupBy("group").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    single = F.col("size") * bundles >= total
    items = groups.groupBy(
        single.alias("single"), F.when(single, F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("item")
    )
    rows = sorted(items.agg(F.sum("size").alias("size")).collect(), key=lambda row: (-row.size, row.single, row.item))
    chosen = difference([row.size for row in rows], shards)
    table = [(row.single, row.item, shard) for row, shard in zip(rows, chosen, strict=True)]
    return small_table(sizes.sparkSession, table, "single boolean, item bigint, shard int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, name: str = "shard") -> DataFrame:
    """The documents with one more column, their shard from 0 to shards - 1.

    `docs` has text. If it has a column `name` already, the new one gets underscores.
    """
    sizes = docs.select(text_group(F.col("text")).alias("group"), stored_bytes(F.col("text")).alias("size"))
    return with_shard(docs, text_group(F.col("text")), shard_table(sizes, shards), shards, free_name(docs, name))


def with_shard(docs: DataFrame, group: Column, table: DataFrame, shards: int, name: str) -> DataFrame:
    """Add the shard that `table` gives to each document's group or else to its bundle."""
    of_group, of_bundle, key = (free_name(docs, x) for x in ("group_shard", "bundle_shard", "text_group"))
    singles = table.where("single").select(F.struct("item", F.col("shard")).alias(of_group))
    bundled = table.where("not single").select(F.struct("item", F.col("shard")).alias(of_bundle))
    docs = docs.withColumn(key, group)
    docs = docs.join(F.broadcast(singles), F.col(key) == F.col(of_group)["item"], "left")
    bundle = F.pmod(F.col(key), F.lit(shards * ITEMS_PER_SHARD))
    docs = docs.join(F.broadcast(bundled), bundle == F.col(of_bundle)["item"], "left")
    shard = F.coalesce(F.col(of_group)["shard"], F.col(of_bundle)["shard"])
    return docs.withColumn(name, shard).drop(of_group, of_bundle, key)


def balanced_shards(spark, folder: str) -> DataFrame:
    """Per document: its size, its text's checksum, its shard and its place in that shard."""
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_group(text).alias("group"),
    )
    docs = written(docs, "text-sizes")
    sharded = with_shard(docs, F.col("group"), shard_table(docs), SHARDS, "shard")
    placed = numbered(sharded, "slot", ["shard"], [], F.struct("doc_id", "group"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
