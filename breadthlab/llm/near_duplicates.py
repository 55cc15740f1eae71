"""Find near-duplicate documents and keep one of each group.

Documents are linked when they share at least 85 % of their distinct five-word shingles
(words in lower case), and a group is everything that links connect. Candidates come from
MinHash bands: 32 keys of 8 hashes each, of which two texts over the limit share none once
in 26,000 cases at most. Candidate pairs pass a sequential Bayesian test on their
signatures, which loses no more of them than the bands, and the survivors are compared on
their full shingle sets.

Texts with equal shingle sets count as one node, so exact copies are never compared. First,
every node is compared with the smallest node of each of its buckets (a bucket holds the
nodes with one band key). This joins most of a large group of near copies, in proportion to
its size. Only buckets that still hold several groups are then compared in full, in blocks of
bounded size, leaving out the pairs within a group. A block returns one link for each two
groups that it joins, not all its similar pairs. The bands take turns, and groups are merged
after each turn, so later ones skip what is joined.

Defined results: null and empty texts, and those of white space only, are linked with
nothing; texts under five words are one shingle; repeated rows belong to one group; a
document without doc_id is in its group, but gives it no id unless no other member has one.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadthlab.llm.components import connected_components
from breadthlab.llm.frames import free_name, per_batch, written
from breadthlab.llm.minhash import (
    BANDS,
    FINGERPRINT_TYPE,
    fingerprint,
    joining_links,
    least_matches,
    packed_shingles,
    plausible,
    similar,
)
from breadthlab.sources.tables import read_table

SIMILAR_PERCENT = 85
#: The share of pairs at the limit that the signature test may lose, no more than the bands do.
MISS_PROBABILITY = 3e-5
#: What a block of a bucket holds at most, but for single texts that are larger.
BLOCK_NODES, BLOCK_SHINGLES = 500, 1 << 20
#: The bands whose buckets are compared in one turn.
TURNS = ((0, 2), (2, 8), (8, BANDS))


def document_key() -> Column:
    """Tells documents apart by id and text; repeated rows have the same key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: its key, doc_id, and the digest, bands and signature of its shingles."""
    found = per_batch(lambda: fingerprint, FINGERPRINT_TYPE, F.col("text"))
    rows = docs.select("doc_id", document_key().alias("key"), found.alias("found"))
    return written(rows.select("doc_id", "key", "found.*"), "fingerprints")


def shared_buckets(prints: DataFrame) -> DataFrame:
    """The members (node) of every bucket with at least two different shingle sets, its band and smallest node (pivot)."""
    rows = prints.select(F.col("digest").alias("node"), "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    ends = rows.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    several = ends.where("pivot < last").select("bucket", "pivot")
    return written(rows.join(several, "bucket").distinct(), "buckets")


def open_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, dealt to pairs of blocks (x, y) of each bucket.

    `groups` has node and root for the nodes that are linked to a smaller one. The members in
    the pivot's group need no comparison with each other, so they have blocks of their own.
    """
    members = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    pivots = members.where("node = pivot").select("bucket", F.col("root").alias("pivot_root"))
    members = members.join(pivots, "bucket").withColumn("joined", F.col("root") == F.col("pivot_root"))

    def blocks_of(part: Column) -> Column:
        shingles = F.coalesce(F.sum(F.when(part, F.col("n_shingles"))), F.lit(0))
        return F.greatest(F.ceil(F.count_if(part) / BLOCK_NODES), F.ceil(shingles / BLOCK_SHINGLES))

    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), blocks_of(~F.col("joined")).alias("blocks"), blocks_of(F.col("joined")).alias("joined_blocks")
    )
    members = members.join(sizes.where("blocks > 0 and size > 2"), "bucket")
    blocks, joined_blocks = F.col("blocks"), F.col("joined_blocks")
    dealt = F.xxhash64("node")
    block = F.when(F.col("joined"), blocks + F.pmod(dealt, joined_blocks)).otherwise(F.pmod(dealt, blocks))
    others = F.when(F.col("joined"), blocks).otherwise(blocks + joined_blocks)
    members = members.select("bucket", "node", "root", block.alias("block"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    return members.select(
        "bucket", "node", "root", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")
    )


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with `column` of both nodes, as one and other."""
    pairs = pairs.join(nodes.select(F.col("node").alias("a"), F.col(column).alias("one")), "a")
    return pairs.join(nodes.select(F.col("node").alias("b"), F.col(column).alias("other")), "b")


def similar_groups(docs: DataFrame, prints: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The groups of similar shingle sets: node and root, for each node but a group's smallest."""
    members = shared_buckets(prints)
    nodes = prints.where("digest is not null").groupBy(F.col("digest").alias("node"))
    nodes = nodes.agg(F.min("key").alias("key"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    nodes = written(nodes.join(members.select("node").distinct(), "node", "left_semi"), "nodes")
    texts = docs.select(document_key().alias("key"), "text").join(nodes, "key").dropDuplicates(["key"])
    shingles = per_batch(lambda: packed_shingles, "binary", "text").alias("shingles")
    nodes = written(texts.select("node", "signature", "bands", shingles), "shingles")
    bounds = least_matches(percent / 100, MISS_PROBABILITY)

    def compare(members: pa.Table) -> pa.Table:
        return joining_links(members, bounds, percent)

    maybe = per_batch(lambda: partial(plausible, bounds=bounds), "boolean", F.col("one"), F.col("other"))
    sure = per_batch(lambda: partial(similar, percent=percent), "boolean", F.col("one"), F.col("other"))
    stars = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    stars = written(with_both(stars, nodes, "signature").where(maybe).select("a", "b"), "candidates")
    groups = connected_components(with_both(stars, nodes, "shingles").where(sure).select("a", "b"))
    for first, last in TURNS:
        turn = members.where((F.col("band") >= first) & (F.col("band") < last))
        blocks = open_blocks(turn, groups).join(nodes, "node")
        links = blocks.groupBy("bucket", "x", "y").applyInArrow(compare, "a bigint, b bigint")
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
    return groups


def grouped(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: doc_id, key, n_shingles, component_id and component_key.

    component_id is the smallest doc_id of the document's group; component_key is the key of
    that member. `docs` has doc_id and text.
    """
    docs = docs.select("doc_id", "text")
    prints = fingerprints(docs)
    groups = similar_groups(docs, prints, percent)
    rows = prints.select("doc_id", "key", "n_shingles", F.col("digest").alias("node")).join(groups, "node", "left")
    alone = F.when(F.col("node").isNull(), F.xxhash64("key")).otherwise(F.col("node"))
    rows = rows.select(
        "doc_id", "key", "n_shingles", F.struct(F.col("node").isNull(), F.coalesce("root", alone)).alias("root")
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("key").alias("key"))
    first = rows.groupBy("root").agg(F.min(order)["key"].alias("component_key"))
    return rows.join(first, "root").select(
        "doc_id", "key", "n_shingles", F.col("component_key.doc_id").alias("component_id"), "component_key"
    )


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents, with one of each group of near-duplicates: that of the smallest doc_id.

    Documents without words all stay; of repeated rows one stays.
    """
    key = free_name(docs, "document_key")
    kept = grouped(docs, percent).where("key = component_key").select(F.col("key").alias(key)).distinct()
    once = docs.withColumn(key, document_key()).dropDuplicates([key])
    return once.join(kept, key, "left_semi").drop(key)


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Per document: the size of its shingle set, its group's id, and whether it is the one to keep."""
    found = grouped(read_table(spark, folder, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
