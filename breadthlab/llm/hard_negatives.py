"""For each anchor and positive, find the rows of other labels that are almost as close.

Vectors are compared by the inner product of their components times 256, rounded down. An
anchor's positives are its closest rows of the same label. A hard negative has another label
and a score between 30 and 90 percent of the positive's: closer ones are likely mislabelled,
farther ones teach nothing.

Every anchor meets every row. Anchors and rows are dealt into blocks of bounded size, and each
pair of blocks is compared by one task, which returns the few best rows of each anchor. So no
task's memory grows with the table or with one label's share of it, and only the best rows of
each block are shuffled and ranked.

Defined results: rows with a null label or vector or any null or non-finite component take no
part; shorter vectors count as continued by zeros; ties go to the smaller vec_id; of several
rows with one vec_id, one takes part, the same in each run; anchors without positives, and
positives without negatives in range, give no rows. Scores beyond 63 bits are an error.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breadthlab.llm.frames import written
from breadthlab.llm.packed_products import inner_products

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A hard negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ANCHOR_BLOCK, ROW_BLOCK = 5_000, 5_000
ANCHORS_AT_ONCE = 250
POSITIVE_TYPE = "anchor_id bigint, positive_id bigint, positive_score bigint"
NEGATIVE_TYPE = f"{POSITIVE_TYPE}, negative_id bigint, negative_score bigint"


def usable(rows: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers, and a hash that tells repeated ids apart."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = rows.where(F.col("label").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding",
                       F.xxhash64("label", "embedding").alias("row_hash"))


def whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of `width` whole numbers for each vector."""
    vectors = vectors.combine_chunks()
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= 1 << 62:
        raise ValueError("inner products of these vectors don't fit into 64 bits")
    table = np.zeros((len(counts), width), dtype=np.int64)
    table[np.arange(width) < counts[:, None]] = values.astype(np.int64)
    return table


class Block:
    """Rows of one block in the order of their ids, each id once."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        ids, hashes = (rows[c].to_numpy() for c in ("vec_id", "row_hash"))
        order = np.lexsort((hashes, ids))
        order = order[np.concatenate([[True], np.diff(ids[order]) > 0])] if len(order) else order
        self.rows = rows.take(order)
        self.ids, self.labels = ids[order], self.rows["label"].to_numpy()
        self.vectors = whole_numbers(self.rows["embedding"], width)


def both_blocks(anchors: pa.Table, rows: pa.Table) -> tuple[Block, Block]:
    """The two sides of a comparison, with vectors of one width."""
    width = max(pc.max(pc.list_value_length(table["embedding"])).as_py() or 0 for table in (anchors, rows))
    return Block(anchors, width), Block(rows, width)


def closest_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The `count` rows of a block that are closest to each anchor and share its label."""
    anchors, rows = both_blocks(anchors, rows)
    found = [np.empty((3, 0), np.int64)]
    for label in np.unique(anchors.labels):
        same, mine = np.flatnonzero(rows.labels == label), np.flatnonzero(anchors.labels == label)
        for first in range(0, len(mine) if len(same) else 0, ANCHORS_AT_ONCE):
            part = mine[first : first + ANCHORS_AT_ONCE]
            scores = inner_products(anchors.vectors[part], rows.vectors[same])
            itself = anchors.ids[part][:, None] == rows.ids[same]
            order = np.argsort(np.where(itself, np.iinfo(np.int64).max, -scores), axis=1, kind="stable")[:, :count]
            kept = ~np.take_along_axis(itself, order, 1)
            ids = np.broadcast_to(anchors.ids[part][:, None], order.shape)
            found.append(np.stack([ids[kept], rows.ids[same][order][kept], np.take_along_axis(scores, order, 1)[kept]]))
    return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score"])


def closest_negatives(anchors: pa.Table, rows: pa.Table, count: int, least: int, most: int) -> pa.Table:
    """Per anchor and positive, the `count` closest rows of a block with another label and a score in range."""
    anchors, rows = both_blocks(anchors, rows)
    positives = anchors.rows["positives"].to_pylist()
    found = [np.empty((5, 0), np.int64)]
    for label in np.unique(anchors.labels):
        others, mine = np.flatnonzero(rows.labels != label), np.flatnonzero(anchors.labels == label)
        for first in range(0, len(mine) if len(others) else 0, ANCHORS_AT_ONCE):
            part = mine[first : first + ANCHORS_AT_ONCE]
            distances = -inner_products(anchors.vectors[part], rows.vectors[others])
            orders = np.argsort(distances, axis=1, kind="stable")
            for anchor, distance, order in zip(part.tolist(), distances, orders, strict=True):
                ranked = distance[order]
                for positive in positives[anchor]:
                    score = positive["positive_score"]
                    start = np.searchsorted(ranked, -(most * score // 100), side="left")
                    end = np.searchsorted(ranked, least * -score // 100, side="right")
                    at = order[start : min(end, start + count)]
                    same = np.full((3, len(at)), [[anchors.ids[anchor]], [positive["positive_id"]], [score]])
                    found.append(np.stack([*same, rows.ids[others][at], -distance[at]]))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table(list(np.concatenate(found, axis=1)), names=names)


def compared(anchors: DataFrame, rows: DataFrame, compare, result: str) -> DataFrame:
    """The results of `compare` for every block of anchors with every block of rows."""
    anchor_blocks, row_blocks = (1 + x.count() // size for x, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy(
            F.col("anchor_block").cast("int"), F.col("row_block").cast("int")
        )

    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    return left.cogroup(right).applyInArrow(compare, result)


def first_of(rows: DataFrame, group: list[str], score: str, row_id: str, count: int) -> DataFrame:
    """The `count` rows of each group with the highest scores, ranked from 1; ties go to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_PERCENT, most: int = MOST_PERCENT) -> DataFrame:
    """The hard negatives of each anchor and positive, ranked from 1 by score.

    `rows` has vec_id, label and embedding (a list of numbers); `is_anchor` chooses the anchors.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    anchors, rows = usable(rows.where(is_anchor)), usable(rows)
    near = compared(anchors, rows, partial(closest_positives, count=positives), POSITIVE_TYPE)
    near = first_of(near, ["anchor_id"], "positive_score", "positive_id", positives)
    found = F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(found)
    anchors = written(anchors.join(near, "vec_id"), "anchors")
    compare = partial(closest_negatives, count=negatives, least=least, most=most)
    far = first_of(compared(anchors, rows, compare, NEGATIVE_TYPE), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return far.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
