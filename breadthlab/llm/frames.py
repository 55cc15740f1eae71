"""Small helpers on DataFrames that several of the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from breadthlab.sources.store import run_folder

PIECE_ROWS = 100_000
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or `name` with underscores appended until no column of `df` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let jobs that start within the block pass rows to Python in batches of about a megabyte.

    Batches are otherwise bounded by their rows, and 10,000 long texts take several times their
    size outside the heap of an executor. A limit that the session has already stays.
    """
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows from the driver.

    It is sent as Arrow data, which executors read without starting Python workers for it.
    """
    kind = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(kind.names)}
    return spark.createDataFrame(pa.table(columns), kind)


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once, as Parquet in the cluster's shared folder, and read it from there.

    Later steps start from these files, so a lost executor costs at most its own tasks.
    """
    path = run_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_batch(start: Callable[[], Callable[..., pa.Array]], kind: str, *columns: Column | str) -> Column:
    """A column of type `kind`, computed batch by batch from Arrow arrays of `columns`.

    `start` is called once per task and returns the function that maps each batch. The
    optimizer evaluates the column once, however many of its fields are used.
    """

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            yield function(batch)
            pa.default_memory_pool().release_unused()

    def several(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            yield function(*batch)
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(one if len(columns) == 1 else several, kind).asNondeterministic()(*columns)


def numbered(df: DataFrame, name: str, group: list[str], order: list[str], key: Column) -> DataFrame:
    """Number the rows of each group without gaps from 0, by `order` and then by `key`.

    Rows are numbered in pieces of some 100,000, so a group of any size spreads over many
    tasks; only the pieces' counts are summed up in order. `order` should have few values.
    Equal rows may swap their numbers between runs; all others keep theirs.
    """
    pieces = 1 + df.count() // PIECE_ROWS
    hashed, piece, part = (free_name(df, x) for x in ("row_hash", "row_piece", "row_part"))
    df = df.withColumn(hashed, F.xxhash64(key)).withColumn(piece, F.shiftrightunsigned(hashed, 34) % pieces)
    parts = [*group, *order, piece]
    counts = df.groupBy(*[F.col(c).alias(f"part_{i}") for i, c in enumerate(parts)]).agg(F.count("*").alias("n"))
    names = [f"part_{i}" for i in range(len(parts))]
    running = Window.partitionBy(*names[: len(group)]).orderBy(*names[len(group) :]).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(running), F.lit(0))
    counts = counts.select(F.struct(*names, before.alias("before")).alias(part))
    within = Window.partitionBy(*parts).orderBy(hashed, key)
    df = df.withColumn(name, F.row_number().over(within).cast("bigint") - 1)
    same = [F.col(c).eqNullSafe(F.col(part)[f"part_{i}"]) for i, c in enumerate(parts)]
    joined = df.join(counts, reduce(and_, same))
    return joined.withColumn(name, F.col(name) + F.col(part)["before"]).drop(part, hashed, piece)
