"""What Python workers are given, and tables from the driver."""

from __future__ import annotations

import pyarrow as pa
from breadthlab.llm.frames import BATCH_LIMIT, per_batch, small_batches, small_table, written
from pyspark.sql import functions as F


def test_long_texts_come_in_small_batches(spark):
    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    rows = per_batch(lambda: lambda batch: pa.array([len(batch)] * len(batch), pa.int64()), "bigint", F.col("text"))
    found = written(texts.select(rows.alias("rows")), "batches").agg(F.count("*").alias("n"), F.max("rows").alias("most")).first()
    assert found.n == 400 and found.most <= 60
    assert spark.conf.get(BATCH_LIMIT, None) is None


def test_a_limit_of_the_session_stays(spark):
    spark.conf.set(BATCH_LIMIT, "3000000")
    try:
        with small_batches(spark):
            assert spark.conf.get(BATCH_LIMIT) == "3000000"
        assert spark.conf.get(BATCH_LIMIT) == "3000000"
    finally:
        spark.conf.unset(BATCH_LIMIT)


def test_small_tables_keep_rows_and_types(spark):
    rows = [("a", 1, 0.5), (None, 2, 1.0)]
    table = small_table(spark, rows, "source string, n int, target double")
    assert table.dtypes == [("source", "string"), ("n", "int"), ("target", "double")]
    assert sorted(map(tuple, table.collect()), key=lambda row: row[1]) == rows
    assert small_table(spark, [], "source string, n int").collect() == []
