"""Loading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def day_file_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landing log of daily files and the text lines of every landed copy."""
    return read_table(spark, folder, "dayfile_manifest"), read_table(spark, folder, "dayfile_lines")
