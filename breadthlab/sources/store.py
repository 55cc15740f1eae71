"""Durable outputs: the clean day store, report files and the run folders they live in.

The clean store keeps every ingested day's EQ rows with all their columns, partitioned
by run and trading date, so that later runs ingest only dates it does not hold and read
stored dates back with partition pruning. A run writes its rows into a folder of its own
and then records which dates it looked at, with their row counts. Readers take each date
from the last run on record, so a run that stops halfway changes nothing, and the audits
read the record alone.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breadthlab.operators.breadth import DAILY_COLUMNS, MEASURE_COLUMNS
from breadthlab.operators.ingest import by_symbol, collapse_repeats, spread
from breadthlab.sources.dayfiles import latest_landings

CLEAN_SCHEMA = (
    "symbol string, close_price decimal(18,4), deliv_per decimal(18,4), file_id bigint, line_no int, source string,"
    " segment int, fields array<struct<name: string, value: string>>, load string, date date"
)
DAY_SCHEMA = "date date, run bigint, load string, n_rows bigint"
COPY_SCHEMA = "file_id bigint, file_name string, source string, segment int, landed_at timestamp"
LANDING_SCHEMA = "file_name string, source string, segment int, file_id bigint, landed_at timestamp, superseded bigint"
PANEL_COLUMNS = ("date", "symbol", "close_price", "deliv_per")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Only a session in local mode, whose driver and executors are one process, may leave
    it unset; the SQL warehouse then holds these tables. On a cluster that is an error,
    as a folder on one machine's disk would be invisible to the others.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/breadthlab-checkpoints"
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return f"{shared_folder(spark)}/breadthlab/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    The checkpoint records the hash partitioning of the plan's last shuffle (the panel
    is partitioned by symbol), so the per-symbol windows downstream read it in place
    with no second shuffle. Adaptive execution would hide that partitioning behind its
    runtime re-planning, so this one stage is planned statically; every later stage
    still runs adaptively.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def store_rows(staged: DataFrame, size: int) -> DataFrame:
    """About ``size`` staged EQ rows, one per ``(date, symbol)``, laid out for a date-partitioned write.

    Repeated lines collapse (and repeated keys fail) in an aggregate by
    ``(date, symbol)``, which spreads even a very large day across all tasks. It has to
    sort whole rows, so they are first shuffled into partitions of bounded size. The
    result is then rebalanced by date: adaptive execution packs small days together
    and splits a large day into several files, so no writer task holds a hot day
    alone. All columns of the file row are kept as ``fields``.
    """
    fields = F.zip_with("names", "cells", lambda n, c: F.struct(n.alias("name"), c.alias("value")))
    collapsed = collapse_repeats(
        spread(staged.withColumn("fields", fields).drop("names", "cells"), size, "date", "symbol"),
        ["date", "symbol"],
        extra=["file_id", "line_no", "source", "segment", "fields"],
    )
    return collapsed.hint("rebalance", "date").select(
        "date", "symbol", "close_price", "deliv_per", "file_id", "line_no", "source", "segment", "fields"
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_days(spark: SparkSession, path: str) -> DataFrame | None:
    """Per date that any run looked at, the last run that did (``date, run, load, n_rows``).

    ``load`` names the folder with the run's rows.
    """
    days = read_if_present(spark, f"{path}/days", DAY_SCHEMA)
    if days is None:
        return None
    return days.groupBy("date").agg(F.max(F.struct("run", "load", "n_rows")).alias("last")).select("date", "last.*")


def write_clean_days(staged: DataFrame, dates: DataFrame, path: str, size: int) -> DataFrame:
    """Write the rows of one run into the store under ``path`` and return the panel it holds now.

    ``size`` is about how many rows there are, to choose the number of partitions.

    ``dates`` lists every date the run looked at, also those that gave no rows: a date whose
    newest copy is empty loses the rows of earlier runs. The rows that were written are read
    back once, as the panel, which is stored, partitioned by symbol.
    """
    spark, load = staged.sparkSession, uuid.uuid4().hex
    earlier = stored_days(spark, path)
    run = 1 + ((earlier.agg(F.max("run")).first()[0] or 0) if earlier is not None else 0)
    store_rows(staged, size).write.partitionBy("date").parquet(f"{path}/rows/load={load}")
    fresh = spark.read.schema(CLEAN_SCHEMA.replace(" load string,", "")).parquet(f"{path}/rows/load={load}")
    fresh = materialize(by_symbol(fresh.select(*PANEL_COLUMNS), size))
    counts = fresh.groupBy("date").agg(F.count("*").alias("n_rows"))
    days = dates.select("date").distinct().join(counts, "date", "left").select(
        "date", F.lit(run).cast("bigint").alias("run"), F.lit(load).alias("load"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )
    days.coalesce(1).write.mode("append").parquet(f"{path}/days")
    return fresh if run == 1 else panel_from_store(spark, path)


def read_clean_days(spark: SparkSession, path: str) -> DataFrame:
    """The clean store with every column."""
    rows = spark.read.schema(CLEAN_SCHEMA).parquet(f"{path}/rows")
    return rows.join(F.broadcast(stored_days(spark, path).select("date", "load")), ["date", "load"]).drop("load")


def panel_from_store(spark: SparkSession, path: str) -> DataFrame:
    """The panel that the clean store holds, stored once, partitioned by symbol."""
    size = stored_days(spark, path).agg(F.sum("n_rows")).first()[0] or 0
    return materialize(by_symbol(read_clean_days(spark, path).select(*PANEL_COLUMNS), size))


def stored_dates(spark: SparkSession, path: str) -> DataFrame:
    """Dates for which the clean store holds rows, with their number (``date, n_rows``)."""
    return stored_days(spark, path).where("n_rows > 0").select("date", "n_rows")


def merge_landings(manifest: DataFrame, path: str) -> DataFrame:
    """Merge landed copies into the landing table under ``path`` and return the table.

    A later copy replaces the stored one of its file name, source and segment. Every merged
    copy is kept on record, so a copy that is passed in again isn't counted twice. The table
    is written as a new version beside the old ones, so readers never see half of it.
    """
    spark = manifest.sparkSession
    copies = manifest.select("file_id", "file_name", "source", "segment", F.col("landed_at").cast("timestamp"))
    merged = read_if_present(spark, f"{path}/copies", COPY_SCHEMA)
    if merged is not None:
        copies = copies.join(merged, "file_id", "left_anti")
    copies.write.mode("append").parquet(f"{path}/copies")
    table = read_if_present(spark, f"{path}/latest", LANDING_SCHEMA + ", version int")
    version = 1 + ((table.agg(F.max("version")).first()[0] or 0) if table is not None else 0)
    target = f"{path}/latest/version={version}"
    latest_landings(spark.read.schema(COPY_SCHEMA).parquet(f"{path}/copies")).write.mode("append").parquet(target)
    return spark.read.schema(LANDING_SCHEMA).parquet(target)


def write_reports(daily: DataFrame, monthly: DataFrame, path: str) -> tuple[str, str]:
    """Write the daily and monthly reports as CSV, rounded to 2 places, in date order.

    The monthly file carries only its label, headed ``date``. Both reports have one row
    per date or month, so each is written as a single sorted file.
    """
    daily_path, monthly_path = f"{path}/daily", f"{path}/monthly"
    (
        daily.select(*DAILY_COLUMNS)
        .repartition(1)
        .sortWithinPartitions("date")
        .write.mode("overwrite")
        .option("header", True)
        .csv(daily_path)
    )
    (
        monthly.repartition(1)
        .sortWithinPartitions("month_end")
        .select(F.col("month").alias("date"), *MEASURE_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .csv(monthly_path)
    )
    return daily_path, monthly_path
