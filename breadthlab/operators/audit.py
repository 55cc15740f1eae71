"""Validation and monitoring reports over the landing log, the file lines and the panel.

Each report is one or two aggregates. Reports over the lines table first collapse
repeated lines and then aggregate per copy, so their shuffles carry per-copy partial
counts rather than lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from breadthlab.functions import file_date, is_plain_number, parse_measure, strip_ws
from breadthlab.operators.ingest import EQUITY_SERIES, equity_rows, staged_rows
from breadthlab.sources.store import materialize
from breadthlab.sources.dayfiles import (
    CLOSE,
    DATE1,
    DELIV,
    SERIES,
    SYMBOL,
    bind_lines,
    cell,
    choose_copies,
    copies_with_layout,
    counted_copies,
    copy_profiles,
    latest_landings,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _lag_micros(landed_at: Column, date: Column) -> Column:
    """Microseconds from the trading date at 00:00 to the landing time (local clock)."""
    start = date.cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, landed_at.cast("timestamp_ntz"))


def delay_days(landed_at: Column | str, date: Column | str) -> Column:
    """Whole days from the trading date at 00:00 to the landing time."""
    landed_at, date = (F.col(c) if isinstance(c, str) else c for c in (landed_at, date))
    return F.floor(_lag_micros(landed_at, date) / MICROS_PER_DAY).cast(LongType())


def ingest_audit(spine: DataFrame, per_date: DataFrame) -> DataFrame:
    """Per expected weekday: loaded or not, panel rows, running trading-day number.

    ``per_date`` has the panel's dates and their rows (``date, n_rows``).

    The running number is a window over the spine only (one row per weekday).
    """
    from pyspark.sql import Window

    joined = spine.join(F.broadcast(per_date), "date", "left")
    loaded = F.col("n_rows").isNotNull()
    running = F.sum(loaded.cast("int")).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select(
        "date",
        loaded.alias("loaded"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast(LongType()).alias("n_rows"),
        F.when(loaded, running).cast(IntegerType()).alias("trading_day"),
    )


def file_quality_report(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per counted copy: data lines, EQ rows, layout flags, unparsable measures, chosen.

    Each line is reduced to three flags before repeated lines are removed, so that
    shuffle carries two integers and three booleans per line, never its text.
    """
    copies = copies_with_layout(manifest, lines)
    bound = bind_lines(lines, copies, manifest)
    is_eq = F.coalesce(strip_ws(cell(SERIES)) == EQUITY_SERIES, F.lit(False))
    has_close = F.array_contains("names", CLOSE)
    has_deliv = F.array_contains("names", DELIV)
    bad = lambda name, present: is_eq & present & ~F.coalesce(is_plain_number(cell(name)), F.lit(False))
    flags = bound.select(
        "file_id",
        "line_no",
        is_eq.alias("_eq"),
        bad(CLOSE, has_close).alias("_bad_close"),
        bad(DELIV, has_deliv).alias("_bad_deliv"),
    ).dropDuplicates(["file_id", "line_no"])
    per_copy = flags.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("_eq").alias("eq_rows"),
        F.count_if("_bad_close").alias("bad_close"),
        F.count_if("_bad_deliv").alias("bad_deliv"),
    )
    chosen = choose_copies(copies).select("file_id", F.lit(True).alias("chosen"))
    zero = F.lit(0).cast(LongType())
    return (
        copies.join(per_copy, "file_id", "left")
        .join(chosen, "file_id", "left")
        .select(
            F.col("file_id").cast(LongType()).alias("file_id"),
            "date",
            "source",
            "segment",
            F.coalesce(F.col("data_lines").cast(LongType()), zero).alias("data_lines"),
            F.coalesce(F.col("eq_rows").cast(LongType()), zero).alias("eq_rows"),
            F.coalesce(F.array_contains("names", CLOSE), F.lit(False)).alias("has_close"),
            F.coalesce(F.array_contains("names", DELIV), F.lit(False)).alias("has_deliv"),
            F.coalesce(F.col("bad_close").cast(LongType()), zero).alias("bad_close"),
            F.coalesce(F.col("bad_deliv").cast(LongType()), zero).alias("bad_deliv"),
            F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen"),
        )
    )


def rejected_copies(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landed copy that gives no panel row, with the first reason that applies."""
    latest = latest_landings(manifest).select("file_id", F.lit(True).alias("_latest"))
    profiles = copy_profiles(lines).select("file_id", "has_data", "header")
    copies = copies_with_layout(manifest, lines)
    chosen = choose_copies(copies).select("file_id", F.lit(True).alias("_chosen"))
    contributing = (
        staged_rows(manifest, lines).select("file_id").distinct().withColumn("_rows", F.lit(True))
    )
    names = F.transform(F.split(F.col("header"), ",", -1), lambda x: strip_ws(x))
    date = file_date("file_name")
    has_cols = (
        F.array_contains(names, SYMBOL) & F.array_contains(names, SERIES) & F.array_contains(names, CLOSE)
    )
    reason = (
        F.when(F.col("_latest").isNull(), F.lit("superseded"))
        .when(date.isNull(), F.lit("bad_name"))
        .when(F.weekday(date) >= 5, F.lit("weekend"))
        .when(~F.coalesce(F.col("has_data"), F.lit(False)), F.lit("header_only"))
        .when(F.col("_chosen").isNull(), F.lit("not_chosen"))
        .when(~F.coalesce(has_cols, F.lit(False)), F.lit("missing_column"))
        .otherwise(F.lit("no_eq_rows"))
    )
    return (
        manifest.join(latest, "file_id", "left")
        .join(profiles, "file_id", "left")
        .join(chosen, "file_id", "left")
        .join(contributing, "file_id", "left")
        .where(F.col("_rows").isNull())
        .select(
            F.col("file_id").cast(LongType()).alias("file_id"),
            "file_name",
            "source",
            reason.alias("reason"),
        )
    )


def unparsable_values(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Measure cells of ingested rows that are not plain numbers and became nulls."""
    rows = staged_rows(manifest, lines)
    cells = F.array(
        *[
            F.when(
                F.array_contains("names", name)
                & ~F.coalesce(is_plain_number(cell(name)), F.lit(False)),
                F.struct(F.lit(name).alias("column"), cell(name).alias("text")),
            )
            for name in (CLOSE, DELIV)
        ]
    )
    return (
        rows.select("date", "symbol", "file_id", "line_no", F.explode(cells).alias("c"))
        .where(F.col("c").isNotNull())
        .select("date", "symbol", "file_id", "line_no", "c.column", "c.text")
        .dropDuplicates(["date", "symbol", "column", "file_id", "line_no"])
        .select("date", "symbol", "column", "text")
    )


def source_disagreements(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """(date, segment, symbol) whose parsable EQ closes differ across two or more sources."""
    copies = copies_with_layout(manifest, lines)
    bound = bind_lines(lines, copies, manifest)
    closes = equity_rows(bound).select(
        "date", "segment", "symbol", "source", parse_measure(cell(CLOSE)).alias("close")
    ).where(F.col("close").isNotNull())
    return (
        closes.groupBy("date", "segment", "symbol")
        .agg(
            F.count_distinct("source").cast(LongType()).alias("n_sources"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where((F.col("n_sources") >= 2) & (F.col("min_close") != F.col("max_close")))
    )


def symbol_coverage(classified: DataFrame) -> DataFrame:
    """Per symbol: history span and density, first price- and delivery-eligible dates."""
    return classified.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
        F.count("close_price").cast(LongType()).alias("n_close"),
        F.count("deliv_per").cast(LongType()).alias("n_deliv"),
        F.min(F.when(F.col("eligible_p"), F.col("date"))).alias("first_price_eligible"),
        F.min(F.when(F.col("eligible_d"), F.col("date"))).alias("first_deliv_eligible"),
    )


def layout_census(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct trimmed header layouts among counted copies, with how many copies use each."""
    copies = copies_with_layout(manifest, lines).where(F.col("header").isNotNull())
    layout = F.array_join("names", ",")
    return (
        copies.groupBy(layout.alias("layout"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_copies"),
            F.max(F.array_contains("names", CLOSE)).alias("has_close"),
            F.max(F.array_contains("names", DELIV)).alias("has_deliv"),
        )
    )


def delivery_zero_days(daily: DataFrame) -> DataFrame:
    """Daily rows whose delivery columns are zeros because nothing was delivery-eligible."""
    return daily.where(F.col("total_d") == 0).select("date", "total_p")


def dropped_dates(classified: DataFrame) -> DataFrame:
    """Calendar dates without a daily row: no symbol was price-eligible there."""
    return (
        classified.groupBy("date")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
            F.count("close_price").cast(LongType()).alias("n_close"),
            F.count_if("eligible_d").cast(LongType()).alias("deliv_eligible"),
            F.count_if("eligible_p").alias("_price_eligible"),
        )
        .where(F.col("_price_eligible") == 0)
        .drop("_price_eligible")
    )


def eligibility_counts(classified: DataFrame) -> DataFrame:
    """Per date and measure: panel rows, non-null values and eligible symbols."""
    per_date = classified.groupBy("date").agg(
        F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
        F.count("close_price").cast(LongType()).alias("n_p"),
        F.count("deliv_per").cast(LongType()).alias("n_d"),
        F.count_if("eligible_p").cast(LongType()).alias("e_p"),
        F.count_if("eligible_d").cast(LongType()).alias("e_d"),
    )
    both = F.array(
        F.struct(F.lit("price").alias("measure"), F.col("n_p").alias("n_values"), F.col("e_p").alias("n_eligible")),
        F.struct(F.lit("delivery").alias("measure"), F.col("n_d").alias("n_values"), F.col("e_d").alias("n_eligible")),
    )
    return per_date.select("date", "n_rows", F.explode(both).alias("m")).select(
        "date", "m.measure", "n_rows", "m.n_values", "m.n_eligible"
    )


def still_pending_dates(spine: DataFrame, panel: DataFrame, manifest: DataFrame) -> DataFrame:
    """Spine dates without panel rows, with how many copies ever landed for them."""
    per_date = (
        manifest.select(file_date("file_name").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )
    missing = spine.join(panel.select("date").distinct(), "date", "left_anti")
    return missing.join(per_date, "date", "left").select(
        "date", F.coalesce(F.col("n_copies"), F.lit(0)).cast(LongType()).alias("n_copies")
    )


def late_landings(manifest: DataFrame, days: int = 7) -> DataFrame:
    """Counted copies that landed more than ``days`` whole days after their trading date."""
    return (
        counted_copies(manifest)
        .withColumn("delay_days", delay_days("landed_at", "date"))
        .where(F.col("delay_days") > days)
        .select(
            "file_id",
            "date",
            "source",
            "segment",
            F.col("landed_at").cast(TimestampType()).alias("landed_at"),
            "delay_days",
        )
    )


def date_mismatch_rows(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Ingested rows whose in-file date (dd-MMM-yyyy) is not the file-name date."""
    rows = staged_rows(manifest, lines).where(F.array_contains("names", DATE1))
    raw = cell(DATE1)
    parsed = F.try_to_date(strip_ws(raw), "dd-MMM-yyyy")
    return (
        rows.select("date", "symbol", "file_id", "line_no", raw.alias("date1"), parsed.alias("_d"))
        .where(F.col("_d").isNull() | (F.col("_d") != F.col("date")))
        .dropDuplicates(["date", "symbol", "file_id", "line_no"])
        .select("date", "symbol", "date1")
    )


# Largest number of repeated line keys broadcast to the second pass of
# :func:`repeated_lines` (two integers each); above it that pass joins by shuffle.
BROADCAST_MAX_REPEATED_KEYS = 2_000_000


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` written more than once, and whether all copies match.

    Two passes over the lines. The first counts copies per key with a partial
    aggregate over the two integer columns only; the second reads the text of just
    the repeated keys (a broadcast semi-join while their number is under the limit)
    and compares it. Texts of lines written once never leave their scan task.
    """
    counts = (
        lines.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("n"))
        .where(F.col("n") > 1)
    )
    repeated = materialize(counts)
    keys = repeated.select("file_id", "line_no")
    if repeated.count() <= BROADCAST_MAX_REPEATED_KEYS:
        keys = F.broadcast(keys)
    same = (
        lines.join(keys, ["file_id", "line_no"], "left_semi")
        .groupBy("file_id", "line_no")
        .agg((F.min("line") == F.max("line")).alias("same_text"))
    )
    return repeated.join(same, ["file_id", "line_no"]).select("file_id", "line_no", "n", "same_text")


def _landing_lags(manifest: DataFrame) -> DataFrame:
    date = file_date("file_name")
    return manifest.withColumn("date", date).where(F.col("date").isNotNull()).withColumn(
        "lag_hours", (_lag_micros(F.col("landed_at"), F.col("date")) / MICROS_PER_HOUR).cast(DoubleType())
    )


def landing_lag_by_source(manifest: DataFrame) -> DataFrame:
    """Per source and month of the trading date: copies landed and their lag in hours."""
    return (
        _landing_lags(manifest)
        .groupBy("source", F.last_day("date").alias("month_end"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("n_copies"),
            F.min("lag_hours").alias("min_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.avg("lag_hours").alias("mean_lag_hours"),
        )
    )


def approx_landing_lag_quantiles(manifest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: exact copy count and approximate median and 99th-percentile lag.

    ``percentile_approx`` keeps a bounded summary per partition and merges them, so the
    cost does not grow with the number of copies; its rank error is ``1 / accuracy``.
    """
    q = F.percentile_approx("lag_hours", [0.5, 0.99], accuracy)
    return (
        _landing_lags(manifest)
        .groupBy("source")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("n_copies"), q.alias("_q"))
        .select(
            "source",
            "n_copies",
            F.col("_q")[0].alias("p50_lag_hours"),
            F.col("_q")[1].alias("p99_lag_hours"),
        )
    )


__all__ = [
    "approx_landing_lag_quantiles",
    "date_mismatch_rows",
    "delivery_zero_days",
    "dropped_dates",
    "eligibility_counts",
    "file_quality_report",
    "ingest_audit",
    "landing_lag_by_source",
    "late_landings",
    "layout_census",
    "rejected_copies",
    "repeated_lines",
    "source_disagreements",
    "still_pending_dates",
    "symbol_coverage",
    "unparsable_values",
]
