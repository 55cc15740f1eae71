"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The folder holds ``dayfile_manifest``, ``dayfile_lines``, ``close_history_wide`` and
``deliv_history_wide`` as Parquet. Every job returns a DataFrame; jobs that must leave
files behind (the clean store, matrices, reports) write them under a fresh run folder
in the cluster's shared folder (``spark.checkpoint.dir``) unless given a path.

Jobs that reuse the panel several times compute it once and checkpoint it to the
shared folder, which also bounds the lineage an executor loss has to replay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breadthlab.operators import audit
from breadthlab.operators.breadth import DAILY_SCHEMA, daily_breadth, filter_report_range, monthly_breadth, report_section
from breadthlab.operators.calendar import pending_dates as missing_from_spine
from breadthlab.operators.calendar import trading_calendar as calendar_of
from breadthlab.operators.calendar import weekday_spine
from breadthlab.operators.ingest import (
    duplicate_keys as duplicate_keys_of,
    filter_series as filter_series_of,
    ingest_day_files as panel_of,
    normalize_fields as normalize_fields_of,
    staged_rows,
)
from breadthlab.operators.trend import DEFAULT_HORIZONS, classify, moving_averages, trend_states
from breadthlab.plans import breadth as plans
from breadthlab.plans import evidence, hindsight
from breadthlab.plans.history import coverage
from breadthlab.sources import dayfiles, store, wide
from breadthlab.sources.tables import day_file_tables, read_table

# Fixed parameters of the standard reports over the landed span.
SPINE_START, SPINE_END = dt.date(2019, 1, 1), dt.date(2021, 12, 31)
HISTORY_SPINE_START = dt.date(2018, 1, 1)
AS_OF = dt.date(2021, 12, 31)
KNOWN_AT = dt.datetime(2021, 6, 30, 23, 59, 59)
RESUME_CUTOFF = dt.datetime(2020, 6, 30, 23, 59, 59)
INCREMENT_CUTOFF = dt.date(2021, 6, 30)
SHORT_HORIZONS = ((20, 10), (50, 25), (100, 50))
DELIVERY_HORIZONS = ((42, 30), (84, 60), (168, 120))


def _moment(at: dt.datetime) -> Column:
    """A landing time as it was written, whatever time zone Python or the session uses."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _day_files(spark: SparkSession, folder: str, start: dt.date | None = None,
               end: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The landing log and its lines, cut to files dated from ``start`` to ``end`` before any text is read."""
    m, l = day_file_tables(spark, folder)
    if start is None and end is None:
        return m, l
    day = dayfiles.file_date("file_name")
    m = m.where(day.between(F.lit(start or dt.date.min), F.lit(end or dt.date.max)))
    return m, dayfiles.lines_of(m, l)


def _panel(spark: SparkSession, folder: str, landed_by: dt.datetime | None = None,
           as_of: dt.date | None = None, start: dt.date | None = None) -> DataFrame:
    """The panel, stored once: all of it, from ``start``, or what a report for the year ending ``as_of`` reads."""
    start = plans.report_bounds(as_of)[0] if as_of else start
    m, l = _day_files(spark, folder, start, as_of)
    if landed_by is not None:
        m = m.where(F.col("landed_at") <= _moment(landed_by))
    return _some_rows(store.materialize(panel_of(m, l)))


def _some_rows(panel: DataFrame) -> DataFrame:
    """The panel, unless no file gave it any row."""
    if panel.isEmpty():
        raise ValueError("no data found: no daily file holds a row of ordinary equity")
    return panel


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return plans.classified_panel(_panel(spark, folder))


# Ingestion -----------------------------------------------------------------------

def latest_landings(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Latest landing per (file_name, source, segment), with how many it superseded.

    The result is kept as a landing table, into which later calls with the same
    ``table_path`` merge what landed since.
    """
    manifest = read_table(spark, folder, "dayfile_manifest")
    return store.merge_landings(manifest, table_path or store.run_folder(spark, "landings"))


def scan_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every counted copy with cells bound by header name."""
    return dayfiles.scan_day_files(*day_file_tables(spark, folder))


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that supplies each (date, segment)."""
    return dayfiles.prefer_source(*day_file_tables(spark, folder))


def normalize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned rows with symbol and series trimmed."""
    return normalize_fields_of(*day_file_tables(spark, folder))


def filter_series(spark: SparkSession, folder: str) -> DataFrame:
    """EQ rows of each day's chosen copy."""
    return filter_series_of(*day_file_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols repeated among the EQ rows of one copy."""
    return duplicate_keys_of(*day_file_tables(spark, folder))


def _store_days(manifest: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the clean rows of the copies in ``manifest`` into the store under ``path``; return its panel."""
    dates = dayfiles.counted_copies(manifest).select("date")
    return store.write_clean_days(staged_rows(manifest, lines), dates, path, lines.count())


def _ingest(spark: SparkSession, manifest: DataFrame, lines: DataFrame, path: str,
            start: dt.date = SPINE_START, end: dt.date = SPINE_END) -> DataFrame:
    """Store the clean days and the audit of every weekday from ``start`` to ``end``; return the panel."""
    panel = _some_rows(_store_days(manifest, lines, path))
    stored = store.stored_dates(spark, path)
    audit.ingest_audit(weekday_spine(spark, start, end), stored).write.mode("overwrite").parquet(f"{path}-audit")
    return panel


def ingest_day_files(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Ingest the landed files: write the clean store and the ingest audit, return the panel.

    A repeated (date, symbol) fails the write. The audit records every weekday of the
    span as loaded or missing.
    """
    return _ingest(spark, *day_file_tables(spark, folder), store_path or store.run_folder(spark, "clean-store"))


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The panel from a folder of daily CSV files, ``<source>/<segment>/<file name>``.

    For users who have the files but no landing log. The files are read as text once.
    """
    copies, lines = dayfiles.csv_files(spark, folder)
    return _some_rows(store.materialize(panel_of(copies, store.materialize(lines))))


def clean_day_store(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Write the clean store (all columns of each chosen day's EQ rows) and read it back."""
    path = store_path or store.run_folder(spark, "clean-store")
    _store_days(*day_file_tables(spark, folder), path)
    return store.read_clean_days(spark, path).select(
        "date", "symbol", "close_price", "deliv_per", "source", "segment", "file_id", "line_no", "fields"
    )


def resume_ingest(spark: SparkSession, folder: str, cutoff: dt.datetime = RESUME_CUTOFF,
                  store_path: str | None = None) -> DataFrame:
    """Two runs into one store: the first sees copies landed by ``cutoff``, the second all.

    The second run ingests only spine weekdays the store does not hold, so stored days
    are never reread and repeating the second run changes nothing.
    """
    m, l = day_file_tables(spark, folder)
    path = store_path or store.run_folder(spark, "resume-store")
    first = m.where(F.col("landed_at") <= _moment(cutoff))
    _store_days(first, l, path)
    return ingest_pending(spark, m, l, path)


def ingest_pending(spark: SparkSession, manifest: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Add to the store every spine weekday it does not hold yet; return its panel."""
    spine = weekday_spine(spark, SPINE_START, SPINE_END)
    pending = missing_from_spine(spine, store.stored_dates(spark, path))
    pending_copies = manifest.withColumn("_d", dayfiles.file_date("file_name")).join(
        F.broadcast(pending.withColumnRenamed("date", "_d")), "_d", "left_semi"
    ).drop("_d")
    return _store_days(pending_copies, dayfiles.lines_of(pending_copies, lines), path)


def panel_as_known_at(spark: SparkSession, folder: str, known_at: dt.datetime = KNOWN_AT) -> DataFrame:
    """The panel a run at ``known_at`` would have built from the copies landed by then."""
    m, l = day_file_tables(spark, folder)
    m = m.where(F.col("landed_at") <= _moment(known_at))
    return panel_of(m, l)


# Panel analytics --------------------------------------------------------------------

def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trading dates of the panel, numbered in order."""
    return calendar_of(_panel(spark, folder))


def price_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Close-price moving averages per panel row."""
    return moving_averages(plans.indexed_panel(_panel(spark, folder)), "price")


def delivery_moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery-percentage moving averages per panel row."""
    return moving_averages(plans.indexed_panel(_panel(spark, folder)), "delivery")


def price_trend_states(spark: SparkSession, folder: str) -> DataFrame:
    """Price eligibility and trend per panel row."""
    return trend_states(plans.indexed_panel(_panel(spark, folder)), "price")


def delivery_trend_states(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery eligibility and trend per panel row."""
    return trend_states(plans.indexed_panel(_panel(spark, folder)), "delivery")


def price_daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date price breadth over all history."""
    indexed = plans.indexed_panel(_panel(spark, folder))
    return daily_breadth(classify(indexed, {"price": DEFAULT_HORIZONS}), "p")


def delivery_daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date delivery breadth over all history."""
    indexed = plans.indexed_panel(_panel(spark, folder))
    return daily_breadth(classify(indexed, {"delivery": DEFAULT_HORIZONS}), "d")


def full_history_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Price and delivery breadth on one row per price-eligible date, unrounded."""
    return plans.full_history_breadth(_panel(spark, folder))


def breadth_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Breadth of the split feed per file segment and overall, to see which segment drives it."""
    manifest, lines = (read_table(spark, folder, f"splitfile_{name}") for name in ("manifest", "lines"))
    panel = store.materialize(panel_of(manifest, lines, extra=("segment",)))
    return plans.breadth_by_segment(_some_rows(panel))


def custom_horizon_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Full-history breadth with shorter horizons (20/10, 50/25, 100/50)."""
    return plans.full_history_breadth(_panel(spark, folder), SHORT_HORIZONS, SHORT_HORIZONS)


def breadth_for_range(spark: SparkSession, folder: str, start: dt.date | None = dt.date(2021, 3, 1),
                      end: dt.date | None = dt.date(2021, 3, 31)) -> DataFrame:
    """Full-history breadth rows within [start, end]; averages still use all history."""
    return filter_report_range(plans.full_history_breadth(_panel(spark, folder)), start, end)


def incremental_breadth_update(spark: SparkSession, folder: str, cutoff: dt.date = INCREMENT_CUTOFF,
                               table_path: str | None = None) -> DataFrame:
    """Append breadth rows for new dates to the daily table at ``table_path``.

    Where there is no table yet, it is first built up to ``cutoff``. Then only dates after
    its last one are added, so its rows are never rewritten and a repeated call adds
    nothing. Of an existing table's dates, only the files of those are read that the new
    dates' windows can reach. Returns the table's rows after ``cutoff``.
    """
    path = table_path or store.run_folder(spark, "daily-breadth")
    table = store.read_if_present(spark, path, DAILY_SCHEMA)
    if table is None:
        panel = _panel(spark, folder)
        plans.full_history_breadth(panel.where(F.col("date") <= F.lit(cutoff))).write.parquet(path)
        last = spark.read.schema(DAILY_SCHEMA).parquet(path).agg(F.max("date")).first()[0] or cutoff
    else:
        last = table.agg(F.max("date")).first()[0] or cutoff
        panel = _panel_reaching_back(spark, folder, table, last)
    plans.breadth_after(panel, last).write.mode("append").parquet(path)
    return spark.read.schema(DAILY_SCHEMA).parquet(path).where(F.col("date") > F.lit(cutoff))


def _panel_reaching_back(spark: SparkSession, folder: str, table: DataFrame, last: dt.date) -> DataFrame:
    """The panel from the first date that the windows after ``last`` can need.

    Every date of the breadth table was a trading date, so as many of them as the longest
    window holds reach back far enough. If files that landed since have emptied some of these
    dates, all files are read.
    """
    reach = max(w for w, _ in DEFAULT_HORIZONS)
    start, dates = table.select("date").orderBy(F.desc("date")).limit(reach).agg(F.min("date"), F.count("*")).first()
    if dates == reach:
        panel = _panel(spark, folder, start=start)
        if panel.where(F.col("date") <= F.lit(last)).select("date").distinct().count() >= reach:
            return panel
    return _panel(spark, folder)


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: history span and density and first eligible dates."""
    return audit.symbol_coverage(_classified(spark, folder))


def symbol_trend_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive trading dates per symbol and measure in one trend class.

    Tells lasting trends from one-day flips: each row is one run with its first and
    last date and its length in trading dates.
    """
    return plans.symbol_trend_runs(_panel(spark, folder))


def delivery_zero_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose delivery breadth is zeros."""
    return audit.delivery_zero_days(plans.full_history_breadth(_panel(spark, folder)))


def dropped_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dates without a daily breadth row."""
    return audit.dropped_dates(_classified(spark, folder))


def eligibility_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and measure: rows, values and eligible symbols."""
    return audit.eligibility_counts(_classified(spark, folder))


def _panel_with(spark: SparkSession, folder: str, name: str, header: str) -> DataFrame:
    """The panel, stored once, with the numbers under ``header`` as column ``name``."""
    return _some_rows(store.materialize(panel_of(*day_file_tables(spark, folder), numbers={name: header})))


def compare_horizons(spark: SparkSession, folder: str,
                     sets: Sequence[plans.Horizons] = evidence.HORIZON_SETS) -> DataFrame:
    """Which average lengths best tell later winners from losers."""
    return evidence.compare_horizons(_panel(spark, folder), sets)


def price_delivery_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether deliveries and traded value back the price trend."""
    return evidence.price_delivery_agreement(_panel_with(spark, folder, "turnover", "TURNOVER_LACS"))


def previous_close_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Closes that the next trading date's file contradicts: wrong prices, splits, missing dates."""
    return evidence.previous_close_breaks(_panel_with(spark, folder, "stated_close", "PREV_CLOSE"))


# Reports ------------------------------------------------------------------------------

def breadth_reports(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, out_path: str | None = None,
                    price_horizons: plans.Horizons = DEFAULT_HORIZONS,
                    delivery_horizons: plans.Horizons = DEFAULT_HORIZONS) -> DataFrame:
    """The main job: ingest, write both reports for the year ending ``as_of``, return daily.

    Only files whose dates the report needs are read. Next to the reports lie the clean
    store they were made from and its audit of loaded and missing weekdays.
    """
    path = out_path or store.run_folder(spark, "reports")
    start, _, end = plans.report_bounds(as_of)
    panel = _ingest(spark, *_day_files(spark, folder, start, end), f"{path}/clean-store", start, end)
    monthly, daily = plans.breadth_reports(
        panel, as_of, horizons=price_horizons, delivery_horizons=delivery_horizons
    )
    store.write_reports(daily, monthly, path)
    return daily


def report_with_own_delivery_windows(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The reports with delivery averaged over shorter windows than price."""
    return breadth_reports(spark, folder, as_of, delivery_horizons=DELIVERY_HORIZONS)


def monthly_breadth_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly means of the report year's daily breadth, rounded."""
    monthly, _ = plans.breadth_reports(_panel(spark, folder, as_of=as_of), as_of)
    return monthly


def price_report_section(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The price section of the monthly report, with its printed column labels."""
    monthly, _ = plans.breadth_reports(_panel(spark, folder, as_of=as_of), as_of)
    return report_section(monthly, "p")


def delivery_report_section(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The delivery section of the monthly report, with its printed column labels."""
    monthly, _ = plans.breadth_reports(_panel(spark, folder, as_of=as_of), as_of)
    return report_section(monthly, "d")


def monthly_breadth_all_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of full-history daily breadth, rounded."""
    return monthly_breadth(plans.full_history_breadth(_panel(spark, folder)))


def daily_report_preview(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The five earliest rows of the rounded daily report."""
    return plans.daily_report_preview(plans.report_daily(_panel(spark, folder, as_of=as_of), as_of))


def monthly_reports_by_as_of(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    """The monthly report as issued at each month-end of ``year``."""
    ends = [
        (dt.date(year, m + 1, 1) if m < 12 else dt.date(year + 1, 1, 1)) - dt.timedelta(days=1)
        for m in range(1, 13)
    ]
    return plans.monthly_reports_by_as_of(_panel(spark, folder), ends)


def breadth_as_known_at(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2021, 6, 30),
                        known_at: dt.datetime = KNOWN_AT) -> DataFrame:
    """The rounded daily report a run on ``as_of`` would have issued from copies landed by then."""
    return plans.report_daily(_panel(spark, folder, known_at, as_of), as_of)


def point_in_time_breadth(spark: SparkSession, folder: str, start: dt.date = SPINE_START,
                          end: dt.date = SPINE_END) -> DataFrame:
    """Each date's breadth as known on its own evening, for backtests without hindsight."""
    return hindsight.point_in_time_breadth(*day_file_tables(spark, folder), start, end)


def late_copy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per copy that landed over a week late, the daily breadth rows that it changed."""
    return hindsight.late_copy_impact(*day_file_tables(spark, folder))


def write_report_files(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       out_path: str | None = None) -> DataFrame:
    """Write both reports as CSV and return the written files read back as text lines."""
    path = out_path or store.run_folder(spark, "reports")
    monthly, daily = plans.breadth_reports(_panel(spark, folder, as_of=as_of), as_of)
    daily_path, monthly_path = store.write_reports(daily, monthly, path)
    return (
        spark.read.text(daily_path).withColumn("report", F.lit("daily"))
        .unionByName(spark.read.text(monthly_path).withColumn("report", F.lit("monthly")))
        .select("report", F.col("value").alias("line"))
    )


# Stored history --------------------------------------------------------------------

def _history(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    table = "close_history_wide" if measure == "close_price" else "deliv_history_wide"
    return wide.unpivot_matrix_lines(read_table(spark, folder, table), measure)


def unpivot_close_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored close matrix as long rows, null cells kept."""
    return _history(spark, folder, "close_price")


def unpivot_deliv_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored delivery matrix as long rows, null cells kept."""
    return _history(spark, folder, "deliv_per")


def _aligned_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The aligned stored history and the dates it holds (the dates both matrices have)."""
    close_lines = read_table(spark, folder, "close_history_wide")
    deliv_lines = read_table(spark, folder, "deliv_history_wide")
    common = wide.unpivoted_dates(close_lines).intersect(wide.unpivoted_dates(deliv_lines))
    aligned = wide.align_history(
        wide.unpivot_matrix_lines(close_lines, "close_price"),
        wide.unpivot_matrix_lines(deliv_lines, "deliv_per"),
        common,
    )
    return aligned, common


def align_history(spark: SparkSession, folder: str) -> DataFrame:
    """The two stored matrices joined on common dates, every symbol of either."""
    return _aligned_history(spark, folder)[0]


def history_and_files_union(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history and the ingested panel stacked, duplicates kept, with their origin."""
    stored = align_history(spark, folder).select(F.lit("stored").alias("origin"), "*")
    files = panel_of(*day_file_tables(spark, folder)).select(F.lit("files").alias("origin"), "*")
    return stored.unionByName(files)


def _merged_history(spark: SparkSession, folder: str, until: dt.date = dt.date.max) -> DataFrame:
    """The stored history and the day files of dates that it lacks, up to ``until``."""
    stored, held = _aligned_history(spark, folder)
    m, l = day_file_tables(spark, folder)
    stored = stored.where(F.col("date") <= F.lit(until))
    m = m.where(dayfiles.file_date("file_name") <= F.lit(until))
    pending_copies = m.withColumn("_d", dayfiles.file_date("file_name")).join(
        F.broadcast(held.withColumnRenamed("date", "_d")), "_d", "left_anti"
    ).drop("_d")
    return stored.unionByName(panel_of(pending_copies, dayfiles.lines_of(pending_copies, l)))


def refresh_history(spark: SparkSession, folder: str, out_path: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Stored history plus every day-file date it lacks, one row per (date, symbol).

    The result is written below ``out_path`` as ``panel``, with its coverage beside it as
    ``coverage``.
    """
    path = out_path or store.run_folder(spark, "history")
    _merged_history(spark, folder).write.mode("overwrite").parquet(f"{path}/panel")
    panel = spark.read.parquet(f"{path}/panel")
    coverage(panel, plans.report_bounds(as_of)[0]).write.mode("overwrite").parquet(f"{path}/coverage")
    return panel


def reports_from_stored_history(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2020, 1, 31),
                                out_path: str | None = None) -> DataFrame:
    """The routine run: reports of the year ending ``as_of`` from the stored history and newer files.

    Only weekdays that the history lacks are ingested, and averages look back into it
    without limit. Writes both reports and returns the daily one.
    """
    panel = _some_rows(store.materialize(_merged_history(spark, folder, as_of)))
    monthly, daily = plans.breadth_reports(panel, as_of, warmup_days=None)
    store.write_reports(daily, monthly, out_path or store.run_folder(spark, "reports"))
    return daily


def history_coverage(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                     warmup_days: int = 745) -> DataFrame:
    """First and last date, sizes, and whether the merged history starts too late."""
    return coverage(_merged_history(spark, folder), as_of - dt.timedelta(days=warmup_days))


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays of the span the stored close history does not hold."""
    held = wide.matrix_dates(read_table(spark, folder, "close_history_wide"))
    return missing_from_spine(weekday_spine(spark, HISTORY_SPINE_START, SPINE_END), held)


def build_history_matrices(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the panel's close and delivery matrices, date-sorted; return them read back long.

    The result has ``measure, date, symbol, value`` for every cell of both written
    matrices, so a reader can check the files against the panel.
    """
    panel = _panel(spark, folder)
    path = out_path or store.run_folder(spark, "matrices")
    parts = []
    for measure in ("close_price", "deliv_per"):
        target = f"{path}/{measure}"
        wide.write_matrix(panel, measure, target)
        parts.append(
            wide.read_matrix(spark, target, "value").select(F.lit(measure).alias("measure"), "*")
        )
    return parts[0].unionByName(parts[1])


def close_matrix_roundtrip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Export the panel's closes as a wide matrix and read it back on the full grid."""
    panel = _panel(spark, folder)
    target = out_path or store.run_folder(spark, "close-matrix")
    wide.write_matrix(panel, "close_price", target)
    return wide.read_matrix(spark, target, "close_price")


# Landing-log audits ------------------------------------------------------------------

def ingest_audit(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Per spine weekday: loaded, panel rows, running trading-day number.

    With ``store_path``, it tells what that clean store holds, from the store's own record.
    """
    if store_path:
        per_date = store.stored_dates(spark, store_path)
    else:
        per_date = _some_rows(panel_of(*day_file_tables(spark, folder)).groupBy("date").agg(F.count("*").alias("n_rows")))
    return audit.ingest_audit(weekday_spine(spark, SPINE_START, SPINE_END), per_date)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report per counted copy."""
    return audit.file_quality_report(*day_file_tables(spark, folder))


def rejected_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies that give no panel row, with the first reason."""
    return audit.rejected_copies(*day_file_tables(spark, folder))


def unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cells of ingested rows that were not numbers."""
    return audit.unparsable_values(*day_file_tables(spark, folder))


def source_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Closes on which sources of the same day disagree."""
    return audit.source_disagreements(*day_file_tables(spark, folder))


def layout_census(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts among counted copies."""
    m, l = day_file_tables(spark, folder)
    return audit.layout_census(m, l)


def still_pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Spine weekdays still without data after a full ingest, with copies ever landed."""
    m, l = day_file_tables(spark, folder)
    return audit.still_pending_dates(weekday_spine(spark, SPINE_START, SPINE_END), panel_of(m, l), m)


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Counted copies landed more than seven days after their date."""
    return audit.late_landings(read_table(spark, folder, "dayfile_manifest"))


def date_mismatch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested rows whose in-file date disagrees with the file-name date."""
    return audit.date_mismatch_rows(*day_file_tables(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written more than once by retried loads."""
    return audit.repeated_lines(read_table(spark, folder, "dayfile_lines"))


def landing_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Copies and landing lag per source and month."""
    return audit.landing_lag_by_source(read_table(spark, folder, "dayfile_manifest"))


def approx_landing_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th-percentile landing lag per source."""
    return audit.approx_landing_lag_quantiles(read_table(spark, folder, "dayfile_manifest"))

