"""From bound cells to the long panel ``(date, symbol, close_price, deliv_per)``.

The panel holds one row per ``(date, symbol)`` of the ordinary equity rows (series
exactly ``EQ`` after trimming) of the copy chosen for each day. A copy whose header
lacks ``SYMBOL``, ``SERIES`` or ``CLOSE_PRICE`` supplies nothing. Unparsable measures
become nulls and the row stays. A symbol repeated on one date fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, DateType, StringType

from breadthlab.functions import MEASURE_TYPE, parse_measure, strip_ws
from breadthlab.sources.dayfiles import (
    CLOSE,
    DELIV,
    SERIES,
    SYMBOL,
    bind_lines,
    cell,
    chosen_copies,
    copies_with_layout,
    scan_day_files,
    COUNTED_COPIES_CTE,
)

PANEL_SCHEMA = StructType([
    StructField("date", DateType()),
    StructField("symbol", StringType()),
    StructField("close_price", MEASURE_TYPE),
    StructField("deliv_per", MEASURE_TYPE),
])

EQUITY_SERIES = "EQ"

# Rows of a panel partition: at most MOST_ROWS, which bounds the memory of a task; fewer, down
# to LEAST_ROWS, where that keeps more cores busy.
LEAST_ROWS, MOST_ROWS = 20_000, 200_000


def normalize_fields(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Scanned rows with symbol and series trimmed; ``changed`` marks rows trimming altered."""
    scanned = scan_day_files(manifest, lines)
    sym, ser = strip_ws("symbol"), strip_ws("series")
    changed = F.coalesce(F.col("symbol") != sym, F.lit(False)) | F.coalesce(
        F.col("series") != ser, F.lit(False)
    )
    return scanned.select(
        "file_id", "line_no", sym.alias("symbol"), ser.alias("series"), changed.alias("changed")
    )


def equity_rows(bound: DataFrame) -> DataFrame:
    """Bound rows whose trimmed series is exactly ``EQ`` (case matters), symbol trimmed."""
    return (
        bound.withColumn("symbol", strip_ws(cell(SYMBOL)))
        .withColumn("series", strip_ws(cell(SERIES)))
        .where(F.col("series") == EQUITY_SERIES)
        .where(F.col("symbol").isNotNull())
    )


def filter_series(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """EQ rows of the chosen copy of each day, one per distinct line, raw measure cells.

    Repeated lines are removed after the series filter, so only EQ rows are shuffled.
    """
    copies = chosen_copies(manifest, lines)
    bound = bind_lines(lines, copies, manifest)
    return equity_rows(bound).select(
        "date",
        F.col("file_id").cast(LongType()).alias("file_id"),
        "line_no",
        "symbol",
        cell(CLOSE).alias("close_text"),
        cell(DELIV).alias("deliv_text"),
    ).dropDuplicates(["file_id", "line_no"])


def staged_rows(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """EQ rows of the chosen, usable copy of each day, measures parsed, repeats kept.

    Keeps ``file_id, line_no, source, segment`` for auditing and the clean store, and
    ``names`` / ``cells`` so that every column of the row can be stored.
    """
    return equity_measures(chosen_copies(manifest, lines), lines, manifest)


def equity_measures(copies: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """EQ rows of the given copies, measures parsed, repeats kept.

    A copy whose header lacks a needed name gives none.
    """
    copies = copies.where(
        F.array_contains("names", SYMBOL)
        & F.array_contains("names", SERIES)
        & F.array_contains("names", CLOSE)
    )
    bound = bind_lines(lines, copies, manifest)
    return equity_rows(bound).select(
        "date",
        "symbol",
        parse_measure(cell(CLOSE)).alias("close_price"),
        parse_measure(cell(DELIV)).alias("deliv_per"),
        F.col("file_id").cast(LongType()).alias("file_id"),
        "line_no",
        "source",
        "segment",
        "names",
        "cells",
    )


def collapse_lines(rows: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per ``keys``; repeated lines (same ``file_id, line_no``) count once.

    ``repeated`` marks keys that stand on several different lines. Repeated lines carry the
    same text, so any of them supplies the values; the aggregate uses only fixed-width
    buffers and runs as a hash aggregate.
    """
    return rows.groupBy(*keys).agg(
        F.min("close_price").alias("close_price"),
        F.min("deliv_per").alias("deliv_per"),
        *[F.first(c).alias(c) for c in extra],
        ((F.min("file_id") != F.max("file_id")) | (F.min("line_no") != F.max("line_no"))).alias("repeated"),
    )


def collapse_repeats(rows: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """:func:`collapse_lines` where a key on two different lines fails the job.

    The check is part of the ``date`` column, so no consumer can prune it away.
    """
    message = F.concat(
        F.lit("repeated (date, symbol) in the day files: "),
        F.col("date").cast("string"),
        F.lit(" "),
        F.col("symbol"),
    )
    checked_date = F.when(F.col("repeated"), F.raise_error(message).cast(DateType())).otherwise(F.col("date"))
    return collapse_lines(rows, keys, extra).select(
        *[checked_date.alias("date") if k == "date" else F.col(k) for k in keys],
        "close_price",
        "deliv_per",
        *extra,
    )


def panel_partitions(rows: int, cores: int) -> int:
    """How many partitions a panel of about this many rows needs, whatever the session's setting."""
    return max(1, -(-rows // MOST_ROWS), min(cores, -(-rows // LEAST_ROWS)))


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """The rows shuffled by ``keys`` into as many partitions as about ``size`` rows need."""
    return rows.repartition(panel_partitions(size, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def by_symbol(rows: DataFrame, size: int) -> DataFrame:
    """The rows shuffled by symbol into partitions that fit about ``size`` rows.

    The shuffle also serves the per-symbol moving-average windows downstream. A symbol holds
    at most one row per trading date, so no symbol group outgrows the calendar.
    """
    return spread(rows, size, "symbol")


def ingest_day_files(manifest: DataFrame, lines: DataFrame, extra: tuple[str, ...] = (),
                     numbers: dict[str, str] | None = None) -> DataFrame:
    """The long panel of closing price and delivery percentage per trading date and symbol.

    EQ rows are shuffled once, by symbol; Parquet counts the lines without reading them.
    ``extra`` names further columns of the staged rows to keep, and ``numbers`` gives new
    columns with the header name of the cells to read them from, by the rules for measures.
    """
    numbers = numbers or {}
    staged = staged_rows(manifest, lines).withColumns({name: parse_measure(cell(header)) for name, header in numbers.items()})
    extra = (*extra, *numbers)
    rows = collapse_repeats(by_symbol(staged, lines.count()), ["symbol", "date"], extra)
    return rows.select("date", "symbol", "close_price", "deliv_per", *extra)


def duplicate_keys(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Symbols with more than one EQ row within one counted copy, chosen or not."""
    copies = copies_with_layout(manifest, lines)
    bound = bind_lines(lines, copies, manifest)
    return (
        equity_rows(bound)
        .select("file_id", "date", "source", "symbol", "line_no")
        .dropDuplicates(["file_id", "line_no"])
        .groupBy("file_id", "date", "source", "symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.col("file_id").cast(LongType()).alias("file_id"),
            "date",
            "source",
            "symbol",
            F.col("n").cast(LongType()).alias("n"),
        )
    )


# DuckDB statement of the panel rules (see ``breadthlab.sources.dayfiles``); the tests
# compare the Spark panel with it.
_PLAIN = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
PANEL_CTE = COUNTED_COPIES_CTE + rf""",
usable_chosen AS (
    SELECT c.* FROM copies c JOIN chosen USING (file_id)
    WHERE list_contains(c.names, 'SYMBOL') AND list_contains(c.names, 'SERIES')
      AND list_contains(c.names, 'CLOSE_PRICE')
),
equity_lines AS (
    SELECT b.date, b.file_id, b.line_no,
           regexp_replace(b.symbol_raw, '^\s+|\s+$', '', 'g') AS symbol,
           b.close_text, b.deliv_text
    FROM cells_by_name b JOIN usable_chosen u USING (file_id)
    WHERE regexp_replace(b.series_raw, '^\s+|\s+$', '', 'g') = 'EQ'
),
panel AS (
    SELECT date, symbol,
           CASE WHEN regexp_full_match(regexp_replace(close_text, '^\s+|\s+$', '', 'g'), {_PLAIN})
                THEN TRY_CAST(regexp_replace(close_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4))
           END AS close_price,
           CASE WHEN regexp_full_match(regexp_replace(deliv_text, '^\s+|\s+$', '', 'g'), {_PLAIN})
                THEN TRY_CAST(regexp_replace(deliv_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4))
           END AS deliv_per
    FROM equity_lines
)
"""

INGEST_DAY_FILES_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

NORMALIZE_FIELDS_SQL = rf"""WITH {COUNTED_COPIES_CTE}
SELECT file_id, line_no,
       regexp_replace(symbol_raw, '^\s+|\s+$', '', 'g') AS symbol,
       regexp_replace(series_raw, '^\s+|\s+$', '', 'g') AS series,
       coalesce(symbol_raw <> regexp_replace(symbol_raw, '^\s+|\s+$', '', 'g'), false)
         OR coalesce(series_raw <> regexp_replace(series_raw, '^\s+|\s+$', '', 'g'), false) AS changed
FROM cells_by_name
"""

FILTER_SERIES_SQL = rf"""WITH {COUNTED_COPIES_CTE}
SELECT b.date, b.file_id, b.line_no, regexp_replace(b.symbol_raw, '^\s+|\s+$', '', 'g') AS symbol,
       b.close_text, b.deliv_text
FROM cells_by_name b JOIN chosen USING (file_id)
WHERE regexp_replace(b.series_raw, '^\s+|\s+$', '', 'g') = 'EQ' AND b.symbol_raw IS NOT NULL
"""

DUPLICATE_KEYS_SQL = rf"""WITH {COUNTED_COPIES_CTE}
SELECT file_id, date, source, regexp_replace(symbol_raw, '^\s+|\s+$', '', 'g') AS symbol, count(*) AS n
FROM cells_by_name
WHERE regexp_replace(series_raw, '^\s+|\s+$', '', 'g') = 'EQ' AND symbol_raw IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""
