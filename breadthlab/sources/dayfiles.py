"""Landed daily files: which copies count, how their cells bind, which copy supplies a day.

Two tables describe what landed. ``dayfile_manifest`` has one row per landed copy
(``file_id, file_name, source, segment, landed_at``); ``dayfile_lines`` has one row per
text line of a copy (``file_id, line_no, line``), line 0 being the CSV header.

The rules, in the order they apply:

* A retried load can write the same ``(file_id, line_no)`` twice; it counts once.
* For each ``(file_name, source, segment)`` only the copy that landed last counts
  (ties go to the larger ``file_id``).
* A copy's trading date is the ``ddMMyyyy`` in its name. Names without one, and
  weekend dates, are not counted.
* Header names are trimmed and cells are bound by name, never by position.
* For each ``(date, segment)`` the first of stored, primary, archive whose copy has a
  data line supplies the whole day.

The lines table is the only large input. Its text is read once, for the data lines, which
are joined to the per-copy table. What each copy looks like comes from narrower scans: the
header lines through a pushed filter, and whether there are data lines from two integer
columns. Jobs over some dates only pass the copies of those dates (:func:`lines_of`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from breadthlab.functions import file_date, is_weekday, source_priority, strip_ws

# Largest number of manifest copies for which the per-copy table (one header per
# copy, a few hundred bytes) is broadcast to the line scan; above it the join shuffles.
BROADCAST_MAX_COPIES = 200_000
PUSHED_COPIES = 5_000

# Header names the ingestion needs, and the measure columns it reads.
SYMBOL, SERIES, CLOSE, DELIV, DATE1 = "SYMBOL", "SERIES", "CLOSE_PRICE", "DELIV_PER", "DATE1"


def csv_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """A landing log and its lines from a folder of files ``<source>/<segment>/<file name>``.

    Every file is one copy, read whole by one task: a daily file has a few thousand lines.
    """
    place = F.split(F.col("_metadata.file_path"), "/")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.url_decode(F.element_at(place, -1)).alias("file_name"),
        F.element_at(place, -3).alias("source"),
        F.element_at(place, -2).cast(IntegerType()).alias("segment"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
    text = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    lines = files.select("file_id", F.posexplode(text).alias("line_no", "line"))
    return files.drop("value"), lines


def latest_landings(manifest: DataFrame) -> DataFrame:
    """One row per ``(file_name, source, segment)``: the copy that landed last.

    ``superseded`` counts the other copies of the same triple. The aggregate is a
    partial/final hash aggregate, so repeated landings collapse before the shuffle.
    """
    newest = F.struct(F.col("landed_at"), F.col("file_id"))
    return (
        manifest.groupBy("file_name", "source", "segment")
        .agg(
            F.max(newest).alias("_newest"),
            (F.count(F.lit(1)) - 1).alias("superseded"),
        )
        .select(
            "file_name",
            "source",
            F.col("segment").cast(IntegerType()).alias("segment"),
            F.col("_newest.file_id").cast(LongType()).alias("file_id"),
            F.col("_newest.landed_at").alias("landed_at"),
            F.col("superseded").cast(LongType()).alias("superseded"),
        )
    )


def counted_copies(manifest: DataFrame) -> DataFrame:
    """Copies that count: the latest landing of each triple with a weekday date in its name.

    Columns: ``file_id, file_name, source, segment, landed_at, date, priority``.
    """
    return dated_copies(latest_landings(manifest).drop("superseded"))


def dated_copies(copies: DataFrame) -> DataFrame:
    """Copies with a weekday date in their name, with that ``date`` and the source's ``priority``."""
    return (
        copies.withColumn("date", file_date("file_name"))
        .where(F.col("date").isNotNull() & is_weekday("date"))
        .withColumn("priority", source_priority("source"))
    )


def lines_of(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of the copies in ``manifest``, selected inside the scan.

    For a manifest that was cut to a few dates, this keeps the scan from reading the text
    of all others. Up to ``PUSHED_COPIES`` ids are pushed as they are; of more, the range.
    """
    ids = [row.file_id for row in manifest.select("file_id").distinct().limit(PUSHED_COPIES + 1).collect()]
    if len(ids) <= PUSHED_COPIES:
        return lines.where(F.col("file_id").isin(ids))
    low, high = manifest.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.where(F.col("file_id").between(low, high))


def copy_profiles(lines: DataFrame) -> DataFrame:
    """One row per copy in the lines table: its raw header and whether it has a data line.

    Repeated lines carry the same text, so ``max`` over the header line is exact.
    """
    headers = lines.where(F.col("line_no") == 0).groupBy("file_id").agg(F.max("line").alias("header"))
    data = lines.groupBy("file_id").agg((F.max("line_no") > 0).alias("has_data"))
    return data.join(headers, "file_id", "left")


def header_names(header: Column) -> Column:
    """Header line split at commas, each name trimmed of white space, case kept."""
    return F.transform(F.split(header, ",", -1), lambda x: strip_ws(x))


def copies_with_layout(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Counted copies with their trimmed header names and data flag."""
    return with_layout(counted_copies(manifest), lines)


def with_layout(copies: DataFrame, lines: DataFrame) -> DataFrame:
    """The copies with their trimmed header names and data flag.

    A copy whose lines never landed has no header and no data.
    """
    return (
        copies.join(copy_profiles(lines), "file_id", "left")
        .withColumn("has_data", F.coalesce(F.col("has_data"), F.lit(False)))
        .withColumn("names", header_names(F.col("header")))
    )


def choose_copies(copies: DataFrame) -> DataFrame:
    """For each ``(date, segment)``, the copy that supplies the day.

    The first of stored, primary, archive whose copy has a data line wins; header-only
    copies and those of unknown sources never win. ``n_sources`` counts sources with a counted copy, header-only
    ones included. Dates whose copies are all header-only give no row.
    """
    rank = F.when(F.col("has_data") & F.col("priority").isNotNull(), F.struct(F.col("priority"), F.col("file_id")))
    return (
        copies.groupBy("date", "segment")
        .agg(
            F.min(rank).alias("_best"),
            F.count_distinct("source").alias("n_sources"),
        )
        .where(F.col("_best").isNotNull())
        .select(
            "date",
            "segment",
            F.col("_best.file_id").alias("file_id"),
            F.col("n_sources").cast(IntegerType()).alias("n_sources"),
        )
    )


def prefer_source(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The chosen copy per ``(date, segment)`` with its source and the number of sources."""
    copies = copies_with_layout(manifest, lines)
    chosen = choose_copies(copies)
    return chosen.join(copies.select("file_id", "source"), "file_id").select(
        "date", "segment", "file_id", "source", "n_sources"
    )


def chosen_copies(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-copy rows of the copies chosen to supply a day, with their header names."""
    copies = copies_with_layout(manifest, lines)
    chosen = choose_copies(copies).select("file_id")
    return copies.join(chosen, "file_id", "left_semi")


def small_side(copies: DataFrame, manifest: DataFrame) -> DataFrame:
    """Broadcast a table with one row per copy when the manifest bounds it below the limit."""
    if manifest.count() <= BROADCAST_MAX_COPIES:
        return F.broadcast(copies)
    return copies


def cell(name: str) -> Column:
    """The raw cell of column ``name`` in a bound row, or null when the header lacks it."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.get(F.col("cells"), (pos - 1).cast(IntegerType()))


def bind_lines(lines: DataFrame, copies: DataFrame, manifest: DataFrame) -> DataFrame:
    """Data lines (``line_no > 0``) of the given copies, split into cells.

    The result keeps the copy's columns plus ``line_no``, ``cells`` and ``names``;
    use :func:`cell` to read a column by header name. Repeated lines are not removed.
    """
    data = lines.where(F.col("line_no") > 0).select("file_id", "line_no", "line")
    return (
        data.join(small_side(copies, manifest), "file_id")
        .withColumn("cells", F.split(F.col("line"), ",", -1))
    )


def scan_day_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of every counted copy, cells bound by header name.

    One row per ``(file_id, line_no)``; cells are raw (untrimmed), null where the header
    lacks the name. ``has_close`` tells whether the header names ``CLOSE_PRICE``.
    Repeated lines are removed after the cells are picked, so the shuffle that finds
    them carries four cells per line rather than the whole text.
    """
    copies = copies_with_layout(manifest, lines)
    bound = bind_lines(lines, copies, manifest)
    return bound.select(
        "date",
        F.col("file_id").cast(LongType()).alias("file_id"),
        "source",
        "segment",
        "line_no",
        cell(SYMBOL).alias("symbol"),
        cell(SERIES).alias("series"),
        cell(CLOSE).alias("close_text"),
        cell(DELIV).alias("deliv_text"),
        F.array_contains("names", CLOSE).alias("has_close"),
    ).dropDuplicates(["file_id", "line_no"])


# DuckDB statement of the same rules, over tables registered under their own names;
# the tests compare the Spark results with it. Each constant is a list of CTEs that
# later statements extend.
COUNTED_COPIES_CTE = r"""
ranked_landings AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, source, segment
                                 ORDER BY landed_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY file_name, source, segment) - 1 AS superseded
    FROM dayfile_manifest
),
latest_copies AS (
    SELECT file_name, source, segment, file_id, landed_at, superseded
    FROM ranked_landings WHERE rn = 1
),
named_copies AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2),
                           '%d%m%Y')::DATE AS date
    FROM latest_copies
),
counted_copies AS (
    SELECT file_id, file_name, source, segment, landed_at, date,
           CASE source WHEN 'stored' THEN 0 WHEN 'primary' THEN 1 WHEN 'archive' THEN 2 END AS priority
    FROM named_copies WHERE date IS NOT NULL AND isodow(date) < 6
),
distinct_lines AS (
    SELECT DISTINCT file_id, line_no, line FROM dayfile_lines
),
copy_profiles AS (
    SELECT file_id, max(line) FILTER (WHERE line_no = 0) AS header, max(line_no) > 0 AS has_data
    FROM distinct_lines GROUP BY file_id
),
copies AS (
    SELECT c.*, coalesce(p.has_data, false) AS has_data, p.header,
           list_transform(string_split(p.header, ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
    FROM counted_copies c LEFT JOIN copy_profiles p USING (file_id)
),
chosen AS (
    SELECT date, segment, arg_min(file_id, priority * 1000000000000 + file_id) AS file_id
    FROM copies WHERE has_data GROUP BY date, segment
),
source_counts AS (
    SELECT date, segment, count(DISTINCT source) AS n_sources FROM copies GROUP BY date, segment
),
bound_lines AS (
    SELECT c.file_id, c.date, c.source, c.segment, l.line_no, c.names,
           string_split(l.line, ',') AS cells
    FROM distinct_lines l JOIN copies c USING (file_id)
    WHERE l.line_no > 0
),
cells_by_name AS (
    SELECT *, cells[list_position(names, 'SYMBOL')] AS symbol_raw,
              cells[list_position(names, 'SERIES')] AS series_raw,
              cells[list_position(names, 'CLOSE_PRICE')] AS close_text,
              cells[list_position(names, 'DELIV_PER')] AS deliv_text,
              list_contains(names, 'CLOSE_PRICE') AS has_close
    FROM bound_lines
)
"""

LATEST_LANDINGS_SQL = f"WITH {COUNTED_COPIES_CTE} SELECT file_name, source, segment, file_id, landed_at, superseded FROM latest_copies"

PREFER_SOURCE_SQL = f"""WITH {COUNTED_COPIES_CTE}
SELECT ch.date, ch.segment, ch.file_id, c.source, sc.n_sources::INTEGER AS n_sources
FROM chosen ch JOIN copies c USING (file_id) JOIN source_counts sc ON sc.date = ch.date AND sc.segment = ch.segment
"""

SCAN_DAY_FILES_SQL = f"""WITH {COUNTED_COPIES_CTE}
SELECT date, file_id, source, segment, line_no, symbol_raw AS symbol, series_raw AS series,
       close_text, deliv_text, has_close
FROM cells_by_name
"""
