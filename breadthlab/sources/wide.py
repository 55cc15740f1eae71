"""Wide date-by-symbol matrices: reading stored history and writing/reading exports.

A matrix is a CSV file whose header is ``DATE`` followed by one symbol per field and
whose other lines are a ``yyyy-MM-dd`` date followed by one value per header symbol,
matched by position; an empty field is a missing value. Symbols are kept exactly as
written (``NA`` is a symbol, and ``&``, ``-`` or ``.`` are ordinary characters).

Reading is a long unpivot: each data line is exploded into ``(position, cell)`` and
joined to the exploded header on the position. The join is an equi-join whose keys
are spread evenly (every position has one cell per date), so it partitions cleanly
whether Spark broadcasts the header or shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from breadthlab.functions import parse_measure

DATE_KEY = "DATE"

# Largest number of symbols whose numbering (one short row each) is broadcast to the
# panel when a matrix is exported; above it the join shuffles.
BROADCAST_MAX_SYMBOLS = 1_000_000


def unpivot_matrix_lines(lines: DataFrame, value_name: str) -> DataFrame:
    """Long rows ``(date, symbol, <value_name>)`` from ``(line_no, line)`` rows of a matrix.

    Line 0 is the header. Data lines whose date does not parse are dropped; every
    header symbol gets a row for every data line, empty and missing cells included (as nulls).
    """
    header = (
        lines.where(F.col("line_no") == 0)
        .select(F.posexplode(F.split("line", ",", -1)).alias("pos", "symbol"))
        .where(F.col("pos") > 0)
    )
    width = lines.where(F.col("line_no") == 0).agg(F.max(F.size(F.split("line", ",", -1)))).first()[0] or 0
    cells = F.split("line", ",", -1)
    missing = F.array_repeat(F.lit(""), F.greatest(F.lit(0), F.lit(width) - F.size("cells")))
    cells = (
        lines.where(F.col("line_no") > 0)
        .select(cells.alias("cells"))
        .select(
            F.try_to_date(F.get("cells", 0), "yyyy-MM-dd").alias("date"),
            F.posexplode(F.concat("cells", missing)).alias("pos", "cell"),
        )
        .where(F.col("date").isNotNull() & (F.col("pos") > 0))
    )
    return cells.join(header, "pos").select(
        "date", "symbol", parse_measure(F.col("cell")).alias(value_name)
    )


def matrix_dates(lines: DataFrame) -> DataFrame:
    """Dates of the data lines of a matrix (first field, ``yyyy-MM-dd``)."""
    first = F.substring_index("line", ",", 1)
    return (
        lines.where(F.col("line_no") > 0)
        .select(F.try_to_date(first, "yyyy-MM-dd").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def unpivoted_dates(lines: DataFrame) -> DataFrame:
    """The dates :func:`unpivot_matrix_lines` gives rows for, found without unpivoting.

    A data line gives rows when its date parses, as long as the header names at least one
    symbol; the header check reads one line.
    """
    header_has_symbols = lines.where((F.col("line_no") == 0) & F.col("line").contains(",")).limit(1).count() > 0
    dates = (
        lines.where(F.col("line_no") > 0)
        .select(F.try_to_date(F.substring_index("line", ",", 1), "yyyy-MM-dd").alias("date"))
        .where(F.col("date").isNotNull())
    )
    return dates.distinct() if header_has_symbols else dates.limit(0)


def align_history(close_long: DataFrame, deliv_long: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """One panel from the two matrices on the dates both have, every symbol of either.

    The common dates are a few hundred rows and are broadcast to both sides; the
    measures are then combined with a full outer join on ``(date, symbol)``. Pass
    ``common`` when the dates are known (see :func:`unpivoted_dates`), so that neither
    matrix is unpivoted a second time just for its dates.
    """
    if common is None:
        common = close_long.select("date").distinct().intersect(deliv_long.select("date").distinct())
    c = close_long.join(F.broadcast(common), "date", "left_semi")
    d = deliv_long.join(F.broadcast(common), "date", "left_semi")
    return c.join(d, ["date", "symbol"], "full").select("date", "symbol", "close_price", "deliv_per")


def matrix_lines(panel: DataFrame, measure: str) -> DataFrame:
    """The CSV lines of a wide matrix of ``measure``: header first, then dates in order.

    Returns ``(line_no, line)``. Symbols are numbered in sorted order; each date's line
    lists the value of every symbol, empty where the panel has no value. Values are
    written as plain decimals. A matrix line is by definition one row holding every
    symbol, so this export suits matrices of up to some hundred thousand symbols.
    """
    numbered = panel.select("symbol").distinct().select(
        "symbol", F.row_number().over(Window.orderBy("symbol")).cast(IntegerType()).alias("pos")
    )
    n_symbols = numbered.count()
    symbols = F.broadcast(numbered) if n_symbols <= BROADCAST_MAX_SYMBOLS else numbered
    header = numbered.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "symbol"))), lambda x: x["symbol"]),
            ",",
        ).alias("names")
    ).select(F.lit(0).alias("line_no"), F.concat_ws(",", F.lit(DATE_KEY), "names").alias("line"))
    values = panel.join(symbols, "symbol").where(F.col(measure).isNotNull())
    per_date = values.groupBy("date").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col(measure).cast("string").alias("value")))).alias("cells")
    )
    dates = panel.select("date").distinct().join(per_date, "date", "left")
    # Each value is preceded by the commas since the value before it (or since the date).
    cells = F.coalesce("cells", F.array().cast("array<struct<pos:int,value:string>>"))
    before = F.concat(F.array(F.lit(0)), F.transform(cells, lambda x: x["pos"]))
    written = F.zip_with(
        cells, F.slice(before, F.lit(1), F.size(cells)), lambda x, last: F.concat(F.repeat(F.lit(","), x["pos"] - last), x["value"])
    )
    rest = F.repeat(F.lit(","), F.lit(n_symbols) - F.element_at(before, -1))
    data = dates.select(
        F.row_number().over(Window.orderBy("date")).cast(IntegerType()).alias("line_no"),
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.array_join(written, ""), rest).alias("line"),
    )
    return header.unionByName(data)


def write_matrix(panel: DataFrame, measure: str, path: str) -> None:
    """Write a date-sorted wide CSV of ``measure`` (header ``DATE,<symbols>``) under ``path``.

    The lines are range-partitioned by line number, so the part files, taken in name
    order, are the CSV: the first holds the header and the earliest dates. No task
    holds more than its range of dates.
    """
    (
        matrix_lines(panel, measure)
        .orderBy("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def read_matrix(spark: SparkSession, path: str, value_name: str) -> DataFrame:
    """Long rows from a wide CSV written by :func:`write_matrix` (or any such file).

    The file is read as text with line numbers from its position, so symbol columns
    need no quoting and case differences between symbols are preserved.
    """
    text = spark.read.text(path).select(F.col("value").alias("line"))
    is_header = F.substring_index("line", ",", 1) == DATE_KEY
    numbered = text.select(F.when(is_header, F.lit(0)).otherwise(F.lit(1)).alias("line_no"), "line")
    return unpivot_matrix_lines(numbered, value_name)
