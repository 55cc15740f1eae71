"""Summaries of a merged history panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def coverage(panel: DataFrame, required_start: dt.date | str) -> DataFrame:
    """One row: first and last date, distinct dates and symbols, rows, and ``too_short``.

    ``too_short`` is true when the panel is empty or starts after ``required_start``
    (compared as a plain date, even on a weekend or holiday).
    """
    req = F.to_date(F.lit(str(required_start)))
    return panel.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").cast(LongType()).alias("n_dates"),
        F.count_distinct("symbol").cast(LongType()).alias("n_symbols"),
        F.count(F.lit(1)).cast(LongType()).alias("n_rows"),
    ).select(
        "*",
        req.alias("required_start"),
        ((F.col("n_rows") == 0) | (F.col("first_date") > req)).alias("too_short"),
    )
