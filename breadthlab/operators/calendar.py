"""The shared trading calendar and weekday spines.

Moving windows count trading dates of the whole panel, not a symbol's own rows: a
date a symbol missed still uses a slot. The calendar numbers the distinct panel dates
1, 2, ... so that a window of ``w`` dates is the ``day_idx`` range ``d-w+1 .. d``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# The calendar has one row per trading date (about 250 a year), whatever the number of
# instruments, so it is always broadcast to the panel. Its size has a hard bound: dates
# come from ``ddMMyyyy`` file names restricted to weekdays, so there are at most
# 261 * 10_000 of them (about 2.6 million rows of 12 bytes), and in practice a few
# thousand.


def trading_calendar(panel: DataFrame) -> DataFrame:
    """``(date, day_idx)`` for every distinct panel date, numbered without gaps.

    Dates whose rows all have null measures are trading dates too. The numbering is
    a global ``row_number`` over the distinct dates only, a few thousand rows at most.
    """
    dates = panel.select("date").distinct()
    return dates.select(
        "date", F.row_number().over(Window.orderBy("date")).cast(IntegerType()).alias("day_idx")
    )


def with_day_index(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach ``day_idx`` to every panel row; the calendar side is broadcast."""
    return panel.join(F.broadcast(calendar), "date")


def weekday_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end``, both inclusive; empty if start > end."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    days = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return (
        spark.range(1)
        .select(F.explode(days).alias("date"))
        .where(F.weekday("date") < 5)
    )


def pending_dates(spine: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Spine dates the store does not hold; every missing date counts."""
    return spine.join(stored_dates.select("date").distinct(), "date", "left_anti")
