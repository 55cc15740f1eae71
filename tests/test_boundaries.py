"""Boundary cases of the default horizons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from breadthlab.operators.breadth import DAILY_COLUMNS
from breadthlab.operators.ingest import PANEL_SCHEMA
from breadthlab.plans.breadth import full_history_breadth, report_bounds


def _series(spark, values):
    start = dt.date(2020, 1, 1)
    rows = [(start + dt.timedelta(days=i), "S", Decimal(str(v)), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_first_eligible_date_needs_120_values(spark):
    daily = full_history_breadth(_series(spark, range(1, 121))).collect()
    assert len(daily) == 1 and daily[0].bullish_p == 1 and daily[0].total_d == 0
    empty = full_history_breadth(_series(spark, range(1, 120)))
    assert empty.count() == 0 and tuple(empty.columns) == DAILY_COLUMNS


def test_flat_series_is_always_sideways(spark):
    daily = full_history_breadth(_series(spark, [100.1] * 300))
    assert daily.count() == 181
    assert daily.where(F.col("sideways_p") != 1).count() == 0


def test_report_bounds_from_as_of():
    data_start, report_start, end = report_bounds(dt.date(2001, 11, 2))
    assert (data_start, report_start, end) == (dt.date(1999, 10, 19), dt.date(2000, 11, 3), dt.date(2001, 11, 2))
