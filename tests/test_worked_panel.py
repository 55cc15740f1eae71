"""A small hand-made panel whose daily and monthly breadth is worked out by hand.

Horizons are (2, 1), (3, 2) and (4, 3) for both measures. The symbols cover a gap that
still uses calendar slots, a flat series, a late listing, and dates where delivery has
no eligible symbol or price has none.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from breadthlab.operators.breadth import filter_report_range, monthly_breadth, round_daily
from breadthlab.operators.ingest import PANEL_SCHEMA
from breadthlab.plans.breadth import full_history_breadth

H = ((2, 1), (3, 2), (4, 3))
D = dt.date

# (date, symbol, close, delivery); None is a null cell, absent symbols have no row.
ROWS = [
    (D(2024, 1, 26), "UP", 10, 50), (D(2024, 1, 26), "DOWN", 20, None), (D(2024, 1, 26), "FLAT", 100.1, None),
    (D(2024, 1, 26), "GAP", 100, None),
    (D(2024, 1, 29), "UP", 11, 40), (D(2024, 1, 29), "DOWN", 19, None), (D(2024, 1, 29), "FLAT", 100.1, None),
    (D(2024, 1, 29), "GAP", 30, None),
    (D(2024, 1, 30), "UP", 12, 30), (D(2024, 1, 30), "DOWN", 18, None), (D(2024, 1, 30), "FLAT", 100.1, None),
    (D(2024, 1, 30), "NEW", 5, None),
    (D(2024, 1, 31), "UP", 13, None), (D(2024, 1, 31), "DOWN", 17, 10), (D(2024, 1, 31), "FLAT", 100.1, None),
    (D(2024, 1, 31), "GAP", 20, None), (D(2024, 1, 31), "NEW", 6, None),
    (D(2024, 3, 1), "UP", 14, 20), (D(2024, 3, 1), "DOWN", 16, 20), (D(2024, 3, 1), "FLAT", 100.1, None),
    (D(2024, 3, 1), "GAP", 15, None), (D(2024, 3, 1), "NEW", 7, 1),
    (D(2024, 3, 4), "UP", None, 10), (D(2024, 3, 4), "DOWN", None, 30), (D(2024, 3, 4), "FLAT", None, None),
    (D(2024, 3, 4), "NEW", None, 2),
    (D(2024, 3, 5), "UP", 16, 5), (D(2024, 3, 5), "DOWN", 14, 40), (D(2024, 3, 5), "FLAT", 100.1, None),
    (D(2024, 3, 5), "NEW", None, 3),
]

DAILY = [
    (D(2024, 1, 30), 1, 1, 1, 3, 33.33, 33.33, 33.33, 0, 1, 0, 1, 0.0, 100.0, 0.0),
    (D(2024, 1, 31), 1, 1, 2, 4, 25.0, 25.0, 50.0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    (D(2024, 3, 1), 2, 2, 1, 5, 40.0, 40.0, 20.0, 0, 0, 1, 1, 0.0, 0.0, 100.0),
    (D(2024, 3, 5), 0, 0, 3, 3, 0.0, 0.0, 100.0, 2, 1, 0, 3, 66.67, 33.33, 0.0),
]

MONTHLY = [
    ("Jan-24", 1.0, 1.0, 1.5, 3.5, 29.17, 29.17, 41.67, 0.0, 0.5, 0.0, 0.5, 0.0, 50.0, 0.0),
    ("Feb-24", *([None] * 14)),
    ("Mar-24", 1.0, 1.0, 2.0, 4.0, 20.0, 20.0, 60.0, 1.0, 0.5, 0.5, 2.0, 33.33, 16.67, 50.0),
]


def _dec(v):
    return None if v is None else Decimal(str(v))


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame([(d, s, _dec(c), _dec(v)) for d, s, c, v in ROWS], PANEL_SCHEMA)


def test_daily_rows(panel):
    daily = round_daily(full_history_breadth(panel, H, H)).orderBy("date").collect()
    assert [tuple(r) for r in daily] == DAILY


def test_monthly_rows_are_unweighted_means_with_empty_months(panel):
    monthly = monthly_breadth(full_history_breadth(panel, H, H)).orderBy("month_end").collect()
    assert [tuple(r)[1:] for r in monthly] == MONTHLY


def test_range_after_averages_keeps_values(panel):
    daily = full_history_breadth(panel, H, H)
    one = round_daily(filter_report_range(daily, "2024-01-31", "2024-01-31")).collect()
    assert [tuple(r) for r in one] == [DAILY[1]]
    assert monthly_breadth(filter_report_range(daily, "2024-01-31", "2024-01-31")).count() == 1
