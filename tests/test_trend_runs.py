"""Trend runs equal a walk along each symbol's classified rows in date order."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from breadthlab.operators.ingest import PANEL_SCHEMA
from breadthlab.plans.breadth import classified_panel, symbol_trend_runs

H = ((2, 1), (3, 2), (4, 3))


def _panel(spark):
    """Short random walks with missed dates, null cells, a flat symbol and a one-day symbol."""
    rng = random.Random(3)
    day, rows = dt.date(2024, 1, 1), []
    for _ in range(60):
        for k in range(5):
            if rng.random() < 0.1:
                continue
            close = None if rng.random() < 0.08 else Decimal(f"{20 + rng.randint(-200, 200) / 100:.2f}")
            deliv = None if rng.random() < 0.3 else Decimal(f"{rng.randint(0, 10000) / 100:.2f}")
            rows.append((day, f"S{k}", close, deliv))
        rows.append((day, "FLAT", Decimal("5.00"), Decimal("5.00")))
        day += dt.timedelta(days=1)
    rows.append((day, "ONCE", Decimal("1.00"), None))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _walk(classified):
    dates = sorted({r.date for r in classified})
    idx = {d: i for i, d in enumerate(dates)}
    runs = []
    for measure, col in (("price", "trend_p"), ("delivery", "trend_d")):
        by_symbol = {}
        for r in classified:
            if r[col] is not None:
                by_symbol.setdefault(r.symbol, []).append((r.date, r[col]))
        for symbol, states in by_symbol.items():
            states.sort()
            start = prev = states[0]
            for cur in states[1:] + [None]:
                if cur is None or cur[1] != prev[1] or idx[cur[0]] != idx[prev[0]] + 1:
                    runs.append((measure, symbol, prev[1], start[0], prev[0], idx[prev[0]] - idx[start[0]] + 1))
                    start = cur
                prev = cur
    return sorted(runs)


def test_runs_match_a_walk(spark):
    panel = _panel(spark)
    got = sorted(tuple(r) for r in symbol_trend_runs(panel, H, H).collect())
    want = _walk(classified_panel(panel, H, H).collect())
    assert got == want
    assert {r[2] for r in got} == {"bullish", "bearish", "sideways"}
    assert ("price", "FLAT", "sideways") in {r[:3] for r in got}
