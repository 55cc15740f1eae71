"""Monthly reports for several as-of dates in one job equal one report run per as-of date."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from breadthlab.operators.breadth import MEASURE_COLUMNS
from breadthlab.operators.ingest import PANEL_SCHEMA
from breadthlab.plans.breadth import breadth_reports, monthly_reports_by_as_of


def _panel(spark):
    """Random walks on weekdays with holidays, suspensions, null cells and a flat symbol."""
    rng = random.Random(7)
    day, rows = dt.date(2019, 1, 1), []
    while day <= dt.date(2021, 12, 31):
        if day.weekday() < 5 and rng.random() > 0.06:
            for k in range(12):
                if rng.random() < 0.08:
                    continue
                close = None if rng.random() < 0.05 else Decimal(f"{50 + k + rng.randint(-300, 300) / 100:.2f}")
                deliv = None if rng.random() < 0.3 else Decimal(f"{rng.randint(0, 10000) / 100:.2f}")
                rows.append((day, f"S{k}", close, deliv))
            rows.append((day, "FLAT", Decimal("10.00"), Decimal("50.00")))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _one_by_one(panel, ends, report_days, warmup_days):
    parts = [
        breadth_reports(panel, a, report_days, warmup_days)[0].select(F.lit(a).alias("as_of"), "*")
        for a in ends
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.mark.parametrize("warmup_days", [380, 90, 0])
def test_matches_separate_runs(spark, warmup_days):
    panel = _panel(spark).cache()
    ends = [dt.date(2020, 3, 31), dt.date(2021, 6, 30), dt.date(2021, 12, 31), dt.date(2019, 9, 30)]
    cols = ["as_of", "month_end", "month", *MEASURE_COLUMNS]
    got = monthly_reports_by_as_of(panel, ends, 365, warmup_days).select(*cols)
    want = _one_by_one(panel, ends, 365, warmup_days).select(*cols)
    got_rows = sorted(got.collect())
    assert got_rows == sorted(want.collect())
    assert len(got_rows) > 20


def _explain(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_panel_is_copied_per_run_only_where_windows_are_cut(spark):
    panel = _panel(spark)
    ends = [dt.date(2021, 6, 30), dt.date(2021, 12, 31)]
    per_run_window = re.compile(r"windowspecdefinition\(as_of#")
    assert not per_run_window.search(_explain(monthly_reports_by_as_of(panel, ends, 365, 500)))
    assert per_run_window.search(_explain(monthly_reports_by_as_of(panel, ends, 365, 0)))
