"""Jobs that combine others, against what the jobs they build on return."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from breadthlab import jobs
from breadthlab.operators.ingest import ingest_day_files
from breadthlab.plans.breadth import breadth_reports, full_history_breadth
from breadthlab.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def report(spark, folder):
    return {row.date: row.asDict() for row in jobs.breadth_reports(spark, folder).collect()}


def test_segments_add_up_to_the_whole(spark, folder):
    whole = full_history_breadth(ingest_day_files(*(read_table(spark, folder, f"splitfile_{x}") for x in ("manifest", "lines"))))
    rows = [row.asDict() for row in jobs.breadth_by_segment(spark, folder).collect()]
    every = {row["date"]: {k: v for k, v in row.items() if k != "segment"} for row in rows if row["segment"] == "all"}
    assert every == {row.date: row.asDict() for row in whole.collect()} and len(rows) > 2 * len(every) > 0
    counts = [name for name in rows[0] if name.split("_")[0] in ("bullish", "bearish", "sideways", "total")]
    sums = Counter()
    for row in rows:
        for name in counts:
            sums[row["date"], name] += row[name] if row["segment"] != "all" else 0
    assert all(sums[date, name] == row[name] for date, row in every.items() for name in counts)


def test_delivery_windows_change_only_delivery(spark, folder, report):
    own = {row.date: row.asDict() for row in jobs.report_with_own_delivery_windows(spark, folder).collect()}
    both = jobs.breadth_reports(spark, folder, price_horizons=jobs.DELIVERY_HORIZONS, delivery_horizons=jobs.DELIVERY_HORIZONS)
    short = {row.date: row.asDict() for row in both.collect()}
    assert set(own) == set(report) and own != report
    for date, row in own.items():
        for name, value in row.items():
            assert value == (short if name.endswith("_d") else report)[date][name]


def test_stored_history_gives_the_report_of_the_merged_panel(spark, folder, tmp_path):
    panel = jobs.refresh_history(spark, folder, str(tmp_path / "history"))
    _, daily = breadth_reports(panel.where("date <= '2020-01-31'"), "2020-01-31", warmup_days=None)
    found = jobs.reports_from_stored_history(spark, folder, out_path=str(tmp_path / "reports"))
    assert sorted(found.collect()) == sorted(daily.collect()) and found.count() > 0


def test_report_files_hold_the_report(spark, folder, report, tmp_path):
    lines = jobs.write_report_files(spark, folder, out_path=str(tmp_path)).collect()
    header, *daily = [row.line.split(",") for row in lines if row.report == "daily"]
    assert [cells[0] for cells in daily] == [str(date) for date in sorted(report)]
    for cells, (_, row) in zip(daily, sorted(report.items()), strict=True):
        assert [float(cell) for cell in cells[1:]] == [pytest.approx(row[name]) for name in header[1:]]
    assert sum(row.report == "monthly" for row in lines) == 1 + len({(date.year, date.month) for date in report})


def test_matrices_hold_every_cell_of_the_panel(spark, folder, tmp_path):
    panel = jobs.ingest_day_files(spark, folder, str(tmp_path / "store")).collect()
    cells = {(r.measure, r.date, r.symbol): r.value for r in jobs.build_history_matrices(spark, folder, str(tmp_path / "m")).collect()}
    grid = len({row.date for row in panel}) * len({row.symbol for row in panel})
    assert len(cells) == 2 * grid
    expected = {(m, row.date, row.symbol): row[m] for row in panel for m in ("close_price", "deliv_per") if row[m] is not None}
    assert {key: value for key, value in cells.items() if value is not None} == expected


def test_approximate_lags_lie_between_the_exact_extremes(spark, folder):
    exact = jobs.landing_lag_by_source(spark, folder).collect()
    for row in jobs.approx_landing_lag_quantiles(spark, folder).collect():
        own = [month for month in exact if month.source == row.source]
        assert row.n_copies == sum(month.n_copies for month in own)
        low, high = min(month.min_lag_hours for month in own), max(month.max_lag_hours for month in own)
        assert low <= row.p50_lag_hours <= row.p99_lag_hours <= high
