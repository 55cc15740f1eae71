"""The physical plans: no Python, one window pass, pruned scans, no text in shuffles."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from breadthlab.operators import audit
from breadthlab.operators.ingest import MOST_ROWS, duplicate_keys, filter_series, ingest_day_files, staged_rows
from breadthlab.plans.breadth import full_history_breadth
from breadthlab.sources.dayfiles import lines_of, scan_day_files
from breadthlab.sources.store import materialize, store_rows
from breadthlab.sources.tables import day_file_tables


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _text_in_shuffles(df):
    """Plan lines that put the raw ``line`` text into a shuffle.

    That is an exchange whose input holds ``line`` itself, or a partial aggregate that
    takes any bare ``line`` (as a dedup of raw lines does), since that buffer is what the
    exchange above it carries. The header lines, one of each copy, are found by a maximum.
    """
    found = []
    for block in _plan(df, "formatted").split("\n\n"):
        head = block.strip()
        for line in block.splitlines():
            if re.match(r"\(\d+\) (Shuffle|Exchange)", head) and line.startswith("Input") and re.search(r"\bline#", line):
                found.append(line)
            if line.startswith("Functions") and re.search(r"partial_first\(line#", line):
                found.append(line)
    return found


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return day_file_tables(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def plan(tables):
    return _plan(full_history_breadth(ingest_day_files(*tables)))


def test_no_python_in_the_plan(plan):
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cells_are_trimmed_without_a_pattern(tables):
    """Seven cells are trimmed for each line, which a pattern makes slow."""
    plan = _plan(staged_rows(*tables))
    assert "trim(" in plan and "regexp_replace" not in plan


def test_windows_reuse_the_panel_partitioning(tables):
    plan = _plan(full_history_breadth(materialize(ingest_day_files(*tables))))
    symbol_windows = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(symbol" in line]
    assert len(symbol_windows) == 2
    assert "Exchange hashpartitioning(symbol" not in plan


def test_line_text_is_read_once(tables):
    """Besides the header lines, which a pushed filter selects."""
    plan = _plan(ingest_day_files(*tables))
    scans = {line.strip(" +-:*()0123456789") for line in plan.splitlines() if "FileScan parquet" in line and "line_no" in line}
    text = [scan for scan in scans if "line:string" in scan]
    assert len([scan for scan in text if "EqualTo(line_no,0)" not in scan]) == 1 and len(text) <= 2


def test_a_few_dates_are_selected_inside_the_scan(tables):
    manifest, lines = tables
    few = manifest.orderBy("file_id").limit(3)
    assert "In(file_id" in _plan(ingest_day_files(few, lines_of(few, lines)))


@pytest.mark.parametrize("job", [scan_day_files, filter_series, duplicate_keys, audit.file_quality_report])
def test_no_shuffle_carries_line_text(tables, job):
    assert _text_in_shuffles(job(*tables)) == []


def test_text_check_sees_a_dedup_of_raw_lines(tables):
    _, lines = tables
    assert _text_in_shuffles(lines.dropDuplicates(["file_id", "line_no"]))


def test_the_store_sorts_whole_rows_in_bounded_partitions(tables):
    """The scan's tasks sort nothing, and the aggregate's partitions follow the number of rows."""
    steps = _plan(store_rows(staged_rows(*tables), 50 * MOST_ROWS)).splitlines()
    shuffle = next(i for i, step in enumerate(steps) if re.search(r"hashpartitioning\(date#\d+, symbol#\d+, 50\)", step))
    scan = next(i for i, step in enumerate(steps) if i > shuffle and "BroadcastExchange" in step or "FileScan" in step)
    assert not any("Sort" in step for step in steps[shuffle:scan])
    assert any("SortAggregate" in step for step in steps[:shuffle])
