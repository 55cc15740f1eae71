"""The panel's partitions follow the size of its input, not the session's setting."""

from __future__ import annotations

import pytest

from breadthlab.operators.ingest import LEAST_ROWS, MOST_ROWS, panel_partitions


@pytest.mark.parametrize("rows, cores, partitions", [
    (0, 8, 1), (LEAST_ROWS, 8, 1), (3 * LEAST_ROWS, 8, 3), (MOST_ROWS, 8, 8),
    (1000 * MOST_ROWS, 8, 1000), (10_000 * MOST_ROWS, 8, 10_000), (MOST_ROWS, 5000, MOST_ROWS // LEAST_ROWS),
])
def test_partitions_grow_with_the_rows(rows, cores, partitions):
    assert panel_partitions(rows, cores) == partitions


def test_a_task_has_no_more_rows_in_a_larger_panel():
    small, large = 2_600_000, 26_000_000
    assert large / panel_partitions(large, 12) <= 1.1 * small / panel_partitions(small, 12)
