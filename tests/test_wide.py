"""Wide matrices: stored-history reading, alignment and export round trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from breadthlab.operators.ingest import PANEL_SCHEMA
from breadthlab.sources.wide import align_history, read_matrix, unpivot_matrix_lines, unpivoted_dates, write_matrix

D = dt.date


def _lines(spark, text):
    return spark.createDataFrame(list(enumerate(text.strip().split("\n"))), "line_no int, line string")


def test_unpivot_keeps_empty_cells_and_odd_symbols(spark):
    close = _lines(spark, """
DATE,AAA,B.X,M&M,NA
2024-01-02,10.5,,7.0,1
2024-01-03,,,,
not-a-date,1,2,3,4
2024-01-04,11.0,3.0,7.5,x
""")
    rows = {(r.date, r.symbol): r.close_price for r in unpivot_matrix_lines(close, "close_price").collect()}
    assert len(rows) == 12
    assert rows[(D(2024, 1, 2), "M&M")] == Decimal("7.0000")
    assert rows[(D(2024, 1, 3), "AAA")] is None
    assert rows[(D(2024, 1, 4), "NA")] is None
    assert rows[(D(2024, 1, 4), "B.X")] == Decimal("3.0000")


def test_align_keeps_common_dates_and_all_symbols(spark):
    close = unpivot_matrix_lines(_lines(spark, """
DATE,AAA,B.X,M&M
2024-01-02,10.5,,7.0
2024-01-03,,,
2024-01-04,11.0,3.0,7.5
"""), "close_price")
    deliv = unpivot_matrix_lines(_lines(spark, """
DATE,AAA,ZZZ
2024-01-03,1,2
2024-01-04,3,4
2024-01-05,5,6
"""), "deliv_per")
    aligned = align_history(close, deliv).collect()
    assert {r.date for r in aligned} == {D(2024, 1, 3), D(2024, 1, 4)}
    assert {r.symbol for r in aligned} == {"AAA", "B.X", "M&M", "ZZZ"}
    assert len(aligned) == 8


def test_matrix_round_trip_on_the_full_grid(spark, tmp_path):
    rows = [
        (D(2024, 1, 2), "abc", Decimal("1.5"), None),
        (D(2024, 1, 2), "ABC", Decimal("2"), None),
        (D(2024, 1, 3), "B.X", Decimal("3.25"), None),
        (D(2024, 1, 4), "NA", None, None),
    ]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    write_matrix(panel, "close_price", str(tmp_path / "close"))
    back = {(r.date, r.symbol): r.close_price for r in read_matrix(spark, str(tmp_path / "close"), "close_price").collect()}
    assert len(back) == 3 * 4
    assert back[(D(2024, 1, 2), "abc")] == Decimal("1.5000")
    assert back[(D(2024, 1, 2), "ABC")] == Decimal("2.0000")
    assert back[(D(2024, 1, 3), "B.X")] == Decimal("3.2500")
    assert back[(D(2024, 1, 4), "NA")] is None
    parts = sorted((tmp_path / "close").glob("part-*"))
    text = [line for part in parts for line in part.read_text().splitlines()]
    assert text[0] == "DATE,ABC,B.X,NA,abc"
    assert [line.split(",")[0] for line in text[1:]] == ["2024-01-02", "2024-01-03", "2024-01-04"]


@pytest.mark.parametrize("header", ["DATE,A,NA", "DATE"])
def test_unpivoted_dates_are_the_unpivot_dates(spark, header):
    lines = spark.createDataFrame(
        [(0, header), (1, "2019-01-01,1.5,"), (2, "2019-01-02"), (3, "bad,2"), (4, "2019-01-03,,"),
         (5, "2019-01-01,1.5,"), (6, "2019-01-04,")],
        "line_no int, line string",
    )
    want = {r.date for r in unpivot_matrix_lines(lines, "v").select("date").distinct().collect()}
    got = [r.date for r in unpivoted_dates(lines).collect()]
    assert sorted(got) == sorted(want) and len(got) == len(set(got))
