"""Ingestion rules on hand-built landed copies, including malformed ones.

All file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from breadthlab.operators.ingest import duplicate_keys, ingest_day_files
from breadthlab.sources.dayfiles import latest_landings, prefer_source, scan_day_files

T = dt.datetime
MANIFEST_SCHEMA = "file_id long, file_name string, source string, segment int, landed_at timestamp_ntz"
LINES_SCHEMA = "file_id long, line_no int, line string"

COPIES = {
    # Primary copy of 2024-01-02: padded cells, a BE row, lower-case series, bad numbers.
    1: ("sec_bhavdata_full_02012024.csv", "primary", T(2024, 1, 2, 18), [
        "SYMBOL, SERIES, CLOSE_PRICE, DELIV_PER, EXTRA",
        " AAA , EQ, 10.50, 41.20, x",
        "AAA, BE, 10.40, 99.00, x",
        "BBB, EQ, 20.00, -, x",
        "CCC, EQ, bad, 55.00, x",
        "DDD, eq, 5.00, 10.00, x",
        "NA,\tEQ , NaN, 1,234.50",
    ]),
    # Stored copy of the same day that is header-only: the primary copy still wins.
    2: ("sec_bhavdata_full_02012024.csv", "stored", T(2024, 1, 3), ["SYMBOL,SERIES,CLOSE_PRICE,DELIV_PER"]),
    # 2024-01-03: reordered columns, no DELIV_PER; an archive copy loses to primary.
    3: ("sec_bhavdata_full_03012024.csv", "primary", T(2024, 1, 3, 18), [
        "CLOSE_PRICE, SERIES, SYMBOL",
        "11.00, EQ, AAA",
    ]),
    4: ("sec_bhavdata_full_03012024.csv", "archive", T(2024, 1, 4), [
        "SYMBOL, SERIES, CLOSE_PRICE, DELIV_PER",
        "AAA, EQ, 99.00, 1.00",
        "AAA, EQ, 98.00, 1.00",
    ]),
    # 2024-01-04: an early truncated landing replaced by a later full one.
    5: ("sec_bhavdata_full_04012024.csv", "primary", T(2024, 1, 4, 18), ["SYMBOL, SERIES, CLOSE_PRICE"]),
    6: ("sec_bhavdata_full_04012024.csv", "primary", T(2024, 1, 5, 9), [
        "SYMBOL, SERIES, CLOSE_PRICE",
        "AAA, EQ, 12.00",
    ]),
    # 2024-01-05: no CLOSE_PRICE column, so the day gives no rows.
    7: ("sec_bhavdata_full_05012024.csv", "primary", T(2024, 1, 5, 18), ["SYMBOL, SERIES, DELIV_PER", "AAA, EQ, 3"]),
    # Saturday and an unparsable name are ignored.
    8: ("sec_bhavdata_full_06012024.csv", "primary", T(2024, 1, 6, 18), ["SYMBOL, SERIES, CLOSE_PRICE", "AAA, EQ, 1"]),
    9: ("sec_bhavdata_full_2024-01-08.csv", "primary", T(2024, 1, 8, 18), ["SYMBOL, SERIES, CLOSE_PRICE", "AAA, EQ, 1"]),
}


def _tables(spark, copies, repeat_line=True):
    manifest = [(fid, name, src, 0, landed) for fid, (name, src, landed, _) in copies.items()]
    lines = [(fid, i, text) for fid, (_, _, _, body) in copies.items() for i, text in enumerate(body)]
    if repeat_line:
        lines.append((1, 1, copies[1][3][1]))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    return _tables(spark, COPIES)


def test_panel_rows(tables):
    m, l = tables
    rows = {(r.date, r.symbol): (r.close_price, r.deliv_per) for r in ingest_day_files(m, l).collect()}
    d2, d3, d4 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    assert rows == {
        (d2, "AAA"): (Decimal("10.5000"), Decimal("41.2000")),
        (d2, "BBB"): (Decimal("20.0000"), None),
        (d2, "CCC"): (None, Decimal("55.0000")),
        (d2, "NA"): (None, Decimal("1.0000")),
        (d3, "AAA"): (Decimal("11.0000"), None),
        (d4, "AAA"): (Decimal("12.0000"), None),
    }


def test_latest_landing_and_source_choice(tables):
    m, l = tables
    latest = {(r.file_name, r.source): (r.file_id, r.superseded) for r in latest_landings(m).collect()}
    assert latest[("sec_bhavdata_full_04012024.csv", "primary")] == (6, 1)
    chosen = {r.date: (r.file_id, r.n_sources) for r in prefer_source(m, l).collect()}
    assert chosen[dt.date(2024, 1, 2)] == (1, 2)
    assert chosen[dt.date(2024, 1, 3)] == (3, 2)
    assert dt.date(2024, 1, 6) not in chosen


def test_scan_binds_by_name_and_counts_repeats_once(tables):
    m, l = tables
    scanned = scan_day_files(m, l)
    assert scanned.where((F.col("file_id") == 1) & (F.col("line_no") == 1)).count() == 1
    row = scanned.where(F.col("file_id") == 3).first()
    assert (row.symbol, row.series, row.close_text, row.deliv_text, row.has_close) == (" AAA", " EQ", "11.00", None, True)


def test_duplicate_keys_are_listed_per_copy(tables):
    m, l = tables
    dups = [(r.file_id, r.symbol, r.n) for r in duplicate_keys(m, l).collect()]
    assert dups == [(4, "AAA", 2)]


def test_repeated_symbol_in_the_chosen_copy_fails(spark):
    copies = {4: COPIES[4]}
    m, l = _tables(spark, copies, repeat_line=False)
    with pytest.raises(Exception, match="repeated"):
        ingest_day_files(m, l).collect()
