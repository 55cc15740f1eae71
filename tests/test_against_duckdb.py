"""Every job with a fixed result agrees with its DuckDB statement.

It runs on the sf0.01 tables and on the small copy with nulls, repeated lines and
repeated keys.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from breadthlab import jobs
from breadthlab.jobs_sql import all_statements

TABLES = ("dayfile_manifest", "dayfile_lines", "close_history_wide", "deliv_history_wide")
STATEMENTS = all_statements()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    name = v.__class__.__name__
    if name == "Decimal":
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if name in ("Timestamp", "datetime"):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f") if (v.hour, v.minute, v.second, v.microsecond) != (0, 0, 0, 0) else v.strftime("%Y-%m-%d")
    if name == "date":
        return v.strftime("%Y-%m-%d")
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records):
    return sorted((tuple(str(_cell(x)) for x in r) for r in records))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, duck, folder, name):
    result = getattr(jobs, name)(spark, folder)
    got = _rows(tuple(r) for r in result.collect())
    frame = duck.sql(STATEMENTS[name]).df()
    assert list(frame.columns) == result.columns
    want = _rows(frame.astype(object).itertuples(index=False, name=None))
    assert len(got) == len(want)
    assert got == want
