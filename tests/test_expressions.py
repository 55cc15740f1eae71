"""Scalar rules: trimming, lenient numbers, file-name dates, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from breadthlab.functions import file_date, parse_measure, rint2, strip_ws


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_keeps_inner_text_and_case(spark):
    assert _one(spark, strip_ws, " \tAb c  ") == "Ab c"
    assert _one(spark, strip_ws, "NA") == "NA"
    assert _one(spark, strip_ws, None) is None


def test_strip_removes_all_white_space_and_nothing_else(spark):
    char = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    chars = spark.range(1, 0x10000).where("id not between 55296 and 57343").select("id", char.alias("c"))
    around = F.concat("c", "c", F.lit("a"), "c", F.lit("b"), "c")
    inner = F.concat(F.lit("a"), "c", F.lit("b"))
    stripped = chars.where(strip_ws(around) != around)
    assert stripped.where(strip_ws(around) != inner).count() == 0
    assert stripped.where(~F.col("c").rlike(r"[\s\p{IsWhite_Space}]")).count() == 0
    assert stripped.count() == chars.where(F.col("c").rlike(r"[\s\p{IsWhite_Space}]")).count() == 25


def test_parse_measure_plain_numbers_only(spark):
    good = {" 10.50 ": Decimal("10.5000"), "-3": Decimal("-3.0000"), "+0.5": Decimal("0.5000"), "7.": Decimal("7.0000")}
    for text, want in good.items():
        assert _one(spark, parse_measure, text) == want, text
    for text in ["-", "", "NaN", "nan", "inf", "-inf", "N/A", "bad", "1,234.50", None]:
        assert _one(spark, parse_measure, text) is None, text


def test_file_date_reads_ddmmyyyy_only(spark):
    assert _one(spark, file_date, "sec_bhavdata_full_02012024.csv") == dt.date(2024, 1, 2)
    assert _one(spark, file_date, "sec_bhavdata_full_2024-01-02.csv") is None
    assert _one(spark, file_date, "sec_bhavdata_full_31022024.csv") is None
    assert _one(spark, file_date, "notes.txt") is None


def test_rounding_is_half_even_on_the_value_times_100(spark):
    got = [_one(spark, rint2, v, "v double") for v in (0.125, 0.545, 0.575, 1.015)]
    assert got == [0.12, 0.55, 0.57, 1.01]
