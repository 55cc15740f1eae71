"""Scalar expressions: trimming, lenient number parsing, file-name dates, rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Measures are exact decimals, so that a value can be compared with its moving
# average without float drift (a flat series must stay sideways).
MEASURE_TYPE = DecimalType(18, 4)

# Source preference for a trading day: a stored cleaned copy first, then the
# primary feed, then the fallback archive.
SOURCE_ORDER = ("stored", "primary", "archive")

# All Unicode white space. Trimming these characters takes far less time than a pattern, which
# looks at every character of every cell.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits, optional point and fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text and case are unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(WHITE_SPACE))


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number (null stays null)."""
    return strip_ws(c).rlike(PLAIN_NUMBER)


def parse_measure(c: Column | str) -> Column:
    """Lenient parse of a measure cell into DECIMAL(18,4).

    Anything that is not a plain decimal number (``-``, empty, ``NaN``, ``inf``,
    ``1,234.50`` ...) becomes null without failing the row.
    """
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(MEASURE_TYPE))


def file_date(name: Column | str) -> Column:
    """Trading date carried by a daily file name as eight ddMMyyyy digits, else null."""
    name = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "ddMMyyyy")


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday (``weekday`` counts Monday as 0)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.weekday(d) < 5


def source_priority(source: Column | str) -> Column:
    """0 for the most preferred source; null for an unknown source."""
    source = F.col(source) if isinstance(source, str) else source
    expr = None
    for rank, name in enumerate(SOURCE_ORDER):
        expr = (F.when(source == name, F.lit(rank)) if expr is None
                else expr.when(source == name, F.lit(rank)))
    return expr


def rint2(c: Column | str) -> Column:
    """Round to 2 places, half to even on the value times 100 (1.015 -> 1.01)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c * 100) / 100
