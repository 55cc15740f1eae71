"""Column expressions shared by the operators."""

from breadthlab.functions.expressions import (
    MEASURE_TYPE,
    PLAIN_NUMBER,
    SOURCE_ORDER,
    file_date,
    is_plain_number,
    is_weekday,
    parse_measure,
    rint2,
    source_priority,
    strip_ws,
)

__all__ = [
    "MEASURE_TYPE",
    "PLAIN_NUMBER",
    "SOURCE_ORDER",
    "file_date",
    "is_plain_number",
    "is_weekday",
    "parse_measure",
    "rint2",
    "source_priority",
    "strip_ws",
]
