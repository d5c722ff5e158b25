"""Column expressions shared by the operators; all are Spark built-ins."""

from loanlake.functions.dates import month_date, month_index, months_apart
from loanlake.functions.text import (
    digits_only,
    first_int,
    full_match,
    normalize_title,
    strict_double,
    strict_double_sql,
    strip_outer_space,
)

__all__ = [
    "digits_only",
    "first_int",
    "full_match",
    "month_date",
    "month_index",
    "months_apart",
    "normalize_title",
    "strict_double",
    "strict_double_sql",
    "strip_outer_space",
]
