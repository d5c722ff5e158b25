"""Month-precision dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month, any case, a hyphen and a four-digit year.
MONTH_TEXT = r"^(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_date(c: str | Column) -> Column:
    """``Dec-2018`` (any letter case) to 2018-12-01; anything else is null."""
    text = _col(c)
    return F.when(text.rlike(MONTH_TEXT), F.try_to_date(text, "MMM-yyyy"))


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date, so differences count whole months."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def months_apart(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start``'s month to ``end``'s month."""
    return (month_index(end) - month_index(start)).cast("int")
