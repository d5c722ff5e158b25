"""Text predicates and tolerant parsers.

Every function returns a ``Column`` made of JVM expressions, so it stays
inside whole-stage code generation.  Bad text becomes null instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DIGIT_RUN = r"([0-9]+)"
ASCII_DIGITS = "0123456789"
# Characters a plain decimal number may hold, with the outer white space
# that Spark's cast ignores.
DECIMAL_CHARS = ASCII_DIGITS + ".+-" + " \t\n\r\f\x0b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits; null stays null.

    Checked by deleting the digits (``translate``), which is cheaper than a
    regular expression on every row.
    """
    text = _col(c)
    return (F.length(text) > 0) & (F.length(F.translate(text, ASCII_DIGITS, "")) == 0)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (no trailing newline slack)."""
    return _col(c).rlike("^(?:" + pattern + r")\z")


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strict_double(c: str | Column) -> Column:
    """Parse text as a double; anything but a plain decimal number is null.

    Outer white space is ignored.  Spark's own cast also accepts forms such
    as ``1e5``, ``1d``, ``0x1p3`` or ``NaN``; a delivery never means those,
    so text holding anything but digits, a point, a sign or outer white
    space is rejected, like ``13.99%`` or ``1,000``.  The cast rejects
    misplaced signs, points and inner spaces.
    """
    text = _col(c)
    plain_chars = F.length(F.translate(text, DECIMAL_CHARS, "")) == 0
    return F.when(plain_chars, text.try_cast("double"))


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` (control characters as \\uXXXX)."""
    out = []
    for ch in text:
        if ch in "\\'" or ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04X}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def strict_double_sql(name: str) -> str:
    """``strict_double`` of column ``name`` as SQL text, for wide projections
    built in one call."""
    c = "`" + name.replace("`", "``") + "`"
    return (
        f"CASE WHEN length(translate({c}, {_sql_literal(DECIMAL_CHARS)}, '')) = 0 "
        f"THEN try_cast({c} AS DOUBLE) END"
    )


def first_int(c: str | Column) -> Column:
    """The first run of ASCII digits as an int; null if none or out of range."""
    return F.regexp_extract(_col(c), FIRST_DIGIT_RUN, 1).try_cast("int")


def normalize_title(c: str | Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case.

    Empty or null text gives null; accents and punctuation stay.
    """
    collapsed = F.regexp_replace(strip_outer_space(c), r"\s+", " ")
    lowered = F.lower(collapsed)
    return F.when(lowered != "", lowered)
