"""Column functions on edge cases, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.functions import digits_only, first_int, month_date, normalize_title, strict_double
from loanlake.operators import clean, ingest


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(session, values, expr):
    df = session.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_double(session):
    values = [" 13.99", "13.99%", "1,000", "", "NaN", "1e5", "1d", "0x1p3", "\t7.5\n", "-1.0", "+2", ".5", "5.", "Infinity", None]
    want = [13.99, None, None, None, None, None, None, None, 7.5, -1.0, 2.0, 0.5, 5.0, None, None]
    assert apply(session, values, strict_double) == want


def test_digits_only(session):
    values = ["007", "123", " 1", "1 ", "-1", "+1", "1.0", "12\n", "", "١٢", None]
    want = [True, True, False, False, False, False, False, False, False, False, None]
    assert apply(session, values, digits_only) == want


def test_month_date(session):
    values = ["Dec-2018", "dec-2018", "DEC-2018", "Jun-2007", "December-2018", "Dec-18", "2018-12",
              "garbage", "n/a", "Dec-2018 ", " Dec-2018", "Dec-2018\n", "Dex-2018", None]
    d = dt.date(2018, 12, 1)
    want = [d, d, d, dt.date(2007, 6, 1)] + [None] * 10
    assert apply(session, values, month_date) == want


def test_first_int(session):
    values = [" 36 months", " 60 months", "036", "n/a", "", "99999999999 months", "term 12 of 24", None]
    want = [36, 60, 36, None, None, None, 12, None]
    assert apply(session, values, first_int) == want


def test_employment_years(session):
    values = ["< 1 year", "<1 year", "1 year", "2 years", "10+ years", "n/a", "< 1 years", None]
    want = [0, 1, 1, 2, 10, None, 1, None]
    assert apply(session, values, clean.employment_years) == want


def test_normalize_title(session):
    values = ["  Registered   Nurse ", "TEACHER", "Teacher", "", "   ", "Café, \"Owner\"", None]
    want = ["registered nurse", "teacher", "teacher", None, None, "café, \"owner\"", None]
    assert apply(session, values, normalize_title) == want


def test_status_and_bucket(session):
    values = [
        "Current", "Fully Paid", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)", "Default",
        "Charged Off", "Does not meet the credit policy. Status:Fully Paid",
        "Does not meet the credit policy. Status:Charged Off", "Issued", "fully paid", None,
    ]
    normalized = apply(session, values, clean.normalized_status)
    assert normalized[7:9] == ["Fully Paid", "Charged Off"]
    assert normalized[9:] == ["Issued", "fully paid", None]
    buckets = apply(session, values, lambda c: clean.delinquency_bucket(clean.normalized_status(c)))
    assert buckets == [
        "current", "current", "current", "late_early", "late_late", "default",
        "charged_off", "current", "charged_off", "unknown", "unknown", "unknown",
    ]


def test_income_outliers(session):
    rows = [(1e7,), (1e7 + 0.01,), (float("nan"),), (None,), (-5.0,), (110e6,)]
    df = session.createDataFrame(rows, "annual_inc double")
    got = [(r[0], r[1]) for r in clean.add_income_outliers(df).select("is_income_outlier", "annual_inc_clean").collect()]
    assert got == [(False, 1e7), (True, None), (True, None), (None, None), (False, -5.0), (True, None)]


def test_year_partition(session):
    values = ["Dec-2018", "garbage", "Dec-18", "n/a", "2018", None, ""]
    assert apply(session, values, ingest.year_partition) == ["2018", "bage", "c-18", "unknown", "2018", "unknown", "unknown"]


def test_strict_double_sql_agrees_with_column_form(session):
    from loanlake.functions import strict_double_sql

    values = [" 13.99", "13.99%", "1,000", "", "NaN", "1e5", "1d", "0x1p3", "\t7.5\n", "-1.0", "+2", ".5", "5.", "1 0", "+-1", None]
    df = session.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.selectExpr(strict_double_sql("v")).collect()]
    assert got == apply(session, values, strict_double)
