"""Metrics on small made-up loans, against brute-force Python answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from loanlake import schema
from loanlake.operators import clean, compare, ingest, metrics

STAMP = dt.datetime(2019, 4, 1, tzinfo=dt.timezone.utc)


def raw_rows(spark, loans: list[dict]):
    """A delivery of made-up loans: every kept column present, as text."""
    names = schema.KEPT_NAMES
    rows = [tuple(loan.get(n) for n in names) for loan in loans]
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))


def silver(spark, loans: list[dict]):
    bronze = ingest.bronze_rows(raw_rows(spark, loans), STAMP, "made_up.csv", "b")
    return clean.silver_rows(bronze, STAMP, "s")


def loan(i, status="Current", prncp="100.00", issued="Jan-2018", paid="Jun-2018", **extra):
    row = {"id": i, "loan_status": status, "out_prncp": prncp, "issue_d": issued, "last_pymnt_d": paid,
           "funded_amnt": "1000.00", "loan_amnt": "1000.00", "total_rec_prncp": "400.00", "recoveries": "10.00",
           "grade": "A", "addr_state": "CA"}
    row.update(extra)
    return row


def test_roll_rates_count_pairs_of_repeated_ids(spark):
    previous = [
        loan("1"), loan("1"),  # an exact repeat counts once
        loan("2", prncp="200.00"), loan("2", prncp="250.00"),  # two versions of one id
        loan("3", "Late (16-30 days)", "50.00"),
        loan("4", "Charged Off", "0"),  # not open
        loan("5", "Current", "0"),  # not open: no balance
    ]
    current = [
        loan("1", "Fully Paid", "0"),
        loan("2", "Late (31-120 days)", "190.00"), loan("2", "Current", "180.00"),
        # id 3 is absent from the later delivery
    ]
    got = {(r["from_bucket"], r["to_bucket"]): (r["loans"], r["opening_balance"], r["loan_share"], r["balance_share"])
           for r in metrics.roll_rates(silver(spark, previous), silver(spark, current)).collect()}
    # current: id1 -> paid_off (1 pair, 100); id2 two versions x two later rows -> 4 pairs
    assert got[("current", "paid_off")][:2] == (1, 100.0)
    assert got[("current", "late_late")][:2] == (2, 450.0)
    assert got[("current", "current")][:2] == (2, 450.0)
    assert got[("late_early", "exited")] == (1, 50.0, 1.0, 1.0)
    assert got[("current", "paid_off")][2] == pytest.approx(1 / 5)
    assert got[("current", "current")][3] == pytest.approx(450 / 1000)
    assert len(got) == 4


def brute_vintage(loans, as_of):
    by_cohort = defaultdict(list)
    for row in loans:
        by_cohort[row["cohort"]].append(row)
    out = {}
    for cohort, rows in by_cohort.items():
        if cohort is None or cohort > as_of:
            continue
        age = (as_of.year - cohort.year) * 12 + as_of.month - cohort.month
        for m in range(age + 1):
            bad = 0
            for r in rows:
                if r["bad"]:
                    month = r["paid"] if r["paid"] is not None and r["paid"] >= cohort else cohort
                    if (month.year - cohort.year) * 12 + month.month - cohort.month <= m:
                        bad += 1
            out[(cohort, m)] = (len(rows), bad)
    return out


def test_vintage_curves_brute_force(spark):
    loans = [
        loan("1", "Charged Off", "0", "Jan-2018", "Mar-2018"),
        loan("2", "Default", "10", "Jan-2018", None),  # no payment: bad from month 0
        loan("3", "Charged Off", "0", "Mar-2018", "Jan-2018"),  # paid before issue: month 0
        loan("4", "Current", "10", "Mar-2018", "Jul-2018"),
        loan("5", "Current", "10", "garbage", "Jul-2018"),  # undated: left out
        loan("6", "Charged Off", "0", "Sep-2018", "Jul-2018"),  # cohort after as_of? no, as_of is Jul-2018
        loan("6", "Charged Off", "0", "Sep-2018", "Jul-2018"),
    ]
    df = silver(spark, loans)
    got = {(r["cohort"], r["months_on_book"]): (r["cohort_loans"], r["cumulative_bad"])
           for r in metrics.vintage_curves(df).collect()}
    rows = [{"cohort": r["issue_d_parsed"], "paid": r["last_pymnt_d_parsed"],
             "bad": r["delinquency_bucket"] in ("default", "charged_off")} for r in df.collect()]
    want = brute_vintage(rows, dt.date(2018, 7, 1))
    assert got == want
    assert dt.date(2018, 9, 1) not in {c for c, _ in got}


def test_ratios_with_zero_or_null_denominators(spark):
    loans = [
        loan("1", "Charged Off", "0", funded_amnt="400.00", total_rec_prncp="400.00", recoveries="0", grade="B"),
        loan("2", "Charged Off", "0", funded_amnt=None, grade="C"),
        loan("3", "Current", "0", addr_state="NY"),
    ]
    df = silver(spark, loans)
    rec = {(r["scope"], r["grade"]): r for r in metrics.recovery_rate(df).collect()}
    assert rec[("grade", "B")]["exposure"] == 0.0 and rec[("grade", "B")]["recovery_rate"] is None
    assert rec[("grade", "C")]["exposure"] is None and rec[("grade", "C")]["recovery_rate"] is None
    assert rec[("total", None)]["charged_off_loans"] == 2
    assert metrics.portfolio_at_risk(df).count() == 0


def test_risk_segments_bands_and_null_groups(spark):
    loans = [
        loan("1", fico_range_low="719.0", dti="-1.0", grade="A", sub_grade="A1"),
        loan("2", fico_range_low="720.0", dti="9.99", grade=None, sub_grade=None, addr_state=None),
        loan("3", "Charged Off", "0", fico_range_low=None, dti="999.0", grade="A", sub_grade="A2"),
    ]
    rows = metrics.risk_segments(silver(spark, loans)).collect()
    seg = Counter(r["segment"] for r in rows)
    assert seg == {"grade": 2, "grade_sub_grade": 3, "fico_band": 3, "dti_band": 3, "state": 2, "total": 1}
    bands = {r["fico_band"] for r in rows if r["segment"] == "fico_band"}
    assert bands == {700.0, 720.0, None}
    dti = {r["dti_band"] for r in rows if r["segment"] == "dti_band"}
    assert dti == {-10.0, 0.0, 990.0}
    total = [r for r in rows if r["segment"] == "total"][0]
    assert (total["loans"], total["bad_loans"], total["volume"]) == (3, 1, 3000.0)


def test_delivery_diff_and_late_arrivals(spark):
    earlier = raw_rows(spark, [loan("1"), loan("1", "Late (16-30 days)"), loan("2"), loan("3", None)])
    later = raw_rows(spark, [
        loan("1", "Fully Paid"), loan("3"), loan("9", issued="Jun-2016"), loan("9", issued="jun-2016"),
        loan("8", issued="Mar-2019"), loan("7", issued="n/a"),
    ])
    diff = {(r["from_status"], r["to_status"]): r["ids"] for r in compare.delivery_diff(earlier, later).collect()}
    assert diff == {("Current", "Fully Paid"): 1, ("Late (16-30 days)", "Fully Paid"): 1, ("Current", None): 1,
                    (None, "Current"): 4}
    late = sorted((r["id"], r["issue_d"], r["months_late"]) for r in compare.late_arrivals(earlier, later, dt.date(2019, 4, 1)).collect())
    assert late == [("9", "Jun-2016", 34), ("9", "jun-2016", 34)]


def test_money_sums_are_exact(spark):
    loans = [loan(str(i), prncp="0.10") for i in range(10)] + [loan("99", prncp="0.20")]
    perf = metrics.portfolio_performance(silver(spark, loans)).first()
    assert perf["outstanding_principal"] == float(sum(Decimal("0.10") for _ in range(10)) + Decimal("0.20"))


def test_roll_rates_with_a_hot_id(spark):
    """A made-up id holding a third of each delivery, as exact repeats of two versions."""
    cold = [loan(str(i)) for i in range(100, 2100)]
    hot_previous = [loan("1", prncp="10.00")] * 500 + [loan("1", prncp="20.00")] * 500
    hot_current = [loan("1", "Late (16-30 days)", "9.00")] * 500 + [loan("1", "Current", "0")] * 500
    previous = silver(spark, cold + hot_previous).repartition(8)
    current = silver(spark, cold + hot_current).repartition(8)
    got = {(r["from_bucket"], r["to_bucket"]): (r["loans"], r["opening_balance"])
           for r in metrics.roll_rates(previous, current).collect()}
    # Cold loans stay current; the hot id pairs its 2 open versions with its 2 later versions.
    assert got[("current", "current")] == (2000, 200000.0)
    assert got[("current", "late_early")] == (2, 30.0)
    assert got[("current", "paid_off")] == (2, 30.0)


def test_loss_given_default_counts_recovering_rows_once(spark):
    earlier = [loan("1", "Charged Off"), loan("1", "Charged Off"), loan("2", "Charged Off", recoveries=None), loan("3")]
    later = [loan("1", "Charged Off", recoveries="11.00"), loan("1", "Charged Off", recoveries="12.00"), loan("2", "Charged Off")]
    got = metrics.loss_given_default_by_grade(silver(spark, earlier), silver(spark, later)).collect()
    assert [tuple(r) for r in got] == [("A", 2018, 3, 1800.0, 20.0, 1780.0, 1780 / 1800, 2)]


def test_collection_efficiency_caps_payments_at_the_installment(spark):
    def paid(i, total, **extra):
        return loan(i, total_pymnt=total, **{"installment": "50.00"} | extra)

    earlier = [paid("1", "100"), paid("2", "100"), paid("3", "100"), paid("4", None), paid("5", "100"),
               paid("1", "900", paid="May-2018")]  # an older copy does not count
    later = [paid("1", "400"), paid("2", "120"), paid("3", "90"), paid("4", "10")]
    got = metrics.collection_efficiency(silver(spark, earlier), silver(spark, later)).collect()
    assert [tuple(r) for r in got] == [("current", 4, 3, 150.0, 310.0, 70.0, 70 / 150)]


def test_metrics_split_by_any_columns(spark):
    loans = [
        loan("1", "Charged Off", "0", grade="A", addr_state="CA", recoveries="60.00"),
        loan("2", "Charged Off", "0", grade="A", addr_state=None, recoveries="120.00"),
        loan("3", "Late (31-120 days)", "100.00", grade=None, issued="Mar-2018", paid="Jan-2018"),
        loan("4", "Current", "300.00", grade="B", issued="Apr-2018", paid="Feb-2018"),
        loan("5", "Late (16-30 days)", "100.00", grade="B", issued="garbage", paid=None),
    ]
    df = silver(spark, loans)
    found = {(r["scope"], r["grade"], r["addr_state"]): r["recovery_rate"] for r in metrics.recovery_rate(df, by=("grade", "addr_state")).collect()}
    assert found == {("total", None, None): 0.15, ("grade_addr_state", "A", "CA"): 0.1, ("grade_addr_state", "A", None): 0.2}
    assert [tuple(r) for r in metrics.recovery_rate(df, by=()).collect()] == [("total", 2, 180.0, 1200.0, 0.15)]
    risk = {(r["scope"], r["grade"]): (r["open_loans"], r["par_30"], r["par_15"]) for r in metrics.portfolio_at_risk(df, by=("grade",)).collect()}
    assert risk == {("total", None): (3, 0.2, 0.4), ("grade", None): (1, 1.0, 1.0), ("grade", "B"): (2, 0.0, 0.25)}

    quarters = metrics.origination_mix(df, ("grade",), period="quarter").collect()
    assert {(r["issue_quarter"], r["value_text"]): (r["loans"], r["share"]) for r in quarters} == {
        (dt.date(2018, 1, 1), "A"): (2, pytest.approx(2 / 3)),
        (dt.date(2018, 1, 1), None): (1, pytest.approx(1 / 3)),
        (dt.date(2018, 4, 1), "B"): (1, 1.0),
        (None, "B"): (1, 1.0),
    }
    with pytest.raises(ValueError, match="week"):
        metrics.origination_mix(df, period="week")

    months = metrics.portfolio_performance(df, by=("grade",), as_of=dt.date(2018, 6, 1)).collect()
    assert {(r["grade"], r["delinquency_bucket"], r["months_since_payment"]): r["loans"] for r in months} == {
        ("A", "charged_off", 0): 2, (None, "late_late", 5): 1, ("B", "current", 4): 1, ("B", "late_early", None): 1,
    }
