"""Run-off, survival, risk bands, returns and provisions against plain loops over made-up or small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from loanlake.operators import forecast, profile, risk
from loanlake.plans import jobs

SNAPSHOT = dt.date(2019, 3, 1)


def test_runoff_equals_payment_by_payment(spark):
    loans = [(100.0, 12.0, 36, dt.date(2018, 3, 1)), (50.0, 0.0, 36, dt.date(2016, 5, 1)), (70.0, 24.0, 60, dt.date(2010, 1, 1)),
             (30.0, -5.0, 3, dt.date(2020, 1, 1)), (40.0, None, 36, dt.date(2018, 3, 1)), (5.0, 6.0, 36, None)]
    columns = "out_prncp double, int_rate double, term_months int, issue_d_parsed date, delinquency_bucket string"
    table = spark.createDataFrame([(*loan, "current") for loan in loans] + [(9.0, 1.0, 36, SNAPSHOT, "charged_off")], columns)
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for balance, rate, term, issued in loans[:4]:
        n = max(min(term - (2019 * 12 + 2 - issued.year * 12 - issued.month + 1), term), 1)
        r = max(rate, 0) / 1200
        payment = balance * r / (1 - (1 + r) ** -n) if r else balance / n
        for k in range(1, n + 1):
            principal = payment - balance * r
            for i, value in enumerate((1, balance, principal, balance * r)):
                expected[k][i] += value
            balance -= principal
    got = {r["due_month"]: tuple(r)[1:] for r in forecast.principal_runoff(table, SNAPSHOT).collect()}
    assert got.pop(None) == (2, 45.0, 45.0, None)
    assert len(got) == len(expected)
    for month, values in got.items():
        assert values == pytest.approx(expected[(month.year - 2019) * 12 + month.month - 3], abs=1e-9)


def test_null_shares_are_compared_with_the_months_that_have_rows(spark):
    """Thirteen made-up months with one left out; the last one suddenly lacks its notes."""
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Sep", "Oct", "Nov", "Dec"]
    rows = [(str(i), f"{m}-2017", "x", None) for i, m in enumerate(months)] + [("20", "Jan-2018", None, None), ("21", "Jan-2018", "x", None)]
    rows += [("22", "Feb-2018", None, None), ("no id", "Mar-2018", None, None), ("23", "garbage", None, None)]
    found = profile.column_anomalies(spark.createDataFrame(rows, "id string, issue_d string, notes string, never string"))
    got = {r["column_name"]: tuple(r) for r in found.collect()}
    february = dt.date(2018, 2, 1)
    assert got["notes"] == (february, "notes", 1, 1.0, pytest.approx(0.5 / 12), True)
    assert got["never"] == (february, "never", 1, 1.0, 1.0, False)
    assert got["id"][-1] is False and len(got) == 3


def pooled(cells):
    """Neighbouring cells (rows, hits) pooled until their rates rise; sizes of the bands."""
    blocks = []
    for n, hits in cells:
        blocks.append([n, hits, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, hits, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + hits, blocks[-1][2] + size]
    return blocks


def test_risk_bands_equal_pooled_neighbours(spark):
    rng = random.Random(3)
    loans = [(float(rng.randint(0, 40)), rng.random() < 0.3, rng.choice([None, 1.0])) for _ in range(900)]
    loans = [(v, bad or (v > 25 and rng.random() < 0.4), x) for v, bad, x in loans]
    table = spark.createDataFrame([(v, x, "default" if bad else "current") for v, bad, x in loans], "rising double, falling double, delinquency_bucket string")
    got = risk.learned_risk_bands(table, {"rising": True, "falling": False}, n_cells=12).collect()
    cells = defaultdict(lambda: [0, 0])
    for v, bad, _ in loans:
        cell = math.ceil(12 * sum(w <= v for w, *_ in loans) / len(loans))
        cells[cell][0] += 1
        cells[cell][1] += bad
    expected = [(n, hits) for n, hits, _ in pooled([cells[c] for c in sorted(cells)])]
    bands = sorted((r for r in got if r["feature"] == "rising"), key=lambda r: r["band_no"])
    assert [(r["loans"], r["bad_loans"]) for r in bands] == expected and len(expected) > 1
    assert [r["bad_rate"] for r in bands] == sorted(r["bad_rate"] for r in bands)
    others = {r["band_no"]: r["loans"] for r in got if r["feature"] == "falling"}
    assert others == {1: sum(x == 1.0 for *_, x in loans), None: sum(x is None for *_, x in loans)}


def test_return_makes_the_receipts_worth_the_loan(spark):
    issued = dt.date(2018, 1, 1)
    loans = [("A", issued, dt.date(2019, 1, 1), 100.0, 112.0, 0.0), ("A", issued, dt.date(2018, 7, 1), 50.0, 20.0, 40.0),
             ("B", issued, None, 100.0, 0.0, 0.0), ("C", issued, dt.date(2018, 3, 1), 100.0, 30.0, 0.0), ("D", issued, None, 0.0, 5.0, 0.0)]
    columns = "grade string, issue_d_parsed date, last_pymnt_d_parsed date, funded_amnt double, total_pymnt double, out_prncp double"
    got = {r["grade"]: r for r in risk.vintage_return(spark.createDataFrame(loans, columns)).collect()}
    assert sorted(got) == ["A", "B", "C"] and got["B"]["annual_return"] is None
    for grade, flows in (("A", [(12, 112.0, 0.0), (6, 20.0, 40.0)]), ("C", [(2, 30.0, 0.0)])):
        rate = (1 + got[grade]["annual_return"]) ** (1 / 12)
        worth = sum(sum(paid / m / rate**k for k in range(1, m + 1)) + left / rate**m for m, paid, left in flows)
        assert worth == pytest.approx(got[grade]["funded"])


def test_provision_follows_the_balance_month_by_month(spark, medium_dir):
    moves = defaultdict(dict)
    for r in jobs.roll_rates(spark, medium_dir).collect():
        moves[r["from_bucket"]][r["to_bucket"]] = r["balance_share"] or 0.0
    got = jobs.loss_provision(spark, medium_dir).collect()
    total = jobs.portfolio_at_risk(spark, medium_dir).where("scope = 'total'").first()["open_principal"]
    assert sum(r["open_principal"] for r in got) == pytest.approx(total)
    for row in got:
        shares = {row["delinquency_bucket"]: 1.0}
        for _ in range(12):
            after = defaultdict(float)
            for state, share in shares.items():
                for target, p in moves.get(state, {state: 1.0}).items():
                    after[target] += share * p
            shares = after
        assert row["charge_off_probability"] == pytest.approx(shares.get("charged_off", 0.0))
