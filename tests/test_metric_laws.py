"""Laws every metric must keep, on the regular and the odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlake.operators import metrics
from loanlake.plans import jobs


@pytest.fixture(params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def near(a, b, tol=1e-9):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_shares_sum_to_one(spark, data_dir):
    mix = jobs.origination_mix(spark, data_dir)
    sums = mix.groupBy("dimension", "issue_month").agg(F.sum("share").alias("s"), F.sum("volume").alias("v"))
    for r in sums.where(F.col("v") > 0).collect():
        assert near(r["s"], 1.0)
    exposure = jobs.exposure_by_state(spark, data_dir).collect()
    assert near(sum(r["principal_share"] for r in exposure), 1.0)
    assert sorted(r["rank_no"] for r in exposure) == list(range(1, len(exposure) + 1))
    rates = jobs.roll_rates(spark, data_dir)
    for r in rates.groupBy("from_bucket").agg(F.sum("loan_share").alias("s"), F.sum("balance_share").alias("b")).collect():
        assert near(r["s"], 1.0) and near(r["b"], 1.0)


def test_portfolio_at_risk_is_ordered(spark, data_dir):
    for r in jobs.portfolio_at_risk(spark, data_dir).collect():
        assert 0 <= r["par_30"] <= r["par_15"] <= 1 + 1e-12


def test_counts_add_up(spark, data_dir):
    silver_rows = jobs.silver_of(spark, data_dir).count()
    perf = jobs.portfolio_performance(spark, data_dir).agg(F.sum("loans")).first()[0]
    assert perf == silver_rows
    bronze_rows = jobs.bronze_of(spark, data_dir).count()
    assert jobs.partition_row_counts(spark, data_dir).agg(F.sum("row_count")).first()[0] == bronze_rows
    valid = jobs.valid_raw(spark, data_dir).count()
    for r in jobs.value_counts(spark, data_dir).groupBy("column_name").agg(F.sum("row_count").alias("n")).collect():
        assert r["n"] == valid


def test_vintage_curves_never_fall_and_have_no_gaps(spark, data_dir):
    curves = jobs.vintage_by_grade(spark, data_dir)
    w = Window.partitionBy("cohort", "grade").orderBy("months_on_book")
    steps = curves.select(
        "months_on_book",
        (F.col("cumulative_bad") - F.lag("cumulative_bad").over(w)).alias("step"),
        (F.col("months_on_book") - F.lag("months_on_book").over(w)).alias("gap"),
    )
    assert steps.where((F.col("step") < 0) | (F.col("gap") != 1)).count() == 0
    starts = curves.groupBy("cohort", "grade").agg(F.min("months_on_book").alias("m"))
    assert starts.where(F.col("m") != 0).count() == 0


def brute_force_projection(rates, horizon):
    states = sorted({r["from_bucket"] for r in rates} | {r["to_bucket"] for r in rates})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    p = np.zeros((n, n))
    known = {}
    for r in rates:
        if r["balance_share"] is not None:
            known.setdefault(r["from_bucket"], []).append(r)
    for s in states:
        if s in known:
            for r in known[s]:
                p[idx[s], idx[r["to_bucket"]]] = r["balance_share"]
        else:
            p[idx[s], idx[s]] = 1.0
    opening = np.zeros(n)
    for r in rates:
        opening[idx[r["from_bucket"]]] += r["opening_balance"] or 0.0
    v = opening / opening.sum()
    out = {}
    for k in range(horizon + 1):
        for s in states:
            out[(k, s)] = v[idx[s]]
        v = v @ p
    return out


def test_projection_matches_brute_force(spark, data_dir):
    rates = jobs.roll_rates(spark, data_dir).collect()
    got = {(r["month_index"], r["bucket"]): r["balance_share"] for r in jobs.roll_rate_projection(spark, data_dir).collect()}
    want = brute_force_projection(rates, 12)
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-9, key
    for k in range(13):
        assert near(sum(v for (m, _), v in got.items() if m == k), 1.0)


def test_projection_on_a_made_up_matrix(spark):
    """Absorbing states: unseen sources and sources whose shares are all null."""
    rows = [
        ("current", "current", 8, 800.0, 0.8, 0.8),
        ("current", "late_late", 2, 200.0, 0.2, 0.2),
        ("late_late", "charged_off", 1, 100.0, 1.0, 1.0),
        ("default", "exited", 0, 0.0, None, None),
    ]
    rates = spark.createDataFrame(
        rows, "from_bucket string, to_bucket string, loans bigint, opening_balance double, loan_share double, balance_share double"
    )
    got = {(r[0], r[1]): r[2] for r in metrics.roll_rate_projection(rates, 3).collect()}
    want = brute_force_projection([r.asDict() for r in rates.collect()], 3)
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-12
    charged = [got[(k, "charged_off")] for k in range(4)]
    assert charged == sorted(charged)
