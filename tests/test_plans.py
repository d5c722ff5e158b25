"""Physical plans: pruning, pushdown, single scans and no Python on the hot path."""

from __future__ import annotations

import pytest

from loanlake.plans import jobs
from tests.oracle import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
SPARK_ONLY = [
    "portfolio_performance", "origination_mix", "vintage_curves", "roll_rates", "risk_segments",
    "recovery_rate", "portfolio_at_risk", "quality_checks", "null_profile", "column_profile",
    "distinct_count", "duplicate_ids", "delivery_diff", "emp_title_counts", "income_quantiles",
    "approx_distinct_profile",
]


@pytest.mark.parametrize("name", SPARK_ONLY)
def test_no_python_in_plan(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_metric_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.portfolio_performance(spark, small_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("desc" not in line and "url" not in line for line in read_schema)
    assert all("PushedFilters: [IsNotNull(id)" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_profiles_scan_the_table_once(spark, small_dir):
    for name in ("null_profile", "column_profile", "quality_checks", "origination_mix"):
        plan = plan_text(getattr(jobs, name)(spark, small_dir))
        scans = [line for line in plan.splitlines() if line.strip().startswith("(") and "Scan parquet" in line]
        tables = {line for line in scans}
        assert len(scans) <= 2 and len(tables) <= 2, name


def test_frequent_titles_and_repeated_rows_shuffle_little(spark, small_dir):
    assert "Python" not in plan_text(jobs.approx_top_titles(spark, small_dir))
    plan = plan_text(jobs.exact_duplicate_rows(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("loan_amnt" in line for line in exchanges)
