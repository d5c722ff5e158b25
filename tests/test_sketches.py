"""Approximate statistics against exact answers, within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlake.functions import normalize_title
from loanlake.operators import sketches
from loanlake.plans import jobs


@pytest.fixture(params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def test_approx_distinct_within_five_percent(spark, data_dir):
    raw = jobs.raw(spark, data_dir)
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    for r in jobs.approx_distinct_profile(spark, data_dir).collect():
        want = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - want) <= 0.05 * want, r


def test_income_quantiles_rank_bound(spark, data_dir):
    bronze = jobs.bronze_of(spark, data_dir)
    values = bronze.where(F.col("annual_inc").isNotNull() & ~F.isnan("annual_inc"))
    groups = {("total", None): sorted(r[0] for r in values.select("annual_inc").collect())}
    for r in values.groupBy("grade").agg(F.collect_list("annual_inc").alias("v")).collect():
        groups[("grade", r["grade"])] = sorted(r["v"])
    got = jobs.income_quantiles(spark, data_dir).collect()
    assert len(got) == 7 * len(groups)
    for r in got:
        vals = groups[(r["scope"], r["grade"])]
        n = len(vals)
        assert r["group_rows"] == n
        target = math.ceil(r["percentile"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["income"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, r


def check_heavy_hitters(valid, approx_rows):
    titles = valid.select(normalize_title("emp_title").alias("t")).where(F.col("t").isNotNull())
    n = titles.count()
    exact = {r["t"]: r["count"] for r in titles.groupBy("t").count().collect()}
    got = {r["title_norm"]: r["approx_loans"] for r in approx_rows}
    for title, count in exact.items():
        if count >= 0.01 * n:
            assert title in got, title
        if count < 0.005 * n:
            assert title not in got, title
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.005 * n


def test_top_titles_guarantees(spark, data_dir):
    check_heavy_hitters(jobs.valid_raw(spark, data_dir), jobs.approx_top_titles(spark, data_dir).collect())


def test_top_titles_with_a_hot_title_across_many_partitions(spark):
    """Made-up titles: one holds a third of the rows, the rest are rare."""
    rows = [("Teacher",)] * 3000 + [(f"title {i % 2500}",) for i in range(6000)] + [(None,)] * 50
    valid = spark.createDataFrame(rows, "emp_title string").repartition(16)
    got = sketches.approx_top_titles(valid, report_share=0.0075).collect()
    titles = {r["title_norm"]: r["approx_loans"] for r in got}
    assert "teacher" in titles and abs(titles["teacher"] - 3000) <= 45
