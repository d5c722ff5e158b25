"""Approximate statistics with stated error bounds.

* ``income_quantiles`` uses Spark's Greenwald-Khanna ``percentile_approx``;
  with accuracy ``A`` the returned value's rank is within ``n / A`` of the
  requested rank, and it is always one of the group's values.
* ``approx_top_titles`` finds frequent items with Spark's ``approx_top_k``
  sketch, of which each partition sends one of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import normalize_title

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def income_quantiles(
    bronze: DataFrame,
    percentiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 10_000,
    column: str = "annual_inc",
    by: str = "grade",
) -> DataFrame:
    """Approximate percentiles of ``column``, overall and per ``by`` group."""
    values = bronze.where(F.col(column).isNotNull() & ~F.isnan(column))
    agg = values.groupingSets([[], [by]], by).agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.percentile_approx(column, list(percentiles), accuracy).alias("q"),
        F.grouping(by).alias("g"),
    )
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return agg.select(
        F.when(F.col("g") == 1, F.lit("total")).otherwise(F.lit(by)).alias("scope"),
        F.col(by),
        "group_rows",
        F.posexplode("q").alias("i", "income"),
    ).select(
        "scope",
        by,
        F.element_at(ps, F.col("i") + 1).alias("percentile"),
        "group_rows",
        "income",
    )


def approx_top_titles(valid: DataFrame, report_share: float = 0.0075, k: int = 200, counters: int = 10_000) -> DataFrame:
    """Frequent normalized employment titles with approximate counts.

    One sketch with ``counters`` counters gives the ``k`` most frequent titles; those that
    hold ``report_share`` of all non-null titles are returned, which includes every
    title above 1% and none below 0.5%.
    """
    titles = valid.select(normalize_title("emp_title").alias("title_norm")).where("title_norm is not null")
    top = titles.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(title_norm, {k}, {counters})").alias("top"))
    found = top.select("n", F.inline("top")).toDF("n", "title_norm", "approx_loans")
    return found.where(F.col("approx_loans") >= F.lit(report_share) * F.col("n")).select("title_norm", "approx_loans")
