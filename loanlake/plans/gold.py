"""Gold refresh: every portfolio metric written as its own table.

Each metric reads only the silver columns it needs (column pruning into the
Parquet scan) and aggregates before it shuffles, so the metrics are
written one after another without caching the silver table.  Metrics that
compare two snapshots run when the previous silver table is given.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import metrics
from loanlake.sources import tables

log = logging.getLogger(__name__)

# Metrics of one silver table, by the name of the table each one writes.
SILVER_METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "portfolio_performance": metrics.portfolio_performance,
    "delinquency_ageing": metrics.delinquency_ageing,
    "origination_mix": metrics.origination_mix,
    "origination_monthly": metrics.origination_monthly,
    "vintage_curves": metrics.vintage_curves,
    "vintage_by_grade": metrics.vintage_by_grade,
    "recovery_rate": metrics.recovery_rate,
    "portfolio_at_risk": metrics.portfolio_at_risk,
    "risk_segments": metrics.risk_segments,
    "pricing_by_subgrade": metrics.pricing_by_subgrade,
    "exposure_by_state": metrics.exposure_by_state,
    "net_loss_by_vintage": metrics.net_loss_by_vintage,
}


def gold_tables(silver: DataFrame, previous: DataFrame | None = None, delivery_month: date | None = None) -> dict[str, DataFrame]:
    """Every metric DataFrame, by table name; two-snapshot ones need ``previous``."""
    out = {name: metric(silver) for name, metric in SILVER_METRICS.items()}
    if previous is not None:
        rates = metrics.roll_rates(previous, silver)
        by_grade = metrics.roll_rates(previous, silver, by=("grade",))
        out["roll_rates"] = rates
        out["roll_rates_by_grade"] = by_grade
        out["cure_rates"] = metrics.cure_rates(by_grade, by=("grade",))
        out["roll_rate_projection"] = metrics.roll_rate_projection(rates)
        out["loss_given_default_by_grade"] = metrics.loss_given_default_by_grade(previous, silver)
        out["collection_efficiency"] = metrics.collection_efficiency(previous, silver)
        if delivery_month is not None:
            out["prepayment_by_vintage"] = metrics.prepayment_by_vintage(previous, silver, delivery_month)
    return out


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_root: str,
    previous_silver_path: str | None = None,
    delivery_month: date | None = None,
) -> list[str]:
    """Replace every gold table under ``gold_root``; returns the names written."""
    silver = tables.read_silver(spark, silver_path)
    previous = tables.read_silver(spark, previous_silver_path) if previous_silver_path else None
    written = []
    for name, df in gold_tables(silver, previous, delivery_month).items():
        tables.replace_table(df, f"{gold_root}/{name}")
        written.append(name)
        log.info("gold %s written", name)
    return written
