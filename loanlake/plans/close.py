"""Monthly close: take in the next delivery, merge it, rebuild gold and report what changed.

The close is restartable: every step either replaces its own batch or is skipped when it is
already published, so a run repeated after a stop leaves the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import clean, metrics, profile
from loanlake.plans import bronze as bronze_job
from loanlake.plans import gold, refresh
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions, workspace

log = logging.getLogger(__name__)
GOLD_TABLES = ["origination_mix", "vintage_curves", "recovery_rate", "portfolio_at_risk", "risk_segments"]


def merge_delivery(spark: SparkSession, silver_path: str, delivered: DataFrame, quarantine_path: str, batch_id: str) -> int:
    """Merge silver rows into the silver table; the number of the version they were merged into.

    Ids with different rows in the delivery are set aside, all of their rows, in the
    quarantine's partition of this batch.  A batch that made the latest version is not merged again.
    """
    table = versions.latest(spark, silver_path)
    if table is None:
        raise ValueError(f"{silver_path} has no published version to merge into")
    rows, conflicts = refresh.distinct_rows(spark, delivered)
    aside = rows.join(conflicts, "id", "left_semi").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    tables.write_batch(aside.select(*delivered.columns, F.lit(batch_id).alias("batch")), quarantine_path, ("batch",))
    if table.batch_id == batch_id:
        earlier = versions.latest(spark, silver_path, before=table.number)
        return earlier.number if earlier else table.number
    refresh.merge(spark, silver_path, rows.drop("copies").join(conflicts, "id", "left_anti"), batch_id=batch_id)
    return table.number


def portfolio_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans, open principal, share more than 30 days late and recovery rate in two silver tables.

    One row for all loans and one per grade found in either.  Both tables are folded to
    one row per grade and bucket in one pass before the figures are formed.
    """
    late = F.col("delinquency_bucket").isin(*metrics.schema.PAR30_BUCKETS)
    columns = ["grade", "delinquency_bucket", "out_prncp", "funded_amnt", "total_rec_prncp", "recoveries"]
    rows = before.select(*columns, F.lit("before").alias("side")).union(after.select(*columns, F.lit("after")))
    gone = metrics.is_charged_off()
    exposure = metrics.money("funded_amnt") - metrics.money("total_rec_prncp")
    folded = rows.groupBy("side", "grade").agg(
        F.count("*").alias("loans"),
        F.sum(F.when(metrics.is_open(), metrics.money("out_prncp"))).alias("open_principal"),
        F.sum(F.when(metrics.is_open() & late, metrics.money("out_prncp"))).alias("late"),
        F.sum(F.when(gone, metrics.money("recoveries"))).alias("recoveries"),
        F.sum(F.when(gone, exposure)).alias("exposure"),
    )

    def total(name: str, side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(name)))

    figures = []
    for side in ("before", "after"):
        principal, overdue = (F.coalesce(total(n, side), F.lit(0)) for n in ("open_principal", "late"))
        figures.append(
            [
                F.coalesce(total("loans", side), F.lit(0)).alias(f"loans_{side}"),
                principal.cast("double").alias(f"open_principal_{side}"),
                metrics.ratio(overdue, principal).alias(f"par_30_{side}"),
                metrics.ratio(total("recoveries", side), total("exposure", side)).alias(f"recovery_rate_{side}"),
            ]
        )
    paired = [column for pair in zip(*figures) for column in pair]
    by_grade = folded.groupBy("grade").agg(*paired).select(F.lit("grade").alias("scope"), "*")
    return folded.agg(*paired).select(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("grade"), "*").union(by_grade)


def monthly_close(
    spark: SparkSession,
    raw: DataFrame,
    source_file: str,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    quarantine_path: str,
    ingest_stamp: RunStamp,
    clean_stamp: RunStamp,
) -> DataFrame:
    """Close a month with the delivery ``raw``; how the portfolio changed, per grade and in total.

    Fails before anything is published if the delivery's bronze and silver rows differ in number.
    Roll rates compare the silver table before the merge with the delivery.
    """
    bronze_job.ingest_raw(raw, bronze_path, ingest_stamp, source_file, mode="append")
    batch = tables.read_bronze(spark, bronze_path).where(F.col("_batch_id") == ingest_stamp.batch_id)
    staged = workspace.new_folder(spark, "delivered")
    clean.silver_rows(batch, clean_stamp.run_time, clean_stamp.batch_id).write.parquet(staged)
    delivered = spark.read.parquet(staged)
    profile.layer_reconcile(batch, delivered)
    earlier = merge_delivery(spark, silver_path, delivered, quarantine_path, clean_stamp.batch_id)
    before, after = tables.read_silver(spark, silver_path, version=earlier), tables.read_silver(spark, silver_path)
    for name in GOLD_TABLES:
        tables.replace_table(gold.SILVER_METRICS[name](after), f"{gold_path}/{name}")
    tables.replace_table(metrics.roll_rates(before, delivered), f"{gold_path}/roll_rates")
    log.info("closed %s: silver version %d merged", clean_stamp.batch_id, earlier)
    return portfolio_change(before, after)
