"""Full refresh, appends and upserts of the bronze and silver tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import ingest
from loanlake.plans import bronze as bronze_job
from loanlake.plans import silver as silver_job
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions, workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    rows_discarded: int
    bronze_rows: int
    silver_rows: int


def full_refresh(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    silver_path: str,
    ingest_stamp: RunStamp | None = None,
    clean_stamp: RunStamp | None = None,
    fmt: str = "csv",
    silver_format: str = "parquet",
) -> RefreshReport:
    """Replace bronze from one delivery, then silver from the written bronze.

    Bronze is completely written before silver reads it.  Bronze is replaced and
    silver published as a new version, so a rerun after a stop rebuilds both.
    """
    b = bronze_job.ingest_delivery(spark, source_path, bronze_path, ingest_stamp, fmt=fmt)
    s = silver_job.clean_table(spark, bronze_path, silver_path, clean_stamp, fmt=silver_format)
    report = RefreshReport(b.rows_discarded, b.rows_written, s.rows_written)
    log.info("full refresh: %s", report)
    return report


def write_side_table(raw: DataFrame, family: list[str], path: str, key: str = "id") -> int:
    """Write a sparse column family as its own table keyed by loan id; its row count."""
    obs = Observation("side_table")
    tables.replace_table(ingest.side_table(raw, family, key).observe(obs, F.count(F.lit(1)).alias("rows")), path)
    rows = int(obs.get["rows"])
    log.info("side table %s: %d rows", path, rows)
    return rows


@dataclass(frozen=True)
class UpsertReport:
    rows_updated: int
    rows_inserted: int
    rows_unchanged: int
    version: int


class ConflictingBatch(ValueError):
    """The batch holds two different rows for one id."""


def distinct_rows(spark: SparkSession, batch: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """The distinct rows of ``batch`` with their number of ``copies``, and the keys that have two or more such rows.

    Both are written to a working folder, so whole rows are compared only once.
    """
    folder = workspace.new_folder(spark, "batch")
    batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select(key).write.parquet(f"{folder}/conflicts")
    return rows, spark.read.parquet(f"{folder}/conflicts")


def upsert(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    key: str = "id",
    fmt: str = "parquet",
    batch_id: str | None = None,
) -> UpsertReport:
    """Merge ``batch`` into a versioned silver table by ``key``.

    Incoming rows replace every target row with the same key and new keys
    are added; exact repeats in the batch count once, and two different
    rows for one key fail the job before anything is written.  Only the years that
    the batch touches are written, those that its loans leave included; the new version
    shares all others with the one before.  Readers never see a partial merge and the
    folders the plan reads are never overwritten.  Reapplying a batch changes nothing.

    The batch is deduplicated once, into the working folder.
    """
    rows, conflicts = distinct_rows(spark, batch, key)
    if not conflicts.isEmpty():
        raise ConflictingBatch(f"batch holds different rows for one {key}")
    return merge(spark, table_root, rows.drop("copies"), key, fmt, batch_id)


def merge(
    spark: SparkSession,
    table_root: str,
    incoming: DataFrame,
    key: str = "id",
    fmt: str = "parquet",
    batch_id: str | None = None,
) -> UpsertReport:
    """Merge rows with one row per ``key`` as ``upsert`` does.

    Years are found by reading only keys and years of the target.  Adaptive execution
    broadcasts the batch's keys only when their measured shuffle output is below the
    session's broadcast threshold, and splits skewed target keys.
    """
    previous = versions.latest(spark, table_root)
    if previous is None and tables.holds_data(spark, table_root):
        raise ValueError(f"{table_root} holds data but no published version; build it with a refresh first")
    if previous is None:
        version = versions.write(tables.balanced(incoming), table_root, batch_id=batch_id, fmt=fmt)
        return UpsertReport(0, incoming.count(), 0, version.number)
    year = schema.PARTITION_COLUMN
    target = versions.read(spark, table_root, previous, schema.SILVER_SCHEMA, fmt)
    replaced = target.select(key, year).join(incoming.select(key), key, "left_semi").groupBy(year).count().collect()
    touched = {r[year] for r in replaced} | {r[year] for r in incoming.select(year).distinct().collect()}
    updated = incoming.join(target.select(key), key, "left_semi").count()
    remaining = target.where(F.col(year).isin(sorted(touched))).join(incoming.select(key), key, "left_anti")
    merged = tables.balanced(remaining.unionByName(incoming.select(*remaining.columns)))
    version = versions.write(merged, table_root, kept=previous.without(touched), batch_id=batch_id, fmt=fmt)
    unchanged = target.count() - sum(r["count"] for r in replaced)
    report = UpsertReport(updated, incoming.count() - updated, unchanged, version.number)
    log.info("upsert %s: %s", table_root, report)
    return report
