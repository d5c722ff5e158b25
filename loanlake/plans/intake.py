"""Checked intake: load the sound records of a CSV delivery, keep the broken ones with their raw text.

A record whose number of fields differs from the header's cannot be bound to columns.  A
plain read would drop surplus fields, or fill missing ones with nulls, unseen.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.plans import bronze as bronze_job
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, workspace
from loanlake.sources.delivery import RAW_RECORD, read_checked_delivery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IntakeReport:
    records_read: int
    rows_loaded: int
    rows_discarded: int
    records_broken: int


def broken_records(records: DataFrame) -> DataFrame:
    """``id``, ``problem``, ``field_count`` and ``raw_record`` of the records that don't fit the header."""
    n_columns = len(records.columns) - 1
    # Commas outside quotes separate fields; a doubled quote ends one quoted run and starts the next.
    unquoted = F.regexp_replace(RAW_RECORD, '"[^"]*"', "")
    field_count = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    return records.where(F.col(RAW_RECORD).isNotNull()).select(
        "id",
        F.when(field_count < n_columns, F.lit("too_few")).otherwise(F.lit("too_many")).alias("problem"),
        field_count.cast("int").alias("field_count"),
        F.col(RAW_RECORD).alias("raw_record"),
    )


def checked_intake(
    spark: SparkSession, source_path: str, bronze_path: str, quarantine_path: str, stamp: RunStamp, mode: str = "append"
) -> IntakeReport:
    """Load a CSV delivery into bronze and its broken records into the quarantine.

    Files are parsed once, into a working folder.  Both tables keep the delivery under its
    batch id, so a rerun replaces just that.
    """
    staged = workspace.new_folder(spark, "records")
    read_checked_delivery(spark, source_path).write.parquet(staged)
    records = spark.read.parquet(staged)
    broken = broken_records(records).withColumn("batch", F.lit(stamp.batch_id))
    tables.write_batch(broken, quarantine_path, ("batch",))
    sound = records.where(F.col(RAW_RECORD).isNull()).drop(RAW_RECORD)
    loaded = bronze_job.ingest_raw(sound, bronze_path, stamp, source_path, mode=mode)
    n_read = records.count()
    report = IntakeReport(n_read, loaded.rows_kept, loaded.rows_discarded, n_read - loaded.rows_read)
    log.info("checked intake %s: %s", source_path, report)
    return report
