"""Silver clean: the bronze table into the cleaned silver table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import clean
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    rows_written: int


def clean_table(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    stamp: RunStamp | None = None,
    fmt: str = "parquet",
) -> CleanReport:
    """Read bronze with its declared schema, clean it and publish it as the new silver.

    The written-row count is observed during the write (silver rows equal
    bronze rows), so bronze is scanned once.  A ``delta`` table keeps versions itself
    and is replaced in place.
    """
    stamp = stamp or RunStamp()
    bronze = tables.read_bronze(spark, bronze_path)
    obs = Observation("silver_clean")
    rows = tables.balanced(clean.silver_rows(bronze, stamp.run_time, stamp.batch_id)).observe(
        obs, F.count(F.lit(1)).alias("rows")
    )
    if fmt == "delta":
        tables.write_partitioned(rows, silver_path, fmt=fmt)
    else:
        versions.write(rows, silver_path, batch_id=stamp.batch_id, fmt=fmt)
    report = CleanReport(int(obs.get["rows"]))
    log.info("silver %s: %s", silver_path, report)
    return report


def silver_of(bronze: DataFrame, stamp: RunStamp) -> DataFrame:
    """Silver rows of bronze rows, without writing."""
    return clean.silver_rows(bronze, stamp.run_time, stamp.batch_id)
