"""Bronze ingest: one delivery into the year-partitioned bronze table.

The delivery is scanned once: the read/kept counts are observed while the
table is written, instead of counting before writing.  Every observation in
these jobs sits in the write's final stage (no shuffle follows it), so a
task retried after a lost executor is counted once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import ingest
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables
from loanlake.sources.delivery import read_delivery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    rows_read: int
    rows_kept: int
    rows_discarded: int
    rows_written: int
    rows_quarantined: int | None = None


def observed_bronze(raw: DataFrame, stamp: RunStamp, source_file: str) -> tuple[DataFrame, Observation]:
    """Bronze rows of ``raw`` plus an observation of rows read and kept.

    The conformed rows are first balanced by year, so output files come out
    evenly sized; the observation stays above that shuffle.
    """
    obs = Observation("bronze_ingest")
    conformed = tables.balanced(ingest.add_partition_year(ingest.conform_schema(raw)))
    observed = conformed.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ingest.is_kept()).alias("rows_kept"),
    )
    kept = ingest.valid_rows(observed)
    rows = ingest.add_ingest_lineage(kept, stamp.run_time, source_file, stamp.batch_id)
    return rows.select(*[name for name, _ in schema.BRONZE_COLUMNS]), obs


def _report(obs: Observation) -> IngestReport:
    got = obs.get
    read, kept = int(got["rows_read"]), int(got["rows_kept"])
    return IngestReport(read, kept, read - kept, kept)


def _replace(rows: DataFrame, path: str) -> None:
    tables.replace_partitioned(rows, path, (schema.PARTITION_COLUMN, "_batch_id"))


def ingest_raw(
    raw: DataFrame,
    bronze_path: str,
    stamp: RunStamp,
    source_file: str,
    mode: str = "overwrite",
    quarantine_path: str | None = None,
    source: str | None = None,
) -> IngestReport:
    """Write the bronze rows of an already-read delivery and report counts.

    ``overwrite`` replaces the whole table, ``append`` only rows of the same batch
    id, so either may be run again after a stop.  With ``quarantine_path`` the
    discarded rows are kept there by the same rule, with their reason, source
    name and lineage; that second write reads only the id and context columns.
    """
    rows, obs = observed_bronze(raw, stamp, source_file)
    write = _replace if mode == "overwrite" else tables.write_batch
    write(rows, bronze_path)
    report = _report(obs)
    if quarantine_path is not None:
        source = source or ingest.base_name(source_file)
        rejects = ingest.quarantine_rows(raw, source, source_file, stamp.batch_id)
        q_obs = Observation("quarantine")
        observed = rejects.observe(q_obs, F.count(F.lit(1)).alias("rows"))
        tables.write_batch(observed, quarantine_path, ("source", "_batch_id"))
        report = replace(report, rows_quarantined=int(q_obs.get["rows"]))
    log.info("bronze %s: %s", bronze_path, report)
    return report


def ingest_delivery(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    stamp: RunStamp | None = None,
    fmt: str = "csv",
    mode: str = "overwrite",
) -> IngestReport:
    """Read a delivery (CSV by default) and replace the bronze table with it."""
    stamp = stamp or RunStamp()
    raw = read_delivery(spark, source_path, fmt=fmt)
    return ingest_raw(raw, bronze_path, stamp, source_path, mode=mode)


def append_delivery(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    stamp: RunStamp | None = None,
    fmt: str = "csv",
) -> IngestReport:
    """Add a later delivery to bronze without touching other batches; a rerun replaces its own."""
    raw = read_delivery(spark, source_path, fmt=fmt)
    return ingest_raw(raw, bronze_path, stamp or RunStamp(), source_path, mode="append")
