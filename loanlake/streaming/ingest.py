"""Streaming bronze ingest: delivery files into bronze as they arrive.

Progress lives in the query's checkpoint.  Every micro-batch is written under a
batch id made of its number, replacing only rows of that id, so a micro-batch
that is run again after a stop leaves neither gaps nor repeats.  Streamed rows
join those of batch ingests in one table, and either can follow the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake import schema
from loanlake.operators import ingest
from loanlake.sources import tables
from loanlake.streaming.feeds import Feed, feed_stream, require_known_files

COUNTS = "rows_read long, rows_kept long, rows_discarded long"


def conformed_stream(spark: SparkSession, folder: str, feeds: list[Feed], max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed rows of every feed's arriving files, kept or not."""
    parts = [
        ingest.conform_schema(feed_stream(spark, folder, feed, max_files_per_trigger), carry=("_file_name",))
        for feed in feeds
    ]
    rows = reduce(DataFrame.unionByName, parts)
    return ingest.add_partition_year(rows.withColumnRenamed("_file_name", "_source_file"))


def write_micro_batch(conformed: DataFrame, number: int, stream_name: str, bronze_path: str) -> None:
    """Add one micro-batch's loans to bronze, and its row counts to the audit table beside it."""
    spark = conformed.sparkSession
    batch_id = f"{stream_name}-{number:010d}"
    counts = Observation("bronze_stream")
    observed = tables.balanced(conformed).observe(
        counts,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ingest.is_kept()).alias("rows_kept"),
        F.count_if(~ingest.is_kept()).alias("rows_discarded"),
    )
    lineage = {"_ingested_at": F.current_timestamp(), "_batch_id": F.lit(batch_id)}
    rows = ingest.valid_rows(observed).withColumns(lineage)
    tables.write_batch(rows.select(*[n for n, _ in schema.BRONZE_COLUMNS]), bronze_path)
    audit = spark.createDataFrame([tuple(counts.get[n] for n in ("rows_read", "rows_kept", "rows_discarded"))], COUNTS)
    tables.write_batch(audit.withColumn("_batch_id", F.lit(batch_id)), audit_path(bronze_path), ("_batch_id",))


def start_bronze_ingest(
    spark: SparkSession,
    folder: str,
    feeds: list[Feed],
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    stream_name: str = "stream",
) -> StreamingQuery:
    """Start adding arriving files to the bronze table at ``bronze_path``.

    ``stream_name`` begins the batch ids; a stream with a new checkpoint into the same
    table needs a new name.  Files that match no feed stop the start, before anything is read.
    """
    require_known_files(spark, folder, feeds)
    writer = (
        conformed_stream(spark, folder, feeds, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, number: write_micro_batch(rows, number, stream_name, bronze_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def audit_path(bronze_path: str) -> str:
    return f"{bronze_path.rstrip('/')}_audit"


def discarded_per_batch(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rows read, kept and discarded by every micro-batch ever written."""
    return spark.read.schema(f"{COUNTS}, _batch_id string").parquet(audit_path(bronze_path))
