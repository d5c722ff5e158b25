"""Running loan counts and outstanding principal per delinquency bucket.

A streaming aggregation keeps per-bucket counts and exact money sums in
checkpointed state.  After each micro-batch the full updated counts are
written as a new version folder and published with an add-only marker, so
readers always see one complete set of counts; a micro-batch replayed after
a stop finds its version already published and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlake.operators import clean, ingest
from loanlake.operators.metrics import money
from loanlake.sources.tables import current_version, publish_version
from loanlake.sources import tables
from loanlake.streaming.feeds import Feed, feed_stream


def bucket_counts(rows: DataFrame) -> DataFrame:
    """Loans and outstanding principal per bucket of raw delivery rows."""
    typed = ingest.valid_rows(ingest.conform_schema(rows))
    bucketed = typed.select(
        clean.delinquency_bucket(clean.normalized_status()).alias("delinquency_bucket"),
        money("out_prncp").alias("out_prncp"),
    )
    return bucketed.groupBy("delinquency_bucket").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("out_prncp").alias("outstanding_principal")
    )


def _version(batch_id: int) -> str:
    return f"v{batch_id:09d}"


def _publisher(table_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = current_version(spark, table_path)
        if latest is not None and latest >= _version(batch_id):
            return
        counts = batch.select(
            "delinquency_bucket",
            "loans",
            F.col("outstanding_principal").cast("double").alias("outstanding_principal"),
        )
        tables.replace_table(counts, f"{table_path}/{_version(batch_id)}")
        publish_version(spark, table_path, _version(batch_id))

    return publish


def read_bucket_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest published counts."""
    latest = current_version(spark, table_path)
    if latest is None:
        raise FileNotFoundError(f"no counts published under {table_path}")
    return spark.read.parquet(f"{table_path}/{latest}")


def start_bucket_counts(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the per-bucket counts of a feed in ``table_path``."""
    writer = (
        bucket_counts(feed_stream(spark, folder, feed))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
