"""One column profile over all deliveries, brought up to date from each new delivery alone.

A delivery adds one row per column: its row and null counts and a mergeable sketch of the
column's distinct texts.  The profile adds the counts and merges the sketches, so earlier
deliveries are never read again.  The table is versioned and partitioned by delivery; a
delivery that it already holds is recognised by name and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import profile
from loanlake.sources import versions

PART_SCHEMA = schema.struct_of(
    [("column_name", "string"), ("row_count", "long"), ("null_count", "long"), ("sketch", "binary"), ("delivery", "string")]
)


def add_delivery(spark: SparkSession, root: str, raw: DataFrame, delivery: str) -> bool:
    """Add a delivery's columns to the profile at ``root``; False if it already holds that delivery."""
    table = versions.latest(spark, root)
    held = table.folders if table else ()
    if table and len(table.without([delivery])) < len(held):
        return False
    part = profile.column_sketches(raw).withColumn("delivery", F.lit(delivery))
    versions.write(part, root, "delivery", kept=held, batch_id=delivery)
    return True


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, rows, nulls and estimated distinct texts of every column delivered so far."""
    parts = versions.read(spark, root, versions.latest(spark, root), PART_SCHEMA)
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return parts.groupBy("column_name").agg(
        F.count("*").cast("int").alias("deliveries"), F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), merged.alias("approx_distinct")
    )
