"""Number rows in a given order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources import workspace

#: Bits that hold a row's position within its partition.
POSITION_BITS = 33


def numbered(rows: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """``rows`` with the column ``name``: their place in ``order``, from 0.

    Rows are sorted into ranges, written, and counted per range; a row's place is its
    position in its range plus the rows of all earlier ranges.  Rows that tie are
    numbered in any order.
    """
    folder = workspace.new_folder(rows.sparkSession, "numbered")
    rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright(name, POSITION_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    starts = placed.groupBy("_range").agg(F.count("*").alias("n"))
    starts = starts.select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    position = F.col(name).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return placed.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + position).drop("_range", "_start")
