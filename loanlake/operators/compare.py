"""Comparisons between two deliveries of the same loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.functions import month_date, months_apart
from loanlake.operators.metrics import is_open, money


def delivery_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Ids counted by (status in the earlier, status in the later delivery).

    Each side is first reduced to its distinct (id, status) pairs, so the
    full outer join pairs at most a handful of statuses per id; null stands
    for a null status or for an id absent from that delivery.
    """
    e = earlier.select("id", F.col("loan_status").alias("from_status")).distinct()
    l = later.select("id", F.col("loan_status").alias("to_status")).distinct()
    return (
        e.join(l, "id", "full_outer")
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("ids"))
    )


def late_arrivals(earlier: DataFrame, later: DataFrame, delivery_month: date) -> DataFrame:
    """Loans first delivered in ``later`` though issued before the prior month."""
    known = earlier.select("id").distinct()
    parsed = month_date("issue_d")
    cutoff = F.add_months(F.lit(delivery_month), -1)
    fresh = later.select("id", "issue_d").distinct().join(known, "id", "left_anti")
    return fresh.where(parsed < cutoff).select(
        "id",
        "issue_d",
        parsed.alias("issue_d_parsed"),
        months_apart(parsed, F.lit(delivery_month)).alias("months_late"),
    )


def version_changes(versions: list[DataFrame]) -> DataFrame:
    """Loans, ids and open principal per issue year in successive versions of silver, and what changed.

    A year has ``changed`` if its rows, repeats counted, differ from the version before in any
    column; always in the first.  Equal rows are counted by a 128-bit digest, one per distinct
    row and year, and only the sums over those counts are compared between versions.
    Versions of the same files, such as a restored one and its original, are read once.
    """
    year = schema.PARTITION_COLUMN
    sources = [next(at for at, other in enumerate(versions) if rows.sameSemantics(other)) for rows in versions]
    parts = []
    for at in sorted(set(sources)):
        rows = versions[at]
        every = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        principal = F.when(is_open(), money("out_prncp"))
        parts.append(rows.select(F.lit(at).alias("source"), year, "id", F.md5(every).alias("row"), principal.alias("principal")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    # How often each distinct row occurs in every source, side by side.
    counts = [F.count_if(F.col("source") == at).alias(f"n{at}") for at in sorted(set(sources))]
    differs = [F.lit(True)] + [F.max(F.col(f"n{at}") != F.col(f"n{before}")) for before, at in zip(sources, sources[1:])]
    changed = rows.groupBy(year, "row").agg(*counts).groupBy(year).agg(F.array(*differs).alias("changed"))
    figures = rows.groupBy("source", year).agg(
        F.count("*").alias("loans"), F.count_distinct("id").alias("distinct_ids"), F.sum("principal").alias("open_principal")
    )
    every_year = changed.select(year, F.posexplode("changed").alias("at", "changed")).withColumn("version", F.col("at") + 1)
    sourced = every_year.withColumn("source", F.element_at(F.array(*map(F.lit, sources)), F.col("version")))
    joined = sourced.join(figures, ["source", year], "left").fillna(0, ["loans", "distinct_ids"])
    in_order = Window.partitionBy(year).orderBy("version")
    present = joined.withColumn("held", F.lag("loans", 1, 0).over(in_order)).where("loans > 0 or held > 0")
    principal = F.coalesce("open_principal", F.lit(0)).cast("double").alias("open_principal")
    return present.select("version", year, "loans", "distinct_ids", principal, "changed")
