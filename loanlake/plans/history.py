"""Loan history: every state a loan has had, with the dates between which it held.

A delivery carries only the latest state of a loan.  The history table keeps one row per
state (``valid_from``, ``valid_to``) and is brought up to date from one delivery at a time:
a state opens a new version only if it differs from the loan's current one, and a loan
missing from a delivery keeps its current version open.

The table is partitioned by ``is_current``.  Closed versions never change, so an update
reads and writes the current ones only and shares all closed ones with the table's version
before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.sources import tables, versions

STATE = ["loan_status_normalized", "last_pymnt_d_parsed", "out_prncp", "total_pymnt", "recoveries"]
HISTORY_SCHEMA = schema.struct_of(
    [
        ("id", "string"),
        ("valid_from", "date"),
        ("valid_to", "date"),
        ("is_current", "boolean"),
        ("loan_status_normalized", "string"),
        ("last_pymnt_d_parsed", "date"),
        ("out_prncp", "double"),
        ("total_pymnt", "double"),
        ("recoveries", "double"),
    ]
)


class OlderDelivery(ValueError):
    """The history already holds a later delivery."""


def last_states(silver: DataFrame) -> DataFrame:
    """One ``state`` per loan: that of the latest payment month.

    Ties go to the higher total payment, then higher recoveries, lower open principal and
    the first status by name; nulls come last throughout.  Loans are folded by aggregation,
    so an id repeated any number of times is no heavier than another.
    """
    falling = [F.unix_date("last_pymnt_d_parsed"), F.col("total_pymnt"), F.col("recoveries")]
    order = [-c for c in falling] + [F.col("out_prncp"), F.col("loan_status_normalized")]
    ranked = [part.alias(f"_{i}{j}") for i, c in enumerate(order) for j, part in enumerate((c.isNull(), c))]
    best = F.min(F.struct(*ranked, F.struct(*STATE).alias("state"))).alias("best")
    return silver.groupBy("id").agg(best).select("id", "best.state")


def _version(valid_from: Column, valid_to: Column, state: str) -> Column:
    kept = [F.col(f"{state}.{c}").alias(c) for c in STATE]
    return F.struct("id", valid_from.alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *kept)


def apply_delivery(spark: SparkSession, root: str, silver: DataFrame, snapshot: date) -> int:
    """Bring the history at ``root`` up to date with a delivery's silver rows; the table's version.

    A delivery that was applied last is recognised by its date and changes nothing, so the
    job may be run again after a stop.  An older one is refused.
    """
    table = versions.latest(spark, root)
    label = snapshot.isoformat()
    if table and table.batch_id == label:
        return table.number
    if table and table.batch_id > label:
        raise OlderDelivery(f"{root} already holds the delivery of {table.batch_id}")
    today, never = F.lit(snapshot), F.lit(None).cast("date")
    states = last_states(silver)
    if table is None:
        rows = states.select(_version(today, never, "state").alias("v"))
        closed = []
    else:
        current = read_history(spark, root).where("is_current").select("id", "valid_from", F.struct(*STATE).alias("held"))
        joined = current.join(states, "id", "full_outer")
        same = F.col("state").isNull() | F.col("held").eqNullSafe(F.col("state"))
        opened, kept = _version(today, never, "state"), _version(F.col("valid_from"), never, "held")
        ended = _version(F.col("valid_from"), today, "held")
        found = F.when(F.col("held").isNull(), F.array(opened)).when(same, F.array(kept)).otherwise(F.array(ended, opened))
        rows = joined.select(F.explode(found).alias("v"))
        closed = table.without(["true"])
    balanced = tables.balanced(rows.select("v.*"), "is_current")
    return versions.write(balanced, root, "is_current", kept=closed, batch_id=label).number


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all loans, the current ones included."""
    return versions.read(spark, root, versions.latest(spark, root), HISTORY_SCHEMA)
