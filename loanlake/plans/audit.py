"""Write, audit, publish: only rows that pass the quality rules reach the silver table.

The rows are written to a working folder and judged there, rule by rule.  Rows that break
no ``error`` rule become the next version of the silver table; the others go to a
quarantine table with the rules they break.  Readers of silver never see an untested row.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import quality
from loanlake.sources import tables, versions, workspace

log = logging.getLogger(__name__)
ERROR = "error"


@dataclass(frozen=True)
class AuditReport:
    rows_published: int
    rows_set_aside: int
    version: int


def judged_rows(rows: DataFrame, rules: list[Row]) -> DataFrame:
    """Adds ``failed_errors`` and ``failed_warnings``: ids of the broken rules, ascending, never null.

    A value that several rows share breaks a ``unique`` rule in all of them.  Shared values
    are counted first, so the join meets each value once, however many rows hold it.
    """
    rules = sorted(rules, key=lambda rule: rule["rule_id"])
    judged, shared = rows, {}
    for name in sorted({rule["column_name"] for rule in rules if rule["rule_kind"] == "unique"}):
        shared[name] = f"_shared_{name}"
        value = F.col(name).alias(f"_value_{name}")
        repeated = rows.where(F.col(name).isNotNull()).groupBy(value).agg(F.count("*").alias("_n")).where("_n > 1")
        marked = repeated.select(f"_value_{name}", F.lit(True).alias(shared[name]))
        judged = judged.join(marked, F.col(name) == F.col(f"_value_{name}"), "left")

    def failed(chosen: list[Row]) -> Column:
        broken = [
            F.when(F.col(shared[r["column_name"]]) if r["rule_kind"] == "unique" else quality.breaks(r), F.lit(r["rule_id"]))
            for r in chosen
        ]
        return F.array_compact(F.array(*broken)).cast("array<string>")

    errors = failed([r for r in rules if r["severity"] == ERROR])
    warnings = failed([r for r in rules if r["severity"] != ERROR])
    return judged.select(*rows.columns, errors.alias("failed_errors"), warnings.alias("failed_warnings"))


def audited_publish(
    silver: DataFrame,
    rules: DataFrame,
    silver_path: str,
    quarantine_path: str,
    batch_id: str,
    layers: dict[str, list[str]] | None = None,
) -> tuple[DataFrame, AuditReport]:
    """Publish the distinct rows of ``silver`` that pass; the verdict on every row, and the counts.

    ``layers`` names the columns of each layer that rules may check; by default those of
    bronze and silver.  A rule on any other column fails the job before anything is
    written.  The quarantine keeps one partition per ``batch_id``, which a rerun replaces.
    """
    spark = silver.sparkSession
    known = layers or {
        "bronze": [name for name, _ in schema.BRONZE_COLUMNS],
        "silver": [name for name, _ in schema.SILVER_COLUMNS],
    }
    chosen = rules.collect()
    quality.require_known(chosen, known)
    staged, tested = workspace.new_folder(spark, "untested"), workspace.new_folder(spark, "tested")
    silver.distinct().write.parquet(staged)
    judged_rows(spark.read.parquet(staged), chosen).withColumn("published", F.size("failed_errors") == 0).write.parquet(tested)
    rows = spark.read.parquet(tested)
    set_aside = rows.where("not published").drop("published").withColumn("batch", F.lit(batch_id))
    tables.write_batch(set_aside, quarantine_path, ("batch",))
    passing = rows.where("published").select(*silver.columns)
    version = versions.write(tables.balanced(passing), silver_path, batch_id=batch_id)
    counts = rows.agg(F.count_if("published"), F.count_if(~F.col("published"))).first()
    report = AuditReport(counts[0], counts[1], version.number)
    log.info("audited publish %s: %s", silver_path, report)
    return rows, report
