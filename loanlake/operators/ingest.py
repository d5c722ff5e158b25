"""Bronze-side operators: bind, type, filter and label raw deliveries.

A raw delivery is a DataFrame whose columns are all text, as a headed CSV
reader returns them.  Columns are always bound by name, so the delivered
column order never matters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.functions import digits_only, strict_double_sql


def base_name(path: str) -> str:
    """Last segment of a path or URI, ignoring a trailing slash."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def require_columns(df: DataFrame, names: list[str], what: str = "delivery") -> None:
    """Fail early, naming every expected column the DataFrame lacks."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} lacks expected columns: {', '.join(missing)}")


def conform_schema(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Select the 33 kept columns by name, typed as bronze declares them.

    Extra columns are dropped (except those named in ``carry``, kept as
    they are after the kept columns) and a missing one is an error.
    Numeric text that is not a plain decimal number becomes null; other
    text is kept.
    """
    require_columns(raw, schema.KEPT_NAMES + list(carry))
    quoted = lambda n: "`" + n.replace("`", "``") + "`"
    exprs = [
        f"{strict_double_sql(name) if kind == 'double' else quoted(name)} AS {quoted(name)}"
        for name, kind in schema.KEPT_COLUMNS
    ]
    return raw.selectExpr(*exprs, *[quoted(c) for c in carry])


def valid_rows(df: DataFrame) -> DataFrame:
    """Keep loan rows: ids of ASCII digits only.  Does not deduplicate."""
    return df.where(digits_only("id"))


def is_kept(id_col: str | Column = "id") -> Column:
    """Whether the id rule keeps a row; false (not null) for null ids."""
    return F.coalesce(digits_only(id_col), F.lit(False))


def reject_audit(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Rows read, kept and discarded by the id rule, one row per delivery."""
    parts = [
        raw.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(is_kept()).alias("rows_kept"),
        ).select(
            F.lit(name).alias("source"),
            "rows_read",
            "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("rows_discarded"),
        )
        for name, raw in deliveries.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rejected_rows(raw: DataFrame, context: list[str] | None = None) -> DataFrame:
    """Rows whose id is present but not a number, with context columns as text."""
    cols = context or schema.REJECT_CONTEXT
    return raw.where(F.col("id").isNotNull() & ~digits_only("id")).select(*cols)


def quarantine_rows(raw: DataFrame, source: str, source_file: str, batch_id: str) -> DataFrame:
    """Every row the id rule discards, with the reason and its origin."""
    return raw.where(~is_kept()).select(
        F.lit(source).alias("source"),
        F.col("id"),
        F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("not_digits")).alias("reason"),
        F.col("loan_amnt"),
        F.col("issue_d"),
        F.col("loan_status"),
        F.lit(base_name(source_file)).alias("_source_file"),
        F.lit(batch_id).alias("_batch_id"),
    )


def add_ingest_lineage(df: DataFrame, run_time: datetime, source_file: str, batch_id: str) -> DataFrame:
    """Add ``_ingested_at``, ``_source_file`` (base name) and ``_batch_id``."""
    return df.withColumns(
        {
            "_ingested_at": F.lit(run_time).cast("timestamp"),
            "_source_file": F.lit(base_name(source_file)),
            "_batch_id": F.lit(batch_id),
        }
    )


def year_partition(issue_d: str | Column = "issue_d") -> Column:
    """Last four characters of the raw issue month, or ``unknown``.

    No validation: ``garbage`` gives ``bage``, as the partition only groups.
    """
    c = F.col(issue_d) if isinstance(issue_d, str) else issue_d
    return F.when(F.length(c) >= 4, F.substring(c, -4, 4)).otherwise(F.lit(schema.UNKNOWN_YEAR))


def add_partition_year(df: DataFrame) -> DataFrame:
    """Add the text ``issue_year`` partition column."""
    return df.withColumn(schema.PARTITION_COLUMN, year_partition())


def bronze_rows(raw: DataFrame, run_time: datetime, source_file: str, batch_id: str) -> DataFrame:
    """Raw delivery to bronze rows: conform, keep loans, lineage and year."""
    kept = valid_rows(conform_schema(raw))
    return add_partition_year(add_ingest_lineage(kept, run_time, source_file, batch_id))


def side_table(raw: DataFrame, family: list[str], key: str = "id") -> DataFrame:
    """Split a sparse column family into a table keyed by loan id.

    Keeps loan rows with at least one value in the family; values stay as
    delivered text and exact repeats collapse to one row.
    """
    require_columns(raw, [key, *family])
    any_value = F.lit(False)
    for c in family:
        any_value = any_value | F.col(c).isNotNull()
    return raw.where(digits_only(key) & any_value).select(key, *family).distinct()


def header_check(spark: SparkSession, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Delivered columns against the kept columns: kept, missing or extra.

    Only the deliveries' schemas are read, never their rows.
    """
    expected = schema.KEPT_NAMES
    rows = []
    for source, raw in deliveries.items():
        delivered = raw.columns
        position = {name: i + 1 for i, name in enumerate(delivered)}
        for name in delivered:
            rows.append((source, name, "kept" if name in expected else "extra", position[name]))
        for name in expected:
            if name not in position:
                rows.append((source, name, "missing", None))
    return spark.createDataFrame(
        rows, "source string, column_name string, status string, col_position int"
    )
