"""Silver-side operators: parse and classify bronze rows.

Each adds columns to the whole table and keeps every row.  The steps are
plain column expressions, so the whole silver transform collapses into one
projection in the physical plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.functions import first_int, month_date


def month_dates_exprs() -> dict[str, Column]:
    return {f"{c}_parsed": month_date(c) for c in schema.MONTH_COLUMNS}


def add_month_dates(df: DataFrame) -> DataFrame:
    """Add ``<month column>_parsed`` dates for the three raw month columns."""
    return df.withColumns(month_dates_exprs())


def term_months(term: str | Column = "term") -> Column:
    return first_int(term)


def add_term_months(df: DataFrame) -> DataFrame:
    """Add ``term_months``: the first digit run of ``term`` as an int."""
    return df.withColumn("term_months", term_months())


def employment_years(emp_length: str | Column = "emp_length") -> Column:
    c = F.col(emp_length) if isinstance(emp_length, str) else emp_length
    return F.when(c == schema.EMP_LENGTH_UNDER_ONE, F.lit(0)).otherwise(first_int(c))


def add_employment_years(df: DataFrame) -> DataFrame:
    """Add ``emp_length_years``: ``< 1 year`` is 0, else the first digit run."""
    return df.withColumn("emp_length_years", employment_years())


def normalized_status(status: str | Column = "loan_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    out = None
    for legacy, standard in schema.LEGACY_STATUS_MAP.items():
        out = (F.when(c == legacy, F.lit(standard)) if out is None
               else out.when(c == legacy, F.lit(standard)))
    return out.otherwise(c)


def add_status_normalized(df: DataFrame) -> DataFrame:
    """Map the two legacy credit-policy statuses to their standard names."""
    return df.withColumn("loan_status_normalized", normalized_status())


def delinquency_bucket(normalized: str | Column = "loan_status_normalized") -> Column:
    c = F.col(normalized) if isinstance(normalized, str) else normalized
    by_bucket: dict[str, list[str]] = {}
    for status, bucket in schema.BUCKET_OF_STATUS.items():
        by_bucket.setdefault(bucket, []).append(status)
    out = None
    for bucket, statuses in by_bucket.items():
        cond = c.isin(*statuses)
        out = F.when(cond, F.lit(bucket)) if out is None else out.when(cond, F.lit(bucket))
    return out.otherwise(F.lit(schema.UNKNOWN_BUCKET))


def add_delinquency_bucket(df: DataFrame) -> DataFrame:
    """Add ``delinquency_bucket`` from ``loan_status_normalized``; never null."""
    return df.withColumn("delinquency_bucket", delinquency_bucket())


def income_outlier_exprs(income: str = "annual_inc") -> dict[str, Column]:
    c = F.col(income)
    limit = F.lit(schema.INCOME_OUTLIER_LIMIT)
    # Spark orders NaN above every number, so a NaN income is flagged.
    return {
        "is_income_outlier": c > limit,
        "annual_inc_clean": F.when(c <= limit, c),
    }


def add_income_outliers(df: DataFrame) -> DataFrame:
    """Flag incomes above ten million and null them in ``annual_inc_clean``."""
    return df.withColumns(income_outlier_exprs())


def add_silver_lineage(df: DataFrame, run_time: datetime, batch_id: str) -> DataFrame:
    """Add ``_silver_processed_at`` and ``_silver_batch_id``."""
    return df.withColumns(
        {
            "_silver_processed_at": F.lit(run_time).cast("timestamp"),
            "_silver_batch_id": F.lit(batch_id),
        }
    )


def silver_rows(bronze: DataFrame, run_time: datetime, batch_id: str) -> DataFrame:
    """Bronze rows to silver rows in one projection; rows are never dropped."""
    derived = {
        **month_dates_exprs(),
        "term_months": term_months(),
        "emp_length_years": employment_years(),
        "loan_status_normalized": normalized_status(),
    }
    derived["delinquency_bucket"] = delinquency_bucket(normalized_status())
    derived.update(income_outlier_exprs())
    cols = [F.col(c) for c in bronze.columns]
    cols += [derived[name].alias(name) for name, _ in schema.SILVER_DERIVED]
    cols += [
        F.lit(run_time).cast("timestamp").alias("_silver_processed_at"),
        F.lit(batch_id).alias("_silver_batch_id"),
    ]
    return bronze.select(*cols)
