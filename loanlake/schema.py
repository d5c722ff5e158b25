"""Loan data contract: kept columns, their types and the domain values.

The raw delivery is wide text; bronze keeps 33 columns, typed by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 33 kept columns of a delivery, in bronze order, with their bronze types.
KEPT_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("loan_amnt", "double"),
    ("funded_amnt", "double"),
    ("term", "string"),
    ("int_rate", "double"),
    ("installment", "double"),
    ("grade", "string"),
    ("sub_grade", "string"),
    ("emp_title", "string"),
    ("emp_length", "string"),
    ("home_ownership", "string"),
    ("annual_inc", "double"),
    ("verification_status", "string"),
    ("dti", "double"),
    ("application_type", "string"),
    ("purpose", "string"),
    ("title", "string"),
    ("zip_code", "string"),
    ("addr_state", "string"),
    ("issue_d", "string"),
    ("last_pymnt_d", "string"),
    ("earliest_cr_line", "string"),
    ("loan_status", "string"),
    ("pymnt_plan", "string"),
    ("out_prncp", "double"),
    ("total_pymnt", "double"),
    ("total_rec_prncp", "double"),
    ("total_rec_int", "double"),
    ("total_rec_late_fee", "double"),
    ("recoveries", "double"),
    ("fico_range_low", "double"),
    ("fico_range_high", "double"),
    ("revol_util", "double"),
]

KEPT_NAMES: list[str] = [name for name, _ in KEPT_COLUMNS]
NUMERIC_KEPT: list[str] = [name for name, kind in KEPT_COLUMNS if kind == "double"]

# Raw month columns; silver adds ``<name>_parsed`` for each.
MONTH_COLUMNS: list[str] = ["issue_d", "last_pymnt_d", "earliest_cr_line"]

INGEST_LINEAGE = ["_ingested_at", "_source_file", "_batch_id"]
SILVER_LINEAGE = ["_silver_processed_at", "_silver_batch_id"]
PARTITION_COLUMN = "issue_year"
UNKNOWN_YEAR = "unknown"

_TYPES = {
    "string": StringType(),
    "binary": BinaryType(),
    "long": LongType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}

# Columns silver derives from bronze, in silver order.
SILVER_DERIVED: list[tuple[str, str]] = [
    ("issue_d_parsed", "date"),
    ("last_pymnt_d_parsed", "date"),
    ("earliest_cr_line_parsed", "date"),
    ("term_months", "int"),
    ("emp_length_years", "int"),
    ("loan_status_normalized", "string"),
    ("delinquency_bucket", "string"),
    ("is_income_outlier", "boolean"),
    ("annual_inc_clean", "double"),
]


def struct_of(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


KEPT_SCHEMA = struct_of(KEPT_COLUMNS)
BRONZE_COLUMNS: list[tuple[str, str]] = KEPT_COLUMNS + [
    ("_ingested_at", "timestamp"),
    ("_source_file", "string"),
    ("_batch_id", "string"),
    ("issue_year", "string"),
]
BRONZE_SCHEMA = struct_of(BRONZE_COLUMNS)
SILVER_COLUMNS: list[tuple[str, str]] = BRONZE_COLUMNS + SILVER_DERIVED + [
    ("_silver_processed_at", "timestamp"),
    ("_silver_batch_id", "string"),
]
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)

# Legacy statuses of loans issued outside the credit policy, and the
# standard status each one stands for.
LEGACY_STATUS_MAP: dict[str, str] = {
    "Does not meet the credit policy. Status:Fully Paid": "Fully Paid",
    "Does not meet the credit policy. Status:Charged Off": "Charged Off",
}

# Delinquency bucket of each normalized status; any other status is unknown.
BUCKET_OF_STATUS: dict[str, str] = {
    "Current": "current",
    "Fully Paid": "current",
    "In Grace Period": "current",
    "Late (16-30 days)": "late_early",
    "Late (31-120 days)": "late_late",
    "Default": "default",
    "Charged Off": "charged_off",
}
UNKNOWN_BUCKET = "unknown"
BAD_BUCKETS = ["default", "charged_off"]
CHARGED_OFF = "charged_off"
# Open balances more than 30 and more than 15 days late.
PAR30_BUCKETS = ["late_late", "default"]
PAR15_BUCKETS = ["late_early", "late_late", "default"]

# Declared incomes strictly above this are typing errors.
INCOME_OUTLIER_LIMIT = 10_000_000.0
EMP_LENGTH_UNDER_ONE = "< 1 year"

# Sparse column families of the raw extract, split into side tables.
SIDE_FAMILIES: dict[str, list[str]] = {
    "hardship": [
        "hardship_type",
        "hardship_reason",
        "hardship_status",
        "hardship_amount",
        "hardship_start_date",
        "hardship_end_date",
    ],
    "settlement": [
        "settlement_status",
        "settlement_date",
        "settlement_amount",
        "settlement_percentage",
        "settlement_term",
    ],
    "joint": [
        "annual_inc_joint",
        "dti_joint",
        "verification_status_joint",
        "sec_app_fico_range_low",
    ],
}

# Context columns shown beside a rejected row.
REJECT_CONTEXT = ["id", "loan_amnt", "issue_d", "loan_status"]
