"""Table-level queries over a folder of landed deliveries.

Each function takes a session and the folder holding the deliveries as
Parquet tables of text (``loan_extract``, ``loan_delta``) and the fixed
``quality_rules`` table, and returns a DataFrame.  Metric queries derive
silver rows in-plan from the raw extract; jobs that must write tables do
so under the session's checkpoint folder and return the table read back.

Runs are stamped with fixed instants and batch ids so that results are
reproducible; production callers pass their own ``RunStamp``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import clean, compare, forecast, ingest, metrics, profile, quality, risk, sketches
from loanlake.plans import audit, close, history, refresh
from loanlake.plans import bronze as bronze_job
from loanlake.plans import running_profile as profiles
from loanlake.plans import silver as silver_job
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions
from loanlake.sources.delivery import read_delivery
from loanlake.sources.workspace import new_folder

EXTRACT = "loan_extract"
DELTA = "loan_delta"
RULES = "quality_rules"

# Fixed run identities of the two deliveries (March and April 2019).
EXTRACT_INGEST = RunStamp(datetime(2019, 3, 31, 6, 0, tzinfo=timezone.utc), "ingest-2019-03")
EXTRACT_CLEAN = RunStamp(datetime(2019, 3, 31, 7, 0, tzinfo=timezone.utc), "clean-2019-03")
DELTA_INGEST = RunStamp(datetime(2019, 4, 30, 6, 0, tzinfo=timezone.utc), "ingest-2019-04")
DELTA_CLEAN = RunStamp(datetime(2019, 4, 30, 7, 0, tzinfo=timezone.utc), "clean-2019-04")
STAMPS = {EXTRACT: (EXTRACT_INGEST, EXTRACT_CLEAN), DELTA: (DELTA_INGEST, DELTA_CLEAN)}

# The later delivery is April 2019; loans issued before March are late.
DELTA_MONTH = date(2019, 4, 1)
EXTRACT_MONTH = date(2019, 3, 1)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    """A landed delivery: all columns text, as delivered."""
    return read_delivery(spark, table_path(data_dir, name), fmt="parquet")


def bronze_of(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    """Bronze rows of a delivery, derived in-plan."""
    stamp = STAMPS[name][0]
    return ingest.bronze_rows(raw(spark, data_dir, name), stamp.run_time, table_path(data_dir, name), stamp.batch_id)


def silver_of(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    """Silver rows of a delivery, derived in-plan."""
    stamp = STAMPS[name][1]
    return clean.silver_rows(bronze_of(spark, data_dir, name), stamp.run_time, stamp.batch_id)


def valid_raw(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> DataFrame:
    return profile.valid_raw(raw(spark, data_dir, name))


# ---- bronze operators ------------------------------------------------------

def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.conform_schema(raw(spark, data_dir))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_rows(ingest.conform_schema(raw(spark, data_dir)))


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_audit({EXTRACT: raw(spark, data_dir, EXTRACT), DELTA: raw(spark, data_dir, DELTA)})


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_rows(raw(spark, data_dir))


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = ingest.valid_rows(ingest.conform_schema(raw(spark, data_dir)))
    return ingest.add_ingest_lineage(
        kept, EXTRACT_INGEST.run_time, table_path(data_dir, EXTRACT), EXTRACT_INGEST.batch_id
    )


def partition_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir).select("id", "issue_d", ingest.year_partition().alias(schema.PARTITION_COLUMN))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.header_check(spark, {EXTRACT: raw(spark, data_dir, EXTRACT), DELTA: raw(spark, data_dir, DELTA)})


def _side(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """A sparse column family of the extract written as its own table, read back."""
    path = new_folder(spark, f"{family}-side-table")
    refresh.write_side_table(raw(spark, data_dir), schema.SIDE_FAMILIES[family], path)
    return spark.read.parquet(path).select("id", *schema.SIDE_FAMILIES[family])


def hardship_side_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side(spark, data_dir, "hardship")


def settlement_side_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side(spark, data_dir, "settlement")


def joint_side_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _side(spark, data_dir, "joint")


# ---- silver operators --------------------------------------------------------

def _kept_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_rows(ingest.conform_schema(raw(spark, data_dir)))


def month_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.add_month_dates(_kept_bronze(spark, data_dir))
    return df.select(
        "id", "issue_d", "issue_d_parsed", "last_pymnt_d", "last_pymnt_d_parsed",
        "earliest_cr_line", "earliest_cr_line_parsed",
    )


def term_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.add_term_months(_kept_bronze(spark, data_dir)).select("id", "term", "term_months")


def employment_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.add_employment_years(_kept_bronze(spark, data_dir)).select("id", "emp_length", "emp_length_years")


def status_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.add_status_normalized(_kept_bronze(spark, data_dir))
    return df.select("id", "loan_status", "loan_status_normalized")


def delinquency_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.add_delinquency_bucket(clean.add_status_normalized(_kept_bronze(spark, data_dir)))
    return df.select("id", "loan_status", "delinquency_bucket")


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean.add_income_outliers(_kept_bronze(spark, data_dir))
    return df.select("id", "annual_inc", "is_income_outlier", "annual_inc_clean")


def silver_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.add_silver_lineage(bronze_of(spark, data_dir), EXTRACT_CLEAN.run_time, EXTRACT_CLEAN.batch_id)


# ---- tables: sinks, scans and loads -------------------------------------------

def _write_bronze(spark: SparkSession, data_dir: str, name: str = EXTRACT) -> str:
    path = new_folder(spark, f"bronze-{name}")
    stamp = STAMPS[name][0]
    bronze_job.ingest_raw(raw(spark, data_dir, name), path, stamp, table_path(data_dir, name))
    return path


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows written as year-partitioned Parquet, read back."""
    path = new_folder(spark, "parquet-sink")
    tables.write_partitioned(tables.balanced(bronze_of(spark, data_dir)), path)
    return tables.read_bronze(spark, path)


def parquet_scan(spark: SparkSession, data_dir: str, years: list[str] | None = None) -> DataFrame:
    """The written bronze table read back with its schema, optionally some years."""
    return tables.read_bronze(spark, _write_bronze(spark, data_dir), years)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written, then cleaned into a written silver table, read back."""
    bronze_path = _write_bronze(spark, data_dir)
    silver_path = new_folder(spark, "silver")
    silver_job.clean_table(spark, bronze_path, silver_path, EXTRACT_CLEAN)
    return tables.read_silver(spark, silver_path)


def table_sink(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Silver rows written as a partitioned table in ``fmt``, read back."""
    path = new_folder(spark, "table-sink")
    tables.write_partitioned(tables.balanced(silver_of(spark, data_dir)), path, fmt=fmt)
    return tables.read_silver(spark, path, fmt=fmt)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ingested, then the delta appended; the bronze table read back."""
    path = new_folder(spark, "bronze-append")
    bronze_job.ingest_raw(raw(spark, data_dir, EXTRACT), path, EXTRACT_INGEST, table_path(data_dir, EXTRACT))
    bronze_job.ingest_raw(raw(spark, data_dir, DELTA), path, DELTA_INGEST, table_path(data_dir, DELTA), mode="append")
    return tables.read_bronze(spark, path)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the extract, merged with silver of the delta by loan id."""
    root = new_folder(spark, "silver-versions")
    versions.write(tables.balanced(silver_of(spark, data_dir, EXTRACT)), root)
    refresh.upsert(spark, root, silver_of(spark, data_dir, DELTA))
    return tables.read_silver(spark, root)


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each loan over both deliveries, applied one after the other."""
    root = new_folder(spark, "loan-history")
    for name, month in ((EXTRACT, EXTRACT_MONTH), (DELTA, DELTA_MONTH)):
        history.apply_delivery(spark, root, silver_of(spark, data_dir, name), month)
    return history.read_history(spark, root)


def audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on each row; only rows that pass are published."""
    root = new_folder(spark, "audited")
    rules = spark.read.parquet(table_path(data_dir, RULES))
    rows, _ = audit.audited_publish(
        silver_of(spark, data_dir), rules, f"{root}/silver", f"{root}/quarantine", EXTRACT_CLEAN.batch_id
    )
    return rows.select("id", schema.PARTITION_COLUMN, "failed_errors", "failed_warnings", "published")


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month closed with the delta on top of the extract, and how the portfolio changed."""
    root = new_folder(spark, "close")
    bronze_job.ingest_raw(raw(spark, data_dir), f"{root}/bronze", EXTRACT_INGEST, table_path(data_dir, EXTRACT))
    silver_job.clean_table(spark, f"{root}/bronze", f"{root}/silver", EXTRACT_CLEAN)
    return close.monthly_close(
        spark,
        raw(spark, data_dir, DELTA),
        table_path(data_dir, DELTA),
        *[f"{root}/{table}" for table in ("bronze", "silver", "gold", "quarantine")],
        DELTA_INGEST,
        DELTA_CLEAN,
    )


def merge_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delta merged into silver, then the state before it restored: all three versions by year."""
    root = new_folder(spark, "rollback")
    versions.write(tables.balanced(silver_of(spark, data_dir)), f"{root}/silver", batch_id=EXTRACT_CLEAN.batch_id)
    delivered = silver_of(spark, data_dir, DELTA)
    earlier = close.merge_delivery(spark, f"{root}/silver", delivered, f"{root}/quarantine", DELTA_CLEAN.batch_id)
    versions.restore(spark, f"{root}/silver", earlier)
    return compare.version_changes([tables.read_silver(spark, f"{root}/silver", version=n) for n in (1, 2, 3)])


def junk_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries ingested into bronze with their discarded rows quarantined alongside."""
    root = new_folder(spark, "lake")
    quarantine = f"{root}/quarantine"
    for name in (EXTRACT, DELTA):
        bronze_job.ingest_raw(
            raw(spark, data_dir, name),
            f"{root}/bronze",
            STAMPS[name][0],
            table_path(data_dir, name),
            mode="overwrite" if name == EXTRACT else "append",
            quarantine_path=quarantine,
            source=name,
        )
    cols = ["source", "id", "reason", "loan_amnt", "issue_d", "loan_status", "_source_file", "_batch_id"]
    kept = "id string, reason string, loan_amnt string, issue_d string, loan_status string, _source_file string"
    return spark.read.schema(f"{kept}, source string, _batch_id string").parquet(quarantine).select(*cols)


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze_path = _write_bronze(spark, data_dir)
    silver_path = new_folder(spark, "silver")
    silver_job.clean_table(spark, bronze_path, silver_path, EXTRACT_CLEAN)
    return profile.layer_reconcile(tables.read_bronze(spark, bronze_path), tables.read_silver(spark, silver_path))


# ---- profiles -------------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of the delivery and its bronze rows, both counted in one pass."""
    delivery = raw(spark, data_dir)
    counts = delivery.agg(
        F.count(F.lit(1)).alias(EXTRACT), F.count_if(ingest.is_kept()).alias("bronze")
    )
    return profile.table_shape({EXTRACT: delivery, "bronze": bronze_of(spark, data_dir)}, counts)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(raw(spark, data_dir))


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_ranking(profile.null_profile(raw(spark, data_dir)))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_count(bronze_of(spark, data_dir), schema.KEPT_NAMES[1:])


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_count(bronze_of(spark, data_dir), schema.KEPT_NAMES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(bronze_of(spark, data_dir))


def pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pattern_violations(raw(spark, data_dir))


def substring_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.substring_count(raw(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(valid_raw(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(valid_raw(spark, data_dir), "issue_d", 10)


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sample_values(valid_raw(spark, data_dir))


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = schema.NUMERIC_KEPT + ["annual_inc_clean", "term_months", "emp_length_years"]
    cols += [f"{c}_parsed" for c in schema.MONTH_COLUMNS]
    return profile.range_profile(silver_of(spark, data_dir), cols)


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sparse_columns(raw(spark, data_dir), 0.9, ())


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_ids(valid_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.exact_duplicate_rows({EXTRACT: raw(spark, data_dir, EXTRACT), DELTA: raw(spark, data_dir, DELTA)})


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.partition_row_counts(bronze_of(spark, data_dir))


def emp_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.emp_title_counts(valid_raw(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(raw(spark, data_dir))


def income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.income_quantiles(bronze_of(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_titles(valid_raw(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of both layers in one pass: silver rows are bronze rows plus derived columns."""
    rules = spark.read.parquet(table_path(data_dir, RULES))
    silver = silver_of(spark, data_dir)
    bronze_columns = [name for name, _ in schema.BRONZE_COLUMNS]
    return quality.quality_checks(rules, {"bronze": silver, "silver": silver}, {"bronze": bronze_columns})


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.delivery_diff(valid_raw(spark, data_dir, EXTRACT), valid_raw(spark, data_dir, DELTA))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.late_arrivals(valid_raw(spark, data_dir, EXTRACT), valid_raw(spark, data_dir, DELTA), DELTA_MONTH)


def column_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden changes in the share of nulls of each delivered column, by issue month."""
    return profile.column_anomalies(raw(spark, data_dir))


def running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column profile of both deliveries, added to it one after the other."""
    root = new_folder(spark, "running-profile")
    for name in (EXTRACT, DELTA):
        profiles.add_delivery(spark, root, raw(spark, data_dir, name), name)
    return profiles.read_profile(spark, root)


# ---- metrics ----------------------------------------------------------------------

def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.portfolio_performance(silver_of(spark, data_dir))


def delinquency_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delinquency_ageing(silver_of(spark, data_dir))


def origination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.origination_mix(silver_of(spark, data_dir))


def origination_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.origination_monthly(silver_of(spark, data_dir))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vintage_curves(silver_of(spark, data_dir))


def vintage_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vintage_by_grade(silver_of(spark, data_dir))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roll_rates(silver_of(spark, data_dir, EXTRACT), silver_of(spark, data_dir, DELTA))


def roll_rates_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates split by the grade each loan had in the earlier delivery."""
    return metrics.roll_rates(silver_of(spark, data_dir, EXTRACT), silver_of(spark, data_dir, DELTA), by=("grade",))


def cure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late loans of the earlier delivery back to current or paid off, per bucket and grade."""
    return metrics.cure_rates(roll_rates_by_grade(spark, data_dir), by=("grade",))


def prepayment_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans of the March extract paid off early by the April delivery, per issue year and term."""
    return metrics.prepayment_by_vintage(
        silver_of(spark, data_dir, EXTRACT), silver_of(spark, data_dir, DELTA), DELTA_MONTH
    )


def roll_rate_projection(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Roll rates projected month by month."""
    return metrics.roll_rate_projection(roll_rates(spark, data_dir), horizon)


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recovery_rate(silver_of(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.portfolio_at_risk(silver_of(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.risk_segments(silver_of(spark, data_dir))


def pricing_by_subgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pricing_by_subgrade(silver_of(spark, data_dir))


def exposure_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exposure_by_state(silver_of(spark, data_dir))


def net_loss_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.net_loss_by_vintage(silver_of(spark, data_dir))


def loss_given_default_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss given default of the extract; the delta tells which loans still recover."""
    return metrics.loss_given_default_by_grade(silver_of(spark, data_dir, EXTRACT), silver_of(spark, data_dir, DELTA))


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash collected between the extract and the delta against installments due."""
    return metrics.collection_efficiency(silver_of(spark, data_dir, EXTRACT), silver_of(spark, data_dir, DELTA))


def principal_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal and interest of the extract's open loans falling due in each coming month."""
    return forecast.principal_runoff(silver_of(spark, data_dir), EXTRACT_MONTH)


def loss_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss to expect from the extract's open loans over the next year."""
    return forecast.loss_provision(silver_of(spark, data_dir), roll_rates(spark, data_dir))


def default_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.default_survival(silver_of(spark, data_dir))


def learned_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.learned_risk_bands(silver_of(spark, data_dir))


def vintage_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.vintage_return(silver_of(spark, data_dir))


def settlement_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoveries on settled charged-off loans of the extract against their unsettled peers."""
    kept = ingest.valid_rows(ingest.conform_schema(raw(spark, data_dir), carry=("settlement_status",)))
    return risk.settlement_uplift(clean.silver_rows(kept, EXTRACT_CLEAN.run_time, EXTRACT_CLEAN.batch_id))
