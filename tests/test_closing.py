"""History, audited publishing, monthly close and running profile, worked by hand on made-up loans."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import clean, compare
from loanlake.plans import audit, close, history, jobs, refresh, running_profile
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions

MARCH, APRIL = dt.date(2019, 3, 1), dt.date(2019, 4, 1)
STAMP = RunStamp(dt.datetime(2019, 4, 30, tzinfo=dt.timezone.utc), "april")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="loanlake-test-")


def states(spark, *rows):
    columns = "id string, loan_status_normalized string, last_pymnt_d_parsed date, out_prncp double, total_pymnt double, recoveries double"
    return spark.createDataFrame(list(rows), columns)


def test_history_opens_a_version_only_for_a_new_state(spark):
    root = scratch()
    feb = dt.date(2019, 2, 1)
    first = states(
        spark,
        ("1", "Current", feb, 10.0, 5.0, 0.0),
        ("1", "Current", None, 99.0, 9.0, 0.0),
        ("2", "Current", feb, None, None, None),
        ("3", "Current", feb, 10.0, 5.0, 0.0),
        ("3", "Late", feb, 10.0, 5.0, 0.0),
    )
    second = states(spark, ("1", "Current", MARCH, 8.0, 7.0, 0.0), ("2", "Current", feb, None, None, None), ("4", None, None, None, None, None))
    history.apply_delivery(spark, root, first, MARCH)
    history.apply_delivery(spark, root, second, APRIL)
    columns = ["id", "valid_from", "valid_to", "is_current", "loan_status_normalized", "out_prncp"]

    def rows():
        return sorted(tuple(r) for r in history.read_history(spark, root).select(*columns).collect())

    expected = [
        ("1", MARCH, APRIL, False, "Current", 10.0),
        ("1", APRIL, None, True, "Current", 8.0),
        ("2", MARCH, None, True, "Current", None),
        ("3", MARCH, None, True, "Current", 10.0),
        ("4", APRIL, None, True, None, None),
    ]
    assert rows() == expected
    history.apply_delivery(spark, root, second, APRIL)
    assert rows() == expected and versions.latest(spark, root).number == 2
    with pytest.raises(history.OlderDelivery):
        history.apply_delivery(spark, root, first, MARCH)


RULES = "rule_id string, layer string, column_name string, rule_kind string, pattern string, accepted_values array<string>, min_value double, max_value double, severity string"


def test_only_rows_that_pass_are_published(spark):
    """Made-up rows: ids 1 and 1 differ and share an id, 2 is exact twice, 3 breaks a warning, null id breaks an error."""
    kept = [F.lit(None).cast(t).alias(n) for n, t in schema.BRONZE_COLUMNS if n not in ("id", "grade", "dti", "issue_year")]
    loans = [("1", "A", 1.0), ("1", "B", 1.0), ("2", "A", 1.0), ("2", "A", 1.0), ("3", "A", 900.0), (None, "A", 1.0), ("5", None, None)]
    bronze = spark.createDataFrame(loans, "id string, grade string, dti double").select("*", *kept, F.lit("2018").alias("issue_year"))
    silver = clean.silver_rows(bronze.select(*[n for n, _ in schema.BRONZE_COLUMNS]), STAMP.run_time, STAMP.batch_id)
    rules = spark.createDataFrame(
        [
            ("R3", "silver", "dti", "range", None, None, 0.0, 100.0, "warn"),
            ("R2", "bronze", "id", "not_null", None, None, None, None, "error"),
            ("R1", "bronze", "id", "unique", None, None, None, None, "error"),
            ("R0", "bronze", "grade", "pattern", None, None, None, None, "error"),
        ],
        RULES,
    )
    root = scratch()
    for _ in range(2):
        rows, report = audit.audited_publish(silver, rules, f"{root}/silver", f"{root}/aside", "b")
        got = sorted((r["id"] or "", r["grade"] or "", r["failed_errors"], r["failed_warnings"], r["published"]) for r in rows.collect())
        assert got == [
            ("", "A", ["R2"], [], False),
            ("1", "A", ["R1"], [], False),
            ("1", "B", ["R1"], [], False),
            ("2", "A", [], [], True),
            ("3", "A", [], ["R3"], True),
            ("5", "", [], [], True),
        ]
        assert (report.rows_published, report.rows_set_aside) == (3, 3)
        assert sorted(r["id"] for r in tables.read_silver(spark, f"{root}/silver").collect()) == ["2", "3", "5"]
        assert spark.read.parquet(f"{root}/aside").count() == 3
    missing = spark.createDataFrame([("R9", "bronze", "term_months", "not_null", None, None, None, None, "error")], RULES)
    with pytest.raises(ValueError, match="missing column term_months"):
        audit.audited_publish(silver, missing, f"{root}/silver", f"{root}/aside", "b")


def closed(spark, data_dir, root):
    where = [f"{root}/{t}" for t in ("bronze", "silver", "gold", "quarantine")]
    return close.monthly_close(spark, jobs.raw(spark, data_dir, "loan_delta"), "loan_delta", *where, jobs.DELTA_INGEST, jobs.DELTA_CLEAN)


def test_a_close_stopped_between_two_tables_can_be_repeated(spark, odd_dir, monkeypatch):
    roots = [scratch(), scratch()]
    for root in roots:
        jobs.bronze_job.ingest_raw(jobs.raw(spark, odd_dir), f"{root}/bronze", jobs.EXTRACT_INGEST, "loan_extract")
        jobs.silver_job.clean_table(spark, f"{root}/bronze", f"{root}/silver", jobs.EXTRACT_CLEAN)
    whole = closed(spark, odd_dir, roots[0]).collect()
    replace = tables.replace_table

    def stops_at_second_table(df, path, fmt="parquet"):
        if path.endswith("vintage_curves"):
            raise OSError("stopped")
        replace(df, path, fmt)

    monkeypatch.setattr(tables, "replace_table", stops_at_second_table)
    with pytest.raises(OSError, match="stopped"):
        closed(spark, odd_dir, roots[1])
    monkeypatch.setattr(tables, "replace_table", replace)
    for _ in range(2):
        assert sorted(closed(spark, odd_dir, roots[1]).collect(), key=str) == sorted(whole, key=str)
    for name in [f"gold/{t}" for t in [*close.GOLD_TABLES, "roll_rates"]] + ["quarantine", "bronze"]:
        one, other = (spark.read.parquet(f"{root}/{name}") for root in roots)
        assert one.exceptAll(other).count() == 0 == other.exceptAll(one).count(), name
    one, other = (tables.read_silver(spark, f"{root}/silver") for root in roots)
    assert one.exceptAll(other).count() == 0 == other.exceptAll(one).count()
    assert spark.read.parquet(f"{roots[0]}/quarantine").select("id").distinct().count() > 0


def test_rows_set_aside_keep_their_repeats(spark):
    """Made-up rows: id 1 has two different rows, one of them twice; id 2 is exact twice."""
    batch = spark.createDataFrame([("1", "A"), ("1", "A"), ("1", None), ("2", "B"), ("2", "B"), ("3", "C")], "id string, grade string")
    rows, conflicts = refresh.distinct_rows(spark, batch)
    assert sorted((r["id"], r["grade"] or "", r["copies"]) for r in rows.collect()) == [("1", "", 1), ("1", "A", 2), ("2", "B", 2), ("3", "C", 1)]
    assert [r["id"] for r in conflicts.collect()] == ["1"]
    root = scratch()
    versions.publish(spark, root, [], "april")
    close.merge_delivery(spark, root, batch, f"{root}/aside", "april")
    assert sorted((r["id"], r["grade"] or "") for r in spark.read.parquet(f"{root}/aside").collect()) == [("1", ""), ("1", "A"), ("1", "A")]


def test_versions_of_the_same_files_are_read_once(spark):
    root = scratch()
    loans = "id string, issue_year string, out_prncp double, delinquency_bucket string, loan_status_normalized string"
    for name, principal in (("first", 5.0), ("merged", 7.0)):
        spark.createDataFrame([("1", "2018", principal, "current", "Current")], loans).write.parquet(f"{root}/{name}")

    def changes(*names):
        return compare.version_changes([spark.read.parquet(f"{root}/{name}") for name in names])

    restored = changes("first", "merged", "first")
    got = sorted((r["version"], r["open_principal"], r["changed"]) for r in restored.collect())
    assert got == [(1, 5.0, True), (2, 7.0, True), (3, 5.0, True)]
    assert [r["changed"] for r in changes("first", "first").orderBy("version").collect()] == [True, False]

    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    assert scans(restored) == scans(changes("first", "merged")) > 0


def test_a_restored_version_equals_the_first(spark, odd_dir):
    rows = {(r["version"], r["issue_year"]): r for r in jobs.merge_rollback(spark, odd_dir).collect()}
    for (version, year), row in rows.items():
        if version == 3 and row["loans"]:
            first = rows[1, year]
            assert (row["loans"], row["distinct_ids"], row["open_principal"]) == (first["loans"], first["distinct_ids"], first["open_principal"])
        if version > 1:
            assert row["changed"] == rows[5 - version, year]["changed"]
    assert any(r["changed"] for r in rows.values() if r["version"] == 2)


def test_running_profile_equals_one_made_at_once(spark, odd_dir):
    root = scratch()
    deliveries = {name: jobs.raw(spark, odd_dir, name) for name in ("loan_extract", "loan_delta")}
    assert [running_profile.add_delivery(spark, root, df, name) for name, df in [*deliveries.items(), *deliveries.items()]] == [True, True, False, False]
    got = {r["column_name"]: r for r in running_profile.read_profile(spark, root).collect()}
    columns = sorted({c for df in deliveries.values() for c in df.columns})
    assert sorted(got) == columns
    for c in columns:
        parts = [df.select(c) for df in deliveries.values() if c in df.columns]
        both = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
        n, nulls, distinct = both.agg(F.count("*"), F.count_if(F.col(c).isNull()), F.count_distinct(c)).first()
        assert (got[c]["deliveries"], got[c]["row_count"], got[c]["null_count"]) == (len(parts), n, nulls)
        assert abs(got[c]["approx_distinct"] - distinct) <= 0.05 * distinct
