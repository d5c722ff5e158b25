"""Header checks and layer reconciliation on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import ingest, profile, quality


def test_header_check_reports_kept_missing_and_extra(spark):
    names = ["extra_first"] + [n for n in schema.KEPT_NAMES if n != "recoveries"]
    delivery = spark.createDataFrame([tuple("x" for _ in names)], ", ".join(f"`{n}` string" for n in names))
    rows = {(r["column_name"]): (r["status"], r["col_position"]) for r in ingest.header_check(spark, {"d": delivery}).collect()}
    assert rows["extra_first"] == ("extra", 1)
    assert rows["id"] == ("kept", 2)
    assert rows["recoveries"] == ("missing", None)
    assert len(rows) == 34


def test_layer_reconcile_fails_on_a_mismatch(spark):
    bronze = spark.createDataFrame([("1", "2018"), ("2", "2018"), ("3", "2019")], "id string, issue_year string")
    same = profile.layer_reconcile(bronze, bronze).collect()
    assert all(r["matched"] for r in same) and len(same) == 2
    short = bronze.where(F.col("id") != "3")
    with pytest.raises(profile.LayerMismatch, match="2019"):
        profile.layer_reconcile(bronze, short)
    report = {r["issue_year"]: r["matched"] for r in profile.layer_reconcile(bronze, short, fail_on_mismatch=False).collect()}
    assert report == {"2018": True, "2019": False}


def test_profiles_of_an_empty_table_name_every_column(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert {tuple(r) for r in profile.distinct_count(empty).collect()} == {("a", 0), ("b", 0)}
    assert {(r["column_name"], r["row_count"]) for r in profile.column_profile(empty).collect()} == {("a", 0), ("b", 0)}


def test_sample_orders_ids_of_any_length_as_numbers(spark):
    ids = ["9" * 40, "10", "009", None, "1" + "0" * 40]
    table = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r["id"] for r in profile.sample_values(table, ["id"]).collect()] == [None, "009", "10", "9" * 40, "1" + "0" * 40]


def test_approx_distinct_counts_empty_text(spark):
    table = spark.createDataFrame([("",), ("a",), (None,)], "c string")
    assert round(profile.approx_distinct_profile(table).first()["approx_distinct"]) == 2


def test_duplicate_ids_by_hand(spark):
    """Made-up rows: id 1 twice alike and once different, id 2 with null and empty text, id 3 once."""
    rows = [("1", "x"), ("1", "x"), ("1", "y"), ("2", None), ("2", ""), ("3", "x")]
    table = spark.createDataFrame(rows, "id string, note string")
    assert sorted(tuple(r) for r in profile.duplicate_ids(table).collect()) == [("1", 3, 2), ("2", 2, 2)]


def test_bronze_rules_on_silver_columns_fail(spark):
    rule = ("R1", "bronze", "extra", "not_null", None, None, None, None, "error")
    columns = "rule_id string, layer string, column_name string, rule_kind string, pattern string, accepted_values array<string>, min_value double, max_value double, severity string"
    layer = spark.createDataFrame([("1", "a")], "id string, extra string")
    with pytest.raises(ValueError, match="missing column extra"):
        quality.quality_checks(spark.createDataFrame([rule], columns), {"bronze": layer}, {"bronze": ["id"]})
