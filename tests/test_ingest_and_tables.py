"""Bronze ingest, table sinks and scans, appends, quarantine and upserts."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import ingest
from loanlake.plans import bronze as bronze_job
from loanlake.plans import jobs, refresh
from loanlake.plans import silver as silver_job
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables, versions
from loanlake.sources.delivery import read_delivery
from tests.oracle import plan_text

STAMP = RunStamp(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), "batch-1")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="loanlake-test-")


def write_csv(rows: list[list[str]]) -> str:
    """A small delivery file; the loans in it are made up for the test."""
    folder = Path(scratch())
    path = folder / "delivery_2019.csv"
    path.write_text("\n".join(",".join(r) for r in rows) + "\n")
    return str(path)


def raw_header(extra_first: bool = True) -> list[str]:
    names = list(schema.KEPT_NAMES)
    names.reverse()
    return (["member_id"] if extra_first else []) + names + ["desc"]


def row(values: dict[str, str], header: list[str]) -> list[str]:
    return [values.get(h, "") for h in header]


def test_csv_delivery_binds_by_name_and_keeps_text(spark):
    header = raw_header()
    loan = {"id": "1001", "term": '" 36 months"', "emp_title": '"Chef, ""Head"""', "int_rate": "13.99%",
            "loan_amnt": " 15000.0", "issue_d": "Dec-2018", "desc": '"said ""hi"", then left"'}
    subtotal = {"id": '"Total amount funded in policy code 1: 12345"'}
    path = write_csv([header, row(loan, header), row(subtotal, header), row({"id": "007"}, header)])
    raw = read_delivery(spark, path)
    assert raw.columns == header
    conformed = ingest.conform_schema(raw)
    assert conformed.columns == schema.KEPT_NAMES
    first = conformed.where(F.col("id") == "1001").first()
    assert first["term"] == " 36 months"
    assert first["emp_title"] == 'Chef, "Head"'
    assert first["int_rate"] is None
    assert first["loan_amnt"] == 15000.0
    kept = [r["id"] for r in ingest.valid_rows(conformed).collect()]
    assert sorted(kept) == ["007", "1001"]


def test_missing_kept_column_fails(spark):
    header = [h for h in raw_header() if h != "recoveries"]
    path = write_csv([header, row({"id": "1"}, header)])
    with pytest.raises(ValueError, match="recoveries"):
        ingest.conform_schema(read_delivery(spark, path))


def test_ingest_counts_and_overwrite_replaces_partitions(spark):
    header = raw_header()
    rows = [header] + [row({"id": str(i), "issue_d": "Dec-2018"}, header) for i in range(5)]
    rows += [row({"id": "x1", "issue_d": "Jan-2017"}, header), row({"issue_d": "Jan-2016"}, header)]
    path = write_csv(rows)
    bronze_path = scratch() + "/bronze"
    older = read_delivery(spark, write_csv([header, row({"id": "9", "issue_d": "Mar-2011"}, header)]))
    bronze_job.ingest_raw(older, bronze_path, STAMP, "older.csv")
    assert (Path(bronze_path) / "issue_year=2011").exists()

    report = bronze_job.ingest_delivery(spark, path, bronze_path, STAMP)
    assert (report.rows_read, report.rows_kept, report.rows_discarded) == (7, 5, 2)
    assert not (Path(bronze_path) / "issue_year=2011").exists()
    back = tables.read_bronze(spark, bronze_path)
    assert back.columns == [n for n, _ in schema.BRONZE_COLUMNS]
    assert dict(back.dtypes)["issue_year"] == "string"
    assert back.count() == 5
    assert {r[0] for r in back.select("_source_file").distinct().collect()} == {"delivery_2019.csv"}


def test_scan_of_chosen_years_prunes_partitions(spark, small_dir):
    path = jobs._write_bronze(spark, small_dir)
    scan = tables.read_bronze(spark, path, ["2015", "2016"])
    plan = plan_text(scan)
    assert "PartitionFilters: [issue_year" in plan and "IN (2015,2016)" in plan
    years = {r[0] for r in scan.select("issue_year").distinct().collect()}
    assert years <= {"2015", "2016"} and years


def test_silver_rows_equal_bronze_rows(spark, small_dir):
    bronze_path = jobs._write_bronze(spark, small_dir)
    silver_path = scratch() + "/silver"
    report = silver_job.clean_table(spark, bronze_path, silver_path, STAMP)
    assert report.rows_written == tables.read_bronze(spark, bronze_path).count()
    silver = tables.read_silver(spark, silver_path)
    assert silver.columns == [n for n, _ in schema.SILVER_COLUMNS]


def test_append_is_idempotent_per_batch(spark, small_dir):
    path = scratch() + "/bronze"
    bronze_job.ingest_raw(jobs.raw(spark, small_dir), path, jobs.EXTRACT_INGEST, "loan_extract.csv")
    first = bronze_job.append_delivery(spark, jobs.table_path(small_dir, "loan_delta"), path, jobs.DELTA_INGEST, fmt="parquet")
    n = tables.read_bronze(spark, path).count()
    again = bronze_job.append_delivery(spark, jobs.table_path(small_dir, "loan_delta"), path, jobs.DELTA_INGEST, fmt="parquet")
    assert first.rows_written > 0 and again.rows_written == first.rows_written
    assert tables.read_bronze(spark, path).count() == n


def test_quarantine_plus_bronze_is_every_row(spark, odd_dir):
    for name in ("loan_extract", "loan_delta"):
        raw = jobs.raw(spark, odd_dir, name)
        quarantined = ingest.quarantine_rows(raw, name, "x.csv", "b").count()
        kept = ingest.valid_rows(ingest.conform_schema(raw)).count()
        assert quarantined + kept == raw.count()
        audit = ingest.reject_audit({name: raw}).first()
        assert audit["rows_read"] == audit["rows_kept"] + audit["rows_discarded"]
        assert audit["rows_discarded"] == quarantined


def test_upsert_is_idempotent_and_keeps_untouched_rows(spark, small_dir):
    root = scratch() + "/silver"
    target = jobs.silver_of(spark, small_dir, "loan_extract")
    versions.write(target, root)
    batch = jobs.silver_of(spark, small_dir, "loan_delta")
    first = refresh.upsert(spark, root, batch)
    once = tables.read_silver(spark, root)
    second = refresh.upsert(spark, root, batch)
    twice = tables.read_silver(spark, root)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert second.rows_inserted == 0 and second.rows_updated == first.rows_updated + first.rows_inserted
    ids = batch.select("id").distinct()
    untouched = target.join(ids, "id", "left_anti")
    assert untouched.exceptAll(once.join(ids, "id", "left_anti")).count() == 0


def test_upsert_refuses_conflicts_and_writes_nothing(spark, small_dir):
    root = scratch() + "/silver"
    target = jobs.silver_of(spark, small_dir, "loan_extract")
    version = versions.write(target, root)
    batch = jobs.silver_of(spark, small_dir, "loan_delta")
    one = batch.limit(1)
    clash = one.unionByName(one.withColumn("out_prncp", F.lit(-1.0)))
    with pytest.raises(refresh.ConflictingBatch):
        refresh.upsert(spark, root, batch.unionByName(clash))
    assert versions.latest(spark, root) == version
    assert len([p for p in Path(root).iterdir() if p.name.startswith("write=")]) == 1


def test_quoted_line_breaks_need_multiline(spark):
    header = raw_header()
    # A made-up loan whose description spans two lines inside quotes.
    loan = {"id": "1", "desc": '"first line\nsecond line"', "issue_d": "Dec-2018"}
    path = write_csv([header, row(loan, header), row({"id": "2"}, header)])
    whole = read_delivery(spark, path, multiline=True)
    assert sorted(r["id"] for r in whole.collect()) == ["1", "2"]
    assert whole.where("id = '1'").first()["desc"] == "first line\nsecond line"
    split = read_delivery(spark, path)
    assert split.count() == 3


def test_files_with_reordered_headers_fail_instead_of_swapping_columns(spark):
    folder = Path(scratch())
    (folder / "a.csv").write_text("id,term,grade\n1,36 months,A\n")
    (folder / "b.csv").write_text("id,grade,term\n2,B,60 months\n")
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        read_delivery(spark, str(folder)).collect()


def test_upsert_after_a_refresh_keeps_untouched_loans(spark, small_dir):
    root = scratch()
    source = jobs.table_path(small_dir, "loan_extract")
    refresh.full_refresh(spark, source, f"{root}/bronze", f"{root}/silver", fmt="parquet")
    before = tables.read_silver(spark, f"{root}/silver").select("id").distinct()
    refresh.upsert(spark, f"{root}/silver", jobs.silver_of(spark, small_dir, "loan_delta"))
    after = tables.read_silver(spark, f"{root}/silver")
    assert before.join(after, "id", "left_anti").count() == 0
    years = [p for p in Path(root, "silver").glob("write=*/issue_year=*")]
    assert max(len(list(p.glob("part-*"))) for p in years) <= 2


def test_upsert_refuses_data_without_a_published_version(spark, small_dir):
    root = scratch() + "/silver"
    rows = jobs.silver_of(spark, small_dir, "loan_extract")
    tables.write_partitioned(rows, root)
    with pytest.raises(ValueError, match="no published version"):
        refresh.upsert(spark, root, rows.limit(1))


def test_interrupted_append_is_completed_by_a_rerun(spark, small_dir):
    path = scratch() + "/bronze"
    delta = jobs.raw(spark, small_dir, "loan_delta")
    for part in (delta.limit(5), delta, delta):
        bronze_job.ingest_raw(part, path, jobs.DELTA_INGEST, "loan_delta.csv", mode="append", quarantine_path=path + "-rejects")
    assert tables.read_bronze(spark, path).count() == ingest.valid_rows(ingest.conform_schema(delta)).count()
    rejects = spark.read.parquet(path + "-rejects").count()
    assert rejects + tables.read_bronze(spark, path).count() == delta.count()


def test_replacing_refuses_a_folder_that_is_not_a_table(spark):
    folder = Path(scratch()) / "lake"
    folder.mkdir()
    (folder / "notes.txt").write_text("kept by someone else\n")
    rows = spark.createDataFrame([("1", "2018")], "id string, issue_year string")
    with pytest.raises(ValueError, match="notes.txt"):
        tables.write_partitioned(rows, str(folder))
    assert (folder / "notes.txt").exists()
    tables.write_partitioned(rows, str(folder), mode="append")
    tables.write_partitioned(rows, str(folder / "sub"))
    tables.write_partitioned(rows, str(folder / "sub"))
    assert spark.read.parquet(str(folder / "sub")).count() == 1


def test_quarantine_beside_bronze_holds_every_discarded_row(spark, odd_dir):
    root = scratch()
    report = bronze_job.ingest_raw(
        jobs.raw(spark, odd_dir), f"{root}/bronze", STAMP, "loan_extract.csv",
        quarantine_path=f"{root}/quarantine", source="loan_extract",
    )
    assert report.rows_quarantined == report.rows_discarded > 0
    assert report.rows_read == report.rows_kept + report.rows_discarded
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == report.rows_discarded
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"null_id", "not_digits"}


@pytest.fixture
def dynamic_overwrite(spark):
    """A session that replaces only the partitions it writes, unless told otherwise."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    yield
    spark.conf.set(setting, before)


def test_a_replace_leaves_no_old_year_in_a_dynamic_session(spark, small_dir, dynamic_overwrite):
    root = scratch()
    old, new = jobs.raw(spark, small_dir), jobs.raw(spark, small_dir).where("issue_d = 'Dec-2018'")
    silver = jobs.silver_of(spark, small_dir)
    for rows in (old, new):
        bronze_job.ingest_raw(rows, f"{root}/bronze", STAMP, "x.csv")
    for rows in (silver, silver.where("issue_year = '2018'")):
        tables.write_partitioned(rows, f"{root}/silver")
    assert {r[0] for r in tables.read_bronze(spark, f"{root}/bronze").select("issue_year").distinct().collect()} == {"2018"}
    assert {r[0] for r in tables.read_silver(spark, f"{root}/silver").select("issue_year").distinct().collect()} == {"2018"}


def test_a_merge_writes_only_the_years_it_touches(spark, small_dir):
    root = scratch() + "/silver"
    target = jobs.silver_of(spark, small_dir)
    first = versions.write(target, root)
    one = target.where("issue_year = '2017'").limit(1).withColumn("issue_year", F.lit("2018"))
    report = refresh.upsert(spark, root, one)
    second = versions.latest(spark, root)
    assert {f.rsplit("=", 1)[1] for f in set(second.folders) - set(first.folders)} == {"2017", "2018"}
    assert report.rows_updated == 1 and report.rows_inserted == 0 and report.version == 2
    assert tables.read_silver(spark, root, version=1).exceptAll(target).count() == 0
    versions.restore(spark, root, 1)
    assert versions.latest(spark, root).folders == first.folders
    assert tables.read_silver(spark, root).count() == target.count()


def test_an_unfinished_marker_is_not_a_version(spark, small_dir):
    root = scratch() + "/silver"
    first = versions.write(jobs.silver_of(spark, small_dir).limit(3), root)
    (Path(root) / versions.MARKERS / "v000002").write_text("")
    assert versions.latest(spark, root) == first
    assert versions.publish(spark, root, []).number == 3
    assert tables.read_silver(spark, root).count() == 0
