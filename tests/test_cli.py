"""The command line runs the jobs end to end on a landed delivery."""

from __future__ import annotations

import tempfile

import pytest

from loanlake.__main__ import main
from loanlake.sources import tables


def test_refresh_then_metric(spark, small_dir):
    root = tempfile.mkdtemp(prefix="loanlake-cli-")
    source = f"{small_dir}/loan_extract.parquet"
    report = main(["refresh", "--source", source, "--format", "parquet", "--bronze", f"{root}/bronze", "--silver", f"{root}/silver", "--batch-id", "b1"])
    assert report["bronze_rows"] == report["silver_rows"] > 0
    main(["metric", "portfolio_at_risk", "--silver", f"{root}/silver", "--out", f"{root}/par"])
    assert spark.read.parquet(f"{root}/par").where("scope = 'total'").count() == 1
    assert tables.read_silver(spark, f"{root}/silver").select("_batch_id").distinct().count() == 1
    main(["metric", "portfolio_at_risk", "--by", "grade", "term", "--silver", f"{root}/silver", "--out", f"{root}/by"])
    split, total = (spark.read.parquet(f"{root}/by").where(f"scope = '{s}'") for s in ("grade_term", "total"))
    assert split.groupBy().sum("open_loans").first()[0] == total.first()["open_loans"]
    with pytest.raises(SystemExit):
        main(["metric", "risk_segments", "--by", "grade", "--silver", f"{root}/silver", "--out", f"{root}/none"])


def test_checks_name_what_failed(spark, small_dir):
    root = tempfile.mkdtemp(prefix="loanlake-cli-")
    where = ["--bronze", f"{root}/bronze", "--silver", f"{root}/silver"]
    main(["refresh", "--source", f"{small_dir}/loan_extract.parquet", "--format", "parquet", *where])
    report = main(["check", "--rules", f"{small_dir}/quality_rules.parquet", *where, "--out", f"{root}/findings"])
    findings = spark.read.parquet(f"{root}/findings").collect()
    assert len(findings) == 20
    assert report["failed"] == sorted(r["rule_id"] for r in findings if r["severity"] == "error" and r["violations"])
    assert main(["reconcile", *where, "--out", f"{root}/years"])["failed"] == []
    main(["append", "--source", f"{small_dir}/loan_delta.parquet", "--format", "parquet", "--bronze", f"{root}/bronze", "--batch-id", "later"])
    assert main(["reconcile", *where, "--out", f"{root}/years"])["failed"]


def test_close_merges_a_delivery(spark, small_dir):
    root = tempfile.mkdtemp(prefix="loanlake-cli-")
    where = ["--bronze", f"{root}/bronze", "--silver", f"{root}/silver"]
    main(["refresh", "--source", f"{small_dir}/loan_extract.parquet", "--format", "parquet", *where])
    main(["close", "--source", f"{small_dir}/loan_delta.parquet", "--format", "parquet", *where, "--gold", f"{root}/gold",
          "--quarantine", f"{root}/quarantine", "--batch-id", "2019-04", "--out", f"{root}/change"])
    assert spark.read.parquet(f"{root}/change").count() > 1
    assert spark.read.parquet(f"{root}/gold/roll_rates").count() > 0


def test_gold_refresh_writes_every_metric(spark, small_dir):
    root = tempfile.mkdtemp(prefix="loanlake-gold-")
    for name, source in (("previous", "loan_extract"), ("current", "loan_delta")):
        main(["refresh", "--source", f"{small_dir}/{source}.parquet", "--format", "parquet",
              "--bronze", f"{root}/{name}/bronze", "--silver", f"{root}/{name}/silver"])
    report = main(["gold", "--silver", f"{root}/current/silver", "--previous", f"{root}/previous/silver",
                   "--out", f"{root}/gold", "--delivery-month", "2019-04-01"])
    assert len(report["written"]) == 19
    shares = spark.read.parquet(f"{root}/gold/roll_rate_projection").groupBy("month_index").sum("balance_share").collect()
    assert len(shares) == 13 and all(abs(r[1] - 1.0) < 1e-9 for r in shares)


def test_gold_tables_need_a_previous_snapshot_for_flows(spark, small_dir):
    import datetime as dt

    from loanlake.plans import gold, jobs

    silver = jobs.silver_of(spark, small_dir)
    assert set(gold.gold_tables(silver)) == set(gold.SILVER_METRICS)
    with_flows = gold.gold_tables(silver, jobs.silver_of(spark, small_dir, "loan_delta"))
    assert {"roll_rates", "roll_rates_by_grade", "cure_rates", "roll_rate_projection"} <= set(with_flows)
    assert "prepayment_by_vintage" not in with_flows
    dated = gold.gold_tables(silver, silver, dt.date(2019, 4, 1))
    assert "prepayment_by_vintage" in dated
