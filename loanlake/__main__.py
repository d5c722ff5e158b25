"""Command line: run the loan jobs with the session ``spark-submit`` provides.

    spark-submit --py-files loanlake.zip loanlake/__main__.py refresh --source s3a://landing/2019-03/ \\
        --bronze s3a://lake/bronze/loans --silver s3a://lake/silver/loans
    python -m loanlake metric portfolio_at_risk --silver s3a://lake/silver/loans \\
        --out s3a://lake/gold/portfolio_at_risk

Subcommands: ``ingest`` (delivery to bronze, optional quarantine),
``append`` (a later delivery appended to bronze), ``clean`` (bronze to
silver), ``refresh`` (both), ``upsert`` (a cleaned delivery merged into a
versioned silver table), ``close`` (a month closed with its delivery),
``metric`` (one gold metric written as Parquet, split by ``--by`` or dated by
``--period`` where it can be), ``gold`` (every gold metric, two-snapshot ones with
``--previous``), ``check`` (quality rules over both layers) and ``reconcile``
(rows and ids of bronze against silver).  The last two end with exit status 1 if
a rule of severity ``error`` is broken or the layers differ.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.operators import clean, ingest, profile, quality
from loanlake.operators.metrics import PERIODS
from loanlake.plans import audit, bronze, close, gold, refresh, silver
from loanlake.plans.runs import RunStamp
from loanlake.sources import tables
from loanlake.sources.delivery import read_delivery

SILVER_METRICS = gold.SILVER_METRICS


def _stamp(args: argparse.Namespace) -> RunStamp:
    return RunStamp(batch_id=args.batch_id) if args.batch_id else RunStamp()


def _metric_options(args: argparse.Namespace, parser: argparse.ArgumentParser) -> dict:
    """The options given for a metric; ends the program if the metric has no such option."""
    given = {"by": tuple(args.by) if args.by else None, "period": args.period}
    given = {name: value for name, value in given.items() if value is not None}
    for name in given.keys() - inspect.signature(SILVER_METRICS[args.name]).parameters.keys():
        parser.error(f"{args.name} takes no --{name}")
    return given


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="loanlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "append", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="delivery file, folder or glob")
        p.add_argument("--format", default="csv", help="delivery format (csv, or parquet of text)")
        p.add_argument("--bronze", required=True)
        p.add_argument("--batch-id")
        if name == "ingest":
            p.add_argument("--quarantine", help="folder for discarded rows")
        if name == "refresh":
            p.add_argument("--silver", required=True)
    p = sub.add_parser("clean")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p.add_argument("--table-format", default="parquet")
    p.add_argument("--batch-id")
    p = sub.add_parser("upsert")
    p.add_argument("--source", required=True)
    p.add_argument("--format", default="csv")
    p.add_argument("--table", required=True, help="root of the versioned silver table")
    p.add_argument("--batch-id")
    p = sub.add_parser("gold")
    p.add_argument("--silver", required=True)
    p.add_argument("--out", required=True, help="root folder of the gold tables")
    p.add_argument("--previous", help="silver table of the previous snapshot")
    p.add_argument("--delivery-month", help="first day of the current snapshot's month, YYYY-MM-DD")
    p = sub.add_parser("metric")
    p.add_argument("name", choices=sorted(SILVER_METRICS))
    p.add_argument("--silver", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--by", nargs="+", help="columns that split the metric")
    p.add_argument("--period", choices=PERIODS, help="length of the issue periods")
    p = sub.add_parser("close")
    p.add_argument("--source", required=True)
    p.add_argument("--format", default="csv")
    for name in ("bronze", "silver", "gold", "quarantine", "batch-id"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--out", required=True, help="table of how the portfolio changed")
    for name in ("check", "reconcile"):
        p = sub.add_parser(name)
        p.add_argument("--bronze", required=True)
        p.add_argument("--silver", required=True)
        p.add_argument("--out", required=True, help="table of the findings")
        if name == "check":
            p.add_argument("--rules", required=True, help="Parquet table of quality rules")
    args = parser.parse_args(argv)
    options = _metric_options(args, parser) if args.command == "metric" else {}

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"loanlake-{args.command}").getOrCreate()
    if args.command == "ingest":
        raw = read_delivery(spark, args.source, fmt=args.format)
        report = asdict(
            bronze.ingest_raw(raw, args.bronze, _stamp(args), args.source, quarantine_path=args.quarantine)
        )
    elif args.command == "append":
        report = asdict(bronze.append_delivery(spark, args.source, args.bronze, _stamp(args), fmt=args.format))
    elif args.command == "refresh":
        report = asdict(
            refresh.full_refresh(spark, args.source, args.bronze, args.silver, _stamp(args), fmt=args.format)
        )
    elif args.command == "clean":
        report = asdict(silver.clean_table(spark, args.bronze, args.silver, _stamp(args), fmt=args.table_format))
    elif args.command == "upsert":
        stamp = _stamp(args)
        rows = ingest.bronze_rows(read_delivery(spark, args.source, fmt=args.format), stamp.run_time, args.source, stamp.batch_id)
        report = asdict(refresh.upsert(spark, args.table, clean.silver_rows(rows, stamp.run_time, stamp.batch_id)))
    elif args.command == "gold":
        month = date.fromisoformat(args.delivery_month) if args.delivery_month else None
        report = {"written": gold.refresh_gold(spark, args.silver, args.out, args.previous, month)}
    elif args.command == "close":
        stamp = _stamp(args)
        raw = read_delivery(spark, args.source, fmt=args.format)
        where = (args.bronze, args.silver, args.gold, args.quarantine)
        tables.replace_table(close.monthly_close(spark, raw, args.source, *where, stamp, stamp), args.out)
        report = {"closed": args.batch_id, "out": args.out}
    elif args.command in ("check", "reconcile"):
        layers = {"bronze": tables.read_bronze(spark, args.bronze), "silver": tables.read_silver(spark, args.silver)}
        if args.command == "check":
            findings = quality.quality_checks(spark.read.parquet(args.rules), layers)
            wrong, name = (F.col("severity") == audit.ERROR) & ~F.col("passed"), "rule_id"
        else:
            findings = profile.layer_reconcile(**layers, fail_on_mismatch=False)
            wrong, name = ~F.col("matched"), schema.PARTITION_COLUMN
        tables.replace_table(findings, args.out)
        # One row per rule or year.
        report = {"out": args.out, "failed": [r[0] for r in spark.read.parquet(args.out).where(wrong).select(name).orderBy(name).collect()]}
    else:
        tables.replace_table(SILVER_METRICS[args.name](tables.read_silver(spark, args.silver), **options), args.out)
        report = {"metric": args.name, "out": args.out}
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    if main().get("failed"):
        raise SystemExit(1)
