"""Command line: run the daily enrichment or a backfill, e.g. from spark-submit.

    python -m adstar daily --source ROOT --output OUT --client C --date D
    python -m adstar backfill --source ROOT --output OUT [--days-per-job N] [--max-days N]

``--source`` is a folder of feed tables (stacked Parquet or Hive-style folders) or, with
``--csv``, the root of the feed's headed-CSV delivery folders (daily only).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from adstar.config import RECOMMENDED_CONF
from adstar.plans import enrichment, quality
from adstar.sources import Tables
from adstar.sources.csv import csv_delivery_tables


def _session() -> SparkSession:
    """The launcher's session, with the recommended SQL settings it did not set itself."""
    spark = SparkSession.builder.appName("adstar").getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and not given.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adstar")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser("daily", help="enrich one client-day and replace its partition")
    daily.add_argument("--source", required=True)
    daily.add_argument("--output", required=True)
    daily.add_argument("--client", required=True)
    daily.add_argument("--date", required=True)
    daily.add_argument("--csv", action="store_true", help="read headed-CSV delivery folders")
    daily.add_argument("--timezone", default="UTC")
    daily.add_argument("--allow-incomplete", action="store_true", help="run although a table of the delivery is missing or empty")
    backfill = commands.add_parser("backfill", help="enrich every uncommitted client-day")
    backfill.add_argument("--source", required=True)
    backfill.add_argument("--output", required=True)
    backfill.add_argument("--days-per-job", type=int, default=enrichment.DELIVERIES_PER_JOB)
    backfill.add_argument("--csv", action="store_true", help="read headed-CSV delivery folders")
    backfill.add_argument("--timezone", default="UTC")
    backfill.add_argument("--max-days", type=int)
    backfill.add_argument("--files-per-delivery", type=int)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "daily":
        source = args.source
        if args.csv:
            source = csv_delivery_tables(spark, args.source, args.client, args.date)
        if not args.allow_incomplete:
            quality.assert_complete(spark, source, args.client, args.date)
        leaf = enrichment.run_daily_enrichment(
            spark, source, args.output, args.client, args.date, require_delivery=not args.csv, timezone=args.timezone
        )
        print(leaf)
    else:
        days = enrichment.run_backfill(
            spark,
            Tables(spark, args.source, fmt="csv") if args.csv else args.source,
            args.output,
            args.days_per_job,
            args.max_days,
            files_per_delivery=args.files_per_delivery,
            timezone=args.timezone,
        )
        print(f"{len(days)} client-days written")


if __name__ == "__main__":
    main()
