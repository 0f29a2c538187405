"""Command line: ingest a landing folder, or publish the report bundle.

    python -m tidemark ingest  --landing /data/landing --warehouse /shared/wh
    python -m tidemark reports --warehouse /shared/wh
    python -m tidemark profile --landing /data/landing --out /shared/profile

Spark settings come from the usual places (spark-submit, spark-defaults).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tidemark.plans import bundle, ingest
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.landing import DEFAULT_PREFIX, FolderLanding


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest", help="apply every pending snapshot file of a landing folder")
    p_ingest.add_argument("--landing", required=True)
    p_ingest.add_argument("--warehouse", required=True)
    p_ingest.add_argument("--prefix", default=DEFAULT_PREFIX)
    p_reports = sub.add_parser("reports", help="publish the report sections of the committed state")
    p_reports.add_argument("--warehouse", required=True)
    p_profile = sub.add_parser("profile", help="profile the raw files of a landing folder")
    p_profile.add_argument("--landing", required=True)
    p_profile.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    if args.command == "ingest":
        landing = FolderLanding(spark, args.landing)
        ingest.incremental_ingest(spark, landing, Warehouse(spark, args.warehouse), prefix=args.prefix).orderBy(
            "snapshot_id"
        ).show(truncate=False)
    elif args.command == "reports":
        bundle.publish_reports(spark, Warehouse(spark, args.warehouse)).show(truncate=False)
    else:
        rows = FolderLanding(spark, args.landing).all_rows()
        bundle.publish_profile(spark, rows, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
