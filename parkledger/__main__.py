"""Run the four revenue reports as an application.

    spark-submit --py-files parkledger.zip parkledger/__main__.py csv s3a://bucket/landing/ s3a://bucket/reports/run-1
    python -m parkledger table /data/folder /data/reports/run-1 --clock site

``csv`` reads landed CSV files (a file or a folder), ``table`` a folder
holding ``visits.parquet``. ``--clock site`` reads the sites' time zones from
``--sites``, by default ``sites.parquet`` of the tables folder.
The session comes from the launcher (``spark-submit`` settings or
``getOrCreate``); outputs go to the given folder, as described in the README.
"""

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from parkledger.plans import jobs
from parkledger.schema import SUNDAY, WEEKEND_DAYS
from parkledger.sources.landing import read_csv_lines
from parkledger.sources.tables import read_table, table_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parkledger", description="Per-site revenue reports A-D.")
    parser.add_argument("source", choices=["csv", "table"], help="landed CSV files or a folder of Parquet tables")
    parser.add_argument("input", help="CSV file or folder (csv), or the tables folder (table)")
    parser.add_argument("output", help="folder for the report table, text files and JSON")
    parser.add_argument("--sunday-only", action="store_true", help="weekend means Sunday only")
    parser.add_argument("--clock", choices=["utc", "written", "site"], default="utc", help="clock for days and weeks")
    parser.add_argument("--sites", default=None, help="Parquet table of sites, for --clock site")
    parser.add_argument("--null-text", default=None, help="field text read as null in CSV, e.g. NULL")
    args = parser.parse_args(argv)
    if args.source == "table" and args.null_text is not None:
        parser.error("--null-text applies to csv only")
    if args.clock != "site" and args.sites is not None:
        parser.error("--sites applies to --clock site only")
    if args.source == "csv" and args.clock == "site" and args.sites is None:
        parser.error("--clock site needs --sites for csv")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("parkledger-reports").getOrCreate()
    weekend = (SUNDAY,) if args.sunday_only else WEEKEND_DAYS
    sites = spark.read.parquet(args.sites or table_path(args.input, "sites")) if args.clock == "site" else None
    if args.source == "csv":
        lines = read_csv_lines(spark, args.input, numbered=False)
        result, _ = jobs.four_reports_from_csv_job(lines, args.output, weekend, args.null_text, args.clock, sites)
    else:
        result = jobs.four_reports_from_table_job(
            read_table(spark, args.input, "visits"), args.output, weekend, clock=args.clock, sites=sites
        )
    for report in ("A", "B", "C", "D"):
        rows = result.where(result.report == report).count()
        logging.getLogger("parkledger").info("report %s: %s rows", report, rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
