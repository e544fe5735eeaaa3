"""Ready-to-run streaming queries over a dataset folder.

Each function streams a table of the folder (``visits``, ``visit_updates`` or
``visit_lines``) through its job until everything that has landed is
processed, then returns the published result as a DataFrame. Checkpoints and
outputs live in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``).
"""

from pyspark.sql import DataFrame, SparkSession

from ..operators.revenue import revenue_rows
from ..plans.storage import run_folder
from ..schema import VISIT_LINES_SCHEMA, VISIT_UPDATES_SCHEMA, VISITS_TABLE_SCHEMA
from ..sources.csv_lines import csv_drop_malformed, kept_lines
from ..sources.tables import read_table
from . import change_reports, daily, ingest, reports, upsert
from .sources import stream_table


def _visit_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "visits", VISITS_TABLE_SCHEMA)


def _run_reports(spark: SparkSession, rows: DataFrame, job: str, report_names: tuple[str, ...]) -> str:
    out = run_folder(spark, job)
    query = reports.start_report_stream(rows, out, f"{out}/checkpoint", reports=report_names)
    query.awaitTermination()
    return out


def streaming_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report A kept current over the visits stream; returns the published table."""
    out = _run_reports(spark, revenue_rows(_visit_stream(spark, folder)), "streaming_revenue_by_site", ("A",))
    return spark.read.parquet(reports.report_table(out, "A"))


def streaming_weekend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report B kept current over the visits stream."""
    out = _run_reports(spark, revenue_rows(_visit_stream(spark, folder)), "streaming_weekend_revenue", ("B",))
    return spark.read.parquet(reports.report_table(out, "B"))


def streaming_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report C kept current over the visits stream."""
    out = _run_reports(spark, revenue_rows(_visit_stream(spark, folder)), "streaming_weekly_revenue", ("C",))
    return spark.read.parquet(reports.report_table(out, "C"))


def streaming_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Report D kept current over the visits stream."""
    out = _run_reports(spark, revenue_rows(_visit_stream(spark, folder)), "streaming_week_over_week", ("D",))
    return spark.read.parquet(reports.report_table(out, "D"))


def csv_revenue_rows(lines: DataFrame) -> DataFrame:
    """Revenue rows of the CSV data lines that parse."""
    return revenue_rows(csv_drop_malformed(lines))


def streaming_four_reports_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D kept current over landed CSV lines; malformed lines quarantined.

    One query parses the lines into a table. Two more stream that table: one
    publishes the reports from the aggregated state, the other appends
    malformed lines to a quarantine table.
    """
    out = run_folder(spark, "streaming_four_reports_from_csv")
    lines = stream_table(spark, folder, "visit_lines", VISIT_LINES_SCHEMA)
    ingest.start_parse_stream(lines, out, f"{out}/checkpoint/lines").awaitTermination()
    parsed = ingest.parsed_stream(spark, out)
    quarantine = ingest.start_quarantine_stream(parsed, out, f"{out}/checkpoint/quarantine")
    query = reports.start_report_stream(revenue_rows(kept_lines(parsed)), out, f"{out}/checkpoint/reports")
    query.awaitTermination()
    quarantine.awaitTermination()
    return spark.read.parquet(reports.report_table(out, "all"))


def streaming_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the CSV lines as a typed table through the streaming ingest; returns the table."""
    out = run_folder(spark, "streaming_csv_ingest")
    lines = stream_table(spark, folder, "visit_lines", VISIT_LINES_SCHEMA)
    ingest.start_csv_ingest(lines, out, f"{out}/checkpoint").awaitTermination()
    return ingest.landed_visits(spark, out)


def streaming_visit_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed as a stream into the visits table; returns the current table."""
    out = run_folder(spark, "streaming_visit_upsert")
    table = f"{out}/visits_current"
    upsert.initialise_table(read_table(spark, folder, "visits"), table, f"{out}/staging")
    changes = stream_table(spark, folder, "visit_updates", VISIT_UPDATES_SCHEMA)
    upsert.start_visit_upsert(changes, table, f"{out}/staging", f"{out}/checkpoint").awaitTermination()
    return upsert.current_table(spark, table)


def streaming_four_reports_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D kept current over the change feed, read as a stream; returns the published table."""
    out = run_folder(spark, "streaming_four_reports_from_changes")
    changes = stream_table(spark, folder, "visit_updates", VISIT_UPDATES_SCHEMA)
    change_reports.start_change_reports(read_table(spark, folder, "visits"), changes, out, f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(reports.report_table(out, "all"))


def streaming_daily_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per site over the visits stream, days closed by a watermark."""
    out = run_folder(spark, "streaming_daily_revenue_watermarked")
    daily.start_daily_revenue(_visit_stream(spark, folder), out, f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/daily_revenue")
