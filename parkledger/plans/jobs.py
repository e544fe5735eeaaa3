"""Batch jobs with outputs: ingest, validation, merge and the four reports.

Jobs take their input DataFrames and an output folder, write their tables
and files there, and return the main result read back from what they wrote,
so the returned frame does not recompute the job. Intermediate results that
feed several outputs are written once to the output folder and read back,
which also cuts their lineage: a lost executor re-reads the table instead of
re-running the job.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import iso_day, iso_week
from ..functions.money import price_cents
from ..operators.clock_columns import with_entry_clock
from ..operators.eligibility import has_required, is_completed
from ..operators.merge import as_visits, visit_upsert_merge
from ..operators.revenue import compact_revenue, revenue_rows
from ..operators.validation import schema_validation
from ..schema import RULES, SUNDAY, WEEKEND_DAYS
from ..sources.conform import conform_visits
from ..sources.csv_lines import count_lines, ingest_row_count, kept_lines, landed_columns, parse_lines, quarantined_lines
from . import sinks
from .reports import long_format, reports_from_compact

log = logging.getLogger("parkledger.jobs")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_reports(long: DataFrame) -> dict[str, DataFrame]:
    """Reports A-D from their long format."""
    report = F.col("report")
    return {
        "A": long.where(report == F.lit("A")).select("site_id", "total"),
        "B": long.where(report == F.lit("B")).select("site_id", "total"),
        "C": long.where(report == F.lit("C")).select("site_id", "week_year", "total"),
        "D": long.where(report == F.lit("D")).select("site_id", "week_year", "week_range", "sign", "total"),
    }


def publish_reports(compact: DataFrame, out_dir: str, range_sep: str = "-") -> DataFrame:
    """Write reports A-D of a pre-aggregate (see ``compact_revenue``) as a table, text and JSON files.

    The reports are computed once into ``<out_dir>/reports_table``; the text
    files (``<out_dir>/reports``) and JSON documents (``<out_dir>/json``) are
    rendered from that table. Returns the table (long format) ordered by
    report, site and week.
    """
    long = read_back(long_format(reports_from_compact(compact)), f"{out_dir}/reports_table")
    reports = split_reports(long)
    sinks.write_report_files(sinks.report_line_rows(reports), out_dir)
    sinks.write_json_reports(reports, out_dir, range_sep)
    return long.orderBy("report", "site_id", "week_year")


def four_reports_job(
    rows: DataFrame, out_dir: str, weekend_days=WEEKEND_DAYS, range_sep: str = "-"
) -> DataFrame:
    """Reports A-D from revenue rows: one pass over the input, then small outputs.

    The pre-aggregate is written to ``<out_dir>/compact_revenue``; the
    reports go to ``<out_dir>/reports_table``, the text report files to
    ``<out_dir>/reports`` and the JSON documents to ``<out_dir>/json``.
    """
    compact = read_back(compact_revenue(rows, weekend_days), f"{out_dir}/compact_revenue")
    return publish_reports(compact, out_dir, range_sep)


def four_reports_from_table_job(
    visits: DataFrame, out_dir: str, weekend_days=WEEKEND_DAYS, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Reports A-D from any visits table, conformed to the typed columns first."""
    typed = conform_visits(visits)
    return four_reports_job(revenue_rows(typed, clock=clock, sites=sites), out_dir, weekend_days)


def outcome() -> Column:
    """What became of a parsed line: 'kept', 'malformed' or 'skipped' (headers and blank lines)."""
    kept = F.col("kind") == F.lit("data")
    return F.when(F.col("malformed"), F.lit("malformed")).when(kept, F.lit("kept")).otherwise(F.lit("skipped"))


def tally_lines(
    parsed: DataFrame, weekend_days=WEEKEND_DAYS, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Parsed lines counted per outcome, and those with revenue per site, week and weekend flag too.

    One aggregate serves both the reports (see ``compact_revenue``) and the line counts, so the text is read
    once. Lines without revenue have a null site, week and flag.
    """
    paid = (F.col("outcome") == F.lit("kept")) & has_required() & is_completed(F.col("payment_status"))
    rows = parsed.select("*", outcome().alias("outcome")).select(
        "outcome", paid.alias("paid"), "site_id", "entry_time", "entry_local", "price"
    )
    rows = with_entry_clock(rows, clock=clock, sites=sites)
    groups = {
        "site_id": F.col("site_id"),
        "week_year": iso_week(F.col("entry_clock")),
        "weekend": iso_day(F.col("entry_clock")).isin(*weekend_days),
    }
    return rows.groupBy("outcome", "paid", *[F.when(F.col("paid"), c).alias(name) for name, c in groups.items()]).agg(
        F.sum(F.when(F.col("paid"), price_cents(F.col("price")))).alias("cents"), F.count(F.lit(1)).alias("visits")
    )


def _log_counts(counts: dict) -> dict:
    """Log and return lines read, data lines, and those kept and malformed."""
    counts = {name: counts[name] or 0 for name in ("read", "kept", "malformed")}
    log.info("csv lines read=%s kept=%s malformed=%s", counts["read"], counts["kept"], counts["malformed"])
    return counts | {"data": counts["kept"] + counts["malformed"]}


def _file_totals(per_file: DataFrame) -> dict:
    """Sums over a written table of per-file counts."""
    totals = [F.sum(c).alias(name) for c, name in (("lines", "read"), ("kept", "kept"), ("malformed", "malformed"))]
    return per_file.agg(*totals).first().asDict()


def four_reports_from_csv_job(
    lines: DataFrame,
    out_dir: str,
    weekend_days=WEEKEND_DAYS,
    null_text: str | None = None,
    clock: str = "utc",
    sites: DataFrame | None = None,
) -> tuple[DataFrame, dict]:
    """The main job: parse landed CSV lines and publish reports A-D.

    Malformed, header and blank lines are dropped. Days and weeks follow ``clock``: 'utc', 'written' (as the
    line wrote it) or 'site' (each site's zone from ``sites``). Read, kept and malformed counts come from the
    tally written to ``<out_dir>/line_tally`` and are logged. Returns the reports in long format and the counts.
    """
    tally = tally_lines(parse_lines(lines, null_text=null_text), weekend_days, clock, sites)
    tally = read_back(tally, f"{out_dir}/line_tally")
    counted = tally.agg(
        F.sum("visits").alias("read"),
        *[F.sum(F.when(F.col("outcome") == F.lit(name), F.col("visits"))).alias(name) for name in ("kept", "malformed")],
    )
    counts = _log_counts(counted.first().asDict())
    return publish_reports(tally.where("paid").drop("outcome", "paid"), out_dir), counts


def four_reports_as_coded_job(lines: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """The main job with weekend meaning Sunday only, as the job was first coded."""
    return four_reports_from_csv_job(lines, out_dir, weekend_days=(SUNDAY,))


def csv_ingest_job(lines: DataFrame, out_dir: str, null_text: str | None = None) -> tuple[DataFrame, dict]:
    """Land CSV lines as a typed visits table, with quarantine and counts.

    Writes ``<out_dir>/visits`` (kept lines), ``<out_dir>/quarantine``
    (malformed lines with reason) and ``<out_dir>/ingest_counts`` (per file).
    The table is replaced on every run, so re-running over the same files adds
    no rows. Lines are parsed once, into ``<out_dir>/parsed_lines``, from which the three outputs are taken.
    """
    parsed = read_back(landed_columns(parse_lines(lines, null_text=null_text)), f"{out_dir}/parsed_lines")
    visits = read_back(kept_lines(parsed), f"{out_dir}/visits")
    quarantined_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    per_file = read_back(count_lines(parsed), f"{out_dir}/ingest_counts")
    return visits, _log_counts(_file_totals(per_file))


def ingest_counts_job(lines: DataFrame, out_dir: str, null_text: str | None = None) -> DataFrame:
    """Per-file line counts written to ``<out_dir>/ingest_counts``, with the totals logged.

    The totals are summed from the written per-file table (one row per file),
    so logging costs no second pass over the lines.
    """
    per_file = read_back(ingest_row_count(lines, null_text=null_text), f"{out_dir}/ingest_counts")
    _log_counts(_file_totals(per_file))
    return per_file


def validate_and_quarantine_job(visits: DataFrame, out_dir: str) -> DataFrame:
    """Validate visits, publish the clean table and set rows aside.

    Writes ``<out_dir>/clean`` (rows with required fields, with the list of
    other rules they break), ``<out_dir>/quarantine`` (rows missing a
    required field, reason 'missing_required') and ``<out_dir>/rule_counts``
    (rows breaking each rule). The checked rows are written once and the
    three outputs are read from them.
    """
    checked = read_back(schema_validation(visits), f"{out_dir}/checked")
    clean = checked.where(~F.col("set_aside")).select(
        *visits.columns,
        F.filter("violations", lambda v: v != F.lit("missing_required")).alias("violations"),
    )
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    checked.where(F.col("set_aside")).select(*visits.columns, F.lit("missing_required").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    rule_counts = checked.agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.array_contains("violations", r)).alias(r) for r in RULES],
    )
    rule_counts.write.mode("overwrite").parquet(f"{out_dir}/rule_counts")
    return visits.sparkSession.read.parquet(f"{out_dir}/clean")


def merge_job(visits: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Apply the change feed and write the merged visits table to ``<out_dir>/visits_current``."""
    return read_back(visit_upsert_merge(visits, updates), f"{out_dir}/visits_current")


def four_reports_after_merge_job(visits: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Merge the change feed, write the merged table, then publish reports A-D over it."""
    merged = merge_job(visits, updates, out_dir)
    return four_reports_from_table_job(as_visits(merged), out_dir)
