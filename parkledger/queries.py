"""Ready-to-run queries over a dataset folder.

Each function takes a Spark session and the folder holding the Parquet tables
(``sites``, ``visits``, ``visit_updates``, ``visit_lines``) and returns the
query's result as a DataFrame. They are thin: the work is in
:mod:`parkledger.operators`, :mod:`parkledger.sources`, :mod:`parkledger.plans`
and :mod:`parkledger.streaming`. Queries that write outputs (report files,
quarantines, merged tables) write them to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``).
"""

from pyspark.sql import DataFrame, SparkSession

from .operators import calendar_weeks, changes, eligibility, forecast, history, merge, revenue, rollups, site_clock
from .operators import follow_up, levels, price_checks, retention
from .operators import site_names, stays, uncollected, validation, weekly
from .plans import formats, jobs, reports, sinks
from .plans.storage import run_folder, shared_root
from .sources import csv_lines
from .sources.conform import conform_visits
from .sources.tables import read_table


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visits")


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_lines")


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_updates")


def _written_current_visits(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The visits after the change feed, written once for queries that read them several times."""
    return jobs.merge_job(_visits(spark, folder), _updates(spark, folder), run_folder(spark, job))


# Filters, projections and calendar attributes.


def completed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose payment was collected (status compared ignoring case only)."""
    return eligibility.completed_payments(_visits(spark, folder))


def weekend_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible visits entering on Saturday or Sunday (UTC), with their ISO day."""
    return revenue.weekend_filter(_visits(spark, folder))


def iso_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week and day of every visit's entry (UTC)."""
    return site_clock.iso_calendar(_visits(spark, folder))


def week_projection(spark: SparkSession, folder: str) -> DataFrame:
    """One site, ISO week and amount row per eligible visit."""
    return weekly.week_projection(_visits(spark, folder))


def transaction_source(spark: SparkSession, folder: str) -> DataFrame:
    """The visits table conformed to the typed visit columns plus the written clock."""
    return conform_visits(_visits(spark, folder))


def site_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit's entry on its site's own clock."""
    return site_clock.site_local_time(_visits(spark, folder), _sites(spark, folder))


# Reports A-D and their parts.


def revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report A: collected revenue per site."""
    return revenue.revenue_by_site(_visits(spark, folder))


def weekend_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report B: revenue per site from visits starting on Saturday or Sunday (UTC)."""
    return revenue.weekend_revenue_by_site(_visits(spark, folder))


def sunday_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report B with weekend meaning Sunday only (UTC)."""
    return revenue.sunday_revenue_by_site(_visits(spark, folder))


def weekend_revenue_written_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Report B judged on the wall clock the source wrote."""
    return revenue.weekend_revenue_by_site(_visits(spark, folder), clock="written")


def weekend_revenue_local_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Report B judged on each site's own clock."""
    return revenue.weekend_revenue_by_site(_visits(spark, folder), clock="site", sites=_sites(spark, folder))


def weekly_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Report C: zero-filled revenue per site and ISO week, years folded (UTC)."""
    return weekly.weekly_revenue_by_site(_visits(spark, folder))


def weekly_revenue_local_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Report C with ISO weeks on each site's own clock."""
    return weekly.weekly_revenue_by_site(_visits(spark, folder), clock="site", sites=_sites(spark, folder))


def week_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Zero rows for weeks 1-52 of every site with revenue."""
    return weekly.week_spine(_visits(spark, folder))


def zero_fill_union(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit week rows together with the zero spine, equal rows kept."""
    return weekly.zero_fill_union(_visits(spark, folder))


def nonzero_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report C without zero weeks, negative totals kept."""
    return weekly.nonzero_totals(weekly.weekly_revenue_by_site(_visits(spark, folder)))


def ordered_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report C in ascending site, week order with its row number, also written in that order."""
    out = f"{run_folder(spark, 'ordered_results')}/weekly_revenue"
    return sinks.write_ordered_results(weekly.weekly_revenue_by_site(_visits(spark, folder)), out)


def week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Report D: week-over-week revenue change per site (UTC weeks)."""
    return changes.week_over_week(weekly.weekly_revenue_by_site(_visits(spark, folder)))


def week_over_week_with_first_week(spark: SparkSession, folder: str) -> DataFrame:
    """Report D with week 1 compared with an empty week 0."""
    return changes.week_over_week(weekly.weekly_revenue_by_site(_visits(spark, folder)), include_first_week=True)


def week_over_week_local_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Report D with ISO weeks on each site's own clock."""
    weekly_site = weekly.weekly_revenue_by_site(_visits(spark, folder), clock="site", sites=_sites(spark, folder))
    return changes.week_over_week(weekly_site)


def week_range_label(spark: SparkSession, folder: str) -> DataFrame:
    """Report C's weeks labelled with their range from the week before."""
    return changes.week_range_label(weekly.weekly_revenue_by_site(_visits(spark, folder)))


def signed_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Report D's changes rendered with sign and dollar amount."""
    return changes.signed_amount(week_over_week(spark, folder))


def weekly_revenue_by_site_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue with ISO years kept apart, over each site's active range."""
    return calendar_weeks.weekly_revenue_by_site_and_year(_visits(spark, folder))


def week_over_week_across_years(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change along the real calendar, across year ends."""
    return calendar_weeks.week_over_week_across_years(_visits(spark, folder))


def weekly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per site in the coming four weeks, with a backtest over the last four."""
    return forecast.weekly_revenue_forecast(_visits(spark, folder))


def null_price_completed_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Completed visits, those without a price and those still parked, per site."""
    return revenue.null_price_completed_by_site(_visits(spark, folder))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A, C and D cross-checked per site."""
    return reports.reconciliation_from_visits(_visits(spark, folder))


# Report formats and files.


def site_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report A as one JSON document per site, zero totals left out."""
    return formats.site_json_report(revenue.revenue_by_site(_visits(spark, folder)))


def weekly_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report C as one JSON document per site, zero weeks left out."""
    return formats.weekly_json_report(weekly.weekly_revenue_by_site(_visits(spark, folder)))


def change_json_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report D as one JSON document per site, zero changes left out."""
    return formats.change_json_report(week_over_week(spark, folder))


def change_json_report_arrow_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report D as JSON with week ranges written '38->39'."""
    return formats.change_json_report(week_over_week(spark, folder), sep="->")


def merged_json_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each report as one JSON object over all sites."""
    return sinks.merged_json_reports(reports.reports_from_visits(_visits(spark, folder)))


def site_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report A as printed lines."""
    return formats.site_text_report(revenue.revenue_by_site(_visits(spark, folder)))


def weekly_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report C as printed lines."""
    return formats.weekly_text_report(weekly.weekly_revenue_by_site(_visits(spark, folder)))


def change_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report D as printed lines."""
    return formats.change_text_report(week_over_week(spark, folder))


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four text report files, in place of earlier ones, and return their lines."""
    out_dir = run_folder(spark, "report_sink")
    built = reports.reports_from_visits(_visits(spark, folder))
    table = jobs.read_back(reports.long_format(built), f"{out_dir}/reports_table")
    line_rows = sinks.report_line_rows(jobs.split_reports(table))
    sinks.write_report_files(line_rows, f"{shared_root(spark)}/report_sink/latest")
    return sinks.numbered_report_lines(line_rows)


# CSV ingest.


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines parsed into typed visit columns, malformed lines marked."""
    return csv_lines.csv_scan(_lines(spark, folder))


def csv_scan_with_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """As csv_scan, with the field text NULL read as null."""
    return csv_lines.csv_scan(_lines(spark, folder), null_text="NULL")


def csv_drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Only the CSV data lines that parse completely."""
    return csv_lines.csv_drop_malformed(_lines(spark, folder))


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed CSV data lines with file, line number and reason."""
    return csv_lines.malformed_line_quarantine(_lines(spark, folder))


def ingest_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read, headers, blanks, kept and malformed per landed file; totals are logged."""
    return jobs.ingest_counts_job(_lines(spark, folder), run_folder(spark, "ingest_row_count"))


def offset_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Times of kept CSV lines on the UTC clock, with the written clock and offset."""
    return csv_lines.offset_timestamps(_lines(spark, folder))


def csv_ingest_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land CSV lines as a typed table with quarantine and counts; returns the table."""
    table, _ = jobs.csv_ingest_job(_lines(spark, folder), run_folder(spark, "csv_ingest_to_table"))
    return table


# Validation and duplicates.


def schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit row with the rules it breaks."""
    return validation.schema_validation(_visits(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each rule, plus rows read."""
    return validation.validation_summary(_visits(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on several rows, with rows, versions and load times."""
    return validation.duplicate_transactions(_visits(spark, folder))


def validate_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate visits, write clean table, quarantine and counts; returns the clean table."""
    return jobs.validate_and_quarantine_job(_visits(spark, folder), run_folder(spark, "validate_and_quarantine"))


# Change feed.


def visit_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every visit after the change feed; the merged table is written."""
    return jobs.merge_job(_visits(spark, folder), _updates(spark, folder), run_folder(spark, "visit_upsert_merge"))


# Jobs producing all four reports.


def four_reports_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D from the visits table, with text and JSON outputs written."""
    return jobs.four_reports_from_table_job(_visits(spark, folder), run_folder(spark, "four_reports_from_table"))


def four_reports_local_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D with days and weeks on each site's own clock, outputs written."""
    return jobs.four_reports_from_table_job(
        _visits(spark, folder), run_folder(spark, "four_reports_local_clock"), clock="site", sites=_sites(spark, folder)
    )


def four_reports_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The main job: CSV lines to reports A-D, with counts logged and outputs written."""
    result, _ = jobs.four_reports_from_csv_job(_lines(spark, folder), run_folder(spark, "four_reports_from_csv"))
    return result


def four_reports_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The main job with weekend meaning Sunday only."""
    result, _ = jobs.four_reports_as_coded_job(_lines(spark, folder), run_folder(spark, "four_reports_as_coded"))
    return result


def four_reports_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D over the visits after applying the change feed."""
    return jobs.four_reports_after_merge_job(
        _visits(spark, folder), _updates(spark, folder), run_folder(spark, "four_reports_after_merge")
    )


def four_reports_from_csv_local_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The main job with days and weeks on each site's own clock."""
    result, _ = jobs.four_reports_from_csv_job(
        _lines(spark, folder),
        run_folder(spark, "four_reports_from_csv_local_clock"),
        clock="site",
        sites=_sites(spark, folder),
    )
    return result


# Further views of revenue and visits.


def site_revenue_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Reports A-D with each site's code, name and state."""
    named = site_names.with_site_names(reports.long_format(reports.reports_from_visits(_visits(spark, folder))), _sites(spark, folder))
    return named.orderBy("report", "site_id", "week_year")


def uncollected_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Collected and foregone revenue per site, and free stays beyond the grace period."""
    return uncollected.uncollected_revenue_by_site(_visits(spark, folder))


def visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every visit with the time it was valid; the table is written."""
    versions = history.visit_history(_visits(spark, folder), _updates(spark, folder))
    return jobs.read_back(versions, f"{run_folder(spark, 'visit_history')}/visit_history")


def weekly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue per site as known when the week closed and as known now."""
    return history.weekly_revenue_restatement(history.visit_history(_visits(spark, folder), _updates(spark, folder)))


def daily_peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Most vehicles present at once, per site and day, next to the site's capacity."""
    current = merge.visit_upsert_merge(_visits(spark, folder), _updates(spark, folder))
    return stays.daily_peak_occupancy(current, _sites(spark, folder))


def overlapping_vehicle_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stays during which the same vehicle was recorded on another stay."""
    return stays.overlapping_vehicle_visits(_written_current_visits(spark, folder, "overlapping_vehicle_visits"))


def foregone_payment_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that could not be collected, each with the vehicle's next paid visit."""
    return follow_up.foregone_payment_follow_up(_written_current_visits(spark, folder, "foregone_payment_follow_up"))


def implausible_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Paid visits priced far from stays of the same length at the same site."""
    return price_checks.implausible_prices(_written_current_visits(spark, folder, "implausible_prices"))


def account_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that come back, and what they pay, per month and month of first entry."""
    return retention.account_retention_by_cohort(merge.visit_upsert_merge(_visits(spark, folder), _updates(spark, folder)))


def revenue_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting levels of each site's weekly revenue, with their first and last weeks."""
    return levels.revenue_level_changes(_visits(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Collected revenue per US state of the site."""
    return rollups.revenue_by_state(_visits(spark, folder), _sites(spark, folder))


def monthly_revenue_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per site and calendar month on the site's own clock, empty months as 0."""
    return rollups.monthly_revenue_by_site(_visits(spark, folder), sites=_sites(spark, folder))


def visit_duration_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Parking time of completed visits per site."""
    return rollups.visit_duration_by_site(_visits(spark, folder))


__all__ = sorted(
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
