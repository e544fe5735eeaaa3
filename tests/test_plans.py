"""Plan shape: pruned scans, pushed filters, no Python UDFs, no Cartesian products, one scan per job."""

import contextlib
import io

import pytest

from parkledger import queries
from parkledger.plans.reports import long_format, reports_from_visits
from parkledger.sources.tables import read_table

PURE_QUERIES = [
    "completed_payments", "weekend_filter", "iso_calendar", "week_projection", "transaction_source",
    "site_local_time", "revenue_by_site", "weekend_revenue_by_site", "sunday_revenue_by_site",
    "weekend_revenue_written_clock", "weekend_revenue_local_clock", "weekly_revenue_by_site",
    "weekly_revenue_local_clock", "week_spine", "zero_fill_union", "nonzero_totals", "ordered_results",
    "week_over_week", "week_over_week_with_first_week", "week_over_week_local_clock", "week_range_label",
    "signed_amount", "weekly_revenue_by_site_and_year", "week_over_week_across_years",
    "null_price_completed_by_site", "report_reconciliation",
    "site_json_report", "weekly_json_report", "change_json_report",
    "change_json_report_arrow_labels", "merged_json_reports", "site_text_report", "weekly_text_report",
    "change_text_report", "csv_scan", "csv_scan_with_null_text", "csv_drop_malformed",
    "malformed_line_quarantine", "ingest_row_count", "offset_timestamps", "schema_validation",
    "validation_summary", "duplicate_transactions", "revenue_by_state", "monthly_revenue_by_site",
    "visit_duration_by_site",
]
SLOW_OR_UNSAFE = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    text = _plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    for node in SLOW_OR_UNSAFE:
        assert node not in text


def test_report_a_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    text = _plan_text(queries.revenue_by_site(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "price" in read_schema and "site_id" in read_schema
    for unused in ("exit_time", "loaded_at", "utc_offset_min"):
        assert unused not in read_schema
    assert "PushedFilters: [IsNotNull(transaction_id)" in text


def test_four_reports_scan_the_input_once(spark, data_root):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = _plan_text(long_format(reports_from_visits(visits)), mode="simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert text.count("FileScan parquet") == 1
    assert "ReusedExchange" in text


def test_site_clock_broadcasts_the_small_dimension(spark, data_root):
    text = _plan_text(queries.weekend_revenue_local_clock(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text


def test_site_clock_without_broadcast_gives_the_same_rows(spark, data_root):
    from parkledger.operators.weekly import weekly_revenue_by_site
    from parkledger.operators.clock_columns import with_entry_clock

    from .helpers import rows_of

    folder = f"{data_root}/sf0.001"
    visits, sites = read_table(spark, folder, "visits"), read_table(spark, folder, "sites")
    broadcast = rows_of(weekly_revenue_by_site(visits, clock="site", sites=sites).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = with_entry_clock(visits, clock="site", sites=sites)
        text = _plan_text(placed)
        assert "BroadcastHashJoin" not in text
        from parkledger.operators.revenue import compact_revenue
        from parkledger.operators.weekly import weekly_cents, zero_fill_weeks
        from parkledger.functions.calendar import iso_day, iso_week
        from parkledger.functions.money import price_cents
        from parkledger.operators.eligibility import eligible_visits
        from pyspark.sql import functions as F

        rows = with_entry_clock(eligible_visits(visits), clock="site", sites=sites).select(
            "site_id",
            iso_week(F.col("entry_clock")).alias("week_year"),
            iso_day(F.col("entry_clock")).alias("iso_day"),
            price_cents(F.col("price")).alias("cents"),
        )
        shuffled = rows_of(zero_fill_weeks(weekly_cents(compact_revenue(rows))).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffled == broadcast


def test_week_over_week_adds_no_shuffle_to_the_weekly_report(spark, data_root):
    from parkledger.operators.changes import week_over_week
    from parkledger.operators.weekly import weekly_revenue_by_site

    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        weekly = weekly_revenue_by_site(visits)
        c_plan = _plan_text(weekly, mode="simple")
        d_plan = _plan_text(week_over_week(weekly), mode="simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert d_plan.count("Exchange") == c_plan.count("Exchange") == 2
    assert "Window" in d_plan
