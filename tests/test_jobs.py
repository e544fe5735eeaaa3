"""Side outputs of the batch jobs: quarantines, counts and re-runs."""

from pyspark.sql import functions as F

from parkledger.operators.validation import validation_summary
from parkledger.plans import jobs
from parkledger.sources.csv_lines import ingest_row_count, malformed_line_quarantine
from parkledger.sources.tables import read_table

from .helpers import rows_of


def test_csv_ingest_writes_table_quarantine_and_counts(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/odd", "visit_lines")
    table, counts = jobs.csv_ingest_job(lines, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    per_file = spark.read.parquet(f"{scratch}/ingest_counts")
    assert rows_of(quarantine.collect()) == rows_of(malformed_line_quarantine(lines).collect())
    assert rows_of(per_file.collect()) == rows_of(ingest_row_count(lines).collect())
    assert counts["read"] == lines.count()
    assert counts["kept"] + counts["malformed"] == counts["data"]
    assert table.count() == counts["kept"]
    again, _ = jobs.csv_ingest_job(lines, scratch)
    assert again.count() == counts["kept"]


def test_validate_and_quarantine_writes_clean_set_aside_and_rule_counts(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/odd", "visits")
    clean = jobs.validate_and_quarantine_job(visits, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    rule_counts = spark.read.parquet(f"{scratch}/rule_counts").collect()[0].asDict()
    summary = {r.rule: r.violating_rows for r in validation_summary(visits).collect()}
    assert rule_counts == summary
    assert clean.count() + quarantine.count() == visits.count()
    assert quarantine.where(F.col("reason") != "missing_required").count() == 0
    assert clean.where(F.array_contains("violations", "missing_required")).count() == 0


def test_reports_of_an_input_without_revenue(spark, scratch):
    import datetime
    import glob

    from parkledger.plans.reports import reports_from_visits
    from parkledger.plans.sinks import merged_json_reports, report_files_folder

    from .helpers import visits_frame

    when = datetime.datetime(2024, 1, 1, 10)
    # Made up for the test: visits none of which was paid.
    visits = visits_frame(spark, [(1, 5, 1, 1, "Payment Foregone", when, None, 3.0, 0, when),
                                  (2, 5, 1, 1, None, when, None, 3.0, 0, when)])
    long = jobs.four_reports_from_table_job(visits, scratch)
    assert long.count() == 0
    for name in "ABC":
        parts = sorted(glob.glob(f"{report_files_folder(scratch, f'reportResult{name}.txt')}/part-*"))
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        assert text == f"Result {name}:\n0 items\n"
    merged = {r.report: r.json for r in merged_json_reports(reports_from_visits(visits)).collect()}
    assert merged == {"A": "{}", "B": "{}", "C": "{}", "D": "{}"}
