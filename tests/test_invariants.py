"""Laws between reports that hold on any input."""

import pytest
from pyspark.sql import functions as F

from parkledger.operators.revenue import revenue_by_site, weekend_revenue_by_site
from parkledger.plans.reports import reconciliation_from_visits, reports_from_visits
from parkledger.schema import SATURDAY, SUNDAY
from parkledger.sources.csv_lines import ingest_row_count
from parkledger.sources.tables import read_table

from .helpers import rows_of


@pytest.fixture(scope="module")
def visits(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "visits")


def test_weekly_totals_sum_to_site_totals_and_changes_telescope(visits):
    checks = reconciliation_from_visits(visits)
    assert checks.count() > 0
    assert checks.where(~F.col("ok")).count() == 0


def test_saturday_plus_sunday_is_the_weekend(visits):
    both = {r.site_id: r.total for r in weekend_revenue_by_site(visits).collect()}
    sat = {r.site_id: r.total for r in weekend_revenue_by_site(visits, days=(SATURDAY,)).collect()}
    sun = {r.site_id: r.total for r in weekend_revenue_by_site(visits, days=(SUNDAY,)).collect()}
    for site, total in both.items():
        assert total == sat.get(site, 0) + sun.get(site, 0)


def test_status_case_does_not_matter(visits):
    upper = visits.withColumn("payment_status", F.upper("payment_status"))
    assert rows_of(revenue_by_site(upper).collect()) == rows_of(revenue_by_site(visits).collect())


def test_partitioning_does_not_change_results(visits):
    reshuffled = visits.repartition(13, "user_id")
    for name in ("A", "B", "C", "D"):
        a = reports_from_visits(visits)[name]
        b = reports_from_visits(reshuffled)[name]
        assert rows_of(a.collect()) == rows_of(b.collect())


def test_every_line_is_classified_once(spark, data_root):
    counts = ingest_row_count(read_table(spark, f"{data_root}/sf0.01", "visit_lines"))
    bad = counts.where(F.col("lines") != F.col("headers") + F.col("blanks") + F.col("kept") + F.col("malformed"))
    assert bad.count() == 0
    total = counts.agg(F.sum("lines")).collect()[0][0]
    assert total == read_table(spark, f"{data_root}/sf0.01", "visit_lines").count()
