"""The revenue forecast: worked values, and its backtest against repeating the last week."""

import datetime
from collections import defaultdict

import pytest

from parkledger.operators.calendar_weeks import calendar_week_cents
from parkledger.operators.forecast import weekly_revenue_forecast

from .helpers import ts, visits_frame

MONDAY = datetime.date(2024, 1, 1)


def visit(number, site, week, price):
    entry = ts("2024-01-03T10:00:00") + datetime.timedelta(weeks=week)
    return (number, site, 1, 1, "Payment Completed", entry, None, price, 0, entry)


def test_worked_example(spark):
    # Site 1 earns 10 every week; site 2 starts within the backtest; week 12 is still running.
    rows = [visit(w, 1, w, 10.0) for w in range(13)] + [visit(100, 2, 9, 5.0)]
    found = sorted(map(tuple, weekly_revenue_forecast(visits_frame(spark, rows)).collect()))
    weeks = [MONDAY + datetime.timedelta(weeks=w) for w in range(8, 16)]
    assert [r[:2] for r in found] == [(1, week) for week in weeks]
    assert [r[2] and float(r[2]) for r in found] == [10.0] * 4 + [None] * 4
    assert [r[3] for r in found] == pytest.approx([10.0] * 8)


def test_no_visits(spark):
    assert weekly_revenue_forecast(visits_frame(spark, [])).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_backtest_is_no_worse_than_repeating_the_last_week(spark, data_root, dataset):
    visits = spark.read.parquet(f"{data_root}/{dataset}/visits.parquet")
    totals = defaultdict(int, {(r[0], r[1]): r[2] / 100 for r in calendar_week_cents(visits).collect()})
    last = max(monday for _, monday in totals) - datetime.timedelta(weeks=1)
    rows = weekly_revenue_forecast(visits).collect()
    assert all(r["forecast"] is not None for r in rows)
    known = [r for r in rows if r["actual"] is not None]
    assert {r["week_start"] for r in known} == {last - datetime.timedelta(weeks=n) for n in range(4)}
    before = last - datetime.timedelta(weeks=4)
    assert {r["site_id"] for r in known} == {site for site, monday in totals if monday <= before}
    assert all(float(r["actual"]) == pytest.approx(totals[r["site_id"], r["week_start"]]) for r in known)
    error = sum(abs(r["forecast"] - float(r["actual"])) for r in known)
    repeated = sum(abs(totals[r["site_id"], before] - float(r["actual"])) for r in known)
    print(dataset, error, repeated)
    assert error <= repeated
