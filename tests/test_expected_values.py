"""Reports and views of a handful of visits against values worked out by hand."""

import datetime
from decimal import Decimal

import pytest

from parkledger.__main__ import main
from parkledger.functions.clocks import utc_wall
from parkledger.operators import calendar_weeks, changes, history, revenue, rollups, site_clock, site_names, stays, weekly
from parkledger.plans import formats, jobs, reports, sinks
from parkledger.schema import SITES_SCHEMA, VISIT_UPDATES_SCHEMA
from parkledger.sources.conform import conform_visits
from parkledger.sources.csv_lines import offset_timestamps

from .helpers import lines_frame, money, ts, visits_frame
from .test_worked_examples import CALENDAR

LOADED = ts("2023-02-01")


def visit(number, site, entry, exit_, price, offset=0, status="Payment Completed", vehicle=1, loaded=LOADED):
    return number, site, 1, vehicle, status, ts(entry), exit_ and ts(exit_), price, offset, loaded


@pytest.fixture(scope="module")
def visits(spark):
    return visits_frame(
        spark,
        [
            visit(1, 43, "2023-01-18T12:00", "2023-01-18T13:00", 50.0),
            visit(2, 43, "2023-01-25T12:00", "2023-01-25T13:00", 75.0),
            visit(3, 2, "2021-01-01T02:30", None, None, -300),
            visit(4, 2, "2021-01-05T12:00", "2021-01-05T13:00", 2.675, -300),
            visit(5, 2, "2021-01-20T12:00", "2021-01-20T13:00", 10.0, -300),
        ],
    )


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(
        [(2, " NY-2", " The \t Lot ", "NY", "America/New_York", 9, None)], SITES_SCHEMA
    )


@pytest.fixture(scope="module")
def change(visits):
    return changes.week_over_week(weekly.weekly_revenue_by_site(visits))


def by_key(df, *key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_change_report_as_text_and_json(change):
    lines = by_key(formats.change_text_report(change), "site_id", "week_year", value="line")
    assert lines[43, 3] == "\tSite 43, Week 2-3, +$50.00"
    assert lines[43, 5] == "\tSite 43, Week 4-5, -$75.00"
    assert lines[43, 6] == "\tSite 43, Week 5-6, $0.00"
    documents = by_key(formats.change_json_report(change), "site_id", value="json")
    assert documents == {
        (2,): '{"2":{"1-2":-2.68,"2-3":10.00,"3-4":-10.00}}',
        (43,): '{"43":{"2-3":50.00,"3-4":25.00,"4-5":-75.00}}',
    }


def test_merged_json_reports(visits):
    merged = by_key(sinks.merged_json_reports(reports.reports_from_visits(visits)), "report", value="json")
    assert merged == {
        ("A",): '{"2":12.68,"43":125.00}',
        ("B",): "{}",
        ("C",): '{"2":{"1":2.68,"3":10.00},"43":{"3":50.00,"4":75.00}}',
        ("D",): '{"2":{"1-2":-2.68,"2-3":10.00,"3-4":-10.00},"43":{"2-3":50.00,"3-4":25.00,"4-5":-75.00}}',
    }


def test_signed_amounts_and_the_first_week(visits, change):
    amounts = by_key(changes.signed_amount(change), "site_id", "week_year", value="amount_text")
    assert (amounts[2, 2], amounts[2, 3], amounts[2, 5]) == ("-$2.68", "+$10.00", "$0.00")
    assert (2, 1) not in amounts
    first = changes.week_over_week(weekly.weekly_revenue_by_site(visits), include_first_week=True)
    assert by_key(first, "site_id", "week_year", value="total")[2, 1] == money("2.68")


def test_weeks_of_the_real_calendar(visits):
    totals = by_key(calendar_weeks.weekly_revenue_by_site_and_year(visits), "site_id", "iso_year", "iso_week", value="total")
    assert totals == {
        (2, 2020, 53): money("0.00"), (2, 2021, 1): money("2.68"), (2, 2021, 2): money("0.00"),
        (2, 2021, 3): money("10.00"), (43, 2023, 3): money("50.00"), (43, 2023, 4): money("75.00"),
    }
    change = by_key(calendar_weeks.week_over_week_across_years(visits), "site_id", "iso_year", "iso_week", value="change")
    assert [change[key] for key in sorted(change)] == list(map(Decimal, ("0.00", "2.68", "-2.68", "10.00", "50.00", "25.00")))


def test_views_by_site_state_and_month(visits, sites):
    missing = {r.site_id: (r.completed, r.null_price, r.still_parked) for r in revenue.null_price_completed_by_site(visits).collect()}
    assert missing == {2: (3, 1, 1), 43: (2, 0, 0)}
    states = {r.state: (r.sites, r.total) for r in rollups.revenue_by_state(visits, sites).collect()}
    assert states == {"NY": (1, money("12.68")), "unknown": (1, money("125.00"))}
    months = by_key(rollups.monthly_revenue_by_site(visits, sites=sites), "site_id", "month", value="total")
    assert months == {
        (2, datetime.date(2020, 12, 1)): money("0.00"),
        (2, datetime.date(2021, 1, 1)): money("12.68"),
        (43, datetime.date(2023, 1, 1)): money("125.00"),
    }


def test_site_clock_and_written_offsets(spark, visits, sites):
    local = {r.transaction_id: r for r in site_clock.site_local_time(visits, sites).collect()}
    assert (local[3].entry_site, local[3].clock, local[3].iso_week, local[3].iso_day) == (ts("2020-12-31T21:30"), "zone", 53, 4)
    assert (local[1].entry_site, local[1].clock, local[1].time_zone) == (ts("2023-01-18T12:00"), "written", None)
    lines = lines_frame(spark, "1,7,1,1,Payment Completed,2023-10-02T10:00:00-07:00,,1.00")
    (row,) = offset_timestamps(lines).select("entry_wall", "entry_local", "offset_min", "exit_wall").collect()
    assert tuple(row) == (ts("2023-10-02T17:00"), ts("2023-10-02T10:00"), -420, None)


def test_report_rows_with_site_names(visits, sites):
    named = site_names.with_site_names(revenue.revenue_by_site(visits), sites)
    assert {tuple(r) for r in named.collect()} == {
        (2, "NY-2", "The Lot", "NY", money("12.68")),
        (43, None, None, None, money("125.00")),
    }


def test_text_times_without_an_offset_are_utc(spark):
    source = spark.createDataFrame(
        [("1", "2023-10-02T10:00:00", "2023-10-02 10:00:00+02:00"), ("2", "2023-10-02", "soon")], "id string, entry string, exit string"
    )
    source = source.selectExpr(
        "id AS transaction_id", "id AS site_id", "id AS user_id", "id AS vehicle_id", "'x' AS payment_status",
        "entry AS entry_time", "exit AS exit_time", "'1' AS price",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = conform_visits(source).select(utc_wall("entry_time"), utc_wall("exit_time")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found), key=str) == [
        (ts("2023-10-02"), None),
        (ts("2023-10-02T10:00"), ts("2023-10-02T08:00")),
    ]


@pytest.mark.parametrize(("clock", "weekend"), [("utc", "50.00"), ("written", "30.00"), ("site", "30.00")])
def test_csv_job_follows_the_chosen_clock(spark, scratch, clock, weekend):
    sites = spark.createDataFrame([(1, "CA-1", "One", "CA", "America/Los_Angeles", 9, None)], SITES_SCHEMA)
    result, counts = jobs.four_reports_from_csv_job(lines_frame(spark, CALENDAR), scratch, clock=clock, sites=sites)
    assert by_key(result.where("report = 'B'"), "site_id", value="total") == {(1,): money(weekend), (2,): money("7.00")}
    assert counts == {"read": 11, "kept": 10, "malformed": 0, "data": 10}


@pytest.mark.parametrize(
    "options", [["csv", "a", "b", "--clock", "site"], ["table", "a", "b", "--null-text", "x"], ["csv", "a", "b", "--sites", "x"]]
)
def test_options_that_do_not_apply_are_refused(options):
    with pytest.raises(SystemExit):
        main(options)


def test_history_and_restatement_of_a_corrected_visit(spark):
    base = visits_frame(spark, [visit(1, 5, "2023-01-18T12:00", "2023-01-18T13:00", 4.0, loaded=ts("2023-01-19"))])
    updates = spark.createDataFrame(
        [
            (1, 1, "upsert", 5, 1, 1, "Payment Completed", ts("2023-01-18T12:00"), None, 6.0, 0, ts("2023-01-23")),
            (2, 1, "delete", None, None, None, None, None, None, None, None, ts("2023-01-24")),
        ],
        VISIT_UPDATES_SCHEMA,
    )
    versions = history.visit_history(base, updates)
    found = sorted(tuple(r) for r in versions.select("price", "valid_from", "valid_to", "source").collect())
    assert found == [
        (4.0, ts("2023-01-19"), ts("2023-01-23"), "base"),
        (6.0, ts("2023-01-23"), ts("2023-01-24"), "update"),
    ]
    # The correction of Monday midnight is in time for the close of week 3; the deletion is not.
    assert [tuple(r) for r in history.weekly_revenue_restatement(versions).collect()] == [
        (5, 2023, 3, money("6.00"), money("0.00"), money("-6.00"))
    ]


def test_occupancy_and_overlaps(spark, sites):
    rows = [
        visit(1, 2, "2023-01-01T10:00", "2023-01-04T00:00", 1.0),
        visit(2, 2, "2023-01-01T11:00", "2023-01-01T12:00", 1.0),
        visit(3, 2, "2023-01-01T12:00", "2023-01-01T13:00", 1.0, vehicle=2),
        visit(4, 7, "2023-01-01T11:30", "2023-01-01T11:40", 1.0),
        visit(5, 7, "2023-01-01T11:30", "2023-01-01T11:20", 1.0),
    ]
    current = visits_frame(spark, rows)
    found = {(r.site_id, r.day.day): (r.peak, r.peak_at, r.capacity) for r in stays.daily_peak_occupancy(current, sites).collect()}
    assert found == {
        (2, 1): (2, ts("2023-01-01T11:00"), 9),
        (2, 2): (1, ts("2023-01-02"), 9),
        (2, 3): (1, ts("2023-01-03"), 9),
        (7, 1): (1, ts("2023-01-01T11:30"), None),
    }
    overlaps = {r.transaction_id: (r.overlaps, r.elsewhere) for r in stays.overlapping_vehicle_visits(current).collect()}
    assert overlaps == {1: (2, 1), 2: (2, 1), 4: (2, 2)}
