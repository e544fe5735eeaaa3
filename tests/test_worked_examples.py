"""Small hand-built inputs with known answers: the worked example, calendar edges, dirty CSV."""

from decimal import Decimal

from pyspark.sql import functions as F

from parkledger.operators.changes import week_over_week
from parkledger.operators.revenue import revenue_rows
from parkledger.operators.weekly import weekly_cents, zero_fill_weeks
from parkledger.plans.reports import reports_from_rows
from parkledger.schema import SITES_SCHEMA, SUNDAY
from parkledger.sources.conform import conform_visits
from parkledger.sources.csv_lines import csv_drop_malformed, csv_scan, ingest_row_count, malformed_line_quarantine

from .helpers import lines_frame

HEADER = "transaction_id,site_id,user_id,vehicle_id,payment_status,entry_time,exit_time,price"

WORKED = "\n".join(
    [
        HEADER,
        "1,43,1,1,Payment Completed,2023-01-18T12:00:00Z,2023-01-18T13:00:00Z,50.00",
        "2,43,1,1,Payment Completed,2023-01-25T12:00:00Z,2023-01-25T13:00:00Z,75.00",
        "3,91,2,2,Payment Completed,2023-01-18T12:00:00Z,2023-01-18T13:00:00Z,20.00",
        "4,91,2,2,Payment Completed,2023-01-25T12:00:00Z,2023-01-25T13:00:00Z,67.00",
        "5,91,2,2,Payment Completed,2023-02-01T12:00:00Z,2023-02-01T13:00:00Z,66.00",
    ]
)

CALENDAR = "\n".join(
    [
        HEADER,
        "1,1,1,1,Payment Completed,2023-09-30T12:00:00-07:00,2023-09-30T13:00:00-07:00,10.00",
        "2,1,1,1,PAYMENT COMPLETED,2023-10-01T23:30:00-07:00,2023-10-02T00:30:00-07:00,20.00",
        "3,1,1,1,Payment Completed,2023-09-29T22:00:00-07:00,2023-09-30T01:00:00-07:00,40.00",
        "4,1,1,1,Payment Foregone,2023-10-01T12:00:00-07:00,2023-10-01T13:00:00-07:00,80.00",
        "5,2,2,2,Payment Completed,2021-01-01T12:00:00-05:00,2021-01-01T13:00:00-05:00,5.00",
        "6,2,2,2,Payment Completed,2023-01-01T12:00:00-05:00,2023-01-01T13:00:00-05:00,7.00",
        "7,2,2,2,Payment Completed,2024-12-30T12:00:00-05:00,2024-12-30T13:00:00-05:00,11.00",
        "8,2,2,2,Payment Completed,2023-01-03T12:00:00-05:00,2023-01-03T13:00:00-05:00,13.00",
        "9,3,3,3,Payment Not Required,2023-10-02T12:00:00-05:00,2023-10-02T12:05:00-05:00,0.00",
        "10,4,4,4,Payment Completed,2023-10-02T12:00:00-05:00,,",
    ]
)

# Made up for the test: deliberately damaged lines; prices are powers of two so a
# wrong total shows which lines leaked.
DIRTY = "\n".join(
    [
        HEADER,
        "1,7,1,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,1.00",
        "2,7,abc,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,2.00",
        "3,7,1,1,Payment Completed,not-a-time,2023-10-02T11:00:00Z,4.00",
        "4,7,1,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,8.00,extra",
        "5,7,1,1,Payment Completed,2023-10-02T10:00:00Z",
        "6,7,1,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,free",
        "7,7,1,1,Payment Not Required,2023-10-02T10:00:00Z,,",
        "8,7,1,1,Payment Not Required,2023-10-02T10:00:00Z,NULL,NULL",
        "9,,1,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,16.00",
        "10,7,1,1,Refunded,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,32.00",
        "11,7,1,1,Payment Foregone,2023-10-02T10:00:00Z,,64.00",
        "12,7,1,1,Payment Completed,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,",
        "13,7,1,1,Payment Foregone,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,128.00",
        "13,7,1,1,Payment Foregone,2023-10-02T10:00:00Z,2023-10-02T11:00:00Z,128.00",
    ]
)


def _reports(spark, text, weekend_days=(6, 7), clock="utc", sites=None):
    visits = conform_visits(csv_drop_malformed(lines_frame(spark, text)))
    return reports_from_rows(revenue_rows(visits, clock=clock, sites=sites), weekend_days)


def _nonzero(df, key="week_year"):
    return {(r["site_id"], r[key]): r["total"] for r in df.collect() if r["total"] != 0}


def test_worked_example_reports(spark):
    reports = _reports(spark, WORKED)
    assert {r.site_id: r.total for r in reports["A"].collect()} == {43: Decimal("125.00"), 91: Decimal("153.00")}
    assert reports["B"].count() == 0
    assert reports["C"].count() == 104
    assert _nonzero(reports["C"]) == {
        (43, 3): Decimal("50.00"),
        (43, 4): Decimal("75.00"),
        (91, 3): Decimal("20.00"),
        (91, 4): Decimal("67.00"),
        (91, 5): Decimal("66.00"),
    }
    d = reports["D"]
    assert d.count() == 102
    changes = {(r.site_id, r.week_range): (r.sign, r.total) for r in d.collect() if r.total != 0}
    assert changes == {
        (43, "2-3"): ("+", Decimal("50.00")),
        (43, "3-4"): ("+", Decimal("25.00")),
        (43, "4-5"): ("-", Decimal("-75.00")),
        (91, "2-3"): ("+", Decimal("20.00")),
        (91, "3-4"): ("+", Decimal("47.00")),
        (91, "4-5"): ("-", Decimal("-1.00")),
        (91, "5-6"): ("-", Decimal("-66.00")),
    }
    zero = d.where("total = 0").select("sign").distinct().collect()
    assert [r.sign for r in zero] == [""]


def test_calendar_edges_on_utc_clock(spark):
    reports = _reports(spark, CALENDAR)
    a = {r.site_id: r.total for r in reports["A"].collect()}
    assert a == {1: Decimal("70.00"), 2: Decimal("36.00"), 4: Decimal("0.00")}
    assert {r.site_id: r.total for r in reports["B"].collect()} == {1: Decimal("50.00"), 2: Decimal("7.00")}
    sunday = _reports(spark, CALENDAR, weekend_days=(SUNDAY,))["B"]
    assert {r.site_id: r.total for r in sunday.collect()} == {2: Decimal("7.00")}
    assert reports["C"].count() == 157
    assert reports["D"].count() == 154
    assert _nonzero(reports["C"]) == {
        (1, 39): Decimal("50.00"),
        (1, 40): Decimal("20.00"),
        (2, 1): Decimal("24.00"),
        (2, 52): Decimal("7.00"),
        (2, 53): Decimal("5.00"),
    }
    d = {(r.site_id, r.week_range): r.total for r in reports["D"].collect() if r.total != 0}
    assert d == {
        (1, "38-39"): Decimal("50.00"),
        (1, "39-40"): Decimal("-30.00"),
        (1, "40-41"): Decimal("-20.00"),
        (2, "1-2"): Decimal("-24.00"),
        (2, "51-52"): Decimal("7.00"),
        (2, "52-53"): Decimal("-2.00"),
    }


def test_calendar_edges_on_written_and_site_clocks(spark):
    written = _reports(spark, CALENDAR, clock="written")
    assert {r.site_id: r.total for r in written["B"].collect()} == {1: Decimal("30.00"), 2: Decimal("7.00")}
    assert _nonzero(written["C"])[(1, 39)] == Decimal("70.00")
    sunday = _reports(spark, CALENDAR, weekend_days=(SUNDAY,), clock="written")["B"]
    assert {r.site_id: r.total for r in sunday.collect()} == {1: Decimal("20.00"), 2: Decimal("7.00")}
    # Site 1 in Los Angeles, site 2 in New York: the zones agree with the written offsets here.
    sites = spark.createDataFrame(
        [(1, "CA-00001", "One", "CA", "America/Los_Angeles", 10, None), (2, "NY-00002", "Two", "NY", "America/New_York", 10, None)],
        SITES_SCHEMA,
    )
    local = _reports(spark, CALENDAR, clock="site", sites=sites)
    assert {r.site_id: r.total for r in local["B"].collect()} == {1: Decimal("30.00"), 2: Decimal("7.00")}
    d = {(r.site_id, r.week_range): r.total for r in local["D"].collect() if r.total != 0}
    assert d[(1, "38-39")] == Decimal("70.00") and d[(1, "39-40")] == Decimal("-70.00")


def test_dirty_csv_drops_malformed_lines_whatever_is_selected(spark):
    lines = lines_frame(spark, DIRTY)
    scanned = csv_scan(lines)
    assert scanned.count() == 14
    assert scanned.where("malformed").count() == 6
    kept = csv_drop_malformed(lines)
    assert kept.count() == 8
    assert sorted(r.transaction_id for r in kept.select("transaction_id").collect()) == [1, 7, 9, 10, 11, 12, 13, 13]
    reports = reports_from_rows(revenue_rows(conform_visits(kept)))
    assert {r.site_id: r.total for r in reports["A"].collect()} == {7: Decimal("1.00")}
    reasons = {r.line_no - 1: r.reason for r in malformed_line_quarantine(lines).collect()}
    assert reasons == {2: "user_id", 3: "entry_time", 4: "field_count", 5: "field_count", 6: "price", 8: "exit_time"}
    counts = ingest_row_count(lines).collect()[0]
    assert (counts.lines, counts.headers, counts.blanks, counts.kept, counts.malformed) == (15, 1, 0, 8, 6)


def test_null_text_setting_accepts_null_fields(spark):
    lines = lines_frame(spark, DIRTY)
    kept = csv_drop_malformed(lines, null_text="NULL")
    assert kept.count() == 9
    row = kept.where("transaction_id = 8").collect()[0]
    assert row.exit_time is None and row.price is None


def test_csv_cleaning_rules(spark):
    # Made up for the test: a byte-order mark, carriage returns, quotes, blanks and a repeated header.
    text = "\n".join(
        [
            "﻿" + HEADER + "\r",
            "1,5,1,1,\"Payment Completed\",2023-10-02T10:00:00.5+02:00,2023-10-02T11:00:00Z,2.675\r",
            "",
            HEADER,
            "2,5,1,1,Payment Completed,2023-10-02T10:00:00Z,,-1.005",
            "3,5,١٢٣,1,Payment Completed,2023-10-02T10:00:00Z,,1",
            "4,5,1,1,Payment Completed,2023-02-30T10:00:00Z,,1",
            "5,5,1,1,Payment Completed,2023-10-02T24:00:00Z,,1",
            "6,5, 1,1,Payment Completed,2023-10-02T10:00:00Z,,1",
            "7,5,+1,1,Payment Completed,2023-10-02T10:00:00Z,,1",
            "8,5,1,1,Payment Completed,2023-10-02T10:00:00Z,,.5",
            "99999999999999999999,5,1,1,Payment Completed,2023-10-02T10:00:00Z,,1",
        ]
    )
    lines = lines_frame(spark, text)
    counts = ingest_row_count(lines).collect()[0]
    assert (counts.headers, counts.blanks, counts.kept, counts.malformed) == (2, 1, 2, 7)
    kept = {r.transaction_id: r for r in csv_drop_malformed(lines).collect()}
    assert kept[1].payment_status == "Payment Completed"
    assert kept[1].price == Decimal("2.68")
    assert str(kept[1].entry_local) == "2023-10-02 10:00:00.500000"
    assert str(kept[1].entry_time) == "2023-10-02 08:00:00.500000"
    assert kept[2].price == Decimal("-1.01")


def test_week_53_survives_and_weeks_fill(spark):
    rows = spark.createDataFrame(
        [(1, 53, 1, 500), (1, 2, 1, 100), (2, 5, 3, 0)], "site_id long, week_year int, iso_day int, cents long"
    )
    weekly = zero_fill_weeks(weekly_cents(rows))
    per_site = {r.site_id: r["count"] for r in weekly.groupBy("site_id").count().collect()}
    assert per_site == {1: 53, 2: 52}
    changes = week_over_week(weekly)
    assert changes.where("site_id = 1 AND week_year = 53").collect()[0].total == Decimal("5.00")
    assert changes.where("week_year = 1").count() == 0
    assert changes.agg(F.max("week_year")).collect()[0][0] == 53
