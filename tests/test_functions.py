"""Column expressions: money rounding, text, calendar and labels."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from parkledger.functions.calendar import iso_day, iso_week, iso_year, week_range_label
from parkledger.functions.clocks import offset_wall, utc_wall, zone_wall
from parkledger.functions.money import from_cents, money_text, price_cents, signed_dollars, to_money


def test_prices_round_half_away_from_zero_from_shortest_text(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (0.005,), (-2.675,), (9.88,), (None,)], "p double")
    got = [r[0] for r in df.select(to_money(F.col("p"))).collect()]
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("0.01"), Decimal("-2.68"), Decimal("9.88"), None]
    cents = [r[0] for r in df.select(price_cents(F.col("p"))).collect()]
    assert cents == [268, 101, 1, -268, 988, 0]


def test_money_text_and_signs(spark):
    df = spark.createDataFrame([(12345678.9,), (-5.0,), (0.0,), (50.0,)], "p double")
    out = df.select(money_text(to_money(F.col("p"))).alias("t"), signed_dollars(to_money(F.col("p"))).alias("s"))
    assert [tuple(r) for r in out.collect()] == [
        ("12345678.90", "+$12345678.90"),
        ("-5.00", "-$5.00"),
        ("0.00", "$0.00"),
        ("50.00", "+$50.00"),
    ]
    assert spark.range(1).select(from_cents(F.lit(-12345))).collect()[0][0] == Decimal("-123.45")


def test_iso_calendar_edges(spark):
    days = [datetime.datetime(2021, 1, 1, 12), datetime.datetime(2024, 12, 30, 12), datetime.datetime(2023, 1, 1, 12)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp")
    wall = utc_wall(F.col("t"))
    got = [tuple(r) for r in df.select(iso_week(wall), iso_day(wall), iso_year(wall)).collect()]
    assert got == [(53, 5, 2020), (1, 1, 2025), (52, 7, 2022)]


def test_clocks_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2023, 10, 2, 6, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(
            utc_wall(F.col("t")).cast("string"),
            offset_wall(F.col("t"), F.lit(-420)).cast("string"),
            zone_wall(F.col("t"), F.lit("America/Los_Angeles")).cast("string"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2023-10-02 06:30:00", "2023-10-01 23:30:00", "2023-10-01 23:30:00")


def test_week_range_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (39,), (53,)], "w int")
    assert [r[0] for r in df.select(week_range_label(F.col("w"))).collect()] == ["1", "1-2", "9-10", "38-39", "52-53"]
    assert df.select(week_range_label(F.col("w"), "->")).collect()[3][0] == "38->39"


def test_written_times_ignore_a_daylight_saving_session_zone(spark):
    from parkledger.functions.clocks import wall_instant

    # 2023-03-12 02:18:20 UTC is inside New York's spring-forward gap when read as a local clock.
    df = spark.createDataFrame([("2023-03-11 19:18:20.25", -420), ("2023-03-12 02:18:20", 0)], "w string, o int")
    expr = wall_instant(F.col("w").cast("timestamp_ntz"), F.col("o"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(F.unix_micros(expr)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == [1678587500250000, 1678587500000000]


def test_text_sources_conform_without_failing(spark):
    from parkledger.sources.conform import conform_visits

    # Made up for the test: a text-typed source with one bad id and one bad time.
    rows = [("1", "7", "1", "1", "Payment Completed", "2023-10-02T10:00:00Z", "", "2.675", "-300"),
            ("x", "7", "1", "1", "Payment Completed", "not a time", None, "5", "0")]
    source = spark.createDataFrame(
        rows, "transaction_id string, site_id string, user_id string, vehicle_id string, payment_status string, "
        "entry_time string, exit_time string, price string, utc_offset_min string")
    got = conform_visits(source).collect()
    assert got[0].transaction_id == 1 and got[0].price == Decimal("2.68") and got[0].exit_time is None
    assert got[1].transaction_id is None and got[1].entry_time is None and got[1].price == Decimal("5.00")


def test_money_text_matches_python_formatting_on_random_amounts(spark):
    import random

    rng = random.Random(3)
    amounts = [rng.randint(-10**12, 10**12) for _ in range(2000)] + [0, 1, -1, 99, -99, 10**15, -(10**15)]
    df = spark.createDataFrame([(c,) for c in amounts], "c long")
    got = df.select("c", money_text(from_cents(F.col("c"))).alias("t"), signed_dollars(from_cents(F.col("c"))).alias("s"))
    for row in got.collect():
        value = Decimal(row.c) / 100
        text = f"{value:.2f}"
        sign = "+" if value > 0 else "-" if value < 0 else ""
        assert row.t == text
        assert row.s == f"{sign}${abs(value):.2f}"
