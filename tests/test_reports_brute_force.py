"""Reports A-D against a plain-Python computation on random visits with odd rows."""

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal

from parkledger.plans.reports import reports_from_visits

from .helpers import visits_frame

STATUSES = ["Payment Completed", "PAYMENT COMPLETED", "payment completed", "Payment Completed ",
            "Payment Completed", "Payment Foregone", "Payment Not Required", "Refunded", None]
# Made up for the test: instants near year ends, daylight-saving changes and ordinary days.
DAYS = [datetime.datetime(2020, 12, 31, 23, 30), datetime.datetime(2021, 1, 1, 0, 15), datetime.datetime(2021, 1, 3, 12),
        datetime.datetime(2021, 1, 4, 1), datetime.datetime(2023, 3, 12, 2, 30), datetime.datetime(2023, 11, 5, 1, 30),
        datetime.datetime(2024, 12, 29, 23, 59), datetime.datetime(2024, 12, 30, 0, 1), datetime.datetime(2022, 6, 18, 9),
        datetime.datetime(2022, 6, 19, 22), datetime.datetime(2026, 1, 1, 8)]
PRICES = [None, 0.0, 2.675, 1.005, 9.88, -3.5, 98189.73, 0.004, 12.345, 100.0]


def _cents(price):
    if price is None:
        return 0
    return int((Decimal(repr(price)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100))


def _brute_force(rows, weekend=(6, 7)):
    eligible = [r for r in rows if all(v is not None for v in r[:6]) and r[4].lower() == "payment completed"]
    a, b, weekly = {}, {}, {}
    for r in eligible:
        site, when, cents = r[1], r[5], _cents(r[7])
        week, day = when.isocalendar()[1], when.isocalendar()[2]
        a[site] = a.get(site, 0) + cents
        if day in weekend:
            b[site] = b.get(site, 0) + cents
        weekly[(site, week)] = weekly.get((site, week), 0) + cents
    c = {}
    for site in a:
        for week in range(1, 53):
            c[(site, week)] = weekly.get((site, week), 0)
        if (site, 53) in weekly:
            c[(site, 53)] = weekly[(site, 53)]
    d = {}
    for (site, week), total in c.items():
        if week >= 2 and (site, week - 1) in c:
            d[(site, week)] = total - c[(site, week - 1)]
    return a, b, c, d


def _as_cents(value):
    return int(value * 100)


def test_reports_match_plain_python(spark):
    rng = random.Random(11)
    rows = []
    for tid in range(1, 600):
        site = rng.choice([1, 2, 3, 4711, None]) if rng.random() < 0.05 else rng.choice([1, 2, 3, 4711])
        when = rng.choice(DAYS) + datetime.timedelta(days=7 * rng.randint(0, 3))
        row = (
            tid if rng.random() > 0.02 else None,
            site,
            rng.choice([10, 11, None]) if rng.random() < 0.03 else 10,
            20,
            rng.choice(STATUSES),
            when,
            None,
            rng.choice(PRICES),
            -300,
            when,
        )
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # an exact copy counts again
    visits = visits_frame(spark, rows)
    built = reports_from_visits(visits)
    a, b, c, d = _brute_force(rows)
    assert {r.site_id: _as_cents(r.total) for r in built["A"].collect()} == a
    assert {r.site_id: _as_cents(r.total) for r in built["B"].collect()} == b
    assert {(r.site_id, r.week_year): _as_cents(r.total) for r in built["C"].collect()} == c
    got_d = {(r.site_id, r.week_year): (_as_cents(r.total), r.sign, r.week_range) for r in built["D"].collect()}
    expected_d = {
        k: (v, "+" if v > 0 else "-" if v < 0 else "", f"{k[1] - 1}-{k[1]}") for k, v in d.items()
    }
    assert got_d == expected_d
