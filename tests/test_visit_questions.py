"""Levels of revenue, follow-ups, price checks and retention on small tables, against plain searches."""

import datetime
import itertools
import random
from fractions import Fraction

import pytest

from parkledger.operators.follow_up import foregone_payment_follow_up
from parkledger.operators.levels import LEAST_WEEKS, LEVEL_COST, revenue_level_changes, split_levels
from parkledger.operators.price_checks import implausible_prices
from parkledger.operators.retention import account_retention_by_cohort

from .helpers import money, ts, visits_frame

DONE, FOREGONE = "Payment Completed", "PAYMENT FOREGONE"


def visit(number, entry, status=DONE, price=1.0, site=1, user=1, vehicle=1, minutes=None):
    leaves = None if minutes is None else ts(entry) + datetime.timedelta(minutes=minutes)
    return (number, site, user, vehicle, status, ts(entry), leaves, price, 0, ts(entry))


def cheapest_split(totals):
    """The best of all splits, each worked out in full."""
    weeks = len(totals)
    changes = [abs(b - a) for a, b in zip(totals, totals[1:])]
    price = LEVEL_COST * Fraction(sum(changes), max(len(changes), 1))
    ways = []
    for count in range(weeks):
        for inner in itertools.combinations(range(1, weeks), count):
            starts = [0, *inner]
            parts = list(zip(starts, [*inner, weeks]))
            if count and min(end - start for start, end in parts) < LEAST_WEEKS:
                continue
            levels = [sorted(totals[start:end])[(end - start - 1) // 2] for start, end in parts]
            distance = sum(abs(t - level) for (start, end), level in zip(parts, levels) for t in totals[start:end])
            ways.append((distance + price * len(parts), len(parts), starts, [(*p, v) for p, v in zip(parts, levels)]))
    return min(ways)[-1]


def test_levels_equal_the_best_of_all_splits():
    draw = random.Random(5)
    for _ in range(150):
        weeks = draw.randint(1, 13)
        step = draw.choice([0, 3, 40])
        totals = [draw.randint(-2, 4) + step * (week > weeks // 2) for week in range(weeks)]
        assert split_levels(totals) == cheapest_split(totals), totals


def test_a_lasting_rise_starts_a_new_level(spark):
    start = datetime.datetime(2024, 1, 3, 10)
    rows = [visit(w, (start + datetime.timedelta(weeks=w)).isoformat(), price=10.0 if w < 10 else 90.0) for w in range(20)]
    found = sorted(map(tuple, revenue_level_changes(visits_frame(spark, rows)).collect()))
    monday = datetime.date(2024, 1, 1)
    weeks = [monday + datetime.timedelta(weeks=w) for w in (0, 9, 10, 19)]
    assert found == [(1, weeks[0], weeks[1], money("10.00")), (1, weeks[2], weeks[3], money("90.00"))]
    assert revenue_level_changes(visits_frame(spark, [])).count() == 0


def test_follow_up_is_the_first_later_paid_visit(spark):
    rows = [
        visit(1, "2024-01-01T10:00:00", FOREGONE),
        visit(2, "2024-01-01T10:00:00"),  # enters at the same time, not later
        visit(9, "2024-01-01T12:00:00", site=3),
        visit(8, "2024-01-01T12:00:00", site=2),
        visit(3, "2024-01-01T13:00:00", FOREGONE, price=None),  # the next paid visit is weeks later
        visit(4, "2024-02-01T00:00:00"),
        visit(5, "2024-02-02T00:00:00", FOREGONE),
        visit(6, "2024-02-03T00:00:00", vehicle=2),
        visit(7, "2024-02-03T00:00:00", FOREGONE, vehicle=None),
    ]
    found = foregone_payment_follow_up(visits_frame(spark, rows)).collect()
    assert {r.transaction_id: (r.next_transaction_id, r.next_site_id) for r in found} == {1: (8, 2), 3: (4, 1), 5: (None, None)}


def test_prices_far_from_the_usual_one(spark):
    at = "2024-01-01T10:00:00"
    prices = [4.0, 4.0, 4.0, 20.0, 20.01, 0.8, 0.79]
    rows = [visit(n, at, price=p, minutes=60) for n, p in enumerate(prices)]
    rows += [visit(10, at, price=500.0, minutes=61), visit(11, at, price=500.0), visit(12, at, price=None, minutes=60)]
    found = {tuple(r)[0]: tuple(r)[2:] for r in implausible_prices(visits_frame(spark, rows)).collect()}
    assert found == {4: (1, money("20.01"), money("4.00"), 7), 6: (1, money("0.79"), money("4.00"), 7)}


def test_accounts_that_come_back(spark):
    rows = [
        visit(1, "2024-01-31T23:59:59", user=1, price=2.0),
        visit(2, "2024-01-05T10:00:00", FOREGONE, user=2),
        visit(3, "2024-03-01T00:00:00", user=1, price=3.0),
        visit(4, "2024-03-02T00:00:00", user=1, price=None),
        visit(5, "2024-03-02T00:00:00", user=3, price=7.0),
        visit(6, "2024-03-02T00:00:00", user=None, price=9.0),
    ]
    found = sorted(map(tuple, account_retention_by_cohort(visits_frame(spark, rows)).collect()))
    january, march = datetime.date(2024, 1, 1), datetime.date(2024, 3, 1)
    expected = [(january, january, 2, 2, "2.00"), (january, march, 2, 1, "3.00"), (march, march, 1, 1, "7.00")]
    assert found == [(*row[:4], money(row[4])) for row in expected]


@pytest.mark.parametrize("question", [foregone_payment_follow_up, implausible_prices, account_retention_by_cohort])
def test_empty_table(spark, question):
    assert question(visits_frame(spark, [])).count() == 0
