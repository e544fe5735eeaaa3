"""Change-feed merge and schema rules against brute-force answers on small rows."""

import datetime
import itertools
import random

from parkledger.operators.merge import visit_upsert_merge
from parkledger.operators.validation import duplicate_transactions, schema_validation, validation_summary
from parkledger.schema import VISIT_UPDATES_SCHEMA

from .helpers import visits_frame

T0 = datetime.datetime(2024, 1, 1)


def _t(hours):
    return T0 + datetime.timedelta(hours=hours)


def _brute_force_merge(base, updates):
    candidates = {}
    for row in base:
        candidates.setdefault(row[0], []).append(((row[9], 0, -1), False, row[1:9], row[9], "base"))
    for u in updates:
        uid, tid, op = u[0], u[1], u[2]
        candidates.setdefault(tid, []).append(((u[11], 1, uid), op == "delete", u[3:11], u[11], "update"))
    out = {}
    for tid, cands in candidates.items():
        key, deleted, values, version_at, source = max(cands, key=lambda c: c[0])
        if not deleted:
            out[tid] = (tid, *values, version_at, source)
    return sorted(out.values())


def test_merge_matches_brute_force(spark):
    # Made up for the test: visits with copies, and changes with ties, deletes and late arrivals.
    rng = random.Random(7)
    base, updates = [], []
    for tid in range(1, 41):
        loaded = rng.randint(0, 5)
        base.append((tid, tid % 4, 10, 100, "Payment Completed", _t(0), None, None, -300, _t(loaded)))
        if tid % 5 == 0:  # an exact copy of the row
            base.append(base[-1])
    uid = 1000
    for tid in itertools.chain(range(1, 41), range(90, 95)):
        for _ in range(rng.randint(0, 3)):
            uid += rng.choice([1, 2])
            when = _t(rng.randint(0, 6))
            if rng.random() < 0.2:
                updates.append((uid, tid, "delete", None, None, None, None, None, None, None, None, when))
            else:
                price = float(rng.randint(1, 3000)) / 100
                updates.append((uid, tid, "upsert", tid % 4, 10, 100, "Payment Completed", _t(0), _t(1), price, -300, when))
    updates += updates[:3]  # exact copies of changes
    rng.shuffle(updates)
    merged = visit_upsert_merge(visits_frame(spark, base), spark.createDataFrame(updates, VISIT_UPDATES_SCHEMA))
    got = sorted(tuple(r) for r in merged.collect())
    assert got == _brute_force_merge(base, updates)


def test_schema_rules_and_summary(spark):
    # Made up for the test: one row per rule, plus a clean row and an exact copy.
    rows = [
        (1, 1, 1, 1, "Payment Completed", _t(0), _t(1), 5.0, 0, _t(2)),
        (2, None, 1, 1, "Payment Completed", _t(0), _t(1), 5.0, 0, _t(2)),
        (3, 1, 1, 1, "Refunded", _t(0), _t(1), 5.0, 0, _t(2)),
        (4, 1, 1, 1, "PAYMENT FOREGONE", _t(0), None, 5.0, 0, _t(2)),
        (5, 1, 1, 1, "Payment Completed", _t(0), _t(1), 5.0, 0, _t(2)),
        (5, 1, 1, 1, "Payment Completed", _t(0), _t(1), 5.0, 0, _t(2)),
        (6, 1, 1, 1, None, _t(0), _t(1), None, 0, _t(2)),
    ]
    visits = visits_frame(spark, rows)
    got = {(r.transaction_id, tuple(r.violations), r.set_aside) for r in schema_validation(visits).collect()}
    assert got == {
        (1, (), False),
        (2, ("missing_required",), True),
        (3, ("unknown_status",), False),
        (4, ("price_without_exit",), False),
        (5, ("duplicate_id",), False),
        (6, ("missing_required",), True),
    }
    summary = {r.rule: r.violating_rows for r in validation_summary(visits).collect()}
    assert summary == {
        "missing_required": 2,
        "unknown_status": 1,
        "duplicate_id": 2,
        "price_without_exit": 1,
        "rows_read": 7,
    }
    dups = duplicate_transactions(visits).collect()
    assert [(r.transaction_id, r.rows, r.versions) for r in dups] == [(5, 2, 1)]


def test_reapplying_the_same_changes_leaves_the_merge_unchanged(spark, data_root):
    from parkledger.operators.merge import as_visits
    from parkledger.sources.tables import read_table

    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    updates = read_table(spark, f"{data_root}/sf0.001", "visit_updates")
    once = visit_upsert_merge(visits, updates)
    twice = visit_upsert_merge(as_visits(once), updates)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
