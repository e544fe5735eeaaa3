"""Approximate aggregates stay within their stated bounds, checked by brute force."""

import math

import pytest
from parkledger.operators.eligibility import eligible_visits
from parkledger.sources.tables import read_table


@pytest.fixture(scope="module")
def visits(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "visits")


def test_visit_duration_by_site_against_brute_force(visits):
    from parkledger.operators.rollups import visit_duration_by_site

    stats = {}
    rows = eligible_visits(visits).where("exit_time IS NOT NULL").select("site_id", "entry_time", "exit_time")
    for r in rows.collect():
        seconds = (r.exit_time - r.entry_time).total_seconds()
        stats.setdefault(r.site_id, []).append(seconds)
    got = visit_duration_by_site(visits).collect()
    assert {r.site_id for r in got} == set(stats)
    for r in got:
        values = stats[r.site_id]
        valid = sorted(v / 60.0 for v in values if v >= 0)
        assert r.exited == len(values)
        assert r.exit_before_entry == len(values) - len(valid)
        if not valid:
            assert r.median_minutes is None
            continue
        assert abs(r.avg_minutes - sum(valid) / len(valid)) < 1e-6
        middle = math.ceil(len(valid) / 2)
        slack = max(1, int(0.01 * len(valid)))
        positions = [i + 1 for i, v in enumerate(valid) if abs(v - r.median_minutes) < 1e-9]
        assert positions and min(abs(p - middle) for p in positions) <= slack
