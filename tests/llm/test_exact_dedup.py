"""Exact deduplication against a dictionary of texts, over one load and over several."""

import hashlib
import random

import numpy as np
import pytest

from parkledger.llm.exact_dedup import extended_history, find_repeats, perfect_hash, repeats_report, slots_of

SCHEMA = "doc_id long, text string, shard int, digest string, rows long"


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "clash", 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    texts = [f"text {n}" for n in range(2000)] + ["", None, "é" * 100_000, "é", "é", "A", "a", "a "]
    texts += ["hot"] * 4000 + pick.choices(texts, k=700)
    pick.shuffle(texts)
    return list(enumerate(texts)) + [(None, "hot"), (None, "only without id")]


def test_report_equals_brute_force(spark, rows):
    last, many = {}, {}
    for i, text in rows:
        last[digest(text)] = max(last.get(digest(text), -1), -1 if i is None else i)
        many[digest(text)] = many.get(digest(text), 0) + 1
    expected = []
    for i, text in rows:
        d, keep = digest(text), last[digest(text)]
        expected.append((i, None if keep < 0 else keep, many[d], i == (None if keep < 0 else keep), d))
    found = repeats_report(spark, frame(spark, rows))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_one_of_repeated_rows_stays(spark):
    found = repeats_report(spark, frame(spark, [(1, "x"), (7, "x"), (7, "x"), (7, "x")])).collect()
    assert [r["keep_id"] for r in found] == [7] * 4
    assert sorted((r["doc_id"], r["kept"]) for r in found) == [(1, False), (7, False), (7, False), (7, True)]


def test_earlier_loads_keep_their_rows(spark, scratch):
    history = None
    loads = [[(1, "a"), (2, "b"), (3, "a")], [(10, "a"), (11, "c"), (12, "c")], [(0, "c"), (5, "b"), (6, "d")]]
    results = []
    for nth, load in enumerate(loads):
        found = find_repeats(spark, frame(spark, load), history)
        results.append({r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()})
        extended_history(found, history).write.parquet(f"{scratch}/{nth}")
        history = spark.read.parquet(f"{scratch}/{nth}")
    assert results[0] == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True)}
    assert results[1] == {10: (3, 3, False), 11: (12, 2, False), 12: (12, 2, True)}
    assert results[2] == {0: (12, 3, False), 5: (2, 2, False), 6: (6, 1, True)}


def test_slots_are_dense_and_unique():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    words[:2500, 1:] = 0  # digests that differ in one part only
    sizes, bits = perfect_hash(words)
    assert sorted(slots_of(words, sizes, bits)) == list(range(5000))


def test_no_documents(spark):
    assert repeats_report(spark, frame(spark, [])).count() == 0
