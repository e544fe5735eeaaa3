"""Importance resampling against a plain count of every n-gram."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from parkledger.llm import importance_resampling as sampling

SCHEMA = "doc_id long, text string, weight string, place long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA).repartition(4)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), words + [" ".join(pair) for pair in zip(words, words[1:])]


def expected(rows, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s = collections.Counter(bucket(f) for _, text in rows for f in features(text)[1])
    t = collections.Counter(bucket(f) for _, text in target for f in features(text)[1])
    out = []
    for i, text in rows:
        n, own = features(text)
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
            for b in map(bucket, own)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    order = sorted((-r[3], -1 if r[0] is None else r[0], k) for k, r in enumerate(out) if r[4] >= 20)
    ranks = {k: rank for rank, (_, _, k) in enumerate(order[: 25 * len(order) // 100], 1)}
    return [(*r[:4], ranks.get(k)) for k, r in enumerate(out)]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    words = ["Alpha", "beta", "é", "Über", "x1", "9", "漢字", "-", "a_b", "w" * 40, "İ", "the", "the", "of"]
    texts = [" ".join(pick.choices(words, k=pick.choice((3, 25, 60)))) for _ in range(120)]
    texts += [None, "", " .,\n", "one", "z" * 300_000, "Lone", "same words here " * 9, "same words here " * 9, "a b " * 90_000]
    return list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (None, texts[5]), (None, None)]


def test_draw_equals_brute_force(spark, rows):
    target = [(0, "beta the Über of the x1"), (1, None), (2, "漢字 alpha " * 30)]
    found = sampling.resample(spark, frame(spark, rows), frame(spark, target))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows, target), key=repr)


def test_without_documents_or_target(spark, rows):
    nothing = frame(spark, [])
    assert sampling.resample(spark, nothing, nothing).count() == 0
    found = sampling.resample(spark, frame(spark, rows), nothing)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows, []), key=repr)


def test_hashes_are_those_of_the_library():
    data = np.random.default_rng(2).integers(0, 256, 5000, dtype=np.uint8)
    begin = np.arange(0, 4000, 7)
    end = begin + np.arange(len(begin)) % 45
    wanted = [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(begin, end)]
    assert sampling.xxhash64(data, begin, end).tolist() == wanted


def test_equal_keys_with_other_bytes_get_other_slots(monkeypatch):
    monkeypatch.setattr(sampling, "xxhash64", lambda data, begin, end: np.full(len(begin), 5, np.uint64))
    text = b"aa bb aa cccccccccc ccccccccdc aa" + b" " * 8
    begin, end = np.array([0, 3, 6, 9, 20, 31]), np.array([2, 5, 8, 19, 30, 33])
    buckets, counts, slot = sampling.intern(np.frombuffer(text, np.uint8), begin, end)
    assert slot[0] == slot[2] == slot[5] and len(set(slot)) == 4 and counts[slot[0]] == 3
    assert buckets[slot[3]] == zlib.crc32(b"cccccccccc") % 10000
