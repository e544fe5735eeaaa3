"""The corpus operators against brute force on small made-up texts, odd rows included."""

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from parkledger.llm import decontaminate, line_dedup, near_dedup, packing, quality_rules, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: The last columns clash with names that the operators might use.
SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, text_hash string, removed string, _id int"


def made_up_texts(seed):
    """Texts with shared lines, near copies, copies, a null, empty ones, a long one and repeated rows."""
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ba", "do", "é", "lu", "K", "#", "9") for b in ("n", "ra", "Te", "ß", ",")]
    lines = [" ".join(pick.choices(words, k=pick.choice((1, 3, 12, 60)))) for _ in range(40)]
    texts = ["\n".join(pick.choices(lines, k=pick.randint(1, 6))) for _ in range(60)]
    for _ in range(30):
        near = pick.choice(texts[:60]).split(" ")
        near[pick.randrange(len(near))] = pick.choice(words)
        texts.append(" ".join(near))
    texts += [texts[0], texts[0], None, "", " \n\t ", "one", "one two three", "x " * 3000, "a\n\n" * 50, "ab" * 5000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, texts[3]), (5, texts[6]), (None, texts[7]), (None, "only here " * 20)]
    pick.shuffle(rows)
    return rows


@pytest.fixture(params=[1, 2])
def rows(request):
    return made_up_texts(request.param)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", 0, "a", "b", "c", 1) for i, t in rows], SCHEMA).repartition(3)


def same(found, expected):
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected)


def test_quality_report(spark, rows):
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = list(zip(*(words[k:] for k in range(5))))
        counts = collections.Counter(runs)
        repeated = {k for at, run in enumerate(runs) if counts[run] > 1 for k in range(at, at + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        numbers = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))
        expected.append((i, *numbers, len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    report = quality_rules.quality_report(frame(spark, rows))
    same(report.drop("kept"), expected)
    assert not report.where("base_failed and kept").count()
    passing = quality_rules.passing_documents(frame(spark, rows))
    assert passing.columns == frame(spark, rows).columns
    assert passing.count() == report.where("kept").count()


def test_order_of_rules_does_not_change_the_verdict():
    texts = [t or "" for _, t in made_up_texts(3)]
    data = [t.encode() for t in texts]
    both = quality_rules.Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    orders = [list(quality_rules.RULES), list(quality_rules.RULES)[::-1]]
    kept = [quality_rules.cascade(quality_rules.Measures(both), order) for order in orders]
    assert (kept[0] == kept[1]).all()


def similar_groups(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append(set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicate_groups(spark, rows):
    sets, group = similar_groups(rows)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = [(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group)]
    same(near_dedup.near_duplicate_groups(spark, frame(spark, rows)), expected)
    left = near_dedup.without_near_duplicates(spark, frame(spark, rows))
    assert left.columns == frame(spark, rows).columns
    with_words = {g for s, g in zip(sets, group) if s}
    assert left.where(r"text rlike '[^\\x20\\x09-\\x0D]'").count() == len(with_words)


def test_repeated_lines(spark, rows):
    places, texts = collections.defaultdict(set), {}
    for i, text in rows:
        if text is not None:
            texts[(i is not None, i or 0, text)] = text.split("\n")
    for key, lines in texts.items():
        full = [(n, line, len(WORD.findall(line))) for n, line in enumerate(lines) if WORD.search(line)]
        for a in range(len(full)):
            for b in range(a, len(full)):
                if sum(n for _, _, n in full[a : b + 1]) >= 50:
                    places[tuple(line for _, line, _ in full[a : b + 1])].add((key, full[a][0], full[b][0]))
    gone = collections.defaultdict(set)
    for found in places.values():
        # Texts of one id have no order that matters here: only which document keeps its copy.
        first = min(found, key=lambda p: (p[0][:2], p[1]))
        for key, a, b in found - {first}:
            gone[key].update(n for n in range(a, b + 1) if key != first[0] or n > first[2])
    expected = []
    for i, text in rows:
        lines, removed = (text or "").split("\n"), gone[(i is not None, i or 0, text)]
        left = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        expected.append((i, 0 if text is None else len(lines), len(removed), hashlib.sha256(left.encode()).hexdigest()))
    same(line_dedup.line_dedup_report(frame(spark, rows)), expected)
    assert line_dedup.without_repeated_lines(frame(spark, rows)).columns == frame(spark, rows).columns


def test_first_of_overlapping_copies_stays(spark):
    line = "one two three four five six seven eight nine ten"
    lines = [f"{n} {line}" for n in "ab"]
    texts = [(1, "\n".join([line] * 8)), (2, "\n".join(lines * 5)), (3, "\n".join([line] * 5))]
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(frame(spark, texts)).collect()}
    assert left == {1: "\n".join([line] * 5), 2: "\n".join((lines * 5)[:5]), 3: ""}


def test_contamination(spark, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    shared = next(t for _, t in rows if t and len(t) > 400)
    items = [(1, shared[50:250]), (2, "ONE two"), (3, None), (4, ""), (5, "ban baéra lun kte 9ß"), (5, "x x x x x x x"), (6, "one")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for a in range(len(words) - size + 1) if words else ():
            windows[tuple(words[a : a + size])].add(str(item))
    expected = []
    for i, text in rows:
        words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[a : a + size])):
                    hit.update(range(a, a + size))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((i, len(words), len(hit), len(found), digest, bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    same(decontaminate.contamination_report(frame(spark, rows), benchmark), expected)
    clean = decontaminate.clean_documents(frame(spark, rows), benchmark)
    assert clean.count() == sum(not e[-1] for e in expected)


def test_repeated_strings(spark, rows):
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, text in texts:
        for a in range(len(text) - 49):
            least[text[a : a + 50]] = min(i, least.get(text[a : a + 50], i))
    expected = []
    for (i, _), (order, text) in zip(rows, texts):
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if least[text[a : a + 50]] < order:
                gone[a : a + 50] = b"1" * 50
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = len(re.findall(b"1+", bytes(gone)))
        expected.append((i, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest()))
    same(substring_dedup.substring_report(spark, frame(spark, rows)), expected)


def test_only_contexts_that_can_share_strings_are_sorted(monkeypatch):
    # Made up for the test: random bytes around one common anchor of 16 bytes.
    pick = np.random.default_rng(1)
    contexts = [pick.integers(0, 256, 84, np.uint8) for _ in range(40)]
    for context in contexts:
        context[34:50] = 7
    contexts[5][20:70] = contexts[3][20:70]
    n, sorted_sizes = len(contexts), []
    columns = {
        "sizes": np.full(n, 84, np.uint8),
        "before": np.full(n, 34, np.uint8),
        "ids": np.arange(n),
        "keys": np.arange(n, dtype=np.uint64),
        "anchors": np.ones(n, np.uint32),
        "text": np.concatenate(contexts),
    }
    table = pa.table({"block": [0], "bucket": [0]} | {name: [c.tobytes()] for name, c in columns.items()})
    sort = substring_dedup.suffix_array
    monkeypatch.setattr(substring_dedup, "suffix_array", lambda text: sorted_sizes.append(len(text)) or sort(text))
    answers = np.frombuffer(substring_dedup.resolve_contexts(table)["answers"][0].as_py(), np.uint64)
    assert sorted_sizes == [2 * 84]
    assert answers.tolist() == [1 << 20 if i == 5 else 0 for i in range(n)]


def test_packing_round_trip(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(spark, frame(spark, rows), room=100, with_ids=True)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.sequence_ids(packed).collect()}
    assert max(map(len, sequences.values())) <= 100
    assert len(sequences) <= 1.05 * sum(map(len, sequences.values())) / 100 + 1
    documents = collections.defaultdict(list)
    for r in packed.collect():
        ids = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()) and (r["piece"] == 0 or r["length"] == 100)
        documents[r["doc_id"]].append((r["start"], ids))
    once = [(i, t) for i, t in rows if [j for j, _ in rows].count(i) == 1]
    for i, text in once:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert sum((ids for _, ids in sorted(documents[i])), []) == expected


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).where("doc_id = 0")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for found in (
        quality_rules.quality_report(docs), quality_rules.passing_documents(docs),
        near_dedup.near_duplicate_groups(spark, docs), near_dedup.without_near_duplicates(spark, docs),
        line_dedup.line_dedup_report(docs), decontaminate.contamination_report(docs, benchmark),
        substring_dedup.substring_report(spark, docs), packing.pack_documents(spark, docs),
    ):
        assert found.count() == 0


def test_rules_that_reject_more_for_their_time_come_first(monkeypatch):
    def slow(measures):
        time.sleep(0.01)
        return np.ones(len(measures.texts), bool)

    rules = {"slow": slow, "never": lambda m: np.zeros(len(m.texts), bool), "all": lambda m: np.ones(len(m.texts), bool)}
    monkeypatch.setattr(quality_rules, "RULES", rules)
    texts = quality_rules.Texts(np.full(4000, 97, np.uint8), np.arange(4001))
    assert quality_rules.rule_order(texts)[0] == "all"


def test_quality_rules_move_no_texts(spark, rows):
    for table in (quality_rules.quality_report(frame(spark, rows)), quality_rules.passing_documents(frame(spark, rows))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
