"""Conversation repair against brute force over all short lists of edits; all turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from parkledger.llm.conversation_repair import PIECE_TURNS, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, piece string, symbols int"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and repaired lines by a search over edits, cheapest and then least first."""
    marks = faults(turns)
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(lines)
        options = [("I", 3, role, f"{role}:", at) for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            options.append(("D", 4, "", None, at + 1))
            if marks[at] not in ("blank", "duplicate"):
                late = 3 * (marks[at] == "truncated")
                options.append(("K", late, role or "-", f"{role}:{text}", at + 1))
                options += [("R", 3 + late, r, f"{r}:{text}", at + 1) for r in ("user", "assistant")]
        for edit, more, role, line, after in options:
            new = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, edits + edit, after, new, lines + ((line,) if line is not None else ())))


def expected(conversation, rows):
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))
    numbers = {t for t, _, _ in turns if t is not None}
    marks, initials = faults(turns), [r[:1] for _, r, _ in turns]
    cost, edits, text = cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = (marks.count(m) for m in ("blank", "duplicate", "truncated"))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return conversation, gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def frame(spark, conversations):
    rows = [(c, *turn, "clash", 1) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \t", None, "é.", "more", "ok.", "so?", "then.", "a", "b"]
    found = {c: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 7))] for c in range(150)}
    found[None] = [(1, "user", "Hello."), (2, "assistant", "Hi.")]
    found[1000] = [(7, "user", "Hello."), (7, "user", "Hello."), (None, None, None)]
    return found


def test_report_equals_brute_force(spark, conversations):
    turns = frame(spark, conversations)
    found = sorted(map(tuple, repair_report(spark, turns).collect()), key=repr)
    assert found == sorted((expected(c, rows) for c, rows in conversations.items()), key=repr)


def test_repaired_turns_are_what_the_report_hashes(spark, conversations):
    turns = frame(spark, conversations)
    lines = {}
    for row in sorted(repaired_turns(spark, turns).collect(), key=lambda r: r["nth"]):
        lines.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    for row in repair_report(spark, turns).collect():
        text = "\n".join(lines.get(row["conv_id"], []))
        assert hashlib.sha256(text.encode()).hexdigest() == row["repaired_sha256"]


def test_long_conversations_cross_pieces(spark):
    n = 3 * PIECE_TURNS + 5
    same_role = [(i, "user", f"Turn {i}.") for i in range(n)]
    good = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(n - 1)]
    found = {r["conv_id"]: r for r in repair_report(spark, frame(spark, {1: same_role, 2: good})).collect()}
    assert (found[2]["cost"], found[2]["audit"]) == (0, "K" * (n - 1))
    # Every second turn becomes the assistant's, at 3 each; one turn too many is answered by an empty one.
    assert found[1]["cost"] == 3 * (n // 2) + 3
    assert found[1]["illegal"] == n - 1


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_report(spark, nothing).count() == 0
    assert repaired_turns(spark, nothing).count() == 0
    wanted = spark.createDataFrame([(4, 0, "user", "Lost.", "", 0), (4, 1, "user", "Lost.", "", 0)], SCHEMA)
    rows = repair_report(spark, nothing, wanted).collect()
    assert [tuple(r) for r in rows] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
