"""Repairing the role structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Four edits lead there, named by their initials: Keep a turn (cost 0), Rerole it to user or assistant
(3), Delete it (4) and Insert an empty turn (3). Blank turns and repeated ones must
go. A turn whose last character ends no sentence is truncated and costs 3 more unless it is deleted. Of
the cheapest lists of edits, the one with the least initials in ASCII order is taken.

1. A turn becomes a symbol: its role's initial and its fault. Equal neighbours are a run.
2. What the turns ahead cost from each of four states (nothing yet, after system, user or assistant)
   follows from the end of a conversation to its start. A run is a power of one min-plus matrix, so its
   cached binary powers take one step for each bit of its length.
3. From the start to the end, the choices that reach these costs are read off; equal halves of a run are
   unrolled once.

Conversations are worked through in pieces of ``PIECE_TURNS`` turns, which bounds the memory of a task
however long one is. Only turns of one conversation that must meet in order do meet in one task.

Turns are ordered by number, those without one first; equal numbers by role and text. Null roles and
texts count as one space, so a null text is blank and a null role must be changed. Turns without a
``conv_id`` are one conversation. An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parkledger.plans.storage import run_folder

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
PIECE_TURNS = 1024
BATCH_CHARS = 1 << 24

#: The state after keeping a turn with this initial, from each state (None: not allowed there).
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The state after a turn of the role that must follow each state.
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
#: Inserted turns that complete a conversation from each state, and their costs.
_CLOSING = ("", "II", "I", "")
AT_END = tuple(INSERT * len(edits) for edits in _CLOSING)
_NEVER = 1 << 60
#: The symbol of blank and repeated turns. Others are s, u, a or o (any other role), in upper case if truncated.
MUST_GO = "x"

Costs = tuple[int, ...]


def edits_of(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost and the state after it."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        more = TRUNCATED if symbol.isupper() else 0
        kept = _KEPT.get(symbol.lower(), (None,) * 4)[state]
        if kept is not None:
            yield "K", more, kept
        yield "R", REROLE + more, _NEXT[state]


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """The least costs from state to state over ``2**power`` turns with one symbol, inserted turns included."""
    states = range(len(_NEXT))
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in states) for t in states) for s in states)
    rows = []
    for state in states:
        row, spent = [_NEVER] * len(_NEXT), 0
        for _ in states:
            for _, cost, after in edits_of(symbol, state):
                row[after] = min(row[after], spent + cost)
            state, spent = _NEXT[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def ahead(symbol: str, power: int, costs: Costs) -> Costs:
    """Costs before ``2**power`` equal turns, from those after them."""
    return tuple(min(step + later for step, later in zip(row, costs)) for row in transition(symbol, power))


def blocks(symbols: str) -> list[tuple[str, int]]:
    """Runs of equal symbols, cut into lengths that are powers of two: symbol and exponent."""
    found = []
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        found += [(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    return found


@lru_cache(maxsize=100_000)
def _unrolled(symbol: str, power: int, state: int, costs: Costs) -> tuple[str, int]:
    if power:
        first, state = unroll(symbol, power - 1, state, ahead(symbol, power - 1, costs))
        second, state = unroll(symbol, power - 1, state, costs)
        return first + second, state
    best, edits = ahead(symbol, 0, costs), ""
    while True:
        options = [(e, after) for e, cost, after in edits_of(symbol, state) if cost + costs[after] == best[state]]
        if INSERT + best[_NEXT[state]] == best[state]:
            options.append(("I", _NEXT[state]))
        edit, state = min(options)
        edits += edit
        if edit != "I":
            return edits, state


def unroll(symbol: str, power: int, state: int, costs: Costs) -> tuple[str, int]:
    """The edits of ``2**power`` equal turns from ``state``, and the state after them. Only differences of costs matter."""
    least = min(costs)
    return _unrolled(symbol, power, state, tuple(c - least for c in costs))


def piece_edits(symbols: str, state: int, costs: Costs) -> tuple[str, int]:
    """The edits of a piece of a conversation from ``state``, given the costs after it; and the state after it."""
    parts, after = blocks(symbols), [costs]
    for symbol, power in reversed(parts):
        after.append(ahead(symbol, power, after[-1]))
    edits = []
    for (symbol, power), later in zip(parts, after[-2::-1]):
        done, state = unroll(symbol, power, state, later)
        edits.append(done)
    return "".join(edits), state


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``fault`` (blank, duplicate, truncated or null), ``symbol`` and number in order, ``place``."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn(
        "fault",
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*".!?"), "truncated"),
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
    symbol = symbol.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest", "copy"]
    ordered = rows.withColumn("symbol", symbol).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.drop("digest", "copy").withColumn("place", F.monotonically_increasing_id())


def costs_after_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` (conv_id, piece, symbols) with the costs of all that follows each: a pass from the last to the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, costs = object(), AT_END
        for batch in batches:
            found = []
            for conversation, symbols in zip(batch["conv_id"].to_pylist(), batch["symbols"].to_pylist()):
                if conversation != now:
                    now, costs = conversation, AT_END
                found.append(costs)
                for symbol, power in reversed(blocks(symbols)):
                    costs = ahead(symbol, power, costs)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names)

    names = [*pieces.columns, "costs"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    backwards = pieces.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
    return backwards.mapInArrow(run, f"{kinds}, costs array<long>")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every edit in order: conv_id, its initial, the repaired role, and the turn (None: inserted)."""
    now, state, at, edits = object(), 0, 0, ""

    def inserted(done: str) -> Iterator[tuple]:
        nonlocal state
        for _ in done:
            state = _NEXT[state]
            yield now, "I", _ROLES[state], None

    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != now:
                yield from inserted(_CLOSING[state])
                now, state = row["conv_id"], 0
            if row["place"] is None:  # the head of a piece
                edits, at = piece_edits(row["symbols"], state, tuple(row["costs"]))[0], 0
                continue
            begun = at
            while edits[at] == "I":
                at += 1
            yield from inserted(edits[begun:at])
            edit, role, at = edits[at], row["role"], at + 1
            if edit == "R":
                state = _NEXT[state]
                role = _ROLES[state]
            elif edit == "K":
                state = _KEPT[role[0]][state]
            yield now, edit, role, row
    yield from inserted(_CLOSING[state])


def _summary(conversation: object, edits: Iterator[tuple]) -> tuple:
    """Counts of one conversation, its edits and the hash of what they lead to."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = distinct = 0
    before = first = last = None
    audit, digest, joint = [], hashlib.sha256(), ""
    for _, edit, role, turn in edits:
        audit.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if turn:
            if turn["fault"]:
                faults[turn["fault"]] += 1
            cost += TRUNCATED * (turn["fault"] == "truncated" and edit != "D")
            illegal += before is not None and before + turn["role"][:1] not in ("su", "ua", "au")
            before = turn["role"][:1]
            if turn["turn"] is not None and turn["turn"] != last:
                distinct, last = distinct + 1, turn["turn"]
                first = last if first is None else first
        if edit != "D":
            digest.update(f"{joint}{role}:{turn['text'] if turn else ''}".encode())
            joint = "\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return conversation, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _in_order(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """All turns of each conversation in order, with a head before each piece that holds its symbols and costs."""
    folder = run_folder(spark, "conversation_repair")
    marked_turns(turns).withColumn("piece", F.expr(f"place div {PIECE_TURNS}")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    symbols = F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"])
    pieces = rows.groupBy("conv_id", "piece").agg(F.array_join(symbols, "").alias("symbols"))
    both = rows.drop("symbol").unionByName(costs_after_pieces(pieces), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "piece", F.col("place").asc_nulls_first())


def repaired_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, nth (from 0), edit, role and text."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, edits in groupby(_edited(batches), lambda e: e[0]):
            stay = ((e, role, row["text"] if row else "") for _, e, role, row in edits if e != "D")
            for nth, (edit, role, text) in enumerate(stay):
                yield conversation, nth, edit, role, text

    return _rows_out(_in_order(spark, turns), run, f"conv_id {kind}, nth long, edit string, role string, text string")


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id, gaps between turn numbers, blank, duplicate and truncated turns, illegal
    neighbours, the cost of the repair, its edits (``audit``) and the SHA-256 of the repaired ``role:text`` lines.

    ``conversations`` (conv_id) may name more conversations than have turns; these have empty results."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, edits in groupby(_edited(batches), lambda e: e[0]):
            yield _summary(conversation, edits)

    columns = ", ".join(f"{n} long" for n in numbers)
    names = ["conv_id", *numbers, "audit", "repaired_sha256"]
    schema = f"conv_id {kind}, {columns}, audit string, repaired_sha256 string"
    found = _rows_out(_in_order(spark, turns), run, schema)
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").alias("_conv_id")).distinct()
    nothing = {n: 0 for n in numbers} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = every.join(found, F.col("_conv_id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_conv_id").alias("conv_id"), *names[1:]).fillna(nothing, names[1:])


def _rows_out(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """``rows`` through ``run``, which makes tuples of the given ``columns`` out of batches."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        values = zip(*held) if held else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    def batches_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in run(batches):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(held) >= 10_000 or size > BATCH_CHARS:
                yield batch_of(held)
                held, size = [], 0
        yield batch_of(held)

    return rows.mapInArrow(batches_out, columns)
