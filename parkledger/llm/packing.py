"""Packing documents into training sequences of bounded length, best fit first.

The plan is made over a histogram of lengths, not over documents: lengths are taken from the longest
down, and each goes where the least room is left that still holds it. A step places a whole range of
equal pieces, so the plan has a few thousand slots however many documents there are. Pieces then take
their slots by their rank among all pieces of the same length.

A document is its token ids and an end token. Only documents longer than a sequence are cut, into
pieces of a whole sequence each; what is left over comes first. A null text is an empty one and packs
as a lone end token. Repeated rows are packed once each. An empty table packs into nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from parkledger.llm.text_arrays import SLICE_BYTES
from parkledger.llm.tokens import encoder
from parkledger.plans.storage import run_folder

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
VOCABULARY_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json")


def plan_slots(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit plan for ``counts`` pieces of each length: rows (length, first rank, ranks, first sequence,
    offset). The piece with rank ``first rank + i`` goes to sequence ``first sequence + i``, at ``offset``."""
    free: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of sequences (first, how many)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            best = min((r for r in free if r >= length), default=None)
            if best is None:
                best, opened = room, -(-left // (room // length))
                free[room] = [(sequences, opened)]
                sequences += opened
            first, many = free[best].pop()
            if not free[best]:
                del free[best]
            used = min(many, left)
            slots.append((length, rank, used, first, room - best))
            if used < many:
                free.setdefault(best, []).append((first + used, many - used))
            if best > length:
                free.setdefault(best - length, []).append((first, used))
            rank, left = rank + used, left - used
    return slots


def cut(size: int, room: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``size`` tokens."""
    first = size % room or min(size, room)
    return [(0, first)] + [(start, room) for start in range(first, size, room)]


def document_pieces(docs: DataFrame, vocabulary: tuple[bytes, str], room: int, with_ids: bool) -> DataFrame:
    """The pieces of all documents; ``part`` and ``nth`` number those of one length within a task."""
    rows = docs.select("doc_id", "text")
    kind, id_type = rows.schema["doc_id"].dataType.simpleString(), to_arrow_type(rows.schema["doc_id"].dataType)
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(*vocabulary).encode, TaskContext.get().partitionId(), [0] * (room + 1)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids
        kinds = [id_type] + [pa.int32()] + [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
        out, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, room)):
                    own = ids[4 * start : 4 * (start + length)]
                    row = (doc_id.as_py(), piece, start, length, zlib.crc32(own), part, seen[length])
                    out.append(row + ((np.frombuffer(own, "<i4"),) if with_ids else ()))
                    seen[length] += 1
                held += len(ids) if with_ids else 0
                if len(out) >= 20_000 or held > SLICE_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names)
                    out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names)

    columns = "piece int, start long, length long, ids_crc32 long, part long, nth long"
    return rows.mapInArrow(run, f"doc_id {kind}, {columns}" + ", ids array<int>" * with_ids)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary_folder: str | None = None,
    room: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Per piece of ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and ids).

    The pieces are written to the shared folder first: their ranks count on each task's pieces staying
    as they are when an executor is lost."""
    folder = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    ranks, tokenizer = (Path(folder, name) for name in VOCABULARY_FILES)
    vocabulary = ranks.read_bytes(), tokenizer.read_text(encoding="utf-8")
    at = run_folder(spark, "packing")
    document_pieces(docs, vocabulary, room, with_ids).write.parquet(at)
    pieces = spark.read.parquet(at)

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    counts = {r["length"]: r["many"] for r in by_part.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    slots = spark.createDataFrame(
        plan_slots(counts, room),
        "slot_length long, first_rank long, ranks long, first_sequence long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.withColumn("before", F.coalesce(F.sum("many").over(earlier), F.lit(0))).drop("many")
    rank = F.col("before") + F.col("nth")
    # The slots are few: at most a few for each possible length.
    placed = pieces.join(before, ["length", "part"]).join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("first_rank") + F.col("ranks")),
    )
    sequence = (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return placed.select(*names, sequence, "offset", *["ids"] * with_ids)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ids in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))
