"""Exact deduplication by a catalogue of known texts, a minimal perfect hash over their digests.

Texts are equal if their UTF-8 bytes are; they are told apart by SHA-256. Of equal texts the row with the
largest ``doc_id`` stays, unless an earlier load already has the text: then that load's row does.

1. Rows become digests, which are written once. Equal digests are counted where they are read, so a text
   that a third of all rows have is a few rows when it is shuffled.
2. The catalogue takes every digest that an earlier load has or that occurs twice. It is cut into shards of
   a few hundred digests. In a shard, a minimal perfect hash gives each digest a slot of its own: in each
   level a digest takes the bit it hashes to if no other wants it, and the rest go on to the next level; a
   slot is the number of bits set before. Slots hold the whole digest and which row stays.
3. All rows look their digest up. A slot always comes back, so its digest is compared byte for byte; rows
   that have another one are unknown to the catalogue and form groups of their own.

A shard that very many rows ask for is copied, and its rows are dealt over the copies.

A null text is an empty one. Null ids are smaller than all others. Of repeated rows with the largest id,
exactly one stays. An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parkledger.llm.text_arrays import mix
from parkledger.plans.storage import run_folder

DIGEST_BYTES = 32
#: What a slot holds beside the digest: the row that stays, by id and place, and how many rows have the text.
SLOTS = ("keep_id", "keep_place", "rows")
#: Rows that a shard is meant for; one that more than twice as many ask for is copied.
SHARD_ROWS = 512
#: Only shards with more than this share of all rows are copied, so their list has at most so many entries.
COPIED_SHARDS = 100_000


def _hashes(words: np.ndarray, level: int) -> np.ndarray:
    """One hash for each digest (a row of four numbers), another on every level."""
    out = np.full(len(words), level, np.uint64)
    for column in words.T:
        out = mix(out ^ column) + np.uint64(1)
    return out


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The sizes of the levels, and the bits of all of them, for distinct digests."""
    sizes, levels = [], []
    while len(words):
        size = 2 * len(words)
        at = (_hashes(words, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def slots_of(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest. Those that the hash was not made for get any slot, or -1."""
    before = np.cumsum(bits) - 1
    slots, left, begin = np.full(len(words), -1), np.arange(len(words)), 0
    for level, size in enumerate(sizes):
        at = begin + (_hashes(words[left], level) % np.uint64(size)).astype(np.int64)
        slots[left[bits[at]]] = before[at[bits[at]]]
        left, begin = left[~bits[at]], begin + size
    return slots


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, DIGEST_BYTES // 8)


def digest_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and a number of its own, ``place``, for each row."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return docs.select("doc_id", digest.alias("digest"), F.monotonically_increasing_id().alias("place"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def catalogue(known: DataFrame, shards: int) -> DataFrame:
    """``known`` texts (digest, keep_id, keep_place, rows) as a table of ``shards`` perfect hashes with their slots."""
    keep = known.schema["keep_id"].dataType.simpleString()
    columns = "shard long, shards long, sizes array<long>, bits binary, digests binary"
    columns += f", keep_id array<{keep}>, keep_place array<long>, rows array<long>"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def build(table: pa.Table) -> pa.Table:
        words = _words(table["digest"])
        sizes, bits = perfect_hash(words)
        order = np.argsort(slots_of(words, sizes, bits))
        slots = table.take(pa.array(order))
        values = [table["shard"][0].as_py(), shards, sizes, np.packbits(bits).tobytes(), words[order].tobytes()]
        values += [slots[name].to_pylist() for name in SLOTS]
        return pa.table([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    return known.select("*", _shard(shards)).groupBy("shard").applyInArrow(build, columns)


def look_up(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``rows`` (digest and other columns) with keep_id, keep_place and rows of their text in the catalogue
    ``known``, null if it does not have the text."""
    first = known.select("shards").first()
    rows = rows.select("*", _shard(first["shards"] if first else 1))
    asked = rows.groupBy("shard").count()
    total = asked.agg(F.sum("count")).first()[0] or 0
    often = max(2 * SHARD_ROWS, total // COPIED_SHARDS)
    copies = asked.where(F.col("count") > often).select("shard", F.ceil(F.col("count") / often).alias("copies"))
    one = F.coalesce("copies", F.lit(1))
    dealt = rows.join(F.broadcast(copies), "shard", "left").select(rows["*"], F.pmod(F.xxhash64(*rows.columns), one).alias("copy"))
    held = known.join(F.broadcast(copies), "shard", "left")
    held = held.withColumn("copy", F.explode(F.sequence(F.lit(0), one - 1))).drop("copies")

    names = [name for name in rows.columns if name != "shard"]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "shard"]
    columns += [f"{n} {known.schema[n].dataType.elementType.simpleString()}" for n in SLOTS]
    schema = to_arrow_schema(StructType.fromDDL(", ".join(columns)))

    def find(table: pa.Table, shard: pa.Table) -> pa.Table:
        kinds = [schema.field(name).type for name in SLOTS]
        found = [pa.nulls(table.num_rows, kind) for kind in kinds]
        if shard.num_rows and table.num_rows:
            row = shard.to_pylist()[0]
            words, slots_hold = _words(table["digest"]), np.frombuffer(row["digests"], "<u8").reshape(-1, DIGEST_BYTES // 8)
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
            slots = slots_of(words, row["sizes"], bits)
            same = (slots >= 0) & (slots_hold[slots] == words).all(axis=1)
            found = [pc.take(pa.array(row[n], kind), pa.array(slots, mask=~same)) for n, kind in zip(SLOTS, kinds)]
        return pa.table([*(table[n] for n in names), *found], schema=schema)

    grouped = dealt.groupBy("shard", "copy").cogroup(held.groupBy("shard", "copy"))
    return grouped.applyInArrow(find, ", ".join(columns))


def find_repeats(spark: SparkSession, docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, digest, keep_id (the row that stays), group_size (rows with the text, those of
    earlier loads included) and kept. ``history`` is the catalogue that ``extended_history`` made of earlier loads."""
    folder = run_folder(spark, "exact_dedup")
    digest_rows(docs).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    last = F.max(F.struct("doc_id", "place")).alias("last")
    texts = rows.groupBy("digest").agg(last, F.count("*").alias("own_rows"))
    if history is None:
        known = texts.where("own_rows > 1").select("digest", "last.*", F.col("own_rows").alias("rows"))
    else:
        met, new = look_up(texts, history), F.col("rows").isNull()
        known = met.where(~new | (F.col("own_rows") > 1)).select(
            "digest",
            F.when(new, F.col("last.doc_id")).otherwise(F.col("keep_id")).alias("doc_id"),
            F.when(new, F.col("last.place")).alias("place"),
            (F.col("own_rows") + F.coalesce("rows", F.lit(0))).alias("rows"),
        )
    known = known.toDF("digest", "keep_id", "keep_place", "rows")
    catalogue(known, max(1, rows.count() // SHARD_ROWS)).write.parquet(f"{folder}/catalogue")

    found, alone = look_up(rows, spark.read.parquet(f"{folder}/catalogue")), F.col("rows").isNull()
    return found.select(
        "doc_id", "digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).alias("group_size"),
        (alone | F.coalesce(F.col("keep_place") == F.col("place"), F.lit(False))).alias("kept"),
    )


def extended_history(found: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The catalogue of all texts for the next load: those ``found`` in this one and those of the ``history`` before.
    Write it to a table before use."""
    own = found.groupBy("digest").agg(F.first("keep_id").alias("keep_id"), F.max("group_size").alias("rows"))
    if history is not None:
        slots = F.arrays_zip(F.sequence(F.lit(0), F.size("rows") - 1).alias("nth"), "keep_id", "rows")
        old = history.select("digests", F.inline(slots)).select(
            F.expr(f"substring(digests, 1 + {DIGEST_BYTES} * nth, {DIGEST_BYTES})").alias("digest"), "keep_id", "rows"
        )
        own = own.unionByName(old).groupBy("digest").agg(F.first("keep_id").alias("keep_id"), F.max("rows").alias("rows"))
    known = own.withColumn("keep_place", F.lit(None).cast("long"))
    return catalogue(known, max(1, own.count() // SHARD_ROWS))


def repeats_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``find_repeats`` with the digest as hexadecimal digits."""
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return find_repeats(spark, docs).select("doc_id", "keep_id", "group_size", "kept", digest)
