"""Near-duplicate documents by compressed MinHash registers.

A document is the set of its runs of five words, A-Z read as a-z. Two documents are linked if their
sets have a Jaccard similarity of at least 0.75; groups are the connected components.

1. Every set is sketched in 128 buckets. A bucket keeps its smallest hash as a leading-zero count and
   ten mantissa bits (HyperMinHash): two bytes where MinHash needs eight.
2. Equal sets fold into one. The registers are cut into 32 bands of four; sets that share a band
   become candidates. At similarity 0.75, five pairs in a million share none.
3. Candidates whose estimated similarity, less the expected chance collisions of registers, is far
   below the threshold are dropped. The rest are confirmed on their full sets.

In a band's bucket each set is compared with two hubs only, and only with those it meets in several
bands, so large groups of copies never need all their pairs. Where that leaves a bucket with sets of
several components, they meet two more hubs, and are then looked up by their shingles: similar sets have
so much in common that they must share one of their rarest shingles (a prefix filter). A passage that a
third of all documents quote fills buckets, but is not among the rarest shingles of documents that differ
otherwise.

Null texts and texts without words have no set and are linked with nothing. Rows with the same set
are linked whatever their ids; null ids never name a group that has another id. An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkledger.llm.components import connected_components
from parkledger.llm.text_arrays import Texts, mix, slices
from parkledger.plans.storage import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BUCKETS = 128
BAND_REGISTERS = 4
#: Sets are compared with a hub that they share so many bands with; what this misses is found later.
HUB_BANDS = 2
#: Estimates so many standard errors below the threshold are dropped unconfirmed.
ERRORS = 5

_BUCKET_BITS = BUCKETS.bit_length() - 1
_NO_VALUE = np.uint64(2**64 - 1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = texts.word_hashes(lower=True)
    runs, first = texts.shingles(words, SHINGLE_WORDS)
    bounds = np.searchsorted(first, texts.word_offsets)
    out = []
    for i in range(len(texts)):
        begin, end = texts.word_offsets[i], texts.word_offsets[i + 1]
        if 0 < end - begin < SHINGLE_WORDS:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mix(np.array([whole ^ word]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.unique(runs[bounds[i] : bounds[i + 1]]))
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers a set: 0 for an empty bucket, else the exponent and first mantissa bits of the
    bucket's smallest hash."""
    least = np.full(len(sets) * BUCKETS, _NO_VALUE)
    if sets:
        hashes = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        bucket = (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)
        np.minimum.at(least, owner * BUCKETS + bucket, hashes >> np.uint64(_BUCKET_BITS))
    bits = (least.astype(np.float64) + 1).view(np.uint64) >> np.uint64(42)
    codes = np.where(least == _NO_VALUE, 0, bits.astype(np.int64) - (1023 << 10) + 1)
    return codes.astype("<u2").reshape(len(sets), BUCKETS)


def chance_collisions(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How likely the registers of two different minima are equal, for sets of the given sizes."""
    top = 0.5 ** np.arange(64 - _BUCKET_BITS)

    def exponent_shares(n: np.ndarray) -> np.ndarray:
        load = n[:, None] / BUCKETS
        return np.exp(-load * top / 2) - np.exp(-load * top)

    return (exponent_shares(n_a) * exponent_shares(n_b)).sum(axis=1) / 1024


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Flags pairs of register rows whose corrected estimate reaches the threshold, give or take its error."""
    used = np.maximum(((a != 0) | (b != 0)).sum(axis=1), 1)
    chance = chance_collisions(n_a, n_b)
    estimate = (((a == b) & (a != 0)).sum(axis=1) / used - chance) / (1 - chance)
    wanted = MIN_SIMILARITY_PERCENT / 100
    return estimate >= wanted - ERRORS * np.sqrt(wanted * (1 - wanted) / used)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_hash, n_shingles, the ``digest`` that names its set (null: none) and registers."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in slices(batch.column(2)):
                sets = shingle_sets(texts)
                names = [hashlib.md5(s.tobytes(), usedforsecurity=False).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(begin, end - begin),
                        "text_hash": batch.column(1).slice(begin, end - begin),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "digest": pa.array(names, pa.binary()),
                        "registers": pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
                    }
                )

    columns = "text_hash long, n_shingles long, digest binary, registers binary"
    return rows.mapInArrow(run, f"doc_id {kind}, {columns}")


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of 256 classes of shingles, whether the set has an odd number of them, as four numbers."""
    classes = (shingles >> np.uint64(40)) & np.uint64(255)
    return np.packbits(np.bincount(classes.astype(np.int64), minlength=256) & 1).view(np.int64)


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node``, ``shingles`` and ``parity`` of the ``wanted`` sets (columns node, doc_id, text_hash).

    Each shingle flips one of 256 parity bits, so two sets differ in at least as many shingles as bits."""
    keys = wanted.select("node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = texts.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in slices(batch.column(1)):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": batch.column(0).slice(begin, end - begin),
                        "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                        "parity": pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64())),
                    }
                )

    sets = found.select("node", "text").mapInArrow(run, "node long, shingles array<long>, parity array<long>")
    return sets.dropDuplicates(["node"])


def likely_pairs(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose registers do not rule out that they are similar."""
    sketches = nodes.select("node", "n_shingles", "registers")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.toDF(side, f"n_{side}", f"r_{side}"), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = [np.frombuffer(b"".join(batch[f"r_{s}"].to_pylist()), "<u2").reshape(-1, BUCKETS) for s in "ab"]
                sizes = [batch[f"n_{s}"].to_numpy() for s in "ab"]
                yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(*rows, *sizes)))

    return pairs.mapInArrow(run, "a long, b long")


def similar_pairs(likely: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``likely`` pairs whose full sets are similar."""
    sets = sets.select("node", "shingles")
    joined = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return joined.where(100 * common >= MIN_SIMILARITY_PERCENT * union).select("a", "b")


def pairs_across(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``sets`` (node, shingles, parity) from different ``parts`` (node, part) that may be similar.

    With its shingles ordered from the rarest to the most frequent, the first one that two similar sets
    share comes so early in both that enough others can follow. Pairs whose parity bits differ in too many
    places are left out as well."""
    rows = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # Shingles of one set alone come first: the others are counted from the end.
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle")))
    about = sets.select("node", F.size("shingles").alias("n"), "parity").join(parts, "node")
    rare = rows.join(shared, "shingle").select("node", "shingle", left.alias("left")).join(about, "node")
    rare = rare.where(100 * F.col("left") >= MIN_SIMILARITY_PERCENT * F.col("n"))
    names = ("node", "part", "n", "left", "parity")
    x = rare.select("shingle", *(F.col(c).alias(f"{c}_a") for c in names))
    y = rare.select("shingle", *(F.col(c).alias(f"{c}_b") for c in names))
    both = F.expr("n_a + n_b")
    enough = (100 + MIN_SIMILARITY_PERCENT) * F.least("left_a", "left_b") >= MIN_SIMILARITY_PERCENT * both
    differ = sum(F.bit_count(F.get("parity_a", k).bitwiseXOR(F.get("parity_b", k))) for k in map(F.lit, range(4)))
    close = (100 + MIN_SIMILARITY_PERCENT) * (both - differ) >= 2 * MIN_SIMILARITY_PERCENT * both
    found = x.join(y, "shingle").where(F.expr("part_a != part_b and node_a < node_b") & enough & close)
    return found.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def placed_members(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``members`` (band, node) with the part of their node, which is looked up once for all bands of a set."""
    placed = members.groupBy("node").agg(F.collect_list("band").alias("bands")).join(parts, "node", "left")
    return placed.select(F.explode("bands").alias("band"), "node", F.coalesce("component", "node").alias("part"))


def mixed_bands(placed: DataFrame) -> DataFrame:
    """``placed`` (band, node, part) of bands that hold several parts, with two members picked by hash."""
    picked = F.struct(F.xxhash64("band", "node"), "node", "part")
    ends = placed.groupBy("band").agg(
        F.min("part").alias("x"), F.max("part").alias("y"), F.min(picked).alias("low"), F.max(picked).alias("high")
    )
    return placed.join(ends.where("x != y").drop("x", "y"), "band")


def group_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_shingles, component_id, kept and ``group`` (null: no words)."""
    folder = run_folder(spark, "near_dedup")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = written(sketch(docs), "sketches")
    first = F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "registers"), F.struct("doc_id", "text_hash"))
    distinct = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least_id"), first.alias("s"))
    nodes = written(distinct.select(F.monotonically_increasing_id().alias("node"), "digest", "least_id", "s.*"), "nodes")

    width = 2 * BAND_REGISTERS
    pieces = [F.substring("registers", 1 + width * k, width) for k in range(BUCKETS // BAND_REGISTERS)]
    keys = F.array(*(F.when(p != F.lit(bytes(width)), F.xxhash64(F.lit(k), p)) for k, p in enumerate(pieces)))
    bands = nodes.select("node", F.explode(F.array_compact(keys)).alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = written(bands.join(hubs, "band"), "members")

    # Each set meets the first and the last one of a band; the last one meets the first only.
    first = members.where("node != low").select(F.col("low").alias("a"), F.col("node").alias("b"))
    last = members.where("node != low and node != high").select(F.col("node").alias("a"), F.col("high").alias("b"))
    near_hubs = first.union(last).groupBy("a", "b").count().where(F.col("count") >= HUB_BANDS)
    likely = written(likely_pairs(nodes, near_hubs.select("a", "b")), "hub_likely")
    ends = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = written(full_sets(docs, nodes.join(ends, "node", "semi")), "hub_sets")
    links = written(similar_pairs(likely, sets), "hub_links")
    parts = connected_components(spark, links, f"{folder}/hub_parts")

    # Bands that still hold several parts: each set meets two more hubs, others in every band.
    mixed = written(mixed_bands(written(placed_members(members, parts), "placed")), "mixed")
    sets = written(full_sets(docs, nodes.join(mixed, "node", "semi")), "mixed_sets")
    hub = F.explode(F.array("low", "high")).alias("hub")
    met = mixed.select("node", "part", hub).where(F.col("part") != F.col("hub.part"))
    met = met.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
    more = written(likely_pairs(nodes, met), "more_likely")
    links = links.union(written(similar_pairs(more, sets), "more_links"))
    parts = connected_components(spark, links, f"{folder}/more_parts")

    # What is left is looked up by rare shingles. Only pairs that were tested on their full sets are left out.
    placed = written(placed_members(mixed, parts), "mixed_placed")
    mixed = written(mixed_bands(placed).select("node", "part").distinct(), "left")
    across = pairs_across(sets.join(mixed, "node", "semi"), mixed).join(likely.union(more), ["a", "b"], "anti")
    links = links.union(written(similar_pairs(written(across, "across_pairs"), sets), "across_links"))
    parts = connected_components(spark, links, f"{folder}/parts")

    grouped = nodes.select("node", "digest", "least_id").join(parts, "node", "left")
    grouped = grouped.select("digest", "least_id", F.coalesce("component", "node").alias("group"))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("least"))
    named = grouped.join(least, "group").select("digest", "group", "least")
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return sketches.join(named, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "group",
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id of its group) and kept."""
    return group_rows(spark, docs).select("doc_id", "n_shingles", "component_id", "kept")


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, the one with the smallest doc_id; its columns stay as they are."""
    rows = group_rows(spark, docs).where("kept")
    one = rows.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("s"))
    stay = one.select("s.*").union(rows.where("group is null").select("doc_id", "text_hash"))
    # Equal ids with equal texts would all match: such rows are numbered, and the first one stays.
    keys = rows.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"))
    stay = stay.distinct().toDF("_id", "_hash")
    keys = keys.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "semi")
    hashed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    single = hashed.join(keys.where("rows = 1"), same, "semi")
    repeated = hashed.join(keys.where("rows > 1"), same, "semi")
    by_text = Window.partitionBy("_id", "_hash").orderBy("_id")
    repeated = repeated.withColumn("_nth", F.row_number().over(by_text)).where("_nth = 1").drop("_nth")
    return single.union(repeated).select("row.*")
