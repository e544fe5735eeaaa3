"""Drawing documents that look like a target corpus, by importance resampling over hashed n-grams.

A text's features are its words and pairs of neighbouring words, each in one of 10,000 buckets. A bucket's
gain says how much more frequent it is in the target than in the documents; a document's weight is the mean
gain of its features. Weights with Gumbel noise, ranked, draw without replacement in proportion to the
exponential of the weights. The noise depends on the ``doc_id`` alone, so a draw can be repeated.

Texts are read twice: for the counts of all buckets, and for the weights. Each time the n-grams of a batch
are interned in an open-addressed table: xxHash64 keys, with a comparison of the bytes where keys are
equal. A slot holds the n-gram's bucket and count, so each distinct n-gram is given its bucket once; the
occurrences only remember their slots, by which they gather the gains.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z is read as a-z. A
null text has no words and the weight 0. Of equal scores, the smaller ``doc_id`` comes first, null ids before
all; repeated rows are drawn one by one. Empty tables give empty results; other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.text_arrays import Texts, slices
from parkledger.plans.storage import run_folder

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Words whose n-grams are interned together; this bounds the memory of a task.
BATCH_WORDS = 1 << 17

_BYTES = np.arange(256)
_IN_WORD = (_BYTES >= 128) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: The five primes of xxHash64.
_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, _PRIMES)


class WordTexts(Texts):
    """Texts whose words are letters, digits and characters beyond ASCII."""

    @cached_property
    def spaces(self) -> np.ndarray:
        return ~_IN_WORD[self.data]


@dataclass
class Words:
    """All words in lower case with one space after each, and where each word begins and ends."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    #: Number of the first word of each text; one more entry ends the last text.
    offsets: np.ndarray


def words_of(texts: Texts) -> Words:
    texts = WordTexts(texts.data, texts.offsets)
    inside, starts = ~texts.spaces, texts.word_starts
    first = np.zeros(len(inside), np.int64)
    first[starts] = 1
    place = (np.cumsum(inside) + np.cumsum(first) - 2)[inside]  # each earlier word has a space after it
    data = np.full(int(inside.sum()) + len(starts) + 8, 32, np.uint8)  # room to read eight bytes anywhere
    data[place] = _LOWER[texts.data[inside]]
    begin = place[np.flatnonzero(first[inside])]
    end = np.append(begin[1:], len(data) - 8) - 1 if len(begin) else begin
    return Words(data, begin, end, texts.word_offsets)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """xxHash64 of the strings between ``begin`` and ``end``; ``data`` has eight bytes more than they need."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    at, left = begin.copy(), end - begin
    total = _P5 + left.astype(np.uint64)
    long = np.flatnonzero(left >= 32)
    left[long] = 0
    for _ in range(3):
        live = np.flatnonzero(left >= 8)
        part = _turn(eight[at[live]] * _P2, 31) * _P1
        total[live] = _turn(total[live] ^ part, 27) * _P1 + _P4
        at[live] += 8
        left[live] -= 8
    live = np.flatnonzero(left >= 4)
    part = (eight[at[live]] & np.uint64(0xFFFFFFFF)) * _P1
    total[live] = _turn(total[live] ^ part, 23) * _P2 + _P3
    at[live] += 4
    left[live] -= 4
    for _ in range(3):
        live = np.flatnonzero(left > 0)
        total[live] = _turn(total[live] ^ (data[at[live]].astype(np.uint64) * _P5), 11) * _P1
        at[live] += 1
        left[live] -= 1
    total = (total ^ (total >> np.uint64(33))) * _P2
    total = (total ^ (total >> np.uint64(29))) * _P3
    total ^= total >> np.uint64(32)
    total[long] = [xxhash.xxh64_intdigest(data[begin[i] : end[i]]) for i in long]
    return total


def same_strings(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Flags pairs of strings of equal ``size``, beginning at ``a`` and ``b``, that have the same bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    unused = ((8 - np.minimum(size, 8)) * 8).astype(np.uint64)
    same = (eight[a] << unused) == (eight[b] << unused)
    live, step = np.flatnonzero(same & (size > 8) & (a != b)), 8
    while len(live):
        far = np.minimum(step, size[live] - 8)
        equal = eight[a[live] + far] == eight[b[live] + far]
        same[live[~equal]] = False
        live, step = live[equal & (size[live] > step + 8)], step + 8
    return same


def intern(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct strings' buckets and counts by slot, and the slot of each string."""
    keys, size = xxhash64(data, begin, end), end - begin
    last = (1 << (2 * len(keys)).bit_length()) - 1
    holder = np.full(last + 1, -1)
    slot = (keys & np.uint64(last)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = slot[waiting]
        free = holder[at] < 0
        holder[at[free]] = waiting[free]
        there = holder[at]
        same = (keys[there] == keys[waiting]) & (size[there] == size[waiting])
        maybe = np.flatnonzero(same)
        same[maybe] = same_strings(data, begin[there[maybe]], begin[waiting[maybe]], size[waiting[maybe]])
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & last
    used = np.flatnonzero(holder >= 0)
    number = np.empty(last + 1, np.int64)
    number[used] = np.arange(len(used))
    slot, text = number[slot], memoryview(data)
    bounds = zip(begin[holder[used]].tolist(), end[holder[used]].tolist())
    buckets = np.fromiter((zlib.crc32(text[a:b]) % BUCKETS for a, b in bounds), np.int64, len(used))
    return buckets, np.bincount(slot, minlength=len(used)), slot


def interned_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some words at a time: the buckets and counts of their n-grams, the slot and the text of each occurrence."""
    owner = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    for first in range(0, len(owner), BATCH_WORDS):
        one = np.arange(first, min(first + BATCH_WORDS, len(owner)))
        two = one[:-1] if one[-1] + 1 == len(owner) else one
        two = two[owner[two] == owner[two + 1]]
        begin = np.concatenate([words.begin[one], words.begin[two]])
        end = np.concatenate([words.end[one], words.end[two + 1]])
        yield *intern(words.data, begin, end), np.concatenate([owner[one], owner[two]])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` each bucket has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, part in slices(batch.column(0)):
                for buckets, counts, _, _ in interned_features(words_of(part)):
                    np.add.at(total, buckets, counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "many": total[used]})

    counted = texts.select("text").mapInArrow(run, "bucket long, many long").groupBy("bucket").agg(F.sum("many"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, many in counted.collect():  # at most one row a bucket
        out[bucket] = many
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's shares in the target and the source, in thousandths, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features and weight."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, part in slices(batch.column(1)):
                words, total, many = words_of(part), np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for buckets, _, slot, owner in interned_features(words):
                    np.add.at(total, owner, gains[buckets][slot])
                    many += np.bincount(owner, minlength=len(part))
                numbers = np.diff(words.offsets), many, total // np.maximum(many, 1)
                ids = batch.column(0).slice(begin, end - begin)
                names = ["doc_id", "n_words", "n_features", "weight"]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers)], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score and rank.

    ``percent`` of the documents with at least 20 words are drawn and ranked from 1; the others have no rank."""
    folder = run_folder(spark, "importance_resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    weighed(docs, gains).withColumn("score", F.col("weight") + noise).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    # Sorted over all tasks: a row's rank is its place in its part and the rows of the parts before.
    order = [(F.col("n_words") >= MIN_WORDS).desc(), F.desc("score"), F.asc("doc_id")]
    scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/sorted")
    ranked = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.expr("place >> 33"))
    long_enough = F.count_if(F.col("n_words") >= MIN_WORDS)
    parts = ranked.groupBy("part").agg(F.count("*"), long_enough).orderBy("part").collect()  # one row a task
    drawn, before, shifts = percent * sum(p[2] for p in parts) // 100, 0, []
    for part, rows, _ in parts:
        shifts.append((part, before + 1 - (part << 33)))
        before += rows
    shifts = F.broadcast(spark.createDataFrame(shifts, "part long, shift long"))
    rank = F.col("place") + F.col("shift")
    return ranked.join(shifts, "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
