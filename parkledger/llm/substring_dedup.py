"""Removing byte strings that an earlier document also holds.

Every byte is removed that lies in a 50-byte string which also starts in a document with a smaller id.
Texts are UTF-8 bytes; matches never cross documents, and all strings are judged on the input.

Equal 50-byte strings have the same anchor: the place, within them, of the 16 bytes with the least hash.
So strings only need comparing around equal anchors:

1. Documents are written once as blocks of some megabytes with their anchors, which all later steps read.
2. Blocks send the hashes of their anchors, each once, to buckets by hash; a bucket tells each block
   which of its anchors other blocks have too.
3. For those, blocks send the bytes around the anchor (84 at most), each distinct context once with its
   smallest id. A bucket is a shard: those of its contexts that can have strings in common get one suffix
   array by induced sorting, in which equal 50-byte strings are neighbours with a common prefix of that
   length. Each string's smallest id tells which ones go.
4. Blocks take the answers and cut their documents.

However many documents share a passage, a block sends it once. A null text is an empty one. A null id
counts as larger than all others. Equal ids never remove each other's bytes. An empty table gives an
empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.suffix_array import permuted_common_prefixes, suffix_array
from parkledger.llm.text_arrays import mix, powers, slices
from parkledger.plans.storage import run_folder

MATCH_BYTES = 50
GRAM_BYTES = 16
BLOCK_BYTES = 2 << 20
#: Blocks are written once and shuffled twice, so smaller ones are worth their time.
COMPRESSION_LEVEL = 9
#: Text for each bucket, which bounds the memory of a bucket's task.
BUCKET_BYTES = 4 << 20

_REACH = MATCH_BYTES - GRAM_BYTES  # how far a string may begin before its anchor
_STEP = 9  # places apart at most, plus one, of strings that are looked for by one piece
_PLACES = 1 << 24
_NO_ID = np.iinfo(np.int64).max
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_INVERSE = pow(int(powers(2)[1]), -1, 2**64)


class Anchors:
    """The anchors of a block of documents: their places, hashes and contexts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, at: np.ndarray | None = None):
        self.data, self.offsets, self.ids = data, offsets, ids
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(n), dtype=np.uint64, out=self.sums[1:])
        inverse = np.full(n + 1, _INVERSE, np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.at = self._places() if at is None else at
        self.owner = np.searchsorted(offsets, self.at, "right") - 1
        # The least hashes are small numbers; mixed again, they spread evenly over the buckets.
        self.hashes = mix(self.hash_of(self.at, self.at + GRAM_BYTES) + np.uint64(1))
        ordered = np.sort(self.hashes)  # several times faster than looking for distinct ones by hashing
        self.distinct = ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]

    def hash_of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``begin`` to ``end``."""
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin])

    def _places(self) -> np.ndarray:
        """The leftmost least hash in each string that lies within one document. Hashes lose their last bits to
        their places, so that one minimum finds both."""
        found, last = [np.zeros(0, np.int64)], len(self.data) - MATCH_BYTES + 1
        for first in range(0, last, _PLACES // 2):
            starts = np.arange(first, min(first + _PLACES // 2, last) + _REACH)
            least = self.hash_of(starts, starts + GRAM_BYTES) & ~np.uint64(_PLACES - 1)
            least |= (starts - first).astype(np.uint64)
            covered = 1
            while covered <= _REACH:
                step = min(covered, _REACH + 1 - covered)
                least = np.minimum(least[step:], least[:-step])
                covered += step
            found.append((least & np.uint64(_PLACES - 1)).astype(np.int64) + first)
        place = np.concatenate(found)
        ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(place)]
        place = place[np.arange(len(place)) + MATCH_BYTES <= ends]
        return place[np.append(True, place[1:] != place[:-1])] if len(place) else place

    def shared_in_block(self) -> np.ndarray:
        """Flags distinct hashes that documents with different ids of this block have."""
        which = np.searchsorted(self.distinct, self.hashes)
        least = np.full(len(self.distinct), _NO_ID)
        most = np.full(len(self.distinct), np.iinfo(np.int64).min)
        np.minimum.at(least, which, self.ids[self.owner])
        np.maximum.at(most, which, self.ids[self.owner])
        return least != most

    def keep(self, shared: np.ndarray) -> None:
        """Drops anchors whose hash is not flagged, and finds the distinct contexts of the others."""
        stay = shared[np.searchsorted(self.distinct, self.hashes)]
        self.at, self.owner, self.hashes = self.at[stay], self.owner[stay], self.hashes[stay]
        self.begin = np.maximum(self.offsets[self.owner], self.at - _REACH)
        self.end = np.minimum(self.offsets[self.owner + 1], self.at + MATCH_BYTES)
        keys = self.hash_of(self.begin, self.end) ^ (self.at - self.begin).astype(np.uint64)
        # The first half of a hash tells the bucket, so contexts are put in order of buckets.
        half = np.uint64(32)
        keys = (self.hashes >> half << half) | (mix(keys ^ self.hashes) >> half)
        order = np.argsort(keys)
        fresh = np.append(True, keys[order][1:] != keys[order][:-1])[: len(order)]
        self.first = order[fresh]
        self.context = np.empty(len(order), np.int64)
        self.context[order] = np.cumsum(fresh) - 1
        begins = np.flatnonzero(fresh)
        self.least_id = np.minimum.reduceat(self.ids[self.owner[order]], begins) if len(begins) else np.zeros(0, np.int64)

    def removed(self, answers: np.ndarray) -> np.ndarray:
        """Flags bytes to remove. A bit of a context's answer stands for the string that begins so far into it, as
        seen from the context's smallest id; documents with larger ids lose all its strings."""
        own = self.ids[self.owner] > self.least_id[self.context]
        bits = np.where(own, ~np.uint64(0), answers[self.context])
        goes = np.zeros(len(self.data) + 1, np.int32)
        for far in range(_REACH + 1):
            hit = ((bits >> np.uint64(far)) & np.uint64(1)).astype(bool) & (self.begin + far + MATCH_BYTES <= self.end)
            goes[self.begin[hit] + far + 1] = 1
        sums = np.cumsum(goes)
        return sums[1:] > sums[np.maximum(np.arange(len(self.data)) + 1 - MATCH_BYTES, 0)]


def bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted hashes; one more entry ends the last."""
    high = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(high, np.arange(buckets + 1, dtype=np.uint64))


def gaps_of(places: np.ndarray) -> bytes:
    """Rising places as one byte for each gap, with a byte of 255 for every 255 that a gap is longer."""
    gaps = np.diff(places, prepend=0)
    ends = np.cumsum(gaps // 255 + 1) - 1
    out = np.full(ends[-1] + 1 if len(ends) else 0, 255, np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def places_of(gaps: bytes) -> np.ndarray:
    steps = np.frombuffer(gaps, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def document_blocks(docs: DataFrame) -> DataFrame:
    """Documents as rows of a few megabytes: block, size, ids, offsets, the gaps between anchors and the compressed text."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))), F.col("doc_id").isNull(), "text")

    names = ("block", "size", "ids", "no_id", "offsets", "gaps", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end, texts in slices(batch.column(2), BLOCK_BYTES):
                ids = batch.column(0).slice(begin, end - begin).to_numpy()
                no_id = batch.column(1).slice(begin, end - begin).to_numpy(zero_copy_only=False)
                text = pa.Codec("zstd", COMPRESSION_LEVEL).compress(texts.data.tobytes(), asbytes=True)
                gaps = gaps_of(Anchors(texts.data, texts.offsets, ids).at)
                parts = [number, len(texts.data), ids.tobytes(), no_id.tobytes(), texts.offsets.tobytes(), gaps, text]
                yield pa.RecordBatch.from_pydict({name: [part] for name, part in zip(names, parts)})
                number += 1

    return rows.mapInArrow(run, "block long, size long, ids binary, no_id binary, offsets binary, gaps binary, text binary")


def _anchors(row: dict) -> Anchors:
    data = pa.decompress(row["text"], decompressed_size=row["size"], codec="zstd", asbytes=True) if row["size"] else b""
    offsets, ids = (np.frombuffer(row[name], np.int64) for name in ("offsets", "ids"))
    return Anchors(np.frombuffer(data, np.uint8), offsets, ids, places_of(row["gaps"]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _told(row: dict, anchors: Anchors, buckets: int) -> np.ndarray:
    """The shared flags that buckets sent back, joined with what the block itself knows."""
    shared, bounds = anchors.shared_in_block(), bucket_bounds(anchors.distinct, buckets)
    for told in row["shared"] or ():
        begin, end = bounds[told["bucket"] : told["bucket"] + 2]
        shared[begin:end] |= np.unpackbits(np.frombuffer(told["bits"], np.uint8), count=end - begin).astype(bool)
    return shared


def shared_flags(table: pa.Table) -> pa.Table:
    """For one bucket: which hashes of each block other blocks have too, as packed bits."""
    sent = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    values, which, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    flags = np.split(counts[which] > 1, np.cumsum([len(h) for h in sent])[:-1])
    packed = pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())
    return pa.table({"block": table["block"], "bucket": table["bucket"], "bits": packed})


def may_share(text: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Flags distinct contexts that may have a 50-byte string in common with another context of their anchor.

    Strings that begin up to eight places apart all hold the same 42 bytes or more around the anchor. A context
    without such bytes in common with others has no string in common with them either."""
    found = np.zeros(len(at), bool)
    for far in range(0, _REACH + 1, _STEP):
        reach = MATCH_BYTES - min(far + _STEP - 1, _REACH)
        inside = np.flatnonzero((at - far >= begin) & (at + reach <= end))
        codes = _CODES[text[(at[inside] - far)[:, None] + np.arange(far + reach)]] * powers(far + reach)
        pieces = mix(codes.sum(axis=1, dtype=np.uint64)) ^ anchors[inside].astype(np.uint64)
        _, which, counts = np.unique(pieces, return_inverse=True, return_counts=True)
        found[inside[counts[which] > 1]] = True
    return found


def resolve_contexts(table: pa.Table) -> pa.Table:
    """For one bucket: for each context of each block, which of its strings a smaller id has."""
    parts = table.to_pylist()
    sizes, before = (np.concatenate([np.frombuffer(p[c], np.uint8) for p in parts]).astype(np.int64) for c in ("sizes", "before"))
    ids, keys = (np.concatenate([np.frombuffer(p[c], t) for p in parts]) for c, t in (("ids", np.int64), ("keys", np.uint64)))
    anchors = np.concatenate([np.frombuffer(p["anchors"], np.uint32) for p in parts])
    text = np.frombuffer(b"".join(p["text"] for p in parts), np.uint8)
    starts = np.cumsum(sizes) - sizes

    # Equal contexts become one, with the smallest id.
    order = np.argsort(keys)
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])
    first, context = order[fresh], np.empty(len(order), np.int64)
    context[order] = np.cumsum(fresh) - 1
    smallest = np.minimum.reduceat(ids[order], np.flatnonzero(fresh))
    answers = np.where(smallest[context] < ids, ~np.uint64(0), np.uint64(0))

    # An anchor's only context holds all its strings. Of the others, those are sorted that may share some.
    _, which, contexts = np.unique(anchors[first], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(contexts[which] > 1)
    begin = starts[first[mixed]]
    mixed = mixed[may_share(text, begin + before[first[mixed]], begin, begin + sizes[first[mixed]], anchors[first[mixed]])]
    if len(mixed):
        own_sizes, own_ids = sizes[first[mixed]], smallest[mixed]
        own_starts = np.cumsum(own_sizes) - own_sizes
        text = text[np.arange(own_sizes.sum()) + np.repeat(starts[first[mixed]] - own_starts, own_sizes)]
        suffixes = suffix_array(text)
        shared = permuted_common_prefixes(text, suffixes)
        owner = np.repeat(np.arange(len(mixed)), own_sizes)
        whole = np.arange(len(text)) - own_starts[owner] + MATCH_BYTES <= own_sizes[owner]
        # What lies between equal strings begins like them, so strings that run into the next context break no run.
        run = np.cumsum(shared[suffixes] < MATCH_BYTES)
        suffixes, run = suffixes[whole[suffixes]], run[whole[suffixes]]
        begins = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        in_run = np.minimum.reduceat(own_ids[owner[suffixes]], begins)
        place, far = owner[suffixes], suffixes - own_starts[owner[suffixes]]
        least = np.repeat(own_ids[:, None], _REACH + 1, axis=1)
        least[place, far] = np.repeat(in_run, np.diff(np.append(begins, len(suffixes))))
        nth = np.full(len(first), -1)
        nth[mixed] = np.arange(len(mixed))
        asked = np.flatnonzero(nth[context] >= 0)
        weights = np.uint64(1) << np.arange(_REACH + 1, dtype=np.uint64)
        answers[asked] = ((least[nth[context[asked]]] < ids[asked, None]) * weights).sum(axis=1, dtype=np.uint64)
    cut = np.split(answers, np.cumsum([len(p["sizes"]) for p in parts])[:-1])
    packed = pa.array([a.tobytes() for a in cut], pa.binary())
    return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": packed})


def without_repeated_strings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept`` (the bytes left)."""
    folder = run_folder(spark, "substring_dedup")
    document_blocks(docs).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    buckets = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            hashes = _anchors(row).distinct
            bounds = bucket_bounds(hashes, buckets)
            used = np.flatnonzero(np.diff(bounds))
            sent = [hashes[bounds[b] : bounds[b + 1]].tobytes() for b in used]
            columns = [pa.array([row["block"]] * len(used), pa.int64()), pa.array(used), pa.array(sent, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "hashes"])

    def send_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            anchors = _anchors(row)
            anchors.keep(_told(row, anchors, buckets))
            first = anchors.first
            begin, end = anchors.begin[first], anchors.end[first]
            keys = anchors.hash_of(begin, end)
            bounds = bucket_bounds(anchors.hashes[first], buckets)
            out = []
            for b in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[b], bounds[b + 1])
                sizes = end[own] - begin[own]
                source = np.arange(sizes.sum()) + np.repeat(begin[own] - (np.cumsum(sizes) - sizes), sizes)
                codes = anchors.hashes[first[own]].astype(np.uint32)
                before = (anchors.at[first[own]] - begin[own]).astype(np.uint8)
                numbers = (sizes.astype(np.uint8), before, anchors.least_id[own], keys[own], codes, anchors.data[source])
                out.append((row["block"], int(b), *(x.tobytes() for x in numbers)))
            if out:
                kinds = [pa.int64(), pa.int64()] + [pa.binary()] * 6
                names = ["block", "bucket", "sizes", "before", "ids", "keys", "anchors", "text"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), kinds)), names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            anchors = _anchors(row)
            anchors.keep(_told(row, anchors, buckets))
            bounds = bucket_bounds(anchors.hashes[anchors.first], buckets)
            answers = np.zeros(len(anchors.first), np.uint64)
            for told in row["answers"] or ():
                answers[bounds[told["bucket"]] : bounds[told["bucket"] + 1]] = np.frombuffer(told["answers"], np.uint64)
            gone, offsets = anchors.removed(answers), anchors.offsets
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(gone)]
            starts[heads] = gone[heads]
            removed, spans = (np.concatenate([[0], np.cumsum(f)])[offsets] for f in (gone, starts))
            kept = [anchors.data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            numbers = [pa.array(np.diff(x).astype(np.int64)) for x in (offsets, removed, spans)]
            ids = pa.array(anchors.ids, mask=np.frombuffer(row["no_id"], bool))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([ids, *numbers, pa.array(kept, pa.binary())], names)

    hashes = blocks.mapInArrow(send_hashes, "block long, bucket long, hashes binary")
    flags = hashes.groupBy("bucket").applyInArrow(shared_flags, "block long, bucket long, bits binary")
    flags.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("shared")).write.parquet(f"{folder}/flags")
    flagged = blocks.join(spark.read.parquet(f"{folder}/flags"), "block", "left")

    columns = "block long, bucket long, sizes binary, before binary, ids binary, keys binary, anchors binary, text binary"
    contexts = flagged.mapInArrow(send_contexts, columns)
    answers = contexts.groupBy("bucket").applyInArrow(resolve_contexts, "block long, bucket long, answers binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answers")).alias("answers"))
    answers.write.parquet(f"{folder}/answers")
    told = flagged.join(spark.read.parquet(f"{folder}/answers"), "block", "left")
    return told.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same with the SHA-256 of the bytes that are left."""
    left = without_repeated_strings(spark, docs)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
