"""Removing benchmark passages from training documents.

A benchmark item is normalised to lower-case words (runs of letters, digits and characters beyond
ASCII; only A-Z are lowered) and cut into windows of ten words; a shorter item is one window. A
document word is hit if it lies in an occurrence of a window.

The windows form a hash set. A document looks up every fifth run of five words in it: any occurrence
of a window holds one such run at a known place, and the ten words around a match are then compared
with the window itself. So the whole text is scanned, and a match is always a real one. Shorter items
use shorter runs, of half their length. The set is broadcast if its measured size stays below a
limit; beyond that Spark joins it by a shuffle.

Null texts and texts without words have no hits; null or empty benchmark items have no windows.
Repeated rows are judged alike. Empty tables give empty results or no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Larger sets of benchmark windows are joined by a shuffle.
BROADCAST_BYTES = 64 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _normal(words: Column) -> Column:
    """Words as one text with A-Z lowered."""
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def _run_hash(words: Column) -> Column:
    """Hash that finds equal runs of words; lowering every letter is quicker and never parts equal ones."""
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (run, run_hash, skip, size, window, item): after ``skip`` words, a window of ``size`` words holds a
    hashed run of ``run`` words. A run is half a window, so one always begins at a multiple of its length."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    cut = F.transform(starts, lambda i: F.slice("words", i, F.col("size")))
    windows = items.select("item", "size", F.explode(cut).alias("words"))
    windows = windows.withColumn("run", F.ceil(F.col("size") / 2).cast("int"))
    windows = windows.select("*", F.explode(F.sequence(F.lit(0), F.col("run") - 1)).alias("skip"))
    run_hash = _run_hash(F.slice("words", F.col("skip") + 1, F.col("run")))
    return windows.select(
        "run", run_hash.alias("run_hash"), "skip", "size", _normal(F.col("words")).alias("window"), "item"
    ).distinct()


def hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of benchmark windows: doc_id, text_hash, number of the first word, size, item."""
    windows = benchmark_windows(benchmark)
    size = F.sum(F.octet_length("window") + 96)
    facts = windows.agg(size.alias("bytes"), F.sort_array(F.collect_set("run")).alias("runs")).first()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))

    def looked_up(run: int) -> Column:
        """Every ``run``-th run of words, with the words around it that a window may reach."""

        def around(i: Column) -> Column:
            begin = F.greatest(i - run + 1, F.lit(0))
            near = F.slice("words", begin + 1, 3 * run)
            found = _run_hash(F.slice("words", i + 1, F.lit(run)))
            return F.struct(
                F.lit(run).alias("run"), found.alias("run_hash"), (i - begin).alias("before"), begin.alias("begin"),
                near.alias("near"),
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - run, F.lit(0)), F.lit(run))
        return F.transform(starts, around)

    runs = facts["runs"] or [WINDOW_WORDS // 2]
    rows = rows.select("doc_id", "text_hash", F.explode(F.concat(*map(looked_up, runs))).alias("r"))
    if (facts["bytes"] or 0) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    found = rows.select("doc_id", "text_hash", "r.*").join(windows, ["run", "run_hash"]).where("before >= skip")
    lead = F.col("before") - F.col("skip")
    found = found.where(_normal(F.slice("near", lead + 1, F.col("size"))) == F.col("window"))
    return found.select("doc_id", "text_hash", (F.col("begin") + lead).alias("first"), "size", "item")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n_words, n_hit (words), ``items`` found and contaminated."""
    spans = F.collect_set(F.struct("first", "size"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["first"] + s["size"] - 1)))
    by_text = hits(docs, benchmark).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("hit"), F.sort_array(F.collect_set("item")).alias("found")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(_words("text")).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return rows.join(by_text, same, "left").select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same with the items as their number and the SHA-256 of their comma-joined ids."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window; their columns stay as they are."""
    found = hits(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return rows.join(found, same, "anti").select("row.*")
