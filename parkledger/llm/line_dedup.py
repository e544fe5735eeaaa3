"""Deleting repeated runs of lines across documents.

A run of lines with at least 50 words in all that occurs earlier in the corpus is deleted; its first
copy, in the document with the smallest id, stays. Of copies that overlap it in the same document, only
what lies outside it goes. Lines are compared whole. Blank lines don't count, and go with the run around
them.

Lines become ids; those that occur once in the corpus end every repeated run and are left out first, by
counts of ids. Prefix doubling names every run of 1, 2, 4, ... lines by the names of its two
halves. Suffixes that begin with equal names are an interval of the suffix array with that common
prefix. For each line the shortest run of enough words that begins there, and the one that ends there,
gets its name from these in a few steps; any longer repeated run is covered by such runs. A document's
lines are named in its own row, so beside ids only the names of runs are shuffled, to find the earliest
place of each. Names are 64-bit hashes in place of sorted ranks: equal runs are all that counts.

Null texts have no lines and stay null. Equal rows (same id, same text) are one document and change
alike. Null ids come first. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkledger.plans.storage import run_folder

MIN_RUN_WORDS = 50
#: Tasks that a very common line is spread over.
SHARES = 8
_WORD = r"[^\x20\x09-\x0D]+"
_LINE = "struct<nth: int, at: int, id: bigint, words: int>"


def _doubled(level: str, half: int) -> Callable[[Column, Column], Column]:
    """Joins a run of ``half`` lines with the one after it."""

    def joined(run: Column, i: Column) -> Column:
        rest = F.get(level, i + half)
        words = run["words"] + rest["words"]
        return F.struct(F.xxhash64(run["name"], rest["name"]).alias("name"), words.alias("words"))

    return joined


def _with_levels(rows: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Adds ``levels`` and tells how many: for k = 0, 1, ... an array with name and words of all runs of 2**k of
    the ``lines``."""
    count = max((min_words - 1).bit_length(), 1)  # lines have a word each, so no run needs more lines
    rows = rows.withColumn("l0", F.transform("lines", lambda r: F.struct(r["id"].alias("name"), r["words"].alias("words"))))
    for k in range(1, count):
        half, last = 1 << (k - 1), f"l{k - 1}"
        heads = F.slice(last, 1, F.greatest(F.size(last) - half, F.lit(0)))
        rows = rows.withColumn(f"l{k}", F.transform(heads, _doubled(last, half)))
    columns = [f"l{k}" for k in range(count)]
    return rows.withColumn("levels", F.array(*columns)).drop(*columns), count


def _shortest_runs(levels: int, min_words: int) -> Column:
    """Structs (name, words, lines, first) of the shortest run of enough words from each line on, where there is one.

    From the longest doubling down, a run grows as long as it still lacks words; one more line completes it."""

    def joined(run: Column, more: Column, lines: Column, first: Column) -> Column:
        return F.struct(
            F.xxhash64(run["name"], more["name"]).alias("name"), (run["words"] + more["words"]).alias("words"),
            (run["lines"] + lines).alias("lines"), first.alias("first"),
        )

    def from_line(first: Column) -> Column:
        def grow(run: Column, k: Column) -> Column:
            more = F.get(F.get("levels", k), run["first"] + run["lines"])
            longer = joined(run, more, F.call_function("shiftleft", F.lit(1), k), run["first"])
            # Beyond the last line the words are null, and the run stays.
            return F.when(run["words"] + more["words"] < min_words, longer).otherwise(run)

        none = F.struct(F.lit(0).cast("long").alias("name"), F.lit(0).alias("words"), F.lit(0).alias("lines"), first.alias("first"))
        return F.aggregate(F.sequence(F.lit(levels - 1), F.lit(0), F.lit(-1)), none, grow)

    runs = F.transform(F.sequence(F.lit(0), F.size("lines") - 1), from_line)
    last_line = F.get("levels", F.lit(0))
    complete = F.transform(
        runs, lambda r: joined(r, F.get(last_line, r["first"] + r["lines"]), F.lit(1), r["first"])
    )
    return F.filter(complete, lambda r: r["words"] >= min_words)


def _placed(backwards: bool) -> Callable[[Column], Column]:
    """A run's name, apart for each direction, with the numbers of the lines at its ends."""
    return lambda run: F.struct(
        F.xxhash64(run["name"], F.lit(backwards)).alias("name"), F.get("at", run["first"]).alias("x"),
        F.get("at", run["first"] + run["lines"] - 1).alias("y"),
    )


def _shared_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document: doc_id, text_hash and, in ``lines``, those lines that occur twice or more in the corpus.

    Only such lines can be part of a repeated run. An entry of nulls stands where others lay between them."""
    lines = F.transform(
        F.split("text", "\\n"),
        lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("id"), F.regexp_count(line, F.lit(_WORD)).alias("words")),
    )
    rows = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    rows = rows.select("doc_id", "text_hash", F.posexplode(F.filter("lines", lambda line: line["words"] > 0)).alias("nth", "line"))
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "line_dedup_lines")
    rows.select("doc_id", "text_hash", "nth", "line.*").write.parquet(at)
    rows = spark.read.parquet(at)
    again = rows.groupBy("id").count().where("count > 1").select("id")
    # A very common line is spread by its document over several tasks.
    again = again.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = rows.withColumn("share", F.pmod("text_hash", F.lit(SHARES)).cast("int")).join(again, ["id", "share"], "left_semi")
    found = rows.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("nth", "at", "id", "words"))).alias("lines"))
    enough = F.aggregate("lines", F.lit(0), lambda n, line: n + line["words"]) >= min_words
    found = found.where(enough)

    def apart(line: Column, i: Column) -> Column:
        gap = line["nth"] > F.get("lines", i - 1)["nth"] + 1
        return F.when(gap, F.array(F.lit(None).cast(_LINE), line)).otherwise(F.array(line))

    return found.withColumn("lines", F.flatten(F.transform("lines", apart)))


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Later copies of runs of lines: doc_id, text_hash, and the numbers of the first and last line, from 0."""
    rows = _shared_lines(docs, min_words)
    # The shortest run that ends at a line is the shortest one that begins there when read backwards.
    for column, backwards in (("ahead", False), ("behind", True)):
        if backwards:
            rows = rows.withColumn("lines", F.reverse("lines"))
        rows, levels = _with_levels(rows, min_words)
        rows = rows.withColumn("runs", _shortest_runs(levels, min_words)).withColumn("at", F.col("lines.at"))
        rows = rows.withColumn(column, F.transform("runs", _placed(backwards))).drop("levels", "runs", "at")
    runs = rows.select("doc_id", "text_hash", F.explode(F.concat("ahead", "behind")).alias("run"))
    ends = F.least("run.x", "run.y").alias("first"), F.greatest("run.x", "run.y").alias("last")
    runs = runs.select("doc_id", "text_hash", "run.name", *ends)
    # Naming costs most, so the runs are written once for both uses below.
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "line_dedup")
    runs.write.parquet(at)
    runs = spark.read.parquet(at)
    place = F.struct("doc_id", "text_hash", "first", "last")
    earliest = runs.groupBy("name").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    again = runs.join(earliest.where("earliest != latest"), "name").where(place != F.col("earliest"))
    # Where a copy begins inside the first one, only what is outside goes.
    here = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("text_hash") == F.col("earliest.text_hash"))
    first = F.when(here, F.greatest("first", F.col("earliest.last") + 1)).otherwise(F.col("first")).alias("first")
    return again.select("doc_id", "text_hash", first, "last").where("first <= last")


def _cut_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Per row of ``docs``: the ``row`` with its new text, the number of its ``lines`` and those ``removed``."""
    spans = F.collect_set(F.sequence("first", "last"))
    found = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    found = found.agg(F.array_distinct(F.flatten(spans)).alias("removed"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    lines = F.split("row.text", "\\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(text)
    n_lines = F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines))
    n_removed = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed"))
    return rows.select(
        F.col("row").withField("text", text).alias("row"), n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of runs of lines deleted from ``text``; its columns stay as they are."""
    return _cut_lines(docs, min_words).select("row.*")


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_lines, n_removed and the SHA-256 of the text that is left."""
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    rows = _cut_lines(docs.select("doc_id", "text"), MIN_RUN_WORDS)
    return rows.select("row.doc_id", "n_lines", "n_removed", digest)
