"""Licences of files: by notices in their text, else by the nearest licence file above them.

Parts of texts are compared with template notices, as TF-IDF vectors. Parts are lines, alone and with
their neighbours, and their sentences, for short notices that may be wrapped; and blocks for headers and licence texts: a
licence file as a whole, else what lies between empty lines, or a row of comment lines. Weights come from
the templates, so vectors are sparse: only words that some template has count towards the product, and a
part's other words add to its length. A part can only reach the least cosine with a template if it has
enough of its strong words (those whose weight the weak ones together cannot replace), and if the words of
all templates make up enough of its own length. Other parts are passed by where they are read.

A licence file (LICENSE, COPYING and the like) also speaks for all files below its directory that have no
notice of their own; the nearest one counts. Ancestor directories are joined by path.

Null texts have no notice, null paths no directory; either gives null columns. Repeated rows are scanned
alike. Empty tables give empty results.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parkledger.llm.license_templates import TEMPLATES
from parkledger.plans.storage import run_folder

MIN_COSINE = 0.6

#: Templates of up to so many different words are short: lines are compared with them.
SHORT = 16
#: Words that most English text has.
COMMON_WORDS = frozenset(
    "a all an and any are as at be been but by can for from had has have he her his if in is it its may more no not of on "
    "one or other our out so such than that the their them then there these they this to under up use was we were what "
    "when which who will with would you your".split()
)
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
_MARK = r"[ \t]*(?:#|//|\*|;|--|%|\.\.)"
_LAST_COMMENT_LINE = rf"(?m)^({_MARK}[^\n]*\n)(?!{_MARK})"


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), "")


def template_weights(templates: DataFrame) -> DataFrame:
    """Rows (license, word, idf, weight) of the unit vectors of ``templates`` (license, notice)."""
    counts = templates.select("license", F.explode(_words("notice")).alias("word")).groupBy("license", "word").count()
    total = templates.select(F.count_distinct("license").alias("total"))
    known = counts.groupBy("word").agg(F.count("*").alias("df")).join(F.broadcast(total))  # one row
    known = known.select("word", (F.log((1 + F.col("total")) / (1 + F.col("df"))) + 1).alias("idf"))
    raw = counts.join(known, "word").withColumn("raw", F.col("count") * F.col("idf"))
    length = raw.groupBy("license").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return raw.join(length, "license").select("license", "word", "idf", (F.col("raw") / F.col("length")).alias("weight"))


def strong_words(weights: list[Row], least: float) -> tuple[list[str], int]:
    """Words, and of how many of them a part needs to reach the cosine ``least`` with any template.

    The others together weigh too little: common words, and short ones if all templates are short."""
    by_license = defaultdict(list)
    for row in sorted(weights, key=lambda r: (r["word"] not in COMMON_WORDS, len(r["word"]), r["weight"], r["word"])):
        by_license[row["license"]].append((row["word"], row["weight"] ** 2))
    long = all(len(words) > SHORT for words in by_license.values())
    strong, weak = set(), defaultdict(float)
    for name, words in by_license.items():
        for word, square in words:
            if weak[name] + square >= least**2 or long and word not in COMMON_WORDS:
                strong.add(word)
            else:
                weak[name] += square
    needed = []
    for words in by_license.values():
        left, n = least**2 - sum(square for word, square in words if word not in strong), 0
        for square in sorted((square for word, square in words if word in strong), reverse=True):
            if left <= 0:
                break
            left, n = left - square, n + 1
        needed.append(n)
    return sorted(strong), max(1, min(needed))


def _enough(part: Column, weights: list[Row], least: float) -> Column:
    """Whether ``part`` has the strong words that it takes to reach the cosine with one of the templates."""
    strong, needed = strong_words(weights, least)
    return F.size(F.filter(F.array_distinct(_words(part)), lambda word: word.isin(strong))) >= needed


def _length(part: Column, weights: list[Row], unknown_idf: float, least: float) -> Column:
    """The length of the vector of ``part``, null where it can't reach the cosine with any template.

    To reach it, words that templates have must make up enough of the length, and so must the product with a
    vector that has the largest weight of each word in any template."""
    by_idf = defaultdict(list)
    for row in weights:
        by_idf[row["idf"]].append(row)

    def entry(idf: float, product: float) -> Column:
        return F.struct(F.lit(idf).alias("idf"), F.lit(product).alias("product"))

    def weighed(word: Column) -> Column:
        found = F.when(~word.isin(sorted({row["word"] for row in weights})), entry(-unknown_idf, 0.0))
        for idf, rows in sorted(by_idf.items()):  # words of many templates are the most common ones
            found = found.when(word.isin(sorted({r["word"] for r in rows})), entry(idf, idf * max(r["weight"] for r in rows)))
        return F.struct(word.alias("word"), found.alias("of"))

    # Equal words follow each other; a negative sum is one of unknown words.
    def add(sums: Column, at: Column) -> Column:
        again = at["word"] == sums["word"]
        square = F.when(again, 0.0).otherwise(sums["run"] * sums["run"])
        return F.struct(
            at["word"].alias("word"),
            (F.when(again, sums["run"]).otherwise(0.0) + at["of"]["idf"]).alias("run"),
            (sums["known"] + F.when(sums["run"] > 0, square).otherwise(0.0)).alias("known"),
            (sums["all"] + square).alias("all"),
            (sums["product"] + at["of"]["product"]).alias("product"),
        )

    def length(sums: Column) -> Column:
        last = sums["run"] * sums["run"]
        known = sums["known"] + F.when(sums["run"] > 0, last).otherwise(0.0)
        needed = (least - 1e-6) ** 2 * (sums["all"] + last)  # cosines are rounded
        return F.when((known >= needed) & (sums["product"] * sums["product"] >= needed), F.sqrt(sums["all"] + last))

    start = F.struct(F.lit("").alias("word"), *(F.lit(0.0).alias(n) for n in ("run", "known", "all", "product")))
    return F.aggregate(F.transform(F.array_sort(_words(part)), weighed), start, add, length)


def _with_neighbours(text: Column) -> Column:
    """The lines of ``text`` as (before, line, after)."""

    def around(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.transform(places, lambda i: F.struct(*(F.get(lines, i + n).alias(k) for n, k in ((-1, "before"), (0, "line"), (1, "after")))))

    return F.transform(F.array(F.split(text, "\n")), around)[0]


def parts(files: DataFrame, weights: list[Row], unknown_idf: float, least: float) -> DataFrame:
    """The lines, neighbouring lines and blocks of ``files`` that can reach the cosine, in the column ``line``, with their ``length``."""
    by_license = defaultdict(list)
    for row in weights:
        by_license[row["license"]].append(row)
    short = [row for rows in by_license.values() if len(rows) <= SHORT for row in rows]
    long = [row for rows in by_license.values() if len(rows) > SHORT for row in rows]
    keys = [c for c in files.columns if c != "text"]
    found = []
    if short:
        lines = files.where("text is not null").select(*keys, F.explode(_with_neighbours(F.col("text"))).alias("at"))
        lines = lines.where(_enough(F.col("at.line"), short, least))
        groups = [("line",), ("before", "line"), ("line", "after"), ("before", "line", "after")]
        near = F.array_distinct(F.array(*(F.concat_ws(" ", *(f"at.{c}" for c in names)) for names in groups)))
        joined = F.concat_ws(" ", "at.before", "at.line", "at.after")
        sentences = F.array_union(F.split("at.line", r"\.\s+"), F.split(joined, r"\.\s+"))
        lines = lines.select(*keys, F.explode(F.array_union(near, sentences)).alias("line"))
        found.append(lines.where(_enough(F.col("line"), short, least)))
    if long:
        split = F.split(F.regexp_replace("text", _LAST_COMMENT_LINE, "$1\n"), r"\n\s*\n")
        blocks = F.when(F.col("path").rlike(_LICENSE_FILE), F.array_union(F.array("text"), split)).otherwise(split)
        blocks = files.select(*keys, F.explode(blocks).alias("line"))
        found.append(blocks.where(_enough(F.col("line"), long, least)))
    every = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    # Exploded, so that the length is worked out once and not again for the filter.
    length = F.explode(F.array(_length(F.col("line"), weights, unknown_idf, least))).alias("length")
    return every.select("*", length).where("length is not null")


def score_lines(lines: DataFrame, weights: list[Row], least: float) -> DataFrame:
    """The best template of each distinct line (columns line_id, line, length) that reaches the cosine: line_id, cosine, license."""
    table = lines.sparkSession.createDataFrame(weights, "license string, word string, idf double, weight double")
    known = F.filter(_words("line"), lambda word: word.isin(sorted({row["word"] for row in weights})))
    words = lines.dropDuplicates(["line_id"]).select("line_id", "length", F.explode(known).alias("word"))
    words = words.groupBy("line_id", "length", "word").count()
    products = words.join(F.broadcast(table), "word").groupBy("line_id", "length", "license")  # some hundred words a template
    scored = products.agg(F.sum(F.col("count") * F.col("idf") * F.col("weight")).alias("product"))
    scored = scored.withColumn("cosine", F.round(F.col("product") / F.col("length"), 6))
    best = scored.where(F.col("cosine") >= least).groupBy("line_id").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("line_id", "best.*")


def scan_licenses(
    spark: SparkSession, files: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, least: float = MIN_COSINE
) -> DataFrame:
    """Per row of ``files`` (doc_id, path, text): doc_id, path, license, cosine, and ``found_in``: "notice" for the
    file's own, else the directory of the licence file that covers it. All three are null if there is none."""
    named = [(f"{name}/{n}", text) for name, texts in (notices or TEMPLATES).items() for n, text in enumerate(texts)]
    templates = spark.createDataFrame(named, "license string, notice string")
    weights = template_weights(templates).collect()  # at most some hundred words for each template
    unknown_idf = math.log(1 + len(named)) + 1

    directory = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    files = files.select("doc_id", "path", F.xxhash64("text").alias("text_hash"), directory.alias("directory"), "text")
    at = run_folder(spark, "license_scan")
    parts(files, weights, unknown_idf, least).write.parquet(at)
    lines = spark.read.parquet(at)
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    scores = score_lines(lines.select("line_id", "line", "length"), weights, least)
    scores = scores.withColumn("license", F.substring_index("license", "/", 1))
    best = F.max(F.struct("cosine", "license")).alias("best")
    own = lines.join(scores, "line_id").groupBy("doc_id", "path", "text_hash", "directory").agg(best)

    by_directory = own.where(F.col("path").rlike(_LICENSE_FILE)).groupBy("directory").agg(F.max("best").alias("best"))
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    ancestors = files.select("directory").distinct().where("directory is not null")
    ancestors = ancestors.select(F.col("directory").alias("below"), F.explode(F.array_distinct(above)).alias("directory"))
    nearest = ancestors.join(by_directory, "directory").groupBy("below").agg(
        F.max(F.struct(F.length("directory").alias("n"), "directory", "best")).alias("nearest")
    )

    own = own.select(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "path", "text_hash")), "best")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("doc_id", "path", "text_hash")]
    found = files.drop("text").join(own, same, "left").join(nearest, F.col("directory") == F.col("below"), "left")
    best = F.coalesce("best", "nearest.best")
    found_in = F.when(F.col("best").isNotNull(), "notice").otherwise(F.col("nearest.directory"))
    return found.select(
        "doc_id", "path", best["license"].alias("license"), best["cosine"].alias("cosine"), found_in.alias("found_in")
    )
