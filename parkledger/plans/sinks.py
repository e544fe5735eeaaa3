"""Ordered report outputs: positions, report files and JSON files.

Reports are printed in ascending site, then week order. Row positions are
computed without a single-task global window: a site's first position is the
running count of rows of all smaller sites (a window over one row per site),
and rows within a site are numbered by a per-site window. Files are written
by Spark's committer from a range-sorted frame, so the sorted part files of a
report folder concatenate in order and a failed task never leaves a partial
file behind.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import formats

# Titles of the four reports, printed at the head of their files.
REPORT_TITLES = {"A": "Result A", "B": "Result B", "C": "Result C", "D": "Result D"}


def report_file_name(title: str) -> str:
    """File of a report: 'report' + title without spaces + '.txt'."""
    return f"report{title.replace(' ', '')}.txt"


def ordered_positions(rows: DataFrame, keys: list[str], start: int = 1) -> DataFrame:
    """Add ``row_no``: the 1-based position of each row in ascending ``keys`` order.

    ``keys[0]`` must be ``site_id``; ``keys`` must identify rows.
    """
    per_site = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("site_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_site.select("site_id", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("site_id").orderBy(*keys[1:]) if len(keys) > 1 else Window.partitionBy(
        "site_id"
    ).orderBy("site_id")
    numbered = rows.withColumn("_within", F.row_number().over(within))
    joined = numbered.join(offsets, "site_id")
    return joined.withColumn(
        "row_no", (F.col("_offset") + F.col("_within") + F.lit(start - 1)).cast(T.LongType())
    ).drop("_offset", "_within")


def ordered_results(weekly: DataFrame) -> DataFrame:
    """Report C with ``row_no`` in ascending site, week order, sorted that way."""
    numbered = ordered_positions(weekly, ["site_id", "week_year"])
    return numbered.select("row_no", "site_id", "week_year", "total").orderBy("row_no")


def write_ordered_results(weekly: DataFrame, path: str) -> DataFrame:
    """Write report C with ``row_no`` as Parquet in row order and return it in that order.

    The frame is range-partitioned on ``row_no`` and sorted, so the part files,
    read in name order, hold the rows in order.
    """
    ordered_results(weekly).write.mode("overwrite").parquet(path)
    return weekly.sparkSession.read.parquet(path).orderBy("row_no")


def report_line_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Lines of the four report files with their sort keys, without line numbers.

    Columns ``file, part, site_id, seq, text``: ``part`` 0 holds the header
    lines (ordered by ``seq``), ``part`` 1 the report lines ordered by site
    and week (``seq``). Sorting on these keys gives every file in order.
    """
    parts = []
    for name, title in REPORT_TITLES.items():
        rows = reports[name]
        count = rows.agg(F.count(F.lit(1)).alias("n"))
        items = F.concat(F.col("n").cast("string"), F.lit(" items"))
        if name == "D":
            header = [F.struct(F.lit(1).alias("seq"), F.concat(F.lit(f"{title}: "), items).alias("text"))]
        else:
            header = [
                F.struct(F.lit(1).alias("seq"), F.lit(f"{title}:").alias("text")),
                F.struct(F.lit(2).alias("seq"), items.alias("text")),
            ]
        head = count.select(F.inline(F.array(*header))).select(
            F.lit(0).alias("part"), F.lit(None).cast(T.LongType()).alias("site_id"), "seq", "text"
        )
        if name in ("A", "B"):
            body = formats.site_text_report(rows).select(
                F.lit(1).alias("part"), "site_id", F.lit(0).alias("seq"), F.col("line").alias("text")
            )
        else:
            fmt = formats.weekly_text_report if name == "C" else formats.change_text_report
            body = fmt(rows).select(
                F.lit(1).alias("part"), "site_id", F.col("week_year").alias("seq"), F.col("line").alias("text")
            )
        parts.append(head.unionByName(body).withColumn("file", F.lit(report_file_name(title))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("file", "part", "site_id", "seq", "text")


def numbered_report_lines(line_rows: DataFrame) -> DataFrame:
    """``file, line_no, text`` of the report files, numbered from 1 in file order.

    A line's number is the count of lines of the same file in earlier
    ``(part, site_id)`` groups (a running sum over one row per site and
    file) plus its place within its group (a window per site).
    """
    # Header lines carry no site; they are keyed apart by ``part``, so any filler value is safe.
    keyed = line_rows.withColumn("_site", F.coalesce(F.col("site_id"), F.lit(0).cast(T.LongType())))
    group = ["file", "part", "_site"]
    sizes = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("part", "_site").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("seq"))
    numbered = keyed.select(*group, "text", within.alias("_within")).join(offsets, group, "inner")
    return numbered.select(
        "file", (F.col("_offset") + F.col("_within")).cast(T.LongType()).alias("line_no"), "text"
    )


def write_report_files(line_rows: DataFrame, folder: str) -> None:
    """Write the report files under ``<folder>/reports/file=<name>``, replacing earlier runs.

    One range-partitioned sort orders all four files at once; Spark's
    committer publishes only complete task outputs, and the part files of a
    report folder, read in name order, give the report in order.
    """
    keys = ["file", "part", "site_id", "seq"]
    ordered = line_rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("file", "text").write.mode("overwrite").partitionBy("file").text(f"{folder}/reports")


def report_files_folder(folder: str, file_name: str) -> str:
    """Folder holding the part files of one written report."""
    return f"{folder}/reports/file={file_name}"


def json_documents(reports: dict[str, DataFrame], range_sep: str = "-") -> dict[str, DataFrame]:
    """Per-site JSON documents of the four reports."""
    return {
        "A": formats.site_json_report(reports["A"]),
        "B": formats.site_json_report(reports["B"]),
        "C": formats.weekly_json_report(reports["C"]),
        "D": formats.change_json_report(reports["D"], sep=range_sep),
    }


def merged_json_reports(reports: dict[str, DataFrame], range_sep: str = "-") -> DataFrame:
    """One row per report 'A'-'D' with its merged JSON object."""
    docs = json_documents(reports, range_sep)
    out = None
    for name in ("A", "B", "C", "D"):
        one = formats.merged_json(docs[name]).select(F.lit(name).alias("report"), "json")
        out = one if out is None else out.unionByName(one)
    return out


def write_json_reports(reports: dict[str, DataFrame], folder: str, range_sep: str = "-") -> None:
    """Write each report's per-site JSON documents, in site order, to ``<folder>/json/report=<X>``."""
    docs = None
    for name, one in json_documents(reports, range_sep).items():
        one = one.select(F.lit(name).alias("report"), "site_id", "json")
        docs = one if docs is None else docs.unionByName(one)
    ordered = docs.repartitionByRange("report", "site_id").sortWithinPartitions("report", "site_id")
    ordered.select("report", "json").write.mode("overwrite").partitionBy("report").text(f"{folder}/json")
