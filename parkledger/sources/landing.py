"""Read landed CSV files as numbered lines (``file_name, line_no, line``).

This is the shape every CSV query of the package starts from. Line numbers
are exact and 1-based per file, and the text files are read once:

* each scan task reads whole splits of files, in order, so a row's
  ``monotonically_increasing_id`` minus the first id of its split is its
  position in the split. The lines are written with their split and id to the
  shared folder, so a later change of executors cannot move the splits;
* one small row per split (its first id and line count) gives the split's
  first line number as a running sum over the file's earlier splits;
* that table (one row per split, bounded by input size / split size: about
  400 thousand rows, some 40 MB, for 100 TB read in 256 MB splits) is joined
  back; Spark broadcasts it below its own size threshold.

Lines are split on line feeds only, so a carriage return before the line
feed stays in the line for the parser to remove, as it does for stored lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.storage import run_folder


def _split_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def number_split_lines(raw: DataFrame) -> DataFrame:
    """Number ``file_name, _split, line`` rows of a text scan as ``file_name, line_no, line``.

    ``raw`` must come straight from the scan (no shuffle in between), so that
    each task still holds whole splits in file order.
    """
    spark = raw.sparkSession
    written = run_folder(spark, "numbered_lines")
    raw.withColumn("_id", F.monotonically_increasing_id()).write.parquet(written)
    raw = spark.read.parquet(written)
    splits = raw.groupBy("file_name", "_split").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name",
        "_split",
        "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before"),
    )
    joined = raw.join(splits, ["file_name", "_split"])
    line_no = F.col("_lines_before") + (F.col("_id") - F.col("_first_id")) + F.lit(1)
    return joined.select("file_name", line_no.cast(T.LongType()).alias("line_no"), "line")


def read_csv_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Lines of the text files under ``path`` with their file and 1-based line number.

    Numbering writes the lines once before their numbers are worked out.
    Jobs that never look at line numbers, such as the revenue reports, pass
    ``numbered=False`` and get a null ``line_no`` from a single read.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if not numbered:
        return text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast(T.LongType()).alias("line_no"),
            F.col("value").alias("line"),
        )
    return number_split_lines(_split_lines(text))


def stream_csv_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files as they land in ``path``: ``file_name, _split, line``.

    A file is never split across micro-batches, so numbering each batch with
    :func:`number_split_lines` gives the same numbers as reading all files at once.
    """
    reader = spark.readStream.option("lineSep", "\n").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _split_lines(reader.text(path))
