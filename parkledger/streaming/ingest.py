"""Land CSV files continuously as typed visit rows, with quarantine and counts.

The file source records in the checkpoint which files each micro-batch took,
so every landed line is processed in exactly one batch. Each batch writes its
kept rows, its malformed lines and its counts into a ``batch_id=<n>``
partition of three tables, replacing that partition if the batch runs again
after a failure; no line can appear twice.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.jobs import read_back
from ..schema import VISIT_LINES_SCHEMA
from ..sources.csv_lines import kept_lines, landed_columns, parse_lines, quarantined_lines
from ..sources.landing import number_split_lines
from .sources import stream_folder

log = logging.getLogger("parkledger.streaming.ingest")


def _partition(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_csv_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    null_text: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing streaming lines into ``<out_dir>/visits``.

    ``lines`` is either a stream of stored lines (``file_name, line_no, line``)
    or a stream of raw files from :func:`parkledger.sources.landing.stream_csv_files`,
    whose lines are numbered per micro-batch.

    Malformed lines go to ``<out_dir>/quarantine`` and per-batch counts of read,
    kept and malformed lines to ``<out_dir>/batch_counts``.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        if "_split" in batch.columns:
            batch = number_split_lines(batch)
        parsed = landed_columns(parse_lines(batch, null_text=null_text))
        parsed = read_back(parsed, _partition(f"{out_dir}/parsed_lines", batch_id))
        kept_lines(parsed).write.mode("overwrite").parquet(_partition(f"{out_dir}/visits", batch_id))
        quarantined_lines(parsed).write.mode("overwrite").parquet(_partition(f"{out_dir}/quarantine", batch_id))
        counts = parsed.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if((F.col("kind") == F.lit("data")) & ~F.col("malformed")).alias("kept"),
            F.count_if(F.col("malformed")).alias("malformed"),
        )
        counts.write.mode("overwrite").parquet(_partition(f"{out_dir}/batch_counts", batch_id))
        log.info("csv ingest batch %s landed", batch_id)

    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_visits(spark, out_dir: str) -> DataFrame:
    """The typed visits landed so far (without the batch partition column)."""
    return spark.read.parquet(f"{out_dir}/visits").drop("batch_id")


def _append(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append streaming rows to a Parquet folder.

    The file sink records committed batches in its own log, and readers of the folder follow that log, so each
    row is seen exactly once across restarts.
    """
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_parse_stream(
    lines: DataFrame, out_dir: str, checkpoint: str, null_text: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Parse a stream of stored lines once, into ``<out_dir>/parsed_lines``, for the streams that follow."""
    parsed = landed_columns(parse_lines(lines, null_text=null_text))
    return _append(parsed, f"{out_dir}/parsed_lines", checkpoint, available_now)


def parsed_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stream the lines that :func:`start_parse_stream` has written."""
    stored = spark.createDataFrame([], VISIT_LINES_SCHEMA)
    return stream_folder(spark, f"{out_dir}/parsed_lines", landed_columns(parse_lines(stored)).schema)


def start_quarantine_stream(
    parsed: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the malformed ones of a stream of parsed lines to ``<out_dir>/quarantine``."""
    return _append(quarantined_lines(parsed), f"{out_dir}/quarantine", checkpoint, available_now)
