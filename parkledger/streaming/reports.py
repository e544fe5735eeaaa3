"""Reports A-D kept current over a stream of visits.

The stream is reduced to the same pre-aggregate the batch jobs use, one row
per ``(site_id, week_year, weekend)``, held by Spark's state store. Late rows
simply update their group; nothing is dropped, so the final tables equal the
batch reports over everything read. State size is bounded by sites x 53 x 2,
not by the number of visits.

Each micro-batch receives the complete pre-aggregate and overwrites the
published report tables, so re-running a batch after a failure is harmless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.revenue import compact_revenue
from ..plans.reports import long_format, reports_from_compact
from ..schema import WEEKEND_DAYS

REPORTS = ("A", "B", "C", "D")


def report_table(out_dir: str, report: str) -> str:
    """Folder of a published report table."""
    return f"{out_dir}/tables/{report}"


def start_report_stream(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    reports: tuple[str, ...] = REPORTS,
    weekend_days: tuple[int, ...] = WEEKEND_DAYS,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start publishing ``reports`` from streaming revenue rows.

    ``rows`` carries ``(site_id, week_year, iso_day, cents)``. Each requested
    report is written to ``<out_dir>/tables/<report>``; when all of A-D are
    requested they are published together as one long-format table,
    ``<out_dir>/tables/all``, in a single write per micro-batch.
    ``available_now`` processes what has landed and stops; otherwise the query
    runs every 10 seconds until stopped.
    """
    state = compact_revenue(rows, weekend_days)
    together = set(REPORTS) <= set(reports)

    def publish(batch: DataFrame, batch_id: int) -> None:
        built = reports_from_compact(batch)
        if together:
            long_format(built).write.mode("overwrite").parquet(report_table(out_dir, "all"))
            return
        batch.persist()
        try:
            for name in reports:
                built[name].write.mode("overwrite").parquet(report_table(out_dir, name))
        finally:
            batch.unpersist()

    writer = state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
