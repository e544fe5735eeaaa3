"""Reports A-D kept current over the visit change feed.

Each micro-batch is merged into the current visits table, which rewrites the buckets of transaction ids that
it touches (see :mod:`.upsert`). Beside that table lies one of revenue sums per bucket, site, week and weekend
flag. The sums of a rewritten bucket are taken anew from its rows and replace the old ones, by which all that
replaced and deleted versions had added is gone. The reports are then summed from this small table alone.

Sums depend on nothing but the rows of their bucket, so a batch that is repeated after a stop counts nothing
twice, and neither the order in which changes arrive nor the batches they come in matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.revenue import compact_revenue, revenue_rows
from ..plans.reports import long_format, reports_from_compact
from .reports import report_table
from .upsert import DEFAULT_IDS_PER_BUCKET, initialise_table, merge_batch, staged_buckets, write_once


def _bucket_sums(winners: DataFrame) -> DataFrame:
    """Revenue sums per bucket, and one row without a site for each bucket.

    That row keeps a bucket present when none of its visits counts any more; without it the overwrite would
    leave the bucket's old sums in place.
    """
    sums = compact_revenue(revenue_rows(winners.where("NOT deleted"), also=("bucket",)), also=("bucket",))
    return sums.unionByName(winners.select("bucket").distinct(), allowMissingColumns=True)


def _write_sums(winners: DataFrame, path: str, buckets: str) -> None:
    """Replace the sums of all buckets (``static``) or of those in ``winners`` (``dynamic``)."""
    writer = _bucket_sums(winners).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
    writer.option("partitionOverwriteMode", buckets).parquet(path)


def publish(spark: SparkSession, out_dir: str) -> None:
    """Write reports A-D in long format from the sums of all buckets."""
    sums = spark.read.parquet(f"{out_dir}/revenue_sums").where("site_id IS NOT NULL")
    long_format(reports_from_compact(sums)).write.mode("overwrite").parquet(report_table(out_dir, "all"))


def start_change_reports(
    visits: DataFrame,
    changes: DataFrame,
    out_dir: str,
    checkpoint: str,
    ids_per_bucket: int = DEFAULT_IDS_PER_BUCKET,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish reports A-D over ``visits`` and keep them current over the stream ``changes``.

    ``<out_dir>/visits_current`` holds the current visits and ``<out_dir>/tables/all`` the reports. ``visits``
    is only read on the first start; later ones go on from the written tables.
    """
    spark = visits.sparkSession
    table, staging, sums = f"{out_dir}/visits_current", f"{out_dir}/staging", f"{out_dir}/revenue_sums"
    initialise_table(visits, table, staging, ids_per_bucket)

    def first_reports() -> None:
        _write_sums(spark.read.parquet(table), sums, "static")
        publish(spark, out_dir)

    # A batch cut short by a stop is repeated whole, sums and reports included, so later starts need no more.
    write_once(spark, sums, first_reports)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_batch(session, batch, table, staging, batch_id, ids_per_bucket)
        _write_sums(staged_buckets(session, table, staging, batch_id), sums, "dynamic")
        publish(session, out_dir)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
