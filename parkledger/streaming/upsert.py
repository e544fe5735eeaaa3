"""Merge the visit change feed continuously into the current visits table.

The table holds the winning version of every transaction_id, deletes kept as
tombstones so that an older change arriving late can never bring a deleted
visit back. It is stored in buckets of consecutive transaction ids
(``bucket=<k>`` partitions, ``k = transaction_id // ids_per_bucket``).
Transaction ids are a running index and changes mostly close or correct
recent visits, so a micro-batch usually touches the newest few buckets. A
micro-batch rewrites only the buckets it touches:

1. the batch's changes and the touched buckets' current rows are merged with
   the same rule as the batch merge (latest version wins) and written to a
   staging folder for that batch id;
2. the staged buckets replace the table's partitions (dynamic partition
   overwrite).

A small marker, written after step 1, says that the staging output is
complete. A restarted batch that finds its marker only repeats step 2; without
one it stages again, so no change is lost or applied twice. The first write of
the table has a marker as well.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.merge import base_versions, current_visits, latest_versions, update_versions

# Transaction ids per bucket; choose it so a bucket holds a few hundred MB to a few GB.
DEFAULT_IDS_PER_BUCKET = 1 << 22


def _bucket(ids_per_bucket: int):
    return F.floor(F.col("transaction_id") / F.lit(ids_per_bucket)).cast("long")


def bucket_winners(candidates: DataFrame, ids_per_bucket: int) -> DataFrame:
    """The latest versions with their bucket, each bucket in one partition.

    A bucket has all versions of its visits, so this one shuffle serves both the merge and the write.
    """
    rows = candidates.withColumn("bucket", _bucket(ids_per_bucket)).repartition("bucket")
    return latest_versions(rows, also=("bucket",))


def _has_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        reader.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _marker(path: str, name: str = "table") -> str:
    """Where the marker of a complete write lies: beside the written folder, so reads of it never see it."""
    return f"{path.rstrip('/')}-complete/{name}"


def _mark(spark: SparkSession, marker: str) -> None:
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(marker)


def write_once(spark: SparkSession, path: str, write: Callable[[], None]) -> None:
    """Call ``write``, which fills ``path``, unless an earlier call for this path has ended."""
    if not _has_table(spark, _marker(path)):
        write()
        _mark(spark, _marker(path))


def _staging_schema(spark: SparkSession, table: str) -> T.StructType:
    fields = list(spark.read.parquet(table).schema.fields)
    return T.StructType(fields + [T.StructField("batch_id", T.LongType())])


def initialise_table(
    visits: DataFrame, table: str, staging_root: str | None = None, ids_per_bucket: int = DEFAULT_IDS_PER_BUCKET
) -> None:
    """Create the current table from the starting visits, unless it already exists.

    With ``staging_root``, also create the (empty) staging table that
    micro-batches write to, so later checks for a batch's staged output are
    plain reads.
    """
    spark = visits.sparkSession
    writer = bucket_winners(base_versions(visits), ids_per_bucket).write.mode("overwrite").partitionBy("bucket")
    write_once(spark, table, lambda: writer.parquet(table))
    schema = _staging_schema(spark, table)
    if staging_root is not None and not _has_table(spark, staging_root, schema):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("batch_id").parquet(staging_root)


def staged_buckets(spark: SparkSession, table: str, staging_root: str, batch_id: int) -> DataFrame:
    """All rows of the buckets that a batch rewrites, as they are after it."""
    return spark.read.schema(spark.read.parquet(table).schema).parquet(f"{staging_root}/batch_id={batch_id}")


def merge_batch(
    spark: SparkSession, changes: DataFrame, table: str, staging_root: str, batch_id: int, ids_per_bucket: int
) -> None:
    """Merge one batch of changes into the table; safe to repeat for the same batch id."""
    staging = f"{staging_root}/batch_id={batch_id}"
    complete = _marker(staging_root, f"batch_id={batch_id}")
    if not _has_table(spark, complete):
        candidates = update_versions(changes).withColumn("bucket", _bucket(ids_per_bucket))
        touched = candidates.select("bucket").distinct()
        low, high = touched.agg(F.min("bucket"), F.max("bucket")).first()
        # The range prunes the table's partitions; the join leaves out untouched buckets within it.
        current = spark.read.parquet(table).where(F.col("bucket").between(low, high))
        current = current.join(touched, "bucket", "left_semi").drop("bucket")
        merged = bucket_winners(current.unionByName(candidates.drop("bucket")), ids_per_bucket)
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        _mark(spark, complete)
    staged = staged_buckets(spark, table, staging_root, batch_id)
    # Staged files hold one bucket each, so they are copied as they lie, without a shuffle.
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def start_visit_upsert(
    updates: DataFrame,
    table: str,
    staging_root: str,
    checkpoint: str,
    ids_per_bucket: int = DEFAULT_IDS_PER_BUCKET,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging a stream of ``visit_updates`` rows into ``table``.

    ``table`` and ``staging_root`` must have been created by :func:`initialise_table`.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, table, staging_root, batch_id, ids_per_bucket)

    writer = updates.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The live visits of the table: tombstones dropped, one row per transaction_id."""
    return current_visits(spark.read.parquet(table).drop("bucket"))
