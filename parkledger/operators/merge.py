"""Apply the visit change feed: the current state of every visit.

Candidates for a transaction_id are its ``visits`` rows (version time
``loaded_at``) and its ``visit_updates`` rows (version time ``updated_at``).
The latest version time wins; on equal times an update beats a visits row and
a larger ``update_id`` beats a smaller one. A winning delete removes the visit;
updates for unknown ids insert it. Values are copied unchanged.

The winner is a ``max`` over a struct ordered by (version time, source rank,
update_id): an aggregate with partial (map-side) aggregation, so a visit with
many changes never collects its versions in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a visit carried through the merge.
STATE_COLUMNS = (
    "site_id",
    "user_id",
    "vehicle_id",
    "payment_status",
    "entry_time",
    "exit_time",
    "price",
    "utc_offset_min",
)

MERGED_COLUMNS = ("transaction_id", *STATE_COLUMNS, "version_at", "source")


def base_versions(visits: DataFrame) -> DataFrame:
    """Visits rows as merge candidates."""
    return visits.select(
        "transaction_id",
        F.col("loaded_at").alias("version_at"),
        F.lit(0).alias("rank"),
        F.lit(None).cast(T.LongType()).alias("update_id"),
        F.lit(False).alias("deleted"),
        *STATE_COLUMNS,
    )


def update_versions(updates: DataFrame) -> DataFrame:
    """Change-feed rows as merge candidates (deletes carry no visit values)."""
    return updates.select(
        "transaction_id",
        F.col("updated_at").alias("version_at"),
        F.lit(1).alias("rank"),
        "update_id",
        (F.lower(F.col("op")) == F.lit("delete")).alias("deleted"),
        *STATE_COLUMNS,
    )


def latest_versions(candidates: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The winning candidate per transaction_id, deletes included (as tombstones).

    Columns in ``also`` follow from the transaction_id and are kept.
    """
    order = ["version_at", "rank", "update_id", "deleted"]
    winner = F.max(F.struct(*order, *STATE_COLUMNS)).alias("w")
    picked = candidates.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id", *also).agg(winner)
    return picked.select("transaction_id", *[F.col(f"w.{c}").alias(c) for c in order + list(STATE_COLUMNS)], *also)


def current_visits(winners: DataFrame) -> DataFrame:
    """Drop tombstones and shape winners as merged visit rows."""
    live = winners.where(~F.col("deleted"))
    return live.select(
        "transaction_id",
        *STATE_COLUMNS,
        "version_at",
        F.when(F.col("rank") == F.lit(1), F.lit("update")).otherwise(F.lit("base")).alias("source"),
    )


def visit_upsert_merge(visits: DataFrame, updates: DataFrame) -> DataFrame:
    """The current visits after applying every change; one row per live transaction_id."""
    candidates = base_versions(visits).unionByName(update_versions(updates))
    return current_visits(latest_versions(candidates))


def as_visits(merged: DataFrame) -> DataFrame:
    """Merged rows in the shape of the visits table (``version_at`` as ``loaded_at``)."""
    return merged.select(
        "transaction_id", *STATE_COLUMNS, F.col("version_at").alias("loaded_at")
    )
