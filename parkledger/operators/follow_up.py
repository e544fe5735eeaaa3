"""Payments that could not be collected, each with the vehicle's next paid visit.

An as-of join in two steps. Visits of one vehicle and day are searched together; where that day has no later
paid visit, the first one of a later day is taken from a table with one row per vehicle and day. So a vehicle
id that very many visits share, such as a placeholder for plates that were not read, is spread over its days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FOREGONE_STATUS
from .eligibility import has_required, is_completed

DAY_MICROS = 86_400_000_000


def foregone_payment_follow_up(visits: DataFrame) -> DataFrame:
    """One row per foregone payment, with the paid visit of the same vehicle that enters next, at any site.

    Visits that lack a required field are left out. Of paid visits that enter at the same time the smallest
    transaction_id counts; ``next_`` columns are null where no paid visit follows. ``visits`` holds each
    transaction_id once.
    """
    foregone = F.lower("payment_status") == FOREGONE_STATUS
    paid = F.when(is_completed(F.col("payment_status")), F.struct("entry_time", "transaction_id", "site_id"))
    rows = visits.where(has_required()).withColumn("paid", paid).where(foregone | F.col("paid").isNotNull())
    rows = rows.withColumn("at", F.unix_micros("entry_time")).withColumn("day", F.floor(F.col("at") / DAY_MICROS))

    # Latest first, so that the frames grow row by row.
    later = Window.partitionBy("vehicle_id", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("vehicle_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("vehicle_id", "day").agg(F.min("paid").alias("first"))
    days = days.select("vehicle_id", "day", F.min("first").over(later_days).alias("on_later_day"))

    found = rows.withColumn("on_same_day", F.min("paid").over(later)).where(foregone).join(days, ["vehicle_id", "day"])
    found = found.withColumn("next", F.coalesce("on_same_day", "on_later_day"))
    return found.select(
        "transaction_id",
        "site_id",
        "user_id",
        "vehicle_id",
        "entry_time",
        "price",
        *(F.col(f"next.{name}").alias(f"next_{name}") for name in ("transaction_id", "site_id", "entry_time")),
    )
