"""Parking stays in time: how full a lot was, and vehicles recorded in two places at once.

A stay lasts from its entry up to, but not including, its exit. Both questions are answered from arrivals
and departures in time order, so no stay is ever paired with another.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MICROS = 86_400_000_000


def _stays(visits: DataFrame) -> DataFrame:
    return visits.where("site_id IS NOT NULL AND exit_time > entry_time")


def _with_moments(stays: DataFrame, *keep: str) -> DataFrame:
    """Two rows per stay: ``at`` (epoch microseconds) and ``change``, 1 on arrival and -1 on departure."""
    moments = [
        F.struct(F.unix_micros(name).alias("at"), F.lit(change).alias("change"))
        for name, change in (("entry_time", 1), ("exit_time", -1))
    ]
    return stays.select(*keep, F.inline(F.array(*moments)))


def daily_peak_occupancy(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Most stays present at one instant, per site and UTC day with a stay, and the first such instant.

    Days are worked out apart from each other, so a busy site is spread over many tasks; only one row per
    site and day is then summed up over the days to find how many stays each day began with. A departure
    at midnight belongs to the day that ends.
    """
    moments = _with_moments(_stays(visits), "site_id")
    last_instant = F.when(F.col("change") < 0, F.col("at") - 1).otherwise(F.col("at"))
    moments = moments.withColumn("day", F.floor(last_instant / F.lit(DAY_MICROS)).cast(T.LongType()))
    moments = moments.groupBy("site_id", "day", "at").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("site_id", "day").orderBy("at"))
    days = moments.withColumn("so_far", so_far).groupBy("site_id", "day").agg(
        F.max(F.struct("so_far", (-F.col("at")).alias("earlier"))).alias("top"), F.sum("change").alias("change")
    )

    by_day = Window.partitionBy("site_id").orderBy("day")
    days = days.select(
        "*",
        F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("day").over(by_day).alias("next"),
    )
    # Days without arrivals or departures are as full as the day before them ended.
    left = F.col("before") + F.col("change")
    until = F.when(left > 0, F.col("next") - 1).otherwise(F.col("day"))
    days = days.select("*", left.alias("left"), F.explode(F.sequence("day", until)).alias("on"))
    rose = (F.col("on") == F.col("day")) & (F.col("top.so_far") > 0)
    start = F.col("on") * F.lit(DAY_MICROS)
    found = days.select(
        "site_id",
        F.date_from_unix_date(F.col("on").cast(T.IntegerType())).alias("day"),
        F.when(rose, F.col("before") + F.col("top.so_far"))
        .when(F.col("on") == F.col("day"), F.col("before"))
        .otherwise(F.col("left"))
        .alias("peak"),
        F.timestamp_micros(F.when(rose, -F.col("top.earlier")).otherwise(start)).alias("peak_at"),
    )
    capacity = sites.where("site_id IS NOT NULL").groupBy("site_id").agg(F.max("capacity").alias("capacity"))
    return found.join(capacity, "site_id", "left")


def overlapping_vehicle_visits(visits: DataFrame) -> DataFrame:
    """Stays during which the same vehicle was on another stay, with how many, and how many at other sites.

    A stay overlaps all that began before it ended, less those that had ended when it began, less itself.
    Days are counted apart from each other, then those before each day are added, so a vehicle id that very many
    stays share is spread over tasks. ``visits`` holds each transaction_id once.
    """
    own = ("transaction_id", "vehicle_id", "site_id", "entry_time", "exit_time")
    moments = _with_moments(_stays(visits).where("vehicle_id IS NOT NULL"), *own)
    moments = moments.withColumn("day", F.floor(F.col("at") / F.lit(DAY_MICROS)))
    begins, ends = F.when(F.col("change") > 0, 1), F.when(F.col("change") < 0, 1)

    def with_share(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add what each moment adds to the overlaps of its stay with those that have the same ``keys``."""
        earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = moments.groupBy(*keys, "day").agg(F.count(begins).alias("begun"), F.count(ends).alias("ended"))
        days = days.select(
            *keys, "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("begun", "ended"))
        )
        in_time = Window.partitionBy(*keys, "day").orderBy("at")
        begun = F.count(begins).over(in_time.rangeBetween(Window.unboundedPreceding, -1))
        ended = F.count(ends).over(in_time.rangeBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("begun", begun).withColumn("ended", ended).join(days, [*keys, "day"])
        share = F.when(F.col("change") < 0, F.col("begun_before") + F.col("begun"))
        share = share.otherwise(-F.col("ended_before") - F.col("ended"))
        return rows.withColumn(name, share).drop("begun", "ended", "begun_before", "ended_before")

    moments_with_shares = with_share(with_share(moments, "everywhere", "vehicle_id"), "here", "vehicle_id", "site_id")
    counts = moments_with_shares.groupBy(*own).agg((F.sum("everywhere") - 1).alias("overlaps"), (F.sum("here") - 1).alias("here"))
    return counts.where("overlaps > 0").select(*own, "overlaps", (F.col("overlaps") - F.col("here")).alias("elsewhere"))
