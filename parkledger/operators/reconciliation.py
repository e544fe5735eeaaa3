"""Cross-check reports A, C and D per site.

A site's weekly totals must add up to its total, and its week-over-week
changes must telescope to its last week minus week 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import MONEY


def report_reconciliation(totals: DataFrame, weekly: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per site of report A with the sums of C and D and an ``ok`` flag.

    ``totals`` is report A, ``weekly`` report C and ``changes`` report D. All
    three are small per-site tables, so the joins are cheap.
    """
    c = weekly.groupBy("site_id").agg(
        F.sum("total").cast(MONEY).alias("weekly_sum"),
        F.max(F.when(F.col("week_year") == F.lit(1), F.col("total"))).alias("first_week"),
        F.max_by("total", "week_year").alias("last_week"),
    )
    d = changes.groupBy("site_id").agg(F.sum("total").cast(MONEY).alias("change_sum"))
    joined = totals.select("site_id", F.col("total").alias("revenue")).join(c, "site_id", "left").join(
        d, "site_id", "left"
    )
    zero = F.lit(0).cast(MONEY)
    out = joined.select(
        "site_id",
        "revenue",
        F.coalesce("weekly_sum", zero).alias("weekly_sum"),
        F.coalesce("change_sum", zero).alias("change_sum"),
        F.coalesce("first_week", zero).cast(MONEY).alias("first_week"),
        F.coalesce("last_week", zero).cast(MONEY).alias("last_week"),
    )
    ok = (F.col("revenue") == F.col("weekly_sum")) & (
        F.col("change_sum") == F.col("last_week") - F.col("first_week")
    )
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))
