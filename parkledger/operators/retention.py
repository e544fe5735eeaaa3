"""How many accounts come back in the months after their first visit, and what they pay.

Visits are first reduced to one row per account and month, so an account with very many visits costs no more
than one with a few from there on.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import from_cents, price_cents
from .clock_columns import with_entry_clock
from .eligibility import has_required, is_completed


def account_retention_by_cohort(visits: DataFrame) -> DataFrame:
    """Accounts and revenue per month (UTC) and cohort, the month in which the accounts entered first.

    Every visit counts as an entry, whatever its payment status; ``revenue`` is that of the eligible ones.
    Visits without a user_id or entry_time are left out.
    """
    rows = with_entry_clock(visits.where("user_id IS NOT NULL AND entry_time IS NOT NULL"), clock="utc")
    eligible = has_required() & is_completed(F.col("payment_status"))
    months = rows.groupBy("user_id", F.trunc(F.col("entry_clock").cast("date"), "month").alias("month")).agg(
        F.coalesce(F.sum(F.when(eligible, price_cents(F.col("price")))), F.lit(0)).alias("cents")
    )
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    cells = months.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("accounts"), F.sum("cents").alias("cents"))
    # All accounts of a cohort enter in its own month, by which no other month has more of them.
    size = F.max("accounts").over(Window.partitionBy("cohort"))
    return cells.select("cohort", "month", size.alias("cohort_accounts"), "accounts", from_cents(F.col("cents")).alias("revenue"))
