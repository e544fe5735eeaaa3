"""Report D: week-over-week revenue change per site.

The change of week w is C(w) - C(w-1) over the zero-filled weekly report C.
Because C has no gaps, the self-join on ``week_year - 1`` is a ``lag`` over a
per-site window; C is already partitioned by ``site_id``, so the window adds
no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_range_label as range_label
from ..functions.money import sign_of, signed_dollars
from ..schema import MONEY


def week_over_week(weekly: DataFrame, include_first_week: bool = False, sep: str = "-") -> DataFrame:
    """Changes per site and week from a weekly report ``(site_id, week_year, total)``.

    One row per week w >= 2 whose week w-1 is present; no wrap from week 52 or
    53 into week 1. With ``include_first_week`` week 1 is compared with an
    empty week 0 and labelled '1'. Columns: ``site_id, week_year, week_range,
    sign, total`` where ``total`` is the signed change.
    """
    w = Window.partitionBy("site_id").orderBy("week_year")
    prev_week = F.lag("week_year").over(w)
    prev_total = F.lag("total").over(w)
    with_prev = weekly.select(
        "site_id", "week_year", "total", prev_week.alias("_prev_week"), prev_total.alias("_prev_total")
    )
    follows = F.col("_prev_week") == F.col("week_year") - F.lit(1)
    if include_first_week:
        keep = follows | (F.col("week_year") == F.lit(1))
        base = F.when(F.col("week_year") == F.lit(1), F.lit(0)).otherwise(F.col("_prev_total"))
    else:
        keep = follows & (F.col("week_year") >= F.lit(2))
        base = F.col("_prev_total")
    change = (F.col("total") - base).cast(MONEY)
    return with_prev.where(keep).select(
        "site_id",
        "week_year",
        range_label(F.col("week_year"), sep).alias("week_range"),
        sign_of(change).alias("sign"),
        change.alias("total"),
    )


def week_range_label(weekly: DataFrame, sep: str = "-") -> DataFrame:
    """Label each ``(site_id, week_year)`` row with its range from the week before."""
    return weekly.select("site_id", "week_year", range_label(F.col("week_year"), sep).alias("week_range"))


def signed_amount(changes: DataFrame) -> DataFrame:
    """Render changes as printed: sign and ``sign$abs`` text, e.g. '+$50.00'."""
    return changes.select(
        "site_id",
        "week_year",
        F.col("total").alias("change"),
        sign_of(F.col("total")).alias("sign"),
        signed_dollars(F.col("total")).alias("amount_text"),
    )
