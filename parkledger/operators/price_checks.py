"""Paid visits priced far from similar stays at the same site.

Visits are counted per site, length of stay and price first, and the usual price is read off these counts. So
the exact median of a group never needs its visits in one task, only its different prices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import from_cents, price_cents
from .eligibility import eligible_visits

HOUR_MICROS = 3_600_000_000
#: How many times the usual price, or what fraction of it, a price may be.
FACTOR = 5


def implausible_prices(visits: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Visits whose price is over ``factor`` times the usual one, or below that fraction of it.

    Similar stays are eligible visits at the same site that took as many hours, begun hours counted whole. Their
    usual price is the median, the lower middle one if their number is even. Visits without a price, or whose
    exit is not after their entry, are left out. ``visits`` holds each transaction_id once.
    """
    micros = F.unix_micros("exit_time") - F.unix_micros("entry_time")
    stays = eligible_visits(visits).where("price IS NOT NULL AND exit_time > entry_time").select(
        "transaction_id",
        "site_id",
        F.ceil(micros / HOUR_MICROS).alias("hours"),
        price_cents(F.col("price")).alias("cents"),
    )
    prices = stays.groupBy("site_id", "hours", "cents").agg(F.count(F.lit(1)).alias("stays"))
    alike = Window.partitionBy("site_id", "hours")
    prices = prices.select(
        "*",
        F.sum("stays").over(alike).alias("similar"),
        F.sum("stays").over(alike.orderBy("cents")).alias("up_to"),
    )
    usual = F.min(F.when(2 * F.col("up_to") >= F.col("similar"), F.col("cents"))).over(alike)
    far = (F.col("cents") > factor * F.col("usual")) | (factor * F.col("cents") < F.col("usual"))
    prices = prices.withColumn("usual", usual).where(far).drop("stays", "up_to")
    return stays.join(prices, ["site_id", "hours", "cents"]).select(
        "transaction_id",
        "site_id",
        "hours",
        from_cents(F.col("cents")).alias("price"),
        from_cents(F.col("usual")).alias("usual_price"),
        "similar",
    )
