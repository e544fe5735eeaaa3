"""What sites failed to collect: foregone payments, and free stays longer than the grace period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import from_cents, price_cents
from .eligibility import has_required

GRACE_MINUTES = 10


def uncollected_revenue_by_site(visits: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """Per site with a complete row: collected and foregone revenue, foregone visits and long free stays.

    A free stay is long when its exit is ``grace_minutes`` or more after its entry; one without an exit
    does not count. Repeats count each time.
    """
    status = F.lower("payment_status")

    def total(wanted: str) -> Column:
        return from_cents(F.sum(F.when(status == F.lit(wanted), price_cents(F.col("price"))).otherwise(F.lit(0))))

    stayed = F.unix_micros("exit_time") - F.unix_micros("entry_time")
    long_stay = (status == F.lit("payment not required")) & (stayed >= F.lit(grace_minutes * 60_000_000))
    return visits.where(has_required()).groupBy("site_id").agg(
        total("payment completed").alias("collected"),
        total("payment foregone").alias("foregone"),
        F.count_if(status == F.lit("payment foregone")).alias("foregone_visits"),
        F.count_if(long_stay).alias("free_long_stays"),
    )
