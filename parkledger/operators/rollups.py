"""Further views of site revenue: per state, per calendar month, and parking durations.

All three aggregate first and join the small ``sites`` dimension (if at all)
to the per-site result, never to the visits themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import from_cents, price_cents
from ..schema import MONEY
from .clock_columns import with_entry_clock
from .eligibility import eligible_visits
from .revenue import revenue_by_site

UNKNOWN_STATE = "unknown"
DURATION_ACCURACY = 1_000


def revenue_by_state(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Report A rolled up per US state of the site; sites missing from ``sites`` count as 'unknown'.

    Columns: ``state, sites`` (sites with revenue) ``, total``.
    """
    states = sites.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.max("state").alias("state"))
    per_site = revenue_by_site(visits).join(states, "site_id", "left")
    rolled = per_site.groupBy(F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)).alias("state")).agg(
        F.count(F.lit(1)).alias("sites"), F.sum("total").cast(MONEY).alias("total")
    )
    return rolled


def monthly_revenue_by_site(visits: DataFrame, clock: str = "site", sites: DataFrame | None = None) -> DataFrame:
    """Revenue per site and calendar month of the entry, months without revenue as 0.

    Each site's range runs from its first to its last month with an eligible
    visit. By default months follow each site's own clock (``sites`` needed).
    Columns: ``site_id, month`` (first day of the month) ``, total``.
    """
    rows = eligible_visits(visits)
    keep = ["site_id", "entry_time", "price"] + [c for c in ("utc_offset_min", "entry_local") if c in visits.columns]
    rows = with_entry_clock(rows.select(*keep), clock=clock, sites=sites)
    sums = rows.groupBy("site_id", F.trunc(F.col("entry_clock").cast(T.DateType()), "month").alias("month")).agg(
        F.sum(price_cents(F.col("price"))).alias("cents")
    )
    per_site = sums.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias("months"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    months = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    padded = per_site.select("site_id", "months", F.explode(months).alias("month"))
    return padded.select(
        "site_id",
        "month",
        from_cents(F.coalesce(F.try_element_at("months", F.col("month")), F.lit(0))).alias("total"),
    )


def visit_duration_by_site(visits: DataFrame, accuracy: int = DURATION_ACCURACY) -> DataFrame:
    """Parking time of eligible visits per site, in minutes.

    ``exited``: eligible visits with an exit time; ``exit_before_entry``: those
    whose exit precedes the entry (left out of the statistics);
    ``avg_minutes`` and ``median_minutes`` (approximate, rank error at most
    ``1 / accuracy`` of the count) over the others.
    """
    rows = eligible_visits(visits).where(F.col("exit_time").isNotNull())
    seconds = F.unix_seconds(F.col("exit_time")) - F.unix_seconds(F.col("entry_time"))
    rows = rows.select("site_id", seconds.alias("seconds"))
    valid = F.col("seconds") >= F.lit(0)
    minutes = F.when(valid, F.col("seconds") / F.lit(60.0))
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("exited"),
        F.count_if(~valid).alias("exit_before_entry"),
        F.avg(minutes).alias("avg_minutes"),
        F.percentile_approx(minutes, 0.5, accuracy).alias("median_minutes"),
    )
