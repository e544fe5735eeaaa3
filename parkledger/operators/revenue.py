"""Reports A and B: revenue per site, over all visits or weekend visits only.

Both reports are one grouped sum. The input is reduced to
``(site_id, week_year, iso_day, cents)`` *revenue rows* first, so the scan
reads only the columns it needs and the aggregation buffer is a long; Spark's
partial (map-side) aggregation then ships at most one row per site and task,
which also absorbs sites that hold a large share of all visits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import iso_day, iso_week
from ..functions.money import from_cents, price_cents
from ..schema import SUNDAY, WEEKEND_DAYS
from .clock_columns import with_entry_clock
from .eligibility import eligible_visits


def revenue_rows(
    visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None, also: tuple[str, ...] = ()
) -> DataFrame:
    """One ``(site_id, week_year, iso_day, cents)`` row per eligible visit.

    ``week_year`` and ``iso_day`` are the ISO week and day of the entry on
    ``clock``; ``cents`` is the price in whole cents, 0 when null. Columns
    named in ``also`` are kept.
    """
    rows = eligible_visits(visits)
    keep = ["site_id", "entry_time", "price", *also] + [
        c for c in ("utc_offset_min", "entry_local") if c in visits.columns
    ]
    rows = with_entry_clock(rows.select(*keep), clock=clock, sites=sites)
    return rows.select(
        "site_id",
        iso_week(F.col("entry_clock")).alias("week_year"),
        iso_day(F.col("entry_clock")).alias("iso_day"),
        price_cents(F.col("price")).alias("cents"),
        *also,
    )


def compact_revenue(
    rows: DataFrame, weekend_days: tuple[int, ...] = WEEKEND_DAYS, also: tuple[str, ...] = ()
) -> DataFrame:
    """Pre-aggregate revenue rows to one row per site, week and weekend flag.

    At most 53 x 2 rows per site whatever the volume, so a map task ships at
    most that many rows per site it saw; reports A-D all derive from it, so a
    job reads its input once. ``weekend`` marks entries on ``weekend_days``.
    Rows that differ in a column named in ``also`` stay apart.
    """
    weekend = F.col("iso_day").isin(*weekend_days).alias("weekend")
    return rows.groupBy("site_id", "week_year", weekend, *also).agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("visits")
    )


def site_totals(rows: DataFrame, days: tuple[int, ...] | None = None) -> DataFrame:
    """Sum revenue rows per site, optionally only on the given ISO days.

    A site appears only when it has at least one row that passes the day filter.
    """
    if days is not None:
        rows = rows.where(F.col("iso_day").isin(*days))
    return rows.groupBy("site_id").agg(from_cents(F.sum("cents")).alias("total"))


def flagged_site_totals(rows: DataFrame, flag: str) -> DataFrame:
    """Per site, the sum over rows where the boolean column ``flag`` holds.

    A site appears only when it has at least one such row. The flag is tested
    inside the aggregation rather than as a filter, so a plan that also sums
    all rows from the same pre-aggregate shares its scan and shuffle instead
    of having the filter pushed into a second, separate scan.
    """
    on = F.col(flag)
    per_site = rows.groupBy("site_id").agg(
        F.sum(F.when(on, F.col("cents"))).alias("_cents"), F.count_if(on).alias("_rows")
    )
    return per_site.where(F.col("_rows") > 0).select("site_id", from_cents(F.col("_cents")).alias("total"))


def revenue_by_site(visits: DataFrame) -> DataFrame:
    """Report A: total collected revenue per site over all visits."""
    rows = eligible_visits(visits).select("site_id", price_cents(F.col("price")).alias("cents"))
    return rows.groupBy("site_id").agg(from_cents(F.sum("cents")).alias("total"))


def weekend_revenue_by_site(
    visits: DataFrame,
    days: tuple[int, ...] = WEEKEND_DAYS,
    clock: str = "utc",
    sites: DataFrame | None = None,
) -> DataFrame:
    """Report B: revenue per site from visits that start on one of ``days``.

    The default is Saturday and Sunday. A site with no such visit is absent,
    not 0. Only the entry day matters, not the exit.
    """
    return site_totals(revenue_rows(visits, clock=clock, sites=sites), days=days)


def sunday_revenue_by_site(
    visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Report B with weekend meaning Sunday only, as the first version of the job computed it."""
    return weekend_revenue_by_site(visits, days=(SUNDAY,), clock=clock, sites=sites)


def weekend_filter(
    visits: DataFrame, days: tuple[int, ...] = WEEKEND_DAYS, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Eligible visits whose entry falls on one of ``days``, with their ``iso_day``.

    All visit columns are kept unchanged and repeats stay.
    """
    rows = with_entry_clock(eligible_visits(visits), clock=clock, sites=sites, name="_entry_clock")
    rows = rows.withColumn("iso_day", iso_day(F.col("_entry_clock")))
    return rows.where(F.col("iso_day").isin(*days)).select(*visits.columns, "iso_day")


def null_price_completed_by_site(visits: DataFrame) -> DataFrame:
    """Per site: eligible visits, those without a price and those still parked.

    These are the rows the reports count as zero revenue; repeats count each time.
    """
    return (
        eligible_visits(visits)
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("completed"),
            F.count_if(F.col("price").isNull()).alias("null_price"),
            F.count_if(F.col("exit_time").isNull()).alias("still_parked"),
        )
    )
