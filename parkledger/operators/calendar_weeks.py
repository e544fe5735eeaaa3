"""Weekly revenue along the real calendar, ISO years kept apart.

A site's range runs from its first to its last week with an eligible visit,
every week in between included. Weeks are identified by their Monday, so the
range is a ``sequence`` of Mondays seven days apart; ISO year and week follow
from the Monday, which handles 53-week years and year ends without special
cases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_week, iso_year, week_monday
from ..functions.money import from_cents, price_cents, sign_of
from ..schema import MONEY
from .clock_columns import with_entry_clock
from .eligibility import eligible_visits


def calendar_week_cents(visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None) -> DataFrame:
    """Eligible revenue per site and calendar week (its Monday), in cents."""
    rows = eligible_visits(visits)
    keep = ["site_id", "entry_time", "price"] + [c for c in ("utc_offset_min", "entry_local") if c in visits.columns]
    rows = with_entry_clock(rows.select(*keep), clock=clock, sites=sites)
    rows = rows.select(
        "site_id", week_monday(F.col("entry_clock")).alias("monday"), price_cents(F.col("price")).alias("cents")
    )
    return rows.groupBy("site_id", "monday").agg(F.sum("cents").alias("cents"))


def fill_calendar_weeks(weekly: DataFrame) -> DataFrame:
    """Pad ``(site_id, monday, cents)`` to every week of each site's range.

    Each site holds one map entry per active week, a bound set by the span of
    the calendar, not by the number of visits.
    """
    per_site = weekly.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("monday", "cents"))).alias("weeks"),
        F.min("monday").alias("first"),
        F.max("monday").alias("last"),
    )
    mondays = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 7 DAYS"))
    padded = per_site.select("site_id", "weeks", F.explode(mondays).alias("monday"))
    return padded.select(
        "site_id",
        "monday",
        iso_year(F.col("monday")).alias("iso_year"),
        iso_week(F.col("monday")).alias("iso_week"),
        from_cents(F.coalesce(F.try_element_at("weeks", F.col("monday")), F.lit(0))).alias("total"),
    )


def weekly_revenue_by_site_and_year(
    visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Revenue per site, ISO year and ISO week over each site's active range, gaps as 0."""
    filled = fill_calendar_weeks(calendar_week_cents(visits, clock=clock, sites=sites))
    return filled.select("site_id", "iso_year", "iso_week", "total")


def week_over_week_across_years(
    visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Change against the calendar week before, crossing year ends.

    Week 1 compares with the last week (52 or 53) of the previous ISO year; the
    first week of a site's range compares with 0, so a site's changes sum to
    the total of its last week.
    """
    filled = fill_calendar_weeks(calendar_week_cents(visits, clock=clock, sites=sites))
    w = Window.partitionBy("site_id").orderBy("monday")
    change = (F.col("total") - F.coalesce(F.lag("total").over(w), F.lit(0))).cast(MONEY)
    out = filled.select("site_id", "iso_year", "iso_week", "total", change.alias("change"))
    return out.withColumn("sign", sign_of(F.col("change")))
