"""Report C: revenue per site and ISO week with years folded, empty weeks as 0.

Every site with an eligible visit gets weeks 1-52, plus week 53 where it has an
eligible entry in week 53 (a left join from a 1-52 spine would lose it).

The plan aggregates first and pads afterwards: visits are summed per
``(site_id, week_year)`` (the only step whose cost grows with the data), then
grouped per site into a map of at most 53 weeks and exploded over
``sequence(1, 52)`` plus the site's own weeks. Padding therefore costs 52 rows
per site instead of per visit, and the result comes out hash-partitioned by
``site_id``, ready for the per-site window of report D.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import from_cents
from ..schema import MONEY
from .eligibility import eligible_visits
from .revenue import revenue_rows

SPINE_WEEKS = 52


def week_projection(visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None) -> DataFrame:
    """One ``(site_id, week_year, total)`` row per eligible visit; a null price is 0."""
    rows = revenue_rows(visits, clock=clock, sites=sites)
    return rows.select("site_id", "week_year", from_cents(F.col("cents")).alias("total"))


def week_spine(visits: DataFrame) -> DataFrame:
    """A zero row for weeks 1-52 of every site with an eligible visit (no week 53)."""
    sites = eligible_visits(visits).select("site_id").distinct()
    return _spine(sites)


def _spine(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_id",
        F.explode(F.sequence(F.lit(1), F.lit(SPINE_WEEKS))).alias("week_year"),
        F.lit(0).cast(MONEY).alias("total"),
    )


def zero_fill_union(visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None) -> DataFrame:
    """The per-visit week rows followed by the zero spine, equal rows kept (``UNION ALL``).

    Summing ``total`` per site and week gives :func:`weekly_revenue_by_site`.
    """
    return week_projection(visits, clock=clock, sites=sites).unionByName(week_spine(visits))


def weekly_cents(rows: DataFrame) -> DataFrame:
    """Sum revenue rows (per visit or pre-aggregated) per site and week, in cents."""
    return rows.groupBy("site_id", "week_year").agg(F.sum("cents").alias("cents"))


def zero_fill_weeks(weekly: DataFrame, spine_weeks: int = SPINE_WEEKS) -> DataFrame:
    """Pad ``(site_id, week_year, cents)`` sums to weeks 1-``spine_weeks`` per site.

    Weeks beyond the spine (53) are kept only where the site has them. Each site
    collects at most 53 map entries, a bound set by the calendar, not the data.
    """
    per_site = weekly.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_year", "cents"))).alias("weeks")
    )
    all_weeks = F.array_union(F.sequence(F.lit(1), F.lit(spine_weeks)), F.map_keys("weeks"))
    padded = per_site.select("site_id", "weeks", F.explode(all_weeks).alias("week_year"))
    return padded.select(
        "site_id",
        F.col("week_year").cast(T.IntegerType()).alias("week_year"),
        from_cents(F.coalesce(F.try_element_at("weeks", F.col("week_year")), F.lit(0))).alias("total"),
    )


def weekly_revenue_by_site(
    visits: DataFrame, clock: str = "utc", sites: DataFrame | None = None
) -> DataFrame:
    """Report C over a visits table: ``(site_id, week_year, total)``."""
    return zero_fill_weeks(weekly_cents(revenue_rows(visits, clock=clock, sites=sites)))


def nonzero_totals(report: DataFrame, column: str = "total") -> DataFrame:
    """Drop rows whose amount is 0; negative amounts stay. Used before JSON output."""
    return report.where(F.col(column) != F.lit(0))
