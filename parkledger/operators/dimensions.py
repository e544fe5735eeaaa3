"""Joining visits to the small ``sites`` dimension; Spark broadcasts it below its own size threshold."""

from pyspark.sql import DataFrame

from ..functions.clocks import site_zones


def with_site_zone(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``time_zone``: the site's IANA zone, or null when the site has none.

    A left join, so every visit row is kept exactly once (zones are unique per
    site); visits with a null or unknown ``site_id`` get a null zone.
    """
    return visits.join(site_zones(sites), on="site_id", how="left")
