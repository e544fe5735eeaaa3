"""Calendar attributes of each visit's entry, on the UTC clock or the site's own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import iso_day, iso_week
from ..functions.clocks import utc_wall
from .clock_columns import with_entry_clock


def iso_calendar(visits: DataFrame) -> DataFrame:
    """ISO week and day of every visit's entry on the UTC clock; no filter, repeats kept."""
    wall = utc_wall(F.col("entry_time"))
    return visits.select(
        "transaction_id",
        "site_id",
        "entry_time",
        iso_week(wall).alias("iso_week"),
        iso_day(wall).alias("iso_day"),
    )


def site_local_time(visits: DataFrame, sites: DataFrame) -> DataFrame:
    """Every visit's entry on its site's clock.

    ``clock`` is 'zone' when the site has a known time zone, else 'written'
    (the entry plus the offset the source wrote). ``time_zone`` is the zone used.
    """
    cols = visits.select("transaction_id", "site_id", "entry_time", "utc_offset_min")
    placed = with_entry_clock(cols, clock="site", sites=sites, name="entry_site")
    return placed.select(
        "transaction_id",
        "site_id",
        "entry_time",
        "time_zone",
        "entry_site",
        F.col("clock_source").alias("clock"),
        iso_week(F.col("entry_site")).alias("iso_week"),
        iso_day(F.col("entry_site")).alias("iso_day"),
    )
