"""Attach the wall clock on which a report judges days and weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clocks import CLOCKS, utc_wall, written_wall, zone_wall
from .dimensions import with_site_zone


def with_entry_clock(
    visits: DataFrame,
    clock: str = "utc",
    sites: DataFrame | None = None,
    name: str = "entry_clock",
) -> DataFrame:
    """Add ``name``: the entry as a ``timestamp_ntz`` wall clock.

    ``clock`` is ``utc``, ``written`` (the offset the source wrote) or ``site``
    (the site's zone from ``sites``; rows without a zone use the written clock).
    With ``site`` a ``clock_source`` column tells which one each row used and
    ``time_zone`` holds the zone, if any.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")
    if clock == "utc":
        return visits.withColumn(name, utc_wall(F.col("entry_time")))
    if clock == "written":
        return visits.withColumn(name, written_wall(visits))
    if sites is None:
        raise ValueError("the site clock needs the sites table")
    zoned = with_site_zone(visits, sites)
    return zoned.withColumn(
        name,
        F.when(
            F.col("time_zone").isNotNull(), zone_wall(F.col("entry_time"), F.col("time_zone"))
        ).otherwise(written_wall(zoned)),
    ).withColumn(
        "clock_source", F.when(F.col("time_zone").isNotNull(), F.lit("zone")).otherwise(F.lit("written"))
    )
