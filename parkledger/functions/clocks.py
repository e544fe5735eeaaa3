"""Put instants on a wall clock.

Three clocks are used by the reports:

* ``utc`` - the UTC calendar of the instant.
* ``written`` - the wall clock the source wrote, i.e. the instant plus the
  offset it carried (``utc_offset_min``), or the parsed ``entry_local``.
* ``site`` - the site's own time zone from the ``sites`` table, with tz database
  rules (daylight saving included); rows without a known zone fall back to the
  written clock.

All results are ``timestamp_ntz`` and are built without the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _epoch_wall() -> Column:
    """Midnight of 1970-01-01 as a wall clock without zone."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

CLOCKS = ("utc", "written", "site")


def utc_wall(instant: Column) -> Column:
    """The UTC wall clock of an instant, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_wall())


def wall_micros(wall: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall clock, counted without any time zone.

    Built from the date and clock fields, which Spark reads from a
    ``timestamp_ntz`` without the session time zone.
    """
    days = F.unix_date(wall.cast(T.DateType())).cast(T.LongType())
    seconds = F.extract(F.lit("SECOND"), wall)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(wall).cast(T.LongType()) * F.lit(3_600_000_000)
        + F.minute(wall).cast(T.LongType()) * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast(T.LongType())
    )


def wall_instant(wall: Column, offset_minutes: Column) -> Column:
    """The instant of a wall clock written with an offset in minutes east of UTC.

    Computed through epoch microseconds, so any written offset works and the
    session time zone plays no part.
    """
    return F.timestamp_micros(wall_micros(wall) - offset_minutes.cast(T.LongType()) * F.lit(60_000_000))


def offset_wall(instant: Column, offset_minutes: Column) -> Column:
    """The wall clock of an instant shifted by an offset in minutes east of UTC."""
    return F.timestamp_add("MINUTE", offset_minutes, utc_wall(instant))


def zone_wall(instant: Column, zone: Column) -> Column:
    """The wall clock of an instant in an IANA zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall(instant))


def written_wall(df: DataFrame, time_col: str = "entry_time") -> Column:
    """The wall clock a source wrote for ``time_col``.

    Uses ``entry_local`` when the frame carries it (parsed CSV), else the
    instant plus ``utc_offset_min``.
    """
    if time_col == "entry_time" and "entry_local" in df.columns:
        return F.col("entry_local")
    return offset_wall(F.col(time_col), F.col("utc_offset_min"))


def site_zones(sites: DataFrame) -> DataFrame:
    """One ``(site_id, time_zone)`` row per site with a known zone.

    Sites are a small dimension keyed by ``site_id``; the aggregation makes the
    key unique even if the dimension is not, so a join can never duplicate visits.
    """
    return (
        sites.where(F.col("site_id").isNotNull() & F.col("time_zone").isNotNull())
        .groupBy("site_id")
        .agg(F.max("time_zone").alias("time_zone"))
    )
