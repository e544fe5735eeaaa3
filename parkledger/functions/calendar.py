"""Calendar expressions over wall clocks.

Every calendar value here is computed from a ``timestamp_ntz`` wall clock, so
days and weeks never depend on ``spark.sql.session.timeZone``. Instants
(``timestamp``) are first placed on a clock with :mod:`parkledger.functions.clocks`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_week(wall: Column) -> Column:
    """ISO 8601 week of the year, 1-53 (weeks start Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(wall).cast(T.IntegerType())


def iso_day(wall: Column) -> Column:
    """ISO day of the week, 1 Monday to 7 Sunday."""
    return (F.weekday(wall) + F.lit(1)).cast(T.IntegerType())


def iso_year(wall: Column) -> Column:
    """The ISO week-numbering year, which differs from the calendar year near 1 January."""
    return F.extract(F.lit("YEAROFWEEK"), wall).cast(T.IntegerType())


def week_monday(wall: Column) -> Column:
    """The Monday (a date) that starts the ISO week of a wall clock."""
    day = wall.cast(T.DateType())
    return F.date_sub(day, F.weekday(wall))


def week_range_label(week: Column, sep: str = "-") -> Column:
    """Label week w as 'w-1' + sep + 'w' ('38-39'); a week of 1 or less is just its number."""
    text = week.cast(T.StringType())
    return F.when(week <= 1, text).otherwise(
        F.concat((week - F.lit(1)).cast(T.StringType()), F.lit(sep), text)
    )
