"""Revenue per site in the coming weeks, with a backtest over the last known ones.

The forecast of a site is the mean or the median of its revenue in its latest weeks. Which of the two, and
over how many weeks, is chosen by trial: each way forecasts the four weeks before the backtest from what was
known then, and the one with the least total error over all sites is used. So the backtest says how well the
whole procedure does on weeks that it has not seen. Medians win where most weeks of a site have no revenue.

Visits are summed per site and week first. After that a site is one row with at most a number for each week
of the calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import from_cents
from .calendar_weeks import calendar_week_cents

WEEKS = 4
#: Numbers of latest weeks that a forecast may rest on.
WINDOWS = (1, 4, 8, 13, 26, 52)


def _ways(known_from: int) -> list[Column]:
    """All forecasts from weeks at least ``known_from`` weeks ago, in cents; null for sites that had no visit by then."""

    def week(ago: Column) -> Column:
        return F.coalesce(F.try_element_at("weeks", ago), F.lit(0)).cast("double")

    found = []
    for window in WINDOWS:
        first = F.greatest(F.lit(known_from), F.least(F.col("age"), F.lit(known_from + window - 1)))
        values = F.array_sort(F.transform(F.sequence(F.lit(known_from), first), week))
        size = F.size(values)
        middle = (F.get(values, F.floor((size - 1) / 2)) + F.get(values, F.floor(size / 2))) / 2
        mean = F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / size
        found += [F.when(F.col("age") >= known_from, way) for way in (middle, mean)]
    return found


def weekly_revenue_forecast(visits: DataFrame) -> DataFrame:
    """``site_id, week_start, actual, forecast``: the last four known weeks of each site, then the four after them.

    The last known week is the one before that of the latest eligible entry. Forecasts of known weeks rest on
    the weeks before all four; ``actual`` is null in later weeks. Sites whose first eligible visit is not before
    the backtest are left out."""
    weekly = calendar_week_cents(visits)
    latest = weekly.agg(F.date_sub(F.max("monday"), 7).alias("last"))  # one row
    weekly = weekly.crossJoin(F.broadcast(latest)).withColumn("ago", F.expr("cast(datediff(last, monday) div 7 as int)"))
    weeks = F.map_from_entries(F.collect_list(F.struct("ago", "cents"))).alias("weeks")
    sites = weekly.groupBy("site_id", "last").agg(weeks, F.max("ago").alias("age"))

    def actual(ago: int) -> Column:
        return F.coalesce(F.try_element_at("weeks", F.lit(ago)), F.lit(0))

    trial = range(WEEKS, 2 * WEEKS)
    errors = [F.coalesce(F.sum(sum(F.abs(way - actual(ago)) for ago in trial)), F.lit(0.0)) for way in _ways(2 * WEEKS)]
    best = F.array_min(F.array(*(F.struct(error, F.lit(nth).alias("way")) for nth, error in enumerate(errors))))
    sites = sites.where(F.col("age") >= WEEKS).crossJoin(F.broadcast(sites.agg(best["way"].alias("way"))))  # one row

    def week(ago: int) -> Column:
        known = from_cents(actual(ago)) if ago >= 0 else F.lit(None).cast("decimal(18,2)")
        forecast = F.get("backtest" if ago >= 0 else "ahead", F.col("way")) / 100
        return F.struct(F.date_sub("last", 7 * ago).alias("week_start"), known.alias("actual"), forecast.alias("forecast"))

    sites = sites.withColumn("backtest", F.array(*_ways(WEEKS))).withColumn("ahead", F.array(*_ways(0)))
    weeks = F.array(*(week(ago) for ago in range(WEEKS - 1, -WEEKS - 1, -1)))
    return sites.select("site_id", F.inline(weeks))
