"""Weeks in which a site's revenue moved to a lasting new level.

Visits are summed per site and week first; a site's weeks are then split by dynamic programming, in a group
with at most one row for each week of the calendar.
"""

from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import from_cents
from .calendar_weeks import calendar_week_cents, fill_calendar_weeks

#: Fewest weeks of a level, where a site has several.
LEAST_WEEKS = 4
#: Each level costs this many mean changes from one week to the next.
LEVEL_COST = 4


def _fits(values: list[int]) -> list[tuple[int, int]]:
    """For each first part of ``values``, its lower median and the sum of distances to it."""
    low, high, low_sum, high_sum, found = [], [], 0, 0, []  # the lower half is kept negated, its largest value first
    for value in values:
        if len(low) == len(high):
            moved = heappushpop(high, value)
            heappush(low, -moved)
            low_sum, high_sum = low_sum + moved, high_sum + value - moved
        else:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            low_sum, high_sum = low_sum + value - moved, high_sum + moved
        median = -low[0]
        found.append((median, high_sum - low_sum + median * (len(low) - len(high))))
    return found


def split_levels(totals: list[int]) -> list[tuple[int, int, int]]:
    """The cheapest split of weekly totals into levels: first week, week after the last, and level of each.

    A split costs the distance of every total to the median of its level, and ``LEVEL_COST`` mean changes for
    each level. Equal costs go to fewer levels, then to the earlier start of the first level that differs.
    """
    weeks = len(totals)
    scale = max(weeks - 1, 1)  # costs are multiplied by the number of changes, which keeps them whole
    price = LEVEL_COST * sum(abs(b - a) for a, b in zip(totals, totals[1:]))
    best = {weeks: (0, 0, weeks, 0)}  # first week -> cost, levels, start of the next level, level
    for first in range(weeks - 1, -1, -1):
        ways = []
        for end, (level, distance) in enumerate(_fits(totals[first:]), first + 1):
            whole = first == 0 and end == weeks
            if end in best and (whole or end - first >= LEAST_WEEKS):
                cost, levels, _, _ = best[end]
                ways.append((cost + scale * distance + price, levels + 1, end, level))
        if ways:
            best[first] = min(ways)
    found, first = [], 0
    while first < weeks:
        _, _, end, level = best[first]
        found.append((first, end, level))
        first = end
    return found


def _site_levels(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("monday")
    mondays = weeks["monday"].tolist()
    rows = [(mondays[first], mondays[end - 1], level) for first, end, level in split_levels(weeks["cents"].tolist())]
    found = pd.DataFrame(rows, columns=["first_week", "last_week", "cents"])
    found.insert(0, "site_id", weeks["site_id"].iloc[0])
    return found


def revenue_level_changes(visits: DataFrame) -> DataFrame:
    """Levels of weekly revenue per site: the Mondays of its first and last week, and its median week.

    Weeks run from a site's first to its last with an eligible visit, those without revenue as 0.
    """
    weekly = fill_calendar_weeks(calendar_week_cents(visits))
    weekly = weekly.select("site_id", "monday", (F.col("total") * 100).cast("long").alias("cents"))
    # The rows are few but take long, so the number of tasks is fixed: adaptive execution would put all sites in one task.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = weekly.repartition(tasks, "site_id").groupBy("site_id").applyInPandas(
        _site_levels, "site_id long, first_week date, last_week date, cents long"
    )
    return levels.select("site_id", "first_week", "last_week", from_cents(F.col("cents")).alias("level"))
