"""The four revenue reports from one pass over the input.

Reports A-D all derive from one pre-aggregate of eligible visits per
``(site_id, week_year, weekend)``: at most 106 rows per site whatever the
number of visits. The input is therefore scanned and shuffled once; every
later step works on the small aggregate.

* A - revenue per site;
* B - revenue per site on weekend days (Saturday and Sunday by default;
  Sunday only reproduces the job as first coded);
* C - revenue per site and ISO week, years folded, zero-filled to weeks 1-52
  (53 where present);
* D - week-over-week change of C.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import week_over_week
from ..operators.reconciliation import report_reconciliation
from ..operators.revenue import compact_revenue, flagged_site_totals, revenue_rows, site_totals
from ..operators.weekly import weekly_cents, zero_fill_weeks
from ..schema import WEEKEND_DAYS

LONG_COLUMNS = ("report", "site_id", "week_year", "week_range", "sign", "total")


def reports_from_compact(compact: DataFrame) -> dict[str, DataFrame]:
    """Reports A-D from the pre-aggregate ``(site_id, week_year, weekend, cents)``."""
    weekly = zero_fill_weeks(weekly_cents(compact))
    return {
        "A": site_totals(compact),
        "B": flagged_site_totals(compact, "weekend"),
        "C": weekly,
        "D": week_over_week(weekly),
    }


def reports_from_rows(rows: DataFrame, weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> dict[str, DataFrame]:
    """Reports A-D from revenue rows ``(site_id, week_year, iso_day, cents)``, one pass over them."""
    return reports_from_compact(compact_revenue(rows, weekend_days))


def reports_from_visits(
    visits: DataFrame,
    weekend_days: tuple[int, ...] = WEEKEND_DAYS,
    clock: str = "utc",
    sites: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Reports A-D over a visits table on the given clock (A does not depend on it)."""
    return reports_from_rows(revenue_rows(visits, clock=clock, sites=sites), weekend_days)


def long_format(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack reports A-D into ``report, site_id, week_year, week_range, sign, total``.

    ``week_year`` is null for A and B; ``week_range`` and ``sign`` only appear in D.
    """
    null_int = F.lit(None).cast(T.IntegerType())
    null_text = F.lit(None).cast(T.StringType())
    parts = [
        reports["A"].select(F.lit("A").alias("report"), "site_id", null_int.alias("week_year"),
                            null_text.alias("week_range"), null_text.alias("sign"), "total"),
        reports["B"].select(F.lit("B").alias("report"), "site_id", null_int.alias("week_year"),
                            null_text.alias("week_range"), null_text.alias("sign"), "total"),
        reports["C"].select(F.lit("C").alias("report"), "site_id", "week_year",
                            null_text.alias("week_range"), null_text.alias("sign"), "total"),
        reports["D"].select(F.lit("D").alias("report"), "site_id", "week_year", "week_range", "sign", "total"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconciliation_from_visits(visits: DataFrame) -> DataFrame:
    """Cross-check A, C and D per site, all derived from one pre-aggregate."""
    reports = reports_from_visits(visits)
    return report_reconciliation(reports["A"], reports["C"], reports["D"])
