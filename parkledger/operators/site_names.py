"""Site codes, names and states beside report rows, for readers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ("site_code", "site_name", "state")


def single_spaced(text: Column) -> Column:
    """Text without white space at its ends and with one blank for each run inside; no-break spaces count too."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def with_site_names(report: DataFrame, sites: DataFrame) -> DataFrame:
    """``report`` with the cleaned names of each row's site after ``site_id``; null where the site is unknown."""
    first = F.min(F.struct(*[single_spaced(F.col(c)).alias(c) for c in NAME_COLUMNS])).alias("names")
    names = sites.where("site_id IS NOT NULL").groupBy("site_id").agg(first)
    at = report.columns.index("site_id") + 1
    columns = [*report.columns[:at], *[F.col(f"names.{c}").alias(c) for c in NAME_COLUMNS], *report.columns[at:]]
    return report.join(names, "site_id", "left").select(*columns)
