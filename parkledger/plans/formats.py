"""Text and JSON renderings of the reports, as distributed DataFrame steps.

Each formatter returns sort keys plus one string column, so formatting runs
on the executors and no report row passes through the driver. JSON is
built as one document per site (at most 53 entries each); merging the site
documents gives the console layout of one object per report.

Amounts always have exactly two decimals and no exponent ('125.00', '-5.00').
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import week_range_label
from ..functions.money import money_text, sign_of
from ..operators.weekly import nonzero_totals


def _json_key(value: Column) -> Column:
    return F.concat(F.lit('"'), value.cast("string"), F.lit('"'))


def _site_document(site: Column, body: Column) -> Column:
    return F.concat(F.lit("{"), _json_key(site), F.lit(":"), body, F.lit("}"))


def site_json_report(totals: DataFrame) -> DataFrame:
    """Report A or B as ``{"<site>":<total>}`` per site, zero totals left out."""
    kept = nonzero_totals(totals)
    return kept.select("site_id", _site_document(F.col("site_id"), money_text(F.col("total"))).alias("json"))


def _nested_json(rows: DataFrame, key: Column, order: Column) -> DataFrame:
    entries = rows.select(
        "site_id",
        F.struct(order.alias("o"), F.concat(_json_key(key), F.lit(":"), money_text(F.col("total"))).alias("e")).alias(
            "entry"
        ),
    )
    per_site = entries.groupBy("site_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    body = F.concat(F.lit("{"), F.array_join(F.transform("entries", lambda x: x["e"]), ","), F.lit("}"))
    return per_site.select("site_id", _site_document(F.col("site_id"), body).alias("json"))


def weekly_json_report(weekly: DataFrame) -> DataFrame:
    """Report C as ``{"<site>":{"<week>":<total>,...}}``, zero weeks left out, weeks in order."""
    kept = nonzero_totals(weekly)
    return _nested_json(kept, F.col("week_year"), F.col("week_year"))


def change_json_report(changes: DataFrame, sep: str = "-") -> DataFrame:
    """Report D as ``{"<site>":{"<range>":<change>,...}}``, zero changes left out.

    Entries are ordered by week number, so '9-10' precedes '10-11'. ``sep``
    joins the range ('-' gives '38-39', '->' gives '38->39').
    """
    kept = nonzero_totals(changes)
    return _nested_json(kept, week_range_label(F.col("week_year"), sep), F.col("week_year"))


def merged_json(documents: DataFrame) -> DataFrame:
    """Merge per-site documents into one object, sites in numeric order; '{}' if none.

    The only step that brings a report together; it holds one short fragment
    per site.
    """
    inner = F.expr("substring(json, 2, length(json) - 2)")
    parts = documents.select(F.struct("site_id", inner.alias("part")).alias("p"))
    merged = parts.agg(F.sort_array(F.collect_list("p")).alias("parts"))
    return merged.select(
        F.concat(F.lit("{"), F.array_join(F.transform("parts", lambda x: x["part"]), ","), F.lit("}")).alias("json")
    )


def site_text_report(totals: DataFrame) -> DataFrame:
    """Report A or B as printed lines: tab, site, ': ', total; zeros kept."""
    line = F.concat(F.lit("\t"), F.col("site_id").cast("string"), F.lit(": "), money_text(F.col("total")))
    return totals.select("site_id", line.alias("line"))


def weekly_text_report(weekly: DataFrame) -> DataFrame:
    """Report C as printed lines: tab, 'Site <s>, Week <w>, $<total>'; zeros kept."""
    line = F.concat(
        F.lit("\tSite "),
        F.col("site_id").cast("string"),
        F.lit(", Week "),
        F.col("week_year").cast("string"),
        F.lit(", $"),
        money_text(F.col("total")),
    )
    return weekly.select("site_id", "week_year", line.alias("line"))


def change_text_report(changes: DataFrame) -> DataFrame:
    """Report D as printed lines: tab, 'Site <s>, Week <range>, <sign>$<abs>'; zeros kept."""
    line = F.concat(
        F.lit("\tSite "),
        F.col("site_id").cast("string"),
        F.lit(", Week "),
        F.col("week_range"),
        F.lit(", "),
        sign_of(F.col("total")),
        F.lit("$"),
        money_text(F.abs(F.col("total"))),
    )
    return changes.select("site_id", "week_year", line.alias("line"))
