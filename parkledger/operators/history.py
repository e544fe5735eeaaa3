"""Every version of every visit with the time it was valid, and what late changes did to closed weeks.

Versions compete by the rules of the change-feed merge: per visit and version time one version counts,
an update before a visits row and a larger ``update_id`` before a smaller one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import iso_week, iso_year, week_monday
from ..functions.clocks import utc_wall
from ..functions.money import from_cents, price_cents
from .eligibility import eligible_visits
from .merge import STATE_COLUMNS, base_versions, update_versions

DAY_MICROS = 86_400_000_000


def visit_history(visits: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per visit and version: its columns, ``valid_from``, ``valid_to`` (null: still valid) and ``source``.

    A delete ends the version before it and has no row of its own. Rows are dealt out by visit once, which
    serves both the choice among equal times and the look at the next version.
    """
    versions = base_versions(visits).unionByName(update_versions(updates))
    versions = versions.where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    counting = F.max(F.struct("rank", "update_id", "deleted", *STATE_COLUMNS)).alias("v")
    by_time = Window.partitionBy("transaction_id").orderBy("version_at")
    versions = versions.groupBy("transaction_id", "version_at").agg(counting)
    versions = versions.withColumn("valid_to", F.lead("version_at").over(by_time))
    return versions.where(~F.col("v.deleted")).select(
        "transaction_id",
        *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("version_at").alias("valid_from"),
        "valid_to",
        F.when(F.col("v.rank") == F.lit(1), F.lit("update")).otherwise(F.lit("base")).alias("source"),
    )


def weekly_revenue_restatement(history: DataFrame) -> DataFrame:
    """Revenue per site, ISO year and week (UTC) as known when the week closed, as known now, and the change.

    A week closes at midnight (UTC) before the Monday after it. ``history`` comes from :func:`visit_history`.
    """
    entry = utc_wall(F.col("entry_time"))
    close = F.timestamp_micros((F.unix_date(week_monday(entry)).cast("long") + 7) * F.lit(DAY_MICROS))
    open_ended = F.col("valid_to").isNull()
    rows = eligible_visits(history).select(
        "site_id",
        iso_year(entry).alias("iso_year"),
        iso_week(entry).alias("iso_week"),
        price_cents(F.col("price")).alias("cents"),
        ((F.col("valid_from") <= close) & (open_ended | (F.col("valid_to") > close))).alias("known_at_close"),
        open_ended.alias("known_now"),
    )

    def total(flag: str):
        return F.sum(F.when(F.col(flag), F.col("cents")).otherwise(F.lit(0)))

    sums = rows.where("known_at_close OR known_now").groupBy("site_id", "iso_year", "iso_week").agg(
        total("known_at_close").alias("closed"), total("known_now").alias("now")
    )
    return sums.select(
        "site_id",
        "iso_year",
        "iso_week",
        from_cents(F.col("closed")).alias("at_close"),
        from_cents(F.col("now")).alias("latest"),
        from_cents(F.col("now") - F.col("closed")).alias("change"),
    )
