"""Check visits against the documented schema rules.

Rules, in the order they are listed on a row:

* ``missing_required`` - any of transaction_id, site_id, user_id, vehicle_id,
  payment_status or entry_time is null; such rows are set aside;
* ``unknown_status`` - the status, ignoring case only, is none of the three
  known statuses (a null status is only ``missing_required``);
* ``duplicate_id`` - the transaction_id is on two or more rows; every one of
  them is flagged, exact copies included;
* ``price_without_exit`` - a price is present but the exit time is not.

Only ``missing_required`` removes rows from reports; the other rules flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import KNOWN_STATUSES, RULES
from .eligibility import missing_required


def rule_checks(id_count: Column) -> dict[str, Column]:
    """Boolean column per rule; ``id_count`` is the number of rows sharing the id."""
    status = F.lower(F.col("payment_status"))
    return {
        "missing_required": missing_required(),
        "unknown_status": F.col("payment_status").isNotNull() & ~status.isin(*KNOWN_STATUSES),
        "duplicate_id": F.col("transaction_id").isNotNull() & (id_count >= F.lit(2)),
        "price_without_exit": F.col("price").isNotNull() & F.col("exit_time").isNull(),
    }


def _violations(checks: dict[str, Column], rules=RULES) -> Column:
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in rules]))


def _with_id_count(visits: DataFrame) -> DataFrame:
    """Add ``_id_rows``: how many rows share the row's transaction_id (1 when unique).

    The per-id count is an aggregate, combined map-side, so even an id whose
    copies make up a large share of the table costs one row per task. Only
    ids on two or more rows are joined back; adaptive execution broadcasts
    that side when it is small at run time and splits skewed partitions
    otherwise. A window over transaction_id would instead gather every copy
    of an id in one task.
    """
    repeated = (
        visits.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_id_rows"))
        .where(F.col("_id_rows") >= F.lit(2))
    )
    joined = visits.join(repeated, on="transaction_id", how="left")
    return joined.withColumn("_id_rows", F.coalesce(F.col("_id_rows"), F.lit(1)))


def schema_validation(visits: DataFrame) -> DataFrame:
    """Every row, unchanged, with ``violations`` (rule names in order) and ``set_aside``."""
    counted = _with_id_count(visits)
    checks = rule_checks(F.col("_id_rows"))
    return counted.select(
        *visits.columns,
        _violations(checks).alias("violations"),
        checks["missing_required"].alias("set_aside"),
    )


def validation_summary(visits: DataFrame) -> DataFrame:
    """Rows breaking each rule, plus ``rows_read``; all five rows always present.

    Counts are first summed per transaction_id (a partial aggregation that
    ships one small row per id and task), which also yields how many rows
    share each id; the second step adds the per-id sums up.
    """
    checks = rule_checks(F.lit(0))
    per_id = visits.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(checks[r]).alias(r) for r in RULES if r != "duplicate_id"],
    )
    duplicated = F.col("transaction_id").isNotNull() & (F.col("rows") >= F.lit(2))
    totals = per_id.agg(
        F.sum("rows").alias("rows_read"),
        F.sum("missing_required").alias("missing_required"),
        F.sum("unknown_status").alias("unknown_status"),
        F.sum(F.when(duplicated, F.col("rows")).otherwise(F.lit(0))).alias("duplicate_id"),
        F.sum("price_without_exit").alias("price_without_exit"),
    )
    names = list(RULES) + ["rows_read"]
    stacked = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("rule"),
                        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violating_rows"),
                    )
                    for n in names
                ]
            )
        )
    )
    return stacked


def duplicate_transactions(visits: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct versions and load times.

    Repeated ids are found first from a narrow count per id (combined
    map-side), and only their rows go on: a semi join that adaptive
    execution broadcasts when the repeated ids are few, or splits when one id
    is hot. Those rows are collapsed to distinct versions (all columns
    compared, nulls equal to nulls) with their multiplicity, and a last
    aggregation per id counts rows and versions. No step gathers the rows of
    an id in one place.
    """
    columns = visits.columns
    repeated = (
        visits.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= F.lit(2))
        .select("transaction_id")
    )
    repeats = visits.join(repeated, on="transaction_id", how="left_semi")
    versions = repeats.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("transaction_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
