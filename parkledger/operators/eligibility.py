"""Which visits count as revenue.

Every revenue report starts from the same rows: visits with all required
fields present whose payment was collected. The status comparison ignores case
only; blanks are not trimmed, so 'Payment Completed ' or a no-break space fails.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import COMPLETED_STATUS, REQUIRED_COLUMNS


def is_completed(status: Column) -> Column:
    """True when a status equals 'payment completed' ignoring case; null stays false."""
    return F.coalesce(F.lower(status) == F.lit(COMPLETED_STATUS), F.lit(False))


def has_required(columns=REQUIRED_COLUMNS) -> Column:
    """True when none of the required fields is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def missing_required(columns=REQUIRED_COLUMNS) -> Column:
    """True when any required field is null."""
    return ~has_required(columns)


def completed_payments(visits: DataFrame) -> DataFrame:
    """Keep visits whose payment was collected; all columns and repeats kept."""
    return visits.where(is_completed(F.col("payment_status")))


def eligible_visits(visits: DataFrame) -> DataFrame:
    """Rows that feed every revenue report: required fields present, payment completed."""
    return visits.where(has_required() & is_completed(F.col("payment_status")))
