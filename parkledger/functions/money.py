"""Exact money expressions.

Prices arrive as doubles (tables) or text (CSV). Each price is rounded once to
cents, half away from zero, from its shortest decimal form, and from then on
amounts are exact: sums run over whole cents held in a long, which keeps the
aggregation buffer primitive inside whole-stage codegen, and are turned back
into ``decimal(18,2)`` at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MONEY


def to_money(price: Column) -> Column:
    """Round a double, decimal or numeric text to ``decimal(18,2)``.

    Spark turns a double into a decimal through its shortest decimal text and
    rounds half up (away from zero), so 2.675 gives 2.68 even though the double
    is slightly below 2.675. Values beyond the type's range fail loudly rather
    than turning into nulls.
    """
    return price.cast(MONEY)


def cents(amount: Column) -> Column:
    """Whole cents of a ``decimal(18,2)`` amount as a long."""
    return (amount * F.lit(100)).cast(T.LongType())


def from_cents(total_cents: Column) -> Column:
    """Turn a long count of cents back into ``decimal(18,2)``, exactly."""
    return (total_cents.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def price_cents(price: Column) -> Column:
    """Cents of a price; a null price counts as 0."""
    return F.coalesce(cents(to_money(price)), F.lit(0).cast(T.LongType()))


def money_text(amount: Column) -> Column:
    """A decimal(18,2) as text with exactly two decimals, never an exponent."""
    return amount.cast(MONEY).cast(T.StringType())


def sign_of(amount: Column) -> Column:
    """'+' above zero, '-' below, '' at zero."""
    return F.when(amount > 0, F.lit("+")).when(amount < 0, F.lit("-")).otherwise(F.lit(""))


def signed_dollars(amount: Column) -> Column:
    """Sign, '$', then the absolute amount: '+$50.00', '-$75.00', '$0.00'."""
    return F.concat(sign_of(amount), F.lit("$"), money_text(F.abs(amount)))
