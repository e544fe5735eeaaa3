"""Conform any tabular source of visits to the typed visit columns.

Sources differ in types (double or text prices, string ids) and in how they
keep the written wall clock. :func:`conform_visits` casts the eight documented
columns and derives ``entry_local``, so reports never depend on the source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clocks import offset_wall, wall_instant
from ..functions.money import to_money
from ..schema import ID_COLUMNS, MONEY, TIME_COLUMNS, TYPED_VISIT_SCHEMA

#: A written date, or date and clock, without a zone or offset behind it.
NO_OFFSET = r"^\s*[0-9]+-[0-9]+-[0-9]+([ T][0-9]+(:[0-9]+){0,2}(\.[0-9]*)?)?\s*$"


def conform_visits(source: DataFrame) -> DataFrame:
    """The eight visit columns, typed, plus ``entry_local``; other columns are dropped.

    Ids become long, the status stays text as written, times stay instants and
    the price becomes ``decimal(18,2)`` rounded half away from zero from its
    shortest decimal form. ``entry_local`` is taken from the source when present,
    else derived as ``entry_time`` plus ``utc_offset_min`` minutes, else null.
    No row is dropped or validated; in text columns, values that do not convert become null.
    Times without an offset, as text or as ``timestamp_ntz``, are taken as UTC.
    """
    kinds = {f.name: f.dataType for f in source.schema.fields}
    text = {name for name, kind in kinds.items() if isinstance(kind, T.StringType)}

    def typed(name: str, to: T.DataType):
        # Text sources may hold values that do not convert; they become null and are set aside
        # by validation instead of failing the job. Typed sources convert exactly.
        return F.col(name).try_cast(to) if name in text else F.col(name).cast(to)

    def instant(name: str):
        as_utc = wall_instant(typed(name, T.TimestampNTZType()), F.lit(0))
        if isinstance(kinds[name], T.TimestampNTZType):
            return as_utc
        if name in text:
            return F.when(F.col(name).rlike(NO_OFFSET), as_utc).otherwise(F.col(name).try_cast(T.TimestampType()))
        return F.col(name).cast(T.TimestampType())

    cols = [typed(c, T.LongType()).alias(c) for c in ID_COLUMNS]
    cols.append(F.col("payment_status").cast(T.StringType()).alias("payment_status"))
    cols += [instant(c).alias(c) for c in TIME_COLUMNS]
    # Text prices round straight from their digits; numeric ones through their shortest decimal form.
    price = F.col("price").try_cast(MONEY) if "price" in text else to_money(F.col("price"))
    cols.append(price.alias("price"))
    if "entry_local" in source.columns:
        cols.append(typed("entry_local", T.TimestampNTZType()).alias("entry_local"))
    elif "utc_offset_min" in source.columns:
        cols.append(typed("utc_offset_min", T.IntegerType()).alias("_offset"))
    out = source.select(*cols)
    if "_offset" in out.columns:
        out = out.withColumn("entry_local", offset_wall(F.col("entry_time"), F.col("_offset"))).drop("_offset")
    elif "entry_local" not in out.columns:
        out = out.withColumn("entry_local", F.lit(None).cast(T.TimestampNTZType()))
    assert [f.name for f in out.schema.fields] == TYPED_VISIT_SCHEMA.names
    return out
