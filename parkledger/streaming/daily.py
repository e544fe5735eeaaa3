"""Daily revenue per site from a visit stream, closed by a watermark.

Days are UTC calendar days of ``entry_time``. A day is final once the
watermark (the latest entry seen minus ``lateness``) has passed its end; it is
then appended to the output and its state dropped. Rows for a day that is
already final are dropped, which bounds the state to the open days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import from_cents, price_cents
from ..operators.eligibility import eligible_visits

DEFAULT_LATENESS = "3 days"


def daily_revenue(visits: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Windowed daily sums of eligible visits, with a watermark on ``entry_time``."""
    rows = eligible_visits(visits).select("site_id", "entry_time", price_cents(F.col("price")).alias("cents"))
    rows = rows.withWatermark("entry_time", lateness)
    daily = rows.groupBy("site_id", F.window("entry_time", "1 day").alias("day")).agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("visits")
    )
    return daily.select(
        "site_id",
        F.col("day.start").alias("day_start"),
        F.col("day.end").alias("day_end"),
        from_cents(F.col("cents")).alias("total"),
        "visits",
    )


def start_daily_revenue(
    visits: DataFrame, out_dir: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Append finished days to the Parquet table ``<out_dir>/daily_revenue`` (exactly once)."""
    writer = (
        daily_revenue(visits, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/daily_revenue")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
