"""Load the Parquet tables of a dataset folder by name."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sites", "visits", "visit_updates", "visit_lines")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
