"""Streaming readers over landed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_folder(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder as they arrive, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``<folder>/<name>.parquet``, whether it is one file or a folder of files."""
    reader = spark.readStream.schema(schema).option("basePath", folder).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Streams take a single file only by a pattern; this one matches nothing but the name itself.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
