"""Streaming readers: extracts as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyspark.sources import tables


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines from the Parquet extract files arriving under ``landing``."""
    return extract_stream(spark, landing, tables.SALES_SCHEMA, max_files_per_trigger)


def customer_change_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Changes to customers from the Parquet extract files arriving under ``landing``."""
    return extract_stream(spark, landing, tables.CUSTOMER_CHANGES_SCHEMA, max_files_per_trigger)


def extract_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet extract files arriving under ``landing``.

    The declared schema is used, so a new file never changes the
    stream's columns, and only those columns are kept. Files in subfolders
    (one per extract month, say) are found too. Files are taken oldest
    first, however old they are; ``max_files_per_trigger`` bounds one micro-batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")  # the default skips files dated a week before the newest
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing).select(*schema.fieldNames())
