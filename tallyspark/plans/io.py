"""Jobs at the edges: listing the source location, binding tables, ingesting, exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tallyspark.operators.prepare import PREPARED_COLUMNS
from tallyspark.plans.common import prepared
from tallyspark.session import stage_path, workspace
from tallyspark.sources import files, tables

# Types of the prepared sales columns, used to read the exported CSV back.
PREPARED_SCHEMA = StructType(
    [
        StructField("date_key", DateType()),
        StructField("cust_key", LongType()),
        StructField("item", StringType()),
        StructField("item_class", StringType()),
        StructField("revenue", DoubleType()),
        StructField("cogs", DoubleType()),
        StructField("profit_amount", DoubleType()),
        StructField("discount_amount", DoubleType()),
        StructField("sales_quantity", LongType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)


def list_source_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under the source location with its size, unfiltered."""
    return files.list_objects(spark, root)


def check_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bind the six tables to their roles and count their rows; fail on a missing table or column."""
    return tables.row_counts(tables.bind_tables(spark, root))


def ingest_sales(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the raw sales under the declared schema, NaN as null, and write the typed table.

    Each run replaces the table of the run before.
    """
    target = target or f"{workspace(spark)}/sales-typed"
    return files.ingest(spark, tables.table_path(root, "salesdata"), target, "salesdata")


def export_prepared_sales_csv(
    spark: SparkSession, root: str, path: str | None = None, file_format: str = "csv"
) -> DataFrame:
    """Write the prepared sales as CSV with a header, replacing the folder, and read them back."""
    files.check_format(file_format)
    path = path or stage_path(spark, "prepared-csv")
    files.write_csv(prepared(spark, root), path, file_format)
    return files.read_csv(spark, path, PREPARED_SCHEMA).select(*PREPARED_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------

CHECK_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{role}' AS role, '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for role, name in tables.ROLES.items()
)

INGEST_SALES_SQL = "SELECT " + ", ".join(
    f"CASE WHEN NOT isfinite({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
    if isinstance(f.dataType, DoubleType) else f.name
    for f in tables.SALES_SCHEMA.fields
) + " FROM salesdata"
