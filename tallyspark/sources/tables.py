"""Declared schemas of the six source tables and their binding to roles.

Tables are read under these schemas, never by type inference. A folder of
tables holds one ``<table>.parquet`` file or directory per table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D, DT = StringType(), LongType(), DoubleType(), DateType()

SALES_SCHEMA = _schema(
    ("source_file", S), ("row_no", L), ("order_number", L), ("line_number", L),
    ("invoice_number", L), ("invoice_date", DT), ("promised_delivery_date", DT),
    ("date_key", DT), ("cust_key", L), ("sales_rep", L), ("item_number", S),
    ("item", S), ("item_class", S), ("u_m", S), ("sales_quantity", L),
    ("sales_price", D), ("list_price", D), ("sales_amount_based_on_list_price", D),
    ("sales_amount", D), ("sales_cost_amount", D), ("sales_margin_amount", D),
    ("discount_amount", D), ("unnamed_20", S), ("unnamed_21", S),
)

CUSTOMERS_SCHEMA = _schema(
    ("customer_number", L), ("customer", S), ("address_number", L),
    ("region_code", L), ("division", L), ("customer_type", S), ("phone", S),
    ("search_type", S), ("business_unit", S), ("business_family", S),
    ("line_of_business", S), ("regional_sales_mgr", S),
)

ADDRESSES_SCHEMA = _schema(
    ("address_number", L), ("customer_address_1", S), ("customer_address_2", S),
    ("customer_address_3", S), ("customer_address_4", S), ("city", S),
    ("state", S), ("country", S), ("zip_code", S),
)

REGIONS_SCHEMA = _schema(("region_code", L), ("region_name", S))
DIVISIONS_SCHEMA = _schema(("division", L), ("division_name", S))
GEO_SCHEMA = _schema(("address", S), ("latitude", D), ("longitude", D), ("row_no", L))

# Later changes and corrections to customers; only some jobs need this table.
CUSTOMER_CHANGES_SCHEMA = _schema(
    ("customer_number", L), ("source_file", S), ("row_no", L), ("effective_date", DT),
    ("customer_type", S), ("address_number", L), ("region_code", L), ("division", L),
)

SCHEMAS: dict[str, StructType] = {
    "salesdata": SALES_SCHEMA,
    "customer_accounts": CUSTOMERS_SCHEMA,
    "customer_addresses": ADDRESSES_SCHEMA,
    "sales_regions": REGIONS_SCHEMA,
    "sales_divisions": DIVISIONS_SCHEMA,
    "geo_points": GEO_SCHEMA,
}

# Role of each source table in the job, and the table that fills it.
ROLES: dict[str, str] = {
    "sales": "salesdata",
    "customers": "customer_accounts",
    "addresses": "customer_addresses",
    "regions": "sales_regions",
    "divisions": "sales_divisions",
    "gps": "geo_points",
}

# Columns the job cannot run without, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "salesdata": (
        "date_key", "cust_key", "item", "item_class", "sales_amount",
        "sales_cost_amount", "sales_margin_amount", "discount_amount",
        "sales_quantity",
    ),
    "customer_accounts": (
        "customer_number", "address_number", "region_code", "division",
        "customer_type",
    ),
    "customer_addresses": ("address_number", "city", "state", "country"),
    "sales_regions": ("region_code",),
    "sales_divisions": ("division",),
    "geo_points": ("address", "latitude", "longitude"),
}


class MissingTableError(FileNotFoundError):
    """A source table is absent from the folder."""


class MissingColumnError(ValueError):
    """A source table lacks a column the job needs."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Column names as stored in the table's Parquet footer.

    Raises MissingTableError when the table is absent.
    """
    try:
        return spark.read.parquet(table_path(root, name)).columns
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"table {name!r} not found under {root}") from exc
        raise


def check_columns(name: str, columns: list[str], required: tuple[str, ...] | None = None) -> None:
    """Raise MissingColumnError naming the table and the first absent column."""
    present = set(columns)
    for c in required if required is not None else REQUIRED.get(name, ()):
        if c not in present:
            raise MissingColumnError(f"table {name!r} has no column {c!r}")


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table under its declared schema.

    With ``check``, the stored columns are compared with the required ones
    first, so a missing column fails before any job runs instead of being
    read as nulls.
    """
    if check:
        check_columns(name, stored_columns(spark, root, name))
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def bind_tables(spark: SparkSession, root: str, roles: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Bind source tables to their roles, failing clearly on a missing one."""
    wanted = roles or tuple(ROLES)
    return {role: read_table(spark, root, ROLES[role]) for role in wanted}


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "salesdata")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_accounts")


def addresses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_addresses")


def regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_regions")


def divisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_divisions")


def geo_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_points")


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes to customers, failing clearly when a column is missing."""
    check_columns("customer_changes", stored_columns(spark, root, "customer_changes"), tuple(CUSTOMER_CHANGES_SCHEMA.names))
    return spark.read.schema(CUSTOMER_CHANGES_SCHEMA).parquet(table_path(root, "customer_changes"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per role: role, table_name and row_count, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(role).alias("role"), F.lit(ROLES[role]).alias("table_name"), "row_count"
        )
        for role, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
