"""Joining sales lines to the customer snowflake and to the geocode table.

All joins are left equi-joins on plain equality: a null key matches nothing
and a key listed k times yields k rows. The strategy is left to adaptive
execution: a side whose runtime size is under the broadcast threshold is
broadcast, anything larger is shuffled, and the partition holding a hot
account is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import ONE_SPACE, geo_key
from tallyspark.operators.prepare import PREPARED_COLUMNS

CUSTOMER_DIMENSION_COLUMNS = (
    "customer_number", "address_number", "region_code", "division",
    "customer_type", "city", "state", "country", "region_name",
)

ENRICHED_COLUMNS = (
    *PREPARED_COLUMNS, "customer_type", "city", "state", "country",
    "region_name", "division_name",
)


def customer_dimension(customers: DataFrame, addresses: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers with their site's city, state and country and their region's name."""
    sites = addresses.select("address_number", "city", "state", "country")
    names = regions.select("region_code", "region_name")
    return (
        customers.select("customer_number", "address_number", "region_code", "division", "customer_type")
        .join(sites, "address_number", "left")
        .join(names, "region_code", "left")
        .select(*CUSTOMER_DIMENSION_COLUMNS)
    )


def enrich_sales(
    prepared: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    divisions: DataFrame,
) -> DataFrame:
    """Every prepared line with its customer's segment, location, region and division.

    The dimensions are combined first, so the fact table passes through one
    shuffle join on the customer key and a join on the tiny division table.
    """
    dim = customer_dimension(customers, addresses, regions).withColumnRenamed("customer_number", "cust_key")
    return (
        prepared.join(dim, "cust_key", "left")
        .join(divisions.select("division", "division_name"), "division", "left")
        .select(*prepared.columns, *[c for c in ENRICHED_COLUMNS if c not in prepared.columns])
    )


def customer_location_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each customer row with its geocoding key ``city,state,country``."""
    return (
        customers.select("customer_number", "address_number")
        .join(addresses.select("address_number", "city", "state", "country"), "address_number", "left")
        .select("customer_number", "address_number", geo_key("city", "state", "country").alias("address"))
    )


def gps_latest(geo: DataFrame) -> DataFrame:
    """One row per exact address: the coordinates of its highest ``row_no`` row.

    Null and NaN coordinates are copied as they are. A grouped ``max_by``
    combines map-side, so a repeated address never gathers in one task.
    """
    return geo.groupBy("address").agg(
        F.max_by(F.struct("latitude", "longitude"), "row_no").alias("c")
    ).select("address", F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"))


def add_coordinates(df: DataFrame, geo: DataFrame, address_col: str = "address") -> DataFrame:
    """Add ``lat`` and ``lon`` by exact lookup of ``address_col``; rows never multiply."""
    coords = gps_latest(geo).select(
        F.col("address").alias("__geo_address"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    return (
        df.join(coords, F.col(address_col) == F.col("__geo_address"), "left")
        .drop("__geo_address")
    )


def geo_lookup(customers: DataFrame, addresses: DataFrame, geo: DataFrame) -> DataFrame:
    """Customer sites with the coordinates of their exact geocoding key."""
    return add_coordinates(customer_location_address(customers, addresses), geo).select(
        "customer_number", "address_number", "address", "lat", "lon"
    )


def add_address(df: DataFrame, missing=(ONE_SPACE,)) -> DataFrame:
    """Append the geocoding key built from the row's city, state and country."""
    return df.withColumn("address", geo_key("city", "state", "country", missing))
