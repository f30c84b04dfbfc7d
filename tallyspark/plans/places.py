"""Jobs on where customers are: mending addresses and planning visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_finite
from tallyspark.operators.enrich import gps_latest
from tallyspark.operators.geography import EARTH_KM, most_similar, nearest_places, plain_address
from tallyspark.plans.enrichment import GEO_LOOKUP_SQL, geo_lookup
from tallyspark.plans.quality import addresses_missing_coordinates
from tallyspark.sources import tables

NEIGHBOURS = 5


def suggest_known_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The most similar geocoded address for each customer location without coordinates.

    Differences in case and in spaces around commas don't count. Each different spelling is
    looked up once, however many locations share it.
    """
    usable = gps_latest(tables.geo_points(spark, root)).where(is_finite("latitude") & is_finite("longitude"))
    known = usable.groupBy(plain_address(F.col("address")).alias("known")).agg(
        F.min(F.struct(F.col("address").alias("suggestion"), "latitude", "longitude")).alias("value")
    )
    missing = addresses_missing_coordinates(spark, root).select("address", plain_address(F.col("address")).alias("text"))
    found = most_similar(missing.select("text").distinct(), known)
    return missing.join(found, "text", "left").select("address", "value.suggestion", "edits", "value.latitude", "value.longitude")


def nearest_customer_sites(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other customer locations of each location, with their customers."""
    located = geo_lookup(spark, root).where(is_finite("lat") & is_finite("lon"))
    places = located.groupBy("address", "lat", "lon").agg(F.countDistinct("customer_number").alias("customers"))
    near = nearest_places(places.select("address", "lat", "lon"), NEIGHBOURS)
    return near.join(places.select(F.col("address").alias("neighbour"), "customers"), "neighbour").select(
        "address", "rank", "neighbour", "distance_km", "customers"
    )


# Reference SQL (DuckDB) for the job above.

NEAREST_CUSTOMER_SITES_SQL = f"""
WITH p AS (SELECT address, lat, lon, count(DISTINCT customer_number) AS customers
           FROM ({GEO_LOOKUP_SQL}) WHERE isfinite(lat) AND isfinite(lon) GROUP BY ALL),
d AS (SELECT a.address, b.address AS neighbour, b.customers,
             2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM p a JOIN p b ON a.address <> b.address)
SELECT address, rank, neighbour, distance_km, customers
FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY distance_km, neighbour) AS rank FROM d)
WHERE rank <= {NEIGHBOURS}
"""
