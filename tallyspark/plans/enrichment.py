"""Jobs that join the customer snowflake and the geocodes, and fit the imputers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.columns import line_margin_pct
from tallyspark.operators import enrich as en
from tallyspark.operators import impute as im
from tallyspark.operators.prepare import null_blank_cells
from tallyspark.plans.common import prepared
from tallyspark.plans.preparation import PREPARED_SALES_SQL
from tallyspark.session import materialize
from tallyspark.sources import tables

GAP_FILL_YEARS = (2017, 2018, 2019)
LOCATION_COLUMNS = ("city", "state", "address")
PRODUCT_COLUMNS = ("item_class", "item")


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customers with their site address and region name."""
    return en.customer_dimension(
        tables.customers(spark, root), tables.addresses(spark, root), tables.regions(spark, root)
    )


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Prepared lines joined to customer segment, location, region and division."""
    return en.enrich_sales(
        prepared(spark, root),
        tables.customers(spark, root),
        tables.addresses(spark, root),
        tables.regions(spark, root),
        tables.divisions(spark, root),
    )


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared line with its customer attributes attached."""
    return enriched(spark, root)


def customer_location_address(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's geocoding key ``city,state,country``."""
    return en.customer_location_address(tables.customers(spark, root), tables.addresses(spark, root))


def line_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    """Profit margin percentage of every sales line, infinities included."""
    return tables.sales(spark, root).select(
        "source_file", "row_no", line_margin_pct("sales_margin_amount", "sales_amount").alias("profit_margin_pct")
    )


def gps_latest(spark: SparkSession, root: str) -> DataFrame:
    """One set of coordinates per geocoded address, from its latest row."""
    return en.gps_latest(tables.geo_points(spark, root))


def geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Customer sites with the coordinates of their exact geocoding key."""
    return en.geo_lookup(tables.customers(spark, root), tables.addresses(spark, root), tables.geo_points(spark, root))


def discount_median_2017(spark: SparkSession, root: str) -> DataFrame:
    """Exact median 2017 discount over the enriched lines."""
    return im.column_median(enriched(spark, root), "discount_amount", years=[2017], alias="median_discount")


def staged_enriched(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The enriched lines written once to the shared workspace and read back.

    Random-sample imputation reads the lines four times (the value pools,
    the rows that pass by, and the rows to fill with one join per column);
    staging runs the fact-to-customer join once and lets every later pass
    scan the staged files. The median job needs no stage: its statistic
    reads one year, whose filter reaches the scan.
    """
    return materialize(enriched(spark, root), name)


def impute_discount_median(spark: SparkSession, root: str) -> DataFrame:
    """Enriched lines with missing 2017 discounts set to the 2017 median."""
    rows = enriched(spark, root)
    median = im.column_median(rows, "discount_amount", years=[2017], alias="median_discount")
    return im.impute_median(rows, "discount_amount", median, years=[2017])


def item_modes(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent item class and item over the enriched lines."""
    return im.column_modes(null_blank_cells(enriched(spark, root)), PRODUCT_COLUMNS)


def impute_item_mode(spark: SparkSession, root: str) -> DataFrame:
    """Enriched lines with missing item and item class set to their modes."""
    rows = null_blank_cells(enriched(spark, root))
    return im.impute_mode(rows, im.column_modes(rows, PRODUCT_COLUMNS), PRODUCT_COLUMNS)


def _located(spark: SparkSession, root: str) -> DataFrame:
    return en.add_address(null_blank_cells(enriched(spark, root)))


def location_sample_pools(spark: SparkSession, root: str) -> DataFrame:
    """Observed city, state and address values and counts per year, 2017 to 2019."""
    return im.sample_pools(_located(spark, root), LOCATION_COLUMNS, GAP_FILL_YEARS)


def impute_location_sample(spark: SparkSession, root: str) -> DataFrame:
    """Enriched lines with missing city, state and address drawn from the same year's values."""
    rows = en.add_address(null_blank_cells(staged_enriched(spark, root, "enriched-sample")))
    return im.impute_random_sample(rows, LOCATION_COLUMNS, GAP_FILL_YEARS)


# Reference SQL (DuckDB) for the jobs above.

CUSTOMER_DIMENSION_SQL = """
SELECT c.customer_number, c.address_number, c.region_code, c.division, c.customer_type,
       a.city, a.state, a.country, r.region_name
FROM customer_accounts c
LEFT JOIN customer_addresses a ON a.address_number = c.address_number
LEFT JOIN sales_regions r ON r.region_code = c.region_code
"""

ENRICH_SALES_SQL = f"""
SELECT p.*, d.customer_type, d.city, d.state, d.country, d.region_name, v.division_name
FROM ({PREPARED_SALES_SQL}) p
LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) d ON d.customer_number = p.cust_key
LEFT JOIN sales_divisions v ON v.division = d.division
"""

CUSTOMER_LOCATION_ADDRESS_SQL = """
SELECT c.customer_number, c.address_number,
       CASE WHEN a.city IS NULL OR a.city = ' ' OR a.state IS NULL OR a.state = ' '
              OR a.country IS NULL OR a.country = ' ' THEN NULL
            ELSE a.city || ',' || a.state || ',' || a.country END AS address
FROM customer_accounts c
LEFT JOIN customer_addresses a ON a.address_number = c.address_number
"""

LINE_PROFIT_MARGIN_SQL = """
WITH s AS (
  SELECT source_file, row_no,
         CASE WHEN isfinite(sales_amount) THEN sales_amount END AS a,
         CASE WHEN isfinite(sales_margin_amount) THEN sales_margin_amount END AS m
  FROM salesdata
)
SELECT source_file, row_no,
       CASE WHEN a IS NULL OR m IS NULL THEN NULL
            WHEN a <> 0 THEN m / a * 100
            WHEN m > 0 THEN 'inf'::DOUBLE
            WHEN m < 0 THEN '-inf'::DOUBLE END AS profit_margin_pct
FROM s
"""

GPS_LATEST_SQL = """
SELECT address, latitude, longitude FROM (
  SELECT address, latitude, longitude,
         row_number() OVER (PARTITION BY address ORDER BY row_no DESC) AS rn
  FROM geo_points
) g WHERE rn = 1
"""

GEO_LOOKUP_SQL = f"""
SELECT l.customer_number, l.address_number, l.address, g.latitude AS lat, g.longitude AS lon
FROM ({CUSTOMER_LOCATION_ADDRESS_SQL}) l
LEFT JOIN ({GPS_LATEST_SQL}) g ON g.address = l.address
"""

DISCOUNT_MEDIAN_2017_SQL = f"""
SELECT CAST(median(discount_amount) AS DOUBLE) AS median_discount
FROM ({ENRICH_SALES_SQL}) e WHERE year = 2017
"""

IMPUTE_DISCOUNT_MEDIAN_SQL = f"""
SELECT date_key, cust_key, item, item_class, revenue, cogs, profit_amount,
       CASE WHEN year = 2017 AND discount_amount IS NULL
            THEN (SELECT median_discount FROM ({DISCOUNT_MEDIAN_2017_SQL}) m)
            ELSE discount_amount END AS discount_amount,
       sales_quantity, year, month, customer_type, city, state, country, region_name, division_name
FROM ({ENRICH_SALES_SQL}) e
"""

_ENRICHED_BLANKS_NULL = f"""
SELECT date_key, cust_key, NULLIF(item, ' ') AS item, NULLIF(item_class, ' ') AS item_class,
       revenue, cogs, profit_amount, discount_amount, sales_quantity, year, month,
       NULLIF(customer_type, ' ') AS customer_type, NULLIF(city, ' ') AS city,
       NULLIF(state, ' ') AS state, NULLIF(country, ' ') AS country,
       NULLIF(region_name, ' ') AS region_name, NULLIF(division_name, ' ') AS division_name
FROM ({ENRICH_SALES_SQL}) e
"""

ITEM_MODES_SQL = f"""
WITH e AS ({_ENRICHED_BLANKS_NULL}),
c AS (
  SELECT 'item_class' AS column_name, item_class AS mode_value, COUNT(*) AS frequency
  FROM e WHERE item_class IS NOT NULL GROUP BY item_class
  UNION ALL
  SELECT 'item', item, COUNT(*) FROM e WHERE item IS NOT NULL GROUP BY item
)
SELECT column_name, mode_value, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, mode_value) AS rn FROM c
) r WHERE rn = 1
"""

IMPUTE_ITEM_MODE_SQL = f"""
WITH e AS ({_ENRICHED_BLANKS_NULL}), m AS ({ITEM_MODES_SQL})
SELECT date_key, cust_key,
       COALESCE(item, (SELECT mode_value FROM m WHERE column_name = 'item')) AS item,
       COALESCE(item_class, (SELECT mode_value FROM m WHERE column_name = 'item_class')) AS item_class,
       revenue, cogs, profit_amount, discount_amount, sales_quantity, year, month,
       customer_type, city, state, country, region_name, division_name
FROM e
"""

LOCATION_SAMPLE_POOLS_SQL = f"""
WITH e AS (
  SELECT year, city, state, city || ',' || state || ',' || country AS address
  FROM ({_ENRICHED_BLANKS_NULL}) x WHERE year IN (2017, 2018, 2019)
)
SELECT year, 'city' AS column_name, city AS value, COUNT(*) AS value_count FROM e WHERE city IS NOT NULL GROUP BY year, city
UNION ALL
SELECT year, 'state', state, COUNT(*) FROM e WHERE state IS NOT NULL GROUP BY year, state
UNION ALL
SELECT year, 'address', address, COUNT(*) FROM e WHERE address IS NOT NULL GROUP BY year, address
"""
