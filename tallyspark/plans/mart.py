"""The sales mart: every order line with its product and its customer as of the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import nan_to_null
from tallyspark.plans.common import segment
from tallyspark.plans.master import PRODUCT_DIMENSION_SQL, product_dimension
from tallyspark.session import stage_path
from tallyspark.sources import tables

VERSION_VALUES = ("customer_type", "address_number", "region_code", "division")
MONEY_COLUMNS = {"revenue": "sales_amount", "cogs": "sales_cost_amount", "profit": "sales_margin_amount"}
MART_COLUMNS = (
    "order_number", "line_number", "date_key", "cust_key", "item_number", "item", "item_class", "customer_type",
    "region_name", "division_name", *MONEY_COLUMNS, "quantity", "problem",
)


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of a customer, with the first and the last day on which it holds.

    The first version, from ``customers``, has no first day, and the last one no last day. A
    number entered twice in ``customers`` counts once: with a phone if possible, then with the
    lowest values. Of several changes for one day, the one delivered last counts. Changes that
    change nothing start no version.
    """
    values = F.struct(segment().alias("customer_type"), *VERSION_VALUES[1:]).alias("held")
    lowest_first = F.struct(
        F.col("phone").isNull().alias("no_phone"),
        *(part for c in VERSION_VALUES for part in (F.col(f"held.{c}").isNull().alias(f"no_{c}"), F.col(f"held.{c}"))),
    )
    first = customers.select("customer_number", "phone", values).groupBy("customer_number").agg(F.min_by("held", lowest_first).alias("held"))
    later = changes.groupBy("customer_number", F.col("effective_date").alias("valid_from")).agg(
        F.max_by(values, F.struct("source_file", "row_no")).alias("held")
    )
    versions = later.unionByName(first.withColumn("valid_from", F.lit(None).cast("date")))
    by_day = Window.partitionBy("customer_number").orderBy(F.col("valid_from").asc_nulls_first())
    changed = versions.withColumn("before", F.lag("held").over(by_day)).where(~F.col("held").eqNullSafe(F.col("before")))
    until = F.date_sub(F.lead("valid_from").over(by_day), 1)
    return changed.select("customer_number", "valid_from", until.alias("valid_to"), "held.*")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customers with periods of validity, from the master table and its later changes."""
    return customer_versions(tables.customers(spark, root), tables.customer_changes(spark, root))


def sales_mart(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write and return the mart: the latest version of every order line, described.

    Customers are described as they were on the day of sale, so a later change never moves
    earlier sales to another segment. The mart goes to ``mart`` under ``folder`` and the lines
    with a ``problem`` to ``problems`` too; both replace what an earlier run wrote.
    """
    folder = folder or stage_path(spark, "sales_mart")
    kept = ("date_key", "cust_key", "item_number", "sales_quantity", *MONEY_COLUMNS.values())
    latest = F.max_by(F.struct(*kept), F.struct("source_file", "row_no")).alias("latest")
    lines = tables.sales(spark, root).groupBy("order_number", "line_number").agg(latest)
    lines = lines.select("order_number", "line_number", "latest.*")

    versions = customer_history(spark, root).join(tables.regions(spark, root), "region_code", "left")
    versions = versions.join(tables.divisions(spark, root), "division", "left")
    day = F.col("date_key")
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    sold_to = (F.col("cust_key") == F.col("customer_number")) & day.isNotNull() & holds
    products = product_dimension(spark, root).select("item_number", "item", "item_class")
    problem = F.when(day.isNull(), "date").when(F.col("cust_key").isNull(), "customer").when(F.col("customer_number").isNull(), "unknown")
    described = lines.join(versions, sold_to, "left").join(products, "item_number", "left").withColumns(
        {name: nan_to_null(c) for name, c in MONEY_COLUMNS.items()} | {"quantity": F.col("sales_quantity"), "problem": problem}
    )
    described.select(*MART_COLUMNS).write.mode("overwrite").parquet(f"{folder}/mart")
    mart = spark.read.parquet(f"{folder}/mart")
    mart.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{folder}/problems")
    return mart


# --- reference SQL (DuckDB) ---------------------------------------------------

_TYPE = "CASE WHEN customer_type NOT IN (' ', repeat(' ', 25)) THEN customer_type END AS customer_type"

CUSTOMER_HISTORY_SQL = f"""
WITH a AS (SELECT * REPLACE ({_TYPE}) FROM customer_accounts),
c AS (SELECT * REPLACE ({_TYPE}) FROM customer_changes),
v AS (
  SELECT customer_number, NULL::DATE AS valid_from, customer_type, address_number, region_code, division
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY phone IS NULL, customer_type NULLS LAST,
               address_number NULLS LAST, region_code NULLS LAST, division NULLS LAST) AS n FROM a) WHERE n = 1
  UNION ALL
  SELECT customer_number, effective_date, customer_type, address_number, region_code, division
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_number, effective_date
                                     ORDER BY source_file DESC, row_no DESC) AS n FROM c) WHERE n = 1),
w AS (SELECT *, row_number() OVER o AS nth,
             customer_type IS NOT DISTINCT FROM lag(customer_type) OVER o AND address_number IS NOT DISTINCT FROM lag(address_number) OVER o
             AND region_code IS NOT DISTINCT FROM lag(region_code) OVER o AND division IS NOT DISTINCT FROM lag(division) OVER o AS same
      FROM v WINDOW o AS (PARTITION BY customer_number ORDER BY valid_from NULLS FIRST))
SELECT customer_number, valid_from,
       (lead(valid_from) OVER (PARTITION BY customer_number ORDER BY valid_from NULLS FIRST) - 1)::DATE AS valid_to,
       customer_type, address_number, region_code, division
FROM w WHERE nth = 1 OR NOT same
"""

SALES_MART_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number, line_number
                                                       ORDER BY source_file DESC, row_no DESC) AS n FROM salesdata) WHERE n = 1),
h AS ({CUSTOMER_HISTORY_SQL}),
p AS ({PRODUCT_DIMENSION_SQL})
SELECT order_number, line_number, date_key, cust_key, s.item_number, p.item, p.item_class, h.customer_type, region_name, division_name,
       CASE WHEN isfinite(sales_amount) THEN sales_amount END AS revenue,
       CASE WHEN isfinite(sales_cost_amount) THEN sales_cost_amount END AS cogs,
       CASE WHEN isfinite(sales_margin_amount) THEN sales_margin_amount END AS profit, sales_quantity AS quantity,
       CASE WHEN date_key IS NULL THEN 'date' WHEN cust_key IS NULL THEN 'customer' WHEN customer_number IS NULL THEN 'unknown' END AS problem
FROM s LEFT JOIN h ON customer_number = cust_key AND date_key >= coalesce(valid_from, date_key) AND date_key <= coalesce(valid_to, date_key)
LEFT JOIN p ON p.item_number = s.item_number
LEFT JOIN sales_regions r ON r.region_code = h.region_code
LEFT JOIN sales_divisions d ON d.division = h.division
"""
