"""Master data that the sales lines imply: products, and how long customers stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank, is_finite, money_sum
from tallyspark.plans.common import unique_lines

PRODUCT_TEXTS = ("item", "item_class", "u_m")


def usual_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per item number, the most frequent value of each column; a tie goes to the first in code-point order."""
    values = lines.unpivot("item_number", list(columns), "column", "value").where(~is_blank("value"))
    counts = values.groupBy("item_number", "column", "value").agg(F.count("*").alias("lines"))
    return counts.groupBy("item_number").agg(*[
        F.min(F.when(F.col("column") == c, F.struct(-F.col("lines"), "value")))["value"].alias(c) for c in columns
    ])


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per item number: usual name, class and unit, latest list price, first and last sale."""
    lines = unique_lines(spark, root, "item_number", *PRODUCT_TEXTS, "list_price", "date_key", where=~is_blank("item_number"))
    price_seen = F.struct("date_key", "source_file", "row_no")
    priced = F.col("date_key").isNotNull() & F.col("list_price").isNotNull()
    products = lines.groupBy("item_number").agg(
        F.max_by("list_price", F.when(priced, price_seen)).alias("list_price"),
        F.min("date_key").alias("first_sold"),
        F.max("date_key").alias("last_sold"),
    )
    usual = usual_values(lines, PRODUCT_TEXTS)
    return products.join(usual, "item_number", "left").select(
        "item_number", *PRODUCT_TEXTS, "list_price", "first_sold", "last_sold"
    )


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month, and for how much."""
    sold = F.col("date_key").isNotNull() & F.col("cust_key").isNotNull()
    lines = unique_lines(spark, root, "date_key", "cust_key", "sales_amount", where=sold)
    # From here on there is one row per customer and month.
    monthly = lines.groupBy("cust_key", F.trunc("date_key", "month").alias("month")).agg(
        money_sum(F.when(is_finite("sales_amount"), F.col("sales_amount"))).alias("revenue")
    )
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_key")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cohorts = joined.groupBy("cohort_month", since).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"), "revenue",
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

_USUAL = "\n".join(
    f"""LEFT JOIN (SELECT item_number, {c}, row_number() OVER (PARTITION BY item_number ORDER BY count(*) DESC, {c}) AS n
        FROM d WHERE {c} NOT IN (' ', repeat(' ', 25)) GROUP BY item_number, {c}) AS t_{c}
        ON t_{c}.item_number = p.item_number AND t_{c}.n = 1"""
    for c in PRODUCT_TEXTS
)

PRODUCT_DIMENSION_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy FROM salesdata)
           WHERE copy = 1 AND item_number NOT IN (' ', repeat(' ', 25))),
price AS (SELECT item_number, list_price, row_number() OVER (PARTITION BY item_number
                 ORDER BY date_key DESC, source_file DESC, row_no DESC) AS n
          FROM d WHERE date_key IS NOT NULL AND isfinite(list_price)),
p AS (SELECT item_number, min(date_key) AS first_sold, max(date_key) AS last_sold FROM d GROUP BY 1)
SELECT p.item_number, t_item.item, t_item_class.item_class, t_u_m.u_m, price.list_price, first_sold, last_sold
FROM p LEFT JOIN price ON price.item_number = p.item_number AND price.n = 1
{_USUAL}
"""

CUSTOMER_RETENTION_SQL = """
WITH d AS (SELECT cust_key, date_trunc('month', date_key)::DATE AS month, sales_amount
           FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy FROM salesdata)
           WHERE copy = 1 AND date_key IS NOT NULL AND cust_key IS NOT NULL),
c AS (SELECT cust_key, min(month) AS cohort_month FROM d GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       any_value(cohort_size)::BIGINT AS cohort_size, count(DISTINCT cust_key)::BIGINT AS customers,
       100.0 * count(DISTINCT cust_key) / any_value(cohort_size) AS retention_pct,
       coalesce(sum(CASE WHEN isfinite(sales_amount) THEN sales_amount END), 0) AS revenue
FROM d JOIN c USING (cust_key) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""
