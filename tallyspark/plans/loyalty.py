"""Who buys regularly, and which customers product classes share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import MONEY, is_blank, is_finite, money_sum
from tallyspark.plans.common import unique_lines
from tallyspark.session import stage_path
from tallyspark.sources import tables

# Days in which sales are mostly unrecorded; they don't count as days without a purchase.
UNRECORDED = (date(2018, 4, 1), date(2018, 12, 31))
# A customer who buys again after more recorded days than this starts a new spell.
SPELL_DAYS = 90
# Summaries keep up to 2^15 hashed customers, which estimates a count within about 0.6 %.
SKETCH_BITS = 15


def recorded_day(day: str) -> Column:
    """Days up to ``day`` in which sales were recorded, counted from some fixed day."""
    first, last = (F.lit(d) for d in UNRECORDED)
    skipped = F.greatest(F.datediff(F.least(F.col(day), last), first) + 1, F.lit(0))
    return F.datediff(F.col(day), first) - skipped


def customer_buying_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's runs of regular buying, and the break before each.

    A customer has at most one row per day when the days are put in order; orders are counted
    beside that, so one very large account is spread over many tasks.
    """
    bought = F.col("date_key").isNotNull() & F.col("cust_key").isNotNull() & (F.coalesce("sales_quantity", F.lit(0)) >= 0)
    lines = unique_lines(spark, root, "date_key", "cust_key", "order_number", "sales_amount", "sales_quantity", where=bought)
    amount = money_sum(F.when(is_finite("sales_amount"), F.col("sales_amount")))
    by_order = lines.groupBy("cust_key", "date_key", "order_number").agg(amount.alias("revenue"))

    in_time = Window.partitionBy("cust_key").orderBy("date_key")
    days = by_order.select("cust_key", "date_key").distinct().withColumn("away", recorded_day("date_key") - F.lag(recorded_day("date_key")).over(in_time))
    starts = F.when(F.col("away") <= SPELL_DAYS, 0).otherwise(1)
    days = days.withColumn("spell", F.sum(starts).over(in_time).cast("int"))
    days = days.withColumn("break_days", F.when((starts == 1) & (F.col("spell") > 1), F.col("away")))

    spell = ["cust_key", "spell"]
    orders = by_order.join(days, ["cust_key", "date_key"]).groupBy(*spell, "order_number").agg(
        F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day"), F.sum("revenue").alias("revenue"),
    )
    orders = orders.groupBy(*spell).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.count("order_number").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
    )
    spells = days.groupBy(*spell).agg(F.count("*").alias("purchase_days"), F.max("break_days").alias("break_days"))
    return orders.join(spells, spell).select(*spell, "first_day", "last_day", "purchase_days", "orders", "revenue", "break_days")


def summarise_customers(sales: DataFrame, folder: str) -> None:
    """Write one summary of the different customers of each item class to ``folder``.

    Summaries are Theta sketches. Those of more sales can be written beside them and merged
    with ``theta_union_agg``, so old sales need not be read again.
    """
    bought = sales.where(F.col("cust_key").isNotNull() & ~is_blank("item_class"))
    summary = F.theta_sketch_agg("cust_key", SKETCH_BITS).alias("customers")
    bought.groupBy("item_class").agg(summary).write.parquet(folder)


def shared_customers(summaries: DataFrame) -> DataFrame:
    """How many customers each two item classes have, and how many both share, from summaries."""
    merged = summaries.groupBy("item_class").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    first, second = (merged.select(F.col("item_class").alias(f"class_{k}"), F.col("customers").alias(k)) for k in "ab")
    # The result is every pair of classes, of which there are few; only summaries are paired.
    pairs = first.join(second, F.col("class_a") < F.col("class_b"))
    return pairs.select(
        "class_a", "class_b", F.theta_sketch_estimate("a").alias("customers_a"), F.theta_sketch_estimate("b").alias("customers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("customers_both"),
    )


def customer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of customers that any two item classes share, from stored summaries."""
    folder = stage_path(spark, "class-customers")
    summarise_customers(tables.sales(spark, root), folder)
    return shared_customers(spark.read.parquet(folder))


# Reference SQL (DuckDB) for the jobs above.

CUSTOMER_BUYING_SPELLS_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, row_no, cust_key, date_key, order_number, sales_amount FROM salesdata
           WHERE date_key IS NOT NULL AND cust_key IS NOT NULL AND coalesce(sales_quantity, 0) >= 0),
c AS (SELECT day::DATE AS day, count(*) FILTER (day NOT BETWEEN '{UNRECORDED[0]}' AND '{UNRECORDED[1]}') OVER (ORDER BY day) AS n
      FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(day)),
b AS (SELECT cust_key, day, n - lag(n) OVER (PARTITION BY cust_key ORDER BY day) AS away
      FROM (SELECT DISTINCT cust_key, date_key AS day FROM d) JOIN c USING (day)),
s AS (SELECT *, 1 + count(*) FILTER (away > {SPELL_DAYS}) OVER (PARTITION BY cust_key ORDER BY day) AS spell FROM b)
SELECT d.cust_key, spell::INTEGER AS spell, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS purchase_days,
       count(DISTINCT order_number) AS orders, coalesce(sum(sales_amount) FILTER (isfinite(sales_amount)), 0) AS revenue,
       (max(away) FILTER (away > {SPELL_DAYS}))::INTEGER AS break_days
FROM d JOIN s ON s.cust_key = d.cust_key AND s.day = d.date_key GROUP BY 1, 2
"""

# Exact counts; the job's estimates lie within a few percent of them.
CUSTOMER_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT item_class, cust_key FROM salesdata
           WHERE cust_key IS NOT NULL AND item_class NOT IN (' ', repeat(' ', 25))),
n AS (SELECT item_class, count(*) AS customers FROM d GROUP BY 1),
b AS (SELECT x.item_class AS class_a, y.item_class AS class_b, count(*) AS common
      FROM d x JOIN d y ON x.cust_key = y.cust_key AND x.item_class < y.item_class GROUP BY 1, 2)
SELECT a.item_class AS class_a, z.item_class AS class_b, a.customers AS customers_a, z.customers AS customers_b,
       coalesce(common, 0) AS customers_both
FROM n a JOIN n z ON a.item_class < z.item_class
LEFT JOIN b ON b.class_a = a.item_class AND b.class_b = z.item_class
"""
