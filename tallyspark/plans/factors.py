"""What matters for profit, and which customers are worth most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import MONEY, is_blank, money_total_or_zero
from tallyspark.operators import enrich as en
from tallyspark.operators.prepare import distinct_lines, prepare_sales
from tallyspark.plans.common import unique_lines
from tallyspark.plans.enrichment import ENRICH_SALES_SQL
from tallyspark.session import materialize
from tallyspark.sources import tables

ATTRIBUTES = ("item_class", "item", "customer_type", "city", "state", "country", "region_name", "division_name", "year", "month")
SCORES = 5
# Values are ranked in blocks of this width, so that no task ranks all of them.
BLOCK_WIDTH = 1000


def margin_factors(spark: SparkSession, root: str) -> DataFrame:
    """How much of the differences in line margin each attribute explains, in percent.

    This is the share of the variance that lies between an attribute's values, corrected for
    their number: an attribute that doesn't matter gets about 0, however many values it has.
    Missing values and blanks are one value.
    """
    lines = en.enrich_sales(
        prepare_sales(distinct_lines(tables.sales(spark, root))), tables.customers(spark, root),
        tables.addresses(spark, root), tables.regions(spark, root), tables.divisions(spark, root),
    ).where(F.col("revenue").isNotNull() & F.col("profit_amount").isNotNull() & (F.col("revenue") != 0))
    margin = (100 * F.col("profit_amount") / F.col("revenue")).alias("margin")
    values = [F.when(~is_blank(F.col(c).cast("string")), F.col(c).cast("string")).alias(c) for c in ATTRIBUTES]
    groups = lines.select(margin, *values).unpivot("margin", list(ATTRIBUTES), "attribute", "value").groupBy("attribute", "value").agg(
        F.count("*").alias("rows"), F.avg("margin").alias("mean"), F.var_pop("margin").alias("variance"),
        F.min("margin").alias("least"), F.max("margin").alias("most"),
    )
    rows, count = F.sum("rows"), F.count("*")
    within = F.sum(F.col("rows") * F.col("variance"))
    between = F.sum(F.col("rows") * F.col("mean") ** 2) - F.sum(F.col("rows") * F.col("mean")) ** 2 / rows
    found = groups.groupBy("attribute").agg(
        rows.alias("n"), count.alias("groups"), within.alias("within"), (within + between).alias("total"),
        (F.min("least") < F.max("most")).alias("differ"),
    )
    explained = 100 * (1 - (F.col("within") / (F.col("n") - F.col("groups"))) / (F.col("total") / (F.col("n") - 1)))
    return found.select("attribute", "n", "groups", F.when(F.col("differ") & (F.col("n") > F.col("groups")), explained).alias("explained_pct"))


def least_values(customers: DataFrame, value: Column) -> DataFrame:
    """One row with an array: the least value that gets each score from 2 on.

    A score says what share of all customers has a lower value, in steps of a fifth. Equal
    values are counted together first, and then ranked within blocks.
    """
    counts = customers.groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("block", F.floor(F.col("value") / BLOCK_WIDTH))
    blocks = counts.groupBy("block").agg(F.sum("rows").alias("block_rows"))
    blocks = blocks.select(
        "block", (F.sum("block_rows").over(Window.orderBy("block")) - F.col("block_rows")).alias("before"),
        F.sum("block_rows").over(Window.partitionBy()).alias("total"),
    )
    lower = F.col("before") + F.sum("rows").over(Window.partitionBy("block").orderBy("value")) - F.col("rows")
    ranked = counts.join(blocks, "block").select("value", "total", lower.alias("lower"))
    reached = [F.min(F.when(SCORES * F.col("lower") >= step * F.col("total"), F.col("value"))) for step in range(1, SCORES)]
    return ranked.agg(F.array(*reached).alias("least"))


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's days since the last purchase, orders and revenue, each scored from 1 to 5."""
    sold = F.col("date_key").isNotNull() & F.col("cust_key").isNotNull()
    lines = unique_lines(spark, root, "date_key", "cust_key", "order_number", "sales_amount", where=sold)
    # Lines are summed per order first, so that a customer with very many of them is no burden.
    orders = lines.groupBy("cust_key", "order_number").agg(
        F.max("date_key").alias("last"), F.sum(F.col("sales_amount").cast(MONEY)).alias("revenue")
    )
    customers = orders.groupBy("cust_key").agg(
        F.max("last").alias("last"), F.count("order_number").alias("orders"), F.round(money_total_or_zero("revenue"), 2).alias("revenue")
    )
    customers = materialize(customers, "customer-values")
    latest = customers.agg(F.max("last")).scalar()
    customers = customers.withColumn("recency_days", F.datediff(latest, "last"))
    scored = {"recency_score": F.unix_date("last"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")}
    scores = [_score(value, least_values(customers, value).scalar()).alias(name) for name, value in scored.items()]
    return customers.select("cust_key", "recency_days", "orders", "revenue", *scores)


def _score(value: Column, least: Column) -> Column:
    score = F.lit(1)
    for step in range(SCORES - 1):
        score = score + F.coalesce(value >= F.get(least, F.lit(step)), F.lit(False)).cast("int")
    return score


# --- reference SQL (DuckDB) ---------------------------------------------------

_GROUPS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS attribute, margin, avg(margin) OVER (PARTITION BY v) AS group_mean, avg(margin) OVER () AS mean, v
FROM (SELECT margin, coalesce(nullif(nullif({c}::VARCHAR, ' '), repeat(' ', 25)), ' ') AS v FROM e)""" for c in ATTRIBUTES
)

MARGIN_FACTORS_SQL = f"""
WITH salesdata AS (SELECT * EXCLUDE copy FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy
                                               FROM main.salesdata) WHERE copy = 1),
e AS (SELECT *, 100 * profit_amount / revenue AS margin FROM ({ENRICH_SALES_SQL}) WHERE revenue <> 0 AND profit_amount IS NOT NULL),
g AS ({_GROUPS}),
t AS (SELECT attribute, count(*) AS n, count(DISTINCT v) AS groups, sum((margin - group_mean) ** 2) AS w, sum((margin - mean) ** 2) AS t
      FROM g GROUP BY 1)
SELECT attribute, n, groups, CASE WHEN n > groups AND t > 0 THEN 100 * (1 - (w / (n - groups)) / (t / (n - 1))) END AS explained_pct FROM t
"""

CUSTOMER_VALUE_SEGMENTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy FROM salesdata)
           WHERE copy = 1 AND date_key IS NOT NULL AND cust_key IS NOT NULL),
c AS (SELECT cust_key, ((SELECT max(date_key) FROM d) - max(date_key))::INTEGER AS recency_days, count(DISTINCT order_number) AS orders,
             round(coalesce(sum(CASE WHEN isfinite(sales_amount) THEN sales_amount END), 0), 2) AS revenue FROM d GROUP BY 1)
SELECT *, (5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () + 1)::INTEGER AS recency_score,
       (5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () + 1)::INTEGER AS frequency_score,
       (5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () + 1)::INTEGER AS revenue_score
FROM c
"""
