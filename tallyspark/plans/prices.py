"""Prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank, nan_to_null, pct
from tallyspark.operators.prepare import distinct_lines
from tallyspark.sources import tables


def list_price_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line beside the list price of the product's last earlier day with a price.

    Prices are first reduced to the last delivered one per product and day, so the search
    for the earlier day goes over days and not over lines, however often a product sells.
    """
    sales = tables.sales(spark, root)
    dated = sales.where(F.col("date_key").isNotNull() & ~is_blank("item_number"))
    delivered = F.when(nan_to_null("list_price").isNotNull(), F.struct("source_file", "row_no"))
    price = F.when(F.max(delivered).isNotNull(), F.struct(F.max_by("list_price", delivered).alias("price"), F.col("date_key").alias("day")))
    days = dated.groupBy("item_number", "date_key").agg(price.alias("last"))
    earlier = Window.partitionBy("item_number").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("item_number", "date_key", F.last("last", ignorenulls=True).over(earlier).alias("previous"))

    lines = distinct_lines(sales, ["date_key", "item_number", "list_price"])
    change = pct(nan_to_null("list_price") - F.col("previous.price"), F.col("previous.price"))
    return lines.join(days, ["item_number", "date_key"], "left").select(
        "source_file", "row_no", "date_key", "item_number", "list_price",
        F.col("previous.price").alias("previous_list_price"), F.col("previous.day").alias("previous_date"), change.alias("change_pct"),
    )


# Reference SQL (DuckDB) for the job above.

LIST_PRICE_AT_SALE_SQL = """
WITH d AS (SELECT DISTINCT source_file, row_no, date_key, item_number, list_price FROM salesdata),
p AS (SELECT item_number AS item, date_key AS day, list_price AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY item_number, date_key ORDER BY source_file DESC, row_no DESC) AS n
        FROM d WHERE date_key IS NOT NULL AND item_number NOT IN (' ', repeat(' ', 25)) AND isfinite(list_price))
      WHERE n = 1)
SELECT source_file, row_no, date_key, item_number, list_price, price AS previous_list_price, day AS previous_date,
       CASE WHEN isfinite(list_price) AND price <> 0 THEN 100 * (list_price - price) / price END AS change_pct
FROM d ASOF LEFT JOIN p ON d.item_number = p.item AND d.date_key > p.day
"""
