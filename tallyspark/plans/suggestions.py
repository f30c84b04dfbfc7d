"""Products to suggest to each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank
from tallyspark.operators.recommend import Purchases, likely_products, number_purchases
from tallyspark.session import materialize
from tallyspark.sources import tables

SUGGESTIONS = 10
# The first date is a backtest, the second one gives the suggestions to use.
AS_OF = (date(2019, 7, 1), date(2020, 1, 1))
FIRST_TRIAL = date(2019, 1, 1)
# How much a customer's own taste may count beside a product's popularity.
TASTE_WEIGHTS = (0.0, 0.1, 0.3, 1.0)


def best_weight(found: DataFrame, purchases: Purchases, start: date, end: date) -> float:
    """The weight whose suggestions of ``start`` were bought most often before ``end``."""
    later = purchases.pairs.where((F.col("first_day") >= F.lit(start)) & (F.col("first_day") < F.lit(end)))
    hits = dict(map(tuple, found.join(later, ["customer", "product"]).groupBy("weight").count().collect()))
    return max(TASTE_WEIGHTS, key=lambda weight: (hits.get(weight, 0), -weight))


def suggest_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per customer that they had not bought by a date but probably would.

    Each date knows only earlier sales. The weight of a customer's taste is the one that would
    have worked best in the half year before.
    """
    known = F.col("date_key").isNotNull() & F.col("cust_key").isNotNull() & ~is_blank("item_number")
    lines = tables.sales(spark, root).where(known & (F.coalesce("sales_quantity", F.lit(0)) >= 0))
    purchases = number_purchases(lines.groupBy("cust_key", "item_number").agg(F.min("date_key").alias("first_day")))
    last, tried, chosen = FIRST_TRIAL, None, []
    for as_of in (FIRST_TRIAL, *AS_OF):
        earlier = purchases.pairs.where(F.col("first_day") < F.lit(as_of))
        if earlier.isEmpty():
            continue
        weight = best_weight(tried, purchases, last, as_of) if tried is not None else TASTE_WEIGHTS[0]
        # The other weights are only tried for the choice at the next date.
        weights = TASTE_WEIGHTS if as_of != AS_OF[-1] else (weight,)
        found = materialize(likely_products(earlier, SUGGESTIONS, weights), "suggestions")
        if as_of in AS_OF:
            chosen.append(found.where(F.col("weight") == weight).withColumn("as_of", F.lit(as_of)))
        last, tried = as_of, found
    if not chosen:
        return spark.createDataFrame([], "as_of date, cust_key long, rank int, item_number string")
    rows = chosen[0]
    for more in chosen[1:]:
        rows = rows.union(more)
    return rows.join(purchases.customers, "customer").join(purchases.products, "product").select("as_of", "cust_key", "rank", "item_number")
