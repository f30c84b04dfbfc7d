"""Products that customers have not bought but probably would.

Customers and products get a few factors each, so that their product is high where a customer
bought (alternating least squares). How popular a product is counts as well; how much the
factors weigh beside it is up to the caller.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import materialize

FACTORS, ROUNDS, PENALTY = 4, 8, 0.1
# Customers and products that one task compares, and customers it compares at a time.
CUSTOMER_STRIPE, PRODUCT_STRIPE, AT_ONCE = 4096, 16_384, 256


class Purchases(NamedTuple):
    """Who bought what first on which day, with numbers from 0 for customers and products."""

    pairs: DataFrame  # customer, product, first_day
    customers: DataFrame  # customer, cust_key
    products: DataFrame  # product, item_number


def numbered(values: DataFrame, number: str) -> DataFrame:
    """Different values with numbers from 0, without bringing them together in one task."""
    placed = materialize(values.distinct().withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33).alias("part")
    sizes = sorted(map(tuple, placed.groupBy(part).count().collect()))  # one row per partition
    before, starts = 0, []
    for partition, size in sizes:
        starts.append((partition, before - (partition << 33)))
        before += size
    shifts = F.broadcast(values.sparkSession.createDataFrame(starts, "part long, shift long"))
    found = placed.withColumn("part", part).join(shifts, "part")
    return found.select((F.col("place") + F.col("shift")).cast("int").alias(number), *values.columns)


def number_purchases(bought: DataFrame) -> Purchases:
    """``bought`` has cust_key, item_number and first_day, one row per customer and product."""
    customers = materialize(numbered(bought.select("cust_key"), "customer"), "customers")
    products = materialize(numbered(bought.select("item_number"), "product"), "products")
    pairs = bought.join(customers, "cust_key").join(products, "item_number").select("customer", "product", "first_day")
    return Purchases(materialize(pairs, "purchases"), customers, products)


def likely_products(pairs: DataFrame, count: int, weights: Sequence[float]) -> DataFrame:
    """The ``count`` likeliest products that each customer lacks, for each weight of the factors.

    ``pairs`` has customer and product. Returns customer, weight, rank and product. Customers
    and products meet in the cells of a grid, so no task sees more than a stripe of each.
    """
    learner = ALS(
        rank=FACTORS, maxIter=ROUNDS, regParam=PENALTY, implicitPrefs=True, seed=0,
        userCol="customer", itemCol="product", ratingCol="bought",
    )
    model = learner.fit(pairs.withColumn("bought", F.lit(1.0)))
    baskets = pairs.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    customers = materialize(model.userFactors.withColumnRenamed("id", "customer").join(baskets, "customer"), "customer-factors")
    buyers = pairs.groupBy("product").agg(F.count("*").alias("buyers"))
    products = materialize(model.itemFactors.withColumnRenamed("id", "product").join(buyers, "product"), "product-factors")
    most = products.agg(F.max("buyers")).first()[0] or 1
    stripes = customers.count() // CUSTOMER_STRIPE + 1, products.count() // PRODUCT_STRIPE + 1
    down, across = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in stripes)
    left = customers.withColumn("row", F.col("customer") % stripes[0]).withColumn("column", across)
    right = products.withColumn("column", F.col("product") % stripes[1]).withColumn("row", down)

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"customer": [], "weight": [], "product": [], "score": []})]
        if len(asked) and len(offered):
            parts.extend(_best(asked, offered.sort_values("product"), count, weights, np.log1p(most)))
        return pd.concat(parts, ignore_index=True)

    cells = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    found = cells.applyInPandas(compare, "customer int, weight double, product int, score double")
    order = Window.partitionBy("customer", "weight").orderBy(F.desc("score"), "product")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("score")


def _best(asked: pd.DataFrame, offered: pd.DataFrame, count: int, weights: Sequence[float], scale: float) -> Iterator[pd.DataFrame]:
    ids, theirs = offered["product"].to_numpy(), np.vstack(offered["features"])
    popular = np.log1p(offered["buyers"].to_numpy()) / scale
    kept = min(count, len(ids))
    for first in range(0, len(asked), AT_ONCE):
        some = asked.iloc[first : first + AT_ONCE]
        liking = np.vstack(some["features"]) @ theirs.T
        bought = np.concatenate(some["bought"].to_list())
        row = np.repeat(np.arange(len(some)), some["bought"].map(len))
        place = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
        here = ids[place] == bought
        for weight in weights:
            score = weight * liking + popular
            score[row[here], place[here]] = -np.inf
            # Only what reaches the last place is sorted, not every product.
            least = np.partition(score, len(ids) - kept, axis=1)[:, [len(ids) - kept]]
            who, what = np.nonzero((score >= least) & (score > -np.inf))
            value = score[who, what]
            order = np.lexsort((what, -value, who))
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            best = order[rank < kept]
            yield pd.DataFrame({"customer": some["customer"].to_numpy()[who[best]], "weight": weight, "product": ids[what[best]], "score": value[best]})
