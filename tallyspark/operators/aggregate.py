"""Measure aggregation shared by the KPI and ranking jobs.

Sales are pre-aggregated to one row per customer (and any finer key) before
they meet the customer tables: sums are distributive, so totals per region,
division, state or segment are sums of the per-customer partials, while the
join handles one row per customer instead of one per sales line. The
partial aggregation combines map-side, so an account holding a large share
of all lines never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import money_sum, pct

# Output name of each summed measure and the sales column it sums.
MEASURES = {
    "revenue": "sales_amount",
    "cogs": "sales_cost_amount",
    "profit": "sales_margin_amount",
    "discount": "discount_amount",
    "quantity": "sales_quantity",
}


def partial_sums(lines: DataFrame, keys: Iterable[str], measures: Mapping[str, str] = MEASURES) -> DataFrame:
    """Per key, the exact sum of each measure (decimal money, long units) and the line count.

    A measure whose values are all missing sums to null.
    """
    aggs: list[Column] = []
    for out, src in measures.items():
        if out == "quantity":
            aggs.append(F.sum(src).cast("long").alias(out))
        else:
            aggs.append(money_sum(src).alias(out))
    aggs.append(F.count(F.lit(1)).alias("lines"))
    return lines.groupBy(*keys).agg(*aggs)


def combine_sums(partials: DataFrame, keys: Iterable[str], measures: Iterable[str], extra: Iterable[Column] = ()) -> DataFrame:
    """Re-aggregate partial sums to coarser keys; money stays exact until the final cast."""
    aggs: list[Column] = []
    for m in measures:
        if m == "quantity":
            aggs.append(F.sum(m).cast("long").alias(m))
        elif m == "lines":
            aggs.append(F.sum(m).cast("long").alias(m))
        else:
            aggs.append(F.sum(m).alias(m))
    return partials.groupBy(*keys).agg(*aggs, *extra)


def money_to_double(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast exact money totals to double for output."""
    return df.withColumns({n: F.col(n).cast("double") for n in names})


def margin_pct(profit: str = "profit", revenue: str = "revenue") -> Column:
    """100 times profit over revenue; null when revenue is 0 or null."""
    return pct(F.col(profit), F.col(revenue))


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans this as a window group limit: each task keeps at most ``n``
    rows per group before the shuffle, so a group never gathers more than
    ``n`` rows per upstream task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered from 1.

    The limit runs as a distributed top-k (each task keeps its best ``n``);
    only those ``n`` rows are then numbered.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))
