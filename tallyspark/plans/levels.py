"""Lasting changes in what item classes contribute to revenue."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank, is_finite, money_total
from tallyspark.plans.common import unique_lines
from tallyspark.plans.loyalty import UNRECORDED

LEAST_MONTHS = 6
# How much a further period must explain, in terms of the usual change from month to month.
PERIOD_PRICE = 3


def split_levels(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """First places of the periods with a steady level that explain a series best.

    The sum of squared distances from each period's mean, plus a price per period, is as
    small as it can be; every period has at least ``least`` values, and of equally good
    divisions one with the fewest periods is taken. The best division with k periods up to
    each place follows from those with k - 1, so no division is tried twice.
    """
    count = len(values)
    noise = np.sum(np.diff(values) ** 2) / (2 * (count - 1)) if count > 1 else 0.0
    price = PERIOD_PRICE * noise * np.log(count)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    start, end = np.arange(count + 1)[:, None], np.arange(count + 1)[None, :]
    size = end - start
    inside = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / np.maximum(size, 1)
    cost = np.where(size >= min(least, count), np.maximum(inside, 0) + price, np.inf)

    best, came_from = [cost[0]], [np.zeros(count + 1, int)]
    for _ in range(1, max(count // least, 1)):
        total = best[-1][:, None] + cost
        came_from.append(total.argmin(axis=0))
        best.append(total.min(axis=0))
    whole, periods = best[0][-1], 1
    for k, costs in enumerate(best[1:], 2):
        if costs[-1] < whole - 1e-9 * (squares[-1] + price):  # more than rounding errors
            whole, periods = costs[-1], k
    firsts, at = [], count
    for k in range(periods, 0, -1):
        at = int(came_from[k - 1][at])
        firsts.append(at)
    return firsts[::-1]


def revenue_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an item class had a steady share of each month's revenue.

    Every later period's first month is one in which the level changed for good. Shares leave
    out season and growth that all classes have in common. Months without any revenue and the
    mostly unrecorded ones of 2018 are left out.
    """
    recorded = F.col("date_key").isNotNull() & ~F.col("date_key").between(*UNRECORDED)
    lines = unique_lines(spark, root, "date_key", "item_class", "sales_amount", where=recorded)
    lines = lines.where(is_finite("sales_amount"))
    item_class = F.when(~is_blank("item_class"), F.col("item_class")).alias("item_class")
    monthly = lines.groupBy(item_class, F.trunc("date_key", "month").alias("month")).agg(money_total("sales_amount").alias("revenue"))
    # One row per month reaches the driver.
    totals = {r.month: r.revenue for r in monthly.groupBy("month").agg(money_total("revenue").alias("revenue")).collect()}
    months = sorted(month for month, revenue in totals.items() if revenue > 0)

    def periods(sold: pd.DataFrame) -> pd.DataFrame:
        revenue = dict(zip(sold["month"], sold["revenue"]))
        share = np.array([100 * revenue.get(month, 0.0) / totals[month] for month in months])
        firsts = split_levels(share) if months else []
        rows = [
            (sold["item_class"].iloc[0], months[a], months[b - 1], float(share[a:b].mean()))
            for a, b in zip(firsts, [*firsts[1:], len(months)])
        ]
        return pd.DataFrame(rows, columns=["item_class", "first_month", "last_month", "level_pct"])

    schema = "item_class string, first_month date, last_month date, level_pct double"
    return monthly.where(F.col("item_class").isNotNull()).groupBy("item_class").applyInPandas(periods, schema)
