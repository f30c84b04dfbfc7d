"""What customers buy together, and what they will buy: jobs for assortment and stock planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank, month_start
from tallyspark.plans.common import dated_lines
from tallyspark.session import deal_out, materialize
from tallyspark.sources import tables

# Years whose sales are recorded in every month; 2018 lacks April to December.
FULL_YEARS = (2016, 2017, 2019)

# A class's own seasonal pattern weighs as much as the pattern of all classes once its share of
# all units reaches the weight; a smaller class mostly follows the common pattern. The weight
# that would have forecast the second full year best from the first is taken.
PATTERN_WEIGHTS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products on a common order: how often, and how much more than by chance.

    Repeated lines of an order count once and returns don't count. One shuffle brings the
    lines of an order together for both removing repeats and pairing; a task gets a bounded
    number of lines, as it holds all their pairs.
    """
    bought = F.col("order_number").isNotNull() & ~is_blank("item_number") & (F.coalesce("sales_quantity", F.lit(0)) >= 0)
    lines = tables.sales(spark, root).where(bought).select("order_number", "item_number")
    baskets = deal_out(lines, "order_number").distinct()
    orders = baskets.agg(F.count_distinct("order_number")).scalar()
    first, second = (baskets.withColumnRenamed("item_number", name) for name in ("item_a", "item_b"))
    pairs = first.join(second, "order_number").where("item_a < item_b")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both"))
    products = baskets.groupBy("item_number").agg(F.count("*").alias("orders"))
    return (
        pairs.join(products.toDF("item_a", "orders_a"), "item_a")
        .join(products.toDF("item_b", "orders_b"), "item_b")
        .withColumn("lift", F.col("orders_both").cast("double") * orders / F.col("orders_a") / F.col("orders_b"))
        .select("item_a", "item_b", "orders_both", "orders_a", "orders_b", "lift")
    )


def forecast_item_class_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units of each item class forecast for every month of 2020, and for 2019 beside the actual units.

    The 2019 forecast is the backtest: it knows only sales before 2019.
    """
    lines = dated_lines(spark, root, "item_class", "sales_quantity", where=~is_blank("item_class"))
    units = lines.groupBy("item_class", "year", "month").agg(F.coalesce(F.sum("sales_quantity"), F.lit(0)).alias("units"))
    # From here on there are at most 12 rows per item class.
    by_month = F.map_from_entries(F.collect_list(F.struct(F.col("year") * 100 + F.col("month"), "units")))
    classes = units.groupBy("item_class").agg(by_month.alias("units"))
    months = classes.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    in_year = {y: F.coalesce(F.try_element_at("units", F.lit(y * 100) + F.col("month")), F.lit(0)) for y in FULL_YEARS}
    months = months.select("item_class", "month", *[sold.alias(f"units_{y}") for y, sold in in_year.items()])
    months = materialize(months, "class-months")
    weight = pattern_weight(months, *FULL_YEARS[:2])
    backtest = seasonal_forecast(months, [y for y in FULL_YEARS if y < 2019], 2019, weight)
    ahead = seasonal_forecast(months, FULL_YEARS, 2020, weight)
    return backtest.withColumn("actual_units", F.col("units_2019")).unionByName(
        ahead.withColumn("actual_units", F.lit(None).cast("long"))
    ).select("item_class", "month", "forecast_units", "actual_units")


def pattern_weight(months: DataFrame, known: int, wanted: int) -> float:
    """The weight of the common pattern with which year ``known`` forecasts ``wanted`` best."""
    errors = [F.sum(F.abs(_forecast(weight) - F.col(f"units_{wanted}"))) for weight in PATTERN_WEIGHTS]
    found = _levels(months, [known], wanted).agg(*errors).first()
    return min(zip(found, PATTERN_WEIGHTS))[1] if found[0] is not None else PATTERN_WEIGHTS[0]


def seasonal_forecast(months: DataFrame, history: Sequence[int], target: int, weight: float) -> DataFrame:
    """Replace ``month`` by its first day in the ``target`` year and add ``forecast_units``.

    ``months`` has 12 rows per item class, with the units of each year of ``history`` in
    ``units_<year>``. Each year is first raised by the yearly growth of all classes together
    up to the target year. The mean of these years gives the class's level, and its
    spread over the months is drawn towards that of all classes.
    """
    return _levels(months, history, target).withColumns({
        "forecast_units": _forecast(weight), "month": month_start(F.lit(target), F.col("month")),
    })


def _forecast(weight: float) -> Column:
    """Units of a class and month; ``weight`` times all classes' units stand for the common pattern."""
    drawn = weight * F.col("all_units")
    share = F.coalesce(F.try_divide(F.col("own") + drawn * F.col("common"), F.col("level") + drawn), F.lit(0.0))
    return F.greatest(F.col("level") * share, F.lit(0.0))


def _levels(months: DataFrame, history: Sequence[int], target: int) -> DataFrame:
    """Add what a class sells in a month (``own``) and in a year (``level``) at the target year's
    level, the ``common`` share of the month in the year, and the yearly units of all classes."""
    of_all, of_class, of_month = Window.partitionBy(), Window.partitionBy("item_class"), Window.partitionBy("month")
    growth = F.lit(1.0)
    if len(history) > 1:
        earlier, last = (F.sum(f"units_{y}").over(of_all) for y in history[-2:])
        yearly = F.pow(last / earlier, F.lit(1 / (history[-1] - history[-2])))
        growth = F.when((earlier > 0) & (last > 0), yearly).otherwise(1.0)
    grown = months.withColumn("growth", growth)
    raised = [F.col(f"units_{y}") * F.pow("growth", F.lit(target - y)) for y in history]
    grown = grown.withColumn("own", sum(raised[1:], raised[0]) / len(raised))
    return grown.withColumns({
        "level": F.greatest(F.sum("own").over(of_class), F.lit(0.0)),
        "common": F.coalesce(F.try_divide(F.sum("own").over(of_month), F.sum("own").over(of_all)), F.lit(1 / 12)),
        "all_units": F.greatest(F.sum("own").over(of_all), F.lit(0.0)),
    })


# --- reference SQL (DuckDB) ---------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_number, item_number FROM salesdata
           WHERE item_number NOT IN (' ', repeat(' ', 25)) AND coalesce(sales_quantity, 0) >= 0),
n AS (SELECT item_number, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.item_number AS item_a, y.item_number AS item_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.item_number < y.item_number GROUP BY 1, 2)
SELECT item_a, item_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_number) FROM b) / (a.orders * b.orders) AS lift
FROM p JOIN n a ON a.item_number = item_a JOIN n b ON b.item_number = item_b
"""
