"""Sales trends and monthly KPIs over the de-duplicated sales lines.

Each job reads only the columns it needs; copies are removed on the line
identity, then the measures are summed with map-side partial aggregation, so
the only wide shuffle is the de-duplication itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import money_sum, money_total, pct
from tallyspark.operators.backfill import backfill_gap_months
from tallyspark.plans.common import dated_lines, prepared


def _trend(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        money_total("sales_amount").alias("revenue"),
        F.sum("sales_quantity").cast("long").alias("quantity"),
    )


def trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per calendar month, all years pooled."""
    return _trend(dated_lines(spark, root, "sales_amount", "sales_quantity"), "month")


def trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per calendar year."""
    return _trend(dated_lines(spark, root, "sales_amount", "sales_quantity"), "year")


def trend_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per month of each year."""
    return _trend(dated_lines(spark, root, "sales_amount", "sales_quantity"), "year", "month")


def trend_by_year_month_backfilled(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per month of each year, the gap months filled by the synthetic lines."""
    real = dated_lines(spark, root, "sales_amount", "sales_quantity").select(
        "year", "month", "sales_amount", "sales_quantity"
    )
    synthetic = backfill_gap_months(prepared(spark, root)).select(
        "year", "month", F.col("revenue").alias("sales_amount"), "sales_quantity"
    )
    return _trend(real.unionByName(synthetic), "year", "month")


def _year_and_month_sums(df: DataFrame, **sums: str) -> DataFrame:
    """Sums of columns per (year, month) and per year (month null), as ``name=column``.

    Lines are summed to months first; only months are summed to years.
    """
    monthly = df.groupBy("year", "month").agg(
        *[(F.sum(c) if c == "sales_quantity" else money_sum(c)).alias(name) for name, c in sums.items()]
    )
    both = monthly.groupingSets([["year", "month"], ["year"]], "year", "month")
    return both.agg(*[F.sum(name).cast("long" if c == "sales_quantity" else "double").alias(name) for name, c in sums.items()])


def kpi_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per month of each year, plus one total row per year."""
    return _year_and_month_sums(dated_lines(spark, root, "sales_quantity"), sales_quantity="sales_quantity")


def kpi_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of each year, plus one total row per year."""
    return _year_and_month_sums(dated_lines(spark, root, "sales_amount"), revenue="sales_amount")


def kpi_cogs(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods sold per month of each year, plus one total row per year."""
    return _year_and_month_sums(dated_lines(spark, root, "sales_cost_amount"), cogs="sales_cost_amount")


def kpi_profit_margin(spark: SparkSession, root: str) -> DataFrame:
    """Margin percentage per month of each year and per year, over lines with both amounts."""
    lines = dated_lines(spark, root, "sales_amount", "sales_margin_amount").where(
        F.col("sales_amount").isNotNull() & F.col("sales_margin_amount").isNotNull()
    )
    return _year_and_month_sums(lines, revenue="sales_amount", profit="sales_margin_amount").withColumn("margin_pct", pct(F.col("profit"), F.col("revenue")))


def monthly_revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month of each year against the same month a year earlier."""
    monthly = dated_lines(spark, root, "sales_amount").groupBy("year", "month").agg(
        money_total("sales_amount").alias("revenue")
    )
    earlier = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prev_revenue")
    )
    return monthly.join(earlier, ["year", "month"], "left").select(
        "year",
        "month",
        "revenue",
        "prev_revenue",
        pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("yoy_pct"),
    )


def revenue_ytd_running(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and its running year-to-date total.

    The running sum is a window partitioned by year over at most twelve
    aggregated rows per year, summed exactly as decimals.
    """
    monthly = dated_lines(spark, root, "sales_amount").groupBy("year", "month").agg(
        F.coalesce(money_sum("sales_amount"), F.lit(0)).alias("revenue")
    )
    to_date = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(to_date).cast("double").alias("ytd_revenue"),
    )


# Reference SQL (DuckDB) for the jobs above. Money that is not finite (NaN in
# the extracts) is read as missing.
_DISTINCT_DATED = """
    WITH d AS (SELECT DISTINCT * FROM salesdata)
    SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
           CASE WHEN isfinite(sales_amount) THEN sales_amount END AS sales_amount,
           CASE WHEN isfinite(sales_cost_amount) THEN sales_cost_amount END AS sales_cost_amount,
           CASE WHEN isfinite(sales_margin_amount) THEN sales_margin_amount END AS sales_margin_amount,
           sales_quantity
    FROM d WHERE date_key IS NOT NULL
"""

TREND_BY_MONTH_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT month, SUM(sales_amount) AS revenue, CAST(SUM(sales_quantity) AS BIGINT) AS quantity
FROM l GROUP BY month
"""

TREND_BY_YEAR_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT year, SUM(sales_amount) AS revenue, CAST(SUM(sales_quantity) AS BIGINT) AS quantity
FROM l GROUP BY year
"""

TREND_BY_YEAR_MONTH_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT year, month, SUM(sales_amount) AS revenue, CAST(SUM(sales_quantity) AS BIGINT) AS quantity
FROM l GROUP BY year, month
"""

KPI_QUANTITY_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT year, month, CAST(SUM(sales_quantity) AS BIGINT) AS sales_quantity
FROM l GROUP BY GROUPING SETS ((year, month), (year))
"""

KPI_REVENUE_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT year, month, SUM(sales_amount) AS revenue
FROM l GROUP BY GROUPING SETS ((year, month), (year))
"""

KPI_COGS_SQL = f"""
WITH l AS ({_DISTINCT_DATED})
SELECT year, month, SUM(sales_cost_amount) AS cogs
FROM l GROUP BY GROUPING SETS ((year, month), (year))
"""

KPI_PROFIT_MARGIN_SQL = f"""
WITH l AS ({_DISTINCT_DATED}),
g AS (
  SELECT year, month, SUM(sales_amount) AS revenue, SUM(sales_margin_amount) AS profit
  FROM l WHERE sales_amount IS NOT NULL AND sales_margin_amount IS NOT NULL
  GROUP BY GROUPING SETS ((year, month), (year))
)
SELECT year, month, revenue, profit,
       CASE WHEN revenue <> 0 THEN profit / revenue * 100 END AS margin_pct
FROM g
"""

MONTHLY_REVENUE_YOY_SQL = f"""
WITH l AS ({_DISTINCT_DATED}),
m AS (SELECT year, month, SUM(sales_amount) AS revenue FROM l GROUP BY year, month)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue * 100 END AS yoy_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

REVENUE_YTD_RUNNING_SQL = f"""
WITH l AS ({_DISTINCT_DATED}),
m AS (SELECT year, month, COALESCE(SUM(sales_amount), 0) AS revenue FROM l GROUP BY year, month)
SELECT year, month, revenue,
       SUM(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS ytd_revenue
FROM m
"""


def _backfilled_sql() -> str:
    from tallyspark.plans.preparation import BACKFILL_GAP_MONTHS_SQL

    return f"""
WITH l AS (
  SELECT year, month, sales_amount, sales_quantity FROM ({_DISTINCT_DATED}) d
  UNION ALL
  SELECT year, month, revenue AS sales_amount, sales_quantity FROM ({BACKFILL_GAP_MONTHS_SQL}) b
)
SELECT year, month, SUM(sales_amount) AS revenue, CAST(SUM(sales_quantity) AS BIGINT) AS quantity
FROM l GROUP BY year, month
"""


TREND_BY_YEAR_MONTH_BACKFILLED_SQL = _backfilled_sql()
