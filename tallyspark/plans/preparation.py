"""Jobs that shape the sales lines and backfill the gap year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import backfill as bf
from tallyspark.operators.prepare import (
    drop_incomplete,
    exclude_gap_year as _exclude_gap_year,
    null_blank_cells as _null_blank_cells,
)
from tallyspark.plans.common import prepared
from tallyspark.sources import tables


def prepare_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with unused columns dropped, money renamed, NaN as null, year and month added."""
    return prepared(spark, root)


def exclude_gap_year(spark: SparkSession, root: str) -> DataFrame:
    """Prepared lines of every year but 2018, undated lines included."""
    return _exclude_gap_year(prepared(spark, root))


def drop_incomplete_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prepared lines with no missing value."""
    return drop_incomplete(prepared(spark, root))


def null_blank_cells(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines with single-space string cells turned into nulls."""
    return _null_blank_cells(tables.sales(spark, root))


def monthly_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct prepared lines at month grain: the day of sale is dropped first."""
    return (
        prepared(spark, root)
        .select(
            "year", "month", "cust_key", "item", "item_class", "revenue", "cogs",
            "profit_amount", "discount_amount", "sales_quantity",
        )
        .distinct()
    )


def donor_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per month, April to December, of the donor years 2017 and 2019."""
    return bf.donor_month_totals(prepared(spark, root))


def donor_month_means(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the mean of the donor years' totals."""
    return bf.donor_month_means(bf.donor_month_totals(prepared(spark, root)))


def backfill_gap_months(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic line per gap month of 2018."""
    return bf.backfill_gap_months(prepared(spark, root))


def gap_year_with_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Real 2018 lines plus the synthetic gap-month lines."""
    return bf.gap_year_with_backfill(prepared(spark, root))


def customer_means_gap_year(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, mean measures per real 2018 line."""
    return bf.customer_means(prepared(spark, root))


def top_customer_gap_year(spark: SparkSession, root: str) -> DataFrame:
    """The 2018 customer with the highest mean revenue per line."""
    return bf.top_customer(bf.customer_means(prepared(spark, root)))


def fill_gap_year_customer(spark: SparkSession, root: str) -> DataFrame:
    """The completed 2018 with missing customer keys credited to the top customer."""
    return bf.fill_gap_year_customer(prepared(spark, root))


# Reference SQL (DuckDB) for the jobs above. NaN money reads as missing.
PREPARED_SALES_SQL = """
SELECT date_key, cust_key, item, item_class,
       CASE WHEN isfinite(sales_amount) THEN sales_amount END AS revenue,
       CASE WHEN isfinite(sales_cost_amount) THEN sales_cost_amount END AS cogs,
       CASE WHEN isfinite(sales_margin_amount) THEN sales_margin_amount END AS profit_amount,
       CASE WHEN isfinite(discount_amount) THEN discount_amount END AS discount_amount,
       sales_quantity,
       CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month
FROM salesdata
"""

EXCLUDE_GAP_YEAR_SQL = f"""
SELECT * FROM ({PREPARED_SALES_SQL}) p WHERE year IS DISTINCT FROM 2018
"""

DROP_INCOMPLETE_LINES_SQL = f"""
SELECT * FROM ({PREPARED_SALES_SQL}) p
WHERE date_key IS NOT NULL AND cust_key IS NOT NULL AND item IS NOT NULL AND item_class IS NOT NULL
  AND revenue IS NOT NULL AND cogs IS NOT NULL AND profit_amount IS NOT NULL
  AND discount_amount IS NOT NULL AND sales_quantity IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
"""

NULL_BLANK_CELLS_SQL = """
SELECT NULLIF(source_file, ' ') AS source_file, row_no, order_number, line_number, invoice_number,
       invoice_date, promised_delivery_date, date_key, cust_key, sales_rep,
       NULLIF(item_number, ' ') AS item_number, NULLIF(item, ' ') AS item,
       NULLIF(item_class, ' ') AS item_class, NULLIF(u_m, ' ') AS u_m, sales_quantity,
       sales_price, list_price, sales_amount_based_on_list_price, sales_amount,
       sales_cost_amount, sales_margin_amount, discount_amount,
       NULLIF(unnamed_20, ' ') AS unnamed_20, NULLIF(unnamed_21, ' ') AS unnamed_21
FROM salesdata
"""

MONTHLY_DISTINCT_LINES_SQL = f"""
SELECT DISTINCT year, month, cust_key, item, item_class, revenue, cogs, profit_amount,
       discount_amount, sales_quantity
FROM ({PREPARED_SALES_SQL}) p
"""

DONOR_MONTH_TOTALS_SQL = f"""
SELECT year, month,
       COALESCE(SUM(revenue), 0) AS revenue, COALESCE(SUM(cogs), 0) AS cogs,
       COALESCE(SUM(profit_amount), 0) AS profit_amount,
       COALESCE(SUM(discount_amount), 0) AS discount_amount,
       CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) AS sales_quantity
FROM ({PREPARED_SALES_SQL}) p
WHERE year IN (2017, 2019) AND month BETWEEN 4 AND 12
GROUP BY year, month
"""

DONOR_MONTH_MEANS_SQL = f"""
SELECT month, AVG(revenue) AS revenue, AVG(cogs) AS cogs, AVG(profit_amount) AS profit_amount,
       AVG(discount_amount) AS discount_amount, AVG(sales_quantity) AS sales_quantity
FROM ({DONOR_MONTH_TOTALS_SQL}) t
GROUP BY month
"""

BACKFILL_GAP_MONTHS_SQL = f"""
SELECT last_day(make_date(2018, month, 1)) AS date_key, CAST(NULL AS BIGINT) AS cust_key,
       CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS item_class,
       revenue, cogs, profit_amount, discount_amount,
       CAST(trunc(sales_quantity) AS BIGINT) AS sales_quantity,
       CAST(2018 AS INTEGER) AS year, CAST(month AS INTEGER) AS month
FROM ({DONOR_MONTH_MEANS_SQL}) m
"""

GAP_YEAR_WITH_BACKFILL_SQL = f"""
SELECT * FROM ({PREPARED_SALES_SQL}) p WHERE year = 2018
UNION ALL
SELECT * FROM ({BACKFILL_GAP_MONTHS_SQL}) b
"""

CUSTOMER_MEANS_GAP_YEAR_SQL = f"""
SELECT cust_key, AVG(revenue) AS revenue, AVG(cogs) AS cogs, AVG(profit_amount) AS profit_amount,
       AVG(sales_quantity) AS sales_quantity
FROM ({PREPARED_SALES_SQL}) p
WHERE year = 2018 AND cust_key IS NOT NULL
GROUP BY cust_key
"""

TOP_CUSTOMER_GAP_YEAR_SQL = f"""
SELECT cust_key, revenue AS mean_revenue
FROM ({CUSTOMER_MEANS_GAP_YEAR_SQL}) m
WHERE revenue IS NOT NULL
ORDER BY revenue DESC, cust_key
LIMIT 1
"""

FILL_GAP_YEAR_CUSTOMER_SQL = f"""
SELECT date_key, COALESCE(cust_key, (SELECT cust_key FROM ({TOP_CUSTOMER_GAP_YEAR_SQL}) t)) AS cust_key,
       item, item_class, revenue, cogs, profit_amount, discount_amount, sales_quantity, year, month
FROM ({GAP_YEAR_WITH_BACKFILL_SQL}) g
"""
