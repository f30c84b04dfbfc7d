"""Backfilling the missing months of the gap year from the donor years.

April to December 2018 are missing from the sales history. Each missing month
gets one synthetic line holding the mean of that month's totals in 2017 and
2019; then 2018 lines without a customer are credited to the 2018 customer
with the highest mean revenue per line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import (
    date_in_months,
    money_mean,
    money_sum,
    month_end,
)
from tallyspark.operators.prepare import PREPARED_COLUMNS

GAP_YEAR = 2018
DONOR_YEARS = (2017, 2019)
GAP_MONTHS = tuple(range(4, 13))

MONEY_MEASURES = ("revenue", "cogs", "profit_amount", "discount_amount")


def donor_month_totals(
    prepared: DataFrame,
    donor_years: Iterable[int] = DONOR_YEARS,
    months: Iterable[int] = GAP_MONTHS,
) -> DataFrame:
    """Per donor year and month, the sums of the measures (0 when all are missing).

    Every row counts, repeats included. Money is summed exactly.
    """
    donor_years, months = list(donor_years), list(months)
    rows = prepared.where(
        date_in_months("date_key", donor_years, months)
        & F.col("year").isin(donor_years)
        & F.col("month").isin(months)
    )
    return rows.groupBy("year", "month").agg(
        *[F.coalesce(money_sum(m), F.lit(0)).cast("double").alias(m) for m in MONEY_MEASURES],
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).cast("long").alias("sales_quantity"),
    )


def donor_month_means(totals: DataFrame) -> DataFrame:
    """Per month, the unweighted mean of the donor years' totals.

    A month present in one donor year keeps that year's total. The quantity
    mean stays a double here.
    """
    return totals.groupBy("month").agg(
        *[money_mean(m).alias(m) for m in MONEY_MEASURES],
        F.avg("sales_quantity").alias("sales_quantity"),
    )


def backfill_rows(means: DataFrame, gap_year: int = GAP_YEAR) -> DataFrame:
    """One synthetic prepared line per month of ``means``, dated the month's last day.

    The quantity mean is truncated toward zero; customer and product are null.
    A month absent from both donor years has no mean and so gets no row.
    """
    return means.select(
        month_end(F.lit(gap_year), F.col("month")).alias("date_key"),
        F.lit(None).cast("long").alias("cust_key"),
        F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("string").alias("item_class"),
        *[F.col(m) for m in MONEY_MEASURES],
        F.col("sales_quantity").cast("long").alias("sales_quantity"),
        F.lit(gap_year).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
    ).select(*PREPARED_COLUMNS)


def backfill_gap_months(
    prepared: DataFrame,
    gap_year: int = GAP_YEAR,
    donor_years: Iterable[int] = DONOR_YEARS,
    months: Iterable[int] = GAP_MONTHS,
    only_missing: bool = False,
) -> DataFrame:
    """The synthetic lines for the gap months, from the donor-year means.

    With ``only_missing``, a month that already has real gap-year sales gets
    no synthetic line (by default every gap month gets one, as the report
    always did).
    """
    means = donor_month_means(donor_month_totals(prepared, donor_years, months))
    rows = backfill_rows(means, gap_year)
    if only_missing:
        present = (
            prepared.where(date_in_months("date_key", [gap_year], months) & (F.col("year") == gap_year))
            .select("month")
            .distinct()
        )
        rows = rows.join(present, "month", "left_anti").select(*PREPARED_COLUMNS)
    return rows


def gap_year_rows(prepared: DataFrame, gap_year: int = GAP_YEAR) -> DataFrame:
    """The real prepared lines of the gap year, repeats kept."""
    return prepared.where(date_in_months("date_key", [gap_year], range(1, 13)) & (F.col("year") == gap_year))


def gap_year_with_backfill(prepared: DataFrame, gap_year: int = GAP_YEAR, **options) -> DataFrame:
    """Real gap-year lines stacked with the synthetic ones; nothing is merged."""
    return gap_year_rows(prepared, gap_year).unionByName(backfill_gap_months(prepared, gap_year, **options))


def customer_means(prepared: DataFrame, gap_year: int = GAP_YEAR) -> DataFrame:
    """Per customer, the mean revenue, cost, profit and quantity per real gap-year line."""
    rows = gap_year_rows(prepared, gap_year).where(F.col("cust_key").isNotNull())
    return rows.groupBy("cust_key").agg(
        money_mean("revenue").alias("revenue"),
        money_mean("cogs").alias("cogs"),
        money_mean("profit_amount").alias("profit_amount"),
        F.avg("sales_quantity").alias("sales_quantity"),
    )


def top_customer(means: DataFrame) -> DataFrame:
    """The customer with the highest mean revenue; ties go to the lowest key.

    At most one row. Runs as a distributed top-1, never a full sort.
    """
    return (
        means.where(F.col("revenue").isNotNull())
        .orderBy(F.col("revenue").desc(), F.col("cust_key").asc())
        .limit(1)
        .select("cust_key", F.col("revenue").alias("mean_revenue"))
    )


def fill_customer(rows: DataFrame, top: DataFrame) -> DataFrame:
    """Null customer keys take the top customer's key (stay null if there is none).

    The key is read as a scalar subquery, computed once and shipped to every
    task as a constant.
    """
    key = top.select("cust_key").scalar()
    return rows.withColumn("cust_key", F.coalesce(F.col("cust_key"), key))


def fill_gap_year_customer(prepared: DataFrame, gap_year: int = GAP_YEAR, **options) -> DataFrame:
    """The completed gap year with every missing customer key filled."""
    return fill_customer(
        gap_year_with_backfill(prepared, gap_year, **options),
        top_customer(customer_means(prepared, gap_year)),
    )
