"""The cleaned monthly sales report, composed from the operators.

The order of the steps determines the result:

1. prepare the lines (drop unused columns, rename money, add year and month);
2. backfill April-December of the gap year from the donor years and credit
   gap-year lines without a customer to the top gap-year customer;
3. join customer segment, site, region and division;
4. turn single-space cells into nulls;
5. build the geocoding key and the line margin, drop the customer identity;
6. fill 2017 discounts with their median, item and item class with their modes;
7. fill city, state and geocoding key by reproducible sampling per year;
8. look up coordinates and drop the geocoding key;
9. de-duplicate at month grain;
10. replace year and month by the first day of the month;
11. turn 25-space cells into nulls and drop every row with a missing value.

The wide joined table is staged once in the shared workspace after step 5,
so the median, mode and sampling statistics and their application all scan
the staged files instead of re-running the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import ONE_SPACE, PADDED_BLANK, line_margin_pct, month_start
from tallyspark.operators import backfill as bf
from tallyspark.operators import impute as im
from tallyspark.operators.enrich import add_coordinates, enrich_sales
from tallyspark.operators.prepare import (
    drop_columns,
    drop_incomplete,
    exclude_gap_year,
    null_blank_cells,
    prepare_sales,
)
from tallyspark.session import materialize

# Report columns in order, and the display names they are published under.
REPORT_COLUMNS = {
    "month_date": "Datekey",
    "item": "Item",
    "item_class": "Item Class",
    "revenue": "Revenue",
    "cogs": "COGS",
    "discount_amount": "Discount Amount",
    "sales_quantity": "Sales Quantity",
    "profit_margin_pct": "Profit_Margin_%",
    "customer_type": "Customer Type",
    "city": "City",
    "state": "State",
    "region_name": "Region Name",
    "division_name": "Division Name",
    "lat": "lat",
    "lon": "lon",
}

# SQL-friendly names for query tools; columns not listed keep their display name.
SQL_NAMES = {
    "Item Class": "Item_Class",
    "Discount Amount": "Discount_Amt",
    "Sales Quantity": "Sales_Quantity",
    "Profit_Margin_%": "Profit_Margin",
    "Customer Type": "Customer_Type",
    "Region Name": "Region_Name",
    "Division Name": "Division",
}


@dataclass(frozen=True)
class ReportOptions:
    """Parameters of the report; the defaults reproduce the published report."""

    gap_year: int = bf.GAP_YEAR
    donor_years: tuple[int, ...] = bf.DONOR_YEARS
    gap_months: tuple[int, ...] = bf.GAP_MONTHS
    median_years: tuple[int, ...] = (2017,)
    sample_years: tuple[int, ...] = (2017, 2018, 2019)
    backfill: bool = True
    only_missing: bool = False
    dedupe: bool = True
    stage: bool = True
    blank: str = ONE_SPACE
    dropped_blank: str = PADDED_BLANK
    sample_columns: tuple[str, ...] = ("city", "state", "address")
    mode_columns: tuple[str, ...] = ("item_class", "item")
    display_names: bool = True


def completed_sales(sales: DataFrame, opts: ReportOptions) -> DataFrame:
    """Prepared lines of every year, with the gap year backfilled and its customers filled."""
    prepared = prepare_sales(sales)
    if not opts.backfill:
        return prepared
    others = exclude_gap_year(prepared, opts.gap_year)
    gap = bf.fill_gap_year_customer(
        prepared,
        opts.gap_year,
        donor_years=opts.donor_years,
        months=opts.gap_months,
        only_missing=opts.only_missing,
    )
    return others.unionByName(gap)


def wide_lines(
    sales: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    divisions: DataFrame,
    opts: ReportOptions,
) -> DataFrame:
    """Steps 1-5: completed, enriched lines with blanks nulled, geocoding key and margin."""
    joined = enrich_sales(completed_sales(sales, opts), customers, addresses, regions, divisions)
    cleaned = null_blank_cells(joined, (opts.blank,))
    derived = cleaned.withColumns(
        {
            "address": F.concat(F.col("city"), F.lit(","), F.col("state"), F.lit(","), F.col("country")),
            "profit_margin_pct": line_margin_pct("profit_amount", "revenue"),
        }
    )
    return drop_columns(derived, ["date_key", "cust_key", "profit_amount", "country"])


def impute_lines(wide: DataFrame, opts: ReportOptions) -> DataFrame:
    """Steps 6-7: median, mode and sample fills, each fitted on the rows as they stand."""
    median = im.column_median(wide, "discount_amount", years=opts.median_years)
    filled = im.impute_median(wide, "discount_amount", median, years=opts.median_years)
    modes = im.column_modes(filled, opts.mode_columns)
    filled = im.impute_mode(filled, modes, opts.mode_columns)
    seed_terms = [
        F.col("revenue"),
        F.col("cogs"),
        F.col("profit_margin_pct"),
        F.col("sales_quantity"),
        F.col("discount_amount"),
    ]
    return im.impute_random_sample(filled, opts.sample_columns, opts.sample_years, seed_terms=seed_terms)


def finish(imputed: DataFrame, geo: DataFrame, opts: ReportOptions) -> DataFrame:
    """Steps 8-11: coordinates, de-duplication, month key, final blank and completeness filter."""
    located = drop_columns(add_coordinates(imputed, geo, "address"), ["address"])
    if opts.dedupe:
        located = located.dropDuplicates()
    dated = drop_columns(located.withColumn("month_date", month_start("year", "month")), ["year", "month"])
    cleaned = null_blank_cells(dated, (opts.dropped_blank,))
    report = drop_incomplete(cleaned).select(*REPORT_COLUMNS)
    if opts.display_names:
        report = report.select(*[F.col(k).alias(v) for k, v in REPORT_COLUMNS.items()])
    return report


def sales_report(
    sales: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    divisions: DataFrame,
    geo: DataFrame,
    opts: ReportOptions | None = None,
) -> DataFrame:
    """Six tables in, the cleaned de-duplicated monthly report out."""
    opts = opts or ReportOptions()
    wide = wide_lines(sales, customers, addresses, regions, divisions, opts)
    if opts.stage:
        wide = materialize(wide, "report-wide", compression="zstd")
    return finish(impute_lines(wide, opts), geo, opts)


def sql_names(report: DataFrame) -> DataFrame:
    """The report with SQL-friendly column names such as ``Item_Class`` and ``Region_Name``."""
    return report.select(*[F.col(f"`{c}`").alias(SQL_NAMES.get(c, c)) for c in report.columns])
