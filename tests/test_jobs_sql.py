"""Each job agrees with its reference SQL, run in DuckDB over the same tables.

The jobs run over the small scale and over the odd tables, which hold
nulls, blank placeholders, NaN money, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sqlcompare import compare_with_sql
from tallyspark.plans import analytics, demand, enrichment, factors, io, loyalty, mart, master, places, preparation, prices, quality, revenue, trends

CASES = [
    ("prepare_sales", preparation.prepare_sales, preparation.PREPARED_SALES_SQL),
    ("exclude_gap_year", preparation.exclude_gap_year, preparation.EXCLUDE_GAP_YEAR_SQL),
    ("donor_month_totals", preparation.donor_month_totals, preparation.DONOR_MONTH_TOTALS_SQL),
    ("donor_month_means", preparation.donor_month_means, preparation.DONOR_MONTH_MEANS_SQL),
    ("backfill_gap_months", preparation.backfill_gap_months, preparation.BACKFILL_GAP_MONTHS_SQL),
    ("gap_year_with_backfill", preparation.gap_year_with_backfill, preparation.GAP_YEAR_WITH_BACKFILL_SQL),
    ("customer_means_gap_year", preparation.customer_means_gap_year, preparation.CUSTOMER_MEANS_GAP_YEAR_SQL),
    ("top_customer_gap_year", preparation.top_customer_gap_year, preparation.TOP_CUSTOMER_GAP_YEAR_SQL),
    ("fill_gap_year_customer", preparation.fill_gap_year_customer, preparation.FILL_GAP_YEAR_CUSTOMER_SQL),
    ("null_blank_cells", preparation.null_blank_cells, preparation.NULL_BLANK_CELLS_SQL),
    ("drop_incomplete_lines", preparation.drop_incomplete_lines, preparation.DROP_INCOMPLETE_LINES_SQL),
    ("monthly_distinct_lines", preparation.monthly_distinct_lines, preparation.MONTHLY_DISTINCT_LINES_SQL),
    ("customer_dimension", enrichment.customer_dimension, enrichment.CUSTOMER_DIMENSION_SQL),
    ("enrich_sales", enrichment.enrich_sales, enrichment.ENRICH_SALES_SQL),
    ("customer_location_address", enrichment.customer_location_address, enrichment.CUSTOMER_LOCATION_ADDRESS_SQL),
    ("line_profit_margin", enrichment.line_profit_margin, enrichment.LINE_PROFIT_MARGIN_SQL),
    ("gps_latest", enrichment.gps_latest, enrichment.GPS_LATEST_SQL),
    ("geo_lookup", enrichment.geo_lookup, enrichment.GEO_LOOKUP_SQL),
    ("discount_median_2017", enrichment.discount_median_2017, enrichment.DISCOUNT_MEDIAN_2017_SQL),
    ("impute_discount_median", enrichment.impute_discount_median, enrichment.IMPUTE_DISCOUNT_MEDIAN_SQL),
    ("item_modes", enrichment.item_modes, enrichment.ITEM_MODES_SQL),
    ("impute_item_mode", enrichment.impute_item_mode, enrichment.IMPUTE_ITEM_MODE_SQL),
    ("location_sample_pools", enrichment.location_sample_pools, enrichment.LOCATION_SAMPLE_POOLS_SQL),
    ("trend_by_month", trends.trend_by_month, trends.TREND_BY_MONTH_SQL),
    ("trend_by_year", trends.trend_by_year, trends.TREND_BY_YEAR_SQL),
    ("trend_by_year_month", trends.trend_by_year_month, trends.TREND_BY_YEAR_MONTH_SQL),
    ("trend_by_year_month_backfilled", trends.trend_by_year_month_backfilled, trends.TREND_BY_YEAR_MONTH_BACKFILLED_SQL),
    ("kpi_quantity", trends.kpi_quantity, trends.KPI_QUANTITY_SQL),
    ("kpi_revenue", trends.kpi_revenue, trends.KPI_REVENUE_SQL),
    ("kpi_cogs", trends.kpi_cogs, trends.KPI_COGS_SQL),
    ("kpi_profit_margin", trends.kpi_profit_margin, trends.KPI_PROFIT_MARGIN_SQL),
    ("monthly_revenue_yoy", trends.monthly_revenue_yoy, trends.MONTHLY_REVENUE_YOY_SQL),
    ("revenue_ytd_running", trends.revenue_ytd_running, trends.REVENUE_YTD_RUNNING_SQL),
    ("top_products_by_revenue", analytics.top_products_by_revenue, analytics.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_products_by_margin", analytics.top_products_by_margin, analytics.TOP_PRODUCTS_BY_MARGIN_SQL),
    ("top_customers_by_revenue", analytics.top_customers_by_revenue, analytics.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("key_metrics_overall", analytics.key_metrics_overall, analytics.KEY_METRICS_OVERALL_SQL),
    ("key_metrics_by_region", analytics.key_metrics_by_region, analytics.KEY_METRICS_BY_REGION_SQL),
    ("key_metrics_by_division", analytics.key_metrics_by_division, analytics.KEY_METRICS_BY_DIVISION_SQL),
    ("key_metrics_by_state", analytics.key_metrics_by_state, analytics.KEY_METRICS_BY_STATE_SQL),
    ("key_metrics_by_customer_type", analytics.key_metrics_by_customer_type, analytics.KEY_METRICS_BY_CUSTOMER_TYPE_SQL),
    ("revenue_by_customer_type_month", analytics.revenue_by_customer_type_month, analytics.REVENUE_BY_CUSTOMER_TYPE_MONTH_SQL),
    ("revenue_by_location", analytics.revenue_by_location, analytics.REVENUE_BY_LOCATION_SQL),
    ("revenue_by_item_class_year", analytics.revenue_by_item_class_year, analytics.REVENUE_BY_ITEM_CLASS_YEAR_SQL),
    ("discount_rate_by_item_class", analytics.discount_rate_by_item_class, analytics.DISCOUNT_RATE_BY_ITEM_CLASS_SQL),
    ("item_unit_economics", analytics.item_unit_economics, analytics.ITEM_UNIT_ECONOMICS_SQL),
    ("monthly_margin_by_region", analytics.monthly_margin_by_region, analytics.MONTHLY_MARGIN_BY_REGION_SQL),
    ("attribute_correlations", analytics.attribute_correlations, analytics.ATTRIBUTE_CORRELATIONS_SQL),
    ("sales_null_profile", quality.sales_null_profile, quality.SALES_NULL_PROFILE_SQL),
    ("product_dimension", master.product_dimension, master.PRODUCT_DIMENSION_SQL),
    ("customer_retention", master.customer_retention, master.CUSTOMER_RETENTION_SQL),
    ("products_bought_together", demand.products_bought_together, demand.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("revenue_restatements", revenue.revenue_restatements, revenue.REVENUE_RESTATEMENTS_SQL),
    ("revenue_change_drivers", revenue.revenue_change_drivers, revenue.REVENUE_CHANGE_DRIVERS_SQL),
    ("list_price_at_sale", prices.list_price_at_sale, prices.LIST_PRICE_AT_SALE_SQL),
    ("nearest_customer_sites", places.nearest_customer_sites, places.NEAREST_CUSTOMER_SITES_SQL),
    ("customer_buying_spells", loyalty.customer_buying_spells, loyalty.CUSTOMER_BUYING_SPELLS_SQL),
    ("customer_history", mart.customer_history, mart.CUSTOMER_HISTORY_SQL),
    ("sales_mart", mart.sales_mart, mart.SALES_MART_SQL),
    ("margin_factors", factors.margin_factors, factors.MARGIN_FACTORS_SQL),
    ("customer_value_segments", factors.customer_value_segments, factors.CUSTOMER_VALUE_SEGMENTS_SQL),
    ("report_coverage", revenue.report_coverage, revenue.REPORT_COVERAGE_SQL),
    ("orphan_sales_customers", quality.orphan_sales_customers, quality.ORPHAN_SALES_CUSTOMERS_SQL),
    ("customers_without_address", quality.customers_without_address, quality.CUSTOMERS_WITHOUT_ADDRESS_SQL),
    ("addresses_missing_coordinates", quality.addresses_missing_coordinates, quality.ADDRESSES_MISSING_COORDINATES_SQL),
    ("duplicate_dimension_keys", quality.duplicate_dimension_keys, quality.DUPLICATE_DIMENSION_KEYS_SQL),
    ("zero_revenue_lines", quality.zero_revenue_lines, quality.ZERO_REVENUE_LINES_SQL),
    ("validate_sales_rows", quality.validate_sales_rows, quality.VALIDATE_SALES_ROWS_SQL),
    ("lateness_by_extract_month", quality.lateness_by_extract_month, quality.LATENESS_BY_EXTRACT_MONTH_SQL),
    ("late_sales_lines", quality.late_sales_lines, quality.LATE_SALES_LINES_SQL),
    ("check_source_tables", io.check_source_tables, io.CHECK_SOURCE_TABLES_SQL),
    ("ingest_sales", io.ingest_sales, io.INGEST_SALES_SQL),
    ("export_prepared_sales_csv", io.export_prepared_sales_csv, preparation.PREPARED_SALES_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare_with_sql(job(spark, root), root, sql, rel=1e-6, abs_tol=1e-4)
