"""The cleaned report on a small case worked out by hand, and the jobs that publish it.

All rows are made up for the tests.
"""

import datetime as dt
import math
import os

import pytest

from tallyspark.plans import report
from tallyspark.session import workspace
from tallyspark.sources import tables

BLANK, WIDE_BLANK = " ", " " * 25
DONORS = range(4, 13)
SALES = [
    ("2017-01-05", 1, "Tea", "P01", 100, 60, 40, 10, 1),
    ("2017-01-20", 1, "Tea", "P01", 100, 60, 40, 10, 1),
    ("2017-02-01", 2, "Jam", BLANK, 200, 150, 50, None, 2),
    *[(f"2017-{m:02}-15", 1, "Tea", "P01", 100, 50, 50, 4, 3) for m in DONORS],
    ("2018-01-10", 1, "Tea", "P01", 300, 150, 150, 0, 3),
    ("2018-02-10", 1, "Tea", "P01", 300, 150, 150, None, 3),
    ("2018-03-10", 2, "Jam", "P02", 500, 400, 100, 5, 5),
    ("2019-04-15", 1, "Tea", "P01", 300, 100, 200, 8, 4),
    ("2019-01-15", 3, "Jam", "P02", 80, 60, 20, 2, 1),
    ("2019-02-15", 4, "Tea", "P01", 50, 25, 25, 1, 1),
    ("2019-03-15", 9, "Tea", "P01", 50, 25, 25, 1, 1),
    ("2019-03-20", 1, "Tea", "P01", 0, 10, -10, 0, 1),
    ("2016-06-15", 5, "Tea", "P01", 50, 25, 25, 1, 1),
    ("2016-07-15", 2, "Jam", "P02", 40, 30, 10, 0, 1),
]
RENO = ("G2", "Reno", "NV", "West", "Wholesale", 39.5, -119.75)
AUSTIN = ("G1", "Austin", "TX", "South", "Retail", 30.25, -97.75)
EXPECTED = [
    ("2016-07-01", "Jam", "P02", 40, 30, 0, 1, 25, *RENO),
    ("2017-01-01", "Tea", "P01", 100, 60, 10, 1, 40, *AUSTIN),
    ("2017-02-01", "Jam", "P01", 200, 150, 4, 2, 25, *RENO),
    *[(f"2017-{m:02}-01", "Tea", "P01", 100, 50, 4, 3, 50, *AUSTIN) for m in DONORS],
    ("2018-01-01", "Tea", "P01", 300, 150, 0, 3, 50, *AUSTIN),
    ("2018-03-01", "Jam", "P02", 500, 400, 5, 5, 20, *RENO),
    ("2018-04-01", "Tea", "P01", 200, 75, 6, 3, 62.5, *RENO),
    *[(f"2018-{m:02}-01", "Tea", "P01", 100, 50, 4, 3, 50, *RENO) for m in range(5, 13)],
    ("2019-01-01", "Jam", "P02", 80, 60, 2, 1, 25, "G2", "Austin", "OR", "West", "Retail", 30.25, -97.75),
    ("2019-03-01", "Tea", "P01", 0, 10, 0, 1, -math.inf, *AUSTIN),
    ("2019-04-01", "Tea", "P01", 300, 100, 8, 4, 66.666667, *AUSTIN),
]


def _write(spark, folder, name, columns, rows):
    schema = tables.SCHEMAS[name]
    whole = [tuple(dict(zip(columns, row)).get(f) for f in schema.fieldNames()) for row in rows]
    spark.createDataFrame(whole, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    sales = [
        ("extracts/202001/S.xls", k, k, 1, k, dt.date.fromisoformat(day), cust, item, kind, *map(float, money), None if off is None else float(off), units)
        for k, (day, cust, item, kind, *money, off, units) in enumerate(SALES)
    ]
    columns = "source_file row_no order_number line_number invoice_number date_key cust_key item item_class sales_amount sales_cost_amount sales_margin_amount discount_amount sales_quantity"
    _write(spark, folder, "salesdata", columns.split(), sales)
    customers = [(1, 11, 1, 1, "G1"), (2, 12, 2, 2, "G2"), (3, 13, 2, 1, "G2"), (4, 11, 1, 1, WIDE_BLANK), (5, 15, 1, 1, "G1")]
    _write(spark, folder, "customer_accounts", ["customer_number", "address_number", "region_code", "division", "customer_type"], customers)
    addresses = [(11, "Austin", "TX", "US"), (12, "Reno", "NV", "US"), (13, BLANK, "OR", "US"), (15, "Waco", "TX", "US")]
    _write(spark, folder, "customer_addresses", ["address_number", "city", "state", "country"], addresses)
    _write(spark, folder, "sales_regions", ["region_code", "region_name"], [(1, "South"), (2, "West")])
    _write(spark, folder, "sales_divisions", ["division", "division_name"], [(1, "Retail"), (2, "Wholesale")])
    points = [("Austin,TX,US", 0.0, 0.0, 1), ("Austin,TX,US", 30.25, -97.75, 2), ("Reno,NV,US", 39.5, -119.75, 3)]
    _write(spark, folder, "geo_points", ["address", "latitude", "longitude", "row_no"], points)
    return folder


def _rounded(rows):
    return sorted(tuple(str(v) if isinstance(v, (str, dt.date)) else round(float(v), 6) for v in row) for row in rows)


@pytest.mark.parametrize("job", [report.sales_report, report.publish_report, report.sales_etl, report.register_report, report.report_sql_names])
def test_report_equals_the_case_worked_by_hand(spark, golden, job):
    assert _rounded(job(spark, golden).collect()) == _rounded(EXPECTED)


def test_sql_names(spark, golden):
    assert {"Item_Class", "Discount_Amt", "Region_Name"} <= set(report.report_sql_names(spark, golden).columns)


def test_analyst_sql_over_the_catalogued_report(spark, golden):
    found = report.query_report(spark, golden, f"SELECT year(Datekey) AS y, sum(Revenue) AS r FROM {report.REPORT_TABLE} GROUP BY 1")
    expected = {}
    for row in EXPECTED:
        expected[int(row[0][:4])] = expected.get(int(row[0][:4]), 0) + row[3]
    assert {r.y: r.r for r in found.collect()} == expected


def test_monthly_kpis_over_the_report(spark, golden):
    found = {(r.year, r.month): r for r in report.report_monthly_kpis(spark, golden).collect()}
    assert found[2018, 4].revenue == 200 and found[2018, 4].quantity == 3
    year = [row for row in EXPECTED if row[0].startswith("2018")]
    assert found[2018, None].revenue == sum(row[3] for row in year)
    assert found[2018, None].cogs == sum(row[4] for row in year)


def test_publishing_leaves_no_staged_table(spark, golden):
    stage = workspace(spark).removeprefix("file:") + "/stage"
    before = set(os.listdir(stage)) if os.path.exists(stage) else set()
    report.publish_report(spark, golden).count()
    assert not {name for name in set(os.listdir(stage)) - before if name.startswith("report-")}


def test_missing_tables_and_columns_are_named(spark, golden, tmp_path):
    for name in tables.SCHEMAS:
        if name != "geo_points":
            spark.read.parquet(f"{golden}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="geo_points"):
        report.sales_etl(spark, str(tmp_path))
    spark.read.parquet(f"{golden}/geo_points.parquet").drop("latitude").write.parquet(f"{tmp_path}/geo_points.parquet")
    with pytest.raises(Exception, match="latitude"):
        report.sales_etl(spark, str(tmp_path))
