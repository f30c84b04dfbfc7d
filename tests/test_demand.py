"""The demand forecast: shape, actual units, accuracy, and no look ahead in the backtest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcompare import duck
from tallyspark.plans.demand import forecast_item_class_demand

# Units per item class and month.
UNITS_SQL = """
SELECT item_class, year(date_key) AS year, month(date_key) AS month, coalesce(sum(sales_quantity), 0)::BIGINT AS units
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy FROM salesdata)
WHERE copy = 1 AND date_key IS NOT NULL AND item_class NOT IN (' ', repeat(' ', 25))
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_2017(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = forecast_item_class_demand(spark, root).collect()
    units = {row[:3]: row[3] for row in duck(root).sql(UNITS_SQL).fetchall()}
    classes = {item_class for item_class, _, _ in units}
    assert sorted((r.item_class, r.month.year, r.month.month) for r in rows) == sorted(
        (c, y, m) for c in classes for y in (2019, 2020) for m in range(1, 13)
    )
    assert all(r.forecast_units >= 0 for r in rows)
    assert all(r.actual_units is None for r in rows if r.month.year == 2020)
    past = [r for r in rows if r.month.year == 2019]
    assert all(r.actual_units == units.get((r.item_class, 2019, r.month.month), 0) for r in past)
    error = sum(abs(r.forecast_units - r.actual_units) for r in past)
    naive = sum(abs(units.get((r.item_class, 2017, r.month.month), 0) - r.actual_units) for r in past)
    assert error <= naive


def test_forecast_grows_with_the_units(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/salesdata.parquet")
    sales.withColumn("sales_quantity", F.col("sales_quantity") * 100).write.parquet(f"{tmp_path}/salesdata.parquet")
    known = {(r.item_class, r.month): r.forecast_units for r in forecast_item_class_demand(spark, sf0001).collect()}
    for row in forecast_item_class_demand(spark, str(tmp_path)).collect():
        assert row.forecast_units == pytest.approx(100 * known[row.item_class, row.month])


def test_backtest_ignores_later_sales(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/salesdata.parquet")
    sales.where("date_key < '2019-01-01'").write.parquet(f"{tmp_path}/salesdata.parquet")
    known = {(r.item_class, r.month): r.forecast_units for r in forecast_item_class_demand(spark, sf0001).collect()}
    for row in forecast_item_class_demand(spark, str(tmp_path)).where("month < '2020-01-01'").collect():
        assert row.forecast_units == pytest.approx(known[row.item_class, row.month])
