"""Limits and odd input of single jobs. All rows are made up for the tests."""

import random
import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import impute
from tallyspark.plans import analytics, io, quality
from tallyspark.sources import files, tables


def _sales(spark, folder, rows):
    names = tables.SALES_SCHEMA.fieldNames()
    whole = [tuple(({"source_file": "extracts/201701/a", "row_no": k, "order_number": k, "line_number": 1, "invoice_number": 1} | row).get(n) for n in names) for k, row in enumerate(rows)]
    spark.createDataFrame(whole, tables.SALES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/salesdata.parquet")
    return str(folder)


def test_correlation_with_a_constant_measure_is_null(spark, tmp_path):
    rows = [{"sales_amount": float(k), "sales_cost_amount": 2.0 * k, "discount_amount": 5.0} for k in range(9)]
    found = {(r.measure_a, r.measure_b): r for r in analytics.attribute_correlations(spark, _sales(spark, tmp_path, rows)).collect()}
    assert found["sales_amount", "discount_amount"].correlation is None
    assert found["sales_amount", "discount_amount"].n == 9
    assert found["sales_amount", "sales_cost_amount"].correlation == pytest.approx(1)
    assert found["sales_amount", "sales_quantity"].n == 0


def test_totals_beyond_a_hundred_trillion(spark, tmp_path):
    rows = [{"cust_key": k % 2, "sales_amount": 9e13, "sales_cost_amount": 8e13, "sales_quantity": 1} for k in range(6)]
    found = analytics.key_metrics_overall(spark, _sales(spark, tmp_path, rows)).first()
    assert (found.revenue, found.cogs) == (5.4e14, 4.8e14)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 400])
def test_median_equals_sorting(spark, count):
    pick = random.Random(count)
    values = [round(pick.gauss(0, 3), pick.choice([0, 1, 2])) for _ in range(count)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "amount double").repartition(3)
    found = impute.column_median(table, "amount").first()[0]
    assert found == (pytest.approx(statistics.median(values)) if values else None)


def test_sampled_shares_follow_the_pool(spark):
    pick = random.Random(1)
    pool = {"city": {"A": 50, "B": 30, "C": 15, "D": 5}, "state": {"X": 70, "Y": 20, "Z": 10}}
    donors = [(2017, a, b) for a, b in zip(*([v for v, n in pool[c].items() for _ in range(n)] for c in ("city", "state")))]
    rows = [(*donor, 0.0) for donor in donors] + [(2017, None, None, float(pick.randint(-500, 3000))) for _ in range(12_000)]
    table = spark.createDataFrame(rows, "year int, city string, state string, amount double")
    filled = impute.impute_random_sample(table, ["city", "state"], [2017], seed_terms=[F.col("amount")])
    for column, shares in pool.items():
        counts = {r[0]: r[1] - shares[r[0]] for r in filled.groupBy(column).count().collect()}
        assert sum(counts.values()) == 12_000
        assert all(abs(counts[v] / 12_000 - n / 100) < 0.02 for v, n in shares.items())


def test_every_object_is_listed(spark, tmp_path):
    for name, content in (("a.csv", "x"), ("empty", ""), ("_x", "12"), (".y", "123"), ("deep/er/z", "1")):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    found = {Path(r.path).name: r.size for r in io.list_source_objects(spark, str(tmp_path)).collect()}
    assert found == {"a.csv": 1, "empty": 0, "_x": 2, ".y": 3, "z": 1}


def test_long_listing_is_staged_in_blocks(spark, tmp_path, monkeypatch):
    for k in range(7):
        (tmp_path / f"{k}.csv").write_text("x" * k)
    monkeypatch.setattr(files, "LISTED_AT_ONCE", 3)
    listed = files.list_objects(spark, str(tmp_path))
    assert len(listed.inputFiles()) == 3
    assert sorted(r.size for r in listed.collect()) == list(range(7))
    (tmp_path / "none").mkdir()
    assert files.list_objects(spark, str(tmp_path / "none")).count() == 0


def test_quarantine_holds_only_failing_rows(spark, tmp_path):
    import datetime

    day = datetime.date(2017, 1, 1)
    folder = _sales(spark, tmp_path / "in", [{"date_key": day, "sales_amount": 1.0}, {"sales_amount": 1.0}, {"date_key": day}, {"date_key": day, "sales_amount": 1.0, "cust_key": 5}])
    spark.createDataFrame([], tables.SCHEMAS["customer_accounts"]).write.parquet(f"{folder}/customer_accounts.parquet")
    target = f"{tmp_path}/out"
    quality.validate_sales_rows(spark, folder, target)
    assert [r.row_no for r in quality.clean_rows(spark, target).collect()] == [0]
    assert {r.row_no: r.status for r in quality.quarantined_rows(spark, target).collect()} == {1: "missing_date", 2: "missing_amount", 3: "unknown_customer"}
    assert spark.read.parquet(f"{target}/table=quarantine").where("status = 'valid'").isEmpty()


def test_second_ingest_replaces_the_table(spark, tmp_path):
    io.ingest_sales(spark, _sales(spark, tmp_path, [{}, {}]))
    assert io.ingest_sales(spark, _sales(spark, tmp_path, [{}])).count() == 1


def test_csv_columns_are_found_by_name(spark, tmp_path):
    names = tables.SALES_SCHEMA.fieldNames()[::-1]
    values = {"item": "Tea", "item_class": "P01", "row_no": "3", "date_key": "2017-01-02", "sales_amount": "1.5"}
    (tmp_path / "sales.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    row = files.ingest(spark, f"{tmp_path}/sales.csv", f"{tmp_path}/out", source_format="csv").first()
    assert (row.item, row.item_class, row.row_no, str(row.date_key), row.sales_amount, row.u_m) == ("Tea", "P01", 3, "2017-01-02", 1.5, None)
