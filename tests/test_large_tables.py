"""What keeps the jobs within memory and disk on large tables: bounded tasks, and no needless shuffles or sorts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tallyspark.plans import demand, quality, report, suggestions
from tallyspark.session import deal_out
from tallyspark.sources import tables
from tallyspark.streaming import jobs, sinks


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def sales(spark, count):
    known = {"source_file": F.lit("extracts/201701/SALESDATA_201701_000-1.xls"), "row_no": F.col("id"), "order_number": F.col("id") % 70,
             "line_number": F.col("id") % 7, "cust_key": F.col("id") % 10, "item_number": F.concat(F.lit("item "), F.col("id") % 9)}
    return spark.range(count).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in tables.SALES_SCHEMA])


def test_tasks_grow_in_number_and_not_in_size(spark):
    rows = deal_out(spark.range(10_000).withColumn("key", F.col("id") % 5_000), "key", most=100)
    sizes = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.collect_set("key").alias("keys")).collect()
    assert len(sizes) > 90 and max(r.rows for r in sizes) < 200
    assert sum(len(r["keys"]) for r in sizes) == 5_000


def test_checked_rows_stay_where_they_are_however_many_customers(spark):
    customers = spark.range(2, 200_000).withColumnRenamed("id", "customer_number")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        tagged = quality.tag_status(sales(spark, 100).withColumns({"date_key": F.current_date(), "sales_amount": F.lit(1.0)}), customers)
        assert "SortMergeJoin" not in plan(tagged)
        assert {r.cust_key for r in tagged.where("status = 'unknown_customer'").collect()} == {0, 1}
        assert tagged.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_versions_are_sorted_only_after_they_are_dealt_out(spark):
    found = sinks.latest_per_key(sales(spark, 700), jobs.LINE_KEY, jobs.ROW_KEY)
    assert "Sort" not in plan(found).split("Exchange")[-1]
    assert {r.row_no for r in found.collect()} == set(range(630, 700))


def test_new_rows_are_shuffled_once(spark, tmp_path):
    rows, group = sales(spark, 500).union(sales(spark, 20)), f"append-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "append")
    try:
        sinks.append_unseen(f"{tmp_path}/rows", jobs.ROW_KEY)(rows, 0)
        tracker = spark.sparkContext.statusTracker()
        assert max(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)) <= 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sinks.stored(spark, f"{tmp_path}/rows").count() == 500


def test_lines_of_an_order_meet_in_bounded_tasks(spark, tmp_path, monkeypatch):
    asked = []
    monkeypatch.setattr(demand, "deal_out", lambda rows, *keys: asked.append(keys) or deal_out(rows, *keys, most=10))
    sales(spark, 300).write.parquet(f"{tmp_path}/salesdata.parquet")
    pairs = demand.products_bought_together(spark, str(tmp_path))
    assert asked == [("order_number",)]
    orders = {}
    for k in range(300):
        orders.setdefault(k % 70, set()).add(f"item {k % 9}")
    together = {(a, b) for items in orders.values() for a in items for b in items if a < b}
    assert {(r.item_a, r.item_b) for r in pairs.collect()} == together


def test_final_suggestions_rank_products_for_the_chosen_taste_only(spark, monkeypatch):
    asked, likely = [], suggestions.likely_products
    monkeypatch.setattr(suggestions, "likely_products", lambda pairs, count, weights: asked.append(len(weights)) or likely(pairs, count, weights))
    suggestions.suggest_products(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert asked == [len(suggestions.TASTE_WEIGHTS)] * 2 + [1]


def test_reports_are_compared_without_shuffling_whole_rows(spark):
    columns = "Datekey date, City string, State string, lat double"
    day = dt.date(2017, 1, 1)
    one = [(day, "A", None, 0.0), (day, "A", "B", 1.0000001), (day, "C", "D", 2.0), (day, "C", "D", 2.0)]
    other = [(day, None, "A", 0.0), (day, "A", "B", 1.0), (day, "C", "D", 2.0), (day, "C", "D", 2.001)]
    found = report.compare_reports(spark.createDataFrame(one, columns), spark.createDataFrame(other, columns))
    assert [tuple(r) for r in found.collect()] == [(day, 4, 4, 2, 2)]
    dealt_by = [line for line in plan(found).splitlines() if "hashpartitioning" in line]
    assert dealt_by and not any("City" in line for line in dealt_by)


def test_refreshed_report_and_its_history_are_stored_packed(spark, tmp_path):
    dims = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables.sales(spark, dims).write.parquet(f"{tmp_path}/landing/all")
    jobs.stream_report_refresh(spark, f"{tmp_path}/landing", dims, f"{tmp_path}/target")
    stored = [name for _, _, names in os.walk(f"{tmp_path}/target") for name in names if name.startswith("part-")]
    assert {name.split(".", 1)[1] for name in stored} == {"csv.gz", "zstd.parquet"}
