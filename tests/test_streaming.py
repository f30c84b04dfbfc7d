"""Streaming jobs over small extract files built here: results, late files, restarts, re-runs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import report as rp
from tallyspark.sources import tables
from tallyspark.streaming import jobs, sinks

D = dt.date


def line(source_file, row_no, order, ln, amount=10.0, qty=1, date=D(2017, 1, 5), **extra):
    row = {f: None for f in tables.SALES_SCHEMA.fieldNames()}
    row.update(
        source_file=source_file, row_no=row_no, order_number=order, line_number=ln,
        invoice_number=order * 10, date_key=date, cust_key=7, item="Widget",
        sales_quantity=qty, sales_amount=amount,
    )
    row.update(extra)
    return row


def land(spark, landing, folder, rows):
    """Write one extract file's rows under ``landing/folder``."""
    df = spark.createDataFrame([tuple(r.values()) for r in rows], tables.SALES_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{folder}")


@pytest.fixture
def place():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{root}/landing", f"{root}/target"


def as_dicts(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


F1 = "extracts/201701/SALESDATA_201701_000-1.xls"
F2 = "extracts/201702/SALESDATA_201702_000-1.xls"
F3 = "extracts/201703/SALESDATA_201703_000-1.xls"


def test_upsert_keeps_latest_version_across_restarts_and_late_files(spark, place):
    landing, target = place
    land(spark, landing, "201701", [
        line(F1, 2, 1, 1, 10.0), line(F1, 3, 1, 2, 5.0), line(F1, 4, 2, 1, 7.0),
        line(F1, 4, 2, 1, 7.0),  # exact copy of the row above
    ])
    land(spark, landing, "201703", [line(F3, 2, 1, 1, 20.0)])
    first = as_dicts(jobs.upsert_sales_lines(spark, landing, target, 1), ("order_number", "line_number"))
    assert first[(1, 1)]["sales_amount"] == 20.0
    assert len(first) == 3
    # An older extract arrives after the newer one: it must not win.
    land(spark, landing, "201702", [line(F2, 9, 1, 1, 15.0), line(F2, 10, 3, 1, 1.0)])
    after = as_dicts(jobs.upsert_sales_lines(spark, landing, target, 1), ("order_number", "line_number"))
    assert after[(1, 1)]["sales_amount"] == 20.0 and after[(1, 1)]["source_file"] == F3
    assert after[(3, 1)]["sales_amount"] == 1.0
    assert after[(1, 2)]["sales_amount"] == 5.0
    assert len(after) == 4


def test_upsert_same_file_higher_row_wins(spark, place):
    landing, target = place
    land(spark, landing, "201701", [line(F1, 2, 1, 1, 10.0), line(F1, 8, 1, 1, 11.0)])
    out = as_dicts(jobs.upsert_sales_lines(spark, landing, target), ("order_number", "line_number"))
    assert out[(1, 1)]["row_no"] == 8 and out[(1, 1)]["sales_amount"] == 11.0


def batch_of(spark, *rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], tables.SALES_SCHEMA)


def test_versions_stored_twice_and_snapshots_leave_the_same_table(spark, place):
    _, target = place
    data = f"{target}/lines"
    sink = sinks.append_latest(data, jobs.LINE_KEY, jobs.ROW_KEY)

    def content():
        return sorted(map(tuple, sinks.read_latest(spark, data, jobs.LINE_KEY, jobs.ROW_KEY).collect()), key=str)

    batch = batch_of(spark, line(F1, 2, 1, 1, 10.0), line(F2, 3, 1, 1, 12.0), line(F1, 5, 2, 1, 3.0))
    sink(batch, 0)
    once = content()
    sink(batch, 0)
    sink(batch, 1)
    assert content() == once and len(once) == 2
    sinks.write_snapshot(spark, data, jobs.LINE_KEY, jobs.ROW_KEY, after=2)
    assert sinks.batch_ids(spark, f"{data}_snapshots") == [1]
    assert content() == once
    sink(batch_of(spark, line(F1, 9, 1, 1, 1.0), line(F3, 1, 2, 1, 4.0)), 2)
    assert [row[0] for row in content()] == [F2, F3]


def test_distinct_rows_drop_repeats_however_far_apart(spark, place):
    landing, target = place
    land(spark, landing, "a", [line(F1, 2, 1, 1), line(F1, 3, 1, 2), line(F1, 3, 1, 2)])
    first = jobs.stream_distinct_sales(spark, landing, target, 1)
    assert first.count() == 2
    # A later file repeats a row already stored and re-delivers an order line from another extract.
    land(spark, landing, "b", [line(F1, 2, 1, 1), line(F2, 2, 1, 1, 30.0)])
    out = jobs.stream_distinct_sales(spark, landing, target, 1)
    keys = sorted((r.source_file, r.row_no) for r in out.collect())
    assert keys == [(F1, 2), (F1, 3), (F2, 2)]


def test_append_rerun_of_a_batch_adds_nothing(spark, place):
    _, target = place
    data = f"{target}/rows"
    sink = sinks.append_unseen(data, jobs.ROW_KEY)
    batch = spark.createDataFrame([tuple(line(F1, 2, 1, 1).values())], tables.SALES_SCHEMA)
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    assert sinks.stored(spark, data).count() == 1


def test_monthly_revenue_counts_each_row_once_and_skips_missing(spark, place):
    landing, target = place
    land(spark, landing, "a", [
        line(F1, 2, 1, 1, 10.0, 2, D(2017, 1, 3)),
        line(F1, 3, 1, 2, float("nan"), 1, D(2017, 1, 9)),
        line(F1, 4, 2, 1, None, None, D(2017, 2, 1)),
        line(F1, 5, 3, 1, 99.0, 9, None),
    ])
    jobs.stream_monthly_revenue(spark, landing, target, 1)
    # A late line for January and a repeat of a stored row, in a later file.
    land(spark, landing, "b", [line(F2, 7, 4, 1, 5.0, 1, D(2017, 1, 20)), line(F1, 2, 1, 1, 10.0, 2, D(2017, 1, 3))])
    out = {(r.year, r.month): (r.revenue, r.quantity)
           for r in jobs.stream_monthly_revenue(spark, landing, target, 1).collect()}
    assert set(out) == {(2017, 1), (2017, 2)}
    assert math.isclose(out[(2017, 1)][0], 15.0) and out[(2017, 1)][1] == 4
    assert out[(2017, 2)] == (None, None)


def test_watermark_drops_lines_for_closed_months(spark, place):
    landing, target = place
    land(spark, landing, "1", [line(F1, 2, 1, 1, 10.0, 1, D(2017, 1, 5))])
    land(spark, landing, "2", [line(F2, 2, 2, 1, 20.0, 1, D(2017, 6, 5))])
    jobs.stream_monthly_revenue_watermarked(spark, landing, target, 1, close_after="31 days")
    # January closed once June was seen; a January line arriving now is dropped.
    land(spark, landing, "3", [line(F3, 2, 3, 1, 5.0, 1, D(2017, 1, 7)), line(F3, 3, 4, 1, 1.0, 1, D(2017, 6, 9))])
    out = {(r.year, r.month): (r.revenue, r.closed)
           for r in jobs.stream_monthly_revenue_watermarked(
               spark, landing, target, 1, close_after="31 days").collect()}
    assert out[(2017, 1)] == (10.0, True)
    assert out[(2017, 6)] == (21.0, False)


def test_rows_of_closed_months_are_forgotten(spark, place):
    landing, target = place
    for month in range(1, 7):
        name = f"extracts/2017{month:02d}/SALESDATA_2017{month:02d}_000-1.xls"
        own = line(name, 1, month, 1, 1.0, 1, D(2017, month, 5))
        land(spark, landing, name[:15], [own, own, line(name, 2, month, 2, 10.0, 1, D(2017, max(month - 1, 1), 9))])
        found = jobs.stream_monthly_revenue_watermarked(spark, landing, target, close_after="59 days")
        kept = jobs.open_rows(spark, target, month - 1).where(F.col("added") < month - 1)
        assert kept.where(F.add_months("sale_month", 2) <= F.lit(D(2017, month, 1))).count() == 0
    land(spark, landing, "again", [line(name, 1, 6, 1, 1.0, 1, D(2017, 6, 5))])
    found = jobs.stream_monthly_revenue_watermarked(spark, landing, target, close_after="59 days")
    assert {r.month: r.revenue for r in found.collect()} == {1: 21.0, 2: 11.0, 3: 11.0, 4: 11.0, 5: 11.0, 6: 1.0}
    assert {r.month for r in found.where("closed").collect()} == {1, 2, 3, 4}


def test_overdue_customers_leave_the_list_when_they_are_back(spark, place):
    landing, target = place
    weekly = [line(F1, k, k, 1, date=D(2017, 1, 1) + dt.timedelta(7 * k), cust_key=1) for k in range(6)]
    others = [line(F1, 50 + k, 50 + k, 1, date=D(2017, 3, k + 1), cust_key=2) for k in range(5)]
    seldom = [line(F1, 80 + k, 80 + k, 1, date=D(2017, 1, k + 1), cust_key=3) for k in range(4)]
    returned = line(F1, 90, 90, 1, qty=-1, date=D(2017, 3, 2), cust_key=1)
    land(spark, landing, "a", [*weekly, *weekly, *others, *seldom, returned, line(F1, 91, 91, 1, cust_key=None), line(F1, 92, 92, 1, date=None)])
    found = jobs.stream_overdue_customers(spark, landing, target).collect()
    assert [tuple(r) for r in found] == [(1, D(2017, 2, 5), 7.0, 28)]
    land(spark, landing, "b", [line(F2, 1, 95, 1, date=D(2017, 3, 4), cust_key=1)])
    assert jobs.stream_overdue_customers(spark, landing, target).count() == 0


def test_report_refresh_publishes_new_version_only_for_new_extracts(spark, place):
    landing, target = place
    dims = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sales = tables.sales(spark, dims)
    months = F.substring("source_file", 10, 6)
    sales.where(months < "201801").write.parquet(f"{landing}/early")
    first = jobs.stream_report_refresh(spark, landing, dims, target)
    assert first.count() > 0
    versions = jobs.report_versions(spark, f"{target}/report")
    again = jobs.stream_report_refresh(spark, landing, dims, target)
    assert jobs.report_versions(spark, f"{target}/report") == versions
    assert again.count() == first.count()
    sales.where(months >= "201801").write.parquet(f"{landing}/late")
    final = jobs.stream_report_refresh(spark, landing, dims, target)
    assert len(jobs.report_versions(spark, f"{target}/report")) == len(versions) + 1
    t = tables.bind_tables(spark, dims)
    batch = rp.sales_report(t["sales"], t["customers"], t["addresses"], t["regions"], t["divisions"], t["gps"])
    assert sorted(map(str, final.collect())) == sorted(map(str, batch.collect()))


def test_watermark_flags_survive_a_run_without_new_extracts(spark, place):
    landing, target = place
    land(spark, landing, "1", [line(F1, 2, 1, 1, 10.0, 1, D(2017, 1, 5))])
    land(spark, landing, "2", [line(F2, 2, 2, 1, 20.0, 1, D(2017, 6, 5))])
    first = jobs.stream_monthly_revenue_watermarked(spark, landing, target, 1, close_after="31 days")
    again = jobs.stream_monthly_revenue_watermarked(spark, landing, target, 1, close_after="31 days")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert {(r.year, r.month): r.closed for r in again.collect()}[(2017, 1)] is True


def test_extract_dated_long_before_the_newest_is_still_read(spark, place):
    landing, target = place
    land(spark, landing, "new", [line(F2, 2, 1, 1, 10.0)])
    jobs.upsert_sales_lines(spark, landing, target)
    land(spark, landing, "old", [line(F1, 2, 2, 1, 5.0)])
    fs, folder = sinks.filesystem(spark, f"{landing}/old")
    for status in fs.listStatus(folder):
        fs.setTimes(status.getPath(), 1_400_000_000_000, -1)
    assert jobs.upsert_sales_lines(spark, landing, target).count() == 2


@pytest.mark.parametrize("files", [1, 8])
def test_watermarked_totals_do_not_depend_on_the_number_of_files(spark, place, files):
    landing, target = place
    may = "extracts/201705/SALESDATA_201705_000-1.xls"
    rows = [line(may, k, k, 1, 1.0, 1, D(2017, 3 + k % 2, 1 + k % 28)) for k in range(400)]
    batch_of(spark, *rows).repartition(files).write.parquet(f"{landing}/may")
    totals = jobs.stream_monthly_revenue_watermarked(spark, landing, target, 1).collect()
    assert {(r.month, r.revenue, r.closed) for r in totals} == {(3, 200.0, False), (4, 200.0, False)}


def test_open_months_accept_lines_and_closed_months_do_not(spark, place):
    landing, target = place
    july, october = D(2017, 7, 3), "extracts/201710/SALESDATA_201710_000-1.xls"
    september = "extracts/201709/SALESDATA_201709_000-1.xls"
    land(spark, landing, "9", [line(september, 1, 1, 1, 1.0, 1, july)])
    assert [r.closed for r in jobs.stream_monthly_revenue_watermarked(spark, landing, target).collect()] == [False]
    land(spark, landing, "9b", [line(september, 2, 2, 1, 2.0, 1, july)])
    land(spark, landing, "10", [line(october, 1, 3, 1, 4.0, 1, july), line(october, 2, 3, 2, 8.0, 1, D(2017, 8, 1))])
    found = {r.month: (r.revenue, r.closed) for r in jobs.stream_monthly_revenue_watermarked(spark, landing, target).collect()}
    assert found == {7: (3.0, True), 8: (8.0, False)}


def test_batch_of_repeats_and_cut_off_first_write_do_not_stop_the_stream(spark, place):
    landing, target = place
    fs, cut_off = sinks.filesystem(spark, f"{target}/rows/batch=0/_temporary")
    fs.mkdirs(cut_off)
    land(spark, landing, "a", [line(F1, 2, 1, 1, 10.0)])
    jobs.stream_monthly_revenue(spark, landing, target)
    land(spark, landing, "b", [line(F1, 2, 1, 1, 10.0)])
    jobs.stream_monthly_revenue(spark, landing, target)
    land(spark, landing, "c", [line(F2, 2, 2, 1, 5.0)])
    assert [r.revenue for r in jobs.stream_monthly_revenue(spark, landing, target).collect()] == [15.0]
