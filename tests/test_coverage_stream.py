"""The streamed coverage of the report against the one-pass coverage of what was delivered by then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcompare import duck
from tallyspark.plans.revenue import report_coverage
from tallyspark.streaming.coverage import stream_report_coverage

OTHERS = ("customer_addresses", "sales_regions", "sales_divisions", "geo_points")


def _snapshot(source: str, folder: str, month: str) -> None:
    """The tables as they stood after an extract month, every customer with its latest change."""
    os.makedirs(folder)
    con = duck(source)
    con.execute(f"CREATE VIEW delivered AS SELECT * FROM customer_changes WHERE source_file[10:15] <= '{month}'")
    known = """
        WITH h AS (SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY effective_date DESC, source_file DESC, row_no DESC) AS n
                   FROM delivered)
        SELECT a.* REPLACE (CASE WHEN n = 1 THEN h.customer_type ELSE a.customer_type END AS customer_type,
                            CASE WHEN n = 1 THEN h.address_number ELSE a.address_number END AS address_number,
                            CASE WHEN n = 1 THEN h.region_code ELSE a.region_code END AS region_code,
                            CASE WHEN n = 1 THEN h.division ELSE a.division END AS division)
        FROM customer_accounts a LEFT JOIN h ON h.customer_number = a.customer_number AND n = 1
        UNION ALL BY NAME
        SELECT customer_number, customer_type, address_number, region_code, division FROM h
        WHERE n = 1 AND customer_number NOT IN (SELECT customer_number FROM customer_accounts WHERE customer_number IS NOT NULL)"""
    selects = {name: f"FROM {name}" for name in OTHERS} | {
        "salesdata": f"FROM salesdata WHERE source_file[10:15] <= '{month}'", "customer_accounts": known,
    }
    for name, select in selects.items():
        con.execute(f"COPY ({select}) TO '{folder}/{name}.parquet' (FORMAT parquet)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_month_equals_the_coverage_of_what_was_delivered(spark, tmp_path, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    landings = {name: f"{tmp_path}/landing/{name}" for name in ("salesdata", "customer_changes")}
    month = F.substring("source_file", 10, 6)

    # Half of the extracts come after a stop, among them older ones than those taken before it.
    for part in (0, 1):
        for name, landing in landings.items():
            rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.crc32(month) % 2 == part)
            rows.repartition(3).write.parquet(f"{landing}/part={part}")
        found = stream_report_coverage(spark, *landings.values(), source, f"{tmp_path}/target", 2).collect()
    again = stream_report_coverage(spark, *landings.values(), source, f"{tmp_path}/target").collect()
    assert sorted(again) == sorted(found)

    for known in ("201703", "201805", "201911"):
        _snapshot(source, f"{tmp_path}/{known}", known)
        coverage = report_coverage(spark, f"{tmp_path}/{known}").groupBy("outcome").agg(F.sum("lines"), F.sum("revenue_total"))
        expected = {r[0]: (r[1], pytest.approx(r[2], rel=1e-9, abs=1e-4)) for r in coverage.collect()}
        latest = max(r.as_of_month for r in found if f"{r.as_of_month:%Y%m}" <= known)
        assert {r.outcome: (r.lines, r.revenue_total) for r in found if r.as_of_month == latest} == expected


def test_no_extracts_yet(spark, sf0001, tmp_path):
    landings = [tmp_path / "sales", tmp_path / "changes"]
    for landing in landings:
        landing.mkdir()
    assert stream_report_coverage(spark, *map(str, landings), sf0001, f"{tmp_path}/target").collect() == []
