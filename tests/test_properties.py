"""Properties of the imputers, the report and the CSV round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import impute as im
from tallyspark.operators import report as rp
from tallyspark.sources import files, tables

FILLED = ("discount_amount", "item_class", "item", "city", "state", "address")


def _wide(spark, root):
    t = tables.bind_tables(spark, root)
    opts = rp.ReportOptions(stage=False)
    wide = rp.wide_lines(t["sales"], t["customers"], t["addresses"], t["regions"], t["divisions"], opts)
    return wide.withColumn("row_id", F.monotonically_increasing_id()), opts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_imputers_keep_rows_and_present_values(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    wide, opts = _wide(spark, root)
    wide = wide.cache()
    filled = rp.impute_lines(wide, opts)
    assert filled.count() == wide.count()
    before = wide.select("row_id", *[F.col(c).alias(f"b_{c}") for c in FILLED])
    after = filled.select("row_id", *[F.col(c).alias(f"a_{c}") for c in FILLED])
    both = before.join(after, "row_id")
    assert both.count() == wide.count()
    changed = both.where(
        F.array_contains(
            F.array(*[(F.col(f"b_{c}").isNotNull() & ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))) for c in FILLED]),
            True,
        )
    )
    assert changed.count() == 0
    wide.unpersist()


def test_sampled_values_come_from_the_same_year(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wide, opts = _wide(spark, root)
    wide = wide.cache()
    filled = rp.impute_lines(wide, opts)
    pools = im.sample_pools(wide, opts.sample_columns, opts.sample_years)
    for c in opts.sample_columns:
        drawn = (
            wide.where(F.col(c).isNull() & F.col("year").isin(list(opts.sample_years)))
            .select("row_id")
            .join(filled.select("row_id", "year", F.col(c).cast("string").alias("value")), "row_id")
        )
        assert drawn.where(F.col("value").isNull()).count() == 0
        pool = pools.where(F.col("column_name") == c).select("year", "value")
        assert drawn.join(pool, ["year", "value"], "left_anti").count() == 0
    wide.unpersist()


def _text(row):
    return tuple(str(v) for v in row)


def test_report_has_no_missing_cells_and_ignores_partitioning(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = tables.bind_tables(spark, root)
    dims = (t["customers"], t["addresses"], t["regions"], t["divisions"], t["gps"])
    report = rp.sales_report(t["sales"], *dims)
    rows = report.collect()
    assert rows
    assert all(v is not None for r in rows for v in r)
    reshuffled = rp.sales_report(t["sales"].repartition(7, "item"), *dims)
    assert sorted(map(_text, rows)) == sorted(map(_text, reshuffled.collect()))


def test_csv_round_trip_keeps_awkward_strings(spark):
    # Made-up strings that CSV quoting must survive.
    values = [
        (1, " leading", "trailing ", 1.5),
        (2, 'say "hi", then go', "a,b,c", None),
        (3, "", None, -0.25),
        (4, "line one\nline two", "Zoë Müller", 1e12),
        (5, " ", " " * 25, 0.0),
    ]
    df = spark.createDataFrame(values, "id long, a string, b string, x double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out.csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_csv(df.where("id < 3"), path)
    assert files.read_csv(spark, path, df.schema).count() == 2


def test_unknown_format_is_rejected_before_writing(spark):
    with pytest.raises(ValueError):
        files.check_format("xlsx")
