"""Streaming jobs over sales extracts landing in a folder.

Every job reads the extracts under ``landing`` as a file stream, processes
what is there in micro-batches and stops (``availableNow``); run again with
the same ``target`` it resumes with the extracts that arrived since. The
stream's checkpoint lives under ``target``, beside the tables it keeps, so
both move together. Each job returns its table as it stands afterwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import nan_to_null
from tallyspark.operators import report as rp
from tallyspark.plans.report import REPORT_SCHEMA
from tallyspark.session import discard_staged
from tallyspark.sources import files, tables
from tallyspark.streaming import sinks
from tallyspark.streaming.sources import sales_stream

SALES_COLUMNS = tables.SALES_SCHEMA.fieldNames()
# An order line, and the extract row that delivered it.
LINE_KEY = ("order_number", "line_number")
ROW_KEY = ("source_file", "row_no")
SNAPSHOT_AFTER = 50
PARTIAL_SCHEMA = "year int, month int, revenue double, quantity long"


def _run(spark: SparkSession, landing: str, target: str, name: str, sink, max_files_per_trigger: int | None) -> None:
    stream = sales_stream(spark, landing, max_files_per_trigger)
    sinks.run_until_caught_up(stream, sink, f"{target}/_checkpoint/{name}", name)


def upsert_sales_lines(
    spark: SparkSession,
    landing: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each extract into a table holding the latest version of every order line.

    The latest version is the one from the greatest ``source_file`` (extract
    month, then batch), then the greatest ``row_no``, so a late file never
    replaces a newer version. Each batch adds its lines and rewrites none;
    reading merges the versions, and every SNAPSHOT_AFTER batches the table
    is folded into a snapshot that later reads start from.
    """
    data = f"{target}/lines"
    sink = sinks.append_latest(data, LINE_KEY, ROW_KEY)
    _run(spark, landing, target, "upsert_sales_lines", sink, max_files_per_trigger)
    sinks.write_snapshot(spark, data, LINE_KEY, ROW_KEY, SNAPSHOT_AFTER)
    return sinks.read_latest(spark, data, LINE_KEY, ROW_KEY)


def stream_distinct_sales(
    spark: SparkSession,
    landing: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append arriving sales rows to a clean table, skipping rows already delivered.

    A row is identified by its extract file and spreadsheet row; re-delivered
    order lines in other extracts are different rows and are kept.
    """
    data = f"{target}/rows"
    sink = sinks.append_unseen(data, ROW_KEY)
    _run(spark, landing, target, "stream_distinct_sales", sink, max_files_per_trigger)
    return sinks.stored(spark, data).select(*SALES_COLUMNS)


def month_totals(lines: DataFrame) -> DataFrame:
    """Revenue and units per (year, month) of sale; NaN money and undated lines skipped."""
    return (
        lines.where(F.col("date_key").isNotNull())
        .groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month"))
        .agg(
            F.sum(nan_to_null("sales_amount")).alias("revenue"),
            F.sum("sales_quantity").cast("long").alias("quantity"),
        )
    )


def stream_monthly_revenue(
    spark: SparkSession,
    landing: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly revenue and units kept current as extracts arrive, late lines in their sale month.

    Each batch's rows not seen before (by extract file and row) are summed
    per month into the batch's own partial-totals folder; the monthly table
    is the sum of the partials, a few rows per batch. A re-run batch
    replaces its partials, so nothing is counted twice.
    """
    partials = f"{target}/month_partials"

    def add_partials(new_rows: DataFrame, batch_id: int) -> None:
        month_totals(new_rows).write.mode("overwrite").parquet(f"{partials}/{sinks.BATCH}={batch_id}")

    sink = sinks.append_unseen(f"{target}/rows", ROW_KEY, on_new=add_partials)
    _run(spark, landing, target, "stream_monthly_revenue", sink, max_files_per_trigger)
    return _sum_of_partials(spark, partials)


def _sum_of_partials(spark: SparkSession, partials: str) -> DataFrame:
    if not sinks.path_exists(spark, partials):
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    return (
        spark.read.schema(PARTIAL_SCHEMA)
        .parquet(partials)
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("long").alias("quantity"))
    )


def stream_monthly_revenue_watermarked(
    spark: SparkSession,
    landing: str,
    target: str,
    max_files_per_trigger: int | None = None,
    close_after: str = "92 days",
) -> DataFrame:
    """Monthly revenue in which a month is final once extracts are ``close_after`` past its start.

    A line is late if the month of the extract that delivered it starts
    ``close_after`` or more after its sale month does, or if an earlier
    batch had such an extract. Late lines are left out, so as long as
    extracts arrive in order, their grouping into batches changes no total.

    What is kept are partial totals per batch and month, and the keys of the
    rows counted in months that are still open, to know repeats. Batches write
    these keys to two folders in turn, each from what the other holds, so
    the keys of closed months disappear, and a batch that runs again finds what
    it started from. ``closed`` tells whether a month accepts no more lines.
    """
    partials, progress = f"{target}/month_partials", f"{target}/newest_extract"
    delay = F.expr(f"INTERVAL {close_after}")

    def newest_before(batch_id: float) -> date | None:
        seen = sinks.read_or_empty(spark, progress, f"newest date, {sinks.BATCH} long")
        return seen.where(F.col(sinks.BATCH) < batch_id).agg(F.max("newest")).first()[0]

    def is_closed(month: Column, newest: date | None) -> Column:
        return F.coalesce(F.to_timestamp(month) + delay <= F.lit(newest).cast("date"), F.lit(False))

    def count_open(batch: DataFrame, batch_id: int) -> None:
        delivered = F.try_to_date(sinks.extract_month(), "yyyyMM").alias("delivered")
        sale_month = F.trunc("date_key", "month").alias("sale_month")
        rows = batch.where(F.col("date_key").isNotNull()).select(*ROW_KEY, "date_key", "sales_amount", "sales_quantity", sale_month, delivered)
        before = newest_before(batch_id)
        late = F.coalesce(F.to_timestamp("sale_month") + delay <= F.col("delivered"), F.lit(False))
        rows = rows.where(~late & ~is_closed(F.col("sale_month"), before)).drop("delivered")
        known = open_rows(spark, target, batch_id - 1)
        new = rows.dropDuplicates(list(ROW_KEY)).join(known, list(ROW_KEY), "left_anti").withColumn("added", F.lit(batch_id).cast("long"))
        newest = max(filter(None, [before, batch.agg(F.max(delivered)).first()[0]]), default=None)
        kept = known.unionByName(new).where((F.col("added") == batch_id) | ~is_closed(F.col("sale_month"), newest))
        kept.write.mode("overwrite").parquet(_open_folder(target, batch_id))
        added = open_rows(spark, target, batch_id).where(F.col("added") == batch_id)
        month_totals(added).write.mode("overwrite").parquet(f"{partials}/{sinks.BATCH}={batch_id}")
        spark.createDataFrame([(newest,)], "newest date").write.mode("overwrite").parquet(f"{progress}/{sinks.BATCH}={batch_id}")

    _run(spark, landing, target, "stream_monthly_revenue_watermarked", count_open, max_files_per_trigger)
    month = F.make_date("year", "month", F.lit(1))
    return _sum_of_partials(spark, partials).withColumn("closed", is_closed(month, newest_before(float("inf"))))


def _open_folder(target: str, batch_id: int) -> str:
    return f"{target}/open_rows/turn={batch_id % 2}"


def open_rows(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """Rows counted in months that were open after a batch, one of the last two."""
    schema = "source_file string, row_no long, date_key date, sales_amount double, sales_quantity long, sale_month date, added long"
    return sinks.read_or_empty(spark, _open_folder(target, batch_id), schema)


def stream_overdue_customers(
    spark: SparkSession,
    landing: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Customers who stay away much longer than usual, from the extracts delivered so far.

    Each batch stores on which days which customers bought, so repeated and
    late lines change nothing that they shouldn't, and a new purchase takes
    a customer off the list. A re-run batch replaces its own folder.
    """
    days = f"{target}/purchase_days"

    def add_days(batch: DataFrame, batch_id: int) -> None:
        bought = F.col("date_key").isNotNull() & F.col("cust_key").isNotNull() & (F.coalesce("sales_quantity", F.lit(0)) >= 0)
        batch.where(bought).select("cust_key", "date_key").distinct().write.mode("overwrite").parquet(f"{days}/{sinks.BATCH}={batch_id}")

    _run(spark, landing, target, "stream_overdue_customers", add_days, max_files_per_trigger)
    return overdue_customers(sinks.read_or_empty(spark, days, "cust_key long, date_key date"))


def overdue_customers(purchases: DataFrame, least_days: int = 5, times: int = 3) -> DataFrame:
    """Customers away for more than ``times`` their usual gap between purchase days.

    ``purchases`` has cust_key and date_key; days count once. Only customers with at least
    ``least_days`` purchase days have a usual gap, the median of theirs. Time is measured up to the
    latest purchase of any customer.
    """
    days = purchases.select("cust_key", "date_key").distinct()
    latest = days.agg(F.max("date_key")).first()[0]
    gap = F.datediff("date_key", F.lag("date_key").over(Window.partitionBy("cust_key").orderBy("date_key")))
    customers = days.withColumn("gap", gap).groupBy("cust_key").agg(
        F.max("date_key").alias("last_purchase"), F.median("gap").alias("usual_gap_days"), F.count("*").alias("days"),
    )
    customers = customers.withColumn("days_away", F.datediff(F.lit(latest).cast("date"), "last_purchase"))
    overdue = (F.col("days") >= least_days) & (F.col("days_away") > times * F.col("usual_gap_days"))
    return customers.where(overdue).select("cust_key", "last_purchase", "usual_gap_days", "days_away")


def stream_report_refresh(
    spark: SparkSession,
    landing: str,
    dimensions: str,
    target: str,
    max_files_per_trigger: int | None = None,
    key: str = "sales-report",
) -> DataFrame:
    """Refresh the cleaned report as extracts arrive.

    Every delivered row is appended to a raw history (one folder per batch,
    replaced if the batch re-runs). The report's gap-year backfill, medians,
    modes and sampling pools depend on all rows, so once the stream has
    caught up the report is rebuilt from the whole history and the
    dimension tables under ``dimensions`` and published as the version of
    the newest history batch, ``report/batch=<id>``. The rebuild runs once
    per call however many micro-batches arrived, and only when the history
    holds a batch newer than the newest complete version; a stop before or
    during it leaves the previous version readable, and the next call
    rebuilds. Versions are gzipped CSV files.
    """
    history = f"{target}/history"
    versions = f"{target}/report"
    dims = tables.bind_tables(spark, dimensions, ("customers", "addresses", "regions", "divisions", "gps"))
    _run(spark, landing, target, "stream_report_refresh", sinks.append_unseen(history, None), max_files_per_trigger)
    newest = max(sinks.batch_ids(spark, history), default=None)
    if newest is None:
        raise FileNotFoundError(f"no extracts have arrived under {landing}")
    if newest != max(report_versions(spark, versions, key), default=None):
        sales = spark.read.schema(tables.SALES_SCHEMA).parquet(history).select(*SALES_COLUMNS)
        with discard_staged(spark):
            report = rp.sales_report(
                sales, dims["customers"], dims["addresses"], dims["regions"], dims["divisions"], dims["gps"]
            )
            files.publish(report, f"{versions}/{sinks.BATCH}={newest}", key, compression="gzip")
    return latest_report(spark, versions, key)


def report_versions(spark: SparkSession, versions: str, key: str = "sales-report") -> list[int]:
    """Ids of the completely published report versions."""
    return sinks.batch_ids(spark, versions, f"{key}.csv/_SUCCESS")


def latest_report(spark: SparkSession, versions: str, key: str = "sales-report") -> DataFrame:
    """The newest completely published report version."""
    done = report_versions(spark, versions, key)
    if not done:
        raise FileNotFoundError(f"no published report under {versions}")
    return files.read_csv(spark, f"{versions}/{sinks.BATCH}={max(done)}/{key}.csv", REPORT_SCHEMA)
