"""The report job: build the cleaned monthly report, publish it, catalogue it, query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tallyspark.operators import report as rp
from tallyspark.session import discard_staged, stage_path, workspace
from tallyspark.sources import files, tables

REPORT_KEY = "sales-report"
REPORT_TABLE = "sales_report"

# Types of the published report's columns, used to read the CSV back.
REPORT_SCHEMA = StructType(
    [
        StructField("Datekey", DateType()),
        StructField("Item", StringType()),
        StructField("Item Class", StringType()),
        StructField("Revenue", DoubleType()),
        StructField("COGS", DoubleType()),
        StructField("Discount Amount", DoubleType()),
        StructField("Sales Quantity", LongType()),
        StructField("Profit_Margin_%", DoubleType()),
        StructField("Customer Type", StringType()),
        StructField("City", StringType()),
        StructField("State", StringType()),
        StructField("Region Name", StringType()),
        StructField("Division Name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)


def build_report(spark: SparkSession, root: str, opts: rp.ReportOptions | None = None) -> DataFrame:
    """The report from the six tables under ``root``."""
    t = tables.bind_tables(spark, root)
    return rp.sales_report(
        t["sales"], t["customers"], t["addresses"], t["regions"], t["divisions"], t["gps"], opts
    )


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Six tables in, the cleaned de-duplicated monthly report out."""
    return build_report(spark, root)


def report_target(spark: SparkSession) -> str:
    """Default publishing folder: the shared workspace."""
    return f"{workspace(spark)}/published"


def publish_report(
    spark: SparkSession, root: str, target: str | None = None, key: str = REPORT_KEY, file_format: str = "csv"
) -> DataFrame:
    """Build the report and write it to ``<target>/<key>.<format>``, replacing the previous run.

    Returns the published files read back under the report's types.
    """
    files.check_format(file_format)
    target = target or report_target(spark)
    with discard_staged(spark):
        path = files.publish(build_report(spark, root), target, key, file_format)
    return files.read_csv(spark, path, REPORT_SCHEMA)


def sales_etl(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    key: str = REPORT_KEY,
    file_format: str = "csv",
) -> DataFrame:
    """Extract, transform and load: check the six tables, build the report, publish it.

    The format is checked and the tables and their required columns are
    bound before any job runs, so a bad request fails without touching the
    previous output.
    """
    files.check_format(file_format)
    tables.bind_tables(spark, root)
    return publish_report(spark, root, target, key, file_format)


def register_report(
    spark: SparkSession, root: str, name: str = REPORT_TABLE, target: str | None = None
) -> DataFrame:
    """Publish the report and catalogue it as table ``name`` with a schema discovered from the files."""
    target = target or stage_path(spark, "registered")
    publish_report(spark, root, target)
    return files.register(spark, name, f"{target}/{REPORT_KEY}.csv")


# Analyst query run by default over the catalogued report: monthly revenue,
# units and margin per segment and region.
DEFAULT_REPORT_QUERY = f"""
SELECT year(Datekey) AS year, month(Datekey) AS month, `Customer Type` AS customer_type,
       `Region Name` AS region_name,
       SUM(Revenue) AS revenue, SUM(`Sales Quantity`) AS quantity,
       try_divide(SUM(Revenue) - SUM(COGS), SUM(Revenue)) * 100 AS margin_pct
FROM {REPORT_TABLE}
GROUP BY year(Datekey), month(Datekey), `Customer Type`, `Region Name`
"""


def query_report(spark: SparkSession, root: str, sql: str = DEFAULT_REPORT_QUERY) -> DataFrame:
    """Catalogue the report, then run analyst SQL over it."""
    register_report(spark, root)
    return files.query(spark, sql)


def report_sql_names(spark: SparkSession, root: str) -> DataFrame:
    """The report with SQL-friendly column names."""
    return rp.sql_names(build_report(spark, root))


def monthly_kpis(report: DataFrame) -> DataFrame:
    """Monthly and yearly revenue, units, cost and margin over a published report.

    Profit is revenue minus cost, since the report carries no profit column;
    the margin is computed from the totals. Rows with month null are the
    yearly totals.
    """
    rows = report.select(
        F.year("Datekey").alias("year"),
        F.month("Datekey").alias("month"),
        F.col("Revenue").cast("decimal(20,6)").alias("revenue"),
        F.col("COGS").cast("decimal(20,6)").alias("cogs"),
        F.col("`Sales Quantity`").alias("quantity"),
    )
    sums = rows.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("cogs").alias("cogs"),
    )
    return sums.select(
        "year",
        "month",
        F.col("revenue").cast("double"),
        "quantity",
        F.col("cogs").cast("double"),
        F.when(F.col("revenue") != 0, (F.col("revenue") - F.col("cogs")).cast("double") / F.col("revenue").cast("double") * 100).alias(
            "margin_pct"
        ),
    )


def report_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the report, then compute the dashboard KPIs from the published files."""
    return monthly_kpis(publish_report(spark, root, stage_path(spark, "kpi-report")))


def compare_reports(refreshed: DataFrame, batch: DataFrame) -> DataFrame:
    """Per month, the rows of both reports and those without an equal partner in the other.

    Rows are equal when all columns are, numbers to 6 decimals; each pairs at most once. Two
    64-bit hashes of all columns stand for a row, so that whole rows needn't be shuffled.
    """
    def counted(report: DataFrame, side: str) -> DataFrame:
        kinds = dict(report.dtypes)
        values = [F.round(F.col(f"`{c}`"), 6) if kinds[c] == "double" else F.col(f"`{c}`") for c in batch.columns]
        values += [v.isNull() for v in values]  # hashes skip nulls, wherever they are
        hashes = [F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)]
        return report.select("Datekey", *hashes, *[F.lit(int(side == s)).alias(s) for s in ("refreshed", "batch")])

    both = counted(refreshed, "refreshed").unionByName(counted(batch, "batch"))
    rows = both.groupBy("Datekey", "hash_1", "hash_2").agg(F.sum("refreshed").alias("r"), F.sum("batch").alias("b"))
    return rows.groupBy(F.col("Datekey").alias("datekey")).agg(
        F.sum("r").alias("refreshed_rows"),
        F.sum("b").alias("batch_rows"),
        F.sum(F.greatest(F.col("r") - F.col("b"), F.lit(0))).alias("only_refreshed"),
        F.sum(F.greatest(F.col("b") - F.col("r"), F.lit(0))).alias("only_batch"),
    )
