"""Data-quality jobs: null profiles, referential checks, duplicate keys, validation.

Every check is one or two aggregation passes with map-side combining; a
referential check is an anti-join against the distinct keys of the
referenced table, which adaptive execution broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyspark.functions.columns import BLANKS, MONEY, money_sum, nan_to_null
from tallyspark.operators.enrich import gps_latest
from tallyspark.plans.common import unique_lines
from tallyspark.session import materialize, stage_path, write_unsorted
from tallyspark.sources import tables


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, nulls, NaNs (double columns) and blank placeholders (string columns).

    All counts come from one aggregation over the table.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"null__{f.name}"))
        if isinstance(f.dataType, DoubleType):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"nan__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(c.isin(*BLANKS), 1)).alias(f"blank__{f.name}"))
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        nan = F.col(f"nan__{f.name}") if isinstance(f.dataType, DoubleType) else F.lit(0)
        blank = F.col(f"blank__{f.name}") if isinstance(f.dataType, StringType) else F.lit(0)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("__rows").cast("long").alias("rows"),
                F.col(f"null__{f.name}").cast("long").alias("null_count"),
                nan.cast("long").alias("nan_count"),
                blank.cast("long").alias("blank_count"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def sales_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, NaN and blank-placeholder counts for every sales column."""
    return null_profile(tables.sales(spark, root))


def orphan_sales_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys used in sales with no customer record, with their lines, revenue and date span."""
    lines = unique_lines(spark, root, "cust_key", "sales_amount", "date_key", where=F.col("cust_key").isNotNull())
    per_key = lines.groupBy("cust_key").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(money_sum("sales_amount"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
    )
    known = tables.customers(spark, root).select(F.col("customer_number").alias("cust_key"))
    return per_key.join(known, "cust_key", "left_anti")


def customers_without_address(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose site number is null or matches no address row."""
    custs = tables.customers(spark, root).select("customer_number", "address_number").distinct()
    sites = tables.addresses(spark, root).select("address_number")
    return custs.join(sites, "address_number", "left_anti").select(
        "customer_number",
        "address_number",
        F.when(F.col("address_number").isNull(), "no_address_number").otherwise("unknown_address").alias("reason"),
    )


def addresses_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Complete site locations with no usable coordinates, with the number of sites at each."""
    present = F.lit(True)
    for c in ("city", "state", "country"):
        present = present & F.col(c).isNotNull() & (F.col(c) != " ")
    sites = tables.addresses(spark, root).where(present).select(
        "address_number",
        F.concat(F.col("city"), F.lit(","), F.col("state"), F.lit(","), F.col("country")).alias("address"),
    )
    coords = gps_latest(tables.geo_points(spark, root))
    usable = coords.where(
        F.col("latitude").isNotNull() & ~F.isnan("latitude")
        & F.col("longitude").isNotNull() & ~F.isnan("longitude")
    ).select("address")
    return (
        sites.join(usable, "address", "left_anti")
        .groupBy("address")
        .agg(F.countDistinct("address_number").cast("long").alias("sites"))
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values on two or more rows, with their row count and distinct-row count.

    Whole rows are first counted per distinct row (grouping treats nulls as
    equal and NaN as equal to NaN), then per key; both passes combine
    map-side.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "rows",
            "distinct_rows",
        )
    )


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the customer, address and geocode tables."""
    return (
        duplicate_keys(tables.customers(spark, root), "customer_accounts", "customer_number")
        .unionByName(duplicate_keys(tables.addresses(spark, root), "customer_addresses", "address_number"))
        .unionByName(duplicate_keys(tables.geo_points(spark, root), "geo_points", "address"))
    )


def zero_revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales lines with zero revenue, classified by the sign of their margin."""
    lines = unique_lines(
        spark, root, "sales_cost_amount", "sales_margin_amount", where=F.col("sales_amount") == 0
    )
    margin = nan_to_null("sales_margin_amount")
    return lines.select(
        "source_file",
        "row_no",
        nan_to_null("sales_cost_amount").alias("cost"),
        margin.alias("margin"),
        F.when(margin < 0, "negative_infinite").when(margin > 0, "positive_infinite").otherwise("undefined").alias("kind"),
    )


# --- validation -------------------------------------------------------------

def tag_status(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sales row with the first failing check, or 'valid'.

    The sales rows are joined to the distinct numbers without a customer. These are
    few and staged first, so the rows themselves needn't be shuffled or sorted.
    """
    known = customers.select(F.col("customer_number").alias("__unknown"))
    used = sales.select(F.col("cust_key").alias("__unknown")).where(F.col("cust_key").isNotNull()).distinct()
    unknown = materialize(used.join(known, "__unknown", "left_anti"), "unknown-customers")
    joined = sales.join(unknown, sales["cust_key"] == unknown["__unknown"], "left")
    status = (
        F.when(F.col("date_key").isNull(), "missing_date")
        .when(F.col("sales_amount").isNull() | F.isnan("sales_amount"), "missing_amount")
        .when(F.col("__unknown").isNotNull(), "unknown_customer")
        .otherwise("valid")
    )
    return joined.withColumn("status", status).drop("__unknown")


def write_validated(tagged: DataFrame, folder: str) -> tuple[str, str]:
    """Write valid rows to one table and the others, with their status, to a quarantine table.

    One pass over the sales table feeds both tables; neither holds a row of the other.
    """
    kind = F.when(F.col("status") == "valid", "clean").otherwise("quarantine")
    write_unsorted(tagged.sparkSession)
    tagged.withColumn("table", kind).write.mode("overwrite").partitionBy("table").parquet(folder)
    return f"{folder}/table=clean", f"{folder}/table=quarantine"


def validate_sales_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Tag, write the clean and quarantine tables, and return each row's status."""
    folder = folder or stage_path(spark, "validate_sales_rows")
    tagged = tag_status(tables.sales(spark, root), tables.customers(spark, root))
    write_validated(tagged, folder)
    return _validated(spark, folder).select("source_file", "row_no", "status")


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    """Both tables, read with their declared columns, as either may be empty."""
    schema = StructType([*tables.SALES_SCHEMA.fields, StructField("status", StringType()), StructField("table", StringType())])
    return spark.read.schema(schema).parquet(folder)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written by ``validate_sales_rows``."""
    return _validated(spark, folder).where(F.col("table") == "clean").drop("table")


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written by ``validate_sales_rows``: every row that failed, with its status."""
    return _validated(spark, folder).where(F.col("table") == "quarantine").drop("table")


# --- late deliveries --------------------------------------------------------

def extract_month(source_file: str = "source_file"):
    """First day of the extract month named by the ``YYYYMM`` after ``extracts/`` in the file path."""
    ym = F.regexp_extract(F.col(source_file), r"extracts/(\d{6})", 1)
    return F.when(
        ym != "",
        F.make_date(F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), F.lit(1)),
    )


def late_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered in an extract later than their month of sale, and by how many months."""
    lines = unique_lines(spark, root, "date_key", where=F.col("date_key").isNotNull())
    ext = extract_month()
    tagged = lines.select("source_file", "row_no", "date_key", ext.alias("extract_month"))
    months = (F.year("extract_month") * 12 + F.month("extract_month")) - (
        F.year("date_key") * 12 + F.month("date_key")
    )
    return tagged.where(F.col("date_key") < F.col("extract_month")).select(
        "source_file", "row_no", "date_key", "extract_month", months.cast("int").alias("months_late")
    )


def lateness_by_extract_month(spark: SparkSession, root: str) -> DataFrame:
    """Per extract month and months of delay (0 = on time), the distinct lines and their revenue.

    Shows how late lines arrive, which is what a streaming watermark delay
    must cover; a grouped aggregate combined map-side.
    """
    lines = unique_lines(spark, root, "date_key", "sales_amount", where=F.col("date_key").isNotNull())
    tagged = lines.select("date_key", "sales_amount", extract_month().alias("extract_month"))
    months = (F.year("extract_month") * 12 + F.month("extract_month")) - (
        F.year("date_key") * 12 + F.month("date_key")
    )
    return (
        tagged.groupBy("extract_month", months.cast("int").alias("months_late"))
        .agg(F.count(F.lit(1)).cast("long").alias("lines"), money_sum("sales_amount").alias("revenue"))
        .select("extract_month", "months_late", "lines", F.col("revenue").cast("double"))
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

def _null_profile_sql() -> str:
    """One SELECT per sales column, stacked; generated from the declared sales schema."""
    parts = []
    for f in tables.SALES_SCHEMA.fields:
        c = f.name
        nan = f"count(*) FILTER (WHERE NOT isfinite({c}))" if isinstance(f.dataType, DoubleType) else "0"
        blank = (
            f"count(*) FILTER (WHERE {c} IN (' ', repeat(' ', 25)))"
            if isinstance(f.dataType, StringType) else "0"
        )
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
            f"({nan})::BIGINT AS nan_count, ({blank})::BIGINT AS blank_count FROM salesdata"
        )
    return "\nUNION ALL\n".join(parts)


SALES_NULL_PROFILE_SQL = _null_profile_sql()

ORPHAN_SALES_CUSTOMERS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM salesdata WHERE cust_key IS NOT NULL)
SELECT cust_key,
       count(*)::BIGINT AS lines,
       coalesce(sum(CASE WHEN isfinite(sales_amount) THEN sales_amount END), 0)::DOUBLE AS revenue,
       min(date_key) AS first_date,
       max(date_key) AS last_date
FROM lines
WHERE cust_key NOT IN (SELECT customer_number FROM customer_accounts)
GROUP BY cust_key
"""

CUSTOMERS_WITHOUT_ADDRESS_SQL = """
SELECT DISTINCT customer_number, address_number,
       CASE WHEN address_number IS NULL THEN 'no_address_number' ELSE 'unknown_address' END AS reason
FROM customer_accounts c
WHERE address_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_addresses a WHERE a.address_number = c.address_number)
"""

ADDRESSES_MISSING_COORDINATES_SQL = """
WITH sites AS (
  SELECT address_number, city || ',' || state || ',' || country AS address
  FROM customer_addresses
  WHERE city IS NOT NULL AND city <> ' ' AND state IS NOT NULL AND state <> ' '
    AND country IS NOT NULL AND country <> ' '
), latest AS (
  SELECT address, arg_max(latitude, row_no) AS latitude, arg_max(longitude, row_no) AS longitude
  FROM geo_points GROUP BY address
), usable AS (
  SELECT address FROM latest
  WHERE latitude IS NOT NULL AND isfinite(latitude) AND longitude IS NOT NULL AND isfinite(longitude)
)
SELECT address, count(DISTINCT address_number)::BIGINT AS sites
FROM sites
WHERE address NOT IN (SELECT address FROM usable)
GROUP BY address
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
WITH c AS (
  SELECT customer_number AS k, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM customer_accounts GROUP BY ALL)
  GROUP BY customer_number
), a AS (
  SELECT address_number AS k, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM customer_addresses GROUP BY ALL)
  GROUP BY address_number
), g AS (
  SELECT address AS k, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM geo_points GROUP BY ALL)
  GROUP BY address
)
SELECT 'customer_accounts' AS table_name, k::VARCHAR AS key_value, rows::BIGINT AS rows,
       distinct_rows::BIGINT AS distinct_rows FROM c WHERE rows >= 2
UNION ALL
SELECT 'customer_addresses', k::VARCHAR, rows::BIGINT, distinct_rows::BIGINT FROM a WHERE rows >= 2
UNION ALL
SELECT 'geo_points', k, rows::BIGINT, distinct_rows::BIGINT FROM g WHERE rows >= 2
"""

ZERO_REVENUE_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT source_file, row_no,
         CASE WHEN NOT isfinite(sales_cost_amount) THEN NULL ELSE sales_cost_amount END AS cost,
         CASE WHEN NOT isfinite(sales_margin_amount) THEN NULL ELSE sales_margin_amount END AS margin
  FROM salesdata WHERE sales_amount = 0 AND isfinite(sales_amount)
)
SELECT source_file, row_no, cost, margin,
       CASE WHEN margin < 0 THEN 'negative_infinite' WHEN margin > 0 THEN 'positive_infinite'
            ELSE 'undefined' END AS kind
FROM lines
"""

VALIDATE_SALES_ROWS_SQL = """
SELECT s.source_file, s.row_no,
       CASE WHEN s.date_key IS NULL THEN 'missing_date'
            WHEN s.sales_amount IS NULL OR NOT isfinite(s.sales_amount) THEN 'missing_amount'
            WHEN s.cust_key IS NOT NULL AND k.customer_number IS NULL THEN 'unknown_customer'
            ELSE 'valid' END AS status
FROM salesdata s
LEFT JOIN (SELECT DISTINCT customer_number FROM customer_accounts) k ON s.cust_key = k.customer_number
"""

LATE_SALES_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT source_file, row_no, date_key,
         make_date(CAST(substr(regexp_extract(source_file, 'extracts/(\\d{6})', 1), 1, 4) AS INT),
                   CAST(substr(regexp_extract(source_file, 'extracts/(\\d{6})', 1), 5, 2) AS INT), 1)
           AS extract_month
  FROM salesdata WHERE date_key IS NOT NULL
)
SELECT source_file, row_no, date_key, extract_month,
       ((year(extract_month) * 12 + month(extract_month)) - (year(date_key) * 12 + month(date_key)))::INT
         AS months_late
FROM lines WHERE date_key < extract_month
"""

LATENESS_BY_EXTRACT_MONTH_SQL = """
WITH lines AS (
  SELECT DISTINCT source_file, row_no, date_key,
         CASE WHEN isfinite(sales_amount) THEN sales_amount END AS sales_amount,
         make_date(CAST(substr(regexp_extract(source_file, 'extracts/(\\d{6})', 1), 1, 4) AS INT),
                   CAST(substr(regexp_extract(source_file, 'extracts/(\\d{6})', 1), 5, 2) AS INT), 1)
           AS extract_month
  FROM salesdata WHERE date_key IS NOT NULL
)
SELECT extract_month,
       ((year(extract_month) * 12 + month(extract_month)) - (year(date_key) * 12 + month(date_key)))::INT
         AS months_late,
       count(*)::BIGINT AS lines, SUM(sales_amount)::DOUBLE AS revenue
FROM lines GROUP BY 1, 2
"""
