"""Why revenue figures change: restatements, drivers between years, and coverage of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import PADDED_BLANK, date_in_months, is_blank, is_finite, money_sum, nan_to_null
from tallyspark.operators import backfill as bf
from tallyspark.operators import enrich as en
from tallyspark.plans.common import prepared, unique_lines
from tallyspark.plans.master import usual_values
from tallyspark.plans.preparation import PREPARED_SALES_SQL, TOP_CUSTOMER_GAP_YEAR_SQL
from tallyspark.sources import tables

EXTRACT_MONTH = r"extracts/(\d{6})"


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each sale month's lines and revenue as they were known after every extract month.

    Every delivered version of an order line adds its own amount in its extract month and
    takes back that of the version it replaces, so one pass over the lines yields all states.
    """
    extract = F.to_date(F.regexp_extract("source_file", EXTRACT_MONTH, 1), "yyyyMM")
    amount = F.when(is_finite("sales_amount"), F.col("sales_amount"))
    lines = tables.sales(spark, root).select(
        "order_number", "line_number", extract.alias("as_of_month"),
        F.struct("source_file", "row_no", F.trunc("date_key", "month").alias("sale_month"), amount.alias("amount")).alias("version"),
    )
    earlier = Window.partitionBy("order_number", "line_number").orderBy("as_of_month", "version")
    known = F.max("version").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    changed = lines.withColumn("known", known).where("known is null or version > known")
    replaced = F.when(F.col("known").isNotNull(), -1).otherwise(0)
    changes = F.array(*[
        F.struct(count.alias("lines"), F.col(f"{row}.sale_month").alias("sale_month"), (sign * F.col(f"{row}.amount")).alias("amount"))
        for row, count, sign in (("version", F.lit(1), 1), ("known", replaced, -1))
    ])
    monthly = changed.select("as_of_month", F.inline(changes)).where("sale_month is not null")
    monthly = monthly.groupBy("sale_month", "as_of_month").agg(F.sum("lines").alias("lines"), money_sum("amount").alias("revenue"))

    # From here on there is at most one row per pair of months.
    extracts = lines.agg(F.sort_array(F.collect_set("as_of_month"))).scalar()
    first = monthly.groupBy("sale_month").agg(F.min("as_of_month").alias("first"))
    grid = first.withColumn("extracts", extracts).select(
        "sale_month", F.explode(F.filter("extracts", lambda month: month >= F.col("first"))).alias("as_of_month")
    )
    so_far = Window.partitionBy("sale_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(monthly, ["sale_month", "as_of_month"], "left").select(
        "sale_month", "as_of_month", F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue").over(so_far).cast("double"), F.lit(0.0)).alias("revenue"),
    )


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The revenue change from 2017 to 2019 per item class, split into price, volume and assortment.

    A product sold in both years changes revenue by its volume, at the old price, and by its
    price; the whole change of any other product is due to the assortment.
    """
    named = ~is_blank("item_number")
    counted = named & date_in_months("date_key", (2017, 2019), range(1, 13)) & is_finite("sales_amount") & F.col("sales_quantity").isNotNull()
    lines = unique_lines(spark, root, "item_number", "date_key", "sales_amount", "sales_quantity", where=counted)
    in_year = {y: F.year("date_key") == y for y in (2017, 2019)}
    products = lines.groupBy("item_number").agg(
        *[F.coalesce(money_sum(F.when(c, F.col("sales_amount"))).cast("double"), F.lit(0.0)).alias(f"revenue_{y}") for y, c in in_year.items()],
        *[F.coalesce(F.sum(F.when(c, F.col("sales_quantity"))), F.lit(0)).alias(f"units_{y}") for y, c in in_year.items()],
    )
    kept = (F.col("units_2017") > 0) & (F.col("units_2019") > 0)
    change = F.col("revenue_2019") - F.col("revenue_2017")
    volume = (F.col("units_2019") - F.col("units_2017")) * F.col("revenue_2017") / F.col("units_2017")
    effects = products.withColumns({
        "volume_effect": F.when(kept, volume).otherwise(0.0),
        "assortment_effect": F.when(kept, 0.0).otherwise(change),
    }).withColumn("price_effect", F.when(kept, change - F.col("volume_effect")).otherwise(0.0))
    classes = usual_values(unique_lines(spark, root, "item_number", "item_class", where=named), ["item_class"])
    amounts = ("revenue_2017", "revenue_2019", "price_effect", "volume_effect", "assortment_effect")
    return effects.join(classes, "item_number", "left").groupBy("item_class").agg(*[F.round(F.sum(c), 6).alias(c) for c in amounts])


def line_fault() -> Column:
    """What a prepared line itself lacks for the report: ``amount``, ``product`` or null."""
    absent = [F.col(c).isNull() for c in ("revenue", "cogs", "profit_amount", "sales_quantity")]
    no_discount = F.col("discount_amount").isNull() & (F.col("year") != 2017)
    no_amount = absent[0] | absent[1] | absent[2] | absent[3] | no_discount | ((F.col("revenue") == 0) & (F.col("profit_amount") == 0))
    no_product = (F.col("item") == PADDED_BLANK) | (F.col("item_class") == PADDED_BLANK)
    return F.when(no_amount, "amount").when(no_product, "product")


def customer_gaps(customers: DataFrame, addresses: DataFrame, regions: DataFrame, divisions: DataFrame, geo: DataFrame) -> DataFrame:
    """``customers`` with flags for what each row, its site and its site's coordinates lack for the report."""
    located = (
        customers.join(addresses.select("address_number", "city", "state", "country"), "address_number", "left")
        .join(regions.select("region_code", "region_name"), "region_code", "left")
        .join(divisions.select("division", "division_name"), "division", "left")
    )
    return en.add_coordinates(en.add_address(located), geo).select(
        *customers.columns,
        (~(is_blank("customer_type") | is_blank("region_name") | is_blank("division_name"))).alias("described"),
        ((F.col("city") == PADDED_BLANK) | (F.col("state") == PADDED_BLANK)).alias("padded"),
        F.col("address").isNull().alias("unlocated"),
        (nan_to_null("lat").isNull() | nan_to_null("lon").isNull()).alias("unmapped"),
    )


def report_outcome() -> Column:
    """The first missing value that keeps lines out of the report, from their year, ``fault`` and customer's flags."""
    return (
        F.when(F.col("year").isNull(), "date")
        .when(~F.coalesce("described", F.lit(False)), "customer")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("padded") | (F.col("unlocated") & ~F.col("year").between(2017, 2019)), "location")
        .when(F.col("unlocated"), "sampled")
        .when(F.col("unmapped"), "coordinates")
        .otherwise("reported")
    )


def report_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per year that reach the published report, and what keeps the others out.

    ``outcome`` names the first missing value that applies. Lines are summed per customer
    before they meet the customer tables, where locations and coordinates are looked up once.
    """
    lines = prepared(spark, root)
    partial = lines.groupBy("year", "cust_key", line_fault().alias("fault")).agg(
        F.count("*").alias("lines"), money_sum("revenue").alias("revenue")
    )
    top = bf.top_customer(bf.customer_means(lines)).select("cust_key").scalar()
    credited = F.when(F.col("year") == bf.GAP_YEAR, F.coalesce("cust_key", top)).otherwise(F.col("cust_key"))
    t = tables.bind_tables(spark, root, ("customers", "addresses", "regions", "divisions", "gps"))
    customers = customer_gaps(t["customers"], t["addresses"], t["regions"], t["divisions"], t["gps"])
    customers = customers.withColumnRenamed("customer_number", "cust_key")
    joined = partial.withColumn("cust_key", credited).join(customers, "cust_key", "left")
    return joined.groupBy("year", report_outcome().alias("outcome")).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue_total")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

REVENUE_RESTATEMENTS_SQL = """
WITH s AS (SELECT *, strptime(regexp_extract(source_file, 'extracts/([0-9]{6})', 1) || '01', '%Y%m%d')::DATE AS extract_month,
                  date_trunc('month', date_key)::DATE AS sale_month FROM salesdata),
a AS (SELECT DISTINCT extract_month AS as_of_month FROM s),
g AS (SELECT DISTINCT sale_month, as_of_month FROM s JOIN a ON extract_month <= as_of_month WHERE sale_month IS NOT NULL),
v AS (SELECT as_of_month, sale_month, sales_amount,
             row_number() OVER (PARTITION BY as_of_month, order_number, line_number ORDER BY source_file DESC, row_no DESC) AS n
      FROM s JOIN a ON extract_month <= as_of_month),
t AS (SELECT sale_month, as_of_month, count(*) AS lines, sum(CASE WHEN isfinite(sales_amount) THEN sales_amount END) AS revenue
      FROM v WHERE n = 1 GROUP BY 1, 2)
SELECT sale_month, as_of_month, coalesce(lines, 0) AS lines, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN t USING (sale_month, as_of_month)
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS copy FROM salesdata)
           WHERE copy = 1 AND item_number NOT IN (' ', repeat(' ', 25))),
c AS (SELECT item_number, item_class, row_number() OVER (PARTITION BY item_number ORDER BY count(*) DESC, item_class) AS n
      FROM d WHERE item_class NOT IN (' ', repeat(' ', 25)) GROUP BY 1, 2),
p AS (SELECT item_number,
             coalesce(sum(sales_amount) FILTER (year(date_key) = 2017), 0) AS r0,
             coalesce(sum(sales_amount) FILTER (year(date_key) = 2019), 0) AS r1,
             coalesce(sum(sales_quantity) FILTER (year(date_key) = 2017), 0)::DOUBLE AS q0,
             coalesce(sum(sales_quantity) FILTER (year(date_key) = 2019), 0)::DOUBLE AS q1
      FROM d WHERE year(date_key) IN (2017, 2019) AND isfinite(sales_amount) AND sales_quantity IS NOT NULL GROUP BY 1),
e AS (SELECT *, q0 > 0 AND q1 > 0 AS kept, CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * r0 / q0 ELSE 0 END AS volume FROM p)
SELECT item_class, round(sum(r0), 6) AS revenue_2017, round(sum(r1), 6) AS revenue_2019,
       round(sum(CASE WHEN kept THEN r1 - r0 - volume ELSE 0 END), 6) AS price_effect, round(sum(volume), 6) AS volume_effect,
       round(sum(CASE WHEN kept THEN 0 ELSE r1 - r0 END), 6) AS assortment_effect
FROM e LEFT JOIN c ON c.item_number = e.item_number AND c.n = 1
GROUP BY 1
"""

# The first reason that applies, over lines joined to their customer, site and coordinates.
OUTCOME_SQL = """CASE
  WHEN date_key IS NULL THEN 'date'
  WHEN coalesce(customer_type, ' ') IN (' ', repeat(' ', 25)) OR coalesce(region_name, ' ') IN (' ', repeat(' ', 25))
    OR coalesce(division_name, ' ') IN (' ', repeat(' ', 25)) THEN 'customer'
  WHEN revenue IS NULL OR cogs IS NULL OR profit_amount IS NULL OR sales_quantity IS NULL
    OR (discount_amount IS NULL AND year <> 2017) OR (revenue = 0 AND profit_amount = 0) THEN 'amount'
  WHEN item = repeat(' ', 25) OR item_class = repeat(' ', 25) THEN 'product'
  WHEN city = repeat(' ', 25) OR state = repeat(' ', 25) OR (unlocated AND year NOT BETWEEN 2017 AND 2019) THEN 'location'
  WHEN unlocated THEN 'sampled'
  WHEN latitude IS NULL OR longitude IS NULL OR NOT isfinite(latitude) OR NOT isfinite(longitude) THEN 'coordinates'
  ELSE 'reported' END"""

REPORT_COVERAGE_SQL = f"""
WITH p AS (SELECT * REPLACE (CASE WHEN year = 2018 AND cust_key IS NULL
                                  THEN (SELECT cust_key FROM ({TOP_CUSTOMER_GAP_YEAR_SQL}) t) ELSE cust_key END AS cust_key)
           FROM ({PREPARED_SALES_SQL}) s),
g AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY row_no DESC) AS n FROM geo_points),
e AS (SELECT p.*, c.customer_type, region_name, division_name, city, state, country, latitude, longitude,
             coalesce(city, ' ') = ' ' OR coalesce(state, ' ') = ' ' OR coalesce(country, ' ') = ' ' AS unlocated
      FROM p LEFT JOIN customer_accounts c ON c.customer_number = p.cust_key
      LEFT JOIN customer_addresses a ON a.address_number = c.address_number
      LEFT JOIN sales_regions r ON r.region_code = c.region_code
      LEFT JOIN sales_divisions d ON d.division = c.division
      LEFT JOIN g ON g.address = city || ',' || state || ',' || country AND g.n = 1)
SELECT year, {OUTCOME_SQL} AS outcome, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue_total
FROM e GROUP BY 1, 2
"""
