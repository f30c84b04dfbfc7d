"""Rankings, key metrics, segment and location views, correlations and sketches.

Sales lines are de-duplicated on their line identity, reduced to the columns
each job reads, and pre-aggregated per customer (or per customer and a finer
key) before the customer tables are joined in. Joins are left to adaptive
execution: a side under the broadcast threshold at runtime is broadcast,
larger sides are shuffled, and skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import MONEY, is_blank, is_finite, money_sum, nan_to_null, pct
from tallyspark.operators.aggregate import (
    combine_sums,
    margin_pct,
    money_to_double,
    partial_sums,
    top_n,
    top_n_per_group,
)
from tallyspark.operators.enrich import gps_latest
from tallyspark.plans.common import customer_keys, dated_lines, segment, unique_lines
from tallyspark.sources import tables

MONEY_OUT = ("revenue", "cogs", "profit", "discount")
MEASURES_SRC = ("sales_amount", "sales_cost_amount", "sales_margin_amount", "discount_amount", "sales_quantity")


# --- rankings ---------------------------------------------------------------

def _segment_item_sums(spark: SparkSession, root: str, *measures: str, where=None) -> DataFrame:
    """Per (segment, item), sums of the measures over lines of known, non-blank segment and item."""
    cond = ~is_blank("item") & F.col("cust_key").isNotNull()
    if where is not None:
        cond = cond & where
    lines = unique_lines(spark, root, "cust_key", "item", *measures, where=cond)
    per_customer = partial_sums(lines, ["cust_key", "item"], {m: m for m in measures})
    custs = customer_keys(spark, root, "customer_type").where(~is_blank("customer_type"))
    return combine_sums(per_customer.join(custs, "cust_key"), ["customer_type", "item"], measures)


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue items of each customer segment; ties by item."""
    sums = _segment_item_sums(spark, root, "sales_amount").select(
        "customer_type", "item", F.coalesce(F.col("sales_amount"), F.lit(0).cast(MONEY)).alias("revenue")
    )
    ranked = top_n_per_group(sums, "customer_type", [F.col("revenue").desc(), F.col("item").asc()], n)
    return ranked.select("customer_type", F.col("rank").cast("int"), "item", F.col("revenue").cast("double"))


def top_products_by_margin(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-margin items of each customer segment; null margins last, ties by item."""
    both = F.col("sales_amount").isNotNull() & ~F.isnan("sales_amount") & F.col(
        "sales_margin_amount"
    ).isNotNull() & ~F.isnan("sales_margin_amount")
    sums = _segment_item_sums(spark, root, "sales_amount", "sales_margin_amount", where=both).select(
        "customer_type",
        "item",
        F.col("sales_amount").alias("revenue"),
        F.col("sales_margin_amount").alias("profit"),
    ).withColumn("margin_pct", margin_pct())
    ranked = top_n_per_group(
        sums, "customer_type", [F.col("margin_pct").desc_nulls_last(), F.col("item").asc()], n
    )
    return ranked.select(
        "customer_type",
        F.col("rank").cast("int"),
        "item",
        F.col("revenue").cast("double"),
        F.col("profit").cast("double"),
        "margin_pct",
    )


def top_customers_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` customer keys with the highest total revenue; ties by lower key."""
    lines = unique_lines(spark, root, "cust_key", "sales_amount", where=F.col("cust_key").isNotNull())
    sums = lines.groupBy("cust_key").agg(
        F.coalesce(money_sum("sales_amount"), F.lit(0).cast(MONEY)).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    ranked = top_n(sums, [F.col("revenue").desc(), F.col("cust_key").asc()], n)
    return ranked.select(
        F.col("rank").cast("int"), "cust_key", F.col("revenue").cast("double"), F.col("lines").cast("long")
    )


# --- key metrics ------------------------------------------------------------

def key_metrics_overall(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit, discount, units, margin, distinct lines and customers over all sales."""
    lines = unique_lines(spark, root, "cust_key", *MEASURES_SRC)
    per_customer = partial_sums(lines, ["cust_key"])
    out = per_customer.agg(
        *[F.sum(m).alias(m) for m in MONEY_OUT],
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("lines").cast("long").alias("lines"),
        F.count("cust_key").cast("long").alias("customers"),
    )
    return money_to_double(out, MONEY_OUT).select(
        *MONEY_OUT, "quantity", margin_pct().alias("margin_pct"), "lines", "customers"
    )


def _metrics_by(joined: DataFrame, keys: list[str], money: tuple[str, ...] = MONEY_OUT, lines: bool = False) -> DataFrame:
    measures = [*money, "quantity"] + (["lines"] if lines else [])
    out = combine_sums(
        joined, keys, measures, extra=[F.countDistinct("cust_key").cast("long").alias("customers")]
    )
    cols = [*keys, *money, "quantity", margin_pct().alias("margin_pct")]
    if lines:
        cols.append("lines")
    return money_to_double(out, money).select(*cols, "customers")


def _per_customer(spark: SparkSession, root: str, *extra_keys: str, where=None) -> DataFrame:
    lines = unique_lines(spark, root, "cust_key", *extra_keys, *MEASURES_SRC, where=where)
    return partial_sums(lines, ["cust_key", *extra_keys])


def key_metrics_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Key metrics per region name; unmatched customers and regions form the null group."""
    custs = customer_keys(spark, root, "region_code")
    regions = tables.regions(spark, root).select("region_code", "region_name")
    joined = _per_customer(spark, root).join(custs, "cust_key", "left").join(regions, "region_code", "left")
    return _metrics_by(joined, ["region_name"])


def key_metrics_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Key metrics per division name; unmatched customers and divisions form the null group."""
    custs = customer_keys(spark, root, "division")
    divisions = tables.divisions(spark, root).select("division", "division_name")
    joined = _per_customer(spark, root).join(custs, "cust_key", "left").join(divisions, "division", "left")
    return _metrics_by(joined, ["division_name"])


def key_metrics_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Key metrics per (country, state) of the customer's site, as stored."""
    custs = customer_keys(spark, root, "address_number")
    sites = tables.addresses(spark, root).select("address_number", "state", "country")
    joined = _per_customer(spark, root).join(custs, "cust_key", "left").join(sites, "address_number", "left")
    return _metrics_by(joined, ["country", "state"], money=("revenue", "cogs", "profit"))


def key_metrics_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    """Key metrics per customer segment; blank, null and unmatched segments form the null group."""
    custs = customer_keys(spark, root, "customer_type")
    joined = (
        _per_customer(spark, root)
        .join(custs, "cust_key", "left")
        .withColumn("customer_type", segment())
    )
    return _metrics_by(joined, ["customer_type"], lines=True)


# --- segment, product and location views -----------------------------------

def revenue_by_customer_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and customers per segment for each month of each year."""
    lines = dated_lines(spark, root, "cust_key", "sales_amount", "sales_quantity")
    per_customer = partial_sums(lines, ["cust_key", "year", "month"], {"revenue": "sales_amount", "quantity": "sales_quantity"})
    joined = per_customer.join(customer_keys(spark, root, "customer_type"), "cust_key", "left").withColumn(
        "customer_type", segment()
    )
    out = combine_sums(
        joined, ["year", "month", "customer_type"], ["revenue", "quantity"],
        extra=[F.countDistinct("cust_key").cast("long").alias("customers")],
    )
    return out.select("year", "month", "customer_type", F.col("revenue").cast("double"), "quantity", "customers")


def monthly_margin_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit, margin and customers per region for each month of each year.

    Lines are summed per customer and month before they meet the customer
    and region tables, so the join sees one row per active customer-month.
    """
    lines = dated_lines(spark, root, "cust_key", "sales_amount", "sales_cost_amount", "sales_margin_amount")
    per_customer = partial_sums(
        lines,
        ["cust_key", "year", "month"],
        {"revenue": "sales_amount", "cogs": "sales_cost_amount", "profit": "sales_margin_amount"},
    )
    regions = tables.regions(spark, root).select("region_code", "region_name")
    joined = per_customer.join(customer_keys(spark, root, "region_code"), "cust_key", "left").join(
        regions, "region_code", "left"
    )
    out = combine_sums(
        joined, ["year", "month", "region_name"], ["revenue", "cogs", "profit"],
        extra=[F.countDistinct("cust_key").cast("long").alias("customers")],
    )
    money = ("revenue", "cogs", "profit")
    return money_to_double(out, money).select(
        "year", "month", "region_name", *money, margin_pct().alias("margin_pct"), "customers"
    )


def revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and customers per customer city, with the city's coordinates."""
    lines = unique_lines(spark, root, "cust_key", "sales_amount", "sales_quantity", where=F.col("cust_key").isNotNull())
    per_customer = partial_sums(lines, ["cust_key"], {"revenue": "sales_amount", "quantity": "sales_quantity"})
    present = F.lit(True)
    for c in ("city", "state", "country"):
        present = present & F.col(c).isNotNull() & (F.col(c) != " ")
    sites = tables.addresses(spark, root).select("address_number", "city", "state", "country").where(present)
    joined = per_customer.join(customer_keys(spark, root, "address_number"), "cust_key").join(sites, "address_number")
    out = combine_sums(
        joined, ["city", "state", "country"], ["revenue", "quantity"],
        extra=[F.countDistinct("cust_key").cast("long").alias("customers")],
    )
    coords = gps_latest(tables.geo_points(spark, root))
    key = F.concat(F.col("city"), F.lit(","), F.col("state"), F.lit(","), F.col("country"))
    return (
        out.join(coords, key == coords["address"], "left")
        .select(
            "city", "state", "country",
            F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
            F.col("revenue").cast("double"), "quantity", "customers",
        )
    )


def revenue_by_item_class_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and share of the year's revenue per item class and year."""
    lines = dated_lines(spark, root, "item_class", "sales_amount", "sales_quantity").withColumn(
        "item_class", F.when(~is_blank("item_class"), F.col("item_class"))
    )
    sums = lines.groupBy("year", "item_class").agg(
        F.coalesce(money_sum("sales_amount"), F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).cast("long").alias("quantity"),
    )
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return sums.select(
        "year", "item_class", F.col("revenue").cast("double"), "quantity",
        pct(F.col("revenue"), year_total).alias("share_pct"),
    )


def discount_rate_by_item_class(spark: SparkSession, root: str) -> DataFrame:
    """Discounts as a percentage of list-price value, per item class."""
    present = (
        F.col("discount_amount").isNotNull() & ~F.isnan("discount_amount")
        & F.col("sales_amount_based_on_list_price").isNotNull() & ~F.isnan("sales_amount_based_on_list_price")
    )
    lines = unique_lines(
        spark, root, "item_class", "discount_amount", "sales_amount_based_on_list_price", where=present
    ).withColumn("item_class", F.when(~is_blank("item_class"), F.col("item_class")))
    sums = lines.groupBy("item_class").agg(
        money_sum("discount_amount").alias("discount"),
        money_sum("sales_amount_based_on_list_price").alias("list_value"),
    )
    return sums.select(
        "item_class",
        F.col("discount").cast("double"),
        F.col("list_value").cast("double"),
        pct(F.col("discount"), F.col("list_value")).alias("discount_pct"),
    )


def item_unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Per item: revenue, cost, units, average selling price and unit cost."""
    lines = unique_lines(
        spark, root, "item", "sales_amount", "sales_cost_amount", "sales_quantity", where=~is_blank("item")
    )
    sums = lines.groupBy("item").agg(
        F.coalesce(money_sum("sales_amount"), F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce(money_sum("sales_cost_amount"), F.lit(0).cast(MONEY)).alias("cogs"),
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).cast("long").alias("quantity"),
    )
    q = F.col("quantity").cast("double")
    return sums.select(
        "item",
        F.col("revenue").cast("double"),
        F.col("cogs").cast("double"),
        "quantity",
        F.when(q != 0, F.col("revenue").cast("double") / q).alias("avg_price"),
        F.when(q != 0, F.col("cogs").cast("double") / q).alias("unit_cost"),
    )


# --- correlations -----------------------------------------------------------

CORRELATED = ("sales_amount", "sales_cost_amount", "sales_margin_amount", "discount_amount", "sales_quantity")


def attribute_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of line measures, over rows where both are finite.

    All ten pairs are computed in one aggregation pass; a pair with fewer
    than two rows, or a constant measure, gets null.
    """
    lines = unique_lines(spark, root, *CORRELATED)
    values = lines.select(*[F.col(c).cast("double").alias(c) for c in CORRELATED])
    aggs = []
    pairs = []
    for i, a in enumerate(CORRELATED):
        for b in CORRELATED[i + 1:]:
            both = is_finite(a) & is_finite(b)
            tag = f"{a}__{b}"
            aggs.append(F.count(F.when(both, 1)).alias(f"n__{tag}"))
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            spread = F.stddev_pop(x) * F.stddev_pop(y)
            aggs.append(F.try_divide(F.covar_pop(x, y), spread).alias(f"r__{tag}"))
            pairs.append((a, b, tag))
    wide = values.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.col(f"n__{tag}").cast("long").alias("n"),
            F.when(F.col(f"n__{tag}") >= 2, F.nanvl(F.col(f"r__{tag}"), F.lit(None).cast("double"))).alias("correlation"),
        )
        for a, b, tag in pairs
    ]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


# --- sketches ---------------------------------------------------------------

# Relative accuracy parameter of the percentile sketch: a returned value's
# rank is within count / ACCURACY of the exact rank.
PERCENTILE_ACCURACY = 10000


def approx_discount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the line discounts of each year (every row, repeats included)."""
    rows = tables.sales(spark, root).where(F.col("date_key").isNotNull()).select(
        F.year("date_key").alias("year"), nan_to_null("discount_amount").alias("d")
    ).where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return rows.groupBy("year").agg(q.alias("q")).select(
        "year", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month of each year, from a HyperLogLog++ sketch."""
    rows = tables.sales(spark, root).where(F.col("date_key").isNotNull() & F.col("cust_key").isNotNull())
    return rows.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month")).agg(
        F.greatest(F.lit(1), F.approx_count_distinct("cust_key", rsd)).cast("long").alias("customers")
    )


def approx_revenue_median_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median line revenue and exact line count per customer segment."""
    rows = tables.sales(spark, root).select("cust_key", nan_to_null("sales_amount").alias("revenue")).where(
        F.col("revenue").isNotNull() & F.col("cust_key").isNotNull()
    )
    custs = customer_keys(spark, root, "customer_type").where(~is_blank("customer_type"))
    joined = rows.join(custs, "cust_key")
    return joined.groupBy("customer_type").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.percentile_approx("revenue", 0.5, PERCENTILE_ACCURACY).alias("median_revenue"),
    )


# Reference SQL (DuckDB) for the jobs above. Money that is not finite (NaN in
# the extracts) is read as missing; rows identical in every column count once.
_LINES = """
    SELECT cust_key, date_key, item, item_class,
           CASE WHEN isfinite(sales_amount) THEN sales_amount END AS sales_amount,
           CASE WHEN isfinite(sales_cost_amount) THEN sales_cost_amount END AS sales_cost_amount,
           CASE WHEN isfinite(sales_margin_amount) THEN sales_margin_amount END AS sales_margin_amount,
           CASE WHEN isfinite(discount_amount) THEN discount_amount END AS discount_amount,
           CASE WHEN isfinite(sales_amount_based_on_list_price) THEN sales_amount_based_on_list_price END
             AS list_value,
           sales_quantity
    FROM (SELECT DISTINCT * FROM salesdata) d
"""

_BLANK = "({c} IS NULL OR {c} = ' ' OR {c} = '                         ')"

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT c.customer_type, l.item, COALESCE(SUM(l.sales_amount), 0) AS revenue
  FROM l JOIN customer_accounts c ON c.customer_number = l.cust_key
  WHERE NOT {_BLANK.format(c='c.customer_type')} AND NOT {_BLANK.format(c='l.item')}
  GROUP BY c.customer_type, l.item
)
SELECT customer_type, CAST(rn AS INTEGER) AS rank, item, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_type ORDER BY revenue DESC, item) AS rn FROM s
) r WHERE rn <= 10
"""

TOP_PRODUCTS_BY_MARGIN_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT c.customer_type, l.item, SUM(l.sales_amount) AS revenue, SUM(l.sales_margin_amount) AS profit
  FROM l JOIN customer_accounts c ON c.customer_number = l.cust_key
  WHERE NOT {_BLANK.format(c='c.customer_type')} AND NOT {_BLANK.format(c='l.item')}
    AND l.sales_amount IS NOT NULL AND l.sales_margin_amount IS NOT NULL
  GROUP BY c.customer_type, l.item
),
m AS (SELECT *, CASE WHEN revenue <> 0 THEN profit / revenue * 100 END AS margin_pct FROM s)
SELECT customer_type, CAST(rn AS INTEGER) AS rank, item, revenue, profit, margin_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_type ORDER BY margin_pct DESC NULLS LAST, item) AS rn
  FROM m
) r WHERE rn <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT cust_key, COALESCE(SUM(sales_amount), 0) AS revenue, COUNT(*) AS lines
  FROM l WHERE cust_key IS NOT NULL GROUP BY cust_key
)
SELECT CAST(rn AS INTEGER) AS rank, cust_key, revenue, CAST(lines AS BIGINT) AS lines FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, cust_key) AS rn FROM s
) r WHERE rn <= 10
"""

KEY_METRICS_OVERALL_SQL = f"""
WITH l AS ({_LINES})
SELECT SUM(sales_amount) AS revenue, SUM(sales_cost_amount) AS cogs, SUM(sales_margin_amount) AS profit,
       SUM(discount_amount) AS discount, CAST(SUM(sales_quantity) AS BIGINT) AS quantity,
       CASE WHEN SUM(sales_amount) <> 0 THEN SUM(sales_margin_amount) / SUM(sales_amount) * 100 END
         AS margin_pct,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT cust_key) AS BIGINT) AS customers
FROM l
"""


def _metrics_sql(keys: str, joins: str, discount: bool = True, lines: bool = False) -> str:
    disc = "SUM(l.discount_amount) AS discount," if discount else ""
    count = "CAST(COUNT(*) AS BIGINT) AS lines," if lines else ""
    return f"""
WITH l AS ({_LINES})
SELECT {keys}, SUM(l.sales_amount) AS revenue, SUM(l.sales_cost_amount) AS cogs,
       SUM(l.sales_margin_amount) AS profit, {disc}
       CAST(SUM(l.sales_quantity) AS BIGINT) AS quantity,
       CASE WHEN SUM(l.sales_amount) <> 0 THEN SUM(l.sales_margin_amount) / SUM(l.sales_amount) * 100 END
         AS margin_pct,
       {count}
       CAST(COUNT(DISTINCT l.cust_key) AS BIGINT) AS customers
FROM l {joins}
GROUP BY {keys}
"""


KEY_METRICS_BY_REGION_SQL = _metrics_sql(
    "r.region_name",
    "LEFT JOIN customer_accounts c ON c.customer_number = l.cust_key "
    "LEFT JOIN sales_regions r ON r.region_code = c.region_code",
)

KEY_METRICS_BY_DIVISION_SQL = _metrics_sql(
    "v.division_name",
    "LEFT JOIN customer_accounts c ON c.customer_number = l.cust_key "
    "LEFT JOIN sales_divisions v ON v.division = c.division",
)

KEY_METRICS_BY_STATE_SQL = _metrics_sql(
    "a.country, a.state",
    "LEFT JOIN customer_accounts c ON c.customer_number = l.cust_key "
    "LEFT JOIN customer_addresses a ON a.address_number = c.address_number",
    discount=False,
)

KEY_METRICS_BY_CUSTOMER_TYPE_SQL = _metrics_sql(
    "customer_type",
    f"LEFT JOIN (SELECT customer_number, CASE WHEN NOT {_BLANK.format(c='customer_type')} "
    "THEN customer_type END AS customer_type FROM customer_accounts) c ON c.customer_number = l.cust_key",
    lines=True,
)

REVENUE_BY_CUSTOMER_TYPE_MONTH_SQL = f"""
WITH l AS ({_LINES})
SELECT CAST(year(l.date_key) AS INTEGER) AS year, CAST(month(l.date_key) AS INTEGER) AS month,
       CASE WHEN NOT {_BLANK.format(c='c.customer_type')} THEN c.customer_type END AS customer_type,
       SUM(l.sales_amount) AS revenue, CAST(SUM(l.sales_quantity) AS BIGINT) AS quantity,
       CAST(COUNT(DISTINCT l.cust_key) AS BIGINT) AS customers
FROM l LEFT JOIN customer_accounts c ON c.customer_number = l.cust_key
WHERE l.date_key IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_BY_LOCATION_SQL = f"""
WITH l AS ({_LINES}),
g AS (
  SELECT address, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY row_no DESC) AS rn FROM geo_points
  ) x WHERE rn = 1
),
s AS (
  SELECT a.city, a.state, a.country, SUM(l.sales_amount) AS revenue,
         CAST(SUM(l.sales_quantity) AS BIGINT) AS quantity, CAST(COUNT(DISTINCT l.cust_key) AS BIGINT) AS customers
  FROM l JOIN customer_accounts c ON c.customer_number = l.cust_key
         JOIN customer_addresses a ON a.address_number = c.address_number
  WHERE a.city IS NOT NULL AND a.city <> ' ' AND a.state IS NOT NULL AND a.state <> ' '
    AND a.country IS NOT NULL AND a.country <> ' '
  GROUP BY a.city, a.state, a.country
)
SELECT s.city, s.state, s.country, g.latitude AS lat, g.longitude AS lon, s.revenue, s.quantity, s.customers
FROM s LEFT JOIN g ON g.address = s.city || ',' || s.state || ',' || s.country
"""

REVENUE_BY_ITEM_CLASS_YEAR_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT CAST(year(date_key) AS INTEGER) AS year,
         CASE WHEN NOT {_BLANK.format(c='item_class')} THEN item_class END AS item_class,
         COALESCE(SUM(sales_amount), 0) AS revenue, CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) AS quantity
  FROM l WHERE date_key IS NOT NULL GROUP BY 1, 2
)
SELECT year, item_class, revenue, quantity,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) <> 0
            THEN revenue / SUM(revenue) OVER (PARTITION BY year) * 100 END AS share_pct
FROM s
"""

DISCOUNT_RATE_BY_ITEM_CLASS_SQL = f"""
WITH l AS ({_LINES})
SELECT CASE WHEN NOT {_BLANK.format(c='item_class')} THEN item_class END AS item_class,
       SUM(discount_amount) AS discount, SUM(list_value) AS list_value,
       CASE WHEN SUM(list_value) <> 0 THEN SUM(discount_amount) / SUM(list_value) * 100 END AS discount_pct
FROM l WHERE discount_amount IS NOT NULL AND list_value IS NOT NULL
GROUP BY 1
"""

ITEM_UNIT_ECONOMICS_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT item, COALESCE(SUM(sales_amount), 0) AS revenue, COALESCE(SUM(sales_cost_amount), 0) AS cogs,
         CAST(COALESCE(SUM(sales_quantity), 0) AS BIGINT) AS quantity
  FROM l WHERE NOT {_BLANK.format(c='item')} GROUP BY item
)
SELECT item, revenue, cogs, quantity,
       CASE WHEN quantity <> 0 THEN revenue / quantity END AS avg_price,
       CASE WHEN quantity <> 0 THEN cogs / quantity END AS unit_cost
FROM s
"""


def _corr_sql() -> str:
    parts = []
    names = list(CORRELATED)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            fa = f"CAST({a} AS DOUBLE)"
            fb = f"CAST({b} AS DOUBLE)"
            both = f"isfinite({fa}) AND isfinite({fb})"
            parts.append(
                f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, CAST(COUNT(*) FILTER (WHERE {both}) AS BIGINT) AS n, "
                f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 "
                f"AND var_samp({fa}) FILTER (WHERE {both}) > 0 AND var_samp({fb}) FILTER (WHERE {both}) > 0 "
                f"THEN corr({fa}, {fb}) FILTER (WHERE {both}) END AS correlation "
                f"FROM (SELECT DISTINCT * FROM salesdata) d"
            )
    return "\nUNION ALL\n".join(parts)


ATTRIBUTE_CORRELATIONS_SQL = _corr_sql()

MONTHLY_MARGIN_BY_REGION_SQL = f"""
WITH l AS ({_LINES}),
s AS (
  SELECT CAST(year(l.date_key) AS INTEGER) AS year, CAST(month(l.date_key) AS INTEGER) AS month,
         r.region_name, SUM(l.sales_amount) AS revenue, SUM(l.sales_cost_amount) AS cogs,
         SUM(l.sales_margin_amount) AS profit, CAST(COUNT(DISTINCT l.cust_key) AS BIGINT) AS customers
  FROM l LEFT JOIN customer_accounts c ON c.customer_number = l.cust_key
         LEFT JOIN sales_regions r ON r.region_code = c.region_code
  WHERE l.date_key IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, month, region_name, revenue, cogs, profit,
       CASE WHEN revenue <> 0 THEN profit / revenue * 100 END AS margin_pct, customers
FROM s
"""
