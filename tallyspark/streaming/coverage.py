"""How much revenue reaches the report, as it was known after every extract month.

Sales extracts and changes to customers arrive as two streams. Of the sales only sums per
extract month, year and customer are kept, of the customers every change. A correction that
arrives later moves a customer's lines to another outcome from its extract month on, and
leaves the figures of earlier months as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import money_sum
from tallyspark.operators.backfill import GAP_YEAR
from tallyspark.operators.prepare import prepare_sales
from tallyspark.plans.revenue import customer_gaps, line_fault, report_outcome
from tallyspark.sources import tables
from tallyspark.streaming import sinks
from tallyspark.streaming.sources import customer_change_stream, sales_stream

SUMS_KEY = ("delivered", "year", "cust_key", "fault")
SUMS_SCHEMA = "delivered date, year int, cust_key long, fault string, lines long, revenue decimal(28,4), priced long"
CUSTOMER_VALUES = ("customer_type", "address_number", "region_code", "division")


def stream_report_coverage(
    spark: SparkSession,
    landing: str,
    changes_landing: str,
    dimensions: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines and revenue per outcome after every extract month, from the extracts delivered so far.

    Sales extracts arrive under ``landing``, customer changes under ``changes_landing``; the other
    tables are read from ``dimensions``. Each batch writes its own folder, which a batch that runs
    again replaces, so no row is lost or counted twice. How files are grouped into batches, and
    which kind arrives first, changes nothing. Rows whose file name holds no extract month are left out.
    """
    sums, changes = f"{target}/line_sums", f"{target}/customer_changes"

    def add_sums(batch: DataFrame, batch_id: int) -> None:
        lines = prepare_sales(batch, "source_file").withColumns({"delivered": delivered(), "fault": line_fault()})
        totals = lines.where("delivered is not null").groupBy(*SUMS_KEY).agg(
            F.count("*").alias("lines"), money_sum("revenue").alias("revenue"), F.count("revenue").alias("priced")
        )
        totals.write.mode("overwrite").parquet(f"{sums}/{sinks.BATCH}={batch_id}")

    checkpoint = f"{target}/_checkpoint/report_coverage"
    sinks.run_until_caught_up(sales_stream(spark, landing, max_files_per_trigger), add_sums, f"{checkpoint}_sales", "coverage_sales")
    arriving = customer_change_stream(spark, changes_landing, max_files_per_trigger)
    sinks.run_until_caught_up(arriving, sinks.append_unseen(changes, None), f"{checkpoint}_customers", "coverage_customers")

    t = tables.bind_tables(spark, dimensions, ("customers", "addresses", "regions", "divisions", "gps"))
    known = customer_states(t["customers"], sinks.read_or_empty(spark, changes, tables.CUSTOMER_CHANGES_SCHEMA))
    known = customer_gaps(known, t["addresses"], t["regions"], t["divisions"], t["gps"])
    months = sinks.read_or_empty(spark, sums, SUMS_SCHEMA).select("delivered").union(
        sinks.read_or_empty(spark, changes, tables.CUSTOMER_CHANGES_SCHEMA).select(delivered())
    )
    return coverage_by_month(sinks.read_or_empty(spark, sums, SUMS_SCHEMA), known, months)


def delivered() -> Column:
    """First day of the month of the extract that delivered a row."""
    return F.try_to_date(sinks.extract_month(), "yyyyMM")


def customer_states(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """What was known of each customer, with the extract months from and before which it was.

    Of the changes delivered by a month, the one with the latest effective date holds (ties: greatest
    source_file, then row_no). It replaces the values of all the customer's rows in ``customers``.
    A customer that only ``changes`` has is unknown, all values null, until its first change.
    """
    version = F.struct("effective_date", "source_file", "row_no", *CUSTOMER_VALUES)
    monthly = changes.groupBy("customer_number", delivered().alias("known_from")).agg(F.max(version).alias("held"))
    monthly = monthly.where("known_from is not null")
    by_month = Window.partitionBy("customer_number").orderBy("known_from")
    later = monthly.select(
        "customer_number", "known_from", F.lead("known_from").over(by_month).alias("known_to"), F.max("held").over(by_month).alias("held")
    ).select("customer_number", "known_from", "known_to", *[f"held.{c}" for c in CUSTOMER_VALUES])
    later = later.join(customers.select("customer_number"), "customer_number", "left")  # once for each of its rows
    first_change = monthly.groupBy("customer_number").agg(F.min("known_from").alias("known_to"))
    first = customers.select("customer_number", *CUSTOMER_VALUES).join(first_change, "customer_number", "full")
    return first.withColumn("known_from", F.lit(None).cast("date")).unionByName(later)


def credited_customers(sums: DataFrame, months: Column) -> DataFrame:
    """The customer credited with gap-year lines that have none, with the months from and before which.

    It is the one with the highest mean revenue per gap-year line delivered by then (ties: lowest key).
    """
    by_month = Window.partitionBy("cust_key").orderBy("delivered")
    own = sums.where((F.col("year") == GAP_YEAR) & F.col("cust_key").isNotNull()).groupBy("cust_key", "delivered")
    own = own.agg(F.sum("revenue").alias("revenue"), F.sum("priced").alias("priced"))
    mean = F.try_divide(F.sum("revenue").over(by_month), F.sum("priced").over(by_month)).cast("decimal(22,8)")
    own = own.select("cust_key", "delivered", F.lead("delivered").over(by_month).alias("until"), mean.alias("mean"), months.alias("months"))
    holds = F.filter("months", lambda m: (m >= F.col("delivered")) & (F.col("until").isNull() | (m < F.col("until"))))
    best = F.max(F.struct("mean", (-F.col("cust_key")).alias("key"))).alias("best")
    tops = own.where("mean is not null").select("cust_key", "mean", F.explode(holds).alias("since")).groupBy("since").agg(best)
    # At most one row per calendar month from here on.
    tops = tops.select(F.lit(GAP_YEAR).alias("year"), (-F.col("best.key")).alias("credited"), "since")
    until = F.lead("since").over(Window.partitionBy("year").orderBy("since"))
    nobody = tops.agg(F.min("since").alias("until")).select(
        F.lit(GAP_YEAR).alias("year"), F.lit(None).cast("long").alias("credited"), F.lit(None).cast("date").alias("since"), "until"
    )
    return tops.withColumn("until", until).unionByName(nobody)


def coverage_by_month(sums: DataFrame, customers: DataFrame, months: DataFrame) -> DataFrame:
    """Lines and revenue per outcome as known after each of ``months``.

    ``sums`` has line counts and revenue by extract month, year, customer and fault; ``customers`` what was
    known of each customer and when. Lines add to an outcome in the month from which it applies to
    them, and leave it when something else becomes known, so no month is computed from all lines again.
    """
    all_months = months.agg(F.sort_array(F.collect_set("delivered"))).scalar()  # one per calendar month at most
    nameless = F.col("cust_key").isNull() & F.col("year").eqNullSafe(F.lit(GAP_YEAR))
    own = sums.where(~nameless).groupBy(*SUMS_KEY).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    own = own.withColumns({"since": F.col("delivered"), "until": F.lit(None).cast("date")}).drop("delivered")
    lent = sums.where(nameless).groupBy("delivered", "year", "fault").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    lent = lent.join(credited_customers(sums, all_months), "year").where("until is null or until > delivered")
    lent = lent.withColumns({"since": F.greatest("delivered", "since"), "cust_key": F.col("credited")}).drop("delivered", "credited")
    lines = own.unionByName(lent)

    overlap = (F.col("known_to").isNull() | (F.col("known_to") > F.col("since"))) & (
        F.col("known_from").isNull() | F.col("until").isNull() | (F.col("known_from") < F.col("until"))
    )
    joined = lines.join(customers, (F.col("cust_key") == F.col("customer_number")) & overlap, "left")
    moves = F.array(*[
        F.struct(month.alias("as_of_month"), lines.alias("lines"), revenue.alias("revenue"))
        for month, lines, revenue in (
            (F.greatest("since", "known_from"), F.col("lines"), F.col("revenue")),
            (F.least("until", "known_to"), -F.col("lines"), -F.col("revenue")),
        )
    ])
    moved = joined.select(report_outcome().alias("outcome"), F.inline(moves)).where("as_of_month is not null")
    moved = moved.groupBy("outcome", "as_of_month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))

    # From here on there is at most one row per outcome and month.
    first = moved.groupBy("outcome").agg(F.min("as_of_month").alias("first")).withColumn("months", all_months)
    grid = first.select("outcome", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("as_of_month"))
    so_far = Window.partitionBy("outcome").orderBy("as_of_month")
    totals = grid.join(moved, ["outcome", "as_of_month"], "left").select(
        "as_of_month", "outcome", F.sum("lines").over(so_far).alias("lines"),
        F.coalesce(F.sum("revenue").over(so_far).cast("double"), F.lit(0.0)).alias("revenue_total"),
    )
    return totals.where("lines > 0")
