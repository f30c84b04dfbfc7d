"""Imputation of missing values: exact median, most frequent value, weighted sampling.

Each imputer is fitted into a small statistics DataFrame that is applied back
to the rows with a scalar subquery or a join; no statistic passes through
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_finite, line_margin_pct


# --- median -----------------------------------------------------------------

def column_median(df: DataFrame, column: str, years: Iterable[int] | None = None, alias: str | None = None) -> DataFrame:
    """One row holding the exact median of ``column`` over the given years.

    The middle value, or the mean of the two middle values; null when no
    value exists. Values are counted per whole unit first; only the units
    that hold a middle value are then looked into.
    """
    rows = df if years is None else df.where(F.col("year").isin(list(years)))
    values = rows.select(F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    values = values.withColumn("unit", F.floor("value"))
    units = _middle(values.groupBy("unit").agg(F.count("*").alias("rows")), "unit")
    inside = values.join(F.broadcast(units.select("unit", "below", "total")), "unit")  # two units at most
    counts = inside.groupBy("value").agg(F.count("*").alias("rows"), F.min("below").alias("below"), F.min("total").alias("total"))
    first = F.min("below").over(Window.partitionBy())
    middle = _middle(counts.select("value", "rows", "total", first.alias("start")), "value")
    # A value that covers both middle places counts for both.
    return middle.agg((F.sum(F.col("value") * F.col("places")) / F.sum("places")).alias(alias or f"median_{column}"))


def _middle(counts: DataFrame, order: str) -> DataFrame:
    """The one or two rows of ``counts`` that hold the middle places of all counted rows.

    ``total`` and ``start``, the rows before the first count, are taken from
    ``counts`` if it has them. Adds ``below``, the rows before each, and
    ``places``, how many of the two middle places it holds.
    """
    everything, running = Window.partitionBy(), Window.orderBy(order)
    total = F.col("total") if "total" in counts.columns else F.sum("rows").over(everything)
    start = F.col("start") if "start" in counts.columns else F.lit(0)
    ranked = counts.withColumn("total", total).withColumn("below", start + F.sum("rows").over(running) - F.col("rows"))
    places = F.lit(0)
    for shift in (1, 2):
        place = F.floor((F.col("total") + shift) / 2)
        places = places + ((F.col("below") < place) & (place <= F.col("below") + F.col("rows"))).cast("int")
    return ranked.withColumn("places", places).where("places > 0")


def impute_median(df: DataFrame, column: str, median: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Fill null ``column`` cells with the fitted median, only in the given years."""
    value = median.select(median.columns[0]).scalar()
    target = F.col(column).isNull()
    if years is not None:
        target = target & F.col("year").isin(list(years))
    return df.withColumn(column, F.when(target, value.cast(df.schema[column].dataType)).otherwise(F.col(column)))


# --- mode -------------------------------------------------------------------

def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The most frequent non-null value of each column, counted on its own.

    Values compare exactly; a tie goes to the value first in code-point
    order. Counts per (column, value) are combined map-side, and the
    per-column top-1 runs as a window group limit, so the window only sees
    distinct values.
    """
    pairs = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids=[], values=list(columns), variableColumnName="column_name", valueColumnName="mode_value"
    )
    counts = pairs.where(F.col("mode_value").isNotNull()).groupBy("column_name", "mode_value").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("mode_value").asc())
    return (
        counts.withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") == 1)
        .select("column_name", "mode_value", "frequency")
    )


def impute_mode(df: DataFrame, modes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null cells of each column with its fitted mode."""
    found = modes.agg(F.struct(*[
        F.max(F.when(F.col("column_name") == c, F.col("mode_value"))).alias(c) for c in columns
    ]).alias("modes")).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), found[c].cast(df.schema[c].dataType)) for c in columns})


# --- weighted random sample -------------------------------------------------

def irrational_steps(count: int) -> list[float]:
    """Square roots of the first ``count`` primes, none a ratio of the others."""
    primes: list[int] = []
    number = 2
    while len(primes) < count:
        if all(number % p for p in primes):
            primes.append(number)
        number += 1
    return [math.sqrt(p) for p in primes]


DEFAULT_BUCKETS = 4096


def sample_pools(df: DataFrame, columns: Sequence[str], years: Iterable[int]) -> DataFrame:
    """Observed values and their counts per (year, column), for the given years."""
    rows = df.where(F.col("year").isin(list(years))).select(
        "year", *[F.col(c).cast("string").alias(c) for c in columns]
    )
    return (
        rows.unpivot(ids=["year"], values=list(columns), variableColumnName="column_name", valueColumnName="value")
        .where(F.col("value").isNotNull())
        .groupBy("year", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )


def row_seed(terms: Sequence[Column]) -> Column:
    """The rounded sum of the row's seed terms; null and non-finite terms count as 0.

    Rounding is half to even. Equal rows get equal seeds wherever they are.
    """
    total = None
    for t in terms:
        v = F.when(is_finite(t), t.cast("double")).otherwise(F.lit(0.0))
        total = v if total is None else total + v
    return F.rint(total).cast("long")


def default_seed_terms() -> list[Column]:
    """Revenue, cost, line margin percentage, quantity and discount, in that order."""
    return [
        F.col("revenue"),
        F.col("cogs"),
        line_margin_pct("profit_amount", "revenue"),
        F.col("sales_quantity"),
        F.col("discount_amount"),
    ]


def _pool_ranges(pools: DataFrame, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Cumulative ``[lo, hi)`` count ranges per pool value, split into draw buckets.

    The running sum is over distinct values of one (year, column) pool, never
    over sales lines. Bucket ``b`` of a pool covers draws
    ``[b * width, (b + 1) * width)``; a value appears in every bucket its
    range touches, so each draw is found by an equi-join on (year, column,
    bucket) plus a range check, and the exploded table has at most
    ``values + buckets`` rows per pool.
    """
    order = Window.partitionBy("year", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranged = pools.withColumn("hi", F.sum("value_count").over(order)).withColumn(
        "lo", F.col("hi") - F.col("value_count")
    )
    sizes = pools.groupBy("year", "column_name").agg(F.sum("value_count").alias("pool_size")).withColumn(
        "width", F.greatest(F.lit(1), F.ceil(F.col("pool_size") / F.lit(buckets)).cast("long"))
    )
    exploded = ranged.join(F.broadcast(sizes), ["year", "column_name"]).select(
        "year",
        "column_name",
        "value",
        "lo",
        "hi",
        F.explode(
            F.sequence(F.floor(F.col("lo") / F.col("width")), F.floor((F.col("hi") - 1) / F.col("width")))
        ).alias("bucket"),
    )
    return exploded, sizes


def impute_random_sample(
    df: DataFrame,
    columns: Sequence[str],
    years: Iterable[int],
    seed_terms: Sequence[Column] | None = None,
    pools: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Fill null cells of ``columns`` in the given years with values drawn from that year's pool.

    A value is chosen with probability proportional to its count. The draw
    for a row and column is the fraction of the row's seed times an irrational
    number, one per column, so it depends only on the row's seed terms: equal
    rows get equal fills whatever the partitioning. Such fractions lie evenly
    between 0 and 1 even for few different seeds, where hashes would clump.
    A year without values leaves nulls.

    Only rows that need a fill go through the joins; the rest pass by. The
    pool-size table has one row per (year, column) and is broadcast.
    """
    years = list(years)
    seed_terms = list(seed_terms) if seed_terms is not None else default_seed_terms()
    if pools is None:
        pools = sample_pools(df, columns, years)
    ranges, sizes = _pool_ranges(pools, buckets)

    any_null = F.col(columns[0]).isNull()
    for c in columns[1:]:
        any_null = any_null | F.col(c).isNull()
    needs_fill = F.coalesce(F.col("year").isin(years) & any_null, F.lit(False))
    passing = df.where(~needs_fill)
    pending = df.where(needs_fill).withColumn("__seed", row_seed(seed_terms))

    for c, step in zip(columns, irrational_steps(len(columns))):
        size = sizes.where(F.col("column_name") == c).select(
            F.col("year").alias("__y"), F.col("pool_size").alias("__n"), F.col("width").alias("__w")
        )
        pool = ranges.where(F.col("column_name") == c).select(
            F.col("year").alias("__py"),
            F.col("bucket").alias("__pb"),
            F.col("lo").alias("__lo"),
            F.col("hi").alias("__hi"),
            F.col("value").alias("__value"),
        )
        pending = pending.join(F.broadcast(size), F.col("year") == F.col("__y"), "left").withColumn(
            "__draw",
            F.least(F.floor(F.pmod(F.col("__seed") * F.lit(step), F.lit(1.0)) * F.col("__n")), F.col("__n") - 1),
        ).withColumn("__bucket", F.floor(F.col("__draw") / F.col("__w")))
        pending = pending.join(
            pool,
            (F.col("year") == F.col("__py"))
            & (F.col("__bucket") == F.col("__pb"))
            & (F.col("__draw") >= F.col("__lo"))
            & (F.col("__draw") < F.col("__hi")),
            "left",
        ).withColumn(c, F.coalesce(F.col(c), F.col("__value").cast(df.schema[c].dataType)))
        pending = pending.drop("__y", "__n", "__w", "__draw", "__bucket", "__py", "__pb", "__lo", "__hi", "__value")

    return passing.unionByName(pending.drop("__seed"))


def seed_of(df: DataFrame, seed_terms: Sequence[Column] | None = None) -> DataFrame:
    """``df`` with its rows' sampling seed, for inspection."""
    terms = list(seed_terms) if seed_terms is not None else default_seed_terms()
    return df.withColumn("seed", row_seed(terms))


__all__ = [
    "column_median",
    "impute_median",
    "column_modes",
    "impute_mode",
    "sample_pools",
    "impute_random_sample",
    "row_seed",
    "seed_of",
]
