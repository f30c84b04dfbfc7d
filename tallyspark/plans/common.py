"""Readers shared by the jobs: each takes the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import is_blank, nan_to_null
from tallyspark.operators.prepare import distinct_lines, prepare_sales
from tallyspark.sources import tables


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared sales lines (repeats kept)."""
    return prepare_sales(tables.sales(spark, root))


def unique_lines(spark: SparkSession, root: str, *columns: str, where=None) -> DataFrame:
    """Raw sales lines with exact copies removed, NaN money as null, only ``columns`` kept.

    A ``where`` predicate is applied before de-duplication: copies agree in
    every column, so filtering first is equivalent, and the filter reaches
    the Parquet scan.
    """
    raw = tables.sales(spark, root)
    if where is not None:
        raw = raw.where(where)
    df = distinct_lines(raw, columns)
    money = [c for c in columns if dict(df.dtypes).get(c) == "double"]
    return df.withColumns({c: nan_to_null(c) for c in money}) if money else df


def dated_lines(spark: SparkSession, root: str, *columns: str, where=None) -> DataFrame:
    """Unique lines with a sale date, with its year and month."""
    cond = F.col("date_key").isNotNull() if where is None else F.col("date_key").isNotNull() & where
    df = unique_lines(spark, root, "date_key", *columns, where=cond)
    return df.withColumn("year", F.year("date_key")).withColumn("month", F.month("date_key"))


def segment(c: str = "customer_type"):
    """Customer segment as stored, with null, one space and 25 spaces folded into null."""
    return F.when(~is_blank(c), F.col(c))


def customer_keys(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Customer rows renamed to join on ``cust_key``."""
    return tables.customers(spark, root).select(
        F.col("customer_number").alias("cust_key"), *columns
    )
