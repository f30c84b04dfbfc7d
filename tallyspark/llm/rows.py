"""Numbering rows, so that rows with equal or missing ids stay apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize

ROW = "__row"


def number_rows(table: DataFrame, row_col: str = ROW) -> DataFrame:
    """The table with a unique number per row in column ``row_col``, staged in the shared
    folder: a number that is computed again after a lost executor could differ."""
    return materialize(table.withColumn(row_col, F.monotonically_increasing_id()), "numbered")


def unused_name(table: DataFrame) -> str:
    """A column name for row numbers that the table doesn't have."""
    taken, name = {c.lower() for c in table.columns}, ROW
    while name in taken:
        name += "_"
    return name


def keep_rows(numbered: DataFrame, kept: DataFrame, row_col: str = ROW) -> DataFrame:
    """The rows of a numbered table whose number is in ``kept``'s ROW, without the number."""
    return numbered.join(kept.select(F.col(ROW).alias(row_col)), row_col, "left_semi").drop(row_col)
