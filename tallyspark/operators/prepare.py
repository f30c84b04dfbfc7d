"""Shaping the raw sales lines: projection, renames, date parts, de-duplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tallyspark.functions.columns import (
    ONE_SPACE,
    blank_to_null,
    nan_to_null,
)

# Raw money columns and the names they take once prepared.
MONEY_RENAMES = {
    "sales_amount": "revenue",
    "sales_cost_amount": "cogs",
    "sales_margin_amount": "profit_amount",
}

PREPARED_COLUMNS = (
    "date_key", "cust_key", "item", "item_class", "revenue", "cogs",
    "profit_amount", "discount_amount", "sales_quantity", "year", "month",
)

# Together these identify one delivered line; rows equal in them are copies.
ROW_IDENTITY = ("source_file", "row_no")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; an absent name is an error, not a no-op."""
    names = list(names)
    present = set(df.columns)
    for n in names:
        if n not in present:
            raise ValueError(f"cannot drop absent column {n!r}")
    return df.drop(*names)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Every NaN in a double column becomes null; other columns are untouched."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles}) if doubles else df


def prepare_sales(sales: DataFrame, *others: str) -> DataFrame:
    """Keep the measures and keys of each line, rename the money columns, add year and month.

    One row per input row, repeats kept; NaN becomes null; strings are left
    exactly as stored. Columns named in ``others`` are kept as they are.
    """
    return sales.select(
        *others,
        "date_key",
        "cust_key",
        "item",
        "item_class",
        *[nan_to_null(src).alias(dst) for src, dst in MONEY_RENAMES.items()],
        nan_to_null("discount_amount").alias("discount_amount"),
        "sales_quantity",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
    )


def distinct_lines(sales: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Raw sales rows with exact copies removed, keeping only ``columns``.

    Copies share their ``(source_file, row_no)``, so de-duplicating on that
    pair equals de-duplicating on every column, while the shuffle only
    carries the two keys and the columns the caller reads.
    """
    keep = list(dict.fromkeys([*ROW_IDENTITY, *(columns or sales.columns)]))
    return sales.select(*keep).dropDuplicates(list(ROW_IDENTITY))


def exclude_gap_year(prepared: DataFrame, gap_year: int = 2018) -> DataFrame:
    """Every prepared row outside the gap year, including rows with no date."""
    return prepared.where(~F.col("year").eqNullSafe(F.lit(gap_year)))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column; strings of spaces count as values."""
    return df.na.drop(how="any")


def null_blank_cells(df: DataFrame, blanks: Iterable[str] = (ONE_SPACE,)) -> DataFrame:
    """In every string column, cells equal to a placeholder become null.

    Only exact matches change: other runs of spaces, tabs and padded values
    are kept as they are.
    """
    blanks = tuple(blanks)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not strings:
        return df
    return df.withColumns({c: blank_to_null(c, blanks) for c in strings})
