"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is summed as an exact decimal so totals do not depend on how rows are
# split into partitions; four places hold cent amounts exactly.
MONEY = DecimalType(18, 4)

# Placeholders the spreadsheet tool writes for an empty cell: a single space,
# and a run of 25 spaces.
ONE_SPACE = " "
PADDED_BLANK = " " * 25
BLANKS = (ONE_SPACE, PADDED_BLANK)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = col(c).cast("double")
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def is_blank(c: str | Column, blanks: Iterable[str] = BLANKS) -> Column:
    """True for null or a placeholder string; never trims."""
    c = col(c)
    return c.isNull() | c.isin(*blanks)


def blank_to_null(c: str | Column, blanks: Iterable[str] = (ONE_SPACE,)) -> Column:
    """The string, or null where it equals one of ``blanks`` exactly."""
    c = col(c)
    return F.when(~c.isin(*blanks), c)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, as a decimal; null when all are null."""
    return F.sum(col(c).cast(MONEY))


def money_total(c: str | Column) -> Column:
    """Exact sum of a money column as a double; null when all are null."""
    return money_sum(c).cast("double")


def money_total_or_zero(c: str | Column) -> Column:
    """Exact sum of a money column as a double; 0 when all are null."""
    return F.coalesce(money_sum(c), F.lit(0)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Exact mean of a money column as a double; null when all are null."""
    return F.avg(col(c).cast(MONEY)).cast("double")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 times numerator over denominator; null when the denominator is 0 or null."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return F.when(den != 0, (num / den) * 100)


def line_margin_pct(margin: str | Column, amount: str | Column) -> Column:
    """Profit margin percentage of one line.

    Zero revenue with a non-zero margin gives an infinity of the margin's
    sign; zero over zero, and a null or NaN part, give null.
    """
    m = nan_to_null(margin)
    a = nan_to_null(amount)
    return (
        F.when(a.isNull() | m.isNull(), F.lit(None).cast("double"))
        .when(a != 0, (m / a) * 100)
        .when(m > 0, F.lit(float("inf")))
        .when(m < 0, F.lit(float("-inf")))
    )


def geo_key(
    city: str | Column,
    state: str | Column,
    country: str | Column,
    missing: Iterable[str] = (ONE_SPACE,),
) -> Column:
    """The geocoding key ``city,state,country``.

    Parts are joined exactly, with no spaces added and nothing trimmed; the
    key is null when a part is null or equals one of ``missing``.
    """
    parts = [col(p) for p in (city, state, country)]
    missing = tuple(missing)
    absent = None
    for p in parts:
        cond = p.isNull() | p.isin(*missing) if missing else p.isNull()
        absent = cond if absent is None else absent | cond
    joined = F.concat(parts[0], F.lit(","), parts[1], F.lit(","), parts[2])
    return F.when(~absent, joined)


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month; null when year or month is null."""
    return F.make_date(col(year), col(month), F.lit(1))


def month_end(year: str | Column, month: str | Column) -> Column:
    """Last day of the month; null when year or month is null."""
    return F.last_day(month_start(year, month))


def date_in_months(date_col: str | Column, years: Iterable[int], months: Iterable[int]) -> Column:
    """A date-range predicate selecting the given months of the given years.

    Unlike ``year(d) IN (...)``, comparisons of the raw date column reach the
    Parquet reader as pushed filters, so row groups outside the range are
    skipped. Contiguous months become one range.
    """
    d = col(date_col)
    months = sorted(set(months))
    runs: list[tuple[int, int]] = []
    for m in months:
        if runs and runs[-1][1] == m - 1:
            runs[-1] = (runs[-1][0], m)
        else:
            runs.append((m, m))
    cond = None
    for y in sorted(set(years)):
        for lo, hi in runs:
            start = F.make_date(F.lit(y), F.lit(lo), F.lit(1))
            end = (
                F.make_date(F.lit(y + 1), F.lit(1), F.lit(1))
                if hi == 12
                else F.make_date(F.lit(y), F.lit(hi + 1), F.lit(1))
            )
            part = (d >= start) & (d < end)
            cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)
