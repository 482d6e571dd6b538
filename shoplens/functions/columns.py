"""Reusable column expressions.

Everything here is a plain Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import MISSING_MARKERS, MONEY_SUM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null.

    Money sums are cast to double before dividing, so a ratio never depends
    on decimal division rules.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as a double, null on a zero denominator."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"),
                        _col(denominator).cast("double"))


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """100 * (current - previous) / previous; null without a previous value or at 0."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.try_divide(F.lit(100.0) * (cur - prev), prev)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, to the cent."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def as_money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def count_true(condition: Column) -> Column:
    """Number of rows where condition is true; 0 on empty input."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def is_marker(c: Column | str) -> Column:
    """True when the value is exactly one of the missing-value markers."""
    return F.coalesce(_col(c).isin(*MISSING_MARKERS), F.lit(False))


def nullify_marker(c: Column | str) -> Column:
    """The value, or null when it is a missing-value marker."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_MARKERS), col)


def is_blank(c: Column | str) -> Column:
    """Empty or only space characters (U+0020); tabs are not blanks; null is not blank."""
    return F.coalesce(F.regexp_like(_col(c), F.lit(r"^ *\z")), F.lit(False))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def year_start(d: Column | str) -> Column:
    """January 1 of the year of a date."""
    return F.trunc(_col(d), "year")
