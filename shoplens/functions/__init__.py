"""Column expressions shared by the operators; all are built-in Spark functions."""

from shoplens.functions.columns import (
    count_true,
    growth_pct,
    is_blank,
    is_marker,
    money_sum,
    month_start,
    nullify_marker,
    pct,
    ratio,
    year_start,
)

__all__ = [
    "count_true", "growth_pct", "is_blank", "is_marker", "money_sum", "month_start",
    "nullify_marker", "pct", "ratio", "year_start",
]
