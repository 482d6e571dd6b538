"""Declared table rules checked as jobs: column rules, primary keys, foreign keys.

Parquet tables cannot enforce keys or checks, so each rule is counted. All
three return rows ``(table_name, rule, violation_count)``, always one per rule,
with zero counts included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_true
from shoplens.schemas import (
    FOREIGN_KEYS, ITEMS, MARKETING_COLUMNS, MAX_LENGTHS, ORDERS, PAGEVIEWS, PRIMARY_KEYS,
    PRODUCTS, REFUNDS, SESSIONS, columns,
)
from shoplens.sources.store import Store

CHECK_ORDER = (PRODUCTS, SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS)

POSITIVE = {ORDERS: ("items_purchased",)}
NON_NEGATIVE = {
    ORDERS: ("price_usd", "cogs_usd"),
    ITEMS: ("price_usd", "cogs_usd"),
    REFUNDS: ("refund_amount_usd",),
}


def column_rules(table: str) -> list[tuple[str, object]]:
    """(rule name, violation condition) for every declared column rule of a table."""
    rules = [(f"not_null:{c}", F.col(c).isNull())
             for c in columns(table) if c not in MARKETING_COLUMNS]
    rules += [(f"max_length:{c}", F.length(c) > n) for c, n in MAX_LENGTHS.get(table, {}).items()]
    rules += [(f"positive:{c}", F.col(c) <= 0) for c in POSITIVE.get(table, ())]
    rules += [(f"non_negative:{c}", F.col(c) < 0) for c in NON_NEGATIVE.get(table, ())]
    return rules


def _as_rows(table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts, one column per rule, into one row per rule."""
    rules = counts.columns
    return counts.unpivot([], rules, "rule", "violation_count").select(
        F.lit(table).alias("table_name"), "rule", F.col("violation_count").cast("bigint"))


def check_column_constraints(store: Store) -> DataFrame:
    """Rows breaking each required-value, length, positive and non-negative rule.

    One aggregation pass per table counts every rule at once. A null breaks
    only its not-null rule.
    """
    parts = []
    for table in CHECK_ORDER:
        rules = column_rules(table)
        counts = store.table(table).agg(*[count_true(cond).alias(name) for name, cond in rules])
        parts.append(_as_rows(table, counts))
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(store: Store) -> DataFrame:
    """Per table, the number of distinct non-null key values held by two or more rows."""
    parts = []
    for table in CHECK_ORDER:
        key = PRIMARY_KEYS[table]
        dupes = (store.table(table).where(F.col(key).isNotNull())
                 .groupBy(key).count().where(F.col("count") > 1))
        parts.append(dupes.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
            "violation_count"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(store: Store) -> DataFrame:
    """Child rows whose non-null reference matches no parent key, per declared reference.

    Children are first counted per reference value, so a value held by a large
    share of the rows (one busy session, one best-selling product) is one row
    per task before it meets the parent keys.
    """
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        per_value = (store.table(child).where(F.col(col).isNotNull())
                     .groupBy(col).agg(F.count(F.lit(1)).alias("n")))
        parent_keys = store.table(parent).select(F.col(PRIMARY_KEYS[parent]).alias(col)).distinct()
        orphans = per_value.join(parent_keys, col, "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
                                 .alias("violation_count"))
                     .select(F.lit(child).alias("table_name"),
                             F.lit(f"foreign_key:{col}->{parent}").alias("rule"),
                             "violation_count"))
    return reduce(DataFrame.unionByName, parts)
