"""Data-quality checks, the quality gate and reconciliation totals.

Each check returns one row ``(check_name, issue_count)``. A row breaking several
conditions of one check counts once. Parents are reduced to one row per key
before they are joined, so a repeated parent key never counts a child twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shoplens.functions.columns import count_true, is_blank, is_marker
from shoplens.functions.joins import join_spread
from shoplens.schemas import (
    ITEMS, MARKETING_COLUMNS, MONEY_SUM, ORDERS, PAGEVIEWS, PRIMARY_KEYS, PRODUCTS, REFUNDS, SESSIONS,
)
from shoplens.sources.store import Store

ORDER_LINKS = "Orders: missing session/product or inconsistent user"
ITEM_LINKS = "Items: missing order/product"
PAGEVIEW_LINKS = "Pageviews: missing session or pageview before session"
ORDER_BEFORE_SESSION = "Orders: created before their session"
REFUND_LINKS = "Refunds: missing item/order, mismatched order or invalid date"
OVER_REFUND = "Items: total refund exceeds item price"
ORDER_ITEM_TOTALS = "Orders: item count/revenue/cost mismatch or invalid primary item"
INVALID_AMOUNTS = "Orders/items/refunds: negative amounts or invalid quantity"
UNNORMALIZED_MARKETING = "Sessions: unnormalized missing marketing fields"
BLANK_DESCRIPTIONS = "Products/pageviews/sessions: empty descriptive fields"


def _faulty(df: DataFrame, key: str, condition) -> DataFrame:
    """Each row's key as ``row_id`` and whether it is ``faulty``; a condition on a null isn't met."""
    return df.select(F.col(key).alias("row_id"), F.coalesce(condition, F.lit(False)).alias("faulty"))


def _keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null key values with a marker column that survives a left join."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(alias)).distinct() \
        .withColumn(f"{alias}_found", F.lit(True))


def _order_links(store: Store) -> DataFrame:
    sessions = (store.sessions.groupBy("website_session_id")
                .agg(F.min("user_id").alias("s_user_lo"), F.max("user_id").alias("s_user_hi"),
                     F.lit(True).alias("s_found")))
    products = _keys(store.products, "product_id", "primary_product_id")
    o = (store.orders.select("order_id", "website_session_id", "primary_product_id", "user_id")
         .join(sessions, "website_session_id", "left")
         .join(products, "primary_product_id", "left"))
    user = F.col("user_id")
    bad = (F.col("s_found").isNull() | F.col("primary_product_id_found").isNull()
           | (F.col("s_user_lo") != user) | (F.col("s_user_hi") != user))
    return _faulty(o, "order_id", bad)


def _item_links(store: Store) -> DataFrame:
    orders = _keys(store.orders, "order_id", "order_id")
    products = _keys(store.products, "product_id", "product_id")
    i = (store.items.select("order_item_id", "order_id", "product_id")
         .join(orders, "order_id", "left")
         .join(products, "product_id", "left"))
    return _faulty(i, "order_item_id", F.col("order_id_found").isNull() | F.col("product_id_found").isNull())


def _session_starts(sessions: DataFrame) -> DataFrame:
    return (sessions.groupBy("website_session_id")
            .agg(F.max("created_at").alias("session_at"), F.lit(True).alias("s_found")))


def _pageview_links(store: Store) -> DataFrame:
    """A session holding a large share of all pageviews is dealt to several tasks (see ``join_spread``)."""
    p = join_spread(store.pageviews.select("website_pageview_id", "website_session_id", "created_at"),
                    _session_starts(store.sessions), "website_session_id", "left")
    return _faulty(p, "website_pageview_id",
                   F.col("s_found").isNull() | (F.col("created_at") < F.col("session_at")))


def _order_before_session(store: Store) -> DataFrame:
    o = (store.orders.select("order_id", "website_session_id", "created_at")
         .join(_session_starts(store.sessions), "website_session_id", "inner"))
    return _faulty(o, "order_id", F.col("created_at") < F.col("session_at"))


def _refund_links(store: Store) -> DataFrame:
    items = (store.items.groupBy("order_item_id")
             .agg(F.min("order_id").alias("i_order_lo"), F.max("order_id").alias("i_order_hi"),
                  F.max("created_at").alias("item_at"), F.lit(True).alias("i_found")))
    orders = _keys(store.orders, "order_id", "order_id")
    r = (store.refunds.select("order_item_refund_id", "order_item_id", "order_id", "created_at")
         .join(items, "order_item_id", "left")
         .join(orders, "order_id", "left"))
    order = F.col("order_id")
    bad = (F.col("i_found").isNull() | F.col("order_id_found").isNull()
           | (F.col("i_order_lo") != order) | (F.col("i_order_hi") != order)
           | (F.col("created_at") < F.col("item_at")))
    return _faulty(r, "order_item_refund_id", bad)


def _over_refund(store: Store) -> DataFrame:
    refunded = (store.refunds.groupBy("order_item_id")
                .agg(F.sum("refund_amount_usd").alias("refunded")))
    i = store.items.select("order_item_id", "price_usd").join(refunded, "order_item_id", "inner")
    return _faulty(i, "order_item_id", F.col("refunded") > F.col("price_usd"))


def _order_item_totals(store: Store) -> DataFrame:
    primary = F.col("is_primary_item")
    items = (store.items.groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("item_count"),
                  F.sum("price_usd").alias("item_price"),
                  F.sum("cogs_usd").alias("item_cogs"),
                  count_true(primary).alias("primary_count"),
                  F.max(F.when(primary, F.col("product_id"))).alias("item_primary_product"),
                  F.lit(True).alias("i_found")))
    o = store.orders.join(items, "order_id", "left")
    bad = (F.col("i_found").isNull()
           | (F.col("item_count") != F.col("items_purchased"))
           | (F.col("item_price") != F.col("price_usd"))
           | (F.col("item_cogs") != F.col("cogs_usd"))
           | (F.col("primary_count") != 1)
           | (F.col("item_primary_product") != F.col("primary_product_id")))
    return _faulty(o, "order_id", bad)


def _unnormalized_marketing(store: Store) -> DataFrame:
    any_marker = reduce(lambda a, b: a | b, [is_marker(c) for c in MARKETING_COLUMNS])
    return _faulty(store.sessions, "website_session_id", any_marker)


def _where(table: str, condition):
    """Rows of one table that are faulty by themselves."""
    return lambda store: _faulty(store.table(table), PRIMARY_KEYS[table], condition())


def _negative(*cols: str):
    return lambda: reduce(lambda a, b: a | b, [F.col(c) < 0 for c in cols])


# The rows that each check looks at, by the table they are in.
CHECKED_ROWS = {
    ORDER_LINKS: {ORDERS: _order_links},
    ITEM_LINKS: {ITEMS: _item_links},
    PAGEVIEW_LINKS: {PAGEVIEWS: _pageview_links},
    ORDER_BEFORE_SESSION: {ORDERS: _order_before_session},
    REFUND_LINKS: {REFUNDS: _refund_links},
    OVER_REFUND: {ITEMS: _over_refund},
    ORDER_ITEM_TOTALS: {ORDERS: _order_item_totals},
    INVALID_AMOUNTS: {
        ORDERS: _where(ORDERS, lambda: _negative("price_usd", "cogs_usd")() | (F.col("items_purchased") <= 0)),
        ITEMS: _where(ITEMS, _negative("price_usd", "cogs_usd")),
        REFUNDS: _where(REFUNDS, _negative("refund_amount_usd"))},
    UNNORMALIZED_MARKETING: {SESSIONS: _unnormalized_marketing},
    BLANK_DESCRIPTIONS: {
        PRODUCTS: _where(PRODUCTS, lambda: is_blank("product_name")),
        PAGEVIEWS: _where(PAGEVIEWS, lambda: is_blank("pageview_url")),
        SESSIONS: _where(SESSIONS, lambda: is_blank("device_type"))},
}


def faulty_rows(store: Store, checks: dict = CHECKED_ROWS) -> DataFrame:
    """Every row that one of ``checks`` counts: ``table_name``, ``row_id`` (its key) and ``check_name``."""
    return reduce(DataFrame.unionByName, [
        rows(store).where("faulty").select(F.lit(table).alias("table_name"), "row_id",
                                           F.lit(name).alias("check_name"))
        for name, tables in checks.items() for table, rows in tables.items()])


def _issue_count(store: Store, name: str) -> DataFrame:
    counts = [rows(store).agg(count_true(F.col("faulty")).alias("issue_count"))
              for rows in CHECKED_ROWS[name].values()]
    total = counts[0] if len(counts) == 1 else reduce(DataFrame.unionByName, counts).agg(
        F.sum("issue_count").alias("issue_count"))
    return total.select(F.lit(name).alias("check_name"), "issue_count")


def dq_order_links(store: Store) -> DataFrame:
    """Orders whose session or primary product is missing, or whose user differs from the session's."""
    return _issue_count(store, ORDER_LINKS)


def dq_item_links(store: Store) -> DataFrame:
    """Items whose order or product does not exist."""
    return _issue_count(store, ITEM_LINKS)


def dq_pageview_links(store: Store) -> DataFrame:
    """Pageviews with no session, or strictly earlier than their session."""
    return _issue_count(store, PAGEVIEW_LINKS)


def dq_order_before_session(store: Store) -> DataFrame:
    """Orders strictly earlier than their session; orders without a session are not counted."""
    return _issue_count(store, ORDER_BEFORE_SESSION)


def dq_refund_links(store: Store) -> DataFrame:
    """Refunds whose item or order is missing, whose order differs from the item's,
    or that predate the item."""
    return _issue_count(store, REFUND_LINKS)


def dq_over_refund(store: Store) -> DataFrame:
    """Items whose refund rows, as given, add up to more than the item's price."""
    return _issue_count(store, OVER_REFUND)


def dq_order_item_totals(store: Store) -> DataFrame:
    """Orders whose header disagrees with their items: count, price, cost, primary item
    or primary product (the largest primary product id when there are several)."""
    return _issue_count(store, ORDER_ITEM_TOTALS)


def dq_invalid_amounts(store: Store) -> DataFrame:
    """Orders, items and refunds with negative money, and orders with no positive item count."""
    return _issue_count(store, INVALID_AMOUNTS)


def dq_unnormalized_marketing(store: Store) -> DataFrame:
    """Sessions that still hold a missing-value marker in a UTM column or the referer."""
    return _issue_count(store, UNNORMALIZED_MARKETING)


def dq_blank_descriptions(store: Store) -> DataFrame:
    """Blank product names plus blank pageview URLs plus blank device types."""
    return _issue_count(store, BLANK_DESCRIPTIONS)


CHECKS = (dq_order_links, dq_item_links, dq_pageview_links, dq_order_before_session,
          dq_refund_links, dq_over_refund, dq_order_item_totals, dq_invalid_amounts,
          dq_unnormalized_marketing, dq_blank_descriptions)


def quality_report(store: Store) -> DataFrame:
    """All ten checks as one ten-row report with PASS or FAIL each.

    Ordered by issue count descending, then check name. This only builds the
    report; ``enforce_quality_gate`` decides.
    """
    report = reduce(DataFrame.unionByName, [check(store) for check in CHECKS])
    return (report.withColumn("status", F.when(F.col("issue_count") == 0, "PASS")
                              .otherwise("FAIL"))
            .orderBy(F.desc("issue_count"), "check_name"))


class QualityGateError(RuntimeError):
    """Raised when a quality report holds a failed check; carries the failing rows."""

    def __init__(self, failures: list[Row], report_location: str | None = None):
        self.failures = failures
        self.report_location = report_location
        lines = "; ".join(f"{r.check_name}: {r.issue_count}" for r in failures)
        where = f" (report kept at {report_location})" if report_location else ""
        super().__init__(f"{len(failures)} data-quality check(s) failed{where}: {lines}")


def enforce_quality_gate(report: DataFrame, report_location: str | None = None) -> None:
    """Raise ``QualityGateError`` if any row of a quality report is FAIL.

    Only the failing rows, at most ten, reach the driver.
    """
    failures = report.where(F.col("status") == "FAIL").collect()
    if failures:
        raise QualityGateError(failures, report_location)


def table_row_counts(store: Store) -> DataFrame:
    """One row count per store table, repeated rows included."""
    order = (PRODUCTS, SESSIONS, ORDERS, ITEMS, REFUNDS, PAGEVIEWS)
    parts = [store.table(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in order]
    return reduce(DataFrame.unionByName, parts)


def revenue_reconciliation(store: Store) -> DataFrame:
    """Order revenue, item revenue and refunded money as three exact totals in one row.

    The three sums are computed independently and folded into one row; a
    total over an empty table is null.
    """
    parts = [
        store.orders.agg(F.sum("price_usd").alias("v")).select(F.lit("o").alias("k"), "v"),
        store.items.agg(F.sum("price_usd").alias("v")).select(F.lit("i").alias("k"), "v"),
        store.refunds.agg(F.sum("refund_amount_usd").alias("v")).select(F.lit("r").alias("k"), "v"),
    ]

    def pick(key: str):
        return F.max(F.when(F.col("k") == key, F.col("v"))).cast(MONEY_SUM)

    return reduce(DataFrame.unionByName, parts).agg(
        pick("o").alias("order_revenue_usd"),
        pick("i").alias("item_revenue_usd"),
        pick("r").alias("refunded_usd"))
