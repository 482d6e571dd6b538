"""Star schema: three dimensions and five facts over the store tables.

Rules the facts keep:

* Children are aggregated to one row per parent key *before* they are joined,
  so pageviews never multiply orders and refunds never multiply items.
* Refunds appear on two clocks. Order and item facts date a refund by its sale
  (the order's date); the refund fact dates it by the refund itself. The two
  are never added.
* Exactly repeated refund and pageview rows (same id, same values) are counted
  once; the store may hold such copies.
* The landing page of a session is its pageview with the lowest id, not the
  earliest one.
* Row-level joins to a parent (an order to its session, an item to its order,
  a refund to its item) are plain joins: a parent has few such children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import as_money, money_sum
from shoplens.operators.cleaning import normalize_missing
from shoplens.sources.store import Store

SESSION_ATTRIBUTES = ("device_type", "utm_source", "utm_campaign", "utm_content",
                      "http_referer", "is_repeat_session")


# ---------------------------------------------------------------- dimensions

def dim_product(products: DataFrame) -> DataFrame:
    """One row per product: id, name exactly as stored, launch time."""
    return products.select("product_id", "product_name",
                           F.col("created_at").alias("product_created_at"))


def dim_user(sessions: DataFrame) -> DataFrame:
    """Every user seen in sessions, with the time of their earliest session.

    Buyers and non-buyers alike; users known only from orders are absent.
    Partial aggregation makes a very active user cost one row per task.
    """
    return sessions.groupBy("user_id").agg(
        F.min("created_at").alias("first_observed_session_at"))


def dim_date(store: Store) -> DataFrame:
    """A gap-free daily calendar from the earliest to the latest activity date.

    Activity is the created_at of sessions, orders, refunds and pageviews, all
    rows included; product and item times are not considered. Each table
    contributes one (min, max) row, so the calendar costs four cheap scans and
    is generated from a single row; its length depends on the date span only.
    No activity gives no rows.
    """
    bounds = None
    for df in (store.sessions, store.orders, store.refunds, store.pageviews):
        b = df.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.to_date(F.min("lo")).alias("lo"), F.to_date(F.max("hi")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        d,
        F.year(d).alias("calendar_year"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_sort"),
    )


# ---------------------------------------------------------------- facts

def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Refund rows with exact copies removed."""
    return refunds.dropDuplicates()


def fact_orders(store: Store) -> DataFrame:
    """One row per order that has a session, with refunds on the sale clock.

    Refunds are summed by the refund row's own order_id and attached with a
    left join, so an order without refunds keeps 0.00. Orders whose session is
    missing are dropped. Session attributes come with missing markers as null.
    """
    refunds = (distinct_refunds(store.refunds)
               .groupBy("order_id")
               .agg(money_sum("refund_amount_usd").alias("refund_amount_usd")))
    sessions = normalize_missing(store.sessions).select("website_session_id", *SESSION_ATTRIBUTES)
    o = store.orders
    refund = F.coalesce(F.col("refund_amount_usd"), F.lit(0)).cast("decimal(22,2)")
    gross, cogs = F.col("price_usd"), F.col("cogs_usd")
    return (o.join(sessions, "website_session_id")
            .join(refunds, "order_id", "left")
            .select(
                "order_id", "created_at",
                F.to_date("created_at").alias("order_date"),
                "website_session_id", "user_id", "primary_product_id", "items_purchased",
                gross.alias("gross_revenue_usd"),
                cogs.alias("cogs_usd"),
                refund.alias("refund_amount_usd"),
                as_money(gross - refund).alias("net_revenue_usd"),
                as_money(gross - cogs).alias("gross_margin_usd"),
                as_money(gross - refund - cogs).alias("margin_after_refunds_usd"),
                *SESSION_ATTRIBUTES,
            ))


def fact_order_items(store: Store) -> DataFrame:
    """One row per item whose order exists, dated by the order, with its refunds.

    ``is_refunded`` is 1 when any refund row exists, even one of 0.00.
    """
    refunds = (distinct_refunds(store.refunds)
               .groupBy("order_item_id")
               .agg(money_sum("refund_amount_usd").alias("refund_amount_usd"),
                    F.count(F.lit(1)).alias("refund_event_count")))
    orders = store.orders.select(
        "order_id", F.to_date("created_at").alias("order_date"), "user_id", "website_session_id")
    i = store.items
    refund = F.coalesce(F.col("refund_amount_usd"), F.lit(0)).cast("decimal(22,2)")
    gross, cogs = F.col("price_usd"), F.col("cogs_usd")
    return (i.join(orders, "order_id")
            .join(refunds, "order_item_id", "left")
            .select(
                "order_item_id", "order_id", "product_id", "is_primary_item", "created_at",
                "order_date", "user_id", "website_session_id",
                gross.alias("gross_revenue_usd"),
                cogs.alias("cogs_usd"),
                refund.alias("refund_amount_usd"),
                F.coalesce(F.col("refund_event_count"), F.lit(0)).alias("refund_event_count"),
                F.col("refund_event_count").isNotNull().cast("int").alias("is_refunded"),
                as_money(gross - refund).alias("net_revenue_usd"),
                as_money(gross - cogs).alias("gross_margin_usd"),
                as_money(gross - refund - cogs).alias("margin_after_refunds_usd"),
            ))


def fact_refunds(store: Store) -> DataFrame:
    """One row per refund event, with both its own date and its order's date.

    The product comes from the refunded item; user and order date come from
    the order the refund names. Refunds whose item or order is missing are
    dropped.
    """
    items = store.items.select("order_item_id", "product_id")
    orders = store.orders.select(
        "order_id", "user_id", F.to_date("created_at").alias("order_date"))
    refunds = distinct_refunds(store.refunds).join(items, "order_item_id")
    return (refunds.join(orders, "order_id", "inner")
            .select(
                "order_item_refund_id", "order_item_id", "order_id", "product_id", "user_id",
                "created_at", F.to_date("created_at").alias("refund_date"), "order_date",
                "refund_amount_usd",
            ))


def session_pageview_rollup(pageviews: DataFrame, distinct: bool = False) -> DataFrame:
    """Per session: number of distinct pageviews and the URL of the lowest id.

    ``distinct`` tells that ``pageviews`` hold no copies, as the pageview fact does. They are
    then summed up by session at once.

    The distinct count is planned as two aggregations, first by (session,
    pageview id) and then by session, so a session holding a large share of
    all pageviews is spread over many tasks before it is reduced to one row.
    """
    return pageviews.groupBy("website_session_id").agg(
        (F.count if distinct else F.count_distinct)("website_pageview_id").alias("pageview_count"),
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
    )


def session_order_rollup(orders: DataFrame) -> DataFrame:
    """Per session: number of orders and their gross revenue."""
    return orders.groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("price_usd").alias("gross_revenue_usd"))


def fact_sessions(store: Store, distinct_pageviews: DataFrame | None = None) -> DataFrame:
    """Every session with landing page, pageview count, bounce, orders and revenue.

    Pageviews and orders are rolled up to one row per session separately and
    then left-joined, so neither multiplies the other. A session without
    pageviews has a null landing page, count 0 and is not a bounce. Where the pageview
    fact has been built, ``distinct_pageviews`` takes it in place of the store's pageviews.
    """
    s = normalize_missing(store.sessions)
    pv = (session_pageview_rollup(store.pageviews) if distinct_pageviews is None
          else session_pageview_rollup(distinct_pageviews, distinct=True))
    od = session_order_rollup(store.orders)
    pageviews = F.coalesce(F.col("pageview_count"), F.lit(0)).cast("bigint")
    orders = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return (s.join(pv, "website_session_id", "left")
            .join(od, "website_session_id", "left")
            .select(
                "website_session_id", "created_at",
                F.to_date("created_at").alias("session_date"),
                "user_id", "is_repeat_session", "utm_source", "utm_campaign", "utm_content",
                "device_type", "http_referer", "landing_page",
                pageviews.alias("pageview_count"),
                (pageviews == 1).cast("int").alias("is_bounce"),
                orders.alias("order_count"),
                (orders > 0).cast("int").alias("is_converted"),
                F.coalesce(F.col("gross_revenue_usd"), F.lit(0)).cast("decimal(22,2)")
                .alias("gross_revenue_usd"),
            ))


def fact_pageviews(pageviews: DataFrame, distinct: bool = False) -> DataFrame:
    """Every distinct pageview, orphans included, with its date; ``distinct`` tells that there are no copies."""
    return (pageviews if distinct else pageviews.dropDuplicates()).select(
        "website_pageview_id", "website_session_id", "created_at",
        F.to_date("created_at").alias("pageview_date"), "pageview_url")


STAR_VIEWS = ("dim_date", "dim_product", "dim_user", "fact_orders", "fact_order_items",
              "fact_refunds", "fact_sessions", "fact_pageviews")


BUILDERS = {
    "dim_date": dim_date,
    "dim_product": lambda store: dim_product(store.products),
    "dim_user": lambda store: dim_user(store.sessions),
    "fact_orders": fact_orders,
    "fact_order_items": fact_order_items,
    "fact_refunds": fact_refunds,
    "fact_sessions": fact_sessions,
    "fact_pageviews": lambda store: fact_pageviews(store.pageviews),
}


class StarOf(dict):
    """The star tables of a store, each built the first time it is asked for.

    Building a plan costs driver time; a report that reads one fact should not
    pay for the other seven.
    """

    def __init__(self, store: Store):
        super().__init__()
        self.store = store

    def __missing__(self, name: str) -> DataFrame:
        df = BUILDERS[name](self.store)
        self[name] = df
        return df


def build_star(store: Store) -> dict[str, DataFrame]:
    """The eight star tables by name, as lazy DataFrames."""
    return {name: build(store) for name, build in BUILDERS.items()}
