"""The ten standard analyses of the shop, computed from the star's facts.

Percentages (``*_pct``) run from 0 to 100 and are doubles; money stays exact
decimal. Every ratio is formed from sums at the grain of the output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import growth_pct, money_sum, month_start, pct, ratio
from shoplens.operators.measures import session_counts, sessions_counted


def sales_kpis(fact_orders: DataFrame) -> DataFrame:
    """Headline sales figures in one row.

    Average order value is gross revenue over orders, before refunds. With no
    orders the counts are 0 and the sums null.
    """
    return fact_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("purchasing_users"),
        F.sum("items_purchased").cast("bigint").alias("units"),
        money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
        money_sum("refund_amount_usd").alias("refunds_usd"),
        money_sum("net_revenue_usd").alias("net_revenue_usd"),
        ratio(F.sum("gross_revenue_usd"), F.count(F.lit(1))).alias("average_order_value_usd"),
        money_sum("margin_after_refunds_usd").alias("margin_after_refunds_usd"),
    )


def monthly_sales_growth(fact_orders: DataFrame) -> DataFrame:
    """Orders and gross revenue per month with growth on the previous month with orders.

    Months without orders are skipped, not filled, so "previous" is the
    nearest earlier month present. The window runs over the monthly rows
    only, a few dozen per year of data.
    """
    monthly = (fact_orders.groupBy(month_start("order_date").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    money_sum("gross_revenue_usd").alias("revenue_usd")))
    prev = F.lag("revenue_usd").over(Window.orderBy("month_start"))
    return (monthly.withColumn("previous_month_revenue", prev)
            .withColumn("revenue_growth_pct", growth_pct("revenue_usd", "previous_month_revenue"))
            .orderBy("month_start"))


def product_performance(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Item sales per product name; products sharing a name merge.

    Names are compared exactly.
    """
    names = products.select("product_id", "product_name")
    return (fact_order_items.join(names, "product_id", "inner")
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_distinct("order_id").alias("orders"),
                 money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                 money_sum("net_revenue_usd").alias("net_revenue_usd"),
                 money_sum("margin_after_refunds_usd").alias("margin_after_refunds_usd"),
                 pct(F.sum("is_refunded"), F.count(F.lit(1))).alias("refunded_item_pct"))
            .orderBy(F.desc("gross_revenue_usd"), "product_name"))


def traffic_conversion(fact_sessions: DataFrame) -> DataFrame:
    """Sessions, conversions, orders and gross revenue per session by source, campaign, device.

    A null UTM value is a group of its own. Conversion counts sessions with an
    order, not orders.
    """
    return (session_counts(fact_sessions).groupBy("utm_source", "utm_campaign", "device_type")
            .agg(sessions_counted().alias("sessions"),
                 F.sum("conversion_count").alias("converted_sessions"),
                 F.sum("order_count").cast("bigint").alias("orders"),
                 pct(F.sum("conversion_count"), sessions_counted()).alias("session_conversion_pct"),
                 ratio(F.sum("gross_revenue_usd"), sessions_counted())
                 .alias("revenue_per_session_usd"))
            .orderBy(F.desc("sessions"), "utm_source", "utm_campaign", "device_type"))


def landing_page_performance(fact_sessions: DataFrame) -> DataFrame:
    """Bounce and conversion per landing page and device, over sessions with a pageview."""
    return (session_counts(fact_sessions).where("is_viewed")
            .groupBy("landing_page", "device_type")
            .agg(sessions_counted().alias("sessions"),
                 pct(F.sum("bounce_count"), sessions_counted()).alias("bounce_pct"),
                 pct(F.sum("conversion_count"), sessions_counted()).alias("conversion_pct"))
            .orderBy(F.desc("sessions"), "landing_page", "device_type"))


def repeat_vs_new(fact_sessions: DataFrame) -> DataFrame:
    """Sessions and conversion by the source's repeat-session flag, as stored."""
    return (session_counts(fact_sessions).groupBy("is_repeat_session")
            .agg(sessions_counted().alias("sessions"),
                 F.sum("conversion_count").alias("converted_sessions"),
                 pct(F.sum("conversion_count"), sessions_counted()).alias("conversion_pct")))


def cross_sell_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders pairing each primary product with each add-on product, by name.

    Pairs run from the primary item to a non-primary item of the same order;
    a product may pair with itself and two add-ons never pair. Each side is
    first reduced to its distinct (order, product name) rows, so an order
    contributes at most one row per name and side no matter how many items
    it holds, and the pair count per order is bounded by the size of the
    product list.
    """
    names = products.select("product_id", "product_name")
    named = items.select("order_id", "product_id", "is_primary_item").join(names, "product_id")
    primary = (named.where(F.col("is_primary_item"))
               .select("order_id", F.col("product_name").alias("primary_product")).distinct())
    addon = (named.where(~F.col("is_primary_item"))
             .select("order_id", F.col("product_name").alias("cross_sell_product")).distinct())
    return (primary.join(addon, "order_id")
            .groupBy("primary_product", "cross_sell_product")
            .agg(F.count(F.lit(1)).alias("orders_with_pair"))
            .orderBy(F.desc("orders_with_pair"), "primary_product", "cross_sell_product"))


def refunds_by_month(fact_refunds: DataFrame) -> DataFrame:
    """Refund events, refunded orders and money per month of the refund itself."""
    return (fact_refunds.groupBy(F.date_format("refund_date", "yyyy-MM").alias("refund_month"))
            .agg(F.count(F.lit(1)).alias("refund_events"),
                 F.count_distinct("order_id").alias("refunded_orders"),
                 money_sum("refund_amount_usd").alias("refunds_usd"))
            .orderBy("refund_month"))


def page_popularity(pageviews: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct pageviews and distinct sessions per URL, most viewed first, every URL.

    Copies of a pageview share its id, so distinct ids count distinct
    pageviews. Counting distinct ids per (URL, session) first and then rows
    per URL gives both exact counts without a separate pass to remove copies. ``distinct``
    tells that there are none, as in the pageview fact.
    """
    views = (F.count if distinct else F.count_distinct)("website_pageview_id")
    per_session = (pageviews.groupBy("pageview_url", "website_session_id")
                   .agg(views.alias("views")))
    return (per_session.groupBy("pageview_url")
            .agg(F.sum("views").cast("bigint").alias("pageviews"),
                 F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc("pageviews"), "pageview_url"))


def top_users(fact_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the highest net revenue; ties go to the lower user id.

    Planned as a per-task top-n followed by a merge, so no task sorts all users.
    """
    return (fact_orders.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_sum("net_revenue_usd").alias("net_revenue_usd"))
            .orderBy(F.desc("net_revenue_usd"), F.asc("user_id"))
            .limit(n))
