"""Report tables: the pages of the shop's sales, marketing, product and refund report.

Each function aggregates one fact at the grain of its table. Session reports
take the session fact or its ``session_totals``. Shares of a total divide by a
scalar subquery, so no window gathers all groups into one task; only windows over
periods have no key. Percentages run from 0 to 100 and rates from 0 to 1; both are
doubles formed from sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_true, growth_pct, money_sum, pct, ratio
from shoplens.operators.measures import (
    item_type, session_counts, sessions_counted, with_session_labels, within_dates,
)
from shoplens.schemas import MONEY_SUM


def _count() -> Column:
    return F.count(F.lit(1))


def _fold(*parts: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row, without a join."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def summary_kpis(fact_orders: DataFrame, fact_sessions: DataFrame) -> DataFrame:
    """The report's headline row; orders and sessions are aggregated separately, never joined."""
    o = fact_orders.agg(
        _count().alias("orders"),
        money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
        money_sum("refund_amount_usd").alias("refunds_usd"),
        money_sum("net_revenue_usd").alias("net_revenue_usd"))
    s = session_counts(fact_sessions).agg(
        sessions_counted().alias("sessions"),
        F.sum("conversion_count").alias("converted_sessions"),
        F.sum("bounce_count").alias("bounced_sessions"),
        F.sum(F.when(F.col("is_viewed"), F.col("session_count"))).alias("viewed_sessions"),
        money_sum("gross_revenue_usd").alias("session_gross_usd"))
    k = _fold(o, s)
    return k.select(
        "orders", "gross_revenue_usd", "refunds_usd",
        pct("refunds_usd", "gross_revenue_usd").alias("refund_pct_of_gross"),
        "net_revenue_usd",
        ratio("gross_revenue_usd", "orders").alias("average_order_value_usd"),
        "sessions",
        ratio("converted_sessions", "sessions").alias("conversion_rate"),
        ratio("bounced_sessions", "viewed_sessions").alias("bounce_rate"),
        ratio("session_gross_usd", "sessions").alias("revenue_per_session_usd"))


PERIOD_GRAINS = ("month", "quarter", "year")


def sales_by_period(fact_orders: DataFrame, grain: str = "month") -> DataFrame:
    """Orders, gross, net, order value and gross margin per period, with growth.

    Growth of revenue, orders and order value compares with the nearest
    earlier period present. The growth window runs over one row per period.
    """
    if grain not in PERIOD_GRAINS:
        raise ValueError(f"grain must be one of {PERIOD_GRAINS}")
    per = (fact_orders.groupBy(F.trunc("order_date", grain).alias("period_start"))
           .agg(_count().alias("orders"),
                money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                money_sum("net_revenue_usd").alias("net_revenue_usd"),
                F.sum("cogs_usd").alias("cogs")))
    w = Window.orderBy("period_start")
    aov = ratio("gross_revenue_usd", "orders")
    return (per.withColumn("average_order_value_usd", aov)
            .withColumn("gross_margin_pct",
                        pct(F.col("gross_revenue_usd") - F.col("cogs"), "gross_revenue_usd"))
            .withColumn("revenue_growth_pct",
                        growth_pct("gross_revenue_usd", F.lag("gross_revenue_usd").over(w)))
            .withColumn("orders_growth_pct", growth_pct("orders", F.lag("orders").over(w)))
            .withColumn("aov_growth_pct",
                        growth_pct("average_order_value_usd",
                                   F.lag("average_order_value_usd").over(w)))
            .select("period_start", "orders", "gross_revenue_usd", "net_revenue_usd",
                    "average_order_value_usd", "gross_margin_pct", "revenue_growth_pct",
                    "orders_growth_pct", "aov_growth_pct")
            .orderBy("period_start"))


def traffic_by_period(fact_sessions: DataFrame, grain: str = "month",
                      by=("device_type",)) -> DataFrame:
    """Sessions, conversion and gross revenue per session per period and optional breakdown."""
    period = F.trunc("session_date", grain).alias(f"session_{grain}")
    return (session_counts(fact_sessions).groupBy(period, *by)
            .agg(sessions_counted().alias("sessions"),
                 F.sum("conversion_count").alias("converted_sessions"),
                 pct(F.sum("conversion_count"), sessions_counted()).alias("conversion_pct"),
                 ratio(F.sum("gross_revenue_usd"), sessions_counted())
                 .alias("revenue_per_session_usd"))
            .orderBy(f"session_{grain}", *by))


def seasonality(fact_orders: DataFrame, years=(2022, 2023)) -> DataFrame:
    """Orders and revenue per month of year pooled over ``years``, with each month's best year.

    A chosen year without orders in a month counts as 0; ties go to the
    earlier year. The years are a short fixed list, so each gets its own
    conditional sum in a single aggregation.
    """
    years = sorted(set(int(y) for y in years))
    year = F.year("order_date")
    per_year = {y: F.coalesce(F.sum(F.when(year == y, F.col("gross_revenue_usd"))), F.lit(0))
                for y in years}
    chosen = within_dates(fact_orders, "order_date", dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31))
    monthly = (chosen.where(year.isin(years))
               .groupBy(F.month("order_date").alias("month_number"))
               .agg(_count().alias("orders"),
                    money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                    *[v.alias(f"y{y}") for y, v in per_year.items()]))
    best = F.greatest(*[F.col(f"y{y}") for y in years]) if len(years) > 1 else F.col(f"y{years[0]}")
    best_year = F.coalesce(*[F.when(F.col(f"y{y}") == F.col("best"), F.lit(y)) for y in years])
    return (monthly.withColumn("best", best)
            .select("month_number", "orders", "gross_revenue_usd",
                    best_year.cast("int").alias("best_year"),
                    F.col("best").cast(MONEY_SUM).alias("best_year_revenue_usd"))
            .orderBy("month_number"))


def device_performance(fact_sessions: DataFrame) -> DataFrame:
    """Per device as stored: sessions, share of all sessions, revenue and conversion."""
    counted = session_counts(fact_sessions)
    total = counted.agg(sessions_counted()).scalar()
    return (counted.groupBy("device_type")
            .agg(sessions_counted().alias("sessions"),
                 money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                 F.sum("conversion_count").alias("converted"))
            .select("device_type", "sessions",
                    pct("sessions", total).alias("session_share_pct"),
                    "gross_revenue_usd",
                    ratio("gross_revenue_usd", "sessions").alias("revenue_per_session_usd"),
                    pct("converted", "sessions").alias("conversion_pct"))
            .orderBy(F.desc("sessions"), "device_type"))


def _product_names(products: DataFrame) -> DataFrame:
    """Names to attach to a per-product aggregate; both sides hold one row per product."""
    return products.select("product_id", "product_name")


def _ranked(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``rank`` by a column, highest first, ties sharing a rank.

    Rows are dealt to tasks by ranges of the column, so ties meet in one task. A
    rank is that inside the range plus the rows of all higher ranges. The dealt rows are
    checkpointed: ranges are drawn from a sample and must not change in between.
    """
    dealt = (rows.repartitionByRange(F.desc(by)).withColumn("range", F.spark_partition_id())
             .checkpoint())
    higher = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = dealt.groupBy("range").agg(_count().alias("size")).select(
        "range", F.coalesce(F.sum("size").over(higher), F.lit(0)).alias("before"))
    inside = F.rank().over(Window.partitionBy("range").orderBy(F.desc(by)))
    return (dealt.join(ranges, "range")
            .withColumn("rank", (F.col("before") + inside).cast("int")).drop("range", "before"))


def product_scorecard(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id: items, revenue, share and rank, gross margin and add-on share.

    Items are aggregated per product first; names are attached to the small
    per-product result, so namesakes stay apart and unknown ids get null.
    Total and ranks come from the per-product rows, so items are read once.
    """
    per = _ranked(fact_order_items.groupBy("product_id")
           .agg(_count().alias("items_sold"),
                money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                F.sum("cogs_usd").alias("cogs"),
                count_true(~F.col("is_primary_item")).alias("addons")), "gross_revenue_usd")
    total = per.agg(F.sum("gross_revenue_usd")).scalar()
    return (per.join(_product_names(products), "product_id", "left")
            .select("product_id", "product_name", "items_sold", "gross_revenue_usd",
                    pct("gross_revenue_usd", total).alias("revenue_share_pct"),
                    F.col("rank").alias("revenue_rank"),
                    pct(F.col("gross_revenue_usd") - F.col("cogs"), "gross_revenue_usd")
                    .alias("gross_margin_pct"),
                    pct("addons", "items_sold").alias("addon_share_pct"))
            .orderBy("revenue_rank", "product_id"))


def product_trend(fact_order_items: DataFrame, grain: str = "month") -> DataFrame:
    """Items sold and revenue per product and sale period; periods without sales are absent."""
    return (fact_order_items.groupBy("product_id", F.trunc("order_date", grain).alias(f"order_{grain}"))
            .agg(_count().alias("items_sold"),
                 money_sum("gross_revenue_usd").alias("gross_revenue_usd"))
            .orderBy("product_id", f"order_{grain}"))


def item_type_mix(fact_order_items: DataFrame) -> DataFrame:
    """Units and revenue of primary versus add-on items per product."""
    return (fact_order_items.groupBy("product_id", item_type().alias("item_type"))
            .agg(_count().alias("units"), money_sum("gross_revenue_usd").alias("gross_revenue_usd"))
            .orderBy("product_id", "item_type"))


def basket_size(fact_orders: DataFrame, grain: str = "month") -> DataFrame:
    """Per period: share of orders with more than one item, and items per order."""
    return (fact_orders.groupBy(F.trunc("order_date", grain).alias(f"order_{grain}"))
            .agg(_count().alias("orders"),
                 pct(count_true(F.col("items_purchased") > 1), _count())
                 .alias("multi_item_order_pct"),
                 ratio(F.sum("items_purchased"), _count()).alias("items_per_order"))
            .orderBy(f"order_{grain}"))


def marketing_scorecard(fact_sessions: DataFrame, by=("traffic_source",)) -> DataFrame:
    """Per label group: sessions and their share, conversion, bounce, revenue per session.

    ``by`` takes label columns (traffic_source, campaign, visitor_type) or any
    session column. Bounce divides by sessions with a pageview.
    """
    labelled = with_session_labels(session_counts(fact_sessions))
    total = labelled.agg(sessions_counted()).scalar()
    by = list(by)
    return (labelled.groupBy(*by)
            .agg(sessions_counted().alias("sessions"),
                 F.sum("conversion_count").alias("converted_sessions"),
                 F.sum("bounce_count").alias("bounced"),
                 F.sum(F.when(F.col("is_viewed"), F.col("session_count"))).alias("viewed"),
                 money_sum("gross_revenue_usd").alias("gross_revenue_usd"))
            .select(*by, "sessions",
                    pct("sessions", total).alias("session_share_pct"),
                    "converted_sessions",
                    pct("converted_sessions", "sessions").alias("conversion_pct"),
                    pct("bounced", "viewed").alias("bounce_pct"),
                    "gross_revenue_usd",
                    ratio("gross_revenue_usd", "sessions").alias("revenue_per_session_usd"))
            .orderBy(F.desc("sessions"), *by))


def landing_page_device_mix(fact_sessions: DataFrame) -> DataFrame:
    """Per landing page: conversion over all devices and each device's share of its sessions.

    Per (page, device) rows are formed first; the page totals are a window
    over those few rows per page.
    """
    per = (session_counts(fact_sessions).where("is_viewed")
           .groupBy("landing_page", "device_type")
           .agg(sessions_counted().alias("sessions"), F.sum("conversion_count").alias("converted")))
    page = Window.partitionBy("landing_page")
    return (per.withColumn("page_sessions", F.sum("sessions").over(page))
            .withColumn("page_converted", F.sum("converted").over(page))
            .select("landing_page", "device_type", "sessions", "page_sessions",
                    pct("sessions", "page_sessions").alias("device_share_pct"),
                    pct("page_converted", "page_sessions").alias("page_conversion_pct"))
            .orderBy(F.desc("page_sessions"), "landing_page", F.desc("sessions"), "device_type"))


def untagged_traffic_split(sessions: DataFrame) -> DataFrame:
    """Sessions without a UTM source by referer, with shares; missing UTM is not direct traffic.

    Expects sessions with missing markers already null (see normalize_missing).
    """
    untagged = sessions.where(F.col("utm_source").isNull())
    total = untagged.agg(_count()).scalar()
    return (untagged.groupBy("http_referer").agg(_count().alias("sessions"))
            .select("http_referer", "sessions", pct("sessions", total).alias("share_pct"))
            .orderBy(F.desc("sessions"), "http_referer"))


def refund_scorecard(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id, on the sale clock: items sold, refunded items and rate, amount and share.

    The per-product rows are checkpointed, so items are read once for them and their total.
    """
    per = (fact_order_items.groupBy("product_id")
           .agg(_count().alias("items_sold"),
                F.sum("is_refunded").cast("bigint").alias("refunded_items"),
                money_sum("refund_amount_usd").alias("refund_amount_usd"))
           .checkpoint())
    total = per.agg(F.sum("refund_amount_usd")).scalar()
    return (per.join(_product_names(products), "product_id", "left")
            .select("product_id", "product_name", "items_sold", "refunded_items",
                    pct("refunded_items", "items_sold").alias("refund_rate_pct"),
                    "refund_amount_usd",
                    pct("refund_amount_usd", total).alias("refund_value_share_pct"))
            .orderBy(F.desc("refund_amount_usd"), "product_id"))


def refund_rate_by_sale_period(fact_order_items: DataFrame, grain: str = "month") -> DataFrame:
    """Refunded items over items sold per product and sale period; exposes refund spikes."""
    return (fact_order_items.groupBy("product_id", F.trunc("order_date", grain).alias(f"order_{grain}"))
            .agg(_count().alias("items_sold"),
                 F.sum("is_refunded").cast("bigint").alias("refunded_items"),
                 pct(F.sum("is_refunded"), _count()).alias("refund_rate_pct"))
            .orderBy("product_id", f"order_{grain}"))


def refunds_by_refund_period(fact_refunds: DataFrame, grain: str = "month",
                             by=("product_id",)) -> DataFrame:
    """Refund count and amount per refund period and optional breakdown, on the refund clock."""
    return (fact_refunds.groupBy(F.trunc("refund_date", grain).alias(f"refund_{grain}"), *by)
            .agg(_count().alias("refund_events"),
                 money_sum("refund_amount_usd").alias("refunds_usd"))
            .orderBy(f"refund_{grain}", *by))


def channel_device_yearly_conversion(fact_sessions: DataFrame) -> DataFrame:
    """Conversion per year, traffic source, campaign and device, to follow channels over time."""
    labelled = with_session_labels(fact_sessions)
    return (labelled.groupBy(F.year("session_date").alias("session_year"),
                             "traffic_source", "campaign", "device_type")
            .agg(_count().alias("sessions"),
                 F.sum("is_converted").cast("bigint").alias("converted_sessions"),
                 pct(F.sum("is_converted"), _count()).alias("conversion_pct"))
            .orderBy("session_year", "traffic_source", "campaign", "device_type"))



def product_margin_by_period(fact_order_items: DataFrame, products: DataFrame,
                             grain: str = "year") -> DataFrame:
    """Gross margin per product and sale period, to follow margins as the mix changes.

    Items are aggregated per (product, period) first; names are attached to
    that small result. The margin is 100 * (gross - cogs) / gross, null at
    zero gross.
    """
    per = (fact_order_items.groupBy("product_id",
                                    F.trunc("order_date", grain).alias(f"order_{grain}"))
           .agg(F.count(F.lit(1)).alias("items_sold"),
                money_sum("gross_revenue_usd").alias("gross_revenue_usd"),
                money_sum("cogs_usd").alias("cogs_usd")))
    return (per.join(_product_names(products), "product_id", "left")
            .select("product_id", "product_name", f"order_{grain}", "items_sold",
                    "gross_revenue_usd", "cogs_usd",
                    pct(F.col("gross_revenue_usd") - F.col("cogs_usd"), "gross_revenue_usd")
                    .alias("gross_margin_pct"))
            .orderBy("product_id", f"order_{grain}"))


# A sale month is a refund spike when its refund rate is at least this many
# times the product's rate over all its other months.
SPIKE_FACTOR = 2.0


def refund_spike_months(fact_order_items: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Per product and sale month: refund rate against the product's rate in all other months.

    ``baseline_rate_pct`` leaves the month itself out, so one bad month does
    not hide inside its own baseline. ``is_spike`` marks months whose rate is
    at least ``factor`` times the baseline (a zero baseline never spikes).
    The per-product totals are a window over that product's monthly rows.
    """
    monthly = (fact_order_items.groupBy("product_id", F.trunc("order_date", "month")
                                        .alias("order_month"))
               .agg(F.count(F.lit(1)).alias("items_sold"),
                    F.sum("is_refunded").cast("bigint").alias("refunded_items")))
    product = Window.partitionBy("product_id")
    other_items = F.sum("items_sold").over(product) - F.col("items_sold")
    other_refunded = F.sum("refunded_items").over(product) - F.col("refunded_items")
    return (monthly.withColumn("refund_rate_pct", pct("refunded_items", "items_sold"))
            .withColumn("baseline_rate_pct", pct(other_refunded, other_items))
            .withColumn("rate_ratio", ratio("refund_rate_pct", "baseline_rate_pct"))
            .withColumn("is_spike", F.coalesce(F.col("rate_ratio") >= factor, F.lit(False)))
            .orderBy("product_id", "order_month"))


def channel_mix_by_period(fact_sessions: DataFrame, grain: str = "month") -> DataFrame:
    """Per period and traffic source label: sessions and gross revenue, with each label's
    share of the period, to follow how much the shop depends on one channel over time.

    Shares divide by the period's totals, a window over the few label rows of
    each period after aggregation. A period without revenue gives a null
    revenue share.
    """
    labelled = with_session_labels(fact_sessions)
    period = F.trunc("session_date", grain).alias(f"session_{grain}")
    per = (labelled.groupBy(period, "traffic_source")
           .agg(F.count(F.lit(1)).alias("sessions"),
                money_sum("gross_revenue_usd").alias("gross_revenue_usd")))
    in_period = Window.partitionBy(f"session_{grain}")
    return (per.select(f"session_{grain}", "traffic_source", "sessions",
                       pct("sessions", F.sum("sessions").over(in_period))
                       .alias("session_share_pct"),
                       "gross_revenue_usd",
                       pct("gross_revenue_usd", F.sum("gross_revenue_usd").over(in_period))
                       .alias("revenue_share_pct"))
            .orderBy(f"session_{grain}", F.desc("sessions"), "traffic_source"))


def traffic_by_year(fact_sessions: DataFrame) -> DataFrame:
    """Per calendar year: sessions, conversion and revenue per session, with growth of both
    traffic and revenue per session on the nearest earlier year that has sessions."""
    before = Window.orderBy("session_year")  # one row per year

    def grown(name: str) -> Column:
        last = F.lag(name).over(before)
        return F.when(last != 0, (F.col(name) - last) * 100.0 / last).cast("double")

    return (fact_sessions.groupBy(F.year("session_date").alias("session_year"))
            .agg(_count().alias("sessions"),
                 F.sum("is_converted").cast("bigint").alias("converted_sessions"),
                 money_sum("gross_revenue_usd").alias("gross_revenue_usd"))
            .select("session_year", "sessions", "converted_sessions",
                    pct("converted_sessions", "sessions").alias("conversion_pct"),
                    "gross_revenue_usd",
                    ratio("gross_revenue_usd", "sessions").alias("revenue_per_session_usd"))
            .withColumns({f"{n}_growth_pct": grown(c) for n, c in (
                ("sessions", "sessions"), ("revenue_per_session", "revenue_per_session_usd"))}))


def refund_rate_by_sale_year(fact_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded items over items sold, per product and calendar year of the sale."""
    per = (fact_order_items.groupBy("product_id", F.year("order_date").alias("order_year"))
           .agg(_count().alias("items_sold"), F.sum("is_refunded").cast("bigint").alias("refunded_items")))
    return (per.join(_product_names(products), "product_id", "left")
            .select("product_id", "order_year", "product_name", "items_sold", "refunded_items",
                    pct("refunded_items", "items_sold").alias("refund_rate_pct")))


def landing_page_head_to_head(fact_sessions: DataFrame, other: str = "/home") -> DataFrame:
    """Bounce and conversion of each landing page beside those of ``other``, per device.

    Only days count on which both pages received sessions from the device, so it
    doesn't matter when a page ran. Figures are totals over those days.
    """
    daily = (fact_sessions.where("pageview_count > 0")
             .groupBy("landing_page", "device_type", "session_date")
             .agg(_count().alias("n"), F.sum("is_bounce").alias("bounced"),
                  F.sum("is_converted").alias("converted")))
    rival = daily.where(F.col("landing_page") == other).select(
        "device_type", "session_date", *[F.col(c).alias(f"other_{c}") for c in ("n", "bounced", "converted")])
    figures = ["n", "bounced", "converted", "other_n", "other_bounced", "other_converted"]
    return (daily.where(F.col("landing_page") != other).join(rival, ["device_type", "session_date"])
            .groupBy("landing_page", "device_type")
            .agg(_count().alias("shared_days"), *[F.sum(c).cast("bigint").alias(c) for c in figures])
            .select("landing_page", "device_type", "shared_days", F.col("n").alias("sessions"),
                    pct("bounced", "n").alias("bounce_pct"), pct("converted", "n").alias("conversion_pct"),
                    F.col("other_n").alias("other_sessions"),
                    pct("other_bounced", "other_n").alias("other_bounce_pct"),
                    pct("other_converted", "other_n").alias("other_conversion_pct")))
