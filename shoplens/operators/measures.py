"""Named measures, labels and slicing over the star.

A measure is an aggregate tied to one fact and evaluated at whatever grain
the caller groups by. Rates are fractions from 0 to 1 and are always formed
from the group's own sums, never by averaging smaller ratios.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import count_true, money_sum, ratio
from shoplens.schemas import MONEY_SUM


# All that session reports group and filter by.
SESSION_GRAIN = ("session_date", "utm_source", "utm_campaign", "device_type",
                 "is_repeat_session", "landing_page", "is_viewed")


def session_counts(sessions: DataFrame) -> DataFrame:
    """``sessions`` with the numbers that session reports add up.

    A row of the session fact counts as one session. Rows made by
    ``session_totals`` stand for many and have their numbers already.
    """
    if "session_count" in sessions.columns:
        return sessions
    return sessions.withColumns({
        "is_viewed": F.col("pageview_count") > 0,
        "session_count": F.lit(1),
        "bounce_count": F.col("is_bounce"),
        "conversion_count": F.col("is_converted")})


def session_totals(fact_sessions: DataFrame) -> DataFrame:
    """The session fact summed by day and by all that session reports group by.

    A report gives the same figures on these rows as on the fact itself.
    """
    counts = ("session_count", "bounce_count", "conversion_count", "order_count")
    return session_counts(fact_sessions).groupBy(*SESSION_GRAIN).agg(
        *[F.sum(c).alias(c) for c in counts],
        money_sum("gross_revenue_usd").alias("gross_revenue_usd"))


def sessions_counted() -> Column:
    """Number of sessions in a group of ``session_counts`` rows; 0 on empty input."""
    return F.coalesce(F.sum("session_count"), F.lit(0)).cast("bigint")


def _by(by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def order_measures(fact_orders: DataFrame, by=()) -> DataFrame:
    """total_orders, gross_revenue, net_revenue and average_order_value per group."""
    return fact_orders.groupBy(*_by(by)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("gross_revenue_usd").alias("gross_revenue"),
        money_sum("net_revenue_usd").alias("net_revenue"),
        ratio(F.sum("gross_revenue_usd"), F.count(F.lit(1))).alias("average_order_value"))


def session_measures(fact_sessions: DataFrame, by=()) -> DataFrame:
    """total_sessions, converted_sessions, conversion_rate and bounce_rate per group.

    Conversion divides by all sessions; bounce divides by sessions with a
    pageview and is null when there are none.
    """
    return fact_sessions.groupBy(*_by(by)).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("is_converted").cast("bigint").alias("converted_sessions"),
        ratio(F.sum("is_converted"), F.count(F.lit(1))).alias("conversion_rate"),
        ratio(F.sum("is_bounce"), count_true(F.col("pageview_count") > 0)).alias("bounce_rate"))


def product_revenue(fact_order_items: DataFrame, by=("product_id",)) -> DataFrame:
    """Item gross revenue per group; product revenue never comes from order headers."""
    return fact_order_items.groupBy(*_by(by)).agg(
        money_sum("gross_revenue_usd").alias("product_gross_revenue"))


def refund_measures(fact_refunds: DataFrame, by=()) -> DataFrame:
    """Refunded money on the refund clock per group."""
    return fact_refunds.groupBy(*_by(by)).agg(
        money_sum("refund_amount_usd").alias("refunds_by_refund_date"))


def item_type(is_primary: Column | str = "is_primary_item") -> Column:
    c = F.col(is_primary) if isinstance(is_primary, str) else is_primary
    return F.when(c, "Primary").otherwise("Add-on")


def visitor_type(is_repeat: Column | str = "is_repeat_session") -> Column:
    c = F.col(is_repeat) if isinstance(is_repeat, str) else is_repeat
    return F.when(c, "Repeat").otherwise("New")


NO_UTM = "No UTM"


def traffic_source(c: str = "utm_source") -> Column:
    """The UTM source, or 'No UTM' when absent; says nothing about the referer."""
    return F.coalesce(F.col(c), F.lit(NO_UTM))


def campaign(c: str = "utm_campaign") -> Column:
    return F.coalesce(F.col(c), F.lit(NO_UTM))


def label_items(fact_order_items: DataFrame) -> DataFrame:
    """Primary or add-on label for every item of the item fact."""
    return fact_order_items.select("order_item_id", item_type().alias("item_type"))


def label_sessions(fact_sessions: DataFrame) -> DataFrame:
    """Visitor type, traffic source and campaign labels for every session."""
    return fact_sessions.select("website_session_id", visitor_type().alias("visitor_type"),
                                traffic_source().alias("traffic_source"),
                                campaign().alias("campaign"))


def with_item_labels(fact_order_items: DataFrame) -> DataFrame:
    """The item fact with its item_type label."""
    return fact_order_items.withColumn("item_type", item_type())


def with_session_labels(fact_sessions: DataFrame) -> DataFrame:
    """The session fact with visitor_type, traffic_source and campaign labels."""
    return (fact_sessions.withColumn("visitor_type", visitor_type())
            .withColumn("traffic_source", traffic_source())
            .withColumn("campaign", campaign()))


# Which date column each fact is filtered on, and whether a product filter reaches it.
SLICE_DATE = {"fact_orders": "order_date", "fact_order_items": "order_date",
              "fact_refunds": "refund_date", "fact_sessions": "session_date"}
# Items are dated by their order, the other facts by their own creation time.
SLICE_BY_CREATION = ("fact_orders", "fact_refunds", "fact_sessions")
SLICE_PRODUCT = ("fact_order_items", "fact_refunds")
SLICE_USER = ("fact_orders", "fact_order_items", "fact_refunds", "fact_sessions")


def _keep(fact: DataFrame, col: str, keys) -> DataFrame:
    """Rows of ``fact`` whose ``col`` is among ``keys``: a list, or a DataFrame holding ``col``."""
    if keys is None:
        return fact
    if isinstance(keys, DataFrame):
        return fact.join(keys.select(col), col, "left_semi").select(*fact.columns)
    return fact.where(F.col(col).isin(list(keys)))


def within_dates(fact: DataFrame, date: str, first: dt.date | None, last: dt.date | None,
                 by_creation: bool = True) -> DataFrame:
    """Rows of ``fact`` whose ``date`` lies between two days, both included; None is open.

    ``by_creation`` tells that the date is that of ``created_at``. The range is then
    put on that column too, as it is on the month of a published fact, so that the
    scan can leave out what lies outside.
    """
    keep = []
    if first is not None:
        keep.append(F.col(date) >= F.lit(first))
        if by_creation:
            keep.append(F.col("created_at") >= F.lit(first).cast("timestamp_ntz"))
        if "month" in fact.columns:
            keep.append(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last is not None:
        keep.append(F.col(date) <= F.lit(last))
        if by_creation:
            keep.append(F.col("created_at") < F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
        if "month" in fact.columns:
            keep.append(F.col("month") <= F.lit(last))
    return fact.where(reduce(Column.__and__, keep)) if keep else fact


def slice_star(star: dict[str, DataFrame], date_from: dt.date | None = None,
               date_to: dt.date | None = None, product_ids=None, user_ids=None,
               session_filter: Column | None = None) -> dict[str, DataFrame]:
    """Apply report filters to the facts they reach, after the facts are built.

    A date range filters each fact on its own date (orders and items on the
    sale date, refunds on the refund date, sessions on the session date,
    pageviews not at all). A product filter reaches only items and refunds; a
    user filter every fact but pageviews; a session filter (UTM, device)
    only sessions. Product and user filters are a list of ids or a DataFrame
    of them, such as ``dim_user`` filtered by a predicate; a DataFrame is
    applied as a semi-join, so a large selection never passes through the
    driver. Slicing built facts keeps both refund clocks intact.
    """
    out = dict(star)
    for name, fact in star.items():
        if not name.startswith("fact_"):
            continue
        if name in SLICE_DATE:
            fact = within_dates(fact, SLICE_DATE[name], date_from, date_to,
                                name in SLICE_BY_CREATION)
        if name in SLICE_PRODUCT:
            fact = _keep(fact, "product_id", product_ids)
        if name in SLICE_USER:
            fact = _keep(fact, "user_id", user_ids)
        if session_filter is not None and name == "fact_sessions":
            fact = fact.where(session_filter)
        out[name] = fact
    return out


SLICE_AMOUNT = {"fact_orders": "gross_revenue_usd", "fact_order_items": "gross_revenue_usd",
                "fact_refunds": "refund_amount_usd", "fact_sessions": "gross_revenue_usd"}
FACTS = ("fact_orders", "fact_order_items", "fact_refunds", "fact_sessions", "fact_pageviews")


def slice_summary(sliced: dict[str, DataFrame]) -> DataFrame:
    """Rows and money per fact of a sliced star; pageviews carry no amount."""
    parts = []
    for name in FACTS:
        amount = SLICE_AMOUNT.get(name)
        total = (F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM) if amount
                 else F.lit(None).cast(MONEY_SUM))
        parts.append(sliced[name].agg(F.count(F.lit(1)).alias("row_count"),
                                      total.alias("amount_usd"))
                     .select(F.lit(name).alias("fact_name"), "row_count", "amount_usd"))
    return reduce(DataFrame.unionByName, parts)
