"""Buyers and visitors over time: retention, first touch and the way to the checkout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import count_true, money_sum, month_start, pct
from shoplens.operators.cleaning import normalize_missing
from shoplens.operators.measures import traffic_source


def months_between(first: Column | str, later: Column | str) -> Column:
    """Calendar months from the month of one date to that of another, days ignored."""
    def number(d: Column | str) -> Column:
        return F.year(d) * 12 + F.month(d)

    return number(later) - number(first)


def buyer_retention(fact_orders: DataFrame) -> DataFrame:
    """Per month of first purchase: how many of its buyers order again, by months since.

    A buyer's month is that of their earliest order; the repeat flag of sessions
    isn't used. Only months in which someone of the cohort ordered have a row.
    Orders are added up per buyer and month first, so a busy buyer is a few rows.
    """
    per_buyer = (fact_orders.groupBy("user_id", month_start("order_date").alias("order_month"))
                 .agg(F.count("*").alias("orders"), money_sum("net_revenue_usd").alias("net")))
    first = F.min("order_month").over(Window.partitionBy("user_id"))
    later = (per_buyer.withColumn("cohort_month", first)
             .groupBy("cohort_month", months_between("cohort_month", "order_month").alias("months_later"))
             .agg(F.count("*").alias("active_users"), F.sum("orders").alias("orders"),
                  money_sum("net").alias("net_revenue_usd")))
    # Everyone of a cohort orders in its first month.
    users = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return later.withColumn("cohort_users", users).select(
        "cohort_month", "months_later", "cohort_users", "active_users",
        pct("active_users", "cohort_users").alias("active_pct"), "orders", "net_revenue_usd")


def first_touch_revenue(fact_orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue by the source that first brought the buyer and that of the ordering visit.

    The first visit is the earliest session, the lowest id on a tie, whether or not it
    led to an order. Buyers without any session have a null first source.
    """
    first = (normalize_missing(sessions).groupBy("user_id")
             .agg(F.min_by(traffic_source(), F.struct("created_at", "website_session_id")).alias("first_source")))
    per_buyer = (fact_orders.groupBy("user_id", traffic_source().alias("order_source"))
                 .agg(F.count("*").alias("orders"), money_sum("gross_revenue_usd").alias("gross")))
    return (per_buyer.join(first, "user_id", "left").groupBy("first_source", "order_source")
            .agg(F.sum("orders").alias("orders"), money_sum("gross").alias("gross_revenue_usd")))


def checkout_funnel(sessions: DataFrame, pageviews: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Per device type: sessions that reach each step, and their share of those at the step before.

    A step is a path, or with a slash at its end every path that starts so. What
    follows a ``?`` in a URL is ignored. A session reaches a step if it has viewed that
    step and all earlier ones, in any order. The first step is compared with all sessions.
    """
    path = F.substring_index("pageview_url", "?", 1)
    seen = sum(F.when(path.startswith(s) if s.endswith("/") else path == s, 1 << k).otherwise(0)
               for k, s in enumerate(steps))
    viewed = (pageviews.select("website_session_id", seen.alias("seen")).where("seen > 0")
              .groupBy("website_session_id").agg(F.bit_or("seen").alias("seen")))

    def reached(step: int) -> Column:
        wanted = (1 << step) - 1
        return count_true(F.col("seen").bitwiseAND(F.lit(wanted)) == wanted)

    devices = (sessions.select("website_session_id", "device_type").join(viewed, "website_session_id", "left")
               .groupBy("device_type")
               .agg(F.count("*").alias("n0"), *[reached(k).alias(f"n{k}") for k in range(1, len(steps) + 1)]))
    rows = [F.struct(F.lit(k).alias("step_number"), F.lit(s).alias("step_path"), F.col(f"n{k}").alias("sessions"),
                     pct(f"n{k}", f"n{k - 1}").alias("step_pct")) for k, s in enumerate(steps, 1)]
    return devices.select("device_type", F.inline(F.array(*rows)))
