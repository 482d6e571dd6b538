"""Approximate variants for cheap monitoring at scale.

Distinct counts use HyperLogLog sketches (the DataSketches implementation
built into Spark) and quantiles a Greenwald-Khanna summary; both are merged
from per-task partial states, so no group's rows are gathered in one place.
A DataSketches sketch keeps a small group as a short list of hashed coupons,
which is nearly exact and takes memory in proportion to the group, and
switches to 2^lg_k registers only as the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import month_start

# Log2 of the sketch's register count. At 16 the relative standard error of a
# large group is about 0.4%, so a 2% error is five standard deviations away; a
# full sketch then takes about 32 KiB, a small group far less.
SKETCH_LG_K = 16

# Rank accuracy of the quantile summary: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct values of ``c`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_users_by_month(sessions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact sessions and estimated distinct users per session month."""
    return (sessions.groupBy(month_start(F.to_date("created_at")).alias("session_month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 distinct_estimate("user_id", lg_k).alias("users_estimate"))
            .orderBy("session_month"))


def order_value_quantiles(fact_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Orders and approximate 50th, 90th and 99th percentile of gross order value per year.

    Each value is taken from the data; its rank is within 1/accuracy of the
    requested one.
    """
    q = F.percentile_approx(F.col("gross_revenue_usd").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    return (fact_orders.groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("order_year", "orders",
                    F.col("q")[0].alias("p50_usd"), F.col("q")[1].alias("p90_usd"),
                    F.col("q")[2].alias("p99_usd"))
            .orderBy("order_year"))


def approx_page_reach(pageviews: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact distinct pageviews and estimated distinct sessions per URL.

    Copies of a pageview are exact, so one hash de-duplication of (id, URL,
    session) removes them; the per-URL counts and sketches are then built
    from per-task partial states without a second pass over (URL, session)
    pairs.
    """
    distinct_views = (pageviews.select("website_pageview_id", "pageview_url", "website_session_id")
                      .distinct())
    return (distinct_views.groupBy("pageview_url")
            .agg(F.count(F.lit(1)).alias("pageviews"),
                 distinct_estimate("website_session_id", lg_k).alias("sessions_estimate"))
            .orderBy(F.desc("pageviews"), "pageview_url"))
