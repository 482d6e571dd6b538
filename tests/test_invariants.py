"""Invariants that tie the facts to their tables and to each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import star
from shoplens.sources.store import read_store
from tests.conftest import data_dir
from tests.fixture import hand_store


def _sum(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_rows_follow_their_tables(spark, folder):
    store = read_store(spark, data_dir(folder))
    s = star.build_star(store)
    assert s["fact_sessions"].count() == store.sessions.count()
    assert s["fact_pageviews"].count() == store.pageviews.distinct().count()
    assert s["fact_orders"].count() == store.orders.join(
        store.sessions, "website_session_id", "left_semi").count()
    assert s["fact_order_items"].count() == store.items.join(
        store.orders, "order_id", "left_semi").count()
    assert s["fact_refunds"].count() == (store.refunds.distinct()
                                         .join(store.items, "order_item_id", "left_semi")
                                         .join(store.orders, "order_id", "left_semi").count())
    assert s["dim_user"].count() == store.sessions.select("user_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_gross_agrees_between_orders_and_sessions(spark, folder):
    s = star.build_star(read_store(spark, data_dir(folder)))
    assert _sum(s["fact_orders"], "gross_revenue_usd") == _sum(s["fact_sessions"],
                                                               "gross_revenue_usd")
    assert _sum(s["fact_sessions"], "order_count") == s["fact_orders"].count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calendar_has_no_gaps(spark, folder):
    cal = star.dim_date(read_store(spark, data_dir(folder)))
    lo, hi, n, distinct = cal.agg(F.min("calendar_date"), F.max("calendar_date"), F.count("*"),
                                  F.count_distinct("calendar_date")).collect()[0]
    assert n == distinct == (hi - lo).days + 1


def test_money_agrees_across_facts_on_clean_data(spark):
    s = star.build_star(hand_store(spark))
    gross = {_sum(s[f], "gross_revenue_usd")
             for f in ("fact_orders", "fact_order_items", "fact_sessions")}
    refunds = {_sum(s["fact_orders"], "refund_amount_usd"),
               _sum(s["fact_order_items"], "refund_amount_usd"),
               _sum(s["fact_refunds"], "refund_amount_usd")}
    assert len(gross) == 1 and len(refunds) == 1
