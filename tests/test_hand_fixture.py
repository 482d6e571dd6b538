"""Known answers on the hand-made shop: each business rule pinned by a row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import analyses, measures, quality, star
from tests.compare import assert_same_rows
from tests.fixture import hand_store

D = Decimal


@pytest.fixture(scope="module")
def shop(spark):
    return hand_store(spark)


@pytest.fixture(scope="module")
def facts(shop):
    return star.build_star(shop)


def test_quality_report_passes_with_equal_times(shop):
    report = quality.quality_report(shop)
    rows = report.collect()
    assert len(rows) == 10 and {r.status for r in rows} == {"PASS"}
    quality.enforce_quality_gate(report)


def test_reconciliation(shop):
    assert_same_rows(quality.revenue_reconciliation(shop).collect(),
                     [(D("180.00"), D("180.00"), D("80.00"))])


def test_calendar_spans_refunds_not_products(facts):
    days = facts["dim_date"].orderBy("calendar_date").collect()
    assert len(days) == 92
    assert days[0].calendar_date == dt.date(2020, 1, 31)
    assert days[-1].calendar_date == dt.date(2020, 5, 1)
    assert days[30].calendar_date == dt.date(2020, 3, 1)  # 2020-02-29 exists


def test_item_fact_sale_clock(facts):
    items = {r.order_item_id: r for r in facts["fact_order_items"].collect()}
    assert items[1].refund_amount_usd == D("30.00") and items[1].refund_event_count == 2
    assert items[2].order_date == dt.date(2020, 1, 31)
    assert items[2].created_at == dt.datetime(2020, 2, 1, 0, 0, 1)


def test_session_fact(facts):
    s = {r.website_session_id: r for r in facts["fact_sessions"].collect()}
    assert s[1].landing_page == "/home"
    assert s[3].landing_page is None and s[3].pageview_count == 0 and s[3].is_bounce == 0
    assert (s[4].pageview_count, s[4].order_count, s[4].gross_revenue_usd) == (3, 2, D("100.00"))
    assert s[2].is_bounce == 1 and s[2].is_converted == 0


def test_sales_kpis(facts):
    assert_same_rows(analyses.sales_kpis(facts["fact_orders"]).collect(),
                     [(3, 2, 4, D("180"), D("80"), D("100"), 60.0, D("40"))])


def test_monthly_growth_skips_empty_months(facts):
    assert_same_rows(analyses.monthly_sales_growth(facts["fact_orders"]).collect(), [
        (dt.date(2020, 1, 1), 1, D("80"), None, None),
        (dt.date(2020, 4, 1), 2, D("100"), D("80"), 25.0)], ordered=True)


def test_product_performance(shop, facts):
    assert_same_rows(analyses.product_performance(facts["fact_order_items"], shop.products)
                     .collect(), [("Alpha", 2, 2, D("120"), D("40"), D("0"), 100.0),
                                  ("Beta", 2, 2, D("60"), D("60"), D("40"), 0.0)], ordered=True)


def test_traffic_conversion_counts_sessions(facts):
    assert_same_rows(analyses.traffic_conversion(facts["fact_sessions"]).collect(), [
        ("search", "brand", "desktop", 2, 1, 1, 50.0, 40.0),
        (None, None, "mobile", 2, 1, 2, 50.0, 50.0)])


def test_landing_pages_exclude_sessions_without_views(facts):
    assert_same_rows(analyses.landing_page_performance(facts["fact_sessions"]).collect(), [
        ("/home", "desktop", 1, 0.0, 100.0), ("/home", "mobile", 1, 100.0, 0.0),
        ("/lander", "mobile", 1, 0.0, 100.0)])


def test_repeat_vs_new(facts):
    assert_same_rows(analyses.repeat_vs_new(facts["fact_sessions"]).collect(), [
        (False, 3, 2, 200.0 / 3), (True, 1, 0, 0.0)])


def test_cross_sell_is_directed(shop):
    assert_same_rows(analyses.cross_sell_pairs(shop.items, shop.products).collect(),
                     [("Alpha", "Beta", 1)])


def test_refunds_on_refund_clock(facts):
    assert_same_rows(analyses.refunds_by_month(facts["fact_refunds"]).collect(), [
        ("2020-02", 2, 1, D("30")), ("2020-05", 1, 1, D("50"))], ordered=True)


def test_page_popularity(shop):
    assert_same_rows(analyses.page_popularity(shop.pageviews).collect(), [
        ("/cart", 3, 2), ("/home", 2, 2), ("/lander", 1, 1)], ordered=True)


def test_top_users_ties_by_id(facts):
    assert_same_rows(analyses.top_users(facts["fact_orders"]).collect(), [
        (10, 1, D("50")), (12, 2, D("50"))], ordered=True)


def test_session_measures_use_two_denominators(facts):
    assert_same_rows(measures.session_measures(facts["fact_sessions"]).collect(),
                     [(4, 2, 0.5, 1 / 3)])


def test_slice_january_keeps_sale_clock(facts):
    jan = measures.slice_star(facts, dt.date(2020, 1, 1), dt.date(2020, 1, 31))
    net = jan["fact_orders"].agg({"net_revenue_usd": "sum"}).collect()[0][0]
    assert net == D("50.00")
    assert jan["fact_refunds"].count() == 0


def test_slice_product_does_not_reach_orders(facts):
    beta = measures.slice_star(facts, product_ids=[2])
    assert beta["fact_order_items"].agg({"gross_revenue_usd": "sum"}).collect()[0][0] == D("60")
    assert beta["fact_orders"].agg({"gross_revenue_usd": "sum"}).collect()[0][0] == D("180")
    assert beta["fact_sessions"].count() == 4 and beta["fact_pageviews"].count() == 6


def test_slice_user_and_session_filters(facts):
    from pyspark.sql import functions as F
    u = measures.slice_star(facts, user_ids=[12])
    assert [u[f].count() for f in ("fact_orders", "fact_order_items", "fact_refunds",
                                   "fact_sessions", "fact_pageviews")] == [2, 2, 1, 1, 6]
    m = measures.slice_star(facts, session_filter=F.col("device_type") == "mobile")
    assert m["fact_sessions"].count() == 2 and m["fact_orders"].count() == 3


def test_slice_by_dimension_predicate_equals_id_list(facts):
    from pyspark.sql import functions as F
    first_seen_feb = facts["dim_user"].where(F.month("first_observed_session_at") == 2)
    by_frame = measures.slice_star(facts, user_ids=first_seen_feb)
    by_list = measures.slice_star(facts, user_ids=[11])
    for name in ("fact_orders", "fact_order_items", "fact_refunds", "fact_sessions"):
        assert sorted(by_frame[name].collect()) == sorted(by_list[name].collect())
    alpha = facts["dim_product"].where(F.col("product_name") == "Alpha")
    assert measures.slice_star(facts, product_ids=alpha)["fact_refunds"].count() == 3


def test_each_filter_reaches_only_its_facts(facts):
    from pyspark.sql import functions as F
    def counts(sliced):
        return {f: sliced[f].count() for f in ("fact_orders", "fact_order_items", "fact_refunds",
                                               "fact_sessions", "fact_pageviews")}

    jan = counts(measures.slice_star(facts, dt.date(2020, 1, 1), dt.date(2020, 1, 31)))
    assert jan == {"fact_orders": 1, "fact_order_items": 2, "fact_refunds": 0,
                   "fact_sessions": 1, "fact_pageviews": 6}
    alpha = counts(measures.slice_star(facts, product_ids=[1]))
    assert alpha == {"fact_orders": 3, "fact_order_items": 2, "fact_refunds": 3,
                     "fact_sessions": 4, "fact_pageviews": 6}
    desktop = counts(measures.slice_star(facts, session_filter=F.col("device_type") == "desktop"))
    assert desktop == {"fact_orders": 3, "fact_order_items": 4, "fact_refunds": 3,
                       "fact_sessions": 2, "fact_pageviews": 6}
