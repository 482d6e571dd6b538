"""Known answers of the report tables, measures and labels on the hand-made shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import analyses, measures, reports, star
from shoplens.operators.cleaning import normalize_missing
from tests.compare import assert_same_rows
from tests.fixture import hand_store

JAN, FEB, APR, MAY = (dt.date(2020, m, 1) for m in (1, 2, 4, 5))
THIRD = 100 / 3


@pytest.fixture(scope="module")
def shop(spark):
    return hand_store(spark)


@pytest.fixture(scope="module")
def facts(shop):
    return star.build_star(shop)


def test_summary(facts):
    assert_same_rows(reports.summary_kpis(facts["fact_orders"], facts["fact_sessions"]).collect(), [
        (3, D("180.00"), D("80.00"), 400 / 9, D("100.00"), 60.0, 4, 0.5, 1 / 3, 45.0)])


def test_sales_by_period(facts):
    assert_same_rows(reports.sales_by_period(facts["fact_orders"], "month").collect(), [
        (JAN, 1, D("80.00"), D("50.00"), 80.0, 62.5, None, None, None),
        (APR, 2, D("100.00"), D("50.00"), 50.0, 70.0, 25.0, 100.0, -37.5)])
    assert_same_rows(reports.sales_by_period(facts["fact_orders"], "year").collect(), [
        (JAN, 3, D("180.00"), D("100.00"), 60.0, 2 * THIRD, None, None, None)])


def test_seasonality_pools_only_the_chosen_years(facts):
    assert_same_rows(reports.seasonality(facts["fact_orders"], (2019, 2020)).collect(), [
        (1, 1, D("80.00"), 2020, D("80.00")), (4, 2, D("100.00"), 2020, D("100.00"))])
    assert reports.seasonality(facts["fact_orders"], (2019, 2021)).isEmpty()


def test_baskets(facts):
    assert_same_rows(reports.basket_size(facts["fact_orders"]).collect(), [
        (JAN, 1, 100.0, 2.0), (APR, 2, 0.0, 1.0)])


SESSION_REPORTS = {
    "traffic": (reports.traffic_by_period, [
        (JAN, "desktop", 1, 1, 100.0, 80.0), (FEB, "desktop", 1, 0, 0.0, 0.0),
        (FEB, "mobile", 1, 0, 0.0, 0.0), (APR, "mobile", 1, 1, 100.0, 100.0)]),
    "devices": (reports.device_performance, [
        ("desktop", 2, 50.0, D("80.00"), 40.0, 50.0), ("mobile", 2, 50.0, D("100.00"), 50.0, 50.0)]),
    "sources": (reports.marketing_scorecard, [
        ("No UTM", 2, 50.0, 1, 50.0, 50.0, D("100.00"), 50.0),
        ("search", 2, 50.0, 1, 50.0, 0.0, D("80.00"), 40.0)]),
    "campaigns": (lambda s: reports.marketing_scorecard(s, ("traffic_source", "campaign")), [
        ("No UTM", "No UTM", 2, 50.0, 1, 50.0, 50.0, D("100.00"), 50.0),
        ("search", "brand", 2, 50.0, 1, 50.0, 0.0, D("80.00"), 40.0)]),
    "visitors": (lambda s: reports.marketing_scorecard(s, ("visitor_type",)), [
        ("New", 3, 75.0, 2, 2 * THIRD, THIRD, D("180.00"), 60.0),
        ("Repeat", 1, 25.0, 0, 0.0, None, D("0.00"), 0.0)]),
    "landing pages by device": (reports.landing_page_device_mix, [
        ("/home", "desktop", 1, 2, 50.0, 50.0), ("/home", "mobile", 1, 2, 50.0, 50.0),
        ("/lander", "mobile", 1, 1, 100.0, 100.0)]),
    "landing pages": (analyses.landing_page_performance, [
        ("/home", "desktop", 1, 0.0, 100.0), ("/home", "mobile", 1, 100.0, 0.0),
        ("/lander", "mobile", 1, 0.0, 100.0)]),
    "conversion": (analyses.traffic_conversion, [
        (None, None, "mobile", 2, 1, 2, 50.0, 50.0), ("search", "brand", "desktop", 2, 1, 1, 50.0, 40.0)]),
    "repeat": (analyses.repeat_vs_new, [(False, 3, 2, 2 * THIRD), (True, 1, 0, 0.0)]),
}


@pytest.mark.parametrize("name", SESSION_REPORTS)
def test_session_reports_on_the_fact_and_on_its_totals(facts, name):
    report, expected = SESSION_REPORTS[name]
    fact = facts["fact_sessions"]
    assert_same_rows(report(fact).collect(), expected)
    assert_same_rows(report(measures.session_totals(fact)).collect(), expected)
    assert report(fact).schema == report(measures.session_totals(fact)).schema


def test_empty_sessions_count_as_zero(facts):
    none = facts["fact_sessions"].where("false")
    for sessions in (none, measures.session_totals(none)):
        assert reports.summary_kpis(facts["fact_orders"], sessions).first().sessions == 0


def test_products(shop, facts):
    items = facts["fact_order_items"]
    assert_same_rows(reports.product_scorecard(items, shop.products).collect(), [
        (1, "Alpha", 2, D("120.00"), 2 * THIRD, 1, 2 * THIRD, 0.0),
        (2, "Beta", 2, D("60.00"), THIRD, 2, 2 * THIRD, 50.0)])
    assert_same_rows(reports.product_trend(items).collect(), [
        (1, JAN, 1, D("50.00")), (1, APR, 1, D("70.00")),
        (2, JAN, 1, D("30.00")), (2, APR, 1, D("30.00"))])
    assert_same_rows(reports.item_type_mix(items).collect(), [
        (1, "Primary", 2, D("120.00")), (2, "Add-on", 1, D("30.00")), (2, "Primary", 1, D("30.00"))])


def test_equal_revenues_share_a_rank(spark, shop, facts):
    items = facts["fact_order_items"]
    tied = items.unionByName(items.withColumn("product_id", items.product_id + 10))
    ranks = {r.product_id: r.revenue_rank
             for r in reports.product_scorecard(tied, shop.products).collect()}
    assert ranks == {1: 1, 11: 1, 2: 3, 12: 3}


def test_refunds(shop, facts):
    items = facts["fact_order_items"]
    assert_same_rows(reports.refund_scorecard(items, shop.products).collect(), [
        (1, "Alpha", 2, 2, 100.0, D("80.00"), 100.0), (2, "Beta", 2, 0, 0.0, D("0.00"), 0.0)])
    assert_same_rows(reports.refund_rate_by_sale_period(items).collect(), [
        (1, JAN, 1, 1, 100.0), (1, APR, 1, 1, 100.0), (2, JAN, 1, 0, 0.0), (2, APR, 1, 0, 0.0)])
    assert_same_rows(reports.refunds_by_refund_period(facts["fact_refunds"]).collect(), [
        (FEB, 1, 2, D("30.00")), (MAY, 1, 1, D("50.00"))])


def test_untagged_traffic(shop):
    assert_same_rows(reports.untagged_traffic_split(normalize_missing(shop.sessions)).collect(), [
        (None, 1, 50.0), ("https://s.example", 1, 50.0)])


def test_measures(facts):
    assert_same_rows(measures.order_measures(facts["fact_orders"], ["device_type"]).collect(), [
        ("desktop", 1, D("80.00"), D("50.00"), 80.0), ("mobile", 2, D("100.00"), D("50.00"), 50.0)])
    assert_same_rows(measures.product_revenue(facts["fact_order_items"]).collect(), [
        (1, D("120.00")), (2, D("60.00"))])
    assert_same_rows(measures.refund_measures(facts["fact_refunds"], ["product_id"]).collect(), [
        (1, D("80.00"))])


def test_labels(facts):
    assert_same_rows(measures.label_items(facts["fact_order_items"]).collect(), [
        (1, "Primary"), (2, "Add-on"), (3, "Primary"), (4, "Primary")])
    assert_same_rows(measures.label_sessions(facts["fact_sessions"]).collect(), [
        (1, "New", "search", "brand"), (2, "New", "No UTM", "No UTM"),
        (3, "Repeat", "search", "brand"), (4, "New", "No UTM", "No UTM")])
