"""Reports on buyers and visitors over time, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators import buyers, outlook, star
from shoplens.schemas import ORDERS
from tests.compare import assert_same_rows
from tests.fixture import changed, hand_store

JAN, APR = dt.date(2020, 1, 1), dt.date(2020, 4, 1)


def test_buyer_retention(spark):
    orders = star.fact_orders(hand_store(spark, changed(ORDERS, 3, user_id=10)))
    assert_same_rows(buyers.buyer_retention(orders).collect(), [
        (JAN, 0, 1, 1, 100.0, 1, Decimal("50.00")), (JAN, 3, 1, 1, 100.0, 1, Decimal("20.00")),
        (APR, 0, 1, 1, 100.0, 1, Decimal("30.00"))])


def test_retention_counts_buyers_not_orders(spark):
    day = dt.date
    orders = [(1, day(2020, 1, 5)), (1, day(2020, 1, 9)), (2, day(2020, 1, 31)), (2, day(2021, 2, 1)), (2, day(2021, 2, 2))]
    facts = spark.createDataFrame([(*o, Decimal(1)) for o in orders],
                                  "user_id long, order_date date, net_revenue_usd decimal(22,2)")
    assert_same_rows(buyers.buyer_retention(facts).collect(), [
        (JAN, 0, 2, 2, 100.0, 3, Decimal("3.00")), (JAN, 13, 2, 1, 50.0, 2, Decimal("2.00"))])


def test_first_touch_revenue(spark):
    data = changed(ORDERS, 3, user_id=10)
    data[ORDERS] = [(*o[:3], 99, *o[4:]) if o[0] == 2 else o for o in data[ORDERS]]  # a buyer without sessions
    shop = hand_store(spark, data)
    assert_same_rows(buyers.first_touch_revenue(star.fact_orders(shop), shop.sessions).collect(), [
        ("search", "search", 1, Decimal("80.00")), ("search", "No UTM", 1, Decimal("70.00")),
        (None, "No UTM", 1, Decimal("30.00"))])


def test_checkout_funnel(spark):
    sessions = spark.createDataFrame([(1, "m"), (2, "m"), (3, "m"), (4, "m"), (5, "d")],
                                     "website_session_id long, device_type string")
    views = [(1, "/cart"), (1, "/p/a"), (1, "/products?page=2"), (1, "/cart"), (2, "/p/b"), (2, "/cart"),
             (3, "/products"), (3, "/cart"), (5, "/products2"), (99, "/products"), (None, "/products"), (4, None)]
    pageviews = spark.createDataFrame(views, "website_session_id long, pageview_url string")
    got = buyers.checkout_funnel(sessions, pageviews, ("/products", "/p/", "/cart"))
    assert_same_rows(got.collect(), [
        ("m", 1, "/products", 2, 50.0), ("m", 2, "/p/", 1, 50.0), ("m", 3, "/cart", 1, 100.0),
        ("d", 1, "/products", 0, 0.0), ("d", 2, "/p/", 0, None), ("d", 3, "/cart", 0, None)])


def test_refund_maturity(spark):
    shop = hand_store(spark)
    got = outlook.refund_maturity(star.fact_order_items(shop), star.fact_refunds(shop)).collect()
    jan, apr, none = Decimal("80.00"), Decimal("100.00"), Decimal("0.00")
    assert_same_rows(got, [
        (JAN, 0, jan, none, none, 0.0), (JAN, 1, jan, Decimal("30.00"), Decimal("30.00"), 37.5),
        *[(JAN, k, jan, none, Decimal("30.00"), 37.5) for k in (2, 3, 4)],
        (APR, 0, apr, none, none, 0.0), (APR, 1, apr, Decimal("50.00"), Decimal("50.00"), 50.0)])


def test_refund_maturity_without_refunds(spark):
    shop = hand_store(spark)
    shop = shop.replace(refunds=shop.refunds.limit(0))
    got = outlook.refund_maturity(star.fact_order_items(shop), star.fact_refunds(shop)).collect()
    assert sorted((r.sale_month, r.months_later, r.refunded_pct) for r in got) == [(JAN, 0, 0.0), (APR, 0, 0.0)]


def sales(spark, units: dict[dt.date, int], product: int = 1):
    rows = [(product, day) for day, n in units.items() for _ in range(n)]
    return spark.createDataFrame(rows, "product_id long, order_date date")


def test_forecast_repeats_steady_seasons(spark):
    year = [2, 2, 2, 3, 2, 2, 2, 2, 2, 2, 4, 6]
    sold = sales(spark, {dt.date(y, m + 1, 28 if m < 11 else 31): n for y in (2020, 2021, 2022) for m, n in enumerate(year)})
    products = spark.createDataFrame([(1, "one")], "product_id long, product_name string")
    got = outlook.demand_forecast(sold, products).orderBy("month").collect()
    assert [r.month for r in got] == [dt.date(2023, m, 1) for m in range(1, 13)]
    assert all(abs(r.forecast_units - n) < 1e-6 for r, n in zip(got, year))
    assert [r.units_year_before for r in got] == year
    assert [r.is_peak for r in got] == [False] * 11 + [True]


def test_forecast_of_a_young_product_is_its_average(spark):
    sold = sales(spark, {dt.date(2022, 1, 3): 2, dt.date(2022, 2, 3): 4, dt.date(2022, 4, 2): 9})  # April isn't over
    products = spark.createDataFrame([], "product_id long, product_name string")
    got = outlook.demand_forecast(sold, products, horizon=2).orderBy("month").collect()
    assert [tuple(r) for r in got] == [(1, None, dt.date(2022, 4, 1), 2.0, None, True),
                                       (1, None, dt.date(2022, 5, 1), 2.0, None, False)]
