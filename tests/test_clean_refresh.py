"""Faulty rows are set aside round by round, and the star is checked by name."""

from __future__ import annotations

from shoplens.operators import quality
from shoplens.plans import clean_refresh, report_model
from shoplens.schemas import ORDERS
from shoplens.sources.store import read_store
from tests.fixture import changed, hand_store


def test_rows_without_a_key_leave_too(spark, scratch):
    data = changed(ORDERS, 3, order_id=None, items_purchased=0)
    removed = clean_refresh.set_faults_aside(spark, hand_store(spark, data), scratch).collect()
    assert ("shop_orders", None, quality.INVALID_AMOUNTS, 1) in {tuple(r) for r in removed}


def test_report_model_links(spark, scratch):
    shop = hand_store(spark, changed(ORDERS, 2, user_id=99))
    got = report_model.report_model_links(spark, shop, scratch).collect()
    assert {tuple(r) for r in got} == {
        ("dim_date", "fact_orders", "order_date", 3, 0, 2), ("dim_date", "fact_order_items", "order_date", 4, 0, 2),
        ("dim_date", "fact_sessions", "session_date", 4, 0, 4), ("dim_date", "fact_refunds", "refund_date", 3, 0, 3),
        ("dim_product", "fact_order_items", "product_id", 4, 0, 2), ("dim_product", "fact_refunds", "product_id", 3, 0, 1),
        ("dim_user", "fact_orders", "user_id", 3, 1, 2), ("dim_user", "fact_order_items", "user_id", 4, 1, 2),
        ("dim_user", "fact_refunds", "user_id", 3, 0, 2), ("dim_user", "fact_sessions", "user_id", 4, 0, 3)}
