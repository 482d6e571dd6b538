"""The declared table rules, each broken once on the hand-made shop."""

from __future__ import annotations

from shoplens.operators.cleaning import normalize_missing
from shoplens.operators.constraints import (
    check_column_constraints, check_foreign_keys, check_primary_keys,
)
from tests.fixture import changed, hand_store, rows, usd

REQUIRED = {
    "products": "product_id created_at product_name",
    "website_sessions": "website_session_id created_at user_id is_repeat_session device_type",
    "website_pageviews": "website_pageview_id created_at website_session_id pageview_url",
    "shop_orders": "order_id created_at website_session_id user_id primary_product_id "
                   "items_purchased price_usd cogs_usd",
    "order_items": "order_item_id created_at order_id product_id is_primary_item price_usd cogs_usd",
    "order_item_refunds": "order_item_refund_id created_at order_item_id order_id refund_amount_usd",
}
LONGEST = {
    "products": {"product_name": 100},
    "website_sessions": {"utm_source": 100, "utm_campaign": 100, "utm_content": 100,
                         "device_type": 20, "http_referer": 2048},
    "website_pageviews": {"pageview_url": 2048},
}
BELOW_RANGE = {
    "shop_orders": {"items_purchased": 0, "price_usd": usd("-0.01"), "cogs_usd": usd("-0.01")},
    "order_items": {"price_usd": usd("-0.01"), "cogs_usd": usd("-0.01")},
    "order_item_refunds": {"refund_amount_usd": usd("-0.01")},
}


def _with(changes: dict[str, dict[int, dict]]) -> dict[str, list[tuple]]:
    """The hand rows with columns changed, by table and key; one row per table."""
    data = rows()
    for table, by_key in changes.items():
        for key, values in by_key.items():
            new = changed(table, key, **values)[table]
            data[table] = [n if n[0] == key or n[0] is None else old
                           for n, old in zip(new, data[table])]
    return data


def _broken(result) -> dict:
    return {(r.table_name, r.rule): r.violation_count for r in result.collect() if r.violation_count}


def test_all_rules_hold_on_the_shop(spark):
    shop = hand_store(spark)
    found = check_column_constraints(shop).collect()
    assert {(r.table_name, r.rule) for r in found} == {
        *((t, f"not_null:{c}") for t, names in REQUIRED.items() for c in names.split()),
        *((t, f"max_length:{c}") for t, names in LONGEST.items() for c in names),
        *((t, f"{'positive' if c == 'items_purchased' else 'non_negative'}:{c}")
          for t, names in BELOW_RANGE.items() for c in names)}
    assert not _broken(check_column_constraints(shop))
    assert not _broken(check_primary_keys(shop)) and check_primary_keys(shop).count() == 6
    assert not _broken(check_foreign_keys(shop)) and check_foreign_keys(shop).count() == 7


def test_required_values(spark):
    data = _with({t: {1: dict.fromkeys(names.split())} for t, names in REQUIRED.items()})
    assert _broken(check_column_constraints(hand_store(spark, data))) == {
        (t, f"not_null:{c}"): 1 for t, names in REQUIRED.items() for c in names.split()}


def test_lengths_and_ranges(spark):
    at_limit = _with({t: {1: {c: "x" * n for c, n in names.items()}} for t, names in LONGEST.items()})
    assert not _broken(check_column_constraints(hand_store(spark, at_limit)))
    beyond = _with({t: {1: {c: "x" * (n + 1) for c, n in names.items()}} for t, names in LONGEST.items()}
                   | {t: {1: values} for t, values in BELOW_RANGE.items()})
    broken = _broken(check_column_constraints(hand_store(spark, beyond)))
    assert len(broken) == 7 + 6 and set(broken.values()) == {1}


def test_repeated_keys_count_once_each(spark):
    data = {t: [*r, r[0], r[0]] for t, r in rows().items()}
    assert _broken(check_primary_keys(hand_store(spark, data))) == {(t, "primary_key"): 1 for t in REQUIRED}


def test_each_reference(spark):
    data = _with({
        "shop_orders": {2: {"website_session_id": 999}, 3: {"primary_product_id": 999}},
        "order_items": {1: {"order_id": 999}, 2: {"product_id": 999}},
        "order_item_refunds": {1: {"order_item_id": 999}, 2: {"order_id": 999}},
        "website_pageviews": {1: {"website_session_id": 999}},
    })
    assert _broken(check_foreign_keys(hand_store(spark, data))) == {
        ("shop_orders", "foreign_key:website_session_id->website_sessions"): 1,
        ("shop_orders", "foreign_key:primary_product_id->products"): 1,
        ("order_items", "foreign_key:order_id->shop_orders"): 1,
        ("order_items", "foreign_key:product_id->products"): 1,
        ("order_item_refunds", "foreign_key:order_item_id->order_items"): 1,
        ("order_item_refunds", "foreign_key:order_id->shop_orders"): 1,
        ("website_pageviews", "foreign_key:website_session_id->website_sessions"): 1,
    }


def test_missing_markers_become_null(spark):
    data = _with({"website_sessions": {1: {
        "utm_source": "NULL", "utm_campaign": "\\N", "utm_content": "", "http_referer": "null",
        "device_type": "NULL"}}})
    row = normalize_missing(hand_store(spark, data).sessions).where("website_session_id = 1").first()
    assert (row.utm_source, row.utm_campaign, row.utm_content) == (None, None, None)
    assert (row.http_referer, row.device_type) == ("null", "NULL")
