"""One corruption per check: it moves exactly its own check, the others stay at 0."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.operators import quality
from shoplens.schemas import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SESSIONS
from tests.fixture import changed, hand_store, ts, without

CASES = [
    ("order user differs", changed(ORDERS, 1, user_id=99), {quality.ORDER_LINKS: 1}),
    ("order without session", changed(ORDERS, 2, website_session_id=99),
     {quality.ORDER_LINKS: 1}),
    ("item without product", changed(ITEMS, 2, product_id=99), {quality.ITEM_LINKS: 1}),
    ("pageview before session", changed(PAGEVIEWS, 3, created_at=ts("2020-02-01 08:59:59")),
     {quality.PAGEVIEW_LINKS: 1}),
    ("order before session", changed(ORDERS, 2, created_at=ts("2020-04-10 11:59:59")),
     {quality.ORDER_BEFORE_SESSION: 1}),
    ("refund names another order", changed(REFUNDS, 3, order_id=2), {quality.REFUND_LINKS: 1}),
    ("refunds above price", changed(REFUNDS, 2, refund_amount_usd=Decimal("30.01")),
     {quality.OVER_REFUND: 1}),
    ("refunds equal to price", changed(REFUNDS, 2, refund_amount_usd=Decimal("30.00")), {}),
    ("second primary item", changed(ITEMS, 2, is_primary_item=True),
     {quality.ORDER_ITEM_TOTALS: 1}),
    ("order without items", without(ITEMS, 3), {quality.ORDER_ITEM_TOTALS: 1}),
    ("negative item cost", changed(ITEMS, 3, cogs_usd=Decimal("-1.00")),
     {quality.ORDER_ITEM_TOTALS: 1, quality.INVALID_AMOUNTS: 1}),
    ("marker left in UTM", changed(SESSIONS, 2, utm_source="NULL", utm_campaign="NULL"),
     {quality.UNNORMALIZED_MARKETING: 1}),
    ("blank product name", changed(PRODUCTS, 3, product_name="  "),
     {quality.BLANK_DESCRIPTIONS: 1}),
    ("tab is not blank", changed(PRODUCTS, 3, product_name="\t"), {}),
]


@pytest.mark.parametrize("label,data,expected", CASES, ids=[c[0] for c in CASES])
def test_corruption_moves_only_its_check(spark, label, data, expected):
    report = {r.check_name: r.issue_count
              for r in quality.quality_report(hand_store(spark, data)).collect()}
    assert len(report) == 10
    assert {k: v for k, v in report.items() if v} == expected


def test_gate_raises_with_failing_rows(spark):
    report = quality.quality_report(hand_store(spark, changed(ORDERS, 1, user_id=99)))
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_quality_gate(report)
    assert [r.check_name for r in err.value.failures] == [quality.ORDER_LINKS]
