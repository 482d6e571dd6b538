"""Distinct buyers and orders of periods, against counting each period's items anew."""

from __future__ import annotations

import datetime as dt
import random

from shoplens.operators import periods
from shoplens.plans import jobs
from tests.conftest import data_dir


def totals(rows):
    return len(rows), len({r.order_id for r in rows}), len({r.user_id for r in rows}), sum(r.gross_revenue_usd for r in rows)


def per_product(rows):
    return {p: totals([r for r in rows if p in (None, r.product_id)]) for p in {None, *(r.product_id for r in rows)} if rows}


def test_every_period_and_any_range_of_days(spark):
    facts = jobs.fact_order_items(spark, data_dir("odd"))
    rows = facts.collect()
    daily = periods.daily_sales(facts).cache()
    got = periods.buyers_in_any_period(daily).collect()
    want = {}
    months = sorted({r.order_date.replace(day=1) for r in rows})
    for i, a in enumerate(months):
        for b in months[i:]:
            want |= {(a, b, p): t for p, t in per_product([r for r in rows if a <= r.order_date.replace(day=1) <= b]).items()}
    assert {tuple(r[:3]): tuple(r[k] for k in (3, 4, 5, 6)) for r in got} == want and len(got) == len(want)
    draw = random.Random(0)
    for _ in range(4):
        a, b = sorted(months[0] + dt.timedelta(draw.randrange(1100)) for _ in range(2))
        found = periods.sales_between(daily, a, b).collect()
        assert {r.product_id: (r.units, r.orders, r.buyers, r.gross_revenue_usd) for r in found} \
            == per_product([r for r in rows if a <= r.order_date <= b])
    daily.unpersist()


def test_nothing_sold(spark):
    facts = jobs.fact_order_items(spark, data_dir("odd")).limit(0)
    assert periods.buyers_in_any_period(periods.daily_sales(facts)).count() == 0
