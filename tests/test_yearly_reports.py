"""Yearly and head-to-head reports over small facts, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators import reports
from shoplens.sources import delivery
from shoplens.functions.columns import is_blank

SESSIONS = ("landing_page string, device_type string, session_date date, pageview_count long, "
            "is_bounce int, is_converted int, gross_revenue_usd decimal(22,2)")


def day(year: int, n: int = 1) -> dt.date:
    return dt.date(year, 3, n)


def test_traffic_by_year(spark):
    rows = [("/a", "m", day(2020), 1, 1, 0, Decimal(0))] * 4 + [("/a", "m", day(2022), 2, 0, 1, Decimal(30))] * 2 \
        + [("/a", "m", day(2022), 0, 0, 0, Decimal(0))] * 4 + [("/a", "m", day(2023), 2, 0, 1, Decimal(20))] * 3
    got = reports.traffic_by_year(spark.createDataFrame(rows, SESSIONS)).orderBy("session_year").collect()
    assert [tuple(r) for r in got] == [
        (2020, 4, 0, 0.0, Decimal("0.00"), 0.0, None, None),
        (2022, 6, 2, 100 / 3, Decimal("60.00"), 10.0, 50.0, None),
        (2023, 3, 3, 100.0, Decimal("60.00"), 20.0, -50.0, 100.0)]


def test_refund_rate_by_sale_year(spark):
    items = spark.createDataFrame([(1, day(2021), 1), (1, day(2021), 0), (1, day(2022), 0), (2, day(2021), 1)],
                                  "product_id long, order_date date, is_refunded int")
    products = spark.createDataFrame([(1, "one")], "product_id long, product_name string")
    got = reports.refund_rate_by_sale_year(items, products).orderBy("product_id", "order_year").collect()
    assert [tuple(r) for r in got] == [
        (1, 2021, "one", 2, 1, 50.0), (1, 2022, "one", 1, 0, 0.0), (2, 2021, None, 1, 1, 100.0)]


def test_landing_page_head_to_head(spark):
    zero = Decimal(0)
    rows = [("/home", "m", day(2021, 1), 1, 1, 0, zero), ("/home", "m", day(2021, 1), 2, 0, 1, zero),
            ("/home", "m", day(2021, 2), 1, 1, 0, zero),  # no rival that day
            ("/new", "m", day(2021, 1), 1, 1, 0, zero), ("/new", "m", day(2021, 3), 2, 0, 1, zero),
            ("/new", "d", day(2021, 1), 2, 0, 1, zero),  # /home had no such device
            (None, "m", day(2021, 1), 0, 0, 0, zero)]
    facts = spark.createDataFrame(rows, SESSIONS)
    assert [tuple(r) for r in reports.landing_page_head_to_head(facts).collect()] == [
        ("/new", "m", 1, 1, 100.0, 0.0, 2, 50.0, 50.0)]
    assert [tuple(r) for r in reports.landing_page_head_to_head(facts, "/new").collect()] == [
        ("/home", "m", 1, 2, 50.0, 50.0, 1, 100.0, 0.0)]


def test_long_quoted_fields_and_line_ends(spark):
    referer = 'https://x.example/?q=a,b"c"' + "y" * 5000
    quoted = '"' + referer.replace('"', '""') + '"'
    lines = spark.createDataFrame([(f"1,{quoted},end\r\r",)], "line string")
    assert lines.select(delivery.split_fields(lines.line)).first()[0] == ["1", referer, "end\r"]
    blanks = spark.createDataFrame([("",), ("  ",), ("\n",), (" \r",), ("\t",), (None,)], "s string")
    assert [r[0] for r in blanks.select(is_blank("s")).collect()] == [True, True, False, False, False, False]
