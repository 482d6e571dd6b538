"""Delivered CSV lines: splitting, cast rules, typed rows and the all-or-nothing load."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from shoplens.schemas import SCHEMAS, columns
from shoplens.sources import delivery, loader
from shoplens.sources.store import read_store
from tests.compare import assert_same_rows
from tests.fixture import rows as hand_rows

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
FILES = {"products": "products.csv", "website_sessions": "website_sessions/website_sessions-0.csv",
         "orders": "orders/orders-0.csv", "order_items": "order_items/order_items-0.csv",
         "order_item_refunds": "order_item_refunds/order_item_refunds-0.csv",
         "website_pageviews": "website_pageviews/website_pageviews-0.csv"}
STORE = {"products": "products", "website_sessions": "website_sessions", "orders": "shop_orders",
         "order_items": "order_items", "order_item_refunds": "order_item_refunds",
         "website_pageviews": "website_pageviews"}


def _text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return "1" if v else "0"
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return str(v)


def delivery_lines(data=None, extra=()):
    """The hand shop written as delivered CSV lines (CRLF except pageviews)."""
    data = hand_rows() if data is None else data
    out, line_id = [], 0
    for t, name in FILES.items():
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(columns(STORE[t]))
        for r in data[STORE[t]]:
            w.writerow([_text(v) for v in r])
        end = "" if t == "website_pageviews" else "\r"
        for no, line in enumerate(buf.getvalue().split("\n")[:-1], start=1):
            line_id += 1
            out.append((line_id, name, no, line + end))
    for file_name, no, line in extra:
        line_id += 1
        out.append((line_id, file_name, no, line))
    return out


def test_split_matches_python_csv_reader(spark):
    # Made-up lines covering quoting, empty fields, CR endings and ragged rows.
    texts = ['a,b,c', '"x, y",2,"say ""hi"""', ',,', '', '"",""', 'one\r', '"q,"\r',
             'tail,', ',head', '"a""b""c",d', 'ünï,"cödé",漢字']
    df = spark.createDataFrame([(i, "products.csv", i + 2, t) for i, t in enumerate(texts)],
                               LINE_SCHEMA)
    got = {r.line_no: r.fields for r in delivery.read_raw_csv(df).collect()}
    for i, t in enumerate(texts):
        expected = next(csv.reader([t.rstrip("\r")])) if t.rstrip("\r") else [""]
        assert got[i + 2] == expected, t


def test_header_lines_are_skipped_and_tables_named(spark):
    df = spark.createDataFrame(delivery_lines(), LINE_SCHEMA)
    raw = delivery.read_raw_csv(df)
    assert raw.where(F.col("line_no") == 1).count() == 0
    counts = {r.table_name: r["count"] for r in raw.groupBy("table_name").count().collect()}
    assert counts == {"products": 3, "website_sessions": 4, "orders": 3, "order_items": 4,
                      "order_item_refunds": 3, "website_pageviews": 6}


BAD_LINES = [
    # Made-up faulty lines, one fault each, with the column expected to fail.
    ("orders/orders-0.csv", 90, "7x,2020-01-01 00:00:00,1,10,1,1,1.00,1.00\r", "order_id"),
    ("orders/orders-0.csv", 91, "8,2020-02-30 00:00:00,1,10,1,1,1.00,1.00\r", "created_at"),
    ("orders/orders-0.csv", 92, "9,2020-01-01 00:00:00,1,10,1,2147483648,1.00,1.00\r",
     "items_purchased"),
    ("orders/orders-0.csv", 93, '10,2020-01-01 00:00:00,1,10,1,1,"1,000.00",1.00\r', "price_usd"),
    ("orders/orders-0.csv", 94, "11,2020-01-01 00:00:00,1,10,1,1,12345678901.00,1.00\r",
     "price_usd"),
    ("orders/orders-0.csv", 95, "12,2020-01-01 00:00:00,1,10,1,1,1.005,1.00\r", "price_usd"),
    ("orders/orders-0.csv", 96, "13,2020-01-01 00:00:00,1,10,1,1,1.00\r", None),
    ("order_items/order_items-0.csv", 90, "20,2020-01-01 00:00:00,1,1,yes,1.00,1.00\r",
     "is_primary_item"),
    ("products.csv", 90, "30,2020-01-01 00:00:00,\r", "product_name"),
    ("website_sessions/website_sessions-0.csv", 90,
     "40,2020-01-01 00:00:00,99999999999999999999,0,,,,desktop,\r", "user_id"),
    ("website_pageviews/website_pageviews-0.csv", 90, "50,2020-01-01 00:00:00,,/x",
     "website_session_id"),
    ("website_pageviews/website_pageviews-0.csv", 91, "51,2020-01-01T00:00:00,1,/x",
     "created_at"),
]


def test_cast_failures_name_first_failing_column(spark):
    df = spark.createDataFrame(delivery_lines(extra=[b[:3] for b in BAD_LINES]), LINE_SCHEMA)
    got = {(r.file_name, r.line_no): r.column_name
           for r in delivery.csv_cast_failures(df).collect()}
    assert got == {(f, n): c for f, n, _, c in BAD_LINES}


def test_typed_rows_keep_text_and_normalize_markers(spark):
    extra = [
        ("products.csv", 20, '9,2020-01-01 00:00:00,"Tent, ""Night"" edition"\r'),
        ("products.csv", 21, "10,2020-01-01 00:00:00,NULL\r"),
        ("website_sessions/website_sessions-0.csv", 20,
         "9,2020-01-01 00:00:00,5,true,NULL,\\N,,Mobile ,null\r"),
    ]
    df = spark.createDataFrame(delivery_lines(extra=extra), LINE_SCHEMA)
    names = {r.product_id: r.product_name for r in delivery.csv_products(df).collect()}
    assert names[9] == 'Tent, "Night" edition' and names[10] == "NULL"
    s = {r.website_session_id: r for r in delivery.csv_sessions(df).collect()}[9]
    assert (s.is_repeat_session, s.utm_source, s.utm_campaign, s.utm_content, s.device_type,
            s.http_referer) == (True, None, None, None, "Mobile ", "null")
    pv = delivery.csv_pageviews(df).collect()
    assert all(not r.pageview_url.endswith("\r") for r in pv)


def test_typed_rows_round_trip_the_hand_shop(spark):
    df = spark.createDataFrame(delivery_lines(), LINE_SCHEMA)
    for t, reader in [("products", delivery.csv_products), ("orders", delivery.csv_orders),
                      ("order_items", delivery.csv_order_items),
                      ("order_item_refunds", delivery.csv_refunds),
                      ("website_pageviews", delivery.csv_pageviews),
                      ("website_sessions", delivery.csv_sessions)]:
        typed = reader(df)
        assert typed.schema == SCHEMAS[STORE[t]]
        assert_same_rows(typed.collect(), hand_rows()[STORE[t]])


@pytest.mark.parametrize("folder", ["delivery", "shop delivery"])
def test_delivery_files_read_as_numbered_lines(spark, scratch, folder):
    lines = delivery_lines()
    for _, name, _, _ in lines:
        os.makedirs(os.path.dirname(f"{scratch}/{folder}/{name}"), exist_ok=True)
    by_file: dict[str, list[str]] = {}
    for _, name, no, line in sorted(lines, key=lambda r: (r[1], r[2])):
        by_file.setdefault(name, []).append(line)
    for name, ls in by_file.items():
        with open(f"{scratch}/{folder}/{name}", "w", newline="") as fh:
            fh.write("\n".join(ls) + "\n")
    got = delivery.read_delivery_files(spark, f"{scratch}/{folder}")
    assert_same_rows(got.collect(), [(n, no, line) for _, n, no, line in lines])
    counts = {r.table_name: r.row_count for r in loader.load_delivery_files(
        spark, f"{scratch}/{folder}", f"{scratch}/store").collect()}
    assert counts["website_pageviews"] == 6 and counts["orders"] == 3


def test_line_numbers_span_file_blocks(spark, scratch):
    os.makedirs(f"{scratch}/big/website_pageviews")
    rows = [f"{i},2020-01-01 00:00:00,1,/page-{i}" for i in range(1, 40001)]
    with open(f"{scratch}/big/website_pageviews/part-0.csv", "w") as fh:
        fh.write("website_pageview_id,created_at,website_session_id,pageview_url\n")
        fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = delivery.read_delivery_files(spark, f"{scratch}/big")
        assert got.rdd.getNumPartitions() > 1
        bad = got.where(F.col("line_no") > 1).where(
            F.split("line", ",")[0].cast("int") != F.col("line_no") - 1).count()
        assert bad == 0 and got.count() == 40001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_line_break_after_a_value_does_not_cast(spark):
    """Made up for the test: quoted fields that end in a carriage return or a line feed."""
    head = "order_id,created_at,website_session_id,user_id,primary_product_id,items_purchased,price_usd,cogs_usd"
    good = ["9", "2020-04-11 00:00:00", "5", "12", "1", "1", "5.00", "1.00"]
    lines, want = [(0, FILES["orders"], 1, head), (1, FILES["orders"], 2, ",".join(good))], []
    for k, column in enumerate(head.split(",")):
        for ending in "\r", "\n":
            bad = [*good[:k], f'"{good[k]}{ending}"', *good[k + 1:]]
            lines.append((len(lines), FILES["orders"], len(lines) + 1, ",".join(bad)))
            want.append((len(lines), column))
    delivered = spark.createDataFrame(lines, LINE_SCHEMA)
    failed = delivery.csv_cast_failures(delivered).orderBy("line_no").collect()
    assert [(r.line_no, r.column_name) for r in failed] == want
    assert delivery.csv_orders(delivered).count() == 1
