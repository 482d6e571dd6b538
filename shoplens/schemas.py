"""Table names, column lists and Spark schemas of the six store tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Money is USD with cents, never a float.
MONEY = T.DecimalType(12, 2)
# Sums of money keep the cents and have room for any realistic total.
MONEY_SUM = T.DecimalType(22, 2)

PRODUCTS = "products"
SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "shop_orders"
ITEMS = "order_items"
REFUNDS = "order_item_refunds"
RAW_LINES = "raw_csv_lines"
EXPORT_LINES = "export_lines"

# Store tables in the order they are loaded: parents before children.
STORE_TABLES = (PRODUCTS, SESSIONS, ORDERS, ITEMS, REFUNDS, PAGEVIEWS)

SCHEMAS: dict[str, T.StructType] = {
    PRODUCTS: T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]),
    SESSIONS: T.StructType([
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.BooleanType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]),
    PAGEVIEWS: T.StructType([
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]),
    ORDERS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.LongType()),
        T.StructField("items_purchased", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]),
    ITEMS: T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("is_primary_item", T.BooleanType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]),
    REFUNDS: T.StructType([
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("refund_amount_usd", MONEY),
    ]),
}

# A delivery of export files as text lines.
RAW_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

PRIMARY_KEYS = {
    PRODUCTS: "product_id",
    SESSIONS: "website_session_id",
    PAGEVIEWS: "website_pageview_id",
    ORDERS: "order_id",
    ITEMS: "order_item_id",
    REFUNDS: "order_item_refund_id",
}

# (child table, child column, parent table): the seven declared references.
FOREIGN_KEYS = (
    (ORDERS, "website_session_id", SESSIONS),
    (ORDERS, "primary_product_id", PRODUCTS),
    (ITEMS, "order_id", ORDERS),
    (ITEMS, "product_id", PRODUCTS),
    (REFUNDS, "order_item_id", ITEMS),
    (REFUNDS, "order_id", ORDERS),
    (PAGEVIEWS, "website_session_id", SESSIONS),
)

# The only optional columns; an export may mark them missing with a token.
MARKETING_COLUMNS = ("utm_source", "utm_campaign", "utm_content", "http_referer")

# Texts an export writes for a missing value: the word NULL, a backslash and
# capital N, and the empty string. Matched exactly, case-sensitive.
MISSING_MARKERS = ("NULL", "\\N", "")

# Declared maximum text lengths, in characters.
MAX_LENGTHS = {
    PRODUCTS: {"product_name": 100},
    SESSIONS: {"utm_source": 100, "utm_campaign": 100, "utm_content": 100,
               "device_type": 20, "http_referer": 2048},
    PAGEVIEWS: {"pageview_url": 2048},
}

# Delivered export files are named after the source system's tables; its
# orders table is stored here as shop_orders.
DELIVERY_TABLES = ("products", "website_sessions", "orders", "order_items",
                   "order_item_refunds", "website_pageviews")
DELIVERY_TO_STORE = {
    "products": PRODUCTS,
    "website_sessions": SESSIONS,
    "orders": ORDERS,
    "order_items": ITEMS,
    "order_item_refunds": REFUNDS,
    "website_pageviews": PAGEVIEWS,
}


def columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
