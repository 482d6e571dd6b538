"""A hand-made shop small enough to know every answer.

Three products, four sessions, six pageviews, three orders, four items and
three refunds, chosen so that each business rule changes a result: the
landing page is the lowest id, not the earliest view; refunds sit on two
clocks; an item's date is its order's; a session without pageviews is not a
bounce; and months without orders are skipped.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplens.schemas import ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SCHEMAS, SESSIONS
from shoplens.sources.store import Store


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def usd(s: str) -> Decimal:
    return Decimal(s)


def rows() -> dict[str, list[tuple]]:
    return {
        PRODUCTS: [
            (1, ts("2020-01-01 00:00:00"), "Alpha"),
            (2, ts("2020-01-01 00:00:00"), "Beta"),
            (3, ts("2020-01-01 00:00:00"), "Gamma"),
        ],
        SESSIONS: [
            (1, ts("2020-01-31 23:50:00"), 10, False, "search", "brand", "ad1", "desktop",
             "https://s.example"),
            (2, ts("2020-02-01 09:00:00"), 11, False, None, None, None, "mobile", None),
            (3, ts("2020-02-02 10:00:00"), 10, True, "search", "brand", "ad1", "desktop",
             "https://s.example"),
            (4, ts("2020-04-10 12:00:00"), 12, False, None, None, None, "mobile",
             "https://s.example"),
        ],
        PAGEVIEWS: [
            (1, ts("2020-01-31 23:55:00"), 1, "/home"),
            (2, ts("2020-01-31 23:50:00"), 1, "/cart"),
            (3, ts("2020-02-01 09:00:00"), 2, "/home"),
            (4, ts("2020-04-10 12:00:00"), 4, "/lander"),
            (5, ts("2020-04-10 12:01:00"), 4, "/cart"),
            (6, ts("2020-04-10 12:02:00"), 4, "/cart"),
        ],
        ORDERS: [
            (1, ts("2020-01-31 23:59:59"), 1, 10, 1, 2, usd("80.00"), usd("30.00")),
            (2, ts("2020-04-10 12:05:00"), 4, 12, 2, 1, usd("30.00"), usd("10.00")),
            (3, ts("2020-04-10 12:10:00"), 4, 12, 1, 1, usd("70.00"), usd("20.00")),
        ],
        ITEMS: [
            (1, ts("2020-01-31 23:59:59"), 1, 1, True, usd("50.00"), usd("20.00")),
            (2, ts("2020-02-01 00:00:01"), 1, 2, False, usd("30.00"), usd("10.00")),
            (3, ts("2020-04-10 12:05:00"), 2, 2, True, usd("30.00"), usd("10.00")),
            (4, ts("2020-04-10 12:10:00"), 3, 1, True, usd("70.00"), usd("20.00")),
        ],
        REFUNDS: [
            (1, ts("2020-02-05 08:00:00"), 1, 1, usd("20.00")),
            (2, ts("2020-02-20 08:00:00"), 1, 1, usd("10.00")),
            (3, ts("2020-05-01 08:00:00"), 4, 3, usd("50.00")),
        ],
    }


def hand_store(spark: SparkSession, data: dict[str, list[tuple]] | None = None) -> Store:
    data = rows() if data is None else data
    frames = {t: spark.createDataFrame(data[t], SCHEMAS[t]) for t in data}
    return Store(products=frames[PRODUCTS], sessions=frames[SESSIONS],
                 pageviews=frames[PAGEVIEWS], orders=frames[ORDERS], items=frames[ITEMS],
                 refunds=frames[REFUNDS])


def changed(table: str, key: int, **values) -> dict[str, list[tuple]]:
    """The hand rows with one row's columns changed (key is the first column)."""
    data = rows()
    names = [f.name for f in SCHEMAS[table].fields]
    out = []
    for r in data[table]:
        if r[0] == key:
            r = tuple(values.get(n, v) for n, v in zip(names, r))
        out.append(r)
    data[table] = out
    return data


def without(table: str, key: int) -> dict[str, list[tuple]]:
    data = rows()
    data[table] = [r for r in data[table] if r[0] != key]
    return data
