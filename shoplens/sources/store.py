"""The six store tables as one value.

A ``Store`` holds one DataFrame per table. Operators take the tables they need
from it, so the same code runs on tables read from Parquet, on a freshly
parsed delivery, or on small frames built in a test.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import (
    ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS, SCHEMAS, SESSIONS, STORE_TABLES,
)


class Store(NamedTuple):
    products: DataFrame
    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    items: DataFrame
    refunds: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTR[name])

    def tables(self) -> dict[str, DataFrame]:
        """Store tables by their table name, parents first."""
        return {name: self.table(name) for name in STORE_TABLES}

    def replace(self, **changes: DataFrame) -> Store:
        return self._replace(**changes)


_ATTR = {
    PRODUCTS: "products",
    SESSIONS: "sessions",
    PAGEVIEWS: "pageviews",
    ORDERS: "orders",
    ITEMS: "items",
    REFUNDS: "refunds",
}


def store_of(tables: dict[str, DataFrame]) -> Store:
    """A store from its six tables by table name."""
    return Store(**{_ATTR[name]: df for name, df in tables.items()})


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their types.

    Extra columns are dropped, so a wider source table still yields the
    declared shape, and Parquet reads only the declared columns.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS[table].fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one store table stored as ``<path>/<table>.parquet`` with its declared schema.

    Giving the schema spares Spark from opening file footers to infer it,
    which matters when a table is many files; columns are matched by name.
    """
    return conform(spark.read.schema(SCHEMAS[table])
                   .parquet(f"{path.rstrip('/')}/{table}.parquet"), table)


def read_store(spark: SparkSession, path: str) -> Store:
    """Read the six store tables from a folder holding ``<table>.parquet`` each."""
    return Store(**{_ATTR[t]: read_table(spark, path, t) for t in STORE_TABLES})


def empty_store(spark: SparkSession) -> Store:
    return Store(**{_ATTR[t]: spark.createDataFrame([], SCHEMAS[t]) for t in STORE_TABLES})
