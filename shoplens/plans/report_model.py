"""The report model's relationships, checked as a report client sees the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import refresh
from shoplens.sources.store import Store

# Dimension, its key, and the fact columns that refer to it.
RELATIONSHIPS = (
    ("dim_date", "calendar_date", (("fact_orders", "order_date"), ("fact_order_items", "order_date"),
                                   ("fact_sessions", "session_date"), ("fact_refunds", "refund_date"))),
    ("dim_product", "product_id", (("fact_order_items", "product_id"), ("fact_refunds", "product_id"))),
    ("dim_user", "user_id", (("fact_orders", "user_id"), ("fact_order_items", "user_id"),
                             ("fact_refunds", "user_id"), ("fact_sessions", "user_id"))),
)


def relationship(dimension: DataFrame, key: str, fact: DataFrame, column: str) -> DataFrame:
    """One row: all rows of the fact, those without a dimension row, and the dimension rows in use.

    Both sides are counted per value first, so a value that many rows share is one row
    in the join. Null matches null.
    """
    members = dimension.groupBy(F.col(key).alias("member")).agg(F.count("*").alias("members"))
    rows = fact.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    total = (rows.join(members, F.col("value").eqNullSafe(F.col("member")), "left")
             .agg(F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("members").isNull(), F.col("n"))).alias("unmatched_rows"),
                  F.sum("members").alias("used_members")))
    return total.fillna(0)


def report_model_links(spark: SparkSession, store: Store, target: str) -> DataFrame:
    """Publish the star under ``target`` and check its ten relationships from another session.

    The other session knows the tables by their names alone, as a report client does.
    """
    refresh.register_star(spark, store, target)
    client = spark.newSession()
    links = reduce(DataFrame.unionByName, [
        relationship(client.table(dimension), key, client.table(fact), column)
        .select(F.lit(dimension).alias("dimension_name"), F.lit(fact).alias("fact_name"),
                F.lit(column).alias("fact_column"), "fact_rows", "unmatched_rows", "used_members")
        for dimension, key, facts in RELATIONSHIPS for fact, column in facts])
    return spark.createDataFrame(links.collect(), links.schema)  # ten rows
