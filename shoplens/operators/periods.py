"""Exact distinct buyers and orders for any period, from daily totals.

Distinct counts of days can't be added up, since a buyer may come on several of them. So buyers are
counted by day and by their previous day of buying: in any range of days, each of them has
exactly one purchase whose previous one lies before the range. These counts can be added up:

    buyers from a to b = sum of buyers where previous_date < a <= order_date <= b

An order has one date, so its counts per day add up as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import money_sum, month_start


def daily_sales(items: DataFrame) -> DataFrame:
    """Totals per product and day from the item fact, and for all products together (``product_id`` null).

    ``previous_date`` is null on the rows with ``units``, ``orders`` and ``gross_revenue_usd``, and on first-time buyers.
    """
    rows = items.select(F.explode(F.array(F.lit(None).cast("long"), "product_id")).alias("product_id"),
                        "order_date", "user_id", "order_id", "gross_revenue_usd")
    sales = rows.groupBy("product_id", "order_date").agg(
        F.count("*").alias("units"), F.count_distinct("order_id").alias("orders"),
        money_sum("gross_revenue_usd").alias("gross_revenue_usd"))
    before = F.lag("order_date").over(Window.partitionBy("product_id", "user_id").orderBy("order_date"))
    buyers = (rows.select("product_id", "user_id", "order_date").distinct().withColumn("previous_date", before)
              .groupBy("product_id", "order_date", "previous_date").agg(F.count("*").alias("buyers")))
    return (sales.unionByName(buyers, allowMissingColumns=True)
            .groupBy("product_id", "order_date", "previous_date").agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("units", "orders", "buyers")],
                F.coalesce(money_sum("gross_revenue_usd"), F.lit(0)).cast("decimal(22,2)").alias("gross_revenue_usd")))


SUMS = ("units", "orders", "buyers", "gross_revenue_usd")


def _summed(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in SUMS])


def sales_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Exact totals per product, and of all products, from day ``first`` to day ``last``."""
    new = F.coalesce(F.col("previous_date") < first, F.lit(True))
    return _summed(daily.where(F.col("order_date").between(first, last) & new), "product_id").where("units > 0")


def buyers_in_any_period(daily: DataFrame) -> DataFrame:
    """Exact totals for every period from one month with sales to another, per product and of all products.

    Only monthly totals meet the periods, so the work after them doesn't grow with the sales.
    """
    monthly = _summed(daily.withColumns({"month": month_start("order_date"), "previous": month_start("previous_date")})
                      .where("previous is null or previous < month"), "product_id", "month", "previous")
    months = F.array(*[F.lit(r.month) for r in monthly.select("month").distinct().collect()]).cast("array<date>")
    starts = F.filter(months, lambda m: (m <= F.col("month")) & F.coalesce(m > F.col("previous"), F.lit(True)))
    from_month = _summed(monthly.withColumn("from_month", F.explode(starts)), "product_id", "from_month", "month")
    ends = F.filter(months, lambda m: m >= F.col("month"))
    return (_summed(from_month.withColumn("to_month", F.explode(ends)), "from_month", "to_month", "product_id")
            .where("units > 0")
            .select("from_month", "to_month", "product_id", "units", "orders", "buyers", "gross_revenue_usd"))
