"""Jobs over a table folder: reruns resume, refusals keep what they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.operators.quality import QualityGateError
from shoplens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_streaming_job_resumes_to_the_same_state(spark):
    path = data_dir("sf0.001")
    first = jobs.streaming_daily_sales(spark, path).collect()
    again = jobs.streaming_daily_sales(spark, path).collect()
    orders = spark.read.parquet(f"{path}/shop_orders.parquet")
    expected = orders.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").cast("decimal(22,2)").alias("gross_revenue_usd")).collect()
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)
