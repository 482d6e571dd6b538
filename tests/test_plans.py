"""Plan shape: built-in expressions only, no cross products, pushdown and pruning."""

from __future__ import annotations

import datetime as dt

import pytest
from shoplens.plans import jobs
from shoplens.sources.store import read_store
from tests.conftest import data_dir

SAMPLE = ["fact_orders", "fact_sessions", "fact_order_items", "cross_sell_pairs",
          "product_performance", "summary_kpis", "device_performance", "dq_order_links",
          "check_foreign_keys", "revenue_reconciliation", "landing_page_device_mix",
          "approx_page_reach", "csv_cast_failures", "page_popularity"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SAMPLE)
def test_no_python_udf_and_no_cross_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark):
    df = jobs.repeat_vs_new(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "website_pageviews" not in plan or "pageview_url" not in plan.split(
        "website_pageviews")[1].split("ReadSchema")[1].split("\n")[0]
