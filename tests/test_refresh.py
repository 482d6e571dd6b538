"""Refresh chains: the star and the reports are published whole, and the end-to-end
chain stops at the first failing stage."""

from __future__ import annotations

from shoplens.operators import reports, star
from shoplens.plans import refresh
from tests.fixture import hand_store


def _status(df) -> dict:
    return {r.stage: r.status for r in df.collect()}


def test_refresh_reports_replaces_on_rerun(spark, scratch):
    shop = hand_store(spark)
    first = {r.output_name: r.row_count for r in refresh.refresh_reports(
        spark, shop, f"{scratch}/star", f"{scratch}/reports").collect()}
    second = {r.output_name: r.row_count for r in refresh.refresh_reports(
        spark, shop, f"{scratch}/star", f"{scratch}/reports").collect()}
    assert first == second and len(first) == 28
    assert spark.table("top_users").count() == first["top_users"]
