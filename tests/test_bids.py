"""The chance of an order: calibrated, better than chance, and blind to a session's own orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import bids, star
from shoplens.sources.store import read_store
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sessions(spark):
    return star.fact_sessions(read_store(spark, data_dir("sf0.01"))).checkpoint()


def test_scores_are_calibrated_and_rank_buyers_higher(sessions):
    scored = sessions.join(bids.order_likelihood(sessions), "website_session_id").toPandas()
    assert len(scored) == sessions.count()
    assert scored.order_probability.between(0, 1).all()
    assert scored.order_probability.mean() == pytest.approx(scored.is_converted.mean(), rel=0.05)
    for _, device in scored.groupby("device_type"):
        if device.is_converted.sum() >= 100:
            assert device.order_probability.mean() == pytest.approx(device.is_converted.mean(), rel=0.2)
    ranks, buyers = scored.order_probability.rank(), scored.is_converted == 1
    n = buyers.sum()
    assert (ranks[buyers].sum() - n * (n + 1) / 2) / (n * (len(scored) - n)) >= 0.55


def test_own_orders_leave_the_score_alone(sessions):
    """Turns the outcome of one half's sessions round: that half keeps its scores."""
    own = F.pmod(F.xxhash64("website_session_id"), F.lit(bids.FOLDS)) == 0
    turned = sessions.withColumn("is_converted", F.when(own, 1 - F.col("is_converted")).otherwise(F.col("is_converted")))
    before, after = (bids.order_likelihood(s).withColumnRenamed("order_probability", name)
                     for s, name in ((sessions, "before"), (turned, "after")))
    moved = sessions.where(own).join(before, "website_session_id").join(after, "website_session_id")
    assert moved.where(F.abs(F.col("before") - F.col("after")) > 2e-6).count() == 0


def test_no_sessions_and_no_buyers(sessions):
    assert bids.order_likelihood(sessions.limit(0)).count() == 0
    idle = bids.order_likelihood(sessions.where("is_converted = 0").limit(50)).toPandas()
    assert len(idle) == 50 and idle.order_probability.between(0, 0.5).all()
