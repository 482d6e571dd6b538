"""The spread join gives the same rows as a plain join, hot keys included."""

from __future__ import annotations

import pytest

from shoplens.functions import joins
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("share", [1, 3, 1000])
def test_spread_join_equals_plain_join(spark, monkeypatch, how, share):
    # Key 1 is hot, key 4 has no parent, one child row has no key.
    monkeypatch.setattr(joins, "HOT_SHARE", share)
    child = spark.createDataFrame(
        [(1, "a")] * 5 + [(1, "z"), (2, "b"), (2, "c"), (3, "d"), (4, "orphan"), (None, "nokey")],
        "k long, v string")
    parent = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3"), (5, "unused")],
                                   "k long, p string")
    got = joins.join_spread(child, parent, "k", how)
    assert_same_rows(got.select("k", "v", "p").collect(),
                     child.join(parent, "k", how).select("k", "v", "p").collect())
