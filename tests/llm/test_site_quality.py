from __future__ import annotations

import math
from collections import defaultdict

import pytest

from shoplens.llm import site_quality
from tests.llm.texts import ODD, prose

SCHEMA = "doc_id long, text string, host string, path string, quality string"


def test_bad_form_is_found_and_sparse_sites_lean_on_their_host(spark):
    rows, labels = [], []
    for i in range(600):
        good = i % 3 != 0 if i % 2 else i % 10 != 0
        text = prose(i, 60, 2000) if good else prose(i, 60).upper().replace(" ", "!! ")
        rows.append((i, text, f"host{i % 2}", f"path{i % 6}", None))
        labels.append((i, int(good)))
    rows += [(900, prose(900, 60, 2000), "host1", "new", None), (901, prose(901, 60, 2000), "other", "new", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels[:300] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in site_quality.with_quality(docs, marks, ("host", "path")).collect()}
    assert len(got) == len(rows)
    held = labels[300:]
    assert sum((got[i].quality >= 0.5) == bool(good) for i, good in held) >= 0.98 * len(held)
    hosts = {h: sum(g for i, g in labels if i % 2 == h) / 300 for h in (0, 1)}
    # One good document alone says little: its path stays near the host's share.
    assert hosts[1] - 0.05 < got[900].site_share < 0.99


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None, "p", "x") for i, t in enumerate(ODD)]
                                 + [(1, "again", None, None, "x"), (None, None, "h", "p", None)], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int")
    got = site_quality.with_quality(docs, marks, ("host", "path")).collect()
    assert len(got) == len(ODD) + 2 and all(0 <= r.quality <= 1 for r in got)
    assert site_quality.with_quality(docs.limit(0), marks, ("host",)).count() == 0


def test_site_share_is_that_of_the_other_documents(spark):
    """Every share worked out again in plain Python, without the document itself."""
    rows = [(i, prose(i, 60, 2000) if i % 4 else prose(i, 60).upper(), f"host{i % 3 % 2}", f"path{i % 7}", None)
            for i in range(120)] + [(500, prose(500, 60), "alone", "alone", None)]
    marks = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(60)], "doc_id long, quality int")
    got = site_quality.with_quality(spark.createDataFrame(rows, SCHEMA), marks, ("host", "path")).collect()
    good = {r.doc_id: 1 / (1 + math.exp(-r.evidence)) for r in got}

    def sites(depth: int) -> dict:
        found = defaultdict(list)
        for r in got:
            found[(r.host, r.path)[:depth]].append(good[r.doc_id])
        return found

    share, worth = {(): sum(good.values()) / len(good)}, {}
    for depth in (1, 2):
        own, n = sites(depth), len(good)
        above = {k: share[k[:-1]] for k in own}
        mean = sum(above[k] * len(v) for k, v in own.items()) / n
        spread = sum(len(v) * (sum(v) / len(v) - above[k]) ** 2 for k, v in own.items()) / n
        chance = sum(a * (1 - a) for a in above.values()) / n
        worth[depth] = min(max(mean * (1 - mean) / max(spread - chance, 1e-6) - 1, 1.0), 1e4)
        share |= {k: (sum(v) + worth[depth] * above[k]) / (len(v) + worth[depth]) for k, v in own.items()}
    for r in got:
        others = (sum(good.values()) - good[r.doc_id]) / (len(good) - 1)
        for depth in (1, 2):
            own = sites(depth)[(r.host, r.path)[:depth]]
            others = (sum(own) - good[r.doc_id] + worth[depth] * others) / (len(own) - 1 + worth[depth])
        assert r.site_share == pytest.approx(others, rel=1e-6)
        odds = math.exp(r.evidence) * others / (1 - others)
        assert r.quality == pytest.approx(odds / (1 + odds), rel=1e-6)
