"""Successions of pages and traffic sources against walking every session and user by hand."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shoplens.operators import paths
from shoplens.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("parts", [3, 1024])
def test_page_flow_matches_walking_each_session(spark, monkeypatch, parts):
    monkeypatch.setattr(paths, "PARTS", parts)
    table = jobs.read_store(spark, data_dir("odd")).pageviews
    views, flow = defaultdict(list), Counter()
    for r in {tuple(r) for r in table.collect()}:
        views[r[2]].append((r[0], r[3].split("?")[0]))
    for own in views.values():
        pages = [page for _, page in sorted(own)]
        flow.update(zip(pages, [*pages[1:], None]))
    of_page = Counter()
    for (page, _), n in flow.items():
        of_page[page] += n
    got = paths.page_flow(table).collect()
    assert {(r.page, r.next_page): r.views for r in got} == flow and len(got) == len(flow)
    assert all(r.view_pct == pytest.approx(100 * r.views / of_page[r.page]) for r in got)
    assert paths.page_flow(table.limit(0)).count() == 0


def by_hand(visits):
    """Steps between states, and the chance to order by following them many times over."""
    users, steps = defaultdict(list), defaultdict(Counter)
    for user, at, session, source, ordered in visits:
        users[user].append((at, session, source, ordered))
    for own in users.values():
        state = "<start>"
        for _, _, source, ordered in sorted(own):
            steps[state][source] += 1
            state = source
            if ordered:
                steps[state]["<order>"] += 1
                state = "<start>"
        if state != "<start>":
            steps[state]["<none>"] += 1

    def chance(without=None):
        p = dict.fromkeys(steps, 0.0)
        for _ in range(3000):
            p = {s: sum(n * (1.0 if t == "<order>" else 0.0 if t == without else p.get(t, 0.0)) for t, n in to.items())
                 / sum(to.values()) for s, to in steps.items()}
        return p["<start>"]

    whole = chance()
    return {s: whole and 1 - chance(s) / whole for s in steps if s != "<start>"}


def test_channel_dependence_matches_following_the_chain(spark):
    facts = jobs.fact_sessions(spark, data_dir("odd"))
    visits = paths.with_session_labels(facts).select(
        "user_id", "created_at", "website_session_id", "traffic_source", "is_converted").collect()
    want, got = by_hand(visits), paths.channel_dependence(facts).collect()
    assert {r.traffic_source: r.removal_effect for r in got} == pytest.approx(want, abs=1e-9)
    assert {r.traffic_source: r.sessions for r in got} == Counter(v.traffic_source for v in visits)
    assert sum(r.credit_pct for r in got) == pytest.approx(100)
    none = paths.channel_dependence(facts.where("is_converted = 0")).collect()
    assert none and all(r.removal_effect is None and r.credit_pct is None for r in none)
    assert paths.channel_dependence(facts.limit(0)).count() == 0


def test_successions_of_one_busy_key(spark):
    draw = random.Random(1)
    rows = [(7, k, draw.choice("abc")) for k in draw.sample(range(10_000), 2000)]
    order = [v for _, _, v in sorted(rows)]
    frame = spark.createDataFrame(rows, "key long, at long, v string").repartition(6)
    got = paths.successions(frame, "key", ["at"], frame["at"], frame["v"]).collect()
    assert {(r.value, r.next): r.times for r in got} == Counter(zip(order, [*order[1:], None]))
