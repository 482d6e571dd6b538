from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_model as lm
from tests.llm.texts import ODD, prose


def tokens_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + ["\n"]


def plain(rows: list[tuple]) -> dict[int, tuple]:
    """The automaton as dictionaries, walked token by token."""
    texts = {i: tokens_of(t) for i, t, _ in rows}
    train = [texts[i] for i, _, learn in rows if learn]
    word = Counter(w for t in train for w in t)
    pair = Counter(p for t in train for p in zip(["\n", *t], t))
    total, times = sum(word.values()), Counter(word.values())
    discount = times[1] / (times[1] + 2 * times[2]) if times[1] else 0.5

    def step(v, w, weight, own):
        seen, state = word[w] - own, word[v] - own
        root = (seen - discount if seen > 0 else discount) / total
        return math.log10(weight * (pair[v, w] - own) / state + (1 - weight) * root if state > 0 else root)

    def kind(v, own):
        return sum(word[v] - own >= edge for edge in lm.SEEN)

    weights = {}
    for k in range(len(lm.SEEN) + 1):
        fits = [sum(step(v, w, x, 1) for t in train for v, w in zip(["\n", *t], t) if kind(v, 1) == k)
                for x in lm.WEIGHTS]
        weights[k] = lm.WEIGHTS[fits.index(max(fits))]
    return {i: (len(t), sum(word[w] > 0 for w in t), total,
                sum(math.log10((word[w] + 1) / (total + len(word) + 1)) for w in t),
                sum(step(v, w, weights[kind(v, 0)], 0) for v, w in zip(["\n", *t], t)))
            for i, t in texts.items()}


@pytest.mark.parametrize("block", [16 << 20, 4000])
def test_scores_match_a_walk_word_by_word(spark, monkeypatch, block):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block)
    texts = [*ODD, *(prose(k % 30, 80, 60) + f" own{k}" for k in range(60))]
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in lm.scored(docs, F.col("learn")).collect()}
    expected = plain(rows)
    assert len(got) == len(rows)
    for i, (n, known, total, base, score) in expected.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, n, known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_nothing_to_learn_from_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = lm.scored(docs, F.lit(None).cast("boolean")).collect()
    assert [r.n_known for r in got] == [0, 0, 0] and all(r.held_out for r in got)
    assert lm.scored(docs.limit(0), F.lit(True)).count() == 0
