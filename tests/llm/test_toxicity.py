"""The insults below are made up for the tests."""

from __future__ import annotations

import random
import numpy as np

from pyspark.sql import functions as F

from shoplens.llm import toxicity
from tests.llm.texts import ODD, prose

INSULTS = ["blorkhead", "snivelwit", "grumblefool"]


def labelled(count: int) -> tuple[list, list]:
    draw = random.Random(4)
    docs, labels = [], []
    for i in range(count):
        words = prose(i, draw.randrange(5, 200), 3000).split()
        if toxic := int(i % 5 == 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "s", "!"]))
        docs.append((i, " ".join(words), "en"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = labelled(700)
    frame = spark.createDataFrame(docs + [(1000 + i, t, None) for i, t in enumerate(ODD)],
                                  "doc_id long, text string, label string")
    marks = spark.createDataFrame(labels + [(None, 1), (3000, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(frame, marks.where("doc_id < 500 or doc_id is null"))
    got = {r.doc_id: r.score for r in frame.select(
        "doc_id", toxicity.toxicity(F.col("text"), model, spark).alias("score")).collect()}
    held = [(got[i], toxic) for i, toxic in labels if i >= 500]
    assert sum((score >= 0.5) == toxic for score, toxic in held) >= 0.97 * len(held)
    assert all(0 <= s <= 1 for s in got.values())
    assert all(got[1000 + i] < 0.5 for i in range(len(ODD)))


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, high in ([(1, 0)], False), ([(1, 1)], True), ([], False), ([(1, None)], False):
        marks = spark.createDataFrame(rows, "doc_id long, toxic int")
        model = toxicity.train_toxicity(docs, marks)
        assert (toxicity.score_of("a b", model) > 0.5) == high
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), model, spark)).count() == 0


def test_length_alone_is_not_toxic(spark):
    docs, labels = labelled(700)
    model = toxicity.train_toxicity(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                                    spark.createDataFrame(labels, "doc_id long, toxic int"))
    calm = " ".join(text for (_, text, _), (_, toxic) in zip(docs, labels) if not toxic)
    long = "\n".join([calm] * (3_000_000 // len(calm) + 1))
    draw = random.Random(9)
    noise = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz  ", k=300_000))
    assert toxicity.score_of(long, model) < 0.5 and toxicity.score_of(noise, model) < 0.5
    for k in 0, len(long) // 2, len(long):
        assert toxicity.score_of(f"{long[:k]} you {INSULTS[0]}! {long[k:]}", model) >= 0.7


def test_passages_match_counting_by_hand():
    words = [b"abcde", b"bcdef", b"abcdef", b"zzzzz"]
    weigh = {g: w for g, w in zip(words, (1.0, 2.0, 4.0, 8.0))}
    number = lambda g: int.from_bytes(g, "little") + (len(g) << 56)
    grams = sorted(weigh, key=number)
    model = toxicity.ToxicityModel(np.array([*map(number, grams)], np.uint64),
                                   np.array([weigh[g] for g in grams]), 0.0)
    draw = random.Random(2)
    for size in 0, 50, 3000, 9000, 300_000:
        text = "".join(draw.choices(["abcdef", "zzzzz", "abcde-", "x" * 40, "é"], [1, 1, 1, 300, 300], k=size // 20))
        whole = toxicity._prepared(text)
        passages = {}
        for g, w in weigh.items():
            for k in range(len(whole)):
                if whole.startswith(g, k):
                    for p in {k // toxicity.HALF, max(k // toxicity.HALF - 1, 0)}:
                        passages.setdefault(p, {})[g] = w
        want = max((sum(p.values()) for p in passages.values()), default=0.0)
        assert toxicity.worst_passage(text, model, toxicity._sieve(model.grams))[0] == want
