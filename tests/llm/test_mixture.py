from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import jobs, mixture

TARGETS = {"lang": {"en": 0.5, "de": 0.5}, "source": {"a": 0.25, "*": 0.75}}


def test_raked_weights_meet_every_margin():
    tokens = np.array([[900.0, 100.0, 5.0], [50.0, 400.0, 20.0]])
    targets = [np.array([0.5, 0.5]), np.array([0.3, 0.5, 0.2])]
    got = mixture.rake(tokens, targets, trim=1e9) * tokens
    assert np.allclose(got.sum(axis=1) / got.sum(), targets[0], atol=1e-6)
    assert np.allclose(got.sum(axis=0) / got.sum(), targets[1], atol=1e-6)


def test_empty_categories_and_tables():
    tokens = np.array([[10.0, 0.0], [30.0, 0.0]])
    got = mixture.rake(tokens, [np.array([0.5, 0.5]), np.array([0.5, 0.5])]) * tokens
    assert np.allclose(got[:, 0], [20, 20])
    assert (mixture.rake(np.zeros((2, 2)), [np.ones(2) / 2] * 2) == 1).all()


def test_sample_has_the_target_shares(spark):
    rows = [(i, "en" if i % 10 else "de", "a" if i % 3 else "b", "w " * (i % 7 + 1)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    got = mixture.with_mixing(docs, TARGETS, mixture.token_count(F.col("text")))
    assert got.count() == docs.count()
    kept = got.where("mix_keep").withColumn("n", mixture.token_count(F.col("text")))
    total = kept.agg(F.sum("n")).first()[0]
    for column, name, share in ("lang", "de", 0.5), ("source", "a", 0.25):
        assert abs(kept.where(F.col(column) == name).agg(F.sum("n")).first()[0] / total - share) < 0.04


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "en", "a", ""), (3, "xx", "zz", "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    got = mixture.with_mixing(docs, TARGETS, mixture.token_count(F.col("text"))).collect()
    assert len(got) == 4 and all(0 <= r.mix_probability <= 1 and r.mix_keep is not None for r in got)
    assert mixture.with_mixing(docs.limit(0), TARGETS, F.lit(1)).count() == 0


def test_topic_and_tokens(spark):
    topics = {"first": ["aa"], "second": ["b"]}
    docs = spark.createDataFrame([("aa b",), ("aa b b",), ("c",), (None,), ("",)], "text string")
    got = docs.select(mixture.topic_of(F.col("text"), topics), mixture.token_count(F.col("text"))).collect()
    assert [tuple(r) for r in got] == [("first", 2), ("second", 3), ("*", 1), ("*", 0), ("*", 0)]


def test_training_mix_meets_its_shares_from_far_off(spark):
    rows = [(i, "src0" if i % 20 == 0 else f"src{i % 19 + 1}", ("en", "en", "de", "fr", "es")[i % 7 % 5],
             "w " * 20 + ("", "", "", "", "license", "a@b")[i % 11 % 6]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = jobs.mixed(docs).withColumn("n", F.col("mix_weight") * mixture.token_count(F.col("text")))
    total = got.agg(F.sum("n")).first()[0]
    for column in "source", "lang":
        for name, share in jobs.MIX[column].items():
            if name != mixture.OTHER:
                assert abs(got.where(F.col(column) == name).agg(F.sum("n")).first()[0] / total - share) < 1e-6


def test_categories_without_a_target_keep_their_share(spark):
    rows = [(i, "ab"[i // 6 % 2], ("en", "en", "en", "de", "it", None)[i % 6], "w w") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = mixture.with_mixing(docs, TARGETS, mixture.token_count(F.col("text"))).groupBy("lang").agg(
        (F.sum("mix_weight") / 6000).alias("share"), F.sum(F.col("mix_keep").cast("int")).alias("kept")).collect()
    shares = {r.lang: r.share for r in got}
    for lang, share in {"en": 1 / 3, "de": 1 / 3, "it": 1 / 6, None: 1 / 6}.items():
        assert abs(shares[lang] - share) < 1e-6
    assert all(r.kept for r in got)


def test_topics_of_code_and_capitals(spark):
    texts = {"C++ and a + b, diff +++ x": "*", "THE SOFTWARE LICENSE, COPYRIGHT 2020": "licence",
             "ALL RIGHTS RESERVED": "licence", "Call +49 30 1234": "contact", "<EMAIL>": "contact"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", mixture.topic_of(F.col("text"), jobs.TOPICS).alias("topic")).collect()
    assert {r.text: r.topic for r in got} == texts


def test_every_source_has_its_own_share(spark):
    # The higher its number, the more documents a source has.
    rows = [(k * 1000 + i, f"src{k}", "en", "w w") for k in range(20) for i in range(20 + 4 * k)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = {r.source: r.share for r in jobs.mixed(docs).groupBy("source").agg(F.sum("mix_weight").alias("share")).collect()}
    assert max(abs(got[f"src{k}"] / got["src1"] - 1) for k in range(1, 20)) < 1e-6
