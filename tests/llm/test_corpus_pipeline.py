"""The stages over small tables; insults and personal data are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import ODD, prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def save(spark, folder, docs):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40, 3000))], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_acts_and_clean_documents_stay(spark, scratch):
    docs = [(i, prose(i, 120, 3000) + (" you blorkhead" if i % 4 == 0 else ""), "en", "s", 5) for i in range(200)]
    docs += [(300, prose(1, 120, 3000), "en", "s", 5), (301, prose(900, 60, 3000) + " " + prose(301, 50, 3000), "en", "s", 5),
             (302, prose(302, 120, 3000) + " ana@mail.example.org", "en", "s", 5)]
    docs += [(400 + i, t, None, None, None) for i, t in enumerate(ODD)] + [(None, "no id", "en", "s", 1)] * 2
    save(spark, scratch, docs)
    left, names = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, scratch)
        assert after.columns == left.columns
        left = spark.createDataFrame(after.collect(), after.schema)
        names.append({r.doc_id for r in left.collect()})
    toxic, copies, leaks, private = names
    clean = {i for i in range(200) if i % 4} | {302}
    assert not toxic & {i for i in range(200) if i % 4 == 0} and clean <= toxic
    assert 300 not in copies and clean | {301, None} <= copies
    assert 301 not in leaks and clean <= leaks and private == leaks
    assert left.where("doc_id = 302").first().text.endswith(" <email>")
    assert left.where("doc_id is null").count() == 2


def test_whole_run_and_empty_documents(spark, scratch):
    save(spark, scratch + "/a", [(i, prose(i, 50, 3000), "en", "s", 5) for i in range(40)])
    assert 0 < corpus_pipeline.run(spark, scratch + "/a").count() <= 40
    save(spark, scratch + "/b", [])
    assert corpus_pipeline.run(spark, scratch + "/b").count() == 0


def test_other_languages_stay_in_the_mix(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 20), ("en", "it", None)[i % 3], "s", 5) for i in range(300)], DOCS)
    left = corpus_pipeline.sample_mix(spark, docs, scratch).collect()
    assert {r.lang for r in left} == {"en", "it", None}
