"""From raw documents to a training corpus, in stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents its predecessor kept and
the folder of the other tables. Its result is written before the next one reads it.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs, leaks, private_data, simhash, toxicity
from shoplens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below the threshold; those without text stay."""
    model = jobs.toxicity_model(spark, docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < jobs.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Of rows that repeat an id one stays. Rows without an id can't be named in a
    group and all stay.
    """
    groups = simhash.near_copies(docs, length=3, radius=3)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = leaks.with_leaks(docs, jobs.table(spark, sf_dir, "benchmark"), column="_leak")
    return found.where("_leak.n_hit = 0").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` as it then is."""
    text = private_data.masked(F.col("text"), private_data.train_spans(docs))
    changed = F.col("_masked") != F.col("text")
    return (docs.withColumn("_masked", text)
            .withColumns({"text": F.col("_masked"),
                          "n_chars": F.when(changed, F.length("_masked").cast("long")).otherwise(F.col("n_chars"))})
            .select(docs.columns))


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the training mix, with their weights."""
    return jobs.mixed(docs).where("mix_keep").drop("mix_keep")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaked),
    ("personal data", mask_private_data),
    ("training mix", sample_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
