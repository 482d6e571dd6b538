"""One job per question about a text corpus, over a folder of its tables.

Each job takes ``(spark, path)``, where ``path`` holds one Parquet file or folder
per table, such as ``documents.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    chats, language_model, leaks, licences, mixture, private_data, simhash, site_quality, token_alignment, toxicity,
    warc,
)
from shoplens.llm.storage import stored

TOXIC_FROM = 0.7

# Shares of the tokens that the training mix should have; * is all the rest. Without it, the rest
# keeps its present share.
MIX = {
    "source": {"src0": 0.25} | {f"src{k}": 0.75 / 19 for k in range(1, 20)},
    "lang": {"en": 0.58, "de": 0.15, "fr": 0.15, "es": 0.12},
    "topic": {"licence": 0.05, "contact": 0.05, "*": 0.9},
}
# Phrases by topic, in any case. A plus sign speaks for a phone number only before a digit.
TOPICS = {
    "licence": ("license", "licence", "copyright", "rights reserved"),
    "contact": ("@", *(f"+{digit}" for digit in range(10)), "<email>", "<phone>"),
}


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def remainder(by: int, id_col: str = "doc_id"):
    """Remainder of the id's CRC-32, by which documents are dealt to training and test."""
    return F.crc32(F.col(id_col).cast("string")) % by


def near_copies(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copies(table(spark, path, "documents"), length=3, radius=3)


def toxicity_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier as trained on the labels outside the held-out third."""
    return toxicity.train_toxicity(docs, labels.where(remainder(3) != 1))


def toxic_documents(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never saw a third of them."""
    docs = table(spark, path, "documents")
    model = toxicity_model(spark, docs, table(spark, path, "labels"))
    return docs.select("doc_id", (remainder(3) == 1).alias("held_out"),
                       toxicity.toxicity(F.col("text"), model, spark).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def leaked_passages(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that benchmark items hold too, which items, and the longest match with each."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, table(spark, path, "benchmark")).select("doc_id", "leak.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_hit", "matches")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document, counted by kind, with its places."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    model = private_data.train_spans(docs)
    found = docs.select("doc_id", private_data.private_spans(F.col("text"), model).alias("spans"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long")

    by_rule = F.filter("spans", lambda s: s["rule"])
    return found.select(
        "doc_id",
        *[counted(k).alias(f"n_{k}") for k in private_data.KINDS],
        F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with the weight, chance and decision of the training mix."""
    return mixture.with_mixing(docs, MIX, mixture.token_count(F.col("text")),
                               columns={"topic": mixture.topic_of(F.col("text"), TOPICS)})


def training_mix(spark: SparkSession, path: str) -> DataFrame:
    """Every document's weight in the training mix, and whether the sample has it."""
    return mixed(table(spark, path, "documents")).select(
        "doc_id", "source", "lang", "mix_weight", "mix_probability", "mix_keep")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages as WARC, equal ones once, and describe what the archives hold."""
    pages = table(spark, path, "pages").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))

    def named(page):
        return F.concat(F.lit("urn:page:"), page.cast("string"))

    records = warc.with_revisits(pages, "page_id", "payload").select(
        named(F.col("page_id")).alias("record_id"), F.col("url").alias("uri"), "payload",
        named(F.col("refers_to")).alias("refers_to"))
    found = warc.read_archives(warc.write_archives(records))

    def page(record):
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return found.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", page(F.col("refers_to")).alias("refers_to"), "digest_ok", "problem")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document by its form and by the source and section it comes from."""
    docs = table(spark, path, "documents")
    return site_quality.with_quality(docs, table(spark, path, "labels").where(remainder(3) != 1),
                                     ("source", "lang")).withColumn("keep", F.col("quality") >= 0.5)


def text_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return language_model.scored(table(spark, path, "documents"), remainder(7) != 2)


def licensed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Licences that every document names."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    return licences.with_licences(docs).select("doc_id", "licence.*")


def token_groups(spark: SparkSession, path: str) -> DataFrame:
    """How two public tokenizers' ids for every document align, and how usual its id pairs are.

    The tokenizers' files lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.aligned(table(spark, path, "documents"), f"{folder}/byte_bpe_50k.json",
                                    f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = stored(found.withColumn("groups_sha256", digest).drop("groups"), "token-groups")
    return token_alignment.with_counts(found, token_alignment.id_pairs(found)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Size and digests of every conversation's turns and learned text, as read back from its training text."""
    found = chats.formatted(chats.chains(conversations)).select(
        "tree_id.conv_id", "text", chats.turns_of(F.col("text")).alias("turns"),
        chats.learned_text(F.col("text"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
