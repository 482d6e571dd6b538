"""Document quality from the text and from the site it stands on.

A classifier on the form of a text gives each document its own evidence. The good
share of a host, and of each path below it, comes from all documents there, shrunk
toward the level above: the fewer documents and the more alike the sites, the
stronger (empirical Bayes). Evidence and the share of the site's other documents then make
one posterior.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import NOT_SPACE, hashed_words, pieces, text_bytes

MAX_TRAINING = 8000
SALTS = 16
TRAITS = ("capitals", "symbols", "digits", "repeated neighbours", "repeated words", "word length", "short")
_CLASS = np.zeros(256, np.int64)
_CLASS[[*range(65, 91)]] = 1
_CLASS[[*range(97, 123), *range(128, 256)]] = 2
_CLASS[[*range(48, 58)]] = 3
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4


def traits_of(texts: pa.Array) -> np.ndarray:
    """One row per text of what its form looks like, each trait between 0 and 1."""
    out = []
    for a, b in pieces(texts):
        part = texts.slice(a, b - a)
        data, at = text_bytes(part)
        hashes, first = hashed_words(part, NOT_SPACE)
        for i in range(b - a):
            kinds = np.bincount(_CLASS[data[at[i]:at[i + 1]]], minlength=5)
            words = hashes[first[i]:first[i + 1]]
            letters, n = max(1, kinds[1] + kinds[2]), max(1, len(words))
            shown = max(1, kinds[1:].sum())
            pairs = words[1:] ^ (words[:-1] << np.uint64(1))
            out.append([kinds[1] / letters, min(1, 4 * kinds[4] / shown), kinds[3] / shown,
                        (words[1:] == words[:-1]).sum() / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)),
                        min(1, shown / n / 12), 1 / (1 + len(words) / 8)])
    return np.array(out, float).reshape(-1, len(TRAITS))


def traits(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array(traits_of(texts).tolist(), pa.list_(pa.float64()))

    return rows(text)


def _expanded(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.sqrt(x), np.ones((len(x), 1))])


def train_form(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
               max_training: int = MAX_TRAINING) -> np.ndarray:
    """Weights of a logistic regression on up to ``max_training`` labelled texts of each class,
    balanced, so that its log-odds are evidence without a prior. No labels: no evidence."""
    ordered = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
               .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
               .orderBy(F.xxhash64("id"), "id", "label"))
    chosen = ordered.where("label = 1").limit(max_training).union(
        ordered.where("label = 0").limit(max_training))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("label", traits(F.col("text")).alias("x")).toPandas())
    weights = np.zeros(2 * len(TRAITS) + 1)
    if rows["label"].nunique() < 2:
        return weights
    x, y = _expanded(np.array(rows["x"].to_list())), rows["label"].to_numpy(float)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - y)) + 1e-4 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def _strength(sites: pd.Series) -> float:
    """Pseudo-documents that a level's prior is worth, by the spread of its sites' shares
    beyond what chance explains."""
    mean, spread, chance = (float(sites[k] or 0) for k in ("mean", "spread", "chance"))
    between = max(spread - chance, 1e-6)
    return min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)


def with_quality(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...], id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Evidence and posterior of every document.

    ``levels`` names the columns from host down to path. Returns ``id_col``, the levels,
    ``evidence`` (log-odds from the text alone), ``site_share`` (shrunk good share of the
    other documents of its path) and ``quality`` (posterior chance of being good). A null level is a
    site of its own; null texts count as empty. Repeated rows count each time.
    """
    weights = train_form(docs, labels, id_col, text_col, label_col)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(np.clip(_expanded(traits_of(texts)) @ weights, -12, 12), pa.float64())

    keys = [f"_level{k}" for k in range(len(levels))]
    scored = stored(docs.select(
        F.col(id_col).alias("_id"), *[F.col(c).alias(k) for c, k in zip(levels, keys)],
        evidence(F.col(text_col)).alias("_evidence")), "quality").withColumn(
        "_good", 1 / (1 + F.exp(-F.col("_evidence"))))
    sites = stored(scored.groupBy(keys).agg(F.sum("_good").alias("good"), F.count("*").alias("n")), "sites")
    total = [float(x or 0) for x in sites.agg(F.sum("good"), F.sum("n")).first()]
    share = F.lit(total[0] / total[1] if total[1] else 0.5)
    prior, worths = None, []
    for depth in range(1, len(levels) + 1):
        sums = [f"good{depth}", f"n{depth}"]
        level = sites.groupBy(keys[:depth]).agg(F.sum("good").alias(sums[0]), F.sum("n").alias(sums[1]))
        if prior is not None:
            level = level.alias("l").join(prior.alias("p"), _same(keys[:depth - 1]), "left").select(
                *[F.col(f"l.{k}").alias(k) for k in keys[:depth]], *sums,
                *[f"{c}{d}" for d in range(1, depth) for c in ("good", "n")], F.col("p.share").alias("above"))
        else:
            level = level.withColumn("above", share)
        good, n = map(F.col, sums)
        spread = level.agg(
            (F.sum(F.col("above") * n) / F.sum(n)).alias("mean"),
            (F.sum(n * (good / n - F.col("above")) ** 2) / F.sum(n)).alias("spread"),
            (F.sum(F.col("above") * (1 - F.col("above"))) / F.sum(n)).alias("chance")).first()
        worths.append(_strength(pd.Series(spread.asDict())))
        prior = level.withColumn("share", (good + worths[-1] * F.col("above")) / (n + worths[-1])).drop("above")
    # A host may hold a third of all documents: each path's row is given once per salt.
    salted = prior.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = scored.withColumn("_salt", F.pmod(F.xxhash64("_id", "_evidence"), F.lit(SALTS)).cast("int")) \
        .alias("l").join(salted.alias("p"), _same(keys) & (F.col("l._salt") == F.col("p._salt")), "left")
    # The document's own evidence is taken out of every level, since it counts by itself.
    own = F.col("_good")
    others = (F.lit(total[0]) - own) / (total[1] - 1) if total[1] > 1 else F.lit(0.5)
    for depth, worth in enumerate(worths, 1):
        others = (F.col(f"good{depth}") - own + worth * others) / (F.col(f"n{depth}") - 1 + worth)
    others = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), others))
    return joined.select(
        F.col("_id").alias(id_col), *[F.col(f"l.{k}").alias(c) for c, k in zip(levels, keys)],
        F.col("_evidence").alias("evidence"), others.alias("site_share")).withColumn(
        "quality", 1 / (1 + F.exp(-F.col("evidence") - F.log(F.col("site_share") / (1 - F.col("site_share"))))))


def _same(keys: list[str]) -> Column:
    match = F.lit(True)
    for k in keys:
        match = match & F.col(f"l.{k}").eqNullSafe(F.col(f"p.{k}"))
    return match
