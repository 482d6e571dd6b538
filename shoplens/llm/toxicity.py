"""Toxicity score of texts from character n-grams.

A linear classifier over distinct character n-grams. Each n-gram counts as its naive Bayes
log-count ratio between toxic and clean training texts, so a logistic regression starts
from what naive Bayes knows. N-grams whose ratio could be chance are left out, and so are
those that speak for a clean text: they would outweigh an insult among much else.

A text is as toxic as its worst passage. So its length alone makes it neither
more toxic, as more n-grams would, nor less, as an average over them would.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

ORDERS = (5, 6, 7)
SIEVE_BITS = 22
MAX_PER_CLASS = 6000
MIN_TEXTS = 4
MIN_RATIO = 1.5
MIN_SIGMAS = 3.5
# No n-gram weighs more: it takes several, as any word has, to call a text toxic.
MAX_WEIGHT = 1.2
PIECE = 1 << 17
# Bytes of half a passage; passages overlap by half, so none cuts all insults in two.
HALF = 1 << 11


class ToxicityModel(NamedTuple):
    """Weights of n-grams, which are sorted as numbers, and the share of no evidence."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """All n-grams of a text as numbers, with the place of the first: its bytes and, on top, its length."""
    for begin in range(0, max(1, len(text)), PIECE):
        codes = np.frombuffer(text[begin:begin + PIECE + max(ORDERS) - 1], np.uint8).astype(np.uint64)
        gram = codes
        for n in range(2, max(ORDERS) + 1):
            if len(codes) < n:
                break
            gram = gram[:len(codes) - n + 1] | codes[n - 1:] << np.uint64(8 * (n - 1))
            if n in ORDERS:
                yield begin, gram[:PIECE] + np.uint64(n << 56)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _sieve(grams: np.ndarray) -> np.ndarray:
    """A table that tells quickly that most other n-grams are none of ``grams``."""
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[_slot(grams)] = True
    return sieve


def _prepared(text: str | None) -> bytes:
    return b" " + (text or "").encode().lower() + b" "


def worst_passage(text: str | None, model: ToxicityModel, sieve: np.ndarray) -> tuple[float, np.ndarray]:
    """The highest sum of weights of a passage's distinct n-grams, and which these are."""
    places, found = [], []
    for begin, grams in _grams(_prepared(text)):
        at = np.flatnonzero(sieve[_slot(grams)])
        k = np.searchsorted(model.grams, grams[at])
        known = model.grams[np.minimum(k, len(model.grams) - 1)] == grams[at] if len(model.grams) else np.zeros(0, bool)
        places.append(begin + at[known])
        found.append(k[known])
    half = np.concatenate(places) // HALF if places else np.zeros(0, np.int64)
    if not len(half):
        return 0.0, half
    gram = np.concatenate(found)
    both = np.unique(np.concatenate([half, np.maximum(half - 1, 0)]) * len(model.grams) + np.concatenate([gram, gram]))
    passage, gram = np.divmod(both, len(model.grams))
    sums = np.bincount(passage, model.weights[gram])
    worst = int(sums.argmax())
    return float(sums[worst]), gram[passage == worst]


def score_of(text: str | None, model: ToxicityModel, sieve: np.ndarray | None = None) -> float:
    """Chance that a text is toxic, from its worst passage."""
    total, _ = worst_passage(text, model, _sieve(model.grams) if sieve is None else sieve)
    return float(1 / (1 + np.exp(-np.clip(total + model.intercept, -30, 30))))


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Score column (double, 0 to 1) of a text column; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        sieve = _sieve(shared.value.grams)
        return pa.array([score_of(t.as_py(), shared.value, sieve) for t in texts], pa.float64())

    return scores(text)


def _bounded(labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled ids of each class, chosen by their hash."""
    ordered = labels.orderBy(F.xxhash64("id"), "id")
    return ordered.where("label = 1").limit(per_class).union(
        ordered.where("label = 0").limit(per_class))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Fit the classifier on at most ``max_per_class`` labelled texts of each class.

    Labels other than 0 and 1 and rows without an id are ignored. An id labelled
    both ways counts as toxic. Whole texts are used. Without texts of both classes
    the model has no weights and scores every text with the toxic share, or 0.
    """
    marks = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    chosen = F.broadcast(_bounded(marks, max_per_class))  # at most 2 * max_per_class rows of 12 bytes
    sample = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
                    .select("label", "text"), "toxicity")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                sides = [[np.unique(np.concatenate([g for _, g in _grams(_prepared(text))] or [np.zeros(0, np.uint64)]))
                          for own, text in zip(part["label"].to_pylist(), part["text"].to_pylist()) if own == label]
                         for label in (0, 1)]
                for label, side in enumerate(sides):
                    grams, texts = np.unique(np.concatenate(side or [np.zeros(0, np.uint64)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [grams.view(np.int64), texts * label, texts], names=["gram", "toxic", "texts"])

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 30.0 if toxic else -30.0)
    if not toxic or not clean:
        return nothing
    own, others = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    ratio = F.log(own / (toxic + 1)) - F.log(others / (clean + 1))
    # The sample is bounded, and so are the n-grams that it tells apart.
    kept = (sample.mapInArrow(distinct, "gram long, toxic long, texts long").groupBy("gram")
            .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
            .select("gram", ratio.alias("ratio"), F.sqrt(1 / own + 1 / others).alias("noise"))
            .where(F.col("ratio") >= F.greatest(F.lit(MIN_RATIO), MIN_SIGMAS * F.col("noise")))
            .select("gram", "ratio").toPandas().sort_values("gram"))
    grams = kept["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    ratios = ToxicityModel(grams[order], kept["ratio"].to_numpy()[order], 0.0)
    if not len(grams):
        return nothing._replace(intercept=float(np.log(toxic / clean)))
    weights, intercept = _logistic(_passages(sample, ratios), ratios.weights)
    # The sample may hold a larger share of the rarer class than the labels do.
    given = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    intercept += float(np.log(given[1] / given[0]) - np.log(toxic / clean))
    return ratios._replace(weights=weights, intercept=intercept)


def _passages(sample: DataFrame, ratios: ToxicityModel) -> pd.DataFrame:
    """Of each text in the sample, the n-grams of the passage that looks worst by the ratios alone."""
    shared = sample.sparkSession.sparkContext.broadcast(ratios)

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sieve = _sieve(shared.value.grams)
        for frame in frames:
            frame["grams"] = [worst_passage(text, shared.value, sieve)[1] for text in frame["text"]]
            yield frame[["label", "grams"]]

    return sample.mapInPandas(keep, "label int, grams array<long>").toPandas()


def _logistic(rows: pd.DataFrame, ratios: np.ndarray, steps: int = 300,
              penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled n-grams, as weights per n-gram."""
    label = rows["label"].to_numpy(float)
    owner = np.repeat(np.arange(len(rows)), rows["grams"].map(len))
    gram = np.concatenate(rows["grams"].to_list()).astype(np.int64)
    value = ratios[gram]
    w, b = np.full(len(ratios), 0.1), 0.0
    size, bias_size = np.full(len(ratios), 1e-8), 1e-8
    for _ in range(steps):  # AdaGrad over the full sample
        margin = np.bincount(owner, value * w[gram], len(rows)) + b
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(rows)
        slope = np.bincount(gram, error[owner] * value, len(ratios)) + penalty * w / len(ratios)
        size, bias_size = size + slope ** 2, bias_size + error.sum() ** 2
        # No n-gram that speaks for toxicity may end up speaking against it.
        w, b = np.clip(w - 0.1 * slope / np.sqrt(size), 0, MAX_WEIGHT / ratios), b - 0.1 * error.sum() / np.sqrt(bias_size)
    return w * ratios, float(b)
