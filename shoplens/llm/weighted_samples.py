"""Document fingerprints by consistent weighted sampling.

The terms of a text are its runs of five words, weighted by how often each occurs.
Every one of ``samples`` draws picks a term and a level of its weight, by gamma
variates that depend on the term and the draw alone. Two texts pick the same
with a chance equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.

For draw k and a term of weight S: r and c are gamma variates of shape 2, b is uniform,
t = floor(ln S / r + b), and the term with the least a = c exp(-r (t - b + 1)) is
picked. With exponential e1 and e2 taken as r b and r (1 - b), a weight of 1 gives a =
c exp(-e1), where exp(-e1) is uniform: that is all that most terms need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.words import NOT_SPACE, U64, hashed_words, mix, pieces, runs

SAMPLES = 64
LENGTH = 5
CHUNK = 512
_THIRD = np.float32(1 / (1 << 21))


def _uniforms(bits: np.ndarray) -> list[np.ndarray]:
    """Three uniform numbers in (0, 1) from 63 random bits each."""
    low = U64((1 << 21) - 1)
    return [((bits >> U64(s) & low).astype(np.float32) + np.float32(0.5)) * _THIRD for s in (1, 22, 43)]


def sample(terms: np.ndarray, weights: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each draw, 16 bits that stand for the picked term and level; 0 without terms."""
    best = np.full(len(draws), np.inf, np.float32)
    picked = np.zeros(len(draws), U64)
    rows = np.arange(len(draws))
    for at in range(0, len(terms), CHUNK):
        own, weight = terms[at:at + CHUNK], weights[at:at + CHUNK]
        bits = own[None, :] * draws[:, None]
        bits ^= bits >> U64(32)
        bits *= U64(0xD6E8FEB86659FD93)
        one, two, three = _uniforms(bits)
        scale = -np.log(two * three)
        value = scale * one
        level = np.zeros(len(own) * 0 + 1, np.int64) if (single := (weight == 1).all()) else \
            np.zeros(value.shape, np.int64)
        if not single:
            many = np.flatnonzero(weight > 1)
            first = -np.log(one[:, many])
            more = bits[:, many] * U64(0xFF51AFD7ED558CCD)
            r = first - np.log(_uniforms(more ^ more >> U64(32))[2])
            b = 1 - first / r
            t = np.floor(np.log(weight[many]).astype(np.float32) / r + b)
            value[:, many] = scale[:, many] * np.exp(-r * (t - b + 1))
            level[:, many] = t
        least = value.argmin(axis=1)
        low = value[rows, least]
        better = low < best
        best[better] = low[better]
        found = own[least] + (U64(0) if single else level[rows, least].astype(U64) * U64(0x9E3779B97F4A7C15))
        picked[better] = found[better]
    return (mix(picked) >> U64(48)).astype(np.uint16) if len(terms) else np.zeros(len(draws), np.uint16)


def draw_seeds(samples: int) -> np.ndarray:
    return mix(np.arange(1, samples + 1, dtype=U64)) | U64(1)


def fingerprints_of(texts: pa.Array, samples: int, length: int = LENGTH) -> list[bytes]:
    draws, out = draw_seeds(samples), []
    for a, b in pieces(texts, 1 << 20):
        hashes, first = runs(hashed_words(texts.slice(a, b - a), NOT_SPACE), length)
        for i, j in zip(first[:-1], first[1:]):
            terms, counts = np.unique(hashes[i:j], return_counts=True)
            out.append(sample(terms, counts, draws).tobytes())
    return out


def fingerprint(text: Column, samples: int = SAMPLES, length: int = LENGTH) -> Column:
    """Binary fingerprint column of a text column, two bytes per sample.

    Words are split at white space, with A-Z as a-z. A text of fewer than ``length``
    words, but not none, is one term. Texts without words, null ones too, have a
    fingerprint of zeros.
    """

    @F.arrow_udf("binary")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints_of(texts, samples, length), pa.binary())

    return prints(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of samples on which two fingerprints agree, an estimate of the texts'
    generalised Jaccard similarity; null if either is null."""

    @F.arrow_udf("double")
    def shares(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else
                         float((np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean())
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return shares(one, other)
