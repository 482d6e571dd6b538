"""Sampling a corpus to target shares of sources, languages and topics.

Tokens are summed up per cell of the three dimensions. Iterative proportional
fitting rakes the cells' weights until each dimension has its target shares; a
document is then kept with the chance its cell was given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "*"
Targets = Mapping[str, Mapping[str, float]]


def topic_of(text: Column, topics: Mapping[str, Sequence[str]]) -> Column:
    """The topic whose phrases a text holds most often, the first named in a tie, or ``*`` if
    it holds none. Case doesn't matter. Phrases are found without regular expressions."""
    def closest(lowered: Column) -> Column:
        def count(phrase: str) -> Column:
            # Looking for a phrase is far cheaper than replacing it, and most texts lack most phrases.
            left = F.octet_length(F.replace(lowered, F.lit(phrase)))
            return F.when(F.contains(lowered, F.lit(phrase)),
                          (F.octet_length(lowered) - left) / len(phrase.encode())).otherwise(0.0)

        counts = [F.struct(sum((count(p.lower()) for p in phrases), F.lit(0.0)).alias("n"),
                           F.lit(-k).alias("rank"), F.lit(name).alias("topic"))
                  for k, (name, phrases) in enumerate(topics.items())]
        best = F.array_max(F.array(*counts))
        return F.when(best["n"] > 0, best["topic"]).otherwise(OTHER)

    # Inside transform() the text is lowered once, not once per phrase.
    return F.transform(F.array(F.lower(text)), closest)[0]


def token_count(text: Column) -> Column:
    """Words separated by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 200,
         trim: float = 20.0) -> np.ndarray:
    """Weights that give ``tokens`` the target shares along each axis.

    Targets without any token are shared out among the others in proportion. A
    weight may be at most ``trim`` times the token-weighted mean, so a tiny cell
    can't decide how much of the corpus is usable.
    """
    weights = np.ones_like(tokens, dtype=float)
    total = tokens.sum()
    if not total:
        return weights
    for _ in range(rounds):
        before = weights.copy()
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(tokens.ndim) if a != axis)
            have = (weights * tokens).sum(axis=others)
            goal = np.where(have > 0, target, 0.0)
            if goal.sum():
                factor = np.divide(goal / goal.sum() * total, have, out=np.ones_like(goal),
                                   where=have > 0)
                shape = [1] * tokens.ndim
                shape[axis] = -1
                weights = weights * factor.reshape(shape)
        weights = np.minimum(weights, trim)
        if np.abs(weights - before).max() < 1e-9:
            break
    return weights


def with_mixing(docs: DataFrame, targets: Targets, tokens: Column, seed: int = 0,
                id_col: str = "doc_id", columns: Mapping[str, Column] | None = None,
                prefix: str = "mix_", trim: float = 20.0) -> DataFrame:
    """``docs`` with the columns ``mix_weight``, ``mix_probability`` and ``mix_keep``.

    ``targets`` gives the share of each category by dimension; ``*`` stands for all
    categories not named, nulls among them. A dimension without ``*`` leaves those at
    the share they have, and its targets divide up the rest. ``columns`` says what a dimension is
    where it isn't the column of its name. The weight is the raked one of the
    document's cell; the probability is the weight over the largest, so the sample is
    as large as the shares allow. A document is kept by a hash of its id, so reruns
    agree and repeated rows go together. Documents without tokens are weighted by
    their cell too. An empty table stays empty.
    """
    axes = {name: [*(k for k in shares if k != OTHER), OTHER] for name, shares in targets.items()}
    shares = [np.array([targets[name].get(k, 0.0) for k in axes[name]]) for name in axes]
    places = {name: _place((columns or {}).get(name, F.col(name)), axes[name]) for name in axes}
    shape = tuple(len(a) for a in axes.values())
    cell = F.lit(0)
    for name, size in zip(axes, shape):
        cell = cell * size + places[name]
    # One row per cell at most, and the targets fix how many cells there are.
    sums = docs.groupBy(cell.alias("cell")).agg(F.sum(tokens).alias("tokens")).collect()
    have = np.zeros(shape)
    for row in sums:
        have.flat[row["cell"]] = float(row["tokens"] or 0)
    for axis, name in enumerate(axes):
        if OTHER not in targets[name]:
            shares[axis] = _with_rest(shares[axis], have.sum(axis=tuple(a for a in range(len(shape)) if a != axis)))
    weights = rake(have, shares, trim=trim)
    largest = max([weights.flat[r["cell"]] for r in sums if r["tokens"]], default=1.0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights.flat]), cell + 1)
    chance = F.least(F.lit(1.0), weight / F.lit(float(largest)))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return docs.withColumns({f"{prefix}weight": weight, f"{prefix}probability": chance,
                             f"{prefix}keep": draw < chance})


def _with_rest(shares: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """``shares`` with the last category at its present share of the tokens."""
    rest = tokens[-1] / max(tokens.sum(), 1)
    named = np.where(tokens[:-1] > 0, shares[:-1], 0)
    return np.append(named / (named.sum() or 1) * (1 - rest), rest)


def _place(value: Column, names: list[str]) -> Column:
    """Position of a value among the named categories, or that of the last."""
    return F.coalesce(F.nullif(F.array_position(F.array(*[F.lit(n) for n in names]), value)
                               .cast("int"), F.lit(0)) - 1, F.lit(len(names) - 1))
