"""Texts scored by a word bigram model that is learned from the corpus itself.

The model is a weighted automaton. A state is the last word read; its arcs are the
words seen after it in training. A word without an arc takes the failure arc to the
root state, which knows all single words. With counts c:

    arc      P(w | v) = L c(v w) / c(v) + (1 - L) P(w)
    failure  1 - L, then P(w) at the root
    root     P(w) = (c(w) - D) / N for a known word, D / N for an unknown one

where N counts all training tokens and the discount D sets aside the share of the unknown
words, spread over as many words as are known. L depends on how often v was seen; of a few
values, that one is taken which makes the training texts likeliest when each
token's own occurrence is left out. A text starts in the state of "end".

The counts grow with the corpus, so they never meet in one place. Documents are dealt to
blocks; a block asks for the counts of its distinct words and pairs only, and each slice of
the key space sums up its part and answers all blocks. Both steps share one exchange of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import NOT_SPACE, U64, hashed_words, mix, pieces

BLOCK_BYTES = 5 << 20
SLICE_BYTES = 16 << 20
# Weights of the arcs to choose from, and the counts at which states are told apart.
WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
SEEN = (2, 10, 100, 10_000)
END = mix(np.array([0x5D], U64))
_ODD = U64(0x9E3779B97F4A7C15)
ASKED = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                   ("n_words", pa.int64())])
ASKED_SQL = "slice int, block long, keys binary, counts binary, n_words long"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and its end, and where each text begins."""
    hashes, first = hashed_words(texts, NOT_SPACE)
    return np.insert(hashes, first[1:], END[0]), first + np.arange(len(first))


def _asked(texts: pa.Array) -> tuple:
    """A block's tokens and pairs as places in its sorted distinct keys."""
    tokens, first = _tokens(texts)
    before = np.concatenate([END, tokens[:-1]]) if len(tokens) else tokens
    pairs = mix(before * _ODD + tokens) | U64(1)  # odd for pairs, even for words
    words, word_at = np.unique(tokens & ~U64(1), return_inverse=True)
    keys, pair_at = np.unique(pairs, return_inverse=True)
    return words, word_at, keys, pair_at, first


def _slices(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each slice of the key space begins among sorted keys."""
    edges = np.array([(k << 64) // count for k in range(count)], dtype=object).astype(U64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, the highest bytes first: sorted or small ones compress well so."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(U64)


def _count_words(count: int):
    """Training counts of the words of each few megabytes of text, by slice."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].filter(batch["learn"])
            for a, b in pieces(texts, BLOCK_BYTES):
                keys, counts = np.unique(_tokens(texts.slice(a, b - a))[0] & ~U64(1), return_counts=True)
                cut = _slices(keys, count)
                own = np.flatnonzero(np.diff(cut))
                yield pa.RecordBatch.from_arrays([
                    pa.array(own, pa.int32()), pa.array([_packed(keys[cut[i]:cut[i + 1]]) for i in own], pa.binary()),
                    pa.array([_packed(counts[cut[i]:cut[i + 1]]) for i in own], pa.binary())],
                    names=["slice", "keys", "counts"])

    return words


FACTS = pa.schema([(n, pa.int64()) for n in ("n_tokens", "n_words", "n_once", "n_twice")])


def _word_facts(key: tuple, table: pa.Table) -> pa.Table:
    """Of one slice's words: all their tokens, how many words, how many seen once and twice."""
    keys, counts = (np.concatenate([_unpacked(b.as_py()) for b in table[c]]) for c in ("keys", "counts"))
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts, len(distinct))
    return pa.table([[int(total.sum())], [len(total)], [int((total == 1).sum())], [int((total == 2).sum())]], FACTS)


def _ask(count: int):
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        words, word_at, pairs, pair_at, first = _asked(table["text"].combine_chunks())
        learn = np.repeat(np.array(table["learn"].to_pylist(), bool), np.diff(first))
        out = []
        for keys, at in (words, word_at), (pairs, pair_at):
            counts = np.bincount(at[learn], minlength=len(keys))
            cut = _slices(keys, count)
            out.append([(keys[i:j], counts[i:j]) for i, j in zip(cut[:-1], cut[1:])])
        rows = [(s, key[0].as_py(), _packed(np.concatenate([w[0], p[0]])),
                 _packed(np.concatenate([w[1], p[1]])), len(w[0]))
                for s, (w, p) in enumerate(zip(*out)) if len(w[0]) or len(p[0])]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), ASKED)], ASKED)

    return ask


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Sum up one slice's counts over all blocks and give each block those it asked for."""
    keys = [_unpacked(b.as_py()) for b in table["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate([_unpacked(b.as_py()) for b in table["counts"]]), len(distinct))
    cuts = np.cumsum([0, *map(len, keys)])
    return pa.table({
        "slice": table["slice"], "block": table["block"], "n_words": table["n_words"],
        "totals": pa.array([_packed(total[at[i:j]]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})


ANSWERED = "slice int, block long, n_words long, totals binary"
SUMS = len(WEIGHTS) * (len(SEEN) + 1)
SCORED = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("base_score", pa.float64()), ("scores", pa.list_(pa.float64())),
                    ("left_out", pa.list_(pa.float64()))])
SCORED_SQL = ("id long, held_out boolean, n_tokens long, n_known long, base_score double, "
              "scores array<double>, left_out array<double>")


def traverse(first: np.ndarray, word: np.ndarray, pair: np.ndarray, ends: int, facts: tuple,
             own: int = 0) -> np.ndarray:
    """Log10 probabilities of the texts, from one left-to-right way through the automaton.

    The state that a word leads to depends on that word alone, so all steps are taken at
    once. ``word`` and ``pair`` hold the training counts of each token, and of it with the token
    before; ``own`` is what each token has added to them itself. Returns a row per
    text, with a sum for each kind of state and each weight of its arcs.
    """
    n_tokens, _, once, twice = facts
    discount = once / (once + 2 * twice) if once else 0.5
    seen = word - own
    root = np.where(seen > 0, seen - discount, discount) / max(n_tokens, 1)
    state = np.empty(len(word))
    state[1:] = word[:-1]
    state[first[:-1]] = ends
    state -= own
    arc = (pair - own) / np.maximum(state, 1)
    kind = np.searchsorted(SEEN, state, "right")
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * (len(SEEN) + 1) + kind
    sums = [np.bincount(place, np.log10(np.where(state > 0, w * arc + (1 - w) * root, root)),
                        (len(first) - 1) * (len(SEEN) + 1)) for w in WEIGHTS]
    return np.stack(sums, 1).reshape(len(first) - 1, SUMS)


def _score(facts: tuple, n_ends: int):
    def score(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return SCORED.empty_table()
        words, word_at, pairs, pair_at, first = _asked(docs["text"].combine_chunks())
        parts = ([], [])
        for row in answers.sort_by("slice").to_pylist():
            totals, n = _unpacked(row["totals"]).astype(np.int64), row["n_words"]
            parts[0].append(totals[:n])
            parts[1].append(totals[n:])
        word, pair = np.concatenate(parts[0])[word_at], np.concatenate(parts[1])[pair_at]
        base = np.log10((word + 1) / (facts[0] + facts[1] + 1))
        learn = np.array(docs["learn"].to_pylist(), bool)
        left_out = np.zeros(SUMS)
        if learn.any():
            tokens = np.repeat(learn, np.diff(first))
            begins = np.concatenate([[0], np.cumsum(np.diff(first)[learn])])
            left_out = traverse(begins, word[tokens], pair[tokens], n_ends, facts, own=1).sum(axis=0)
        none = [0.0] * SUMS
        return pa.table([
            docs["id"].combine_chunks(), pa.array(~learn), np.diff(first).astype(np.int64),
            np.add.reduceat(word > 0, first[:-1]).astype(np.int64), np.add.reduceat(base, first[:-1]),
            pa.array(traverse(first, word, pair, n_ends, facts).tolist(), SCORED.field("scores").type),
            pa.array([left_out.tolist(), *[none] * (len(docs) - 1)], SCORED.field("left_out").type),
        ], SCORED)

    return score


def scored(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the model of the texts marked by ``learn``.

    Words are split at white space, with A-Z as a-z; each text has one further token, its
    end. Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with add-one smoothing) and
    ``score``. A null text counts as empty. Every row comes back, repeated ones too; a null
    mark counts as held out.
    """
    size, n_ends = docs.agg(F.sum(F.octet_length(text_col)), F.sum(learn.cast("int"))).first()
    blocks, slices = (max(1, -(-(size or 0) // part)) for part in (BLOCK_BYTES, SLICE_BYTES))
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"))
    words = (dealt.select("text", "learn").mapInArrow(_count_words(slices), "slice int, keys binary, counts binary")
             .groupBy("slice").applyInArrow(_word_facts, ", ".join(f"{n} long" for n in FACTS.names)))
    facts = tuple(int(x or 0) for x in words.agg(*[F.sum(n) for n in FACTS.names]).first())
    answers = (dealt.groupBy("block").applyInArrow(_ask(slices), ASKED_SQL)
               .groupBy("slice").applyInArrow(_answer, ANSWERED))
    found = stored(dealt.groupBy("block").cogroup(answers.groupBy("block"))
                   .applyInArrow(_score(facts, n_ends or 0), SCORED_SQL), "scores")
    sums = found.agg(*[F.sum(F.col("left_out")[k]) for k in range(SUMS)]).first()
    table = np.array([x or 0.0 for x in sums]).reshape(-1, len(WEIGHTS))
    chosen = [kind * len(WEIGHTS) + int(best) for kind, best in enumerate(table.argmax(axis=1))]
    score = sum((F.col("scores")[k] for k in chosen[1:]), F.col("scores")[chosen[0]])
    return found.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                        F.lit(facts[0]).cast("long").alias("train_tokens"), "base_score", score.alias("score"))
