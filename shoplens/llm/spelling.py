"""Spelling variants: words one letter apart, and the usual form that a rare one stands for.

Each word walks through two tries, letter by letter from its start and from its end. A node
is numbered from its parent's number and the letter between them, so every task numbers
nodes alike without holding a trie (two nodes share a number with a chance of about 2**-64). A
word enters a dictionary under pairs (prefix node, suffix node):

    around each letter, which is skipped    a replaced letter joins two such pairs
    between all letters, skipping none      a missing letter joins such a pair to one above

So words are neighbours exactly if they share a pair. A pair holds no more words than there are
letters, and a word has two pairs per letter, whatever the words are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import U64, mix, pieces

LETTERS = "A-Za-zÀ-ÿ"
BLOCK_BYTES = 16 << 20
WORDS_AT_ONCE = 50_000
_ODD = U64(0x9E3779B97F4A7C15)
PAIRS_SQL = "prefix long, suffix long, id long, n long, skips boolean, opens boolean"


def word_counts(docs: DataFrame, min_length: int, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for all runs of letters of at least ``min_length``, with A-Z as a-z."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for i, j in pieces(texts, BLOCK_BYTES):
                found = Counter()
                for text in texts.slice(i, j - i).to_pylist():
                    if text:
                        found.update(run.findall(text.encode().lower().decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*found], pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(letters: np.ndarray, begin: np.ndarray, length: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the trie nodes on the way of every word, the root first: ``length + 1`` each.

    ``begin`` is the place of a word's first letter on that way, ``step`` leads to its next one.
    """
    at = np.cumsum(length + 1) - length - 1
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    numbers = np.empty(int((length + 1).sum()), U64)
    node = np.ones(len(length), U64)
    numbers[at] = node
    for depth, n in enumerate(active):
        rows = order[:n]
        node = mix(node[:n] * _ODD + letters[begin[rows] + step * depth])
        numbers[at[rows] + depth + 1] = node
    return numbers


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes under which each word stands."""
    for whole in batches:
        for k in range(0, len(whole), WORDS_AT_ONCE):
            batch = whole.slice(k, WORDS_AT_ONCE)
            words = batch["word"].to_pylist()
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(U64)
            length = np.fromiter(map(len, words), np.int64, len(words))
            begin = np.cumsum(length) - length
            start, end = _nodes(letters, begin, length, 1), _nodes(letters, begin + length - 1, length, -1)
            root = begin + np.arange(len(words))
            row = np.repeat(np.arange(len(words)), length)
            i = np.arange(len(letters)) - begin[row]
            whole_row = np.repeat(np.arange(len(words)), length + 1)
            j = np.arange(len(start)) - root[whole_row]
            # Taking out any of several equal letters in a row gives one word, so only the first counts.
            opens = np.ones(len(letters), bool)
            opens[1:] = (letters[1:] != letters[:-1]) | (i[1:] == 0)
            rows = np.concatenate([row, whole_row])
            yield pa.RecordBatch.from_arrays([
                np.concatenate([start[root[row] + i], start]).view(np.int64),
                np.concatenate([end[(root + length)[row] - i - 1], end[(root + length)[whole_row] - j]]).view(np.int64),
                batch["id"].to_numpy()[rows], batch["n"].to_numpy()[rows],
                np.repeat([True, False], [len(row), len(whole_row)]),
                np.concatenate([opens, np.zeros(len(whole_row), bool)])],
                names=[part.split()[0] for part in PAIRS_SQL.split(", ")])


def neighbours(words: DataFrame) -> DataFrame:
    """``id``, ``other`` and ``other_n`` for all pairs of words that differ by one inserted, deleted or
    replaced letter, in both directions. ``words`` holds distinct ``word``, its ``id`` and its ``n``."""
    pairs = words.select("id", "word", "n").mapInArrow(_dictionary, PAIRS_SQL)
    a, b = pairs.where("skips").alias("a"), pairs.alias("b")
    near = a.join(b, (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.suffix") == F.col("b.suffix"))
                  & F.when(F.col("b.skips"), F.col("a.id") != F.col("b.id")).otherwise(F.col("a.opens")))
    return near.select(F.explode(F.when(
        F.col("b.skips"), F.array(F.struct(F.col("a.id"), F.col("b.id").alias("other"), F.col("b.n").alias("other_n"))))
        .otherwise(F.array(F.struct("a.id", F.col("b.id").alias("other"), F.col("b.n").alias("other_n")),
                           F.struct(F.col("b.id"), F.col("a.id").alias("other"), F.col("a.n").alias("other_n"))))
    ).alias("near")).select("near.*")


def spelling_forms(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                   text_col: str = "text") -> DataFrame:
    """Every word of the texts with the usual word that it is a variant of.

    Words are runs of letters (ASCII and Latin-1, with A-Z as a-z) of at least ``min_length`` that
    occur at least ``min_count`` times in all texts together. Returns ``word``, ``n``, ``n_near`` (words
    one letter apart), ``form`` with ``form_n`` (the commonest of these, the smallest one of equals, if it
    occurs at least ``ratio`` (above 1) times as often; else null) and ``root``, the last form reached from
    form to form, or the word itself. Null and empty texts have no words.
    """
    # Written in order, so that a smaller id is a smaller word.
    words = stored(word_counts(docs, min_length, text_col).where(F.col("n") >= min_count).orderBy("word")
                   .withColumn("id", F.monotonically_increasing_id()), "words")
    near = (neighbours(words).groupBy("id")
            .agg(F.count("*").alias("n_near"), F.max(F.struct("other_n", (-F.col("other")).alias("other"))).alias("best"))
            .select("id", "n_near", F.col("best.other_n").alias("form_n"), (-F.col("best.other")).alias("form_id")))
    usual = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(usual, F.col(c)).alias(c) for c in ("form_n", "form_id")]), "spelling")

    # A form occurs ratio times as often, which bounds the way to the root; each round doubles its steps.
    most = found.agg(F.max("n")).first()[0] or 1
    ways = found.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio) + 1)))):
        onward = ways.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        ways = ways.join(onward, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"))
    names = words.select("id", "word")
    return (found.join(ways, "id", "left")
            .join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
            .join(names.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
