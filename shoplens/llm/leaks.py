"""Benchmark passages in training documents, found with suffix arrays of the documents.

A shard of documents becomes a sorted array of its word suffixes, of which only
those are kept whose first words all occur in benchmark text. Every benchmark
suffix is then looked up by binary search, which gives all places where it
stands verbatim. Suffixes are sorted by their first ``window`` words, since a match
of that length decides; from there each match is followed to its end, which gives the
longest one of every text and item, with its place in both.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import ALPHANUMERIC, hashed_words, pieces

WINDOW = 10
BLOCK_BYTES = 2 << 20
MATCHES = "array<struct<item: string, words: long, at: long, item_at: long>>"
FOUND = (f"struct<n_words: long, n_hit: long, longest_hit: long, hits: binary, items: array<string>, "
         f"matches: {MATCHES}>")
MATCH = pa.struct([("item", pa.string()), ("words", pa.int64()), ("at", pa.int64()), ("item_at", pa.int64())])
# Places compared at a time, which bounds memory where a passage is repeated on both sides.
PAIRS = 1 << 20


class Suffixes(NamedTuple):
    """Distinct benchmark suffixes of one length, in order, with the places of each."""

    length: int
    keys: np.ndarray
    known: np.ndarray
    first: np.ndarray
    places: np.ndarray


class Benchmark(NamedTuple):
    """The words of all items in a row, where each item begins, and their suffixes by length."""

    hashes: np.ndarray
    first: np.ndarray
    suffixes: list[Suffixes]


def _keys(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The suffixes that begin at ``at`` as byte strings that sort word by word."""
    columns = np.empty((len(at), length), ">u8")
    for k in range(length):
        columns[:, k] = hashes[at + k]
    return columns.view(f"S{8 * length}").ravel()


def benchmark_suffixes(items: list[tuple[str | None, str | None]], window: int) -> Benchmark:
    """Benchmark suffixes by length: ``window`` words, or all of a shorter item."""
    hashes, first = hashed_words(pa.array([t for _, t in items], pa.large_string()), ALPHANUMERIC)
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(items)), counts)
    place = np.arange(len(hashes)) - first[rows]
    lengths = np.minimum(counts, window)
    found = []
    for length in sorted(set(lengths[lengths > 0].tolist())):
        at = np.flatnonzero((lengths[rows] == length) & (place + length <= counts[rows]))
        keys, which = np.unique(_keys(hashes, at, length), return_inverse=True)
        order = np.argsort(which, kind="stable")
        known = np.zeros(1 << 16, bool)
        for k in range(length):
            known[hashes[at + k] >> np.uint64(48)] = True
        found.append(Suffixes(length, keys, known,
                              np.searchsorted(which[order], np.arange(len(keys) + 1)), at[order]))
    return Benchmark(hashes, first, found)


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges low..high, and the number of the range each is from."""
    counts = high - low
    owner = np.repeat(np.arange(len(low)), counts)
    return np.arange(counts.sum()) - (np.cumsum(counts) - counts)[owner] + low[owner], owner


def _owner(first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The number of the text that holds each word."""
    return np.searchsorted(first, at, "right") - 1


def _longest(found: np.ndarray) -> np.ndarray:
    """Of rows (text, item, words, at, item_at) the longest of each text and item, the first in a tie."""
    found = found[np.lexsort((found[:, 4], found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    return found[new]


def _followed(hashes: np.ndarray, first: np.ndarray, bench: Benchmark, at: np.ndarray, item_at: np.ndarray,
              length: int) -> np.ndarray:
    """The matches that begin at these places, each followed to its end.

    A place whose words before it agree too belongs to a match that begins earlier, and is left out.
    """
    text, item = _owner(first, at), _owner(bench.first, item_at)
    begins = ((at == first[text]) | (item_at == bench.first[item]) | (hashes[at - 1] != bench.hashes[item_at - 1]))
    at, item_at, text, item = at[begins], item_at[begins], text[begins], item[begins]
    room = np.minimum(first[text + 1] - at, bench.first[item + 1] - item_at)
    words = np.full(len(at), length)
    going = np.flatnonzero(words < room)
    while len(going):
        going = going[hashes[at[going] + words[going]] == bench.hashes[item_at[going] + words[going]]]
        words[going] += 1
        going = going[words[going] < room[going]]
    return _longest(np.stack([text, item, words, at - first[text], item_at - bench.first[item]], 1))


def search_shard(texts: pa.Array, bench: Benchmark, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each text, mask of the words hit, and the longest match of each text and item.

    A match is a row (text, item, words, at, item_at), in order.
    """
    hashes, first = hashed_words(texts, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    edges, found = np.zeros(len(hashes) + 1, np.int64), [np.zeros((0, 5), np.int64)]
    for s in bench.suffixes:
        if len(hashes) < s.length:
            continue
        known = s.known[hashes >> np.uint64(48)]
        last = len(hashes) - s.length + 1
        begins = rows[:last] == rows[s.length - 1:]
        for k in range(s.length):
            begins &= known[k:last + k]
        at = np.flatnonzero(begins)
        array = _keys(hashes, at, s.length)
        order = np.argsort(array, kind="stable")
        array, at = array[order], at[order]
        places, which = _expand(np.searchsorted(array, s.keys, "left"),
                                np.searchsorted(array, s.keys, "right"))
        at = at[places]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + s.length, -1)
        if s.length < window:  # a match with a whole item can't be longer elsewhere
            once = np.unique(np.stack([which, rows[at]], 1), axis=0, return_index=True)[1]
            at, which = at[once], which[once]
        block = np.cumsum(s.first[which + 1] - s.first[which]) // PAIRS
        for begin, end in itertools.pairwise([*np.flatnonzero(np.diff(block, prepend=-1)), len(at)]):
            item_at, own = _expand(s.first[which[begin:end]], s.first[which[begin:end] + 1])
            found.append(_followed(hashes, first, bench, at[begin:end][own], s.places[item_at], s.length))
    return first, np.cumsum(edges)[:-1] > 0, _longest(np.concatenate(found))


def _finder(spark, items: list[tuple[str | None, str | None]], window: int):
    """A column function that searches texts for one block of benchmark items."""
    shared = spark.sparkContext.broadcast((benchmark_suffixes(items, window), [i for i, _ in items]))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, hits_before: pa.Array, matches_before: pa.Array) -> pa.Array:
        bench, names = shared.value
        out = []
        for a, b in pieces(texts):
            first, hit, found = search_shard(texts.slice(a, b - a), bench, window)
            cuts = np.searchsorted(found[:, 0], np.arange(b - a + 1))
            for i in range(b - a):
                mask = hit[first[i]:first[i + 1]]
                if (before := hits_before[a + i].as_py()) is not None:
                    mask = mask | np.unpackbits(np.frombuffer(before, np.uint8),
                                                count=len(mask)).astype(bool)
                matches = [tuple(m.values()) for m in matches_before[a + i].as_py() or ()]
                matches += [(names[k], *place) for _, k, *place in found[cuts[i]:cuts[i + 1]].tolist()]
                matches.sort(key=lambda m: (m[0] is None, m[0] or "", -m[1], *m[2:]))
                matches = [next(same) for _, same in itertools.groupby(matches, lambda m: m[0])]
                out.append({"n_words": len(mask), "n_hit": int(mask.sum()),
                            "longest_hit": max((m[1] for m in matches), default=0),
                            "hits": np.packbits(mask).tobytes() if mask.any() else None,
                            "items": [m[0] for m in matches if m[0] is not None],
                            "matches": [dict(zip(MATCH.names, m)) for m in matches]})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest_hit", pa.int64()),
            ("hits", pa.binary()), ("items", pa.list_(pa.string())), ("matches", pa.list_(MATCH))]))

    return find


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Benchmark items in blocks of a bounded text size, fetched one partition at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leak",
               text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct column saying what each text shares with the benchmark.

    Its fields: ``n_words``; ``n_hit``, words inside a run of ``window`` words (or
    all words of a shorter item) that an item has too; ``hits``, one bit per word;
    ``items``, the ids of the items hit; ``matches``, the longest verbatim match with each
    item: its ``words``, and the number of its first word in the text (``at``) and in the item
    (``item_at``), from 0, the first such place in a tie; ``longest_hit``, the words of the
    longest match of all. Items that share an id have one match. Words are runs of letters, digits and non-ASCII characters, with
    A-Z as a-z. A null or empty text has no words and no hit; an item without
    words hits nothing; an item without an id hits words and has a match, but isn't named; an
    empty benchmark hits nothing. All rows and columns of ``docs`` stay.

    Each block of benchmark items is broadcast in one pass over the documents, so
    memory doesn't grow with the benchmark.
    """
    spark = docs.sparkSession
    found = None
    blocks = _blocks(benchmark, item_id_col, item_text_col)
    for block in blocks:
        if found is not None:
            docs = stored(docs, "leaks")
        before = (F.lit(None).cast("binary"), F.lit(None).cast(MATCHES)) if found is None \
            else (F.col(column)["hits"], F.col(column)["matches"])
        found = _finder(spark, block, window)(F.col(text_col), *before)
        docs = docs.withColumn(column, found)
    if found is None:
        found = _finder(spark, [], window)(
            F.col(text_col), F.lit(None).cast("binary"), F.lit(None).cast(MATCHES))
        docs = docs.withColumn(column, found)
    return docs
