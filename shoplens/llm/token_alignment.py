"""Two tokenizers' ids for the same text, aligned where their tokens end together.

Both tokenizers cut a text's bytes into tokens. A dictionary per tokenizer leads from each
token's end to its index; the ends that both dictionaries hold cut the two id lists into
groups. Inside a group every stretch between neighbouring ends belongs to one token
of either list: these are the links. How many documents hold a linked pair of ids is
counted over the whole corpus, which tells the ids that stand for each other.

No token of either tokenizer spans a single space between words, so both have an end there.
A few megabytes of text form a block, in which each distinct word is tokenized and aligned
once, and whose distinct pairs, not all its links, meet the counts of the corpus.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import pieces

BLOCK_BYTES = 4 << 20
# How byte-level vocabularies cut a text before merging bytes.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space may exceed what the fast tokenizer's patterns can look back over.
LONG_SPACE = 10_000
# The only spaces that surely part the tokens of both sides.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
ALIGNED_SQL = ("id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
               "words binary, word_links binary, links binary, pairs array<long>, holders array<int>")


class Vocabulary(NamedTuple):
    """``encode`` gives the ids of each text, ``entry`` the bytes that an id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    entry: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library.

    Where ids follow the order of the merges, as is usual, the much faster tiktoken gives the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in word): k for word, k in model["vocab"].items() if set(word) <= letters.keys()}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    in_order = [model["vocab"][word] for word in merged] == [*range(256, 256 + len(merged))]
    exact = Tokenizer.from_file(path)
    exact.encode_special_tokens = True
    entry = [b""] * (max(exact.get_vocab().values()) + 1)
    for word, k in exact.get_vocab().items():
        entry[k] = bytes(letters[c] for c in word) if set(word) <= letters.keys() else word.encode()
    ranks = {word: k for word, k in ranks.items() if k < 256 + len(merged)}
    fast = tiktoken.Encoding("bytes", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def encode(texts: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(text) if fast and not _long_space(text)
                else exact.encode(text, add_special_tokens=False).ids for text in texts]

    return Vocabulary(encode, entry)


def _long_space(text: str) -> bool:
    return len(text) > LONG_SPACE and any(
        text[i:i + LONG_SPACE // 2].isspace() for i in range(0, len(text), LONG_SPACE // 2))


@functools.cache
def pieces_of_text(path: str) -> Vocabulary:
    """A SentencePiece model, whose pieces write a space as U+2581 and may stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    entry = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
             else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), entry)


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of the numbers below ``size`` with room for a mark, and which bytes count."""
    width = len(str(size))
    digits = np.array([list(str(k).rjust(width).encode()) + [0] for k in range(size)], np.uint8)
    return digits, digits != ord(" ")


class Groups(NamedTuple):
    """Of many words: ids of both lists, and where each group ends in them."""

    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray
    sizes: np.ndarray  # a row per word: ids of either list, groups


def words_of(text: str) -> list[str]:
    """The parts of ``text`` between single spaces."""
    if "  " in text or text[0] == " " or text[-1] == " ":
        return SINGLE_SPACE.split(text)
    return text.split(" ")


def _given_back(words: list[str], own: list[list[int]], entry: list[bytes]) -> list[bool]:
    """Whether the tokens of each word, after a space, give back its bytes."""
    return [b"".join(map(entry.__getitem__, ids)) == b" " + word.encode() for word, ids in zip(words, own)]


def grouped(words: list[str], first: Vocabulary, second: Vocabulary) -> Groups:
    """Cut the id lists of the words, with a space before each, where tokens of both end.
    A word whose tokens don't give back its bytes has none."""
    lists = [first.encode([" " + word for word in words]), second.encode(words)]
    whole = "".join([" " + word for word in words]).encode()
    ids = [list(chain.from_iterable(own)) for own in lists]
    if any(b"".join(map(v.entry.__getitem__, flat)) != whole for v, flat in zip((first, second), ids)):
        good = [all(x) for x in zip(*(_given_back(words, own, v.entry) for v, own in zip((first, second), lists)))]
        lists = [[part if x else [] for part, x in zip(own, good)] for own in lists]
        ids = [list(chain.from_iterable(own)) for own in lists]
    index_at_end = [dict(zip(accumulate([len(v.entry[k]) for k in flat]), count(1)))
                    for v, flat in zip((first, second), ids)]
    shared = sorted(index_at_end[0].keys() & index_at_end[1].keys())
    cut_a, cut_b = (np.fromiter(map(at.__getitem__, shared), np.int64, len(shared)) for at in index_at_end)
    n_a, n_b = (np.fromiter(map(len, own), np.int64, len(words)) for own in lists)
    n_groups = np.diff(np.searchsorted(cut_a, np.concatenate([[0], np.cumsum(n_a)]), "right"))
    return Groups(np.array(ids[0], np.int64), np.array(ids[1], np.int64), cut_a, cut_b,
                  np.column_stack([n_a, n_b, n_groups]))


def written(found: Groups) -> list[str]:
    """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
    a, b = (list(map(str, ids.tolist())) for ids in (found.a, found.b))
    cut_a, cut_b = ([0, *cut.tolist()] for cut in (found.cut_a, found.cut_b))
    groups = [f"{a[i]}|{b[k]}" if j - i == 1 == m - k else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
              for i, j, k, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])]
    ends = [0, *np.cumsum(found.sizes[:, 2]).tolist()]
    return [";".join(groups[i:j]) for i, j in zip(ends, ends[1:])]


def linked(found: Groups, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The word and the pair of ids of every link, one for each stretch between neighbouring ends
    of a group's slices. ``lengths`` holds the bytes of every id."""
    a, b = found.a, found.b
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end_a, end_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    ends = _distinct(np.concatenate([end_a, end_b]))
    of_a, of_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
    return np.repeat(np.arange(len(found.sizes)), found.sizes[:, 0])[of_a], a[of_a] << 32 | b[of_b]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte, highest bytes first: sorted or small ones compress well so."""
    return numbers.astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel().astype(np.int64)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])] if len(numbers) else numbers


def _expanded(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The members of each of the given slices, which end at ``ends``, one slice after the other."""
    size = np.diff(ends)[places]
    return np.arange(size.sum()) + np.repeat(ends[places] - np.cumsum(size) + size, size)


def _block(ids: pa.Array, texts: pa.Array, first: Vocabulary, second: Vocabulary, lengths: tuple) -> pa.Table:
    parts = [words_of(text) if text else [] for text in texts.to_pylist()]
    known = dict(zip(dict.fromkeys(chain.from_iterable(parts)), count()))
    found = grouped(list(known), first, second)
    groups = written(found)
    word, pair = linked(found, lengths)
    pairs, links = np.unique(pair, return_inverse=True)
    ends = np.searchsorted(word, np.arange(len(known) + 1))

    places = [list(map(known.__getitem__, part)) for part in parts]
    lost = set(np.flatnonzero(found.sizes[:, 2] == 0).tolist())
    if lost:
        places = [own if lost.isdisjoint(own) else [] for own in places]
    shown = [";".join(map(groups.__getitem__, own)) for own in places]
    of_text = np.repeat(np.arange(len(texts)), [*map(len, places)])
    flat = np.fromiter(chain.from_iterable(places), np.int64, len(of_text))
    counts = np.column_stack([found.sizes, np.diff(ends)])
    sums = [np.bincount(of_text, column[flat], len(texts)).astype(np.int64) for column in counts.T]

    once = _distinct(of_text * max(len(known), 1) + flat)  # a text's distinct words, then its distinct pairs
    of_once, once = np.divmod(once, max(len(known), 1))
    held = links[_expanded(once, ends)] + np.repeat(of_once, np.diff(ends)[once]) * max(len(pairs), 1)
    holders = np.bincount(_distinct(held) % max(len(pairs), 1), minlength=len(pairs))
    nothing = [None] * (len(texts) - 1)
    return pa.table([
        ids, *sums, pa.array(shown, pa.string()),
        np.full(len(texts), int.from_bytes(os.urandom(8), "little", signed=True)),
        pa.array([_packed(np.sort(np.array(own, np.int64))) for own in places], pa.binary()),
        pa.array([_packed(np.diff(ends)), *nothing], pa.binary()), pa.array([_packed(links), *nothing], pa.binary()),
        pa.array([pairs, *nothing], pa.list_(pa.int64())), pa.array([holders, *nothing], pa.list_(pa.int32())),
    ], [part.split()[0] for part in ALIGNED_SQL.split(", ")])


def aligned(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The aligned token ids of every text under a byte-level BPE (a) and a SentencePiece model (b).

    Returns per row ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, such as
    ``464|450;3797,0|6635`` (ids of a, then of b, group by group), besides the columns that
    ``id_pairs`` and ``with_counts`` need. Write the result before using these: blocks
    are named anew when it is computed again. A space goes before each text. Null and
    empty texts, and texts that the tokens of either side don't give back (as pieces do with
    U+2581), have no tokens and an empty ``groups``. Repeated rows are documents of their own.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(byte_bpe), pieces_of_text(piece_bpe)
        lengths = tuple(np.array([*map(len, v.entry)], np.int64) for v in (first, second))
        for batch in batches:
            for i, j in pieces(batch["text"], BLOCK_BYTES):
                part = batch.slice(i, j - i)
                yield from _block(part["id"], part["text"], first, second, lengths).to_batches()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(align, ALIGNED_SQL)


def id_pairs(found: DataFrame) -> DataFrame:
    """Every linked pair of ids: ``pair`` (``a_id`` * 2**32 + ``b_id``), ``a_id``, ``b_id``, ``documents``
    that hold it, and whether it is ``best``, the commonest or one of the commonest of its ``a_id``.

    One row per id of the first vocabulary is broadcast.
    """
    counts = (found.where("pairs is not null")
              .select(F.inline(F.arrays_zip("pairs", "holders")))
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("documents"))
              .select("pair", F.shiftright("pair", 32).cast("int").alias("a_id"),
                      F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b_id"), "documents"))
    most = counts.groupBy("a_id").agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), "a_id").select(
        "pair", "a_id", "b_id", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_counts(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """``found`` with ``n_best``, its links whose pair is the commonest of its first id, and ``count_sum``,
    the documents of the pairs summed over all its links. ``pairs`` is from ``id_pairs``."""
    inner = ["block", "words", "word_links", "links"]
    kept = [c for c in found.columns if c not in (*inner, "pairs", "holders")]
    answers = (found.where("pairs is not null")
               .select(F.col("block").alias("asked"), F.posexplode("pairs").alias("place", "pair"))
               .join(pairs.select("pair", "documents", "best"), "pair")
               .select("asked", "place", "documents", "best"))
    schema = found.select(kept).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema

    def add(key: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
        ends, links = (next(_unpacked(x.as_py()) for x in docs[c] if x.is_valid) for c in ("word_links", "links"))
        ends = np.concatenate([[0], np.cumsum(ends)])
        words = [_unpacked(x.as_py()) for x in docs["words"]]
        flat = np.concatenate(words)
        cuts = np.cumsum([0, *map(len, words)])
        found = docs.select(kept)
        for name, column in ("n_best", "best"), ("count_sum", "documents"):
            value = np.zeros(len(counts), np.int64)
            value[counts["place"].to_numpy()] = counts[column].to_numpy()
            by_word = np.diff(np.concatenate([[0], np.cumsum(value[links])])[ends])
            sums = np.diff(np.concatenate([[0], np.cumsum(by_word[flat])])[cuts])
            found = found.append_column(name, pa.array(sums, pa.int64()))
        return found

    return (found.select(*kept, *inner).groupBy("block")
            .cogroup(answers.groupBy("asked")).applyInArrow(add, schema))
