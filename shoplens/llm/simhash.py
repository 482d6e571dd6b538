"""Near copies by SimHash, found with covering locality-sensitive hashing.

A text's fingerprint has a bit set where more than half of its shingles' XXH64
hashes have it. Fingerprints are linked when they differ in at most ``radius``
bits. Each bit position gets a non-zero vector of ``radius + 1`` bits; each
non-zero vector v of that length keeps the positions whose vector has an odd
overlap with v. Any ``radius`` positions leave some v that keeps none of them,
so two linked fingerprints agree on all that v keeps: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.components import components
from shoplens.llm.storage import stored

SEED = 42
PIECE = 4 << 20
SPLIT_ABOVE = 4096
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_COLUMN = (np.arange(8) * 256)[None, :]


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a few megabytes of it at a time."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[begin:end].split()
        begin = end


def _bit_counts(words: list[bytes], length: int) -> tuple[np.ndarray, int]:
    """How many shingles have each hash bit, and how many shingles there are."""
    ends = list(accumulate(len(w) + 1 for w in words))
    line = b" ".join(words)
    count = max(1, len(words) - length + 1)
    cuts = map(slice, [0, *ends[:count - 1]], [e - 1 for e in ends[length - 1:]] or [len(line)])
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, cuts), repeat(SEED)),
                         np.uint64, count)
    each = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMN).ravel(), minlength=2048)
    return (each.reshape(8, 256) @ _BITS).ravel(), count


def fingerprint_of(text: str | None, length: int) -> int:
    """The 64-bit fingerprint of one text, as a signed number; 0 without words."""
    counts, total, carried = np.zeros(64, np.int64), 0, []
    parts = [p for p in _word_pieces((text or "").encode().lower()) if p]
    for k, words in enumerate(parts):
        words = carried + words
        if len(words) >= length or k == len(parts) - 1 and not total:
            more, n = _bit_counts(words, length)
            counts, total = counts + more, total + n
        carried = words[1 - length:] if length > 1 else []
    bits = np.packbits(counts * 2 > total, bitorder="little") if total else np.zeros(8, np.uint8)
    return int(bits.view(np.int64)[0])


def simhash(text: Column, length: int = 3) -> Column:
    """Fingerprint column (bigint) of a text column; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), length) for t in texts], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks (as signed numbers) of which one at least misses any ``radius`` positions."""
    vectors = (1 << (radius + 1)) - 1
    masks = [sum(1 << i for i in range(64) if ((1 + i % vectors) & v).bit_count() % 2)
             for v in range(1, vectors + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple]:
    """Links that join all fingerprints of a bucket that are reachable from each other.

    Yields (id, ids it reaches). At most one link per fingerprint, not all pairs.
    A large bucket is first cut by equal sixteenths or quarters of the
    fingerprint: of ``radius + 1`` parts, two linked fingerprints share one.
    """
    if len(prints) > SPLIT_ABOVE:
        edges = np.linspace(0, 64, radius + 2).astype(int)
        for low, high in zip(edges[:-1], edges[1:]):
            part = (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
            order = np.argsort(part, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(group) > 1:
                    yield from _reach(prints[group], ids[group], radius)
    else:
        yield from _reach(prints, ids, radius)


def _reach(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple]:
    queue: list[tuple] = []
    while len(prints):
        if not queue:
            queue, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        at, own = queue.pop()
        near = np.bitwise_count(prints ^ at) <= radius
        if near.any():
            yield own, ids[near]
            queue.extend(zip(prints[near], ids[near]))
            prints, ids = prints[~near], ids[~near]


def _bucket_links(radius: int):
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by bucket; the last bucket of a frame may go on in the next.
        held: list[pd.DataFrame] = []

        def links(frame: pd.DataFrame) -> pd.DataFrame:
            prints, ids = frame["print"].to_numpy().view(np.uint64), frame["id"].to_numpy()
            new = (np.diff(frame["mask"]) != 0) | (np.diff(frame["bucket"]) != 0)
            cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(frame)]])
            found = [pair for i in np.flatnonzero(np.diff(cuts) > 1)
                     for pair in spanning_links(prints[cuts[i]:cuts[i + 1]],
                                                ids[cuts[i]:cuts[i + 1]], radius)]
            src = np.repeat([a for a, _ in found], [len(b) for _, b in found]).astype(np.int64)
            dst = np.concatenate([b for _, b in found]) if found else src
            return pd.DataFrame({"a": src, "b": dst})

        for frame in frames:
            if not len(frame):
                continue
            tail = frame.iloc[-1]
            same = (frame["mask"] == tail["mask"]) & (frame["bucket"] == tail["bucket"])
            if same.all() and held and held[-1].iloc[-1][["mask", "bucket"]].equals(
                    tail[["mask", "bucket"]]):
                held.append(frame)
                continue
            yield links(pd.concat([*held, frame[~same]], ignore_index=True))
            held = [frame[same]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return link


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                length: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and group of near copies for every document.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``radius`` differing bits. Texts without words have fingerprint zero and are
    linked like others. Repeated rows come back repeated. A row without an id
    keeps its fingerprint, links nothing and has a null group. Other columns
    are ignored. Distinct fingerprints are compared, not documents, so a group
    of exact copies of any size counts as one.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                simhash(F.col(text_col), length).alias("print")), "simhash")
    classes = prints.where("id is not null").groupBy("print").agg(F.min("id").alias("id"))
    tables = F.explode(F.array([F.struct(F.lit(k).alias("mask"),
                                         F.col("print").bitwiseAND(F.lit(m)).alias("bucket"))
                                for k, m in enumerate(covering_masks(radius))]))
    links = (classes.select("id", "print", tables.alias("t")).select("t.*", "print", "id")
             .repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", "print")
             .mapInPandas(_bucket_links(radius), "a long, b long"))
    groups = components(links)
    named = (classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("print", F.coalesce("component", "id").alias("component_id")))
    # One fingerprint may stand for a third of all documents: its row is given once per salt.
    salts = 16
    named = named.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = prints.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int"))
    return salted.join(named, ["print", "salt"], "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
