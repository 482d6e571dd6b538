"""Words of Arrow text columns as 64-bit hashes, found with array operations.

A batch of texts is one run of UTF-8 bytes, so words are found and hashed for
all its texts at once, without a Python object per word. Letters A-Z count as
a-z. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
LONG_WORD = 1 << 16
U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15

# Word characters by UTF-8 byte: all but ASCII white space; or letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 bits."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


_POWER = _powers(_ODD, BLOCK + LONG_WORD)
_INVERSE = _powers(pow(_ODD, -1, 1 << 64), BLOCK + LONG_WORD)
_CODE = mix(np.arange(1, 257, dtype=U64) * U64(_ODD))
_CODE[65:91] = _CODE[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]
                                 or [pa.array([], pa.large_string())])
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes, or one longer text."""
    _, at = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield begin, end
        begin = end


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    data, at = text_bytes(texts)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[:-1][np.diff(at) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), U64)
    block = np.searchsorted(start, np.arange(0, len(data) + BLOCK, BLOCK))
    for k, (i, j) in enumerate(zip(block[:-1], block[1:])):
        if i == j:
            continue
        a, low = start[i:j] - k * BLOCK, k * BLOCK
        b = np.minimum(end[i:j] - low, BLOCK + LONG_WORD)
        total = np.zeros(b[-1] + 1, U64)
        np.cumsum(_CODE[data[low:low + b[-1]]] * _POWER[:b[-1]], out=total[1:])
        hashes[i:j] = mix((total[b] - total[a]) * _INVERSE[a] + (b - a).astype(U64))
    for i in np.flatnonzero(end - start > LONG_WORD):
        whole = data[start[i]:end[i]].tobytes().lower()
        hashes[i] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
    return Words(hashes, np.searchsorted(start, at))


def runs(words: Words, length: int) -> Words:
    """Hashes of all runs of ``length`` neighbouring words of a text; a text of fewer
    words, but not none, has one run of them all."""
    h, first = words
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(h)) - first[rows]
    total = h.copy()
    for k in range(1, length):
        follows = place + k < counts[rows]
        nxt = np.zeros(len(h), U64)
        nxt[:len(h) - k] = h[k:]
        total = np.where(follows, mix(total * U64(_ODD)) + nxt, total)
    kept = (place + length <= counts[rows]) | (place == 0)
    return Words(total[kept], np.concatenate([[0], np.cumsum(np.bincount(
        rows[kept], minlength=len(counts)))]).astype(np.int64))
