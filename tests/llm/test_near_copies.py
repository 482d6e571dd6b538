from __future__ import annotations

import itertools
import re

import numpy as np
from xxhash import xxh64_intdigest

from shoplens.llm import simhash
from shoplens.llm.components import components
from tests.llm.texts import ODD, prose

SCHEMA = "doc_id long, text string, salt string, id string"


def plain_fingerprint(text: str | None, length: int = 3) -> int:
    """The definition, bit by bit."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i:i + length] for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = list(ODD)
    for k in range(12):
        base = prose(k, 300).split()
        texts.append(" ".join(base))
        for j in range(1, 4):  # near copies, each further from the first
            base[40 * j] = f"changed{j}"
            texts.append(" ".join(base))
    texts += [texts[20], texts[20].upper(), prose(5, 2), None]
    rows = [(7 * i % 101, t, "x", "y") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    groups = plain_groups(prints)
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert len(got) == len(rows)
    assert len(set(groups.values())) < len(rows) - 20


def test_long_text_in_pieces(monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 50)
    for text in [prose(1, 200), "ab", "a b", "x" * 400, prose(2, 3) + " " + "y" * 90 + " z"]:
        assert simhash.fingerprint_of(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_masks_miss_any_three_positions():
    masks = [m % (1 << 64) for m in simhash.covering_masks(3)]
    for trio in itertools.combinations(range(64), 3):
        differing = sum(1 << b for b in trio)
        assert any(m & differing == 0 for m in masks)


def test_large_bucket_is_split_without_losing_links(monkeypatch):
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 1 << 12, 300).astype(np.uint64) << np.uint64(20)
    prints = np.unique(prints)
    ids = np.arange(len(prints))

    def groups():
        own = {int(i): int(i) for i in ids}
        found = [(int(a), int(b)) for a, bs in simhash.spanning_links(prints, ids, 3) for b in bs]
        for _ in ids:
            for a, b in found:
                own[a] = own[b] = min(own[a], own[b])
        return own

    whole = groups()
    monkeypatch.setattr(simhash, "SPLIT_ABOVE", 10)
    assert groups() == whole == plain_groups(dict(zip(ids.tolist(), prints.tolist())))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d", "", ""), (1, "a b c d", "", ""), (None, "a b c d", "", ""), (2, None, "", "")]
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 2)]
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {k: 100 for k in range(101, 160)}
