from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm import leaks
from tests.llm.texts import ODD, prose


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text: str | None, items: list[tuple]) -> tuple:
    words, hit, held = words_of(text), set(), set()
    for item, other in items:
        w = words_of(other)
        n = min(10, len(w))
        for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window:
                    hit |= set(range(i, i + n))
                    held.add(item)
    return len(words), len(hit), sorted(str(i) for i in held if i is not None)


def longest(text: str | None, items: list[tuple]) -> dict:
    """The longest common run of words per item id, tried from every pair of places."""
    words, best = words_of(text), {}
    for item, other in items:
        w = words_of(other)
        for i in range(len(words)):
            for j in range(len(w)):
                n = 0
                while i + n < len(words) and j + n < len(w) and words[i + n] == w[j + n]:
                    n += 1
                if n >= min(10, len(w)):
                    key = None if item is None else str(item)
                    best[key] = min(best.get(key, (0, 0, 0)), (-n, i, j))
    return {item: (-n, i, j) for item, (n, i, j) in best.items()}


def cases() -> tuple[list, list]:
    passage = prose(99, 40)
    items = [(1, passage), (2, prose(98, 12)), (3, "Two words!"), (4, None), (5, "..."), (6, passage),
             (10, "w1 w2 w3"), (None, prose(97, 15)), (11, "É Ü"), (12, "the the the"), (2, "again twice")]
    texts = [*ODD, passage, passage.upper().replace(" ", "\n - "), prose(1, 300),
             prose(2, 50) + " " + " ".join(passage.split()[5:18]) + " " + prose(3, 60),
             " ".join(passage.split()[5:14]), "x two. words y two words", prose(98, 12) * 2,
             passage + " " + prose(98, 12), " ".join([*passage.split()[20:], *passage.split()[:31], "the"]), "the " * 15,
             prose(97, 15), "again, twice", "w1 w2 w3 w1 w2 w3"]
    return items, texts


def check(spark, items, texts):
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = leaks.with_leaks(docs, bench)
    assert got.columns == [*docs.columns, "leak"]
    for r in got.collect():
        assert (r.leak.n_words, r.leak.n_hit, r.leak["items"]) == plain(r.text, items), r.text
        matches = {m["item"]: (m.words, m["at"], m.item_at) for m in r.leak.matches}
        assert matches == longest(r.text, items), r.text
        assert r.leak.longest_hit == max((n for n, _, _ in matches.values()), default=0)


def test_hits_match_word_by_word_search(spark):
    check(spark, *cases())


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 120)
    check(spark, *cases())


def test_places_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(leaks, "PAIRS", 3)
    items, texts = cases()
    bench = leaks.benchmark_suffixes(items, 10)
    small = leaks.search_shard(pa.array(texts), bench, 10)
    monkeypatch.undo()
    assert (small[2] == leaks.search_shard(pa.array(texts), bench, 10)[2]).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert leaks.with_leaks(docs, none).select("leak.n_words", "leak.n_hit").first() == (3, 0)
    assert leaks.with_leaks(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_longest_hit(spark):
    item = prose(5, 30)
    text = " ".join(["start", *item.split()[:14], "gap", *item.split()[10:27], "end"])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert leaks.with_leaks(docs, bench).select("leak.n_hit", "leak.longest_hit").first() == (31, 17)
