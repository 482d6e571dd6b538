from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import weighted_samples as ws
from tests.llm.texts import ODD, prose


def jaccard(a: str, b: str, length: int) -> float:
    x, y = (Counter(tuple(w[i:i + length]) for i in range(len(w) - length + 1))
            for w in (a.lower().split(), b.lower().split()))
    return sum((x & y).values()) / sum((x | y).values())


@pytest.mark.parametrize("length", [1, 5])
def test_collisions_estimate_generalised_jaccard(length):
    for seed in range(4):
        base = prose(seed, 900, 120).split()
        other = base[:900 - 150 * seed] + prose(seed + 50, 300, 40).split()
        a, b = " ".join(base + base[:200]), " ".join(other + other[:100] * 3)
        one, two = ws.fingerprints_of(pa.array([a, b]), 4000, length)
        same = sum(one[i:i + 2] == two[i:i + 2] for i in range(0, 8000, 2)) / 4000
        assert same == pytest.approx(jaccard(a, b, length), abs=0.035)


def test_odd_texts(spark):
    texts = [*ODD, *ODD, "ONE", "five words make one term", "five  WORDS make\none term"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r[1] for r in docs.select("doc_id", ws.fingerprint(F.col("text"))).orderBy("doc_id").collect()]
    assert all(len(p) == 2 * ws.SAMPLES for p in got)
    assert got[:len(ODD)] == got[len(ODD):2 * len(ODD)]
    assert got[-3] == got[ODD.index("one")] and got[-1] == got[-2]
    assert got[0] == got[1] == got[2] == bytes(2 * ws.SAMPLES)
    pairs = spark.createDataFrame([(got[0], got[0]), (got[3], got[4]), (None, got[1])], "a binary, b binary")
    assert [r[0] for r in pairs.select(ws.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, None]
