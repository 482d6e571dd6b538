import random
import re
from collections import Counter

from shoplens.llm.spelling import spelling_forms
from tests.llm.texts import ODD


def by_hand(texts, min_length, min_count, ratio):
    lowered = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= min_length)
    n = {w: c for w, c in n.items() if c >= min_count}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    near_words = {w: [v for v in n if v != w and abs(len(v) - len(w)) < 2 and near(w, v)] for w in n}
    form = {}
    for w, others in near_words.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n[w], len(near_words[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_forms_match_comparing_all_words(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randrange(2, 6))) for _ in range(90)]
    texts = [*ODD, "A" * 70_000, None, "b" * 300 + " " + "b" * 301, "b" * 300 + "\n" + "b" * 301]
    texts += [" ".join(draw.choices(words, [3.0 ** -k for k in range(90)], k=400)) + " Ünder under Under" for _ in range(30)]
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string").repartition(5)
    got = spelling_forms(docs, 3, 2, 2).collect()
    want = by_hand(texts, 3, 2, 2)
    assert len(got) == len(want) and {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in got} == want
    assert any(r.form and r.root != r.form for r in got)


def test_without_words(spark):
    for texts in [], [(None,), ("",), ("12 34",)], [("lonesome",)]:
        assert spelling_forms(spark.createDataFrame(texts, "text string")).count() == 0
