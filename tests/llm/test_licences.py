from __future__ import annotations

import re

from shoplens.llm import licences
from tests.llm.texts import ODD, prose


def pairs_of(text: str) -> list:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(words, words[1:]))


KNOWN = [(name, set(pairs_of(text))) for name, text in licences.TEMPLATES]


def plain(text: str | None) -> tuple:
    passages = (text or "").split("\n") + [p for p in re.split(r"\n[ \t\r]*\n", text or "") if "\n" in p]
    found = []
    for p in map(pairs_of, passages):
        best = [max((2 * len(set(w) & t) / (len(set(w)) + len(t)), name) for name, t in KNOWN
                    for w in [p if i is None else p[i:i + len(t)]])
                for i in (None, *(i for i, pair in enumerate(p) if any(pair in t for _, t in KNOWN)))]
        found.append([b for b in best if b[0] >= licences.MIN_DICE])
    return (sorted({n for f in found for _, n in f}), sum(map(bool, found)),
            max((d for f in found for d, _ in f), default=0.0))


def test_notices_match_every_template_comparison(spark):
    texts = [*ODD, prose(1, 500)]
    for k, (_, notice) in enumerate(licences.TEMPLATES):
        words = notice.split()
        texts += [notice, prose(k, 30) + "\n" + notice.upper() + "\n" + prose(k + 1, 30),
                  "\n".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)) + "\n\nother text",
                  " ".join(words[:-1]), " ".join(["new", *words, "word"]), " ".join(words[::-1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    got = licences.with_licences(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.licence.names, r.licence.n_passages, r.licence.best_dice) == plain(r.text), r.text


def test_no_templates_or_rows(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    assert licences.with_licences(docs, [("none", "word")]).first().licence.names == []
    assert licences.with_licences(docs.limit(0)).count() == 0


def test_notices_inside_other_text(spark):
    isc = next(t for n, t in licences.TEMPLATES if n == "ISC").split()
    wrapped = "\n".join(" ".join(isc[i:i + 7]) for i in range(0, len(isc), 7))
    texts = {
        "Licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Foo Inc. All rights reserved.": ["all rights reserved"],
        prose(1, 40) + " It is licensed under the Mozilla Public License 2.0. " + prose(2, 40): ["MPL-2.0"],
        f"Copyright 2020 Foo Inc.\n{prose(3, 30)}\n{wrapped}\n{prose(4, 30)}": ["ISC"],
        "Code: licensed under the Apache License, Version 2.0. Pictures: licensed under CC BY-SA 4.0.":
            ["Apache-2.0", "CC-BY-SA-4.0"],
        "A licence to drive is not a notice, and neither is the right of way.": []}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licence.names for r in licences.with_licences(docs).collect()} == texts


def test_each_template_names_its_own_licence(spark):
    docs = spark.createDataFrame([(n, f"{prose(1, 9)} {t} {prose(2, 9)}") for n, t in licences.TEMPLATES],
                                 "name string, text string")
    assert [(r.name, r.text) for r in licences.with_licences(docs).collect() if r.licence.names != [r.name]] == []
