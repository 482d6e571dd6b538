"""The personal data below is made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shoplens.llm import private_data as pd_
from tests.llm.texts import ODD

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text: str | None) -> set:
    text, found = text or "", set()
    found |= {("email", *m.span()) for m in re.finditer(EMAIL, text)}
    found |= {("ip", *m.span()) for m in re.finditer(IP, text)
              if all(int(p) <= 255 for p in m[0].split("."))}
    for m in re.finditer(CARD, text):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(digits[::-1])]
        if 16 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in doubled) % 10 == 0:
            found.add(("card", *m.span()))
    return found | {("phone", *m.span()) for m in re.finditer(PHONE, text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15}


def test_rules_match_the_patterns_on_random_text():
    draw = random.Random(3)
    parts = ["@", "a", "b.c", ".", "-", " ", "+", "1", "23", "4.5", "255", "256", "(", ")", "é", "x@y.z",
             "1.2.3.4", "4111 1111 1111 1111", "+1 (406) 555-5634", "_%", "\n", "0", "00001.2.3.4"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(1, 14)))
        assert set(pd_.rule_spans(text)) == plain(text), text


def test_spans_and_masks(spark):
    texts = [*ODD, "Write to é.ana@mail.example.org or call +1 (406) 555-5634, host 10.0.0.7.",
             "é 4111-1111-1111-1111 and 1.2.3.4.5.6.7.8", "ana (at) example (dot) org", "9" * 5000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, kind int")
    model = pd_.train_spans(docs)
    got = docs.withColumn("spans", pd_.private_spans(F.col("text"), model)).withColumn(
        "masked", pd_.masked(F.col("text"), model)).collect()
    for r in got:
        rule = {(s.kind, s.start, s.end) for s in r.spans if s.rule}
        assert rule == plain(r.text)
        assert (r.masked == r.text) == (not r.spans)
    assert got[len(ODD)].masked == "Write to é<email> or call <phone>, host <ip>."


def test_votes_teach_a_form_without_rule(spark):
    rows = [(f"Please call my phone: (406) 555-{n:04d} today",) for n in range(1000, 1100)]
    rows += [(f"Phone +1 (406) 555-{n:04d} is mine",) for n in range(1000, 1100)]
    rows += [(f"see version 4{n % 10}00-1{n % 10}0-1111 of it",) for n in range(50)]
    docs = spark.createDataFrame(rows, "text string")
    model = pd_.train_spans(docs)
    assert model.reliability.shape == (2, 4, 3)
    learned = pd_.spans_of("Ring us at (212) 555-9876 soon", model)
    assert [(s["kind"], s["start"], s["end"], s["rule"]) for s in learned] == [("phone", 11, 25, False)]


def test_no_spans_at_all(spark):
    docs = spark.createDataFrame([("no data here",), (None,)], "text string")
    model = pd_.train_spans(docs)
    assert docs.select(F.size(pd_.private_spans(F.col("text"), model)).alias("n")).agg(F.sum("n")).first()[0] == 0
    assert pd_.spans_of("Ring us at (212) 555-9876 soon", model) == []
