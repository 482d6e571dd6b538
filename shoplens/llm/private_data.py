"""Personal data in texts: rules, plus spans learned from labelers that vote.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers in
their plain forms. Looser patterns propose more spans, such as numbers without
a country code or addresses written with "(at)". Labelers (the rules, gazetteers, the
words before a span, the digits themselves) vote on every span of the corpus.
Expectation-maximisation estimates how reliable each labeler is, and the
resulting labels train a classifier on the spans' form, which decides on the
proposed ones. A rule's span is always kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, rule: boolean>>"
ACCEPT = 0.9
CONTEXT = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

# Forms that are personal data only sometimes.
PROPOSED = {
    "email": re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,14}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
# Words before a span that speak for its kind, and words that speak for some other number.
SPEAKS_FOR = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|reach|correo|kontakt|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|client|login|logged|from)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|fax|mobile|cell|dial|telefon|tel[eé]fono)\b", re.I),
}
SPEAKS_AGAINST = re.compile(r"\b(version|isbn|issn|order|invoice|item|figure|table|page|id|no)\b[.:# ]*$", re.I)
# Gazetteers: common top-level domains, first digits of card issuers, networks that name no person.
TOP_LEVEL = frozenset("com org net edu gov info io de fr es it uk eu nl ch at be us ca au".split())
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "65", "30", "36", "38", "35")
SHARED_NETWORKS = ("0.", "10.", "127.", "192.168.", "169.254.", "255.")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest name before it and a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans the rules find, leftmost first and without overlap within a kind."""
    if not _ANY.search(text):
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def proposed_spans(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further spans worth a vote: those of the looser patterns that touch no found span."""
    marked = "at)" in text or "at]" in text
    if not marked and not _ANY.search(text):
        return []
    taken, more = sorted((a, b) for _, a, b in found), []
    starts = [a for a, _ in taken]
    for kind in KINDS:
        if kind == "email" and not marked:
            continue
        for m in PROPOSED[kind].finditer(text):
            k = np.searchsorted(starts, m.end())
            if k and max(b for _, b in taken[max(0, k - 4):k]) > m.start():
                continue
            if kind != "card" or passes_luhn(_digits(m[0])):
                more.append((kind, *m.span()))
    return more


def votes(text: str, span: tuple[str, int, int], rule: bool) -> tuple[int, int, int, int]:
    """Votes of the rules, the gazetteers, the context and the digits: 1 for, -1 against, 0 none."""
    kind, a, b = span
    own, before = text[a:b], text[max(0, a - CONTEXT):a]
    digits = _digits(own)
    gazetteer = {"email": lambda: re.split(r"[.)\] ]", own)[-1].lower() in TOP_LEVEL,
                 "ip": lambda: not own.startswith(SHARED_NETWORKS),
                 "card": lambda: digits.startswith(ISSUERS),
                 "phone": lambda: rule or digits[0] not in "01"}[kind]()
    context = 1 if SPEAKS_FOR[kind].search(before) else -1 if SPEAKS_AGAINST.search(before) else 0
    varied = 0 if kind == "email" else 1 if len(set(digits)) >= 4 else -1
    return 1 if rule else 0, 1 if gazetteer else -1, context, varied


def form(text: str, span: tuple[str, int, int]) -> tuple[int, ...]:
    """What a span looks like, in few distinct values: kind, length, separators, neighbours."""
    kind, a, b = span
    own = text[a:b]
    marks = sum(not c.isalnum() for c in own)
    return (KINDS.index(kind), min((b - a) // 4, 9), min(marks, 5),
            int(a > 0 and not text[a - 1].isspace()), int(b < len(text) and text[b].isalnum()),
            int("(" in own or "[" in own))


def _encoded(forms: np.ndarray) -> np.ndarray:
    """One column per value of each trait of the form, within its kind."""
    sizes = (4, 10, 6, 2, 2, 2)
    parts = [np.eye(4)[forms[:, 0]]]
    for k in range(1, 6):
        parts.append(np.eye(4 * sizes[k])[forms[:, 0] * sizes[k] + forms[:, k]])
    return np.hstack(parts)


class SpanModel(NamedTuple):
    """``weights`` per trait, the last one constant; ``reliability`` holds P(vote | label)."""

    weights: np.ndarray
    reliability: np.ndarray

    def chance(self, forms: list[tuple[int, ...]]) -> np.ndarray:
        x = _encoded(np.array(forms))
        return 1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))


def estimate_labels(patterns: np.ndarray, kinds: np.ndarray, counts: np.ndarray,
                    rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each vote pattern to be personal data, and the labelers' reliabilities.

    Expectation-maximisation over patterns with their counts. Votes are taken as
    independent given the label. A few pseudo-votes for "mostly right" fix which
    of the two labels is which.
    """
    prior = np.full(len(KINDS), 0.5)
    start = np.array([[0.6, 0.2, 0.2], [0.2, 0.2, 0.6]])  # P(vote -1, 0, 1) for labels 0 and 1
    table = np.repeat(start[:, None], patterns.shape[1], axis=1)
    column = patterns + 1
    labeler = np.arange(patterns.shape[1])
    for _ in range(rounds):
        odds = np.log(table[:, labeler, column]).sum(axis=2)
        diff = odds[1] - odds[0] + np.log(prior[kinds] / (1 - prior[kinds]))
        chance = 1 / (1 + np.exp(-np.clip(diff, -30, 30)))
        for label, share in ((0, 1 - chance), (1, chance)):
            sums = np.stack([np.bincount(column[:, k], share * counts, 3) for k in labeler])
            sums += 10 * start[label]
            table[label] = sums / sums.sum(axis=1, keepdims=True)
        prior = (np.bincount(kinds, chance * counts, len(KINDS)) + 1) / (
            np.bincount(kinds, counts, len(KINDS)) + 2)
    return chance, table


def train_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from all spans of all texts.

    Spans are counted by votes and form, which take few values, so what reaches
    the driver doesn't grow with the corpus. Without any span the model
    accepts nothing beside the rules' spans.
    """

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                found = rule_spans(text)
                for rule, spans in (True, found), (False, proposed_spans(text, found)):
                    seen.update((*votes(text, s, rule), *form(text, s)) for s in spans)
        rows = np.array([[*k, n] for k, n in seen.items()], np.int64).reshape(-1, len(names) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=[*names, "n"])

    names = [*(f"vote{k}" for k in range(4)), *(f"form{k}" for k in range(6))]
    schema = ", ".join(f"{n} long" for n in [*names, "n"])
    seen = (docs.select(F.col(text_col).alias("text")).mapInArrow(patterns, schema)
            .groupBy(names).agg(F.sum("n").alias("n")).orderBy(names).toPandas())
    traits = _encoded(np.zeros((1, 6), int)).shape[1]
    if seen.empty:
        weights = np.zeros(traits + 1)
        weights[-1] = -30.0
        return SpanModel(weights, np.zeros((2, 4, 3)))
    forms, counts = seen[names[4:]].to_numpy(), seen["n"].to_numpy(float)
    label, reliability = estimate_labels(seen[names[:4]].to_numpy(), forms[:, 0], counts)
    x = np.hstack([_encoded(forms), np.ones((len(seen), 1))])
    share = counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - label)) + 1e-4 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return SpanModel(weights, reliability)


def spans_of(text: str | None, model: SpanModel) -> list[dict]:
    text = text or ""
    found = rule_spans(text)
    more = proposed_spans(text, found)
    if more:
        more = [s for s, p in zip(more, model.chance([form(text, s) for s in more])) if p >= ACCEPT]
    all_spans = [(*s, True) for s in found] + [(*s, False) for s in more]
    all_spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [{"kind": k, "start": a, "end": b, "rule": r} for k, a, b, r in all_spans]


def private_spans(text: Column, model: SpanModel) -> Column:
    """Spans of personal data in a text column, by kind and then place.

    ``start`` and ``end`` (exclusive) count code points; ``rule`` tells spans of the
    rules from learned ones. A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans_of(t.as_py(), model) for t in texts], pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())])))

    return spans(text)


def masked(text: Column, model: SpanModel) -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. A null text stays null.
    """

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([masked_text(t.as_py(), model) for t in texts], pa.string())

    return replace(text)


def masked_text(text: str | None, model: SpanModel) -> str | None:
    parts, done = [], 0
    for s in sorted(spans_of(text, model), key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            parts += [text[done:s["start"]], f"<{s['kind']}>"]
        done = max(done, s["end"])
    return "".join([*parts, text[done:]]) if parts else text
