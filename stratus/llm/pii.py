"""Personal data in texts: strict formats, and boosted trees for spans written another way.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone
numbers. Spans in the strict format of a kind always count. Loose generators
also propose every address-like span, and every span of whole digit groups that
could be a number, so numbers side by side are proposed one by one as well as
together. One set of boosted trees per kind scores the proposals from their
format and surroundings. A span is added when its score passes the kind's
calibrated threshold and no better one overlaps it.

The trees learn from the corpus itself: strict spans of a bounded sample of
texts, the same spans written in looser ways, and spoilt copies that are no
personal data (a failing card checksum, an address part above 255), each alone
and next to another number. Half of the sample sets each threshold, the lowest one that keeps 99% precision there.

NULL and empty texts hold nothing. Positions count code points from 0.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every number of the strict formats lies in such a run.
NUMERIC = re.compile(r"[0-9+][0-9+ ().-]{6,}")
# Loose forms: digit groups with any of these separators, an address with its marks spelt out.
LOOSE_NUMBERS = re.compile(r"[0-9](?:[ ()./_-]{0,3}+[0-9]){6,}+")
GROUP = re.compile("[0-9]+")
LEAST_DIGITS, MOST_DIGITS = 7, 24
LOOSE_AT = re.compile(r" ?[\[({<]at[\])}>] ?|@")
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[({<]dot[\])}>] ?)[A-Za-z0-9-]+)+")
SAMPLE = 3000
SAMPLE_CHARS = 20_000
PRECISION = 0.99
BATCH = 4096  # proposals scored at once


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def addresses(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of a local part, a match of ``at`` and a match of ``domain``, from the left."""
    free = 0
    for m in at.finditer(text):
        start = m.start() - len(before := text[free : m.start()]) + len(before.rstrip(LOCAL))
        if start < m.start() and (host := domain.match(text, m.end())):
            yield start, host.end()
            free = host.end()
        else:
            free = max(free, m.end())


def strict_spans(text: str) -> list[Span]:
    """Spans in strict format, by kind and then position; those of one kind never overlap."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = [("email", *s) for s in addresses(text, re.compile("@"), DOMAIN)]
    for run in NUMERIC.finditer(text):
        a, b = run.span()
        found["ip"] += [("ip", *m.span()) for m in IP.finditer(text, a, b) if valid_ip(m[0])]
        for m in CARD.finditer(text, a, b):
            if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
                found["card"].append(("card", *m.span()))
        found["phone"] += [("phone", *m.span()) for m in PHONE.finditer(text, a, b) if 8 <= len(digits_of(m[0])) <= 15]
    return [s for k in KINDS for s in found[k]]


def merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The parts of the text that the spans cover, from the left."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if out and a < out[-1][1]:
            a, b = out[-1][0], max(b, out.pop()[1])
        out.append((a, b))
    return out


def numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of whole digit groups with 7 to 24 digits, outside the sorted spans ``taken``; they overlap."""
    free = 0
    for stop, after in [*taken, (len(text), len(text))]:
        for run in LOOSE_NUMBERS.finditer(text, free, stop):
            groups = [g.span() for g in GROUP.finditer(text, *run.span())]
            for i, (start, _) in enumerate(groups):
                digits = 0
                for a, b in groups[i : i + MOST_DIGITS]:
                    digits += b - a
                    if digits > MOST_DIGITS:
                        break
                    if digits >= LEAST_DIGITS:
                        yield start - (start > free and text[start - 1] in "+("), b
        free = max(free, after)


def proposals(text: str, strict: list[Span]) -> Iterator[tuple[int, int]]:
    """Spans outside the strict ones that could be personal data of some kind; they may overlap."""
    taken = merged(strict)
    for start, end in addresses(text, LOOSE_AT, LOOSE_DOMAIN):
        after = bisect(taken, start, key=lambda s: s[1])
        if after == len(taken) or end <= taken[after][0]:
            yield start, end
    yield from numbers(text, taken)


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and a view of what stands around it."""
    span = text[start:end]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    digits, before, after = digits_of(span), text[max(0, start - 24) : start], text[end : end + 2]
    word = re.sub(r"\W", "", (before.split() or [""])[-1]).lower()
    return [
        len(span), len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
        span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("/") + span.count("_"),
        span[:1] == "+", sum(c.isalpha() for c in span), "@" in span, luhn(digits),
        len(groups) == 4 and max(int(g) for g in re.findall("[0-9]+", span)) <= 255,
        before[-1:].isalnum(), before[-1:] in "=\"'#/.-" and before != "", after[:1].isalnum(), after[:1] in "\"'/-_",
        len(word), zlib.crc32(word.encode()) % 8,
    ]


def variants(kind: str, span: str) -> Iterator[tuple[str, str | None]]:
    """The span in looser writing, and spoilt copies that belong to no kind."""
    yield span, kind
    digits = "".join(map(str, digits_of(span)))
    if kind == "email":
        yield span.replace("@", " [at] "), kind
        yield span.replace("@", "(at)").replace(".", "(dot)"), kind
    elif kind == "ip":
        yield re.sub("^[0-9]+", "734", span), None
        yield span.replace(".", "/"), None
    elif kind == "card":
        yield from ((mark.join(re.findall(".{1,4}", digits)), kind) for mark in "/ ")
        yield digits[:-1] + str((int(digits[-1]) + 1) % 10), None
    else:
        yield re.sub(r"^\+[0-9]+ ", "", span), kind
        yield digits[-8:], None
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", None


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and thresholds by kind; kinds without examples have none."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]

    def added(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposed spans that pass a threshold and touch neither a strict span nor each other."""
        spans = proposals(text, strict) if self.trees else iter(())
        passed = []
        while part := list(islice(spans, BATCH)):
            x = np.array([features(text, *s) for s in part], dtype=float)
            margins = np.array([self.trees[k](x) - self.thresholds[k] for k in self.trees])
            best, kind = margins.max(axis=0), margins.argmax(axis=0)
            passed += [(-best[i], *part[i], list(self.trees)[kind[i]]) for i in np.flatnonzero(best >= 0)]
        out: list[Span] = []  # by position
        for _, a, b, kind in sorted(passed):
            at = bisect(out, a, key=lambda s: s[1])
            if (at == 0 or out[at - 1][2] <= a) and (at == len(out) or b <= out[at][1]):
                out.insert(at, (kind, a, b))
        return out

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Strict spans, and all spans, both by kind and position."""
        strict = strict_spans(text)
        return strict, sorted(strict + self.added(text, strict), key=lambda s: (KINDS.index(s[0]), s[1]))


def examples(text: str, at: int, size: int, label: str | None, beside: tuple[int, int]) -> Iterator[tuple[list[float], str | None]]:
    """The span of ``size`` at ``at`` with its label, and all proposals that cut it or go beyond it.

    What is proposed inside ``beside`` alone, the number next to the span, is left out.
    """
    yield features(text, at, at + size), label
    for a, b in proposals(text, strict_spans(text)):
        if a < at + size and at < b and (a, b) != (at, at + size) and not (beside[0] <= a and b <= beside[1]):
            yield features(text, a, b), None


def fit_model(texts: list[str]) -> SpanModel:
    rows, labels, halves = [], [], []
    other = "0000000"
    for i, text in enumerate(texts):
        found: list[tuple[list[float], str | None]] = []
        strict = strict_spans(text)
        for kind, a, b in strict:
            before, after = text[:a][-40:], text[b : b + 8]
            at = len(before)
            for span, label in variants(kind, text[a:b]):
                found += examples(before + span + after, at, len(span), label, (0, 0))
                if kind in ("card", "phone"):
                    n, m = len(span), len(other) + 1
                    found += examples(f"{before}{span} {other}{after}", at, n, label, (at + n, at + n + m))
                    found += examples(f"{before}{other} {span}{after}", at + m, n, label, (at, at + m))
            if kind in ("card", "phone"):
                other = text[a:b]
        # A number that is strict by itself and only hidden by its neighbours proves nothing.
        found += [(features(text, a, b), None) for a, b in proposals(text, strict) if not strict_spans(text[a:b])]
        rows += [x for x, _ in found]
        labels += [label for _, label in found]
        halves += [i % 2 == 0] * len(found)
    trees, thresholds = {}, {}
    x, half = np.array(rows, dtype=float), np.array(halves, dtype=bool)
    for kind in KINDS:
        y = np.array([label == kind for label in labels], dtype=float)
        if y.sum() >= 20 and y[half].any() and y[~half].any():
            model = fit(x[half], y[half])
            scores = model(x[~half])
            order = np.argsort(-scores)
            precise = np.cumsum(y[~half][order]) >= PRECISION * np.arange(1, len(order) + 1)
            precise &= np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores pass together
            if precise.any():
                trees[kind], thresholds[kind] = model, max(0.5, float(scores[order][precise][-1]))
    return SpanModel(trees, thresholds)


def learn(docs: DataFrame, text_column: str = "text", sample: int = SAMPLE) -> SpanModel:
    """Fit the trees on at most ``sample`` texts that hold an address or a long number.

    The texts are chosen by hash, from the different ones of up to 20,000
    characters. They only shape the model; the search itself covers every text in
    full. A threshold for the hash, from an estimate of their number, keeps what
    reaches the driver at about ``sample`` texts, however large the table is.
    """
    text = F.col(text_column)
    fitting = docs.where((F.length(text) <= SAMPLE_CHARS) & text.rlike(r"@|[0-9][0-9 ().-]{5,}[0-9]"))
    order = F.xxhash64(text)
    different = fitting.agg(F.approx_count_distinct(order)).first()[0]
    share = min(1.0, 1.2 * sample / max(different, 1))
    few = fitting.where(F.shiftrightunsigned(order, 11) <= int(share * 2**53)).select(text.alias("text")).distinct()
    chosen = few.orderBy(F.xxhash64("text"), "text").limit(sample)
    return fit_model([r.text for r in chosen.collect()])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; spans that overlap become one."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def personal_data(text: Column, model: SpanModel) -> Column:
    """Struct ``strict, spans, redacted``: spans as ``kind:start:end``, comma-joined, and the text without them.

    ``redacted`` is NULL where there is nothing to redact.
    """

    @F.pandas_udf("strict string, spans string, redacted string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                strict, spans = model.spans(text or "")
                rows.append((joined(strict), joined(spans), redacted(text, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["strict", "spans", "redacted"])

    return find(text)


def redact(docs: DataFrame, model: SpanModel | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with every found span in ``text_column`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``."""
    found = personal_data(F.col(text_column), model or learn(docs, text_column))
    return docs.withColumn(text_column, F.coalesce(found["redacted"], F.col(text_column)))
