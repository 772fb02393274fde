"""Language of texts by a string kernel: blended n-gram presence, Nyström landmarks, kernel ridge regression.

A text is lowered, all but its letters become single spaces, and it is read in
pieces of ``PIECE`` characters. The kernel of two pieces is the number of
n-grams of one to three characters that both hold, divided by the root of the
product of their own numbers. N-grams are told apart by one of ``SLOTS`` hashed
slots. Landmark pieces span a low-rank (Nyström) approximation of the kernel, in which one
ridge regression per language tells it from the rest. Landmarks and regression
are both linear in a piece's presence vector, so they fold into one matrix, and
a batch of pieces is scored by a single matrix product. A text's score is the
mean over all its pieces.

NULL texts and texts without a letter are ``und`` with score 0, as is every
text when no labelled text was given. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .token_counts import portions

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
OTHERS = re.compile(r"[\W\d_]+")
PIECE = 256
LONGEST = 3
SLOTS = 1 << 13
BATCH = 512  # pieces in one matrix product
MIX = np.uint64(0x9E3779B97F4A7C15)

SAMPLE = 400  # labelled texts for each language
EXCERPT = 1200  # characters of each
LANDMARKS = 100  # for each language
RIDGE = 1e-2


def pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams as slots, one row for each length, the piece of each position, and the text of each piece."""
    plain = [" " + OTHERS.sub(" ", t.lower()).strip() + " " for t in texts]
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    code = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    count = -(-sizes // PIECE)
    inside = np.arange(len(code)) - np.repeat(starts, sizes)
    piece = np.repeat(np.cumsum(count) - count, sizes) + inside // PIECE
    left = np.repeat(sizes, sizes) - inside
    slots, h = np.empty((LONGEST, len(code)), np.int32), np.zeros(len(code), np.uint64)
    for n in range(LONGEST):
        h = (h + np.append(code[n:], np.zeros(min(n, len(code)), np.uint64)) + np.uint64(n + 1)) * MIX
        # An n-gram that would run past the end of its text is the shorter one before it.
        slots[n] = np.where(left > n, (h >> np.uint64(40)) % np.uint64(SLOTS), slots[n - 1] if n else 0)
    return slots, piece, np.repeat(np.arange(len(texts)), count)


def presence(slots: np.ndarray, piece: np.ndarray, n_pieces: int) -> Iterator[tuple[int, np.ndarray]]:
    """Batches of presence vectors, a row for each piece, with the number of the first piece."""
    cuts = np.searchsorted(piece, np.arange(0, n_pieces + BATCH, BATCH))
    for i, first in enumerate(range(0, n_pieces, BATCH)):
        rows = np.zeros((min(BATCH, n_pieces - first), SLOTS), np.float32)
        at = slice(cuts[i], cuts[i + 1])
        for own in slots:
            rows[piece[at] - first, own[at]] = 1
        yield first, rows


@dataclass(frozen=True)
class LanguageModel:
    """One column of weights per language, and what each language has without any n-gram."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score from 0 to 1 of each text."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if LETTER.search(t)] if self.languages else []
        if not known:
            return out
        slots, piece, owner = pieces([texts[i] for i in known])
        scores = np.empty((len(owner), len(self.languages)))
        for first, rows in presence(slots, piece, len(owner)):
            found = rows @ self.weights
            scores[first : first + len(rows)] = found[:, :-1] / np.sqrt(found[:, -1:]) + self.bias
        size = np.bincount(piece, minlength=len(owner))
        mean = np.stack([np.bincount(owner, s * size) for s in scores.T], axis=1) / np.bincount(owner, size)[:, None]
        best = mean.argmax(axis=1)
        for i, k, s in zip(known, best, mean[np.arange(len(best)), best], strict=True):
            out[i] = self.languages[k], float(np.clip((s + 1) / 2, 0, 1))
        return out


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression on landmarks drawn evenly from every language."""
    languages = sorted(set(labels))
    usable = [i for i, t in enumerate(texts) if LETTER.search(t)]
    if not usable:
        return LanguageModel([], np.zeros((SLOTS, 1), np.float32), np.zeros(0))
    slots, piece, owner = pieces([texts[i] for i in usable])
    label = np.array([languages.index(labels[i]) for i in usable])[owner]
    rng = np.random.default_rng(5)
    chosen = np.concatenate([rng.permutation(np.flatnonzero(label == k))[:LANDMARKS] for k in range(len(languages))])
    unit = lambda rows: rows / np.sqrt(rows.sum(axis=1, keepdims=True))
    marks = np.empty((len(chosen), SLOTS), np.float32)
    for first, rows in presence(slots, piece, len(owner)):
        here = (chosen >= first) & (chosen < first + len(rows))
        marks[here] = unit(rows[chosen[here] - first])
    kernel = np.concatenate([unit(rows) @ marks.T for _, rows in presence(slots, piece, len(owner))]).astype(float)

    values, vectors = np.linalg.eigh(kernel[chosen])
    solid = values > 1e-6 * values.max()
    project = vectors[:, solid] / np.sqrt(values[solid])
    z, y = kernel @ project, np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = (1 / np.maximum(np.bincount(label, minlength=len(languages)), 1))[label][:, None]
    weight /= weight.sum()
    middle, level = (weight * z).sum(axis=0), (weight * y).sum(axis=0)
    centred = z - middle
    solved = np.linalg.solve((weight * centred).T @ centred + RIDGE / len(z) * np.eye(z.shape[1]), (weight * centred).T @ (y - level))
    folded = marks.T.astype(float) @ (project @ solved)
    return LanguageModel(languages, np.column_stack([folded, np.ones(SLOTS)]).astype(np.float32), level - middle @ solved)


def learn(docs: DataFrame, label_column: str = "lang", text_column: str = "text", sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` texts of each language, chosen by hash, with an excerpt of ``EXCERPT`` characters of each.

    Rows without a label or text teach nothing. One row per language and the
    excerpts go to the driver; copies of a text count as one.
    """
    rows = docs.select(F.col(label_column).cast("string").alias("label"), F.col(text_column).alias("text")).where("label IS NOT NULL AND text IS NOT NULL")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return fit([], [])
    share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, 1.5 * sample / n))))
    h = F.xxhash64("text")
    start = F.pmod(h, F.greatest(F.lit(1), F.length("text") - EXCERPT)) + 1
    chosen = rows.where(F.pmod(F.xxhash64(h), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20)).select(
        "label", F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("text")
    )
    found = sorted(map(tuple, chosen.distinct().collect()))
    return fit([text for _, text in found], [label for label, _ in found])


def language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score`` for every text."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [r for part in portions(texts) for r in model(part)]
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)
