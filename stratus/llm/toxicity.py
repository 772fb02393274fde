"""Toxicity of texts: a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. A word enters as the sum of what
is known of the word itself and of its character trigrams, so unseen spellings
are not blank. Two gated recurrent layers read a window from both ends,
attention pools their states, and one number comes out. A text's score is
that of its highest window, calibrated to the share of toxic texts among the
labels.

The network is trained in numpy on a bounded sample of labelled texts (at most
``SAMPLE`` of either label, ``TRAIN_WINDOWS`` windows of each, spread over the
text). Scoring covers every window of every text. NULL and empty texts have one
empty window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import sigmoid
from .common import ascii_words
from .token_counts import portions

WINDOW, STEP = 32, 24
HIDDEN, INPUT = 8, 16
WORD_ROWS, TRIGRAM_ROWS = 1 << 15, 1 << 12
MARKS = b".,;:!?\"'()[]{}<>*#%&$|-_"
SAMPLE = 1200
TRAIN_WINDOWS = 8
CACHE_SIZE = 150_000


def word_list(text: str | None) -> list[bytes]:
    return [w.strip(MARKS) for w in ascii_words(text)]


def rows_of(word: bytes) -> tuple[int, list[int]]:
    """Table rows of a word and of its character trigrams."""
    padded = b"<" + word + b">"
    return zlib.crc32(word) % WORD_ROWS, [zlib.crc32(padded[i : i + 3]) % TRIGRAM_ROWS for i in range(max(1, len(word)))]


def windows(n_words: int) -> np.ndarray:
    """Starts of the windows that together cover a text."""
    return np.arange(0, max(1, n_words - (WINDOW - STEP)), STEP)


class Network:
    """Parameters ``p`` and the passes through them; inputs are rows of a table of word vectors."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"word": np.zeros((WORD_ROWS, INPUT)), "trigram": rng.normal(0, 0.1, (TRIGRAM_ROWS, INPUT))}
        for side in ("ahead", "back"):
            self.p |= {f"{side}_w": draw(INPUT, 3 * HIDDEN), f"{side}_b": np.zeros(3 * HIDDEN), f"{side}_u": draw(HIDDEN, 3 * HIDDEN)}
        self.p |= {"attend": draw(2 * HIDDEN, 1), "out": draw(2 * HIDDEN, 1), "bias": np.zeros(1)}

    def vectors(self, words: list[bytes]) -> tuple[np.ndarray, list]:
        rows = [rows_of(w) for w in words]
        if not rows:
            return np.zeros((0, INPUT)), rows
        sizes = np.array([len(t) for _, t in rows])
        trigrams = np.add.reduceat(self.p["trigram"][np.concatenate([t for _, t in rows])], np.cumsum(sizes) - sizes)
        return self.p["word"][[w for w, _ in rows]] + trigrams / sizes[:, None], rows

    def run(self, gates: np.ndarray, real: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; ``gates`` (time, window, 3 * HIDDEN) hold the inputs' part."""
        u, h = self.p[f"{side}_u"].astype(gates.dtype), np.zeros((gates.shape[1], HIDDEN), gates.dtype)
        states = np.empty((*gates.shape[:2], HIDDEN), gates.dtype)
        for t in range(len(gates)) if side == "ahead" else reversed(range(len(gates))):
            a, x = h @ u, gates[t]
            zr = 0.5 + 0.5 * np.tanh(0.5 * (x[:, : 2 * HIDDEN] + a[:, : 2 * HIDDEN]))
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * a[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, a[:, 2 * HIDDEN :]))
            h = (n + z * (h - n)) * real[t]
            states[t] = h
        return states

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over time: raw score, pooled state and weights of each window."""
        pull = np.where(real[..., 0] > 0, (states @ self.p["attend"].astype(states.dtype))[..., 0], -30)
        weight = np.exp(pull - pull.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return (pooled @ self.p["out"].astype(states.dtype))[:, 0] + self.p["bias"][0], pooled, weight

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the logistic loss for inputs ``x`` (time, window, INPUT), and those of ``x``."""
        p, g, kept, states = self.p, {}, {}, []
        for side in ("ahead", "back"):
            kept[side] = []
            states.append(self.run(x @ p[f"{side}_w"] + p[f"{side}_b"], real, side, kept[side]))
        s = np.concatenate(states, axis=2)
        raw, pooled, weight = self.pool(s, real)
        error = (sigmoid(raw) - y) / len(y)
        g["out"], g["bias"] = pooled.T @ error[:, None], error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"][:, 0]
        d_pull = weight * (np.einsum("bh,tbh->tb", d_pooled, s) - np.einsum("bh,bh->b", d_pooled, pooled))
        g["attend"] = np.einsum("tb,tbh->h", d_pull, s)[:, None]
        d_states = weight[..., None] * d_pooled + d_pull[..., None] * p["attend"][:, 0]
        d_x = np.zeros_like(x)
        for side, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            u, d_u, d_h = p[f"{side}_u"], np.zeros_like(p[f"{side}_u"]), 0.0
            d_gates = np.zeros((*x.shape[:2], 3 * HIDDEN))
            for t, h, z, r, n, a in reversed(kept[side]):
                d = (d_states[t, :, part] + d_h) * real[t]
                d_n = d * (1 - z) * (1 - n**2)
                d_a = np.hstack([d * (h - n) * z * (1 - z), d_n * a * r * (1 - r), d_n * r])
                d_gates[t] = np.hstack([d_a[:, : 2 * HIDDEN], d_n])
                d_u += h.T @ d_a
                d_h = d * z + d_a @ u.T
            g[f"{side}_u"], g[f"{side}_b"] = d_u, d_gates.sum(axis=(0, 1))
            g[f"{side}_w"] = np.einsum("tbi,tbg->ig", x, d_gates)
            d_x += d_gates @ p[f"{side}_w"].T
        return g, d_x


class Scorer:
    """Raw window scores of texts; the inputs' part of the gates is kept by word."""

    def __init__(self, network: Network):
        self.network, self.rows = network, {}
        w = [network.p[f"{side}_{part}"] for part in "wb" for side in ("ahead", "back")]
        self.weights, self.bias = np.hstack(w[:2]), np.hstack(w[2:])
        self.gates = np.zeros((1, 6 * HIDDEN), np.float32)  # row 0 fills up short windows

    def lookup(self, words: list[bytes]) -> np.ndarray:
        if new := [w for w in set(words) if w not in self.rows]:
            if len(self.rows) > CACHE_SIZE:
                self.rows, self.gates, new = {}, self.gates[:1], list(set(words))
            self.rows.update(zip(new, range(len(self.gates), len(self.gates) + len(new)), strict=True))
            more = self.network.vectors(new)[0] @ self.weights + self.bias
            self.gates = np.vstack([self.gates, more.astype(np.float32)])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words = [word_list(t) for t in texts]
        flat = np.append(self.lookup([w for ws in words for w in ws]), 0)
        begin = np.cumsum([0, *map(len, words)])
        own = [windows(len(ws)) for ws in words]
        starts = np.concatenate([s + b for s, b in zip(own, begin, strict=False)])
        ends = np.repeat(begin[1:], [len(s) for s in own])
        scores = []
        for at in range(0, len(starts), 2048):
            place = starts[at : at + 2048] + np.arange(WINDOW)[:, None]
            inside = place < ends[at : at + 2048]
            gates, real = self.gates[np.where(inside, flat[np.minimum(place, len(flat) - 1)], 0)], inside[..., None].astype(np.float32)
            sides = (gates[..., : 3 * HIDDEN], gates[..., 3 * HIDDEN :])
            states = [self.network.run(g, real, side) for g, side in zip(sides, ("ahead", "back"), strict=True)]
            scores.append(self.network.pool(np.concatenate(states, axis=2), real)[0])
        return np.split(np.concatenate(scores), np.cumsum([len(s) for s in own])[:-1])


def highest(scores: list[np.ndarray]) -> np.ndarray:
    """Each text's highest window score, and a constant for the calibration."""
    return np.array([(s.max(), 1.0) for s in scores], dtype=float)


class Toxicity:
    def __init__(self, network: Network, calibration: np.ndarray):
        self.network, self.calibration, self.scorer = network, calibration, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"scorer": None}

    def __call__(self, texts: list[str]) -> np.ndarray:
        self.scorer = self.scorer or Scorer(self.network)
        return sigmoid(highest(self.scorer(texts)) @ self.calibration)


def train(texts: list[str], labels: np.ndarray, share: float, epochs: int = 10, seed: int = 5) -> Toxicity:
    """Fit the network on four fifths of the texts; the rest calibrate scores for a ``share`` of toxic texts.

    Only some windows of a toxic text are toxic. So after the first epochs each
    toxic text counts with its highest windows only; others count in full.
    """
    network, rng = Network(seed), np.random.default_rng(seed)
    held_out = rng.permutation(len(texts)) % 5 == 0
    calibration, every = ([t for t, h in zip(texts, held_out, strict=True) if h], labels[held_out]), labels
    texts, labels = [t for t, h in zip(texts, held_out, strict=True) if not h], labels[~held_out]
    words = [word_list(t) for t in texts]
    vocabulary = sorted({w for ws in words for w in ws})
    index = {w: i + 1 for i, w in enumerate(vocabulary)}
    rows = network.vectors(vocabulary)[1]
    word_row = np.array([0] + [w for w, _ in rows])
    trigram_row = np.concatenate([[0], *(t for _, t in rows)]).astype(int)
    size = np.array([1] + [len(t) for _, t in rows])
    first = np.cumsum(size) - size

    # Start from how much more often toxic texts hold a word.
    held = [np.unique([index[w] for w in ws]).astype(int) for ws in words]
    counts = [np.bincount(np.concatenate([np.empty(0, int), *(h for h, y in zip(held, labels, strict=True) if y == k)]), minlength=len(rows) + 1) for k in (0, 1)]
    odds = np.log((counts[1] + 0.5) / (labels.sum() + 1)) - np.log((counts[0] + 0.5) / ((1 - labels).sum() + 1))
    seen = (counts[0] + counts[1]) >= 5
    network.p["word"][word_row[1:][seen[1:]], 0] = np.clip(odds[1:][seen[1:]], -3, 3)

    cut, doc = [], []
    for i, ws in enumerate(words):
        starts = windows(len(ws))
        for s in starts[np.unique(np.linspace(0, len(starts) - 1, TRAIN_WINDOWS).astype(int))]:
            part = [index[w] for w in ws[s : s + WINDOW]]
            cut.append(part + [0] * (WINDOW - len(part)))
            doc.append(i)
    cut, doc = np.array(cut, dtype=int).reshape(-1, WINDOW), np.array(doc, dtype=int)
    y = labels[doc].astype(float)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    chosen, step = np.arange(len(cut)), 0
    for epoch in range(epochs):
        if epoch >= 1 and len(cut):
            raw = np.concatenate([s for s in window_scores(network, vocabulary, cut)])
            best = np.full(len(words), -np.inf)
            np.maximum.at(best, doc, raw)
            chosen = np.flatnonzero((y == 0) | (raw >= np.minimum(best[doc], np.maximum(0, best[doc] - 1))))
        for batch in np.array_split(rng.permutation(chosen), -(-len(chosen) // 256) or 1):
            if not len(batch):
                continue
            step += 1
            ids = cut[batch].T
            used, place = np.unique(ids, return_inverse=True)
            n = size[used]
            begin = np.cumsum(n) - n
            trigrams = trigram_row[np.repeat(first[used] - begin, n) + np.arange(n.sum())]
            table = network.p["word"][word_row[used]]
            table = table + np.add.reduceat(network.p["trigram"][trigrams], begin) / n[:, None]
            real = (ids > 0)[..., None].astype(float)
            g, d_x = network.gradients(table[place.reshape(ids.shape)], real, y[batch])
            d_used = np.zeros((len(used), INPUT))
            np.add.at(d_used, place.reshape(-1), (d_x * real).reshape(-1, INPUT))
            g["word"], g["trigram"] = np.zeros_like(network.p["word"]), np.zeros_like(network.p["trigram"])
            np.add.at(g["word"], word_row[used], d_used)
            np.add.at(g["trigram"], trigrams, np.repeat(d_used / n[:, None], n, axis=0))
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.001 * (g[k] ** 2 - v)
                network.p[k] -= 0.01 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    if not len(calibration[1]):
        return Toxicity(network, np.array([1.0, 0]))
    x, labels = highest(Scorer(network)(calibration[0])), calibration[1]
    weight = np.where(labels == 1, share / max(every.mean(), 1e-9), (1 - share) / max(1 - every.mean(), 1e-9))
    beta = np.zeros(2)
    for _ in range(30):
        q = sigmoid(x @ beta)
        h = (x * (weight * q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(2)
        beta -= np.linalg.solve(h, x.T @ (weight * (q - labels)) + 0.1 * beta)
    return Toxicity(network, beta)


def window_scores(network: Network, vocabulary: list[bytes], cut: np.ndarray) -> Iterator[np.ndarray]:
    table = np.vstack([np.zeros(INPUT), network.vectors(vocabulary)[0]])
    for at in range(0, len(cut), 4096):
        ids = cut[at : at + 4096].T
        x, real = table[ids], (ids > 0)[..., None].astype(float)
        states = [network.run(x @ network.p[f"{s}_w"] + network.p[f"{s}_b"], real, s) for s in ("ahead", "back")]
        yield network.pool(np.concatenate(states, axis=2), real)[0]


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "toxic") -> Toxicity:
    """Train on the texts of ``docs`` that ``labels`` marks 0 or 1, at most ``SAMPLE`` of either."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).select(id_column, label)
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    chosen: dict = {}
    for value in (0, 1):
        for r in known.where(F.col(label) == value).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE).collect():
            chosen.setdefault(r[0], value)
    rows = docs.where(F.col(id_column).isin(list(chosen))).select(id_column, text_column).orderBy(id_column).collect() if chosen else []
    y = np.array([chosen[r[0]] for r in rows], dtype=float)
    return train([r[1] or "" for r in rows], y, counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(text: Column, model: Toxicity) -> Column:
    """Probability that ``text`` is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([model(part) for part in portions(texts)]))

    return score(text)
