"""The language model against a plain calculation from dictionaries of counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import katz


def plain_model(texts):
    """Katz backoff over up to three words, written out: returns the probability and a function for a text's scores."""
    tokens = lambda text: ["<start>", "<start>", *(text or "").lower().split(), "<end>"]
    runs = [tokens(t) for t in texts]
    counts = {k: Counter(tuple(run[i - k + 1 : i + 1]) for run in runs for i in range(2, len(run))) for k in (1, 2, 3)}
    after = defaultdict(dict)
    for k in (2, 3):
        for gram, n in counts[k].items():
            after[gram[:-1]][gram[-1]] = n
    size = sum(counts[1].values()) + len(counts[1]) + 1

    def kept(order, n):
        seen = Counter(counts[order].values())
        rest = 6 * seen[6] / seen[1]
        if n > 5:
            return n - 0.5
        d = ((n + 1) * seen[n + 1] / (n * seen[n]) - rest) / (1 - rest) if seen[n] and rest < 1 else 1
        return n * d if 0 < d < 1 else n - 0.5

    @cache
    def probability(history, w):
        if not history:
            return (counts[1][w,] + 1) / size
        if history not in after:
            return probability(history[1:], w)
        total, order = sum(after[history].values()), len(history) + 1
        if w in after[history]:
            return kept(order, after[history][w]) / total
        return weight(history) * probability(history[1:], w)

    @cache
    def weight(history):
        total, order = sum(after[history].values()), len(history) + 1
        freed = sum(n - kept(order, n) for n in after[history].values()) / total
        return freed / (1 - sum(probability(history[1:], v) for v in after[history]))

    def scores(text):
        run = tokens(text)
        own = sum(np.log10(probability((), w)) for w in run[2:])
        return own, sum(np.log10(probability(tuple(run[i - 2 : i]), run[i])) for i in range(2, len(run)))

    return probability, scores


@pytest.fixture(scope="module")
def texts():
    # Made-up words of very different frequency, so that pairs have all counts from one to many.
    rng = np.random.default_rng(5)
    made = [" ".join(f"w{min(int(k), 60)}" for k in rng.zipf(1.5, rng.integers(1, 60))) for _ in range(120)]
    return [*made, *made[:3], *made[:3], None, "", "  ", "never seen W1 w2", "w1 " * 5000]


def test_scores_equal_a_plain_calculation(spark, texts):
    rows = [(i, i % 5 > 0 and i < 128, t, 1.0, 2) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, t boolean, text string, backoff double, n_tokens int")
    _, plain = plain_model([r[2] for r in rows if r[1]])
    found = katz.score(df, F.col("t"))
    assert found.columns == ["id", "t", "backoff", *katz.SCORES]
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len((text or "").split()) + 1
        assert (got[i].base_score, got[i].score) == pytest.approx(plain(text))


def test_every_distribution_sums_to_one(texts):
    probability, _ = plain_model(texts)
    vocabulary = {w for t in texts for w in (t or "").lower().split()} | {"<end>", "a word never seen"}
    for history in [(), ("w1",), ("w1", "w1"), ("<start>", "<start>"), ("w2", "w60"), ("unseen", "w1")]:
        assert sum(probability(history, w) for w in vocabulary) == pytest.approx(1)


def test_stored_model_scores_other_texts(spark, texts, tmp_path):
    learned = spark.createDataFrame([(t,) for t in texts[:100]], "text string")
    katz.learn(learned, F.lit(True)).write.partitionBy("part").parquet(str(tmp_path / "model"))
    _, plain = plain_model(texts[:100])
    others = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = katz.score_with(spark.read.parquet(str(tmp_path / "model")), others).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.base_score, r.score) == pytest.approx(plain(texts[r.id]))
