"""Importance resampling, language identification and the source audit against plain calculations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm import importance_resampling, language_id, near_duplicates, source_divergence, source_mixing
from stratus.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, score string, n long"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary, with odd ones, repeated rows and clashing columns."""
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma2", "déjà", "漢字", "x", "É", "the", "of", "İ"]
    out = []
    for i in range(60):
        mark = rng.choice([" ", ", ", "\n", " - ", "\x00", "_"])
        text = mark.join(rng.choices(vocabulary, range(10, 0, -1), k=rng.choice([1, 5, 25, 60])))
        out.append((i, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "s", i))
    out += [(60, None, "en", "a", "s", 1), (61, "", "fr", "a", "s", 1), (62, "123 ... 456", "fr", "b", None, 1), out[4], (None, out[4][1], "en", "a", "s", 1)]
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_calculation(spark, rows, longest):
    benchmark = ["alpha beta alpha", None, "Gamma2 the x"]
    found = importance_resampling.ranked(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t, 1) for t in benchmark], "text string, score int"),
        percent=30, longest=longest, buckets=50,
    )
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    source = Counter(bucket(f) for r in rows for f in features(r[1])[1])
    target = Counter(bucket(f) for t in benchmark for f in features(t)[1])
    s, t = sum(source.values()) + 50, sum(target.values()) + 50
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s / ((source[b] + 1) * t))) for b in range(50)}
    expected, eligible = [], 0
    for r in rows:
        n_words, own = features(r[1])
        h = int(hashlib.sha256(f"2024:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in own)
        expected.append([r[0], len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        expected[-1].append(n_words >= 20)
        eligible += n_words >= 20
    order = sorted((e for e in expected if e[5]), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    for i, e in enumerate(order[: eligible * 30 // 100]):
        e[4] = i + 1
    assert order[0][4] == 1
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(tuple(e[:5])) for e in expected)


def test_resampled_documents_keep_their_columns(spark, rows):
    docs = spark.createDataFrame(rows[:60], SCHEMA)
    drawn = importance_resampling.resample(docs, docs.limit(3), percent=50)
    assert drawn.columns == docs.columns
    assert 0 < drawn.count() < 60
    assert importance_resampling.resample(docs.limit(0), docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up words from syllables of each language.
    syllables = {"one": ["ta", "ki", "ro", "mu"], "two": ["esch", "ung", "heit", "über"], "three": ["аб", "во", "гд", "ж"]}
    rng = random.Random(1)
    text = lambda own, n: " ".join("".join(rng.choices(own, k=3)) for _ in range(n))
    labelled = [(label, text(own, 40), "x") for label, own in syllables.items() for _ in range(30)]
    labelled += [(None, text(syllables["one"], 40), "x"), ("one", None, "x"), ("two", "12", "x")]
    model = language_id.learn(spark.createDataFrame(labelled, "lang string, text string, score string"))
    assert model.languages == sorted(syllables)
    asked = [(label, text(own, n)) for label, own in syllables.items() for n in (2, 20, 3000)]
    asked += [("und", None), ("und", ""), ("und", "12 ½ _-!")]
    found = spark.createDataFrame(asked, "label string, text string").select("label", language_id.language("text", model).alias("l")).collect()
    assert all(r.l.lang == r.label and 0 <= r.l.score <= 1 for r in found)
    assert all((r.l.score > 0.5) == (r.label != "und") for r in found)
    nothing = language_id.learn(spark.createDataFrame([], "lang string, text string"))
    assert nothing(["some text"]) == [("und", 0.0)]


def test_perfect_hash_is_dense_and_rejects_others():
    terms = [b"t%d" % i for i in range(5000)]
    found = PerfectHash(terms)
    assert sorted(map(found.find, terms)) == list(range(5000))
    assert all(found.term(found.find(t)) == t for t in terms)
    assert {found.find(b"u%d" % i) for i in range(5000)} == {-1}
    assert PerfectHash([]).find(b"a") == -1


@pytest.mark.parametrize("round_terms", [4_000_000, 4])
def test_source_audit_equals_a_plain_calculation(spark, rows, monkeypatch, round_terms):
    monkeypatch.setattr(source_divergence, "ROUND_TERMS", round_terms)
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", min(round_terms // 2, 50_000))
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 5)
    found = source_divergence.audit(spark.createDataFrame(rows, SCHEMA), min_docs=3, top=4)

    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    expected = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = {s: counts[own, s] for own, s in counts if own == lang}

        def share(n, kept=kept):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        p = {s: share(n) for s, n in sources.items()}
        q = share(sum(sources.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            own = [(apart(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, ranked, top in (("pair", pairs, None), ("term", own, 4)):
                ranked = sorted(ranked, key=lambda v: (-v[0], v[1].encode()))[:top]
                expected += [(lang, s, part, item, v, i + 1) for i, (v, item) in enumerate(ranked)]
    assert {e[2] for e in expected} == {"pair", "term"}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_source_audit_of_nothing(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_keeps_columns_and_meets_targets(spark):
    # The documents' own size and shards columns have nothing to do with those of the plan.
    rows = [(i, "w " * (1 + i % 5), f"s{i % 3}", f"own{i}", -i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shards string, size long")
    words = F.size(F.split(F.trim("text"), " "))
    mixed = source_mixing.mix(docs, words)
    assert mixed.columns == docs.columns
    taken = mixed.groupBy("source").agg(F.sum(words).alias("n")).collect()
    total = sum(1 + i % 5 for i in range(900))
    assert {r.source: pytest.approx(r.n, rel=0.02) for r in taken} == {"s0": total / 6, "s1": total / 3, "s2": total / 2}
    assert all(r.shards == f"own{r.doc_id}" and r.size == -r.doc_id for r in mixed.collect())
    assert sorted(mixed.collect()) == sorted(source_mixing.mix(docs.repartition(5), words).collect())


def test_a_large_group_of_near_copies_equals_brute_force(spark):
    """Made-up copies of one text, each with its own words put in, so that most pairs miss the threshold narrowly."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < rng.choice([0.02, 0.07]) else w for w in base) for _ in range(250)]
    sets = [frozenset(zip(t.split(), t.split()[1:], strict=False)) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    found = near_duplicates.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in range(len(texts))}
    assert len({root(i) for i in range(len(texts))}) > 1
