"""Training-data operators on small made-up rows, against plain calculations and the tokenizer libraries."""

from __future__ import annotations

import base64
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import (
    bpe_codec,
    embedding_links,
    katz,
    near_duplicates,
    pii,
    quality_rules,
    source_mixing,
    token_counts,
    toxicity,
    url_filter,
)

LONG = "the quick brown fox jumps over lazy dogs near old mills and green hills " * 3
# Made up for the tests: odd texts, with repeated rows.
TEXTS = [None, "", " ", "word", "a b", "a b", LONG, LONG + "once", "x" * 3000, "  two  blanks\n\nlines", "é漢字😀 <s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key long")


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_equal_the_library(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    file = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    for r in token_counts.with_token_counts(docs, file).collect():
        assert r.n_tokens == len(model.encode(r.text or ""))


def test_chunked_encoding_equals_the_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    file = vocabulary("byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=bpe_codec.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe_codec.encode(docs, file, chunk=40, overlap=12)
    rows = encoded.withColumn("back", bpe_codec.decoded(F.col("tokens"), file)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == own.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_quality_counts_and_verdicts(spark):
    clean = " ".join(f"w{i}" for i in range(60)) + "."
    texts = {1: clean, 2: "a b c " * 30, 3: clean + "\n" + "Home | News | Sport | Weather | More\n" * 20, 4: None, 5: clean + "\nall rights reserved"}
    rows = {r.id: r for r in quality_rules.apply_rules(spark.createDataFrame(list(texts.items()), "id int, text string")).collect()}
    assert [rows[i].rule_kept for i in range(1, 6)] == [True, False, False, False, True]
    assert rows[2].rule_n_repeat_words == rows[2].rule_n_words == 90
    assert rows[3].rule_n_dup_lines == 19 and rows[5].rule_cleaned == clean


def test_long_lines_survive_a_single_mention(spark):
    start, end = (" ".join(f"{c}{i}" for i in range(60)) for c in "vw")
    texts = [f"{start} privacy policy {end}", f"{start} a | b | c | d {end}"]
    frame = "\nRead our privacy policy\nHome | About us | Contact | Log in"
    df = spark.createDataFrame([(i, t + frame) for i, t in enumerate(texts)], "id int, text string")
    assert {r.id: (r.rule_kept, r.rule_cleaned) for r in quality_rules.apply_rules(df).collect()} == {
        i: (True, t) for i, t in enumerate(texts)
    }


def test_personal_data_formats_and_redaction(spark):
    # Invented contact data.
    text = "ann@mail.example.com, 10.0.0.256 10.0.0.25 card 4111-1111-1111-1111 call +1 (212) 555-0100."
    spans = pii.strict_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "ann@mail.example.com"),
        ("ip", "10.0.0.25"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (212) 555-0100"),
    ]
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    got = {r.id: r.text for r in pii.redact(df).collect()}
    assert got == {1: "[EMAIL], 10.0.0.256 [IP] card [CARD] call [PHONE].", 2: None, 3: ""}


def test_numbers_side_by_side_are_found_one_by_one():
    rng = np.random.default_rng(5)

    def card():
        digits = "".join(map(str, rng.integers(1, 10, 15)))
        return next(digits + c for c in "0123456789" if pii.luhn(pii.digits_of(digits + c)))

    # Invented contact data.
    phone = lambda: f"({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    model = pii.fit_model([f"pay with {card()} or call +1 {phone()} before noon" for _ in range(120)])
    a, b, c, d = card(), card(), phone(), phone()
    for text, wanted in (
        (f"pay with {a} {b} today", [("card", a), ("card", b)]),
        (f"seen at 192.168.10.1 {c} today", [("ip", "192.168.10.1"), ("phone", c)]),
        (f"or call {c} {d} today", [("phone", c), ("phone", d)]),
    ):
        assert [(k, text[i:j]) for k, i, j in model.spans(text)[1]] == wanted


def test_url_rules_and_model(spark):
    rows = [(1, "HTTP://A.Example.NET/en/x?q"), (2, "http://b.net/"), (3, "no scheme"), (4, None), (5, "https://royal-casino.example.org/bonus"), (6, "https://library.example.org/books")]
    judged = url_filter.judge(spark.createDataFrame(rows, "id int, url string"), {"net/": "block", "example.net/en/": "allow"})
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("b.net", "/", "net/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert (got[5][3], got[6][3]) == ("block", "allow")


def test_mix_reaches_targets_and_agrees_on_reruns(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 2, "big").when(F.col("id") % 10 > 0, "mid").alias("source"), (F.col("id") % 7).alias("n"))
    plan = source_mixing.plan(df, F.col("n"), shards=4)
    rows = plan.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, plan.collect())) and len(rows) == 3000
    taken, target = {}, {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * len(r.shards)
        assert len(r.shards) <= 3
    assert all(abs(taken[s] - t) <= 7 for s, t in target.items())
    assert source_mixing.mix(df.limit(0), F.col("n")).count() == 0


def brute_groups(texts, width):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups(spark, docs):
    got = {r.doc_id: r.component_id for r in near_duplicates.groups(docs, width=2).collect()}
    assert [got[i] for i in range(len(TEXTS))] == brute_groups(TEXTS, 2)


def test_sketches_miss_no_more_pairs_than_bands(spark):
    n, bits, j = near_duplicates.SAMPLES, near_duplicates.SKETCH_BITS, 0.8
    # Exact distribution of differing bits: each sample that differs flips two places.
    k, odd, differing = np.arange(bits + 1), np.eye(1, bits + 1)[0], np.zeros(bits + 1)
    for m in range(n + 1):
        differing += math.comb(n, m) * (1 - j) ** m * j ** (n - m) * odd
        for _ in range(2):
            odd = np.append(0, (odd * (1 - k / bits))[:-1]) + np.append((odd * k / bits)[1:], 0)
    missed_by_bands = (1 - j**near_duplicates.ROWS) ** near_duplicates.BANDS
    most = int(np.argmax(1 - differing.cumsum() <= missed_by_bands))
    sketch = np.packbits(np.arange(bits) < most).view(np.int64).tolist()
    none, side = [0] * len(sketch), "struct<n_shingles: long, parity: array<long>, sketch: array<long>>"
    df = spark.createDataFrame([((near_duplicates.SHORT, none, none), (near_duplicates.SHORT, none, sketch))], f"a {side}, b {side}")
    _, long_texts = near_duplicates.alike("a", "b", j)
    assert df.select(long_texts).first()[0]


def test_different_texts_with_one_id_or_none_all_stay(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, a), (None, a + " more"), (None, b), (7, c), (7, c), (7, d), (7, d + " more"), (8, c), (None, d)]
    left = near_duplicates.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "a"), (0, "b"), (7, "c"), (7, "d")]


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 24))
    x = np.vstack([base + rng.normal(scale=0.2, size=base.shape) for _ in range(10)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(90, None, 1), (91, [0.0] * 24, 1), (92, [float("nan")] * 24, 1), (93, x[0].tolist(), None)]
    got = {r.vec_id: r for r in embedding_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    assert [got[i].n_links for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(90, 94))


def test_toxicity_tells_unseen_texts_apart():
    rng = np.random.default_rng(0)
    # Invented texts: some hold one of two rude words.
    words = [f"w{i}" for i in range(80)]
    y = np.arange(240) % 2
    texts = [" ".join([*rng.choice(words, 50), *(["rudeword", "nastyword"] if k else [])]) for k in y]
    model = toxicity.train(texts[:200], y[:200].astype(float), 0.5, epochs=60)
    scores = model(texts[200:])
    assert scores[y[200:] == 1].min() > scores[y[200:] == 0].max()
    assert len(model(["", "a"])) == 2


def test_base_scores_with_a_word_that_makes_up_half_of_all(spark):
    rng = np.random.default_rng(3)
    words = np.array(["the", "of", *(f"w{i}" for i in range(50))])
    texts = [" ".join(np.where(rng.random(40) < 0.5, "the", rng.choice(words, 40))) for _ in range(60)] + [None, "", "of the"]
    df = spark.createDataFrame([(i, i % 5 > 0, t) for i, t in enumerate(texts)], "id int, t boolean, text string")
    found = {r.id: r for r in katz.score(df, F.col("t")).collect()}
    learned = [w for i, t in enumerate(texts) if i % 5 for w in [*(t or "").split(), None]]
    for i, text in enumerate(texts):
        counts = [learned.count(w) for w in [*(text or "").split(), None]]
        base = sum(np.log10((c + 1) / (len(learned) + len(set(learned)) + 1)) for c in counts)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == len(learned)


def test_language_model_without_rows_or_training_texts(spark):
    df = spark.createDataFrame([(2, False, None)], "id int, t boolean, text string")
    assert katz.score(df.limit(0), F.col("t")).collect() == []
    (row,) = katz.score(df, F.col("t")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (1, 0, 0, 0.0)


def test_url_model_on_urls_it_has_not_seen():
    # Invented URLs of hosts that are not in the training table.
    unwanted = [
        "royal-casino-club.example/welcome", "pokerkings.example/table", "megaslots.example/bonus/3", "jackpot-winner.example/",
        "adultmovies.example/watch", "pornhouse.example/video/81", "xxxgirls.example/gallery", "viagra-express.example/order",
        "quick-loans.example/apply", "torrentking.example/download", "replica-handbags.example/sale", "sexchat.example/room/2",
    ]
    wanted = [
        "www.daily-post.example/economy/4", "geology.example/rocks/basalt", "www.college.example/admissions", "cooking.example/pasta",
        "blog.hiking.example/alps/day-3", "www.orchestra.example/season", "gallery.example/sculpture/5", "ferries.example/timetable",
        "docs.database.example/reference/index", "www.village.example/council/minutes", "wiki.example/volcano", "poetry.example/sonnets/18",
    ]
    weights = url_filter.fit_urls()
    assert not {u.split("/")[0] for u in unwanted + wanted} & {u.split("/")[0] for u in url_filter.UNWANTED + url_filter.WANTED}

    def blocked(url):
        host, _, path = url.partition("/")
        grams = url_filter.grams(host, "/" + path)
        return weights[grams].sum() / math.sqrt(len(grams)) + weights[-1] >= 0

    right = sum(map(blocked, unwanted)) + sum(not blocked(u) for u in wanted)
    assert right >= 22


def test_loose_addresses_keep_clear_of_strict_spans():
    rng = np.random.default_rng(8)
    # Made-up addresses, strict and spelt out, some of them touching.
    parts = ["a@b.example", "c [at] d.example", "e(at)f(dot)example", " ", ", ", "10.0.0.1", "+49 170 1234567", "x"]
    for _ in range(300):
        text = "".join(rng.choice(parts, 12))
        strict = pii.strict_spans(text)
        free = [s for s in pii.addresses(text, pii.LOOSE_AT, pii.LOOSE_DOMAIN) if all(s[1] <= a or b <= s[0] for _, a, b in strict)]
        assert [s for s in pii.proposals(text, strict) if s in free] == free
        assert all(s[1] <= a or b <= s[0] for s in pii.proposals(text, strict) for _, a, b in strict)


def test_sampled_texts_do_not_grow_with_the_table(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "fit_model", seen.extend)
    # Made-up addresses; a third of the rows are copies of one text.
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 'write to a@b.example', concat('user', id, '@b.example')) AS text")
    pii.learn(rows, sample=100)
    assert len(seen) == len(set(seen)) and 60 <= len(seen) <= 100


def test_stitching_long_runs_equals_encoding_whole_texts():
    codec = bpe_codec.codec(vocabulary("byte_bpe_50k.tiktoken"))
    rng = np.random.default_rng(4)
    chunk, overlap = 40, 12
    for _ in range(200):
        runs = [str(rng.choice(["a", "b's ", "7", " ", "word ", "!?", "\n", "é"])) * int(rng.integers(1, 90)) for _ in range(6)]
        text = "".join(runs)
        cut = [(i, text[i : i + chunk + overlap]) for i in range(0, len(text), chunk)]
        chunks = [(i, t, *m) for (i, t), m in zip(cut, codec.measured([t for _, t in cut]), strict=True)]
        assert codec.stitch(chunks) == codec.encode([text])[0]
