"""Katz backoff language model over words: learn n-gram counts of orders 1 to 3, score texts.

The probability of a word after the two before it is its discounted share of
what followed them in training. Counts up to five are discounted by Good-Turing,
larger ones by half a count. The mass this frees goes to words that never
followed, in proportion to their probability after one word less, with a weight
per history that makes each distribution sum to exactly one. At the end of this
chain a word's own probability is ``(count + 1) / (N + V + 1)``, so a word never
seen has one too.

:func:`learn` writes the model as one table, partitioned by ``part``: counts and
log10 probabilities of n-grams in ``grams_1`` to ``grams_3``, log10 backoff
weights of histories in ``weights_2`` and ``weights_3``. :func:`score_with` joins
the tokens of any texts to it, from the highest order down, also in a later
session. Everything is a Spark aggregation or join, so what doesn't fit in
memory spills, and frequent words are summed before they are shuffled or split
by adaptive execution.

Tokens are the words of a text, with A-Z in lower case, and one end. NULL and
empty texts are a single end. Equal texts get equal scores, and each of them
counts in training. Texts and words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_of, words, written

END, START = 1, 2
# A token and the two before it; an n-gram is made of the last n of these columns.
RUN = ["second_last", "last", "word"]
KEPT = 5  # the highest count that Good-Turing discounts
LARGE = 0.5  # what larger counts lose
SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokens_of(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per token: ``key``, a hash of its text, and the token with the two before it."""
    text = text_of(text_column)
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    hashed = F.transform(words(lower), lambda w: F.xxhash64(w))
    ends = [F.array(*(F.lit(t).cast("long") for t in tokens)) for tokens in ([START, START], [END])]
    runs = docs.select(F.xxhash64(text).alias("key"), F.concat(ends[0], hashed, ends[1]).alias("run"))
    shifted = [F.slice("run", k + 1, F.size("run") - 2) for k in range(3)]
    return runs.select("key", F.inline(F.arrays_zip(*shifted))).toDF("key", *RUN)


def discounts(types: dict[int, int]) -> list[float]:
    """What n-grams with counts 1 to KEPT lose by Good-Turing, from how many n-grams have each count.

    Where the counts of counts give no factor between 0 and 1, half a count is lost.
    """
    n = [types.get(r, 0) for r in range(KEPT + 2)]
    rest = (KEPT + 1) * n[KEPT + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, KEPT + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
        d = (turing - rest) / (1 - rest) if rest < 1 else 1.0
        out.append(r * (1 - d) if 0 < d < 1 else LARGE)
    return out


def lost(grams: DataFrame) -> Column:
    """What is taken off the count ``n`` of each of these n-grams."""
    few = grams.where(F.col("n") <= KEPT + 1).groupBy("n").count().collect()
    small = discounts({r["n"]: r["count"] for r in few})
    return F.coalesce(F.get(F.array(*map(F.lit, small)), F.col("n").cast("int") - 1), F.lit(LARGE))


def totals(single: DataFrame) -> tuple[int, Column]:
    """Number of training tokens, and log10 of what a word's count is divided by."""
    n, distinct = single.agg(F.sum("n"), F.count("*")).first()
    return n or 0, F.log10(F.lit((n or 0) + distinct + 1))


def learn(docs: DataFrame, train: Column, text_column: str = "text") -> DataFrame:
    """Count the n-grams of the rows that ``train`` marks, and write probabilities and backoff weights.

    ``n`` is an n-gram's count, ``n_word`` that of its last word, ``log_p`` its
    log10 probability; ``weight`` is a history's log10 backoff weight.
    """
    counts = {3: written(tokens_of(docs.where(train), text_column).groupBy(*RUN).agg(F.count("*").alias("n")), "triples")}
    for order in (2, 1):
        counts[order] = written(counts[order + 1].groupBy(*RUN[-order:]).agg(F.sum("n").alias("n")), f"{order}-grams")
    _, unit = totals(counts[1])
    shorter = counts[1].select("word", "n", F.col("n").alias("n_word"), (F.log10(F.col("n") + 1) - unit).alias("log_p"))
    parts = [shorter.withColumn("part", F.lit("grams_1"))]
    for order in (2, 3):
        gram = RUN[-order:]
        history, ending = gram[:-1], gram[1:]
        loss = lost(counts[order])
        known = counts[order].join(shorter.select(*ending, "n_word", F.col("log_p").alias("shorter_p")), ending)
        after = written(
            known.groupBy(*history).agg(
                F.log10(F.sum("n")).alias("past"),
                F.log10(F.sum(loss) / F.sum("n") / (1 - F.sum(F.pow(F.lit(10.0), "shorter_p")))).alias("weight"),
            ),
            "histories",
        )
        found = known.join(after, history).select(*gram, "n", "n_word", (F.log10(F.col("n") - loss) - F.col("past")).alias("log_p"))
        shorter = written(found, "probabilities") if order < 3 else found
        parts += [shorter.withColumn("part", F.lit(f"grams_{order}"))]
        parts += [after.drop("past").withColumn("part", F.lit(f"weights_{order}"))]
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part, allowMissingColumns=True)
    return written(model, "language-model", partition="part")


def score_with(model: DataFrame, docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Score texts by a model that :func:`learn` returned, or its table read back.

    Returns ``docs`` without the text, with ``n_tokens, n_known, train_tokens,
    base_score`` (each token by its own probability) and ``score`` (log10
    probability of the text). Columns of these names are replaced.
    """
    part = lambda name, *columns: model.where(F.col("part") == name).select(*columns)
    single = part("grams_1", "word", F.col("n"))
    train_tokens, unit = totals(single)

    # Tokens whose triple is known are summed by text; the others keep their words for the next orders.
    found = tokens_of(docs, text_column).join(part("grams_3", *RUN, "n_word", "log_p"), RUN, "left")
    left = [F.when(F.col("log_p").isNull(), F.col(c)).alias(c) for c in RUN]
    summed = found.groupBy("key", *left).agg(
        F.count("*").alias("times"),
        F.count_if(F.col("word") == END).alias("copies"),
        F.sum(F.log10(F.col("n_word") + 1)).alias("own"),
        F.sum("log_p").alias("total"),
    )
    summed = written(summed, "triples-found")
    known = summed.where("word IS NULL").select("key", "times", F.col("times").alias("known"), "copies", "own", "total")

    backed_off = (
        summed.where("word IS NOT NULL").drop("own", "total")
        .join(part("weights_3", *RUN[:2], F.col("weight").alias("weight_3")), RUN[:2], "left")
        .join(part("grams_2", *RUN[1:], "log_p"), RUN[1:], "left")
        .join(part("weights_2", "last", F.col("weight").alias("weight_2")), "last", "left")
        .join(single, "word", "left")
    )
    own = F.log10(F.coalesce("n", F.lit(0)) + 1)
    pair = F.coalesce("log_p", F.coalesce("weight_2", F.lit(0.0)) + own - unit)
    rest = backed_off.select(
        "key",
        "times",
        F.when(F.col("n").isNull(), 0).otherwise(F.col("times")).alias("known"),
        "copies",
        (F.col("times") * own).alias("own"),
        (F.col("times") * (F.coalesce("weight_3", F.lit(0.0)) + pair)).alias("total"),
    )
    sums = known.unionByName(rest).groupBy("key").agg(*(F.sum(c).alias(c) for c in known.columns[1:]))

    # The sums are totals over all copies of a text.
    key = max(docs.columns, key=len) + "_"  # longer than any other name, so it clashes with none
    kept = [c for c in docs.columns if c not in (text_column, *SCORES)]
    keyed = docs.select(F.xxhash64(text_of(text_column)).alias(key), *(docs[f"`{c}`"] for c in kept))
    each = {c: F.col(c) / F.col("copies") for c in ("times", "known", "own", "total")}
    scores = sums.select(
        F.col("key").alias(key),
        F.struct(
            each["times"].cast("long").alias("n_tokens"),
            each["known"].cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (each["own"] - each["times"] * unit).alias("base_score"),
            each["total"].alias("score"),
        ).alias(key + "_"),
    )
    return keyed.join(scores, key).select(*(f"`{c}`" for c in kept), f"`{key}_`.*")


def score(docs: DataFrame, train: Column, text_column: str = "text") -> DataFrame:
    """Learn from the rows that ``train`` marks and score all rows, as :func:`score_with` does."""
    return score_with(learn(docs, train, text_column), docs, text_column)
