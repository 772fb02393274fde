"""How the sources of each language differ in their words, from exact counts.

Terms are runs of letters, with only A-Z in lower case; every character outside
ASCII counts as a letter. A language keeps the terms found in at least
``min_docs`` of its documents.

1. Every document adds one to each of its distinct terms. Tasks add up before
   the shuffle, and rare terms go.
2. The terms that stay are dealt to shards. Each shard becomes a minimal perfect
   hash that also stores its terms.
3. The hashes are broadcast, at most ``ROUND_TERMS`` terms at a time. Each time
   the texts are read again, and every occurrence of a term adds one to its slot
   in a dense array of its group, a group being a language and a source.

A term's share of a group is ``1 + floor(10^9 (count + 1) / (N + V))``, with N
occurrences of the V kept terms in the group. The divergence of shares p from q
is ``floor((p - q)^2 / q)``. It is summed over all terms between the sources of
a language, and ranks the terms that a source uses more than its language does.
All of this is integer arithmetic.

NULL texts have no terms; NULL languages and sources count as ''. Repeated rows
are documents of their own. Groups without any kept term still have rows for
the other sources. An empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_of, written
from .perfect_hash import PerfectHash
from .token_counts import portions

# A-Z to lower case, every other ASCII character to a space.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
UNIT = 1_000_000_000
HELD_TERMS = 500_000  # terms that a task adds up before it passes them on
SHARD_TERMS = 50_000
ROUND_TERMS = 4_000_000  # about 100 MB in each Python worker
HELD_SLOTS = 1 << 24
BLOCK_TERMS = 2048


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``lang, term, docs``: number of the language's documents that hold the term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def passed_on() -> pd.DataFrame:
            rows = [(lang, term, n) for lang, found in held.items() for term, n in found.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["lang", "term", "docs"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                held[lang].update(set(terms(text)))
            if sum(map(len, held.values())) > HELD_TERMS:
                yield passed_on()
        yield passed_on()

    parts = docs.select("lang", "text").mapInPandas(count, "lang string, term binary, docs long")
    return parts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def shard_of(term: Column, shards: int) -> Column:
    return F.pmod(F.crc32(term), F.lit(shards)).cast("int")


def perfect_hashes(kept: DataFrame, shards: int) -> DataFrame:
    """``lang, shard, hash``: a pickled perfect hash of each shard of a language's terms."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, pickle.dumps(PerfectHash(rows["term"].tolist()), protocol=5))], columns=["lang", "shard", "hash"])

    dealt = kept.select("lang", "term", shard_of(F.col("term"), shards).alias("shard"))
    return dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shard int, hash binary")


class Slots(dict):
    """Slot of each term of a language among the broadcast shards; the last slot takes all other terms."""

    def __init__(self, hashes: dict[int, PerfectHash], shards: int):
        self.hashes, self.shards, self.first, self.size = hashes, shards, {}, 0
        for shard, own in hashes.items():
            self.first[shard] = self.size
            self.size += len(own)

    def __missing__(self, term: bytes) -> int:
        if len(self) > HELD_TERMS:
            self.clear()
        shard = zlib.crc32(term) % self.shards
        at = self.hashes[shard].find(term) if shard in self.hashes else -1
        self[term] = slot = self.size if at < 0 else self.first[shard] + at
        return slot

    def names(self) -> list[bytes]:
        return [own.term(i) for own in self.hashes.values() for i in range(len(own))]


def recounted(docs: DataFrame, hashes: DataFrame, shards: int, rounds: int) -> DataFrame:
    """``lang, source, term, n``: occurrences of every kept term in every group, where there are any."""
    spark, counts = docs.sparkSession, None
    for turn in range(rounds):
        found: defaultdict[str, dict[int, bytes]] = defaultdict(dict)
        for r in hashes.where(F.col("shard") % rounds == turn).collect():
            found[r["lang"]][r["shard"]] = bytes(r["hash"])
        shared = spark.sparkContext.broadcast(dict(found))

        def count(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            slots = {lang: Slots({s: pickle.loads(h) for s, h in own.items()}, shards) for lang, own in shared.value.items()}
            dense: dict[tuple[str, str], np.ndarray] = {}

            def passed_on() -> Iterator[pd.DataFrame]:
                names = {lang: np.array([*slots[lang].names(), b""], dtype=object) for lang in {lang for lang, _ in dense}}
                for (lang, source), n in dense.items():
                    at = np.flatnonzero(n[:-1])
                    yield pd.DataFrame({"lang": lang, "source": source, "term": names[lang][at], "n": n[at]})
                dense.clear()

            for batch in batches:
                for (lang, source), rows in batch.groupby(["lang", "source"], sort=False):
                    if lang not in slots:
                        continue
                    own = slots[lang]
                    if (lang, source) not in dense:
                        if sum(map(len, dense.values())) + own.size > HELD_SLOTS:
                            yield from passed_on()
                        dense[lang, source] = np.zeros(own.size + 1, np.int64)
                    for part in portions(rows["text"]):
                        words = terms(" ".join(part))
                        np.add.at(dense[lang, source], np.fromiter(map(own.__getitem__, words), np.int64, len(words)), 1)
            yield from passed_on()

        parts = docs.mapInPandas(count, "lang string, source string, term binary, n long")
        one = written(parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")
        counts = one if counts is None else counts.unionByName(one)
        shared.unpersist()
    return counts


def share(n: Column, total: Column) -> Column:
    """``1 + floor(10^9 (n + 1) / total)``, exact for any count."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Like :func:`share`, by long division in steps of a thousand."""
    out, rest = (n + 1) // total, (n + 1) % total
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + out


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def between_sources(counts: DataFrame, totals: dict[str, dict[str, int]], kept: int) -> DataFrame:
    """``lang, source, item, value``: divergence of each source from each other source of its language.

    Terms are dealt to blocks; each holds a dense table of its terms by source.
    ``totals`` has N + V for every source of a language: a row for each of the
    sources whose pairs the result lists.
    """
    blocks = kept // BLOCK_TERMS + 1

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = totals[key[0]]
        at = {source: i for i, source in enumerate(own)}
        column, names = pd.factorize(rows["term"])
        n = np.zeros((len(own), len(names)), np.int64)
        n[rows["source"].map(at), column] = rows["n"]
        p = shares(n, np.array(list(own.values()))[:, None])
        out = []
        for i, source in enumerate(own):
            apart = p[i] - p
            values = (apart * apart // p).sum(axis=1)
            out += [(key[0], source, item, int(v)) for item, v in zip(own, values, strict=True) if item != source]
        return pd.DataFrame(out, columns=["lang", "source", "item", "value"])

    dealt = counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    parts = dealt.groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(
    docs: DataFrame,
    min_docs: int = 3,
    top: int = 200,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source.

    Part ``pair`` ranks the other sources by their divergence, part ``term`` the
    ``top`` terms that the source uses more than its language.
    """
    docs = docs.select(text_of(lang_column).alias("lang"), text_of(source_column).alias("source"), text_of(text_column).alias("text"))
    kept = written(document_frequencies(docs).where(F.col("docs") >= min_docs).select("lang", "term"), "terms")
    sizes = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    n_kept = sum(sizes.values())
    shards, rounds = n_kept // SHARD_TERMS + 1, n_kept // ROUND_TERMS + 1
    counts = recounted(docs, written(perfect_hashes(kept, shards), "hashes"), shards, rounds)

    # One row per group: all that the pairs of the result are made of.
    groups = docs.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")).unionByName(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    )
    groups = written(groups.groupBy("lang", "source").agg(F.sum("n").alias("n")), "groups")
    totals: defaultdict[str, dict[str, int]] = defaultdict(dict)
    for r in groups.collect():
        totals[r["lang"]][r["source"]] = r["n"] + sizes.get(r["lang"], 0)

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item")
    apart = between_sources(counts, dict(totals), n_kept)
    pairs = pairs.join(apart, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    size = kept.groupBy("lang").agg(F.count("*").alias("v"))
    own = groups.join(size, "lang").select("lang", "source", (F.col("n") + F.col("v")).alias("total"))
    whole = groups.join(size, "lang").groupBy("lang").agg((F.sum("n") + F.first("v")).alias("lang_total"))
    usual = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    typical = (
        counts.join(usual, ["lang", "term"]).join(own, ["lang", "source"]).join(whole, "lang")
        .select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    listed = lambda rows, part: rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return listed(pairs, "pair").unionByName(listed(typical, "term").where(F.col("rank") <= top))
