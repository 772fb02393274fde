"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full shingle sets decide.

A document's set holds its distinct shingles of ``width`` words, with A-Z in
lower case; a shorter text is one shingle, and a text without words has an
empty set and no links. Two documents are linked when the Jaccard similarity
of their sets is at least ``similarity``; a group is what links connect.

Documents with equal sets are one class, and all later steps run on classes:

1. MinHash samples give band keys. The same samples, folded into a bitmap by
   parity (an odd sketch), estimate the similarity of two classes from the
   population count of the bitmaps' XOR. Short texts have an odd sketch of their
   whole set instead. It never shows more differences than there are, so it only
   drops pairs that can't be linked, and nearly all of those.
2. In each bucket of classes with a band key in common, every member is compared
   with one hub. Hubs differ between bands, so a class meets many of them.
3. What the confirmed links leave apart is compared pair by pair, where the
   bucket, the sizes and the sketches allow a link. Classes already in one
   group are never compared again, so large groups don't cost pairs.

Sets are compared through 64-bit hashes of their shingles. NULL texts count as
empty; repeated rows are equal sets. A group is named by its smallest document
id; documents without an id get the name but never give it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_words, written
from .components import components

BANDS, ROWS = 25, 5
SAMPLES = 250  # of which the first BANDS * ROWS make the bands
SKETCH_BITS = 1024
SHORT = 2000  # shingles of two texts together, up to which an odd sketch of whole sets tells more
SLACK = 0.12  # at a similarity of 0.8 the sketches then miss 3 pairs in 100,000, fewer than the bands
CACHE_SIZE = 300_000
ODD = np.random.default_rng(11).integers(0, 1 << 63, (2, SAMPLES), dtype=np.uint64) * 2 + 1
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_SIZE:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


HASHES = WordHashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = ascii_words(text)
    codes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    width = min(width, len(codes))
    h = np.full(len(codes) - width + 1, np.uint64(width))
    for k in range(width):
        h = (h ^ codes[k : k + len(h)]) * MIX
        h ^= h >> np.uint64(29)
    return np.unique(h)


def samples(hashes: np.ndarray) -> np.ndarray:
    """MinHash samples: the smallest value under each of many hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        np.minimum(least, ((hashes[at : at + 512, None] ^ ODD[1]) * ODD[0]).min(axis=0), out=least)
    return least


def signature(text: str | None, width: int) -> tuple:
    """Size of the set, its identity, band keys, odd sketch of the samples and of the set."""
    hashes = shingles(text, width)
    if not len(hashes):
        return 0, 0, [], [], []
    identity = int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
    least = samples(hashes)
    keys = least[: BANDS * ROWS].reshape(BANDS, ROWS)
    band = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        band = (band ^ keys[:, k]) * MIX
        band ^= band >> np.uint64(31)
    place = (least ^ np.arange(SAMPLES, dtype=np.uint64)) * MIX >> np.uint64(40)
    own = hashes * MIX >> np.uint64(40)
    return len(hashes), identity, band.view(np.int64), odd_sketch(place), odd_sketch(own)


def odd_sketch(places: np.ndarray) -> np.ndarray:
    """A bitmap of the places that are taken an odd number of times."""
    odd = np.bincount((places % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2 == 1
    return np.packbits(odd).view(np.int64)


def differences(a: str, b: str, sketch: str) -> Column:
    """Number of bits in which two sketches differ."""
    x, y = F.col(f"{a}.{sketch}"), F.col(f"{b}.{sketch}")
    parts = [F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(SKETCH_BITS // 64)]
    return sum(parts[1:], parts[0])


def alike(a: str, b: str, similarity: float) -> tuple[Column, Column]:
    """Whether ``a`` and ``b`` may be linked: one test for short texts, one for long texts, false for the others.

    Of 2 * SAMPLES * (1 - J) expected differences between samples, parity shows
    bits / 2 * (1 - exp(-2 * differences / bits)).
    """
    n_a, n_b, percent = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"), round(100 * similarity)
    expected = 2 * SAMPLES * (1 - similarity + SLACK)
    limit = SKETCH_BITS / 2 * (1 - np.exp(-2 * expected / SKETCH_BITS))
    sizes = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    return (
        sizes & (n_a + n_b <= SHORT) & ((100 + percent) * differences(a, b, "parity") <= (100 - percent) * (n_a + n_b)),
        sizes & (n_a + n_b > SHORT) & (differences(a, b, "sketch") <= int(limit)),
    )


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    percent = round(100 * similarity)

    @F.pandas_udf("boolean")
    def confirmed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out = []
            for a, b in zip(left, right, strict=True):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pd.Series(out, dtype=bool)

    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("hashes").alias(f"{name}_hashes"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(confirmed("a_hashes", "b_hashes")).select("a", "b")


def groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For every row its id, ``n_shingles``, ``text_key`` (a hash of the text), ``component`` and ``component_id``.

    ``component`` tells groups apart even where their names are equal or NULL;
    it is NULL for texts without words.
    """

    @F.pandas_udf("n_shingles long, set_id long, bands array<long>, sketch array<long>, parity array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [signature(t, width) for t in texts]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch", "parity"])

    @F.pandas_udf("binary")
    def set_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: shingles(t, width).tobytes())

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    signed = written(keyed.withColumn("s", sign("text")).select("id", "text_key", "s.*"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("id", "text_key")).alias("example"),
        *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "parity")),
    )

    # Buckets with two classes or more, and how many others each class meets.
    keys = classes.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(keys.join(shared, "key"), "buckets")
    met = members.groupBy("set_id").agg(F.sum("size").alias("met"))
    known = written(classes.drop("bands").join(met, "set_id"), "classes")
    wanted = known.select("set_id", F.col("example.id").alias("id"), F.col("example.text_key").alias("text_key"))
    texts = keyed.join(wanted, (keyed["id"].eqNullSafe(wanted["id"])) & (keyed["text_key"] == wanted["text_key"]))
    sets = written(
        texts.select("set_id", "text").dropDuplicates(["set_id"]).select("set_id", set_of("text").alias("hashes")), "sets"
    )

    # One hub per bucket: the class that meets most others for half of the keys, any class for the rest.
    rank = F.when(F.col("key") % 2 == 0, F.col("met")).otherwise(F.xxhash64("key", "set_id"))
    hubs = members.join(met, "set_id").groupBy("key").agg(F.max_by("set_id", F.struct(rank, "set_id")).alias("a"))
    spokes = members.join(hubs, "key").select("a", F.col("set_id").alias("b")).where("a != b").distinct()
    first = written(linked(sifted(spokes, known, similarity), sets, similarity), "links")
    joined = components(first)

    # Buckets that still hold several groups: all pairs between those that may be linked.
    placed = members.join(joined, members["set_id"] == joined["node"], "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = placed.join(apart.select("key"), "key").join(known.select("set_id", "n_shingles", "sketch", "parity"), "set_id")
    a, b = open_.alias("a"), open_.alias("b")
    separate = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
    # A join for each test keeps the conditions small enough to be compiled.
    short, long_ = (
        a.join(b, separate & test).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")) for test in alike("a", "b", similarity)
    )
    pairs = short.union(long_)
    rest = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    joined = components(first.union(linked(rest, sets, similarity)))

    named = signed.join(joined, signed["set_id"] == joined["node"], "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    )
    names = named.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(names, "component", "left").select(
        F.col("id").alias(id_column),
        "text_key",
        "n_shingles",
        "component",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def sifted(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose sizes and sketches allow a link."""
    side = lambda name: known.select(F.col("set_id").alias(name), F.struct("n_shingles", "sketch", "parity").alias(f"of_{name}"))
    short, long_ = alike("of_a", "of_b", similarity)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(short | long_).select("a", "b")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One document of each group: the one with the smallest id; repeated rows stay once.

    A group without any id keeps one of its texts. Different texts with the same
    id, or without one, are different documents.
    """
    found = groups(docs, id_column=id_column, text_column=text_column, **options)
    wordless = F.when(F.col("component").isNull(), F.col("text_key"))
    kept = (
        found.where(F.col(id_column).eqNullSafe(F.col("component_id")))
        .groupBy("component", F.col(id_column).alias("_id"), wordless.alias("_wordless"))
        .agg(F.min("text_key").alias("_kept"))
        .select("_id", "_kept")
    )
    keyed = docs.withColumn("_key", F.xxhash64(text_column))
    same = keyed[id_column].eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_kept"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_column, "_key"]).drop("_key")
