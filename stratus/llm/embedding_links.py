"""Near-duplicate embeddings: a pigeonhole join over blocks of rotated coordinates.

Two vectors of one label are linked when their cosine is at least ``least``.
For unit vectors that bounds the squared distance by ``2 * (1 - least)``. After
a random rotation the coordinates are cut into blocks, and each block gets its
share of that bound. Linked vectors must keep within the share in at least one
block, so a range join per block finds every link, and the exact cosine in
double precision decides. A pair found in several blocks counts in the first.

A block's range join cuts its first coordinate into stripes; a vector near the
upper edge of a stripe also visits the next one. Stripes with many vectors are
cut into tiles, and every pair of tiles is a task of its own, so no label and
no group of copies lands in one task. Tasks return link counts and local
groups, never pairs.

Vectors that are NULL, zero, or hold NULL or non-finite components link with
nothing, nor do those without a label or an id. Rows that repeat an id are one
vector, and vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .components import components

BLOCK = 8
TILE = 2048
ROWS_AT_ONCE = 256


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q


def starts(size: int) -> np.ndarray:
    return np.arange(0, size, BLOCK)


def usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the links ``a, b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_of(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two tiles (or within one) that belong to this block: counts and local groups."""
    group = group.sort_values("id", ignore_index=True)
    x, size = unit(group["vector"]), len(group["vector"][0])
    turned, block, cuts = x @ rotation(size), int(group["block"][0]), starts(size)
    budget = 2 * (1 - least) * np.diff(np.append(cuts, size)) / size + 1e-9
    y = turned[:, cuts[block] : cuts[block] + BLOCK]
    home, tile = ~group["visits"].to_numpy(), group["tile"].to_numpy()
    norms, pairs = (y**2).sum(axis=1), []
    two = group["low"][0] != group["high"][0]
    for at in range(0, len(x), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        near = norms[rows, None] + norms - 2 * y[rows] @ y.T <= budget[block] + 1e-6
        near &= home[rows, None] | home
        if two:
            near &= tile[rows, None] != tile
        a, b = np.nonzero(near)
        a += at
        a, b = a[a < b], b[a < b]
        for k in range(0, len(a), 1 << 16):
            i, j = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
            true = np.einsum("ij,ij->i", x[i], x[j]) >= least
            i, j = i[true], j[true]
            within = np.add.reduceat((turned[i] - turned[j]) ** 2, cuts, axis=1) <= budget
            own = within.argmax(axis=1) == block
            pairs.append((i[own], j[own]))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.empty(0, int),) * 2
    count = np.bincount(a, minlength=len(x)) + np.bincount(b, minlength=len(x))
    ids, root, some = group["id"].to_numpy(), local_groups(len(x), a, b), count > 0
    return pd.DataFrame({"id": ids[some], "n": count[some], "root": ids[root[some]]})


def link(
    vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """For every row its id, ``n_links`` and ``component_id``."""
    ids = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    good = ids.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])

    @F.pandas_udf("array<double>")
    def first_coordinates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for size, part in batch.groupby(batch.map(len)):
                out[part.index] = list((unit(part) @ rotation(size))[:, starts(size)])
            yield out

    # The largest share of any block bounds how far apart the first coordinates of a near pair lie.
    reach = F.sqrt(F.lit(2 * (1 - least) * BLOCK) / F.size("vector")) + 1e-6
    blocks = good.withColumn("reach", reach).select("*", F.posexplode(first_coordinates("vector")).alias("block", "x"))
    stripe = F.floor(F.col("x") / (4 * F.col("reach")))
    next_stripe = F.floor((F.col("x") + F.col("reach")) / (4 * F.col("reach")))
    cell = ["label", "size", "block", "stripe"]
    placed = written(
        blocks.withColumn("size", F.size("vector"))
        .withColumn("stripe", F.explode(F.array_distinct(F.array(stripe, next_stripe))))
        .select("id", *cell, (F.col("stripe") != stripe).alias("visits")),
        "stripes",
    )
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    dealt = (
        placed.join(tiles, cell)
        .withColumn("tile", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .join(good.select("id", "vector"), "id")
    )
    found = written(
        dealt.groupBy(*cell, "low", "high").applyInPandas(lambda group: links_of(group, least), "id long, n long, root long"), "links"
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (
        ids.select("id")
        .join(counts, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
