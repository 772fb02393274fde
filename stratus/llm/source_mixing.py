"""Mix sources to target weights by exact quotas of document blocks.

Sources share all words by weight; a source that would need more than
``max_repeats`` times its own words stops there, and the rest is shared again.
Each source is cut into blocks of about ``BLOCK_DOCS`` documents in hashed
order. A source takes all its blocks as often as its target holds them in
full, then further whole blocks, and documents of one last block up to the
target. A splitting tree deals the block copies out: each half of the output
shards gets a multivariate-hypergeometric share of every source's blocks, down
to single shards. So every shard is a small copy of the mix, no block copy is
drawn twice, and reruns agree.

The plan is made from a written table of sizes and hashes. Texts meet only its
result, and are shuffled once, to their shards.

NULL is a source of its own, the last. Sources without words have target 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

BLOCK_DOCS = 256
MAX_REPEATS = 3
LEAST_SHARDS = 64
SHARD_WORDS = 25_000_000


def targets(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source: weighted shares of the total, none above its limit."""
    goal, open_, rest = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            goal[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        rest -= sum(goal[i] for i in full)
        open_ = open_ - full if full else set()
    return goal


def split(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Quota of each source's blocks for each shard, by halving the shards again and again."""
    if shards == 1 or not blocks.sum():
        return np.vstack([blocks, np.zeros((shards - 1, len(blocks)), np.int64)])
    left = shards // 2
    rng = np.random.default_rng([seed, shards, int(blocks.sum())])
    own = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards)
    return np.vstack([split(own, left, 2 * seed + 1), split(blocks - own, shards - left, 2 * seed + 2)])


def plan(
    docs: DataFrame,
    size: Column,
    source_column: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    shards: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``size, source_size, target`` and ``shards``, one entry for each copy taken.

    ``weights`` repeat over the sources in code-point order. New columns replace
    input columns of the same name. Only one row per source goes to the driver.
    Without a number of shards there is one for every ``SHARD_WORDS`` words, and
    at least ``LEAST_SHARDS``.
    """
    plain = [F.col(c) for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    hashed = docs.withColumns(
        {"size": F.coalesce(size.cast("long"), F.lit(0).cast("long")), "_source": F.struct(F.col(source_column).isNull(), F.coalesce(F.col(source_column), F.lit("")))}
    ).withColumn("_order", F.xxhash64(F.lit(seed), *plain))
    sizes = written(hashed.select("_source", "_order", "size"), "sizes")
    stats = sorted(sizes.groupBy("_source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect())
    shards = shards or max(LEAST_SHARDS, sum(s["size"] for s in stats) // SHARD_WORDS)
    goal = targets([s["size"] for s in stats], [weights[i % len(weights)] for i in range(len(stats))])
    bits = [max(0, int(s["docs"] // BLOCK_DOCS).bit_length()) for s in stats]
    session = docs.sparkSession
    key = f"_source {hashed.schema['_source'].dataType.simpleString()}"
    # One row per source, as collected above.
    sources = F.broadcast(session.createDataFrame(
        [(s["_source"], s["size"], g, b) for s, g, b in zip(stats, goal, bits, strict=True)],
        f"{key}, source_size long, target double, _bits int",
    ))
    block = F.when(F.col("_bits") == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("_order"), 64 - F.col("_bits"))
    )
    placed = sizes.join(sources, "_source").withColumn("_block", block)

    # Words before each block in its source, from one row per block.
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("_source", "_block")
        .agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
        .withColumn("_before", F.coalesce(F.sum("words").over(before), F.lit(0).cast("long")))
        .withColumn("_full", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("_rest", F.col("target") - F.col("_full") * F.col("source_size"))
        .withColumn("_copies", (F.col("_full") + (F.col("_before") < F.col("_rest")).cast("long")).cast("int"))
    )
    taken = {r["_source"]: r["n"] for r in blocks.groupBy("_source").agg(F.sum("_copies").alias("n")).collect()}
    quotas = split(np.array([taken[s["_source"]] for s in stats], np.int64), shards, seed) if stats else np.zeros((shards, 0))
    ends = session.createDataFrame(
        [(s["_source"], e) for s, e in zip(stats, quotas.cumsum(axis=0).T.tolist(), strict=True)],
        f"{key}, _ends array<long>",
    )
    # Block copies in shuffled order fill the shards of their source one after the other.
    shuffled = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_block", "_copy"), "_block", "_copy")
    drawn = (
        blocks.where(F.col("_copies") > 0)
        .select("_source", "_block", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
        .withColumn("_rank", F.row_number().over(shuffled))
        .join(ends, "_source")
        .withColumn("_shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .groupBy("_source", "_block")
        .agg(F.sort_array(F.collect_list(F.struct("_copy", "_shard"))).alias("_drawn"))
    )
    # The last block that the target reaches is taken up to one of its documents.
    last = blocks.where(F.col("_before") < F.col("_rest")).groupBy("_source").agg(
        F.max(F.struct("_block", "_before", "_rest")).alias("last")
    ).select("_source", "last.*")
    within = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0).cast("long"))
    inside = placed.join(last, ["_source", "_block"]).withColumn("_taken", offset + F.col("size") / 2 < F.col("_rest"))
    ends_at = {r["_source"]: r for r in inside.groupBy("_source").agg(
        F.first("_block").alias("block"), F.max(F.when(F.col("_taken"), F.col("_order"))).alias("order")
    ).collect()}
    cuts = F.broadcast(session.createDataFrame(
        [(s["_source"], int(g // s["size"]) if s["size"] else 0, *(ends_at[s["_source"]][1:] if s["_source"] in ends_at else (None, None)))
         for s, g in zip(stats, goal, strict=True)],
        f"{key}, _full int, _last long, _cut long",
    ))
    more = (F.col("_block") < F.col("_last")) | ((F.col("_block") == F.col("_last")) & (F.col("_order") <= F.col("_cut")))
    copies = F.col("_full") + F.coalesce(more, F.lit(False)).cast("int")
    return (
        hashed.drop("source_size", "target").join(sources, "_source").join(cuts, "_source").withColumn("_block", block)
        .withColumn("_n", copies)
        .join(written(drawn, "drawn-blocks"), ["_source", "_block"], "left")
        .withColumn("shards", F.coalesce(F.slice(F.col("_drawn")["_shard"], F.lit(1), F.col("_n")), F.array().cast("array<int>")))
        .drop("_source", "_block", "_order", "_bits", "_full", "_last", "_cut", "_n", "_drawn")
    )


def mix(docs: DataFrame, size: Column, seed: int = 7, source_column: str = "source", **options) -> DataFrame:
    """The mixed documents with their own columns: a row for each copy, each shard in one partition and shuffled within."""
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), size.alias("words"))
    planned = plan(rows, F.col("words"), seed=seed, **options)
    copies = planned.select("row", F.posexplode("shards").alias("copy", "shard"))
    plain = [F.col("row")[c] for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    return (
        copies.withColumn("order", F.xxhash64(F.lit(seed + 1), "copy", *plain))
        .repartition("shard")
        .sortWithinPartitions("shard", "order")
        .select("row.*")
    )
