"""Importance resampling: draw the documents that look most like a target set of texts.

A text's features are its runs of one to ``longest`` consecutive words. Words
are letters of any script and ASCII digits, with A-Z in lower case. All other
characters are collapsed to single spaces; an overlapped regex scan with word
boundaries then emits the span of every run, and its CRC picks one of
``buckets`` buckets. A bucket that is more common in the target than in the
documents has a gain above zero. A document's weight is the sum of the gains of
its features, its score the weight plus Gumbel noise from a hash of its id. The
highest scores are a draw without replacement in proportion to the weights.

Texts are scanned once: their buckets are written, and counting and weighing
read those. Only one row per bucket goes to the driver. Ranks come from a range
partitioning by score, so no task sorts all documents.

NULL and empty texts have no features, weight 0 and too few words to be drawn.
Repeated rows are separate documents with equal scores. Rows without an id share
one noise value and lose ties. Empty tables give an empty result; an empty
target makes frequent buckets costly.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

# A-Z to lower case, every other ASCII character that is no letter or digit to a space.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
SPACES = regex.compile(rb" {2,}+")


class Scanner:
    """Words and feature buckets of texts."""

    def __init__(self, longest: int, buckets: int):
        self.runs = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % more) for more in range(longest)]
        self.buckets = buckets

    def __call__(self, text: str | None) -> tuple[int, bytes]:
        """Number of words, and the bucket of each feature as little-endian unsigned 32-bit integers."""
        flat = SPACES.sub(b" ", (text or "").encode("utf-8", "surrogatepass").translate(PLAIN)).strip(b" ")
        crc = [zlib.crc32(m[0]) for run in self.runs for m in run.finditer(flat, overlapped=True)]
        return flat.count(b" ") + (flat != b""), (np.array(crc, dtype="<u4") % self.buckets).astype("<u4").tobytes()


def scanned(texts: DataFrame, text_column: str, longest: int, buckets: int) -> DataFrame:
    """The columns of ``texts`` without the text, with ``n_words`` and ``features`` written to a table."""

    @F.pandas_udf("n_words long, features binary")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(longest, buckets)
        for batch in batches:
            yield pd.DataFrame([scanner(t) for t in batch], columns=["n_words", "features"])

    others = [c for c in texts.columns if c != text_column]
    return written(texts.select(*others, scan(text_column).alias("f")).select(*others, "f.*"), "features")


def bucket_counts(scans: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one sum per bucket and task, added up by Spark."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"]), "<u4"), minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    out = np.zeros(buckets, np.int64)
    for r in scans.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more common it is in the target, rounded down."""
    smooth = len(documents)
    s, t = float(documents.sum() + smooth), float(target.sum() + smooth)
    pairs = zip(documents.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in pairs], dtype=np.int64)


def noise(identity: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id and seed on every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def ranked(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """For every row its id, ``n_features, weight, score`` and ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    They have ranks from 1 on; the others have none. Ties go to the smaller id.
    """
    scans = scanned(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", longest, buckets)
    wanted = scanned(target.select(F.col(target_column).alias("text")), "text", longest, buckets)
    gain = gains(bucket_counts(scans, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(raw, "<u4")].sum()) for raw in features], dtype="int64")

    scored = written(
        scans.select("id", "n_words", (F.octet_length("features") / 4).cast("long").alias("n_features"), weigh("features").alias("weight"))
        .withColumn("score", F.col("weight") + noise(F.col("id"), seed)),
        "scores",
    )
    drawn = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]

    # Ranges of falling scores, numbered inside, then shifted by the rows of the ranges before.
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("n_features")]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = written(
        scored.where(F.col("n_words") >= min_words).select(*columns)
        .repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "ranks",
    )
    part = F.shiftright("place", 33)
    before, sizes = [0] * (ranges + 1), {r["part"]: r["n"] for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    for i in range(ranges):
        before[i + 1] = before[i] + sizes.get(i, 0)
    rank = F.get(F.lit(before), part.cast("int")) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    rows = ordered.select(*columns, F.when(rank <= drawn, rank).cast("long").alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
    return rows.withColumnRenamed("id", id_column)


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns. Rows that share an id are drawn together; those without one never are."""
    drawn = ranked(docs, target, id_column=id_column, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select(id_column), id_column, "left_semi").select(*docs.columns)
