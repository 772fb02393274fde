"""Turn crawled documents into mixed, encoded training data, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is written as Parquet and read again as the next stage's ``docs``, so a
lost executor never sends the job back past the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe_codec, near_duplicates, pii, quality_rules, source_mixing
from stratus.llm.common import text_of, words, written


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the failing lines of the others."""
    return quality_rules.cleaned(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80% alike."""
    return near_duplicates.without_copies(docs, width=5, similarity=0.8).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that the sources' shares follow their weights; some appear more than once."""
    return source_mixing.mix(docs, F.size(words(text_of())))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add packed token ids and their number; the texts stay in the stage before."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe_codec.encode(docs, ranks)
    return encoded.withColumn("n_tokens", (F.length("tokens") / 4).cast("long")).drop("text")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
