"""One job per operator over a folder of Parquet tables, with production settings.

Every job takes ``(spark, tables_dir)``, reads its whole table and returns one
row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe_codec,
    embedding_links,
    importance_resampling,
    katz,
    language_id,
    near_duplicates,
    pii,
    quality_rules,
    source_divergence,
    source_mixing,
    token_counts,
    toxicity,
    url_filter,
)
from .common import read_table, text_of, words

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; counts and hash are those of the strict formats."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.learn(docs)).alias("found"))
    strict = F.col("found.strict")
    return found.select(
        "doc_id",
        *(F.regexp_count(strict, F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(strict, 256).alias("base_sha256"),
        F.col("found.spans").alias("spans"),
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.size(words(text_of())).alias("words"))
    planned = source_mixing.plan(docs, F.col("words"))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, both as hashes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = F.col("tokens")
    return bpe_codec.encode(docs, ranks, verify=True).select(
        "doc_id",
        (F.length(tokens) / 4).cast("long").alias("n_tokens"),
        F.sha2(tokens, 256).alias("ids_sha256"),
        F.col("tokens_decoded_sha256").alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"), prefix="")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds the context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.octet_length(text_of()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document whose two-word shingles are at least 80% alike."""
    found = near_duplicates.groups(read_table(spark, tables_dir, "documents"), width=2, similarity=0.8)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    found = embedding_links.link(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return katz.score(docs, ~F.col("held_out"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = docs.select("doc_id", held_out, toxicity.toxicity(F.col("text"), toxicity.learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance_resampling.ranked(docs, target, percent=10, longest=1, buckets=10_000, min_words=20, seed=2024)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    found = language_id.language(F.col("text"), language_id.learn(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def source_word_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each one apart."""
    return source_divergence.audit(read_table(spark, tables_dir, "documents"), min_docs=3, top=200)
