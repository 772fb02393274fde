"""Data-quality jobs over the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, quality
from . import common


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be decoded cleanly, with the first reason found; writes their count per reason too."""
    found = common.published(quality.malformed_lines(common.lines(spark, tables_dir)), tables_dir, "malformed_lines")
    common.published(quality.reason_counts(found), tables_dir, "malformed_line_counts")
    return found


def quarantine_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load clean lines as observations and quarantine the rest; lines, files and observations per outcome."""
    lines = common.lines(spark, tables_dir).withColumn("reason", quality.malformed_reason(F.col("value")))
    loaded = decode.observations(lines.where(F.col("reason").isNull()))
    loaded = common.published(loaded, tables_dir, "loaded_observations")
    held = common.published(lines.where(F.col("reason").isNotNull()), tables_dir, "quarantined_lines")
    withheld = decode.observation_values(held, keep=("reason",)).select(F.col("reason").alias("outcome"))
    observed = loaded.select(F.lit("loaded").alias("outcome")).union(withheld).groupBy("outcome").agg(F.count("*").alias("observations"))
    files = lines.groupBy(F.coalesce("reason", F.lit("loaded")).alias("outcome"), "file_name").agg(F.count("*").alias("n"))
    outcomes = files.groupBy("outcome").agg(F.sum("n").alias("lines"), F.count("file_name").alias("files"))
    return outcomes.join(observed, "outcome", "left").fillna(0, ["observations"])


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-month-element records held by more than one line, and whether copies agree."""
    return quality.duplicate_records(common.lines(spark, tables_dir))


def quality_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day values per element and quality flag."""
    return quality.quality_flag_counts(common.lines(spark, tables_dir))
