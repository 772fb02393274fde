"""Jobs that decode station lines: records, daily values, observations, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import decode, quality
from . import common


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line split into header fields and its 31 day values."""
    return decode.parse_records(common.lines(spark, tables_dir))


def daily_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line and day with a value, every element, raw tenths."""
    return decode.daily_values(common.lines(spark, tables_dir))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily TMAX, TMIN and PRCP observations in degrees and millimetres."""
    return decode.observations(common.lines(spark, tables_dir))


def impossible_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose year, month and day form no real date."""
    return quality.impossible_dates(observations(spark, tables_dir))


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 13% Bernoulli sample of raw lines with seed 42."""
    return decode.sample_lines(common.lines(spark, tables_dir), 0.13, 42)
