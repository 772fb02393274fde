"""Shared first steps of the jobs: read lines, decode, score."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomalies, decode
from ..session import work_path
from ..sources import tables, versions


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.station_lines(spark, tables_dir)


def observation_values(spark: SparkSession, tables_dir: str, drop_flagged: bool = False) -> DataFrame:
    """Observations with the raw integer value, decoded from every station line."""
    return decode.observation_values(lines(spark, tables_dir), drop_flagged=drop_flagged)


# The days of so many lines take a task some hundred MB.
LINES_PER_TASK = 50_000


def grouped_values(lines: DataFrame, total: int, keys: Sequence[str]) -> DataFrame:
    """Observations of ``lines``, those that agree in the header columns ``keys`` in one task.

    Lines are shuffled instead of their days, to more tasks the more lines the
    table holds in ``total``, so that a task's memory doesn't grow with the table.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(total / LINES_PER_TASK))
    return decode.observation_values(lines, together=keys, tasks=tasks)


def scored_rows(spark: SparkSession, tables_dir: str, drop_flagged: bool = False) -> DataFrame:
    """Row-level scores: observation columns, raw value and the anomaly columns."""
    return anomalies.scored_lines(lines(spark, tables_dir), drop_flagged=drop_flagged)


def result_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where results over the tables of ``tables_dir`` go, apart from those over other tables."""
    return work_path(spark, "results", hashlib.sha1(tables_dir.encode()).hexdigest()[:12], *parts)


def run_folder(spark: SparkSession, tables_dir: str, run: str) -> str:
    """A new folder for the tables of one run."""
    return versions.new_folder(spark, result_path(spark, tables_dir, run))


def published(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Make ``df`` the newest version of the result table ``name`` of these inputs and read it back."""
    return versions.write(df, result_path(df.sparkSession, tables_dir, name))
