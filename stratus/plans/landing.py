"""Jobs over deliveries of station files and the landing listing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, deliveries, revisions
from ..sources import tables, versions
from . import common


def station_file_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest delivered version of each station file."""
    return deliveries.current_lines(common.lines(spark, tables_dir))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations decoded only from each file's latest delivery."""
    return common.published(decode.observations(station_file_upsert(spark, tables_dir)), tables_dir, "current_observations")


def delivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose values changed between a file's last two deliveries."""
    return deliveries.delivery_corrections(common.lines(spark, tables_dir))


def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per delivered file version: size, years covered, superseded or not."""
    return deliveries.delivery_summary(common.lines(spark, tables_dir))


def listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files, empty ones, stray objects and repeated entries of the landing listing."""
    return deliveries.listing_audit(tables.read_table(spark, tables_dir, "landing_listing"))


def listing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed station files matched against the files whose lines were read."""
    listing = tables.read_table(spark, tables_dir, "landing_listing")
    return deliveries.listing_reconciliation(listing, common.lines(spark, tables_dir))


def station_file_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from the end of each delivery's latest observed month to its landing."""
    return deliveries.delivery_lag(common.lines(spark, tables_dir))


def _summarised(spark: SparkSession, tables_dir: str, name: str, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stored summaries of all deliveries; only lines that landed since the last run are read.

    Each version names the time up to which it covers deliveries. Those of that
    very time are summarised again, as others may have landed at it since, so a
    summary may be stored twice.
    """
    path = common.result_path(spark, tables_dir, name)
    lines, stored = common.lines(spark, tables_dir), versions.every(spark, path)
    last = stored.agg(F.max("until")).first()[0] if stored is not None else None
    landed = F.unix_micros("landed_at")
    new = lines if last is None else lines.where(landed >= last)
    until = new.agg(F.max(landed)).first()[0]
    if until is not None:
        versions.write(summary(new).withColumn("until", F.lit(until)), path)
        stored = versions.every(spark, path)
    return summary(lines) if stored is None else stored.drop("until", "version")


def baseline_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each landing moved the calendar-day baselines; writes the log."""
    moments = _summarised(spark, tables_dir, "delivery_moments", revisions.delivery_moments)
    return common.published(revisions.baseline_revisions(moments), tables_dir, "baseline_revisions")


def coverage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations and station days ever covered per decade, after each landing month (estimates)."""
    sketches = _summarised(spark, tables_dir, "coverage_sketches", revisions.coverage_sketches)
    return revisions.coverage_growth(sketches)
