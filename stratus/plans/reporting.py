"""Report jobs derived from decade counts and heat/cold comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from . import common, scoring


def class_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per decade with a count column per anomaly class."""
    return common.published(reports.class_matrix(scoring.anomalies_by_decade(spark, tables_dir)), tables_dir, "class_matrix")


def class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's percentage of its decade's readings."""
    return reports.class_shares(scoring.anomalies_by_decade(spark, tables_dir))


def heat_cold_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-to-cold event ratio per decade, unrounded."""
    hc = reports.with_ratio(scoring.heat_cold_comparison(spark, tables_dir))
    return hc.select("decade", "heat_events", "cold_events", "ratio")


def heat_cold_ratio_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal ratio per decade and its change, as the shipped report shows them."""
    return reports.rounded_trend(scoring.heat_cold_comparison(spark, tables_dir), digits=2)


def heat_cold_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decade marked heat-dominant, cold-dominant or equal."""
    return reports.with_dominance(heat_cold_ratio(spark, tables_dir)).select("decade", "ratio", "dominance")


def event_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat and cold events as percentages of all events per decade."""
    hc = reports.with_event_shares(scoring.heat_cold_comparison(spark, tables_dir))
    return hc.select("decade", "heat_pct", "cold_pct")


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts, ratio and the ratio's change from the previous decade."""
    return common.published(reports.trend_summary(scoring.heat_cold_comparison(spark, tables_dir)), tables_dir, "trend_summary")


def trend_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest event count on either side and largest ratio."""
    return reports.trend_peaks(scoring.heat_cold_comparison(spark, tables_dir))


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last decade ratios, total change and the last decade's counts."""
    return common.published(reports.key_findings(scoring.heat_cold_comparison(spark, tables_dir)), tables_dir, "key_findings")
