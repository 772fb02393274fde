"""Jobs over the calendar-day baseline and anomaly scores.

All of them score station lines against a packed baseline, so readings are
shuffled only as the partial sums that build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analyses, anomalies, indices, quality, reports, spells
from . import common


def baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1981-2010 mean and sample deviation per station, calendar day and element."""
    return anomalies.build_baseline(common.observation_values(spark, tables_dir))


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation scored against its calendar-day baseline and classified."""
    return common.scored_rows(spark, tables_dir).select(*anomalies.ANOMALY_COLUMNS)


def anomaly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored readings that are heat or cold events of either strength."""
    return anomalies.anomaly_events(anomaly_scores(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored rows from 2020 on, normal and precipitation rows included."""
    return common.published(anomalies.recent_anomalies(anomaly_scores(spark, tables_dir)), tables_dir, "recent_anomalies")


def anomalies_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per decade and anomaly class."""
    return analyses.class_counts(common.scored_rows(spark, tables_dir))


def scored_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade and class counts over readings that have a z-score."""
    return analyses.class_counts(common.scored_rows(spark, tables_dir), scored_only=True)


def station_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly class counts per station and decade."""
    return analyses.class_counts(common.scored_rows(spark, tables_dir), by=["station_id"])


def country_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly class counts per country code (first two id characters) and decade."""
    rows = common.scored_rows(spark, tables_dir).withColumn("country", F.substring("station_id", 1, 2))
    return analyses.class_counts(rows, by=["country"])


def element_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade and class counts kept apart for TMAX and TMIN."""
    rows = common.scored_rows(spark, tables_dir).where(F.col("element").isin("TMAX", "TMIN"))
    return analyses.class_counts(rows, by=["element"])


def monthly_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly class counts per calendar month."""
    return analyses.class_counts(common.scored_rows(spark, tables_dir), period="month")


def clean_flag_decade_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade and class counts with quality-flagged values treated as missing throughout."""
    return analyses.class_counts(common.scored_rows(spark, tables_dir, drop_flagged=True))


def heat_cold_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: heat and cold event counts and their mean anomalies."""
    return analyses.heat_cold_comparison(common.scored_rows(spark, tables_dir))


def station_heat_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat and cold events and mean anomalies per station and decade."""
    return analyses.heat_cold_comparison(common.scored_rows(spark, tables_dir), by=["station_id"])


def yearly_mean_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature anomaly per year and element."""
    return analyses.yearly_mean_anomaly(common.scored_rows(spark, tables_dir))


def top_heat_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with the most heat events since 2000."""
    return analyses.top_heat_stations(common.scored_rows(spark, tables_dir), 2000, 10)


def decade_class_z_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate z-score percentiles per decade and element."""
    return analyses.z_quantiles(anomaly_scores(spark, tables_dir))


def baseline_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many baseline values stand behind each temperature baseline key."""
    return quality.baseline_support(anomalies.baseline_moments(common.observation_values(spark, tables_dir)))


def heat_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive hot TMAX days per station."""
    return spells.heat_spells(common.scored_rows(spark, tables_dir))


def cold_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive cold TMIN days per station."""
    return spells.cold_spells(common.scored_rows(spark, tables_dir))


def decade_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty decade and class counts in order."""
    return reports.preview(anomalies_by_decade(spark, tables_dir), ["decade", "anomaly_type"], 50)


def decade_extremes_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme heat and cold readings per decade and meteorological season."""
    return indices.season_extremes(common.scored_rows(spark, tables_dir))


def station_baseline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each station's calendar days whose baseline rests on ten years or more."""
    return indices.baseline_coverage(common.observation_values(spark, tables_dir))


def precipitation_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of precipitation readings above the 90th percentile of wet days; writes the scored readings."""
    scores = indices.precipitation_scores(common.observation_values(spark, tables_dir))
    return indices.heavy_rain_shares(common.published(scores, tables_dir, "precipitation_scores"))
