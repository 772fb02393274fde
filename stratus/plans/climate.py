"""Jobs over station-months, years and station histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analyses, decode, deliveries, indices, quality, reports
from . import common


def station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month: mean daily TMAX and total PRCP."""
    return analyses.station_months(common.observation_values(spark, tables_dir))


def complete_station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-months with both a mean TMAX and a precipitation total."""
    return analyses.complete_pairs(station_months(spark, tables_dir))


def temp_precip_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r between monthly mean TMAX and monthly precipitation, with the sample size."""
    return analyses.temp_precip_corr(complete_station_months(spark, tables_dir))


def station_temp_precip_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature-precipitation correlation per station."""
    return analyses.temp_precip_corr(complete_station_months(spark, tables_dir), by=["station_id"])


def yearly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: mean of monthly mean TMAX and sum of monthly precipitation totals."""
    return common.published(analyses.yearly_climate(complete_station_months(spark, tables_dir)), tables_dir, "yearly_climate")


def yearly_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty years of yearly climate."""
    return reports.preview(yearly_climate(spark, tables_dir), ["year"], 20)


def correlation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global correlation, sample size, p-value and wording."""
    return common.published(analyses.correlation_summary(temp_precip_corr(spark, tables_dir)), tables_dir, "correlation_summary")


def station_warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station with ten or more years: TMAX trend in degrees per decade."""
    return analyses.warming_trend(station_months(spark, tables_dir))


def approx_stations_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations and exact rows per decade and element."""
    return analyses.approx_stations(common.observation_values(spark, tables_dir))


def stations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: stations reporting TMAX, PRCP and both."""
    return analyses.stations_per_year(common.observation_values(spark, tables_dir))


def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: record high TMAX and record low TMIN with their first dates."""
    return analyses.station_records(common.observation_values(spark, tables_dir))


def element_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and element: year span, distinct years and day values."""
    return quality.element_inventory(decode.daily_values(common.lines(spark, tables_dir)))


def missing_value_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of possible days reported missing per station and element."""
    return quality.missing_value_rate(common.lines(spark, tables_dir))


def tmin_above_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station days whose minimum temperature exceeds the maximum."""
    lines = common.lines(spark, tables_dir)
    return quality.tmin_above_tmax(common.grouped_values(lines, lines.count(), ["station_id", "year"]))


def climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost, ice and summer days, tropical nights, rain and dry spells per station and year, from current files."""
    lines = common.lines(spark, tables_dir)
    current = deliveries.current_lines(lines)
    return indices.climate_indices(common.grouped_values(current, lines.count(), ["station_id", "year"]))


def daily_records_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heat and cold records that stations set in each decade."""
    lines = common.lines(spark, tables_dir)
    return indices.daily_records(common.grouped_values(lines, lines.count(), ["station_id", "month"]))


def station_breakpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely break in each station's annual TMAX anomalies."""
    return indices.breakpoints(indices.annual_anomalies(common.scored_rows(spark, tables_dir)))
