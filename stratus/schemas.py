"""Explicit schemas of input and result tables, class names and defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# Baseline period, both ends included.
BASELINE_FIRST_YEAR = 1981
BASELINE_LAST_YEAR = 2010

# Elements kept as observations: two temperatures and precipitation.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")
OBSERVED_ELEMENTS = ("TMAX", "TMIN", "PRCP")

# Anomaly classes, coldest first, and the z thresholds that separate them.
CLASSES = ("extreme_cold", "cold", "normal", "heat", "extreme_heat")
HEAT_CLASSES = ("heat", "extreme_heat")
COLD_CLASSES = ("cold", "extreme_cold")
MILD_Z = 1
EXTREME_Z = 2

RECENT_SINCE = 2020

# Keys of the calendar-day baseline.
BASELINE_KEYS = ("station_id", "month", "day", "element")

STATION_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

STATION_ARCHIVES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LANDING_LISTING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
    ]
)

INPUT_SCHEMAS = {
    "station_lines": STATION_LINES,
    "station_archives": STATION_ARCHIVES,
    "landing_listing": LANDING_LISTING,
}

OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
    ]
)

ANOMALIES = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("stddev_temperature", T.DoubleType()),
        T.StructField("anomaly", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("anomaly_type", T.StringType()),
    ]
)

DECADE_COUNTS = T.StructType(
    [
        T.StructField("decade", T.IntegerType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

HEAT_COLD = T.StructType(
    [
        T.StructField("decade", T.IntegerType()),
        T.StructField("heat_events", T.LongType()),
        T.StructField("cold_events", T.LongType()),
        T.StructField("avg_heat_anomaly", T.DoubleType()),
        T.StructField("avg_cold_anomaly", T.DoubleType()),
    ]
)

YEARLY_CLIMATE = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("yearly_avg_temp", T.DoubleType()),
        T.StructField("yearly_total_precip", T.DoubleType()),
    ]
)

CORRELATION_SUMMARY = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("correlation", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("interpretation", T.StringType()),
    ]
)

# The four tables the analysis job writes, with their declared schemas.
RESULT_TABLES = {
    "anomalies_by_decade": DECADE_COUNTS,
    "heat_cold_comparison": HEAT_COLD,
    "yearly_climate": YEARLY_CLIMATE,
    "recent_anomalies": ANOMALIES,
}
