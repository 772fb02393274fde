"""Reference SQL (DuckDB dialect) stating what the decode, scoring and analysis jobs return.

Each query runs over the input tables registered as views under their names
(``station_lines``, ``landing_listing``). The text follows the definitions
directly: a line is sliced at fixed offsets into 31 day rows, classes use the
exact integer test on baseline moments (128-bit integers), and nothing is
shared with the Spark implementation. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

# An integer field: an optionally signed digit string with blanks around it.
_INT = "CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def _int(x: str) -> str:
    return _INT.format(x=x)


_DAYS_IN_MONTH = (
    "CASE WHEN month = 2 THEN CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 "
    "THEN 29 ELSE 28 END WHEN month IN (4, 6, 9, 11) THEN 30 WHEN month BETWEEN 1 AND 12 THEN 31 END"
)

# Header fields of every line, and one row per line and day slot.
RECORDS_CTE = f"""
recs AS (
  SELECT file_name, landed_at, line_no, value,
         substring(value, 1, 11) AS station_id,
         {_int("substring(value, 12, 4)")} AS year,
         {_int("substring(value, 16, 2)")} AS month,
         substring(value, 18, 4) AS element
  FROM station_lines
),
slots AS (
  SELECT r.*, d AS day,
         substring(value, 22 + 8 * (d - 1), 5) AS t,
         substring(value, 28 + 8 * (d - 1), 1) AS qf
  FROM recs r, range(1, 32) AS days(d)
)"""

# Daily values of every element, then observations with measures and dates.
OBSERVATIONS_CTE = (
    RECORDS_CTE
    + f""",
dv AS (
  SELECT file_name, station_id, year, month, day, element, {_int("t")} AS value, qf FROM slots
),
days AS (SELECT * FROM dv WHERE value IS NOT NULL AND value <> -9999),
obs AS (
  SELECT station_id,
         CASE WHEN year IS NOT NULL AND day <= ({_DAYS_IN_MONTH}) THEN make_date(year, month, day) END AS date,
         year, month, day, element,
         CASE WHEN element IN ('TMAX', 'TMIN') THEN value / 10.0 END::DOUBLE AS temperature,
         CASE WHEN element = 'PRCP' THEN value / 10.0 END::DOUBLE AS precipitation,
         value, qf
  FROM days WHERE element IN ('TMAX', 'TMIN', 'PRCP')
)"""
)

# Baseline moments per key and every observation scored against them.
SCORED_CTE = (
    OBSERVATIONS_CTE
    + """,
moments AS (
  SELECT station_id, month, day, element, count(*)::HUGEINT AS n,
         sum(value)::HUGEINT AS s, sum(value::HUGEINT * value) AS q
  FROM obs WHERE year BETWEEN 1981 AND 2010
  GROUP BY station_id, month, day, element
),
stats AS (
  SELECT *, n * q - s * s AS v,
         CASE WHEN element IN ('TMAX', 'TMIN') THEN s::DOUBLE / (n::DOUBLE * 10) END AS avg_temperature,
         CASE WHEN element = 'PRCP' THEN s::DOUBLE / (n::DOUBLE * 10) END AS avg_precipitation,
         CASE WHEN element IN ('TMAX', 'TMIN') AND n >= 2
              THEN sqrt((n * q - s * s)::DOUBLE / (n::DOUBLE * (n - 1)::DOUBLE)) / 10 END AS stddev_temperature
  FROM moments
),
joined AS (
  SELECT o.*, b.n, b.s, b.v, b.avg_temperature, b.stddev_temperature,
         o.temperature - b.avg_temperature AS anomaly,
         b.n * o.value - b.s AS dd
  FROM obs o LEFT JOIN stats b
    ON o.station_id = b.station_id AND o.month = b.month AND o.day = b.day AND o.element = b.element
),
scored AS (
  SELECT station_id, date, year, month, day, element, temperature, avg_temperature, stddev_temperature,
         anomaly,
         CASE WHEN stddev_temperature <> 0 THEN anomaly / stddev_temperature END AS z_score,
         CASE WHEN temperature IS NULL OR n IS NULL OR n < 2 OR v <= 0 THEN 'normal'
              WHEN dd > 0 AND dd * dd * (n - 1) > 4 * n * v THEN 'extreme_heat'
              WHEN dd > 0 AND dd * dd * (n - 1) > n * v THEN 'heat'
              WHEN dd < 0 AND dd * dd * (n - 1) > 4 * n * v THEN 'extreme_cold'
              WHEN dd < 0 AND dd * dd * (n - 1) > n * v THEN 'cold'
              ELSE 'normal' END AS anomaly_type,
         CAST(floor(year / 10) * 10 AS INTEGER) AS decade
  FROM joined
)"""
)

MONTHS_CTE = (
    OBSERVATIONS_CTE
    + """,
months AS (
  SELECT station_id, year, month,
         sum(value) FILTER (WHERE element = 'TMAX')::DOUBLE
           / (count(*) FILTER (WHERE element = 'TMAX') * 10.0)::DOUBLE AS avg_tmax,
         sum(value) FILTER (WHERE element = 'PRCP')::DOUBLE / 10.0 AS total_precip
  FROM obs GROUP BY station_id, year, month
),
complete AS (SELECT * FROM months WHERE avg_tmax IS NOT NULL AND total_precip IS NOT NULL)"""
)

HEAT_COLD_CTE = (
    SCORED_CTE
    + """,
hc AS (
  SELECT decade,
         count(*) FILTER (WHERE anomaly_type IN ('heat', 'extreme_heat'))::BIGINT AS heat_events,
         count(*) FILTER (WHERE anomaly_type IN ('cold', 'extreme_cold'))::BIGINT AS cold_events,
         avg(anomaly) FILTER (WHERE anomaly_type IN ('heat', 'extreme_heat')) AS avg_heat_anomaly,
         avg(anomaly) FILTER (WHERE anomaly_type IN ('cold', 'extreme_cold')) AS avg_cold_anomaly
  FROM scored WHERE anomaly_type <> 'normal' GROUP BY decade
),
ratio AS (
  SELECT decade, heat_events, cold_events,
         CASE WHEN cold_events <> 0 THEN heat_events::DOUBLE / cold_events END AS ratio
  FROM hc
)"""
)

_ANOMALY_COLS = (
    "station_id, date, year, month, element, temperature, avg_temperature, stddev_temperature, "
    "anomaly, z_score, anomaly_type"
)
_OBS_COLS = "station_id, date, year, month, day, element, temperature, precipitation"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


OBSERVATIONS_SQL = _with(OBSERVATIONS_CTE, f"SELECT {_OBS_COLS} FROM obs")
DAILY_VALUES_SQL = _with(OBSERVATIONS_CTE, "SELECT station_id, year, month, day, element, value FROM days")
IMPOSSIBLE_DATE_VALUES_SQL = _with(OBSERVATIONS_CTE, f"SELECT {_OBS_COLS} FROM obs WHERE date IS NULL")
BASELINE_SQL = _with(
    SCORED_CTE,
    "SELECT station_id, month, day, element, avg_temperature, avg_precipitation, stddev_temperature FROM stats",
)
ANOMALY_SCORES_SQL = _with(SCORED_CTE, f"SELECT {_ANOMALY_COLS} FROM scored")
ANOMALY_EVENTS_SQL = _with(SCORED_CTE, f"SELECT {_ANOMALY_COLS} FROM scored WHERE anomaly_type <> 'normal'")
RECENT_ANOMALIES_SQL = _with(SCORED_CTE, f"SELECT {_ANOMALY_COLS} FROM scored WHERE year >= 2020")
ANOMALIES_BY_DECADE_SQL = _with(
    SCORED_CTE, "SELECT decade, anomaly_type, count(*)::BIGINT AS count FROM scored GROUP BY decade, anomaly_type"
)
SCORED_DECADE_COUNTS_SQL = _with(
    SCORED_CTE,
    "SELECT decade, anomaly_type, count(*)::BIGINT AS count FROM scored WHERE z_score IS NOT NULL "
    "GROUP BY decade, anomaly_type",
)
STATION_DECADE_COUNTS_SQL = _with(
    SCORED_CTE,
    "SELECT station_id, decade, anomaly_type, count(*)::BIGINT AS count FROM scored "
    "GROUP BY station_id, decade, anomaly_type",
)
COUNTRY_DECADE_COUNTS_SQL = _with(
    SCORED_CTE,
    "SELECT substring(station_id, 1, 2) AS country, decade, anomaly_type, count(*)::BIGINT AS count FROM scored "
    "GROUP BY ALL",
)
ELEMENT_DECADE_COUNTS_SQL = _with(
    SCORED_CTE,
    "SELECT element, decade, anomaly_type, count(*)::BIGINT AS count FROM scored "
    "WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL",
)
MONTHLY_CLASS_COUNTS_SQL = _with(
    SCORED_CTE, "SELECT month, anomaly_type, count(*)::BIGINT AS count FROM scored GROUP BY ALL"
)
DECADE_PREVIEW_SQL = _with(
    SCORED_CTE,
    "SELECT decade, anomaly_type, count(*)::BIGINT AS count FROM scored GROUP BY decade, anomaly_type "
    "ORDER BY decade NULLS LAST, anomaly_type LIMIT 50",
)
HEAT_COLD_COMPARISON_SQL = _with(HEAT_COLD_CTE, "SELECT * FROM hc")
STATION_HEAT_COLD_SQL = _with(
    SCORED_CTE,
    """SELECT station_id, decade,
         count(*) FILTER (WHERE anomaly_type IN ('heat', 'extreme_heat'))::BIGINT AS heat_events,
         count(*) FILTER (WHERE anomaly_type IN ('cold', 'extreme_cold'))::BIGINT AS cold_events,
         avg(anomaly) FILTER (WHERE anomaly_type IN ('heat', 'extreme_heat')) AS avg_heat_anomaly,
         avg(anomaly) FILTER (WHERE anomaly_type IN ('cold', 'extreme_cold')) AS avg_cold_anomaly
  FROM scored WHERE anomaly_type <> 'normal' GROUP BY station_id, decade""",
)
HEAT_COLD_RATIO_SQL = _with(HEAT_COLD_CTE, "SELECT * FROM ratio")
HEAT_COLD_DOMINANCE_SQL = _with(
    HEAT_COLD_CTE,
    "SELECT decade, ratio, CASE WHEN ratio > 1 THEN 'heat' WHEN ratio < 1 THEN 'cold' "
    "WHEN ratio = 1 THEN 'equal' END AS dominance FROM ratio",
)
EVENT_SHARES_SQL = _with(
    HEAT_COLD_CTE,
    "SELECT decade, 100.0 * heat_events / (heat_events + cold_events) AS heat_pct, "
    "100.0 * cold_events / (heat_events + cold_events) AS cold_pct FROM hc",
)
TREND_SUMMARY_SQL = _with(
    HEAT_COLD_CTE,
    """SELECT decade, heat_events, cold_events, ratio,
         CASE WHEN prev <> 0 THEN (ratio / prev - 1) * 100 END AS ratio_change_pct
  FROM (SELECT *, lag(ratio) OVER (ORDER BY decade) AS prev FROM ratio WHERE decade IS NOT NULL)""",
)
TREND_PEAKS_SQL = _with(
    HEAT_COLD_CTE,
    "SELECT max(greatest(heat_events, cold_events))::BIGINT AS max_events, max(ratio) AS max_ratio FROM ratio",
)
KEY_FINDINGS_SQL = _with(
    HEAT_COLD_CTE,
    """SELECT f.decade AS first_decade, f.ratio AS first_ratio, l.decade AS last_decade, l.ratio AS last_ratio,
         CASE WHEN f.ratio <> 0 THEN (l.ratio / f.ratio - 1) * 100 END AS total_change_pct,
         l.heat_events AS last_heat_events, l.cold_events AS last_cold_events
  FROM (SELECT * FROM ratio WHERE decade IS NOT NULL ORDER BY decade LIMIT 1) f,
       (SELECT * FROM ratio WHERE decade IS NOT NULL ORDER BY decade DESC LIMIT 1) l""",
)
CLASS_MATRIX_SQL = _with(
    SCORED_CTE,
    """SELECT decade,
         count(*) FILTER (WHERE anomaly_type = 'extreme_cold')::BIGINT AS extreme_cold,
         count(*) FILTER (WHERE anomaly_type = 'cold')::BIGINT AS cold,
         count(*) FILTER (WHERE anomaly_type = 'normal')::BIGINT AS normal,
         count(*) FILTER (WHERE anomaly_type = 'heat')::BIGINT AS heat,
         count(*) FILTER (WHERE anomaly_type = 'extreme_heat')::BIGINT AS extreme_heat
  FROM scored GROUP BY decade""",
)
CLASS_SHARES_SQL = _with(
    SCORED_CTE,
    """SELECT decade, anomaly_type, count, 100.0 * count / sum(count) OVER (PARTITION BY decade) AS percentage
  FROM (SELECT decade, anomaly_type, count(*)::BIGINT AS count FROM scored GROUP BY ALL)""",
)
YEARLY_MEAN_ANOMALY_SQL = _with(
    SCORED_CTE,
    "SELECT year, element, avg(anomaly) AS mean_anomaly, count(*)::BIGINT AS rows, "
    "count(DISTINCT station_id)::BIGINT AS stations FROM scored "
    "WHERE anomaly IS NOT NULL AND year IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY ALL",
)
TOP_HEAT_STATIONS_SQL = _with(
    SCORED_CTE,
    """SELECT row_number() OVER (ORDER BY heat_events DESC, station_id)::INTEGER AS rank, station_id, heat_events
  FROM (SELECT station_id, count(*) FILTER (WHERE anomaly_type IN ('heat', 'extreme_heat'))::BIGINT AS heat_events
        FROM scored WHERE year >= 2000 GROUP BY station_id)
  WHERE heat_events > 0 ORDER BY heat_events DESC, station_id LIMIT 10""",
)
STATION_MONTHS_SQL = _with(MONTHS_CTE, "SELECT * FROM months")
COMPLETE_STATION_MONTHS_SQL = _with(MONTHS_CTE, "SELECT * FROM complete")
YEARLY_CLIMATE_SQL = _with(
    MONTHS_CTE,
    "SELECT year, avg(avg_tmax) AS yearly_avg_temp, sum(total_precip) AS yearly_total_precip "
    "FROM complete GROUP BY year",
)
YEARLY_PREVIEW_SQL = YEARLY_CLIMATE_SQL + " ORDER BY year NULLS LAST LIMIT 20"
_CORR = (
    "CASE WHEN count(*) >= 2 AND min(avg_tmax) < max(avg_tmax) AND min(total_precip) < max(total_precip) "
    "THEN greatest(-1.0, least(1.0, corr(avg_tmax, total_precip))) END"
)
TEMP_PRECIP_CORR_SQL = _with(
    MONTHS_CTE, f"SELECT {_CORR} AS correlation, count(*)::BIGINT AS n_samples FROM complete"
)
STATION_TEMP_PRECIP_CORR_SQL = _with(
    MONTHS_CTE,
    f"SELECT station_id, {_CORR} AS correlation, count(*)::BIGINT AS n_samples FROM complete GROUP BY station_id",
)
STATIONS_PER_YEAR_SQL = _with(
    OBSERVATIONS_CTE,
    """SELECT year, count(DISTINCT station_id) FILTER (WHERE element = 'TMAX')::BIGINT AS tmax_stations,
         count(DISTINCT station_id) FILTER (WHERE element = 'PRCP')::BIGINT AS prcp_stations,
         (SELECT count(*) FROM (SELECT station_id FROM obs o2 WHERE o2.year = o.year AND element = 'TMAX'
                                INTERSECT SELECT station_id FROM obs o3 WHERE o3.year = o.year AND element = 'PRCP')
         )::BIGINT AS both_stations
  FROM obs o WHERE year IS NOT NULL GROUP BY year""",
)
STATION_RECORDS_SQL = _with(
    OBSERVATIONS_CTE,
    """SELECT station_id,
         max(temperature) FILTER (WHERE element = 'TMAX') AS record_high,
         arg_min(date, (-temperature, date)) FILTER (WHERE element = 'TMAX') AS high_date,
         min(temperature) FILTER (WHERE element = 'TMIN') AS record_low,
         arg_min(date, (temperature, date)) FILTER (WHERE element = 'TMIN') AS low_date
  FROM obs WHERE date IS NOT NULL AND element IN ('TMAX', 'TMIN') GROUP BY station_id""",
)
TMIN_ABOVE_TMAX_SQL = _with(
    OBSERVATIONS_CTE,
    """SELECT * FROM (
    SELECT station_id, date, max(temperature) FILTER (WHERE element = 'TMAX') AS max_tmax,
           min(temperature) FILTER (WHERE element = 'TMIN') AS min_tmin
    FROM obs WHERE date IS NOT NULL GROUP BY station_id, date) WHERE min_tmin > max_tmax""",
)
BASELINE_SUPPORT_SQL = _with(
    SCORED_CTE,
    "SELECT element, n::BIGINT AS n, count(*)::BIGINT AS keys FROM moments "
    "WHERE element IN ('TMAX', 'TMIN') GROUP BY element, n",
)
ELEMENT_INVENTORY_SQL = _with(
    OBSERVATIONS_CTE,
    "SELECT station_id, element, min(year) AS first_year, max(year) AS last_year, "
    "count(DISTINCT year)::BIGINT AS years, count(*)::BIGINT AS day_values FROM days "
    "WHERE year IS NOT NULL GROUP BY station_id, element",
)
QUALITY_FLAG_COUNTS_SQL = _with(
    OBSERVATIONS_CTE,
    "SELECT element, CASE WHEN qf = '' THEN ' ' ELSE qf END AS qflag, count(*)::BIGINT AS values "
    "FROM days GROUP BY ALL",
)
MISSING_VALUE_RATE_SQL = _with(
    RECORDS_CTE,
    f""",
per AS (
  SELECT station_id, element, ({_DAYS_IN_MONTH}) AS dim, day, {_int("t")} AS v
  FROM slots WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND element IN ('TMAX', 'TMIN', 'PRCP')
)
SELECT station_id, element, count(*)::BIGINT AS possible_days,
       count(*) FILTER (WHERE v IS NULL OR v = -9999)::BIGINT AS missing_days,
       (count(*) FILTER (WHERE v IS NULL OR v = -9999))::DOUBLE / count(*) AS missing_rate
FROM per WHERE day <= dim GROUP BY station_id, element""",
)
DUPLICATE_LINES_SQL = _with(
    RECORDS_CTE,
    """SELECT station_id, year, month, element, count(*)::BIGINT AS copies,
         count(DISTINCT regexp_replace(value, '\\r$', ''))::BIGINT AS variants,
         count(DISTINCT file_name)::BIGINT AS files
  FROM recs WHERE year IS NOT NULL AND month IS NOT NULL
  GROUP BY station_id, year, month, element HAVING count(*) >= 2""",
)
STATION_FILE_UPSERT_SQL = """SELECT l.file_name, l.landed_at, l.line_no, l.value FROM station_lines l
JOIN (SELECT file_name, max(landed_at) AS landed_at FROM station_lines GROUP BY file_name) m
  ON l.file_name = m.file_name AND l.landed_at = m.landed_at"""
DELIVERY_SUMMARY_SQL = _with(
    RECORDS_CTE,
    """SELECT file_name, landed_at, count(*)::BIGINT AS lines, min(year) AS first_year, max(year) AS last_year,
         landed_at < max(landed_at) OVER (PARTITION BY file_name) AS superseded
  FROM recs GROUP BY file_name, landed_at""",
)
STAGE_COUNTS_SQL = _with(
    SCORED_CTE,
    """SELECT (SELECT count(*) FROM station_lines)::BIGINT AS lines_read, (SELECT count(*) FROM obs)::BIGINT AS observations,
         (SELECT count(*) FROM moments)::BIGINT AS baseline_rows, (SELECT count(*) FROM scored)::BIGINT AS anomaly_rows""",
)
_STATION_KEY = "regexp_full_match(key, 'landed/daily/[^/]+\\.dly')"
LISTING_AUDIT_SQL = f"""WITH keyed AS (
  SELECT key, count(*) AS rows, bool_or(size = 0) AS has_empty,
         arg_max(size, (last_modified, size)) AS latest_size, {_STATION_KEY} AS is_station
  FROM landing_listing GROUP BY key
)
SELECT (SELECT count(*) FROM landing_listing)::BIGINT AS listed_rows,
       (SELECT count(*) FROM keyed WHERE is_station)::BIGINT AS station_files,
       (SELECT count(*) FROM keyed WHERE is_station AND has_empty)::BIGINT AS empty_station_files,
       (SELECT coalesce(sum(latest_size), 0) FROM keyed WHERE is_station)::BIGINT AS station_bytes,
       (SELECT count(*) FROM keyed WHERE NOT is_station)::BIGINT AS other_keys,
       ((SELECT count(*) FROM landing_listing) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_listing)))::BIGINT
         AS repeated_rows"""
LISTING_RECONCILIATION_SQL = f"""WITH listed AS (
  SELECT substring(key, 14) AS file_name, arg_max(size, (last_modified, size)) AS listed_size
  FROM landing_listing WHERE {_STATION_KEY} GROUP BY key
), read AS (
  SELECT file_name, count(*)::BIGINT AS lines, max(landed_at) AS latest_landed FROM station_lines GROUP BY file_name
)
SELECT coalesce(l.file_name, r.file_name) AS file_name, l.file_name IS NOT NULL AS in_listing,
       r.file_name IS NOT NULL AS in_lines, l.listed_size, coalesce(r.lines, 0)::BIGINT AS lines, r.latest_landed
FROM listed l FULL OUTER JOIN read r ON l.file_name = r.file_name"""

# Query name -> reference SQL.
QUERIES: dict[str, str] = {
    "observations": OBSERVATIONS_SQL,
    "daily_values": DAILY_VALUES_SQL,
    "impossible_date_values": IMPOSSIBLE_DATE_VALUES_SQL,
    "baseline": BASELINE_SQL,
    "anomaly_scores": ANOMALY_SCORES_SQL,
    "anomaly_events": ANOMALY_EVENTS_SQL,
    "recent_anomalies": RECENT_ANOMALIES_SQL,
    "anomalies_by_decade": ANOMALIES_BY_DECADE_SQL,
    "scored_decade_counts": SCORED_DECADE_COUNTS_SQL,
    "station_decade_counts": STATION_DECADE_COUNTS_SQL,
    "country_decade_counts": COUNTRY_DECADE_COUNTS_SQL,
    "element_decade_counts": ELEMENT_DECADE_COUNTS_SQL,
    "monthly_class_counts": MONTHLY_CLASS_COUNTS_SQL,
    "decade_preview": DECADE_PREVIEW_SQL,
    "heat_cold_comparison": HEAT_COLD_COMPARISON_SQL,
    "station_heat_cold": STATION_HEAT_COLD_SQL,
    "heat_cold_ratio": HEAT_COLD_RATIO_SQL,
    "heat_cold_dominance": HEAT_COLD_DOMINANCE_SQL,
    "event_shares": EVENT_SHARES_SQL,
    "trend_summary": TREND_SUMMARY_SQL,
    "trend_peaks": TREND_PEAKS_SQL,
    "key_findings": KEY_FINDINGS_SQL,
    "class_matrix": CLASS_MATRIX_SQL,
    "class_shares": CLASS_SHARES_SQL,
    "yearly_mean_anomaly": YEARLY_MEAN_ANOMALY_SQL,
    "top_heat_stations": TOP_HEAT_STATIONS_SQL,
    "station_months": STATION_MONTHS_SQL,
    "complete_station_months": COMPLETE_STATION_MONTHS_SQL,
    "yearly_climate": YEARLY_CLIMATE_SQL,
    "yearly_preview": YEARLY_PREVIEW_SQL,
    "temp_precip_corr": TEMP_PRECIP_CORR_SQL,
    "station_temp_precip_corr": STATION_TEMP_PRECIP_CORR_SQL,
    "stations_per_year": STATIONS_PER_YEAR_SQL,
    "station_records": STATION_RECORDS_SQL,
    "tmin_above_tmax": TMIN_ABOVE_TMAX_SQL,
    "baseline_support": BASELINE_SUPPORT_SQL,
    "element_inventory": ELEMENT_INVENTORY_SQL,
    "quality_flag_counts": QUALITY_FLAG_COUNTS_SQL,
    "missing_value_rate": MISSING_VALUE_RATE_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "station_file_upsert": STATION_FILE_UPSERT_SQL,
    "delivery_summary": DELIVERY_SUMMARY_SQL,
    "listing_audit": LISTING_AUDIT_SQL,
    "listing_reconciliation": LISTING_RECONCILIATION_SQL,
}
