"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement runs over the input tables registered as views under their
names and must give the same rows as the job of the same name.
"""

OBSERVATIONS_BY_CITY_TIME = """
SELECT l.city_id, l.city_name, d.date, t.time, d.day_of_week, c.condition_id, c.main, c.description,
       m.fetch_id, m.fetch_ts, f.temperature_celsius, f.pressure_hpa, f.humidity_percent,
       f.wind_speed_mps, f.rain_volume_last_1h, f.snow_volume_last_1h
FROM wh_fact f
JOIN wh_location l ON f.location_id = l.id
JOIN wh_ingest m ON f.metadata_id = m.id
JOIN wh_date d ON f.date_id = d.id
JOIN wh_time t ON f.time_id = t.id
JOIN wh_condition c ON f.weather_condition_id = c.id
"""

_FACTS = f"({OBSERVATIONS_BY_CITY_TIME})"

DAILY_CITY_WEATHER = f"""
SELECT city_id, min(city_name) AS city_name, date, count(*) AS observations,
       min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
       avg(temperature_celsius) AS avg_temp, avg(humidity_percent)::DOUBLE AS avg_humidity,
       max(wind_speed_mps) AS max_wind
FROM {_FACTS} o GROUP BY city_id, date
"""

DAILY_PRECIPITATION = f"""
SELECT city_id, date, sum(coalesce(rain_volume_last_1h, 0)) AS rain_mm,
       sum(coalesce(snow_volume_last_1h, 0)) AS snow_mm,
       count(*) FILTER (WHERE coalesce(rain_volume_last_1h, 0) > 0 OR coalesce(snow_volume_last_1h, 0) > 0)
         AS wet_observations
FROM {_FACTS} o GROUP BY city_id, date
"""

CONDITION_FREQUENCY = f"""
SELECT city_id, condition_id, min(main) AS main, min(description) AS description, count(*) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM {_FACTS} o GROUP BY city_id, condition_id
"""

HOURLY_TEMPERATURE_PROFILE = f"""
SELECT city_id, CAST(substr(time, 1, 2) AS INTEGER) AS local_hour, count(*) AS observations,
       avg(temperature_celsius) AS avg_temp
FROM {_FACTS} o GROUP BY city_id, local_hour
"""

OBSERVATION_COVERAGE = f"""
SELECT city_id, date, count(*) AS observations,
       CAST(count(DISTINCT substr(time, 1, 2)) AS INTEGER) AS hours_covered,
       CAST(24 - count(DISTINCT substr(time, 1, 2)) AS INTEGER) AS missing_hours
FROM {_FACTS} o GROUP BY city_id, date
"""

WARMEST_CITIES_PER_DAY = f"""
SELECT date, rank, city_id, city_name, max_temp FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY max_temp DESC, city_id) AS INTEGER) AS rank,
         city_id, city_name, max_temp
  FROM ({DAILY_CITY_WEATHER}) d
) WHERE rank <= 3
"""

ROLLING_24H_TEMPERATURE = f"""
WITH o AS (
  SELECT city_id, date, time, temperature_celsius,
         epoch(date + CAST(time AS TIME)) AS t
  FROM {_FACTS} x
)
SELECT a.city_id, a.date, a.time, a.temperature_celsius,
       avg(b.temperature_celsius) AS avg_temp_24h, count(*) AS window_rows
FROM o a JOIN o b ON a.city_id = b.city_id AND b.t > a.t - 86400 AND b.t <= a.t
GROUP BY a.city_id, a.date, a.time, a.temperature_celsius
"""

ORPHAN_METADATA_ROWS = """
SELECT id, fetch_id, fetch_ts FROM wh_ingest
WHERE id NOT IN (SELECT metadata_id FROM wh_fact WHERE metadata_id IS NOT NULL)
"""

CHECK_UNIQUE = """
SELECT table_name, key_value, rows FROM (
  SELECT 'wh_location' AS table_name, CAST(city_id AS VARCHAR) AS key_value, count(*) AS rows FROM wh_location GROUP BY 2
  UNION ALL SELECT 'wh_ingest', fetch_id, count(*) FROM wh_ingest GROUP BY 2
  UNION ALL SELECT 'wh_date', strftime(date, '%Y-%m-%d'), count(*) FROM wh_date GROUP BY 2
  UNION ALL SELECT 'wh_time', time, count(*) FROM wh_time GROUP BY 2
  UNION ALL SELECT 'wh_condition', CAST(condition_id AS VARCHAR), count(*) FROM wh_condition GROUP BY 2
  UNION ALL SELECT 'wh_fact', CAST(location_id AS VARCHAR) || '|' || CAST(date_id AS VARCHAR) || '|' || CAST(time_id AS VARCHAR),
                   count(*) FROM wh_fact GROUP BY 2
) WHERE rows > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT f.id AS fact_id, 'location_id' AS column_name, f.location_id AS value FROM wh_fact f
  WHERE NOT EXISTS (SELECT 1 FROM wh_location d WHERE d.id = f.location_id)
UNION ALL SELECT f.id, 'metadata_id', f.metadata_id FROM wh_fact f
  WHERE NOT EXISTS (SELECT 1 FROM wh_ingest d WHERE d.id = f.metadata_id)
UNION ALL SELECT f.id, 'date_id', f.date_id FROM wh_fact f
  WHERE NOT EXISTS (SELECT 1 FROM wh_date d WHERE d.id = f.date_id)
UNION ALL SELECT f.id, 'time_id', f.time_id FROM wh_fact f
  WHERE NOT EXISTS (SELECT 1 FROM wh_time d WHERE d.id = f.time_id)
UNION ALL SELECT f.id, 'weather_condition_id', f.weather_condition_id FROM wh_fact f
  WHERE NOT EXISTS (SELECT 1 FROM wh_condition d WHERE d.id = f.weather_condition_id)
"""

LATE_ARRIVALS = """
WITH o AS (
  SELECT object_key, substr(object_key, 5, 13) AS request_hour, landed_ts,
         strptime(substr(object_key, 5, 13), '%Y/%m/%d/%H') AS start
  FROM raw_landing WHERE regexp_matches(object_key, '^raw/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/')
)
SELECT object_key, request_hour, landed_ts,
       CAST(floor(date_diff('second', start, landed_ts) / 60) - 60 AS BIGINT) AS delay_minutes
FROM o WHERE landed_ts >= start + INTERVAL 2 HOUR
"""

SPLIT_CITY_LIST = """
SELECT setting_id, CAST(pos AS INTEGER) AS position, city, coalesce(country_code, 'PL') AS country_code
FROM (
  SELECT setting_id, country_code, unnest(string_split(cities, ',')) AS city,
         generate_subscripts(string_split(cities, ','), 1) AS pos
  FROM fetch_settings WHERE cities IS NOT NULL AND cities <> ''
)
"""

RESPONSE_STATUS_FILTER = """
SELECT DISTINCT request_id,
       CASE WHEN error IS NOT NULL OR status_code IS NULL THEN 'transport_error'
            WHEN status_code >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       status_code, error
FROM fetch_log
"""

FAILED_FETCH_REPORT = f"""
SELECT city, country_code, status_code, error, count(*) AS calls, min(request_ts) AS first_ts, max(request_ts) AS last_ts
FROM (SELECT DISTINCT * FROM fetch_log) c
WHERE error IS NOT NULL OR status_code IS NULL OR status_code >= 400
GROUP BY city, country_code, status_code, error
"""

_CITY_ID = """
CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND CAST(json_extract(body, '$.id') AS DOUBLE) = floor(CAST(json_extract(body, '$.id') AS DOUBLE))
      AND CAST(json_extract(body, '$.id') AS DOUBLE) BETWEEN -2147483648 AND 2147483647
     THEN CAST(CAST(json_extract(body, '$.id') AS DOUBLE) AS INTEGER) END
"""

_REQUEST_TIME_TEXT = """
strftime(request_ts, '%Y-%m-%d %H:%M:%S')
|| CASE WHEN microsecond(request_ts) % 1000000 <> 0
        THEN '.' || lpad(CAST(microsecond(request_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
|| '+00:00'
"""

FETCH_ID = f"""
WITH ok AS (
  SELECT DISTINCT * FROM fetch_log
  WHERE error IS NULL AND status_code IS NOT NULL AND status_code < 400 AND body IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT'
), ided AS (SELECT request_id, request_ts, {_CITY_ID} AS city_id FROM ok)
SELECT request_id, city_id,
       substr(sha1(coalesce(CAST(city_id AS VARCHAR), 'None') || {_REQUEST_TIME_TEXT}), 1, 8) AS fetch_id
FROM ided
"""

_CONFIGURED_CITIES = """
SELECT DISTINCT city, coalesce(country_code, 'PL') AS country_code
FROM (SELECT country_code, unnest(string_split(cities, ',')) AS city
      FROM fetch_settings WHERE cities IS NOT NULL AND cities <> '')
WHERE city <> ''
"""

_LATEST_SUCCESS = """
SELECT city, country_code, call_id, body FROM (
  SELECT *, row_number() OVER (PARTITION BY city, country_code ORDER BY request_ts DESC, call_id DESC) AS rn
  FROM geocode_log WHERE status_code = 200
) WHERE rn = 1
"""

_FOUND = """
(g.body IS NOT NULL AND json_valid(g.body) AND json_type(g.body) = 'ARRAY' AND json_array_length(g.body) > 0)
"""

GEOCODE_CITIES = f"""
SELECT c.city, c.country_code,
       CASE WHEN {_FOUND} THEN g.call_id END AS call_id,
       CASE WHEN {_FOUND} THEN CAST(json_extract(g.body, '$[0].lat') AS DOUBLE) END AS lat,
       CASE WHEN {_FOUND} THEN CAST(json_extract(g.body, '$[0].lon') AS DOUBLE) END AS lon,
       coalesce({_FOUND}, false) AS found
FROM ({_CONFIGURED_CITIES}) c LEFT JOIN ({_LATEST_SUCCESS}) g ON g.city = c.city AND g.country_code = c.country_code
"""

GEOCODE_FAILURES = f"""
SELECT f.city, f.country_code,
       CASE WHEN coalesce(a.attempts, 0) = 0 THEN 'no_call' WHEN a.successes = 0 THEN 'no_success'
            ELSE 'empty_answer' END AS reason,
       CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts
FROM ({GEOCODE_CITIES}) f
LEFT JOIN (SELECT city, country_code, count(*) AS attempts, count(*) FILTER (WHERE status_code = 200) AS successes
           FROM geocode_log GROUP BY city, country_code) a ON a.city = f.city AND a.country_code = f.country_code
WHERE NOT f.found
"""

def _audit_rows(table: str, key: str, nulls: str) -> str:
    """The not-null and uniqueness counts of one stored table."""
    return f"""
SELECT '{table}' AS table_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE {nulls}) AS violations FROM {table}
UNION ALL
SELECT '{table}', 'unique', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})
"""


_NULLS = {
    "wh_location": "id IS NULL OR city_id IS NULL OR city_name IS NULL OR lat IS NULL OR lon IS NULL",
    "wh_ingest": "id IS NULL OR fetch_id IS NULL OR fetch_ts IS NULL OR source IS NULL",
    "wh_date": "id IS NULL OR date IS NULL OR day_of_week IS NULL OR day IS NULL OR month IS NULL "
    "OR quarter IS NULL OR year IS NULL",
    "wh_time": "id IS NULL OR time IS NULL OR hour IS NULL OR minute IS NULL OR second IS NULL",
    "wh_condition": "id IS NULL OR condition_id IS NULL OR main IS NULL OR description IS NULL",
    "wh_fact": "id IS NULL OR location_id IS NULL OR metadata_id IS NULL OR date_id IS NULL OR time_id IS NULL "
    "OR weather_condition_id IS NULL OR temperature_celsius IS NULL OR temperature_feels_like_celsius IS NULL "
    "OR pressure_hpa IS NULL OR humidity_percent IS NULL OR wind_speed_mps IS NULL OR clouds_percent IS NULL",
}
_KEYS = {
    "wh_location": "city_id", "wh_ingest": "fetch_id", "wh_date": "date", "wh_time": "time",
    "wh_condition": "condition_id", "wh_fact": "location_id, date_id, time_id",
}

WAREHOUSE_INTEGRITY_AUDIT = (
    " UNION ALL ".join(_audit_rows(t, _KEYS[t], _NULLS[t]) for t in _KEYS)
    + f" UNION ALL SELECT 'wh_fact', 'foreign_key', count(DISTINCT fact_id) FROM ({CHECK_FOREIGN_KEYS}) d"
)

PRECIPITATION_ANOMALIES = """
WITH days AS (
  SELECT l.city_id, d.date,
         sum(CASE WHEN isnan(coalesce(f.rain_volume_last_1h, 0)) THEN 0 ELSE coalesce(f.rain_volume_last_1h, 0) END) AS rain,
         sum(CASE WHEN isnan(coalesce(f.snow_volume_last_1h, 0)) THEN 0 ELSE coalesce(f.snow_volume_last_1h, 0) END) AS snow
  FROM wh_fact f
  JOIN wh_location l ON l.id = f.location_id
  JOIN wh_ingest m ON m.id = f.metadata_id
  JOIN wh_date d ON d.id = f.date_id
  JOIN wh_time t ON t.id = f.time_id
  JOIN wh_condition c ON c.id = f.weather_condition_id
  GROUP BY l.city_id, d.date
)
SELECT a.city_id, a.date, a.rain, a.snow, count(b.date), avg(b.rain), avg(b.snow),
       coalesce(a.rain - 2 * avg(b.rain) > 0.001 OR a.snow - 2 * avg(b.snow) > 0.001, false)
FROM days a LEFT JOIN days b ON b.city_id = a.city_id AND b.date BETWEEN a.date - 7 AND a.date - 1
GROUP BY a.city_id, a.date, a.rain, a.snow
"""

ORACLE_SQL: dict[str, str] = {
    "observations_by_city_time": OBSERVATIONS_BY_CITY_TIME,
    "daily_city_weather": DAILY_CITY_WEATHER,
    "daily_precipitation": DAILY_PRECIPITATION,
    "hourly_precipitation_anomalies": PRECIPITATION_ANOMALIES,
    "condition_frequency": CONDITION_FREQUENCY,
    "hourly_temperature_profile": HOURLY_TEMPERATURE_PROFILE,
    "observation_coverage": OBSERVATION_COVERAGE,
    "warmest_cities_per_day": WARMEST_CITIES_PER_DAY,
    "rolling_24h_temperature": ROLLING_24H_TEMPERATURE,
    "orphan_metadata_rows": ORPHAN_METADATA_ROWS,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "late_arrivals": LATE_ARRIVALS,
    "split_city_list": SPLIT_CITY_LIST,
    "response_status_filter": RESPONSE_STATUS_FILTER,
    "failed_fetch_report": FAILED_FETCH_REPORT,
    "fetch_id": FETCH_ID,
    "geocode_cities": GEOCODE_CITIES,
    "geocode_failures": GEOCODE_FAILURES,
    "warehouse_integrity_audit": WAREHOUSE_INTEGRITY_AUDIT,
}
