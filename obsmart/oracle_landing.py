"""Reference SQL (DuckDB dialect) for the jobs over the landing zone.

``NORMALIZED`` states in SQL how a landed file becomes an observation: strict
JSON only (DuckDB accepts bare NaN, so non-finite number tokens are refused
explicitly), typed fields that are NULL when of another JSON type, local date
and time from integer seconds, rounding half away from zero, and last-hour
precipitation defaulting to 0.0.
"""

_STATE = """
CASE
  WHEN body IS NULL OR regexp_matches(body, '^[ \\t\\n\\r]*$') THEN 'empty'
  WHEN json_valid(body) AND NOT regexp_matches(body, '[:,\\[][ \\t\\n\\r]*-?(NaN|Infinity)')
       AND regexp_matches(body, '^[ \\t\\n\\r]*\\{') THEN 'valid'
  ELSE 'malformed'
END
"""

PARSED = f"""
SELECT object_key, landed_ts, body, {_STATE} AS state,
       CASE WHEN regexp_matches(object_key, '^raw/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}/')
            THEN substr(object_key, 5, 13) END AS request_hour
FROM raw_landing
"""


def _num(path: str) -> str:
    return (
        f"CASE WHEN json_type(body, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
        f"THEN CAST(json_extract(body, '{path}') AS DOUBLE) END"
    )


def _text(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN json_extract_string(body, '{path}') END"


def _whole(path: str, lo: int, hi: int) -> str:
    n = _num(path)
    return f"CASE WHEN {n} = floor({n}) AND {n} BETWEEN {lo} AND {hi} THEN CAST({n} AS BIGINT) END"


def _rounded(path: str) -> str:
    r = f"round({_num(path)})"
    return f"CASE WHEN {r} BETWEEN -2147483648 AND 2147483647 THEN CAST({r} AS INTEGER) END"


_INT32 = (-2147483648, 2147483647)
_INT64 = (-9223372036854775808, 9223372036854775807)

FIELDS = f"""
SELECT object_key, landed_ts, request_hour,
       {_text('$.metadata.fetch_id')} AS fetch_id,
       {_whole('$.metadata.fetched_ts', *_INT64)} AS fetch_ts,
       {_text('$.metadata.source')} AS source,
       CAST({_whole('$.data.id', *_INT32)} AS INTEGER) AS city_id,
       {_text('$.data.name')} AS city_name,
       {_num('$.data.coord.lat')} AS lat,
       {_num('$.data.coord.lon')} AS lon,
       {_whole('$.data.dt', *_INT64)} AS dt,
       {_whole('$.data.timezone', *_INT64)} AS tz,
       CAST({_whole('$.data.weather[0].id', *_INT32)} AS INTEGER) AS condition_id,
       {_text('$.data.weather[0].main')} AS main_weather,
       {_text('$.data.weather[0].description')} AS weather_description,
       {_num('$.data.main.temp')} AS temperature_c,
       {_num('$.data.main.feels_like')} AS temperature_feels_like_c,
       {_rounded('$.data.main.pressure')} AS pressure,
       {_rounded('$.data.main.humidity')} AS humidity,
       {_num('$.data.wind.speed')} AS wind_speed,
       {_rounded('$.data.clouds.all')} AS clouds_percent,
       coalesce({_num('$.data.rain."1h"')}, 0.0) AS rain_1h,
       coalesce({_num('$.data.snow."1h"')}, 0.0) AS snow_1h
FROM ({PARSED}) p WHERE state = 'valid'
"""

NORMALIZED = f"""
SELECT object_key, fetch_id, fetch_ts, source, city_id, city_name, lat, lon,
       CAST(DATE '1970-01-01' + CAST(floor((dt + tz) / 86400) AS INTEGER) AS DATE) AS date,
       printf('%02d:%02d:%02d', ((dt + tz) % 86400 + 86400) % 86400 // 3600,
              ((dt + tz) % 86400 + 86400) % 86400 % 3600 // 60, ((dt + tz) % 86400 + 86400) % 86400 % 60) AS time,
       condition_id, main_weather, weather_description, temperature_c, temperature_feels_like_c,
       pressure, humidity, wind_speed, clouds_percent, rain_1h, snow_1h, request_hour, dt, landed_ts
FROM ({FIELDS}) f
"""

_PROCESSED = (
    "fetch_id, fetch_ts, source, city_id, city_name, lat, lon, date, time, condition_id, main_weather, "
    "weather_description, temperature_c, temperature_feels_like_c, pressure, humidity, wind_speed, "
    "clouds_percent, rain_1h, snow_1h, request_hour"
)

NORMALIZE_OBSERVATIONS = f"SELECT object_key, {_PROCESSED} FROM ({NORMALIZED}) n"

_ROW_ORDER = (
    "fetch_ts NULLS LAST, object_key, source NULLS LAST, city_id NULLS LAST, city_name NULLS LAST, "
    "lat NULLS LAST, lon NULLS LAST, date NULLS LAST, time NULLS LAST, condition_id NULLS LAST, "
    "main_weather NULLS LAST, weather_description NULLS LAST, temperature_c NULLS LAST, "
    "temperature_feels_like_c NULLS LAST, pressure NULLS LAST, humidity NULLS LAST, wind_speed NULLS LAST, "
    "clouds_percent NULLS LAST, rain_1h, snow_1h"
)

TRANSFORM_BACKFILL = f"""
SELECT {_PROCESSED} FROM (
  SELECT *, row_number() OVER (PARTITION BY request_hour, city_id, date, time
                               ORDER BY fetch_id NULLS LAST, {_ROW_ORDER}) AS rn
  FROM ({NORMALIZED}) n
) WHERE rn = 1
"""

DEDUP_OBSERVATIONS = f"""
SELECT object_key, fetch_id, request_hour, city_id, date, time, temperature_c, condition_id FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date, time
                               ORDER BY request_hour NULLS LAST, fetch_id NULLS LAST, {_ROW_ORDER}) AS rn
  FROM ({NORMALIZED}) n
) WHERE rn = 1
"""

_CLEAN = f"""
SELECT * FROM ({TRANSFORM_BACKFILL}) b
WHERE fetch_id IS NOT NULL AND fetch_ts IS NOT NULL AND source IS NOT NULL AND city_id IS NOT NULL
  AND city_name IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
  AND date IS NOT NULL AND time IS NOT NULL AND condition_id IS NOT NULL AND main_weather IS NOT NULL
  AND weather_description IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
  AND temperature_feels_like_c IS NOT NULL AND NOT isnan(temperature_feels_like_c)
  AND pressure IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
  AND clouds_percent IS NOT NULL
  AND length(fetch_id) <= 255 AND length(source) <= 255 AND length(city_name) <= 255
  AND length(main_weather) <= 255 AND length(weather_description) <= 255
"""

FACT_WEATHER = f"""
SELECT city_id, date, time, fetch_id, condition_id, temperature_c AS temperature_celsius,
       temperature_feels_like_c AS temperature_feels_like_celsius, pressure AS pressure_hpa,
       humidity AS humidity_percent, wind_speed AS wind_speed_mps, clouds_percent,
       rain_1h AS rain_volume_last_1h, snow_1h AS snow_volume_last_1h
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date, time ORDER BY request_hour, fetch_id) AS rn
  FROM ({_CLEAN}) c
) WHERE rn = 1
"""

DIM_DATE = f"""
SELECT date, CAST(isodow(date) AS VARCHAR) AS day_of_week, CAST(day(date) AS INTEGER) AS day,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year
FROM (SELECT DISTINCT date FROM ({_CLEAN}) c)
"""

DIM_TIME = f"""
SELECT time, CAST(substr(time, 1, 2) AS INTEGER) AS hour, CAST(substr(time, 4, 2) AS INTEGER) AS minute,
       CAST(substr(time, 7, 2) AS INTEGER) AS second
FROM (SELECT DISTINCT time FROM ({_CLEAN}) c)
"""

DIM_LOCATION = f"""
SELECT city_id, city_name, lat, lon FROM wh_location
UNION ALL
SELECT city_id, city_name, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY request_hour, fetch_id, fetch_ts, date, time) AS rn
  FROM ({_CLEAN}) c WHERE city_id NOT IN (SELECT city_id FROM wh_location)
) WHERE rn = 1
"""

DIM_WEATHER_CONDITION = f"""
SELECT condition_id, main, description FROM wh_condition
UNION ALL
SELECT condition_id, main_weather, weather_description FROM (
  SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY request_hour, fetch_id, fetch_ts, city_id, date, time) AS rn
  FROM ({_CLEAN}) c WHERE condition_id NOT IN (SELECT condition_id FROM wh_condition)
) WHERE rn = 1
"""

INGEST_METADATA = f"""
SELECT fetch_id, fetch_ts, source FROM wh_ingest
UNION ALL
SELECT fetch_id, make_timestamp(fetch_ts * 1000000), source FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY request_hour, fetch_ts, city_id, date, time) AS rn
  FROM ({_CLEAN}) c WHERE fetch_id NOT IN (SELECT fetch_id FROM wh_ingest)
) WHERE rn = 1
"""

REJECT_REPORT = f"""
SELECT object_key, state AS reason, CAST(octet_length(encode(coalesce(body, ''))) AS BIGINT) AS bytes
FROM ({PARSED}) p WHERE state <> 'valid'
"""

HOURLY_FILE_INVENTORY = f"""
SELECT request_hour, count(*) AS files, count(*) FILTER (WHERE state = 'empty') AS empty,
       count(*) FILTER (WHERE state = 'malformed') AS malformed, count(*) FILTER (WHERE state = 'valid') AS valid,
       count(*) FILTER (WHERE landed_ts >= strptime(request_hour, '%Y/%m/%d/%H') + INTERVAL 2 HOUR) AS late,
       CAST(coalesce(sum(octet_length(encode(body))), 0) AS BIGINT) AS bytes
FROM ({PARSED}) p WHERE request_hour IS NOT NULL GROUP BY request_hour
"""

REPEAT_OBSERVATION_RATE = f"""
SELECT city_id, count(*) AS files, count(DISTINCT (date, time)) AS observations,
       count(*) - count(DISTINCT (date, time)) AS repeats,
       (count(*) - count(DISTINCT (date, time))) / count(*) AS repeat_share
FROM ({NORMALIZED}) n WHERE city_id IS NOT NULL GROUP BY city_id
"""

STALE_OBSERVATIONS = f"""
SELECT object_key, city_id, dt, fetch_ts, CAST(floor((fetch_ts - dt) / 3600) AS BIGINT) AS age_hours
FROM ({NORMALIZED}) n WHERE fetch_ts - dt > 86400
"""

DST_COLLAPSED_OBSERVATIONS = f"""
SELECT city_id, date, time, count(DISTINCT dt) AS instants, min(dt) AS first_dt, max(dt) AS last_dt
FROM ({NORMALIZED}) n WHERE city_id IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
GROUP BY city_id, date, time HAVING count(DISTINCT dt) > 1
"""

CROSS_HOUR_REPEATS = f"""
SELECT city_id, date, time, count(DISTINCT request_hour) AS hours, min(request_hour) AS first_hour,
       arg_min(fetch_id, request_hour) AS first_fetch_id
FROM ({TRANSFORM_BACKFILL}) b WHERE city_id IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
GROUP BY city_id, date, time HAVING count(DISTINCT request_hour) > 1
"""

CONDITION_WORDING_DRIFT = f"""
SELECT s.condition_id, s.main_weather, s.weather_description, s.files, c.main AS stored_main,
       c.description AS stored_description
FROM (SELECT condition_id, main_weather, weather_description, count(*) AS files
      FROM ({NORMALIZED}) n WHERE condition_id IS NOT NULL GROUP BY ALL) s
JOIN wh_condition c ON c.condition_id = s.condition_id
WHERE c.main IS DISTINCT FROM s.main_weather OR c.description IS DISTINCT FROM s.weather_description
"""

FETCH_ID_COLLISIONS = f"""
SELECT fetch_id, count(DISTINCT (city_id, fetch_ts)) AS fetches, count(*) AS files,
       count(DISTINCT request_hour) AS hours
FROM ({NORMALIZED}) n WHERE fetch_id IS NOT NULL GROUP BY fetch_id HAVING count(DISTINCT (city_id, fetch_ts)) > 1
"""

_NEW_KEYS = f"""
SELECT 'location' AS dimension, CAST(city_id AS VARCHAR) AS natural_key, CAST(city_id AS VARCHAR) AS k_text,
       city_id AS k_num, NULL::DATE AS k_date, 'wh_location' AS stored
FROM (SELECT DISTINCT city_id FROM ({_CLEAN}) c) WHERE city_id NOT IN (SELECT city_id FROM wh_location)
UNION ALL
SELECT 'metadata', fetch_id, fetch_id, NULL, NULL, 'wh_ingest'
FROM (SELECT DISTINCT fetch_id FROM ({_CLEAN}) c) WHERE fetch_id NOT IN (SELECT fetch_id FROM wh_ingest)
UNION ALL
SELECT 'date', strftime(date, '%Y-%m-%d'), NULL, NULL, date, 'wh_date'
FROM (SELECT DISTINCT date FROM ({_CLEAN}) c) WHERE date NOT IN (SELECT date FROM wh_date)
UNION ALL
SELECT 'time', time, time, NULL, NULL, 'wh_time'
FROM (SELECT DISTINCT time FROM ({_CLEAN}) c) WHERE time NOT IN (SELECT time FROM wh_time)
UNION ALL
SELECT 'condition', CAST(condition_id AS VARCHAR), NULL, condition_id, NULL, 'wh_condition'
FROM (SELECT DISTINCT condition_id FROM ({_CLEAN}) c) WHERE condition_id NOT IN (SELECT condition_id FROM wh_condition)
"""

DIM_INSERT_IF_ABSENT = f"SELECT dimension, natural_key FROM ({_NEW_KEYS}) n"

SURROGATE_KEYS = f"""
SELECT dimension, natural_key,
       CAST(CASE dimension
         WHEN 'location' THEN (SELECT coalesce(max(id), 0) FROM wh_location)
         WHEN 'metadata' THEN (SELECT coalesce(max(id), 0) FROM wh_ingest)
         WHEN 'date' THEN (SELECT coalesce(max(id), 0) FROM wh_date)
         WHEN 'time' THEN (SELECT coalesce(max(id), 0) FROM wh_time)
         ELSE (SELECT coalesce(max(id), 0) FROM wh_condition) END
       + row_number() OVER (PARTITION BY dimension ORDER BY k_num, k_date, k_text) AS BIGINT) AS id
FROM ({_NEW_KEYS}) n
"""

_STORED_FACT_KEYS = """
SELECT l.city_id, d.date, t.time FROM wh_fact f
JOIN wh_location l ON f.location_id = l.id JOIN wh_date d ON f.date_id = d.id JOIN wh_time t ON f.time_id = t.id
"""

FACT_INCREMENTAL = f"""
SELECT * FROM ({FACT_WEATHER}) w
WHERE NOT EXISTS (SELECT 1 FROM ({_STORED_FACT_KEYS}) s
                  WHERE s.city_id = w.city_id AND s.date = w.date AND s.time = w.time)
"""

_VIOLATIONS = """
list_filter([
  CASE WHEN city_id IS NULL THEN 'city_id' END,
  CASE WHEN city_name IS NULL OR length(city_name) > 255 THEN 'city_name' END,
  CASE WHEN clouds_percent IS NULL THEN 'clouds_percent' END,
  CASE WHEN condition_id IS NULL THEN 'condition_id' END,
  CASE WHEN date IS NULL THEN 'date' END,
  CASE WHEN fetch_id IS NULL OR length(fetch_id) > 255 THEN 'fetch_id' END,
  CASE WHEN fetch_ts IS NULL THEN 'fetch_ts' END,
  CASE WHEN humidity IS NULL THEN 'humidity' END,
  CASE WHEN lat IS NULL OR isnan(lat) THEN 'lat' END,
  CASE WHEN lon IS NULL OR isnan(lon) THEN 'lon' END,
  CASE WHEN main_weather IS NULL OR length(main_weather) > 255 THEN 'main_weather' END,
  CASE WHEN pressure IS NULL THEN 'pressure' END,
  CASE WHEN source IS NULL OR length(source) > 255 THEN 'source' END,
  CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'temperature_c' END,
  CASE WHEN temperature_feels_like_c IS NULL OR isnan(temperature_feels_like_c) THEN 'temperature_feels_like_c' END,
  CASE WHEN time IS NULL THEN 'time' END,
  CASE WHEN weather_description IS NULL OR length(weather_description) > 255 THEN 'weather_description' END,
  CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN 'wind_speed' END
], lambda x: x IS NOT NULL)
"""

VALIDATE_BATCH = f"""
SELECT request_hour, count(*) AS rows,
       len(list_sort(list_distinct(flatten(list(v))))) = 0 AS accepted,
       list_sort(list_distinct(flatten(list(v)))) AS violations
FROM (SELECT request_hour, {_VIOLATIONS} AS v FROM ({TRANSFORM_BACKFILL}) b) GROUP BY request_hour
"""

CHECK_NOT_NULL = f"""
SELECT request_hour, column_name, count(*) AS missing_rows FROM (
  SELECT request_hour, unnest(list_filter([
    CASE WHEN fetch_id IS NULL THEN 'fetch_id' END, CASE WHEN fetch_ts IS NULL THEN 'fetch_ts' END,
    CASE WHEN source IS NULL THEN 'source' END, CASE WHEN city_id IS NULL THEN 'city_id' END,
    CASE WHEN city_name IS NULL THEN 'city_name' END, CASE WHEN lat IS NULL OR isnan(lat) THEN 'lat' END,
    CASE WHEN lon IS NULL OR isnan(lon) THEN 'lon' END, CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN time IS NULL THEN 'time' END, CASE WHEN condition_id IS NULL THEN 'condition_id' END,
    CASE WHEN main_weather IS NULL THEN 'main_weather' END,
    CASE WHEN weather_description IS NULL THEN 'weather_description' END,
    CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'temperature_c' END,
    CASE WHEN temperature_feels_like_c IS NULL OR isnan(temperature_feels_like_c) THEN 'temperature_feels_like_c' END,
    CASE WHEN pressure IS NULL THEN 'pressure' END, CASE WHEN humidity IS NULL THEN 'humidity' END,
    CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN 'wind_speed' END,
    CASE WHEN clouds_percent IS NULL THEN 'clouds_percent' END
  ], lambda x: x IS NOT NULL)) AS column_name
  FROM ({TRANSFORM_BACKFILL}) b
) GROUP BY request_hour, column_name
"""

STALE_CITIES = f"""
WITH o AS (SELECT * FROM ({NORMALIZED}) n WHERE city_id IS NOT NULL AND dt IS NOT NULL),
     t AS (SELECT max(fetch_ts) AS newest FROM o)
SELECT city_id, max(dt) AS last_dt, CAST(floor((min(t.newest) - max(dt)) / 3600) AS BIGINT) AS lag_hours
FROM o, t GROUP BY city_id HAVING max(dt) < min(t.newest) - 6 * 3600
"""

CITY_NAME_DRIFT = f"""
WITH names AS (
  SELECT city_id, city_name, count(*) AS files, min(request_hour) AS first_hour
  FROM ({NORMALIZED}) n WHERE city_id IS NOT NULL AND city_name IS NOT NULL GROUP BY city_id, city_name
)
SELECT n.city_id, n.city_name, n.files, n.first_hour,
       coalesce(bool_or(l.city_name = n.city_name), false) AS is_stored
FROM names n LEFT JOIN wh_location l ON l.city_id = n.city_id
WHERE n.city_id IN (SELECT city_id FROM names GROUP BY city_id HAVING count(*) > 1)
GROUP BY n.city_id, n.city_name, n.files, n.first_hour
"""

PRIMARY_CONDITION = f"SELECT object_key, condition_id, main_weather, weather_description FROM ({NORMALIZED}) n"

LOCAL_DATE_TIME = f"SELECT object_key, date, time FROM ({NORMALIZED}) n"

PRECIPITATION_DEFAULTS = f"SELECT object_key, rain_1h, snow_1h FROM ({NORMALIZED}) n"

TOLERANT_JSON_SCAN = f"SELECT object_key, fetch_id, city_id, dt FROM ({NORMALIZED}) n"

_STORED_RESOLVED = """
SELECT l.city_id, d.date, t.time, m.fetch_id, c.condition_id, f.temperature_celsius,
       f.temperature_feels_like_celsius, f.pressure_hpa, f.humidity_percent, f.wind_speed_mps, f.clouds_percent,
       f.rain_volume_last_1h, f.snow_volume_last_1h
FROM wh_fact f
LEFT JOIN wh_location l ON f.location_id = l.id LEFT JOIN wh_ingest m ON f.metadata_id = m.id
LEFT JOIN wh_date d ON f.date_id = d.id LEFT JOIN wh_time t ON f.time_id = t.id
LEFT JOIN wh_condition c ON f.weather_condition_id = c.id
"""

_ACCEPTED_ROWS = f"""
SELECT b.* FROM ({TRANSFORM_BACKFILL}) b
WHERE b.request_hour NOT IN (
  SELECT request_hour FROM (SELECT request_hour, {_VIOLATIONS} AS v FROM ({TRANSFORM_BACKFILL}) x) WHERE len(v) > 0
)
"""

_ROW_CLEAN = f"SELECT * FROM (SELECT *, {_VIOLATIONS} AS v FROM ({TRANSFORM_BACKFILL}) x) WHERE len(v) = 0"


def _first_new_facts(rows: str, stored: str | None) -> str:
    """Facts from the first row of every key in ``rows`` by hour, then fetch id, minus ``stored`` keys."""
    exclude = (
        f"WHERE NOT EXISTS (SELECT 1 FROM ({stored}) s WHERE s.city_id = r.city_id AND s.date = r.date "
        "AND s.time = r.time)"
        if stored
        else ""
    )
    return f"""
SELECT city_id, date, time, fetch_id, condition_id, temperature_c AS temperature_celsius,
       temperature_feels_like_c AS temperature_feels_like_celsius, pressure AS pressure_hpa,
       humidity AS humidity_percent, wind_speed AS wind_speed_mps, clouds_percent,
       rain_1h AS rain_volume_last_1h, snow_1h AS snow_volume_last_1h
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date, time ORDER BY request_hour, fetch_id) AS rn
  FROM ({rows}) a
) r {exclude} {"AND" if stored else "WHERE"} rn = 1
"""


HOURLY_WEATHER_ETL = f"""
SELECT * FROM ({_STORED_RESOLVED}) s
UNION ALL {_first_new_facts(_ACCEPTED_ROWS, _STORED_RESOLVED)}
"""

RAW_TO_STAR_SNAPSHOT = _first_new_facts(_ACCEPTED_ROWS, None)

LOAD_WITH_QUARANTINE = f"""
SELECT * FROM ({_STORED_RESOLVED}) s
UNION ALL {_first_new_facts(_ROW_CLEAN, _STORED_RESOLVED)}
"""

_LATEST_HOUR_ROWS = f"""
SELECT b.* FROM ({TRANSFORM_BACKFILL}) b
WHERE b.request_hour = (SELECT max(request_hour) FROM ({PARSED}) p)
  AND NOT EXISTS (SELECT 1 FROM ({TRANSFORM_BACKFILL}) x
                  WHERE x.request_hour = b.request_hour AND len({_VIOLATIONS}) > 0)
"""

LOAD_STAR = f"""
SELECT * FROM ({_STORED_RESOLVED}) s
UNION ALL {_first_new_facts(_LATEST_HOUR_ROWS, _STORED_RESOLVED)}
"""

_ARRIVED_CLEAN = f"SELECT * FROM (SELECT *, {_VIOLATIONS} AS v FROM ({NORMALIZED}) x) WHERE len(v) = 0"

_STREAM_NEW = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date, time
                               ORDER BY landed_ts, object_key, fetch_id NULLS LAST, {_ROW_ORDER}) AS rn
  FROM ({_ARRIVED_CLEAN}) a
) r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM ({_STORED_RESOLVED}) s
                             WHERE s.city_id = r.city_id AND s.date = r.date AND s.time = r.time)
"""

STREAM_INCREMENTAL_LOAD = f"""
SELECT * FROM ({_STORED_RESOLVED}) s
UNION ALL
SELECT city_id, date, time, fetch_id, condition_id, temperature_c, temperature_feels_like_c, pressure, humidity,
       wind_speed, clouds_percent, rain_1h, snow_1h
FROM ({_STREAM_NEW}) n
"""

STREAM_LATE_DATA = f"""
SELECT city_id, date, time, fetch_id, CAST(floor((fetch_ts - dt) / 3600) AS BIGINT) AS lag_hours
FROM ({_STREAM_NEW}) n WHERE fetch_ts - dt > 86400
"""

ORACLE_SQL: dict[str, str] = {
    "normalize_observations": NORMALIZE_OBSERVATIONS,
    "transform_backfill": TRANSFORM_BACKFILL,
    "dedup_observations": DEDUP_OBSERVATIONS,
    "fact_weather": FACT_WEATHER,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_location": DIM_LOCATION,
    "dim_weather_condition": DIM_WEATHER_CONDITION,
    "ingest_metadata": INGEST_METADATA,
    "reject_report": REJECT_REPORT,
    "hourly_file_inventory": HOURLY_FILE_INVENTORY,
    "repeat_observation_rate": REPEAT_OBSERVATION_RATE,
    "stale_observations": STALE_OBSERVATIONS,
    "dst_collapsed_observations": DST_COLLAPSED_OBSERVATIONS,
    "cross_hour_repeats": CROSS_HOUR_REPEATS,
    "condition_wording_drift": CONDITION_WORDING_DRIFT,
    "fetch_id_collisions": FETCH_ID_COLLISIONS,
    "dim_insert_if_absent": DIM_INSERT_IF_ABSENT,
    "surrogate_keys": SURROGATE_KEYS,
    "fact_incremental": FACT_INCREMENTAL,
    "validate_batch": VALIDATE_BATCH,
    "check_not_null": CHECK_NOT_NULL,
    "stale_cities": STALE_CITIES,
    "city_name_drift": CITY_NAME_DRIFT,
    "primary_condition": PRIMARY_CONDITION,
    "local_date_time": LOCAL_DATE_TIME,
    "precipitation_defaults": PRECIPITATION_DEFAULTS,
    "tolerant_json_scan": TOLERANT_JSON_SCAN,
    "hourly_weather_etl": HOURLY_WEATHER_ETL,
    "raw_to_star_snapshot": RAW_TO_STAR_SNAPSHOT,
    "load_with_quarantine": LOAD_WITH_QUARANTINE,
    "load_star": LOAD_STAR,
    "load_crash_recovery": LOAD_STAR,
    "stream_incremental_load": STREAM_INCREMENTAL_LOAD,
    "stream_restart_recovery": STREAM_INCREMENTAL_LOAD,
    "stream_late_data": STREAM_LATE_DATA,
}
