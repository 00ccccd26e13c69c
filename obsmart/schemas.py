"""Column names, types and keys shared by every stage of the jobs."""

from __future__ import annotations

SOURCE_NAME = "openweathermap"

# Processed observation columns, in their fixed order, with Spark SQL types.
PROCESSED_COLUMNS: list[tuple[str, str]] = [
    ("fetch_id", "string"),
    ("fetch_ts", "bigint"),
    ("source", "string"),
    ("city_id", "int"),
    ("city_name", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("date", "date"),
    ("time", "string"),
    ("condition_id", "int"),
    ("main_weather", "string"),
    ("weather_description", "string"),
    ("temperature_c", "double"),
    ("temperature_feels_like_c", "double"),
    ("pressure", "int"),
    ("humidity", "int"),
    ("wind_speed", "double"),
    ("clouds_percent", "int"),
    ("rain_1h", "double"),
    ("snow_1h", "double"),
    ("request_hour", "string"),
]
PROCESSED_NAMES = [name for name, _ in PROCESSED_COLUMNS]
PROCESSED_DDL = ", ".join(f"`{n}` {t}" for n, t in PROCESSED_COLUMNS)

# Columns that may be missing in a loadable row; everything else is required.
OPTIONAL_COLUMNS = ("rain_1h", "snow_1h", "request_hour")
REQUIRED_COLUMNS = [n for n in PROCESSED_NAMES if n not in OPTIONAL_COLUMNS]
FLOAT_COLUMNS = [n for n, t in PROCESSED_COLUMNS if t == "double"]
TEXT_COLUMNS = ["fetch_id", "source", "city_name", "main_weather", "weather_description"]
MAX_TEXT_LENGTH = 255

# Grain of a processed observation and of a fact.
OBSERVATION_KEY = ["city_id", "date", "time"]

# Processed measure name -> fact column name.
FACT_MEASURES: list[tuple[str, str]] = [
    ("temperature_c", "temperature_celsius"),
    ("temperature_feels_like_c", "temperature_feels_like_celsius"),
    ("pressure", "pressure_hpa"),
    ("humidity", "humidity_percent"),
    ("wind_speed", "wind_speed_mps"),
    ("clouds_percent", "clouds_percent"),
    ("rain_1h", "rain_volume_last_1h"),
    ("snow_1h", "snow_volume_last_1h"),
]
FACT_MEASURE_NAMES = [f for _, f in FACT_MEASURES]

# Facts shown with their surrogate keys resolved to natural keys.
RESOLVED_FACT_COLUMNS: list[tuple[str, str]] = [
    ("city_id", "int"),
    ("date", "date"),
    ("time", "string"),
    ("fetch_id", "string"),
    ("condition_id", "int"),
    ("temperature_celsius", "double"),
    ("temperature_feels_like_celsius", "double"),
    ("pressure_hpa", "int"),
    ("humidity_percent", "int"),
    ("wind_speed_mps", "double"),
    ("clouds_percent", "int"),
    ("rain_volume_last_1h", "double"),
    ("snow_volume_last_1h", "double"),
]
RESOLVED_FACT_NAMES = [n for n, _ in RESOLVED_FACT_COLUMNS]

# Stored warehouse tables: DDL of each, in the order they are loaded.
WAREHOUSE_DDL: dict[str, str] = {
    "staging_weather": "id BIGINT, " + PROCESSED_DDL,
    "dim_date": "id BIGINT, `date` DATE, day_of_week STRING, day INT, month INT, quarter INT, year INT",
    "dim_time": "id BIGINT, `time` STRING, hour INT, minute INT, second INT",
    "dim_weather_condition": "id BIGINT, condition_id INT, main STRING, description STRING",
    "ingest_metadata": "id BIGINT, fetch_id STRING, fetch_ts TIMESTAMP_NTZ, source STRING",
    "dim_location": "id BIGINT, city_id INT, city_name STRING, lat DOUBLE, lon DOUBLE",
    "fact_weather": (
        "id BIGINT, location_id BIGINT, metadata_id BIGINT, date_id BIGINT, time_id BIGINT, "
        "weather_condition_id BIGINT, temperature_celsius DOUBLE, temperature_feels_like_celsius DOUBLE, "
        "pressure_hpa INT, humidity_percent INT, wind_speed_mps DOUBLE, clouds_percent INT, "
        "rain_volume_last_1h DOUBLE, snow_volume_last_1h DOUBLE"
    ),
}

# Dimension name -> (table, natural key column, fact foreign key column).
DIMENSIONS: dict[str, tuple[str, str, str]] = {
    "date": ("dim_date", "date", "date_id"),
    "time": ("dim_time", "time", "time_id"),
    "condition": ("dim_weather_condition", "condition_id", "weather_condition_id"),
    "metadata": ("ingest_metadata", "fetch_id", "metadata_id"),
    "location": ("dim_location", "city_id", "location_id"),
}

# Names of the stored input tables that seed a warehouse.
STORED_TABLES: dict[str, str] = {
    "dim_location": "wh_location",
    "ingest_metadata": "wh_ingest",
    "fact_weather": "wh_fact",
    "dim_weather_condition": "wh_condition",
    "dim_date": "wh_date",
    "dim_time": "wh_time",
}
