"""Flatten, normalize and deduplicate landed files into processed observations.

One row out per valid file; no shuffle until deduplication. The same plan
serves hourly batches, backfills over many hours and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart.functions import clock
from obsmart.functions import jsonvalues as J
from obsmart.functions.values import precipitation, round_half_away, to_int_or_null
from obsmart.operators.dedup import keep_first
from obsmart.operators.flatten import flatten
from obsmart.schemas import OBSERVATION_KEY, PROCESSED_COLUMNS, PROCESSED_NAMES
from obsmart.sources import landing as L



# Payload fields read by the transform: short name -> JSON path.
FIELDS: dict[str, str] = {
    "fetch_id": "$.metadata.fetch_id",
    "fetched_ts": "$.metadata.fetched_ts",
    "source": "$.metadata.source",
    "id": "$.data.id",
    "name": "$.data.name",
    "dt": "$.data.dt",
    "timezone": "$.data.timezone",
    "lat": "$.data.coord.lat",
    "lon": "$.data.coord.lon",
    "weather_id": "$.data.weather[0].id",
    "weather_main": "$.data.weather[0].main",
    "weather_description": "$.data.weather[0].description",
    "temp": "$.data.main.temp",
    "feels_like": "$.data.main.feels_like",
    "pressure": "$.data.main.pressure",
    "humidity": "$.data.main.humidity",
    "wind_speed": "$.data.wind.speed",
    "clouds": "$.data.clouds.all",
    "rain_1h": "$.data.rain['1h']",
    "snow_1h": "$.data.snow['1h']",
}


# Fields that hold texts; all others hold numbers.
TEXT_FIELDS = ("fetch_id", "source", "name", "weather_main", "weather_description")


def computed(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed as they stand, once for each row.

    Rows come out of a one-element generator. Filters and expressions on them use the
    finished columns, and are never merged with (and repeat) what computes those. The
    code of each part also stays small enough to be compiled.
    """
    return df.select(F.explode(F.array(F.struct("*"))).alias("_row")).select("_row.*")


def with_fields(parsed: DataFrame) -> DataFrame:
    """Adds each field's node (``_n_<name>``), JSON type (``_t_<name>``) and, of numeric ones, number (``_d_<name>``).

    The typed values are read from these.
    """
    keep = [c for c in parsed.columns if c != "doc"]
    nodes = parsed.select(*keep, *[J.node(F.col("doc"), p).alias(f"_n_{k}") for k, p in FIELDS.items()])
    typed = computed(nodes.select(*nodes.columns, *[J.json_type(F.col(f"_n_{k}")).alias(f"_t_{k}") for k in FIELDS]))
    return computed(typed.select(*typed.columns, *[J.as_double(_n(k), _t(k)).alias(f"_d_{k}") for k in FIELDS if k not in TEXT_FIELDS]))


def _n(name: str) -> Column:
    return F.col(f"_n_{name}")


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _str(name: str) -> Column:
    return J.as_string(_n(name), _t(name))


def _dbl(name: str) -> Column:
    return F.col(f"_d_{name}")


def _int(name: str, sql_type: str = "int") -> Column:
    return F.when(_dbl(name) == F.floor(_dbl(name)), F.try_variant_get(_n(name), "$", sql_type))


def _condition(value: Column) -> Column:
    """One weather condition; a field of another JSON type is NULL."""
    return F.struct(
        J.as_integer(J.node(value, "$.id")).alias("id"),
        J.as_string(J.node(value, "$.main")).alias("main"),
        J.as_string(J.node(value, "$.description")).alias("description"),
    )


def envelope(doc: Column) -> Column:
    """The envelope as a typed struct; a field of another JSON type is NULL."""
    def n(path):
        return J.node(doc, path)

    metadata = F.struct(
        J.as_string(n("$.metadata.fetch_id")).alias("fetch_id"),
        J.as_string(n("$.metadata.source")).alias("source"),
        J.as_string(n("$.metadata.request_hour")).alias("request_hour"),
        J.as_integer(n("$.metadata.status_code")).alias("status_code"),
        J.as_integer(n("$.metadata.fetched_ts"), "bigint").alias("fetched_ts"),
    )
    data = F.struct(
        J.as_integer(n("$.data.id")).alias("id"),
        J.as_string(n("$.data.name")).alias("name"),
        J.as_integer(n("$.data.dt"), "bigint").alias("dt"),
        J.as_integer(n("$.data.timezone"), "bigint").alias("timezone"),
        F.struct(J.as_double(n("$.data.coord.lat")).alias("lat"), J.as_double(n("$.data.coord.lon")).alias("lon")).alias("coord"),
        F.struct(
            J.as_double(n("$.data.main.temp")).alias("temp"),
            J.as_double(n("$.data.main.feels_like")).alias("feels_like"),
            J.as_double(n("$.data.main.pressure")).alias("pressure"),
            J.as_double(n("$.data.main.humidity")).alias("humidity"),
        ).alias("main"),
        F.struct(J.as_double(n("$.data.wind.speed")).alias("speed")).alias("wind"),
        F.struct(J.as_double(n("$.data.clouds.all")).alias("all")).alias("clouds"),
        F.struct(J.as_double(n("$.data.rain['1h']")).alias("1h")).alias("rain"),
        F.struct(J.as_double(n("$.data.snow['1h']")).alias("1h")).alias("snow"),
        F.transform(J.as_array(n("$.data.weather"), "variant"), _condition).alias("weather"),
    )
    return F.struct(metadata.alias("metadata"), data.alias("data"))


def flatten_envelopes(landing: DataFrame) -> DataFrame:
    """One row per valid file: the envelope's leaves as ``metadata_*``/``data_*`` columns."""
    valid = L.valid_objects(landing)
    return flatten(valid.select("object_key", envelope(F.col("doc")).alias("e")).select("object_key", "e.*"))


def primary_condition_columns() -> list[Column]:
    """First element of ``data.weather`` when it is a non-empty array, else NULLs (after :func:`with_fields`)."""
    return [
        _int("weather_id").alias("condition_id"),
        _str("weather_main").alias("main_weather"),
        _str("weather_description").alias("weather_description"),
    ]


def local_date_time_columns() -> list[Column]:
    """City-local date and 'HH:mm:ss' of ``data.dt`` shifted by ``data.timezone`` (after :func:`with_fields`)."""
    x = clock.local_seconds(_int("dt", "bigint"), _int("timezone", "bigint"))
    return [clock.date_of_seconds(x).alias("date"), clock.time_of_seconds(x).alias("time")]


def precipitation_columns() -> list[Column]:
    """Last-hour rain and snow, 0.0 when not reported (after :func:`with_fields`)."""
    return [precipitation(_dbl("rain_1h")).alias("rain_1h"), precipitation(_dbl("snow_1h")).alias("snow_1h")]


def _whole(name: str) -> Column:
    return to_int_or_null(round_half_away(_dbl(name)))


def observation_columns() -> list[Column]:
    """The processed observation of a parsed file, in the fixed column order."""
    date_col, time_col = local_date_time_columns()
    cond_id, cond_main, cond_desc = primary_condition_columns()
    rain, snow = precipitation_columns()
    return [
        _str("fetch_id").alias("fetch_id"),
        _int("fetched_ts", "bigint").alias("fetch_ts"),
        _str("source").alias("source"),
        _int("id").alias("city_id"),
        _str("name").alias("city_name"),
        _dbl("lat").alias("lat"),
        _dbl("lon").alias("lon"),
        date_col,
        time_col,
        cond_id,
        cond_main,
        cond_desc,
        _dbl("temp").alias("temperature_c"),
        _dbl("feels_like").alias("temperature_feels_like_c"),
        _whole("pressure").alias("pressure"),
        _whole("humidity").alias("humidity"),
        _dbl("wind_speed").alias("wind_speed"),
        _whole("clouds").alias("clouds_percent"),
        rain,
        snow,
        F.col("request_hour"),
    ]


def normalize(landing: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every valid file as one processed observation, keyed by ``object_key``.

    ``extra`` may name additional fields: 'dt' (observation epoch seconds),
    'landed_ts'.
    """
    extras = []
    if "dt" in extra:
        extras.append(_int("dt", "bigint").alias("dt"))
    if "landed_ts" in extra:
        extras.append(F.col("landed_ts"))
    cols = [F.col("object_key"), *observation_columns(), *extras]
    return computed(valid_fields(landing).select(*cols))


def valid_fields(landing: DataFrame) -> DataFrame:
    """Valid files with their payload fields extracted (see :func:`with_fields`)."""
    return with_fields(L.valid_objects(landing))


def project_processed(df: DataFrame) -> DataFrame:
    """Exactly the processed columns, in order, with their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in PROCESSED_COLUMNS])


def hour_order() -> list[Column]:
    """Order of survivors within one hour.

    After fetch_id, fetch_ts and object_key the remaining columns break ties,
    so the order is total: only identical rows can tie.
    """
    lead = ["fetch_id", "fetch_ts", "object_key"]
    rest = [n for n in PROCESSED_NAMES if n not in lead]
    return [F.col(n).asc_nulls_last() for n in lead + rest]


def dedup_hour(observations: DataFrame) -> DataFrame:
    """Per hour and (city_id, date, time): the smallest fetch_id, then fetch_ts, then object_key."""
    return keep_first(observations, ["request_hour", *OBSERVATION_KEY], hour_order())


def transform_batch(landing: DataFrame, hour: str) -> DataFrame:
    """Processed observations of one UTC hour; an empty or missing hour gives no rows."""
    return project_processed(dedup_hour(normalize(L.scan_hour(landing, hour))))


def transform_backfill(landing: DataFrame) -> DataFrame:
    """Every hour of the landing zone at once, deduplicated per hour as hourly runs would."""
    return project_processed(dedup_hour(normalize(landing)))


def zone_order() -> list[Column]:
    """Order of survivors across hours: earliest hour, then as within an hour."""
    return [F.col("request_hour").asc_nulls_last(), *hour_order()]


def dedup_observations(landing: DataFrame) -> DataFrame:
    """The first observation per (city_id, date, time) across the whole landing zone."""
    first = keep_first(normalize(landing), OBSERVATION_KEY, zone_order())
    return first.select("object_key", "fetch_id", "request_hour", "city_id", "date", "time", "temperature_c", "condition_id")


def write_processed(df: DataFrame, root: str) -> None:
    """Write processed rows partitioned by hour, replacing only the hours written.

    Rows are range-partitioned on (hour, city) first: each task then holds a
    contiguous run of hours, so an hour is written as about one file instead
    of one per task, and an unusually large hour is still split by city.
    """
    (
        df.repartitionByRange("request_hour", "city_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_hour")
        .parquet(root)
    )


def read_processed(spark, root: str) -> DataFrame:
    """Read processed rows back with the fixed schema (hour from the folder name)."""
    df = spark.read.schema(
        ", ".join(f"`{n}` {t}" for n, t in PROCESSED_COLUMNS if n != "request_hour") + ", request_hour string"
    ).parquet(root)
    return project_processed(df.select(*PROCESSED_NAMES))
