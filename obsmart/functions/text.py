"""Text helpers: city lists and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_COUNTRY = "PL"

# Request URL templates of the weather provider; the API key is added by the
# transport at call time and never stored in a column.
WEATHER_URL_PREFIX = "https://api.openweathermap.org/data/2.5/weather?lat="
GEOCODE_URL_PREFIX = "http://api.openweathermap.org/geo/1.0/direct?q="


def city_items(cities: Column) -> Column:
    """Items of a comma-separated list exactly as typed; NULL or '' gives no items."""
    return F.when(cities.isNotNull() & (cities != ""), F.split(cities, ",", -1))


def country_or_default(code: Column) -> Column:
    return F.coalesce(code, F.lit(DEFAULT_COUNTRY))


def number_text(x: Column) -> Column:
    """A DOUBLE in its shortest round-tripping decimal form (e.g. 51.0771, 17.0)."""
    return x.cast("string")


def weather_url(lat: Column, lon: Column) -> Column:
    return F.concat(F.lit(WEATHER_URL_PREFIX), number_text(lat), F.lit("&lon="), number_text(lon), F.lit("&units=metric"))


def geocode_url(city: Column, country_code: Column) -> Column:
    """Geocoder URL; names are form-encoded as UTF-8 (space as '+')."""
    return F.concat(
        F.lit(GEOCODE_URL_PREFIX), F.url_encode(city), F.lit(","), F.url_encode(country_code), F.lit("&limit=1")
    )
