"""Plain-Python statements of the observation rules, used as brute-force checks."""

import datetime
import json
import math
import re

_SPACE = re.compile(r"^[ \t\n\r]*$")


def _no_constants(x):
    raise ValueError(x)


def parse_body(body):
    """The parsed object, or 'empty' / 'malformed'."""
    if body is None or _SPACE.match(body):
        return "empty"
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return "malformed"
    return doc if isinstance(doc, dict) else "malformed"


def get(doc, *path):
    for p in path:
        if isinstance(doc, dict) and p in doc:
            doc = doc[p]
        elif isinstance(doc, list) and isinstance(p, int) and 0 <= p < len(doc):
            doc = doc[p]
        else:
            return None
    return doc


def num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None


def text(x):
    return x if isinstance(x, str) else None


def whole(x, bits=32):
    v = num(x)
    if v is None or v != math.floor(v):
        return None
    v = int(v)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def round_away(x):
    v = num(x)
    if v is None:
        return None
    r = math.floor(abs(v) + 0.5) * (1 if v >= 0 else -1)
    return int(r) if -(2 ** 31) <= r < 2 ** 31 else None


def local(dt, tz):
    if dt is None or tz is None:
        return None, None
    x = dt + tz
    d = datetime.date(1970, 1, 1) + datetime.timedelta(days=x // 86400)
    s = x % 86400
    return d, f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"


def observation(object_key, body):
    doc = parse_body(body)
    if not isinstance(doc, dict):
        return None
    weather = get(doc, "data", "weather")
    first = weather[0] if isinstance(weather, list) and weather else None
    d, t = local(whole(get(doc, "data", "dt"), 64), whole(get(doc, "data", "timezone"), 64))
    rain = num(get(doc, "data", "rain", "1h"))
    snow = num(get(doc, "data", "snow", "1h"))
    m = re.match(r"^raw/(\d{4}/\d{2}/\d{2}/\d{2})/", object_key)
    return {
        "object_key": object_key,
        "fetch_id": text(get(doc, "metadata", "fetch_id")),
        "fetch_ts": whole(get(doc, "metadata", "fetched_ts"), 64),
        "source": text(get(doc, "metadata", "source")),
        "city_id": whole(get(doc, "data", "id")),
        "city_name": text(get(doc, "data", "name")),
        "lat": num(get(doc, "data", "coord", "lat")),
        "lon": num(get(doc, "data", "coord", "lon")),
        "date": d,
        "time": t,
        "condition_id": whole(get(first, "id")) if isinstance(first, dict) else None,
        "main_weather": text(get(first, "main")) if isinstance(first, dict) else None,
        "weather_description": text(get(first, "description")) if isinstance(first, dict) else None,
        "temperature_c": num(get(doc, "data", "main", "temp")),
        "temperature_feels_like_c": num(get(doc, "data", "main", "feels_like")),
        "pressure": round_away(get(doc, "data", "main", "pressure")),
        "humidity": round_away(get(doc, "data", "main", "humidity")),
        "wind_speed": num(get(doc, "data", "wind", "speed")),
        "clouds_percent": round_away(get(doc, "data", "clouds", "all")),
        "rain_1h": rain if rain is not None else 0.0,
        "snow_1h": snow if snow is not None else 0.0,
        "request_hour": m.group(1) if m else None,
    }
