"""Decoders for landed service responses.

The enrichment services are called outside Spark; their responses land as
rows ``(key..., status_code, body, fetched_at)``.  These functions turn those
rows into typed tables with ``from_json`` and ``inline`` -- no Python in the
data path.  Where a key was fetched several times, the earliest response by
``(fetched_at, response_id)`` decides; this choice is a ``min_by`` aggregate,
which Spark computes partially on each task before the shuffle, so a city
fetched many times never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.functions import rules
from pluvia.sources import schemas

DAILY_SOURCE = "open_meteo"
HISTORY_SOURCE = "openweather_history"
CURRENT_SOURCE = "openweather_current"


def _first_fetch() -> Column:
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def geocode_decode(responses: DataFrame, city_col: str = "city") -> DataFrame:
    """One coordinate entry per city text from landed geocoder responses.

    The city's earliest response decides, even when it failed and a later one
    succeeded.  A body that parses as a non-empty JSON list gives the first
    candidate's coordinates; an empty list, an error object, an HTML page or
    truncated text gives NULL coordinates, whatever the status code.
    """
    earliest = responses.groupBy("city").agg(F.min_by("body", _first_fetch()).alias("body"))
    body = F.regexp_replace("body", r"^\s+", "")
    parsed = F.when(body.startswith("["), F.from_json(body, schemas.GEOCODE_BODY))
    first = F.get(parsed, 0)
    return earliest.select(
        F.col("city").alias(city_col),
        first.getField("lat").alias("lat"),
        first.getField("lon").alias("lon"),
    )


def _usable_daily(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body holds a non-empty ``daily`` object."""
    daily = F.from_json(F.col("body"), schemas.DAILY_BODY).getField("daily")
    fields = ["time", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
              "precipitation_sum", "windspeed_10m_max", "weathercode"]
    any_field = F.lit(False)
    for f in fields:
        any_field = any_field | daily.getField(f).isNotNull()
    return (
        responses.filter(F.col("status_code") == 200)
        .select("city", "fetched_at", "response_id", daily.alias("daily"))
        .filter(F.col("daily").isNotNull() & any_field)
    )


def usable_daily_cities(responses: DataFrame, city_col: str = "city") -> DataFrame:
    """Cities holding at least one usable daily-archive response."""
    return _usable_daily(responses).select(F.col("city").alias(city_col)).distinct()


def daily_weather_decode(responses: DataFrame, city_col: str = "city") -> DataFrame:
    """One weather row per city and day from landed daily-archive responses.

    Per city the earliest usable response is read; errors, ``{}`` bodies and
    later re-fetches are ignored.  The seven daily lists are zipped by
    position into rows.
    """
    chosen = _usable_daily(responses).groupBy("city").agg(F.min_by("daily", _first_fetch()).alias("d"))
    zipped = F.arrays_zip(
        F.col("d.time").alias("time"),
        F.col("d.temperature_2m_max").alias("temp_max_c"),
        F.col("d.temperature_2m_min").alias("temp_min_c"),
        F.col("d.temperature_2m_mean").alias("temp_mean_c"),
        F.col("d.precipitation_sum").alias("rain_mm"),
        F.col("d.windspeed_10m_max").alias("wind_kmh"),
        F.col("d.weathercode").alias("wmo_code"),
    )
    days = chosen.select("city", F.inline(zipped))
    return days.select(
        F.col("city").alias(city_col),
        F.try_to_date(F.col("time")).alias("date"),
        "temp_max_c",
        "temp_min_c",
        "temp_mean_c",
        "rain_mm",
        "wind_kmh",
        "wmo_code",
        F.lit(DAILY_SOURCE).alias("source"),
    )


def weather_day_classes(daily: DataFrame) -> DataFrame:
    """Add the WMO description and the six-way weather category to each day."""
    return daily.withColumns(
        {
            "weather_desc": rules.weather_desc(F.col("wmo_code")),
            "weather_category": rules.weather_category(F.col("rain_mm"), F.col("temp_mean_c")),
        }
    )


def classified_daily_weather(responses: DataFrame, city_col: str = "city") -> DataFrame:
    """Decoded and classified daily weather, in the cache column order."""
    days = weather_day_classes(daily_weather_decode(responses, city_col))
    return days.select(
        city_col, "date", "temp_max_c", "temp_min_c", "temp_mean_c", "rain_mm",
        "wind_kmh", "wmo_code", "weather_desc", "weather_category", "source",
    )


def _observation_fields(obs: Column) -> list[Column]:
    weather0 = F.get(obs.getField("weather"), 0)
    return [
        obs.getField("main").getField("temp").alias("temp_c"),
        obs.getField("main").getField("humidity").alias("humidity"),
        F.coalesce(obs.getField("rain").getField("1h"), F.lit(0.0)).alias("rain_mm"),
        rules.wind_kmh(obs.getField("wind").getField("speed")).alias("wind_kmh"),
        weather0.getField("main").alias("weather_main"),
        weather0.getField("description").alias("weather_desc"),
    ]


def observation_decode(responses: DataFrame) -> DataFrame:
    """Decode point-observation responses, history or current.

    History bodies carry the observation as the first element of ``list``;
    current bodies are the observation.  Only status-200 responses that hold
    an observation give a row.
    """
    is_history = F.col("endpoint") == "history"
    history = F.get(F.from_json(F.col("body"), schemas.HISTORY_BODY).getField("list"), 0)
    current = F.from_json(F.col("body"), schemas.CURRENT_BODY)
    obs = F.when(is_history, history).when(F.col("endpoint") == "current", current)
    source = F.when(is_history, F.lit(HISTORY_SOURCE)).otherwise(F.lit(CURRENT_SOURCE))
    decoded = responses.filter(F.col("status_code") == 200).select(
        "response_id", "city", "latitude", "longitude", "obs_epoch", "endpoint", "fetched_at",
        obs.alias("obs"), source.alias("source"),
    )
    return decoded.filter(F.col("obs").isNotNull()).select(
        "response_id", "city", "latitude", "longitude", "obs_epoch", "endpoint", "fetched_at",
        *_observation_fields(F.col("obs")), "source",
    )


def observation_fallback(responses: DataFrame) -> DataFrame:
    """One observation per request: history when usable, else current, else none.

    A request is a distinct (city, latitude, longitude, obs_epoch).  The
    earliest qualifying response of each endpoint is chosen with one
    partial-aggregated ``min_by`` per request, and the history one wins when
    present.
    """
    keys = ["city", "latitude", "longitude", "obs_epoch"]
    value_cols = ["temp_c", "humidity", "rain_mm", "wind_kmh", "weather_main", "weather_desc", "source"]
    decoded = observation_decode(responses).withColumn("rec", F.struct(*value_cols))
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    picked = decoded.groupBy(*keys).agg(
        F.min_by(F.when(F.col("endpoint") == "history", F.col("rec")),
                 F.when(F.col("endpoint") == "history", order)).alias("h"),
        F.min_by(F.when(F.col("endpoint") == "current", F.col("rec")),
                 F.when(F.col("endpoint") == "current", order)).alias("c"),
    )
    return picked.select(*keys, F.coalesce("h", "c").alias("r")).select(*keys, "r.*")
