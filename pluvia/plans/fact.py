"""The enriched order fact: one row per delivered order, 36 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import rules
from pluvia.operators import decode
from pluvia.plans import orders as order_plans
from pluvia.sources.tables import Sources

FACT_COLUMNS = [
    "order_id", "customer_id", "purchase_date", "purchase_year", "purchase_month",
    "purchase_dow", "purchase_hour", "customer_city", "customer_state", "region",
    "main_category", "order_revenue", "order_freight", "total_payment", "items_count",
    "ticket_medio", "installments", "payment_type", "review_score", "is_weekend",
    "is_rainy", "is_late", "season", "period_of_day", "temp_mean_c",
    "temp_max_c", "temp_min_c", "rain_mm", "wind_kmh", "weather_desc",
    "weather_category", "temp_band", "heat_index", "delivery_delay_days", "lat", "lon",
]

WEATHER_COLUMNS = [
    "temp_mean_c", "temp_max_c", "temp_min_c", "rain_mm", "wind_kmh", "weather_desc", "weather_category",
]


def coordinates(src: Sources) -> DataFrame:
    """City coordinates decoded from the landed geocoder responses."""
    return decode.geocode_decode(src.geocode_responses, "customer_city")


def daily_weather(src: Sources) -> DataFrame:
    """Classified daily weather decoded from the landed archive responses."""
    return decode.classified_daily_weather(src.weather_responses, "customer_city")


def with_coordinates(orders: DataFrame, coords: DataFrame) -> DataFrame:
    """Attach coordinates by the exact city text, and by the state too if ``coords`` has a customer_state.

    Without it, a city name found in two states shares its coordinates.
    """
    keys = [c for c in ("customer_city", "customer_state") if c in coords.columns]
    return orders.join(coords.select(*keys, "lat", "lon"), keys, "left")


def with_weather(orders: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the purchase day's weather to the orders that received coordinates.

    This lookup and that of the coordinates grow with the data (cities, and
    cities x days), so neither is forced to broadcast: the planner does so only
    when their measured size is below the session's threshold and otherwise
    shuffles, with adaptive execution splitting a hot city.
    """
    w = weather.select(
        F.col("customer_city").alias("w_city"), F.col("date").alias("w_date"), *WEATHER_COLUMNS
    )
    cond = (
        (F.col("customer_city") == F.col("w_city"))
        & (F.col("purchase_date") == F.col("w_date"))
        & F.col("lat").isNotNull()
    )
    return orders.join(w, cond, "left").drop("w_city", "w_date")


def enrich(orders: DataFrame, coords: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach coordinates by city and then the purchase day's weather."""
    return with_weather(with_coordinates(orders, coords), weather)


def with_weather_features(df: DataFrame) -> DataFrame:
    """Rain flag, temperature band and heat index; humidity is used when present."""
    humidity = F.col("humidity") if "humidity" in df.columns else None
    return df.withColumns(
        {
            "is_rainy": rules.is_rainy(F.col("rain_mm")),
            "temp_band": rules.temp_band(F.col("temp_mean_c")),
            "heat_index": rules.heat_index(F.col("temp_mean_c"), humidity),
        }
    )


def fact_from_orders(orders: DataFrame, coords: DataFrame, weather: DataFrame) -> DataFrame:
    """The 36-column fact from delivered orders with their roll-ups."""
    featured = order_plans.with_features(orders)
    return with_weather_features(enrich(featured, coords, weather)).select(*FACT_COLUMNS)


def order_fact_build(src: Sources, coords: DataFrame | None = None, weather: DataFrame | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Build the enriched fact from the sources.

    ``coords`` and ``weather`` default to decoding the landed responses; a
    refresh run passes its persisted caches instead.  A report that names the
    ``columns`` it uses gets just those, and only the tables behind them are read.
    """
    if columns is None:
        coords = coordinates(src) if coords is None else coords
        weather = daily_weather(src) if weather is None else weather
        return fact_from_orders(order_plans.order_base(src), coords, weather)
    asked = set(columns)
    by_weather = bool(asked & {*WEATHER_COLUMNS, "is_rainy", "temp_band", "heat_index"})
    by_city = by_weather or bool(asked & {"lat", "lon"})
    placed = by_city or bool(asked & {"customer_city", "customer_state", "region"})
    fact = order_plans.with_features(order_plans.order_base(src, asked, placed))
    if by_city:
        fact = with_coordinates(fact, coordinates(src) if coords is None else coords)
    if by_weather:
        fact = with_weather_features(with_weather(fact, daily_weather(src) if weather is None else weather))
    return fact.select(*columns)
