"""Declared schemas of the raw inputs.

Every source is read with an explicit schema so that a drifted file fails
loudly instead of silently changing types, and so that Spark never has to
sample the data to infer one.  Only the columns a job reads are declared;
Parquet column pruning then keeps the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _L),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _L),
    ("payment_type", _S),
    ("payment_installments", _L),
    ("payment_value", _D),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _L),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_weight_g", _L),
    ("product_photos_qty", _L),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

GEOCODE_RESPONSES = _struct(
    ("response_id", _L),
    ("city", _S),
    ("query", _S),
    ("status_code", _I),
    ("body", _S),
    ("fetched_at", _TS),
)

WEATHER_RESPONSES = _struct(
    ("response_id", _L),
    ("city", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("start_date", _S),
    ("end_date", _S),
    ("status_code", _I),
    ("body", _S),
    ("fetched_at", _TS),
)

OBSERVATION_RESPONSES = _struct(
    ("response_id", _L),
    ("city", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("obs_epoch", _L),
    ("endpoint", _S),
    ("status_code", _I),
    ("body", _S),
    ("fetched_at", _TS),
)

TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "geocode_responses": GEOCODE_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "observation_responses": OBSERVATION_RESPONSES,
}

# Shapes of the JSON payloads landed from the enrichment services.  Only the
# fields the decoders read are declared; the JSON reader skips the rest.
GEOCODE_BODY = "array<struct<lat:double,lon:double>>"
GEOCODE_CANDIDATES = "array<struct<lat:double,lon:double,state:string>>"

DAILY_BODY = (
    "struct<daily:struct<time:array<string>,"
    "temperature_2m_max:array<double>,temperature_2m_min:array<double>,"
    "temperature_2m_mean:array<double>,precipitation_sum:array<double>,"
    "windspeed_10m_max:array<double>,weathercode:array<int>>>"
)

_OBSERVATION = (
    "struct<main:struct<temp:double,humidity:double>,"
    "wind:struct<speed:double>,"
    "weather:array<struct<main:string,description:string>>,"
    "rain:struct<`1h`:double>>"
)
CURRENT_BODY = _OBSERVATION
HISTORY_BODY = f"struct<list:array<{_OBSERVATION}>>"

# The daily weather cache: one row per city and day, classified.
WEATHER_CACHE = _struct(
    ("customer_city", _S),
    ("date", T.DateType()),
    ("temp_max_c", _D),
    ("temp_min_c", _D),
    ("temp_mean_c", _D),
    ("rain_mm", _D),
    ("wind_kmh", _D),
    ("wmo_code", _I),
    ("weather_desc", _S),
    ("weather_category", _S),
    ("source", _S),
)

COORD_CACHE = _struct(("customer_city", _S), ("lat", _D), ("lon", _D))
