"""Structured Streaming versions of the cache decoders and the order fact.

Every stream follows one pattern:

* the landed rows are read with ``readStream`` from a folder of Parquet
  files (new files are new rows; late and repeated rows are expected);
* each micro-batch is transformed with the same column expressions as the
  batch jobs and appended to a Parquet file sink.  The sink's metadata log
  plus the query checkpoint make the output exactly-once: a query restarted
  from its checkpoint neither loses nor repeats rows;
* the current view (the cache, the fact) is a batch read of the sink.  Where
  the "earliest response decides", the view picks the earliest by
  ``(fetched_at, response_id)`` over everything that has landed, so the
  result does not depend on the order in which rows arrived.

Orders are counted once with streaming deduplication on ``order_id``; its
state holds one key per order, kept by the session's state store provider
(RocksDB is the scalable choice for large key sets).  A watermark would bound
that state but would drop copies arriving later than the watermark, which
the data does produce, so none is used.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pluvia.operators import decode, rollups
from pluvia.plans import fact as fact_plans
from pluvia.sources import schemas
from pluvia.sources.tables import Sources


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of one stream (both in shared storage)."""

    root: str

    @property
    def sink(self) -> str:
        return os.path.join(self.root, "sink")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def read_landing(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``folder`` that match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_landing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stream over the table ``<base_dir>/<name>.parquet``, one file or a folder of part files.

    The path is written as a pattern, which the file source resolves to either.
    """
    return spark.readStream.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def _append(df: DataFrame, paths: StreamPaths, name: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(paths.sink)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- geocoder responses -> coordinate cache ---------------------------------------------


def start_geocode_cache(landed: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Decode every landed geocoder response as it arrives and append it."""
    body = F.regexp_replace("body", r"^\s+", "")
    first = F.get(F.when(body.startswith("["), F.from_json(body, schemas.GEOCODE_BODY)), 0)
    decoded = landed.select(
        "city", "fetched_at", "response_id",
        first.getField("lat").alias("lat"), first.getField("lon").alias("lon"),
    )
    return _append(decoded, paths, "geocode_cache", available_now)


def geocode_cache_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The coordinate cache as of now: each city's earliest response decides."""
    rows = spark.read.parquet(paths.sink)
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    return rows.groupBy("city").agg(F.min_by(F.struct("lat", "lon"), order).alias("c")).select(
        "city", "c.lat", "c.lon"
    )


# --- daily archive responses -> weather cache -------------------------------------------


def start_weather_cache(landed: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Decode every usable landed archive response into classified days and append them."""
    usable = landed.filter(F.col("status_code") == 200).select(
        "city", "fetched_at", "response_id",
        F.from_json(F.col("body"), schemas.DAILY_BODY).getField("daily").alias("d"),
    )
    days = usable.filter(F.col("d").isNotNull()).select(
        "city", "fetched_at", "response_id",
        F.inline(
            F.arrays_zip(
                F.col("d.time").alias("time"),
                F.col("d.temperature_2m_max").alias("temp_max_c"),
                F.col("d.temperature_2m_min").alias("temp_min_c"),
                F.col("d.temperature_2m_mean").alias("temp_mean_c"),
                F.col("d.precipitation_sum").alias("rain_mm"),
                F.col("d.windspeed_10m_max").alias("wind_kmh"),
                F.col("d.weathercode").alias("wmo_code"),
            )
        ),
    ).select(
        "city", "fetched_at", "response_id", F.try_to_date("time").alias("date"),
        "temp_max_c", "temp_min_c", "temp_mean_c", "rain_mm", "wind_kmh", "wmo_code",
        F.lit(decode.DAILY_SOURCE).alias("source"),
    )
    return _append(decode.weather_day_classes(days), paths, "weather_cache", available_now)


def weather_cache_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The weather cache as of now: the days of each city's earliest usable response."""
    rows = spark.read.parquet(paths.sink)
    first = rows.groupBy("city").agg(F.min(F.struct("fetched_at", "response_id")).alias("first"))
    chosen = rows.join(
        first.select("city", F.col("first.fetched_at").alias("f_at"), F.col("first.response_id").alias("f_id")),
        "city",
    ).filter((F.col("fetched_at") == F.col("f_at")) & (F.col("response_id") == F.col("f_id")))
    return chosen.select(
        "city", "date", "temp_max_c", "temp_min_c", "temp_mean_c", "rain_mm", "wind_kmh", "wmo_code",
        "weather_desc", "weather_category", "source",
    ).dropDuplicates(["city", "date"])


# --- order rows -> fact and city-day revenue ---------------------------------------------


def _new_delivered(landed_orders: DataFrame) -> DataFrame:
    return rollups.delivered_orders(landed_orders)


def order_children(spark: SparkSession, src: Sources, path: str) -> DataFrame:
    """Roll the child tables up to the order grain once and keep them as a new table below ``path``.

    Each micro-batch joins its new orders against this written table instead
    of re-aggregating the children.
    """
    items = src.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    children = (
        rollups.revenue_per_order(items)
        .join(rollups.main_category_per_order(items, src.products, src.category_names), "order_id", "full")
        .join(rollups.payments_per_order(src.order_payments), "order_id", "full")
        .join(rollups.reviews_per_order(src.order_reviews).drop("review_rows"), "order_id", "full")
    )
    path = os.path.join(path, uuid.uuid4().hex)
    children.write.parquet(path)
    return spark.read.parquet(path)


def _stream_order_base(landed_orders: DataFrame, children: DataFrame, customers: DataFrame) -> DataFrame:
    orders = _new_delivered(landed_orders).select(
        "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )
    return orders.join(children, "order_id", "left").join(
        customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left"
    )


def start_order_fact(landed_orders: DataFrame, children: DataFrame, src: Sources, coords: DataFrame,
                     weather: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append one enriched fact row for each delivered order the first time it lands."""
    base = _stream_order_base(landed_orders, children, src.customers)
    return _append(fact_plans.fact_from_orders(base, coords, weather), paths, "order_fact", available_now)


def order_fact_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.sink).select(*fact_plans.FACT_COLUMNS)


def start_city_day_revenue(landed_orders: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append (order, customer, day) for each delivered order the first time it lands.

    No other table is read here, so a micro-batch costs as much as its own rows, however long the history is.
    """
    rows = _new_delivered(landed_orders).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    return _append(rows, paths, "city_day_revenue", available_now)


def city_day_revenue_view(spark: SparkSession, src: Sources, paths: StreamPaths) -> DataFrame:
    """Running delivered orders and revenue per city and purchase day, with the order lines and customers as of now."""
    rows = (
        spark.read.parquet(paths.sink)
        .join(rollups.revenue_per_order(src.order_items).select("order_id", "order_revenue"), "order_id", "left")
        .join(src.customers.select("customer_id", "customer_city"), "customer_id", "left")
    )
    return rows.groupBy("customer_city", "purchase_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue")
    )


def materialized_lookups(spark: SparkSession, src: Sources, root: str) -> tuple[DataFrame, DataFrame]:
    """Coordinates and classified daily weather, decoded once and kept as tables.

    Streams join every micro-batch against these written copies, so the
    response bodies are parsed once per run, not once per micro-batch.
    """
    run = os.path.join(root, "lookups", uuid.uuid4().hex)
    coords_path, weather_path = os.path.join(run, "coords"), os.path.join(run, "weather")
    fact_plans.coordinates(src).write.parquet(coords_path)
    fact_plans.daily_weather(src).write.parquet(weather_path)
    return spark.read.parquet(coords_path), spark.read.parquet(weather_path)
