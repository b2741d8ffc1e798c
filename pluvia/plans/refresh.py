"""Incremental cache refresh runs and the end-to-end refresh.

A refresh run (1) computes and writes the request table of keys missing
from the cache, (2) decodes the landed responses for those keys and (3)
appends new entries to the persisted cache.  Entries are never replaced, so
a rerun on the same inputs -- or a run resumed after a stop at any point --
ends with the same cache and asks for nothing already cached.

Every write lands in the shared folder given as ``root``; request tables get
a fresh sub-folder per run so that earlier ones are kept as a log.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.operators import decode, requests
from pluvia.plans import export
from pluvia.plans import fact as fact_plans
from pluvia.plans import orders as order_plans
from pluvia.sources import caches
from pluvia.sources.tables import Sources


@dataclass(frozen=True)
class CacheLayout:
    """Where one deployment keeps its caches, request logs and exports."""

    root: str

    @property
    def coords(self) -> str:
        return os.path.join(self.root, "coord_cache")

    @property
    def weather(self) -> str:
        return os.path.join(self.root, "weather_cache")

    def requests(self, kind: str) -> str:
        return os.path.join(self.root, "requests", kind, uuid.uuid4().hex)

    def export(self) -> str:
        return os.path.join(self.root, "export", uuid.uuid4().hex)


def _write_requests(spark: SparkSession, reqs: DataFrame, path: str) -> DataFrame:
    """Persist a request table and continue from the written copy."""
    reqs.write.parquet(path)
    return spark.read.parquet(path)


def geocode_refresh(spark: SparkSession, src: Sources, layout: CacheLayout, cap: int | None = None) -> DataFrame:
    """Bring the coordinate cache up to date from landed geocoder responses.

    Requested cities are the distinct non-null cities of delivered orders not
    yet cached.  Each requested city with a landed response gets the entry
    its earliest response decides, a failure being cached as NULL
    coordinates for good.  Responses for cities nobody requested are ignored.
    """
    cache = caches.read_coord_cache(spark, layout.coords)
    cities = requests.order_cities(src.shop_orders, src.customers)
    reqs = _write_requests(spark, requests.geocode_requests(cities, cache, cap), layout.requests("geocode"))
    landed = src.geocode_responses.join(
        reqs.select(F.col("customer_city").alias("city")), "city", "left_semi"
    )
    caches.append_coord_cache(spark, layout.coords, decode.geocode_decode(landed, "customer_city"))
    return caches.read_coord_cache(spark, layout.coords)


def geocoded_order_cities(src: Sources, coords: DataFrame) -> DataFrame:
    """(customer_city, lat, lon) of delivered orders' cities that have coordinates."""
    cities = requests.order_cities(src.shop_orders, src.customers)
    located = coords.filter(F.col("lat").isNotNull()).select("customer_city", "lat", "lon")
    return cities.join(located, "customer_city")


def weather_refresh(spark: SparkSession, src: Sources, layout: CacheLayout, coords: DataFrame | None = None,
                    cap: int | None = None) -> DataFrame:
    """Bring the per-city daily weather cache up to date from landed archive responses.

    Cities are the geocoded cities of delivered orders.  A city is cached
    once it has a usable response; failed or empty calls are never cached,
    so those cities are asked again on the next run.
    """
    if coords is None:
        coords = caches.read_coord_cache(spark, layout.coords)
    geocoded = geocoded_order_cities(src, coords)
    cache = caches.read_weather_cache(spark, layout.weather)
    bounds = order_plans.purchase_date_bounds(src)
    reqs = _write_requests(
        spark, requests.weather_requests(geocoded, cache, bounds, cap), layout.requests("weather")
    )
    landed = src.weather_responses.join(
        reqs.select(F.col("customer_city").alias("city")), "city", "left_semi"
    )
    days = decode.classified_daily_weather(landed, "customer_city")
    caches.append_weather_cache(spark, layout.weather, days)
    return caches.read_weather_cache(spark, layout.weather)


def fetched_until(src: Sources, cutoff) -> Sources:
    """The sources as they stood at ``cutoff``: responses fetched at or before it."""
    until = F.col("fetched_at") <= F.lit(cutoff).cast("timestamp_ntz")
    return replace(
        src,
        geocode_responses=src.geocode_responses.filter(until),
        weather_responses=src.weather_responses.filter(until),
    )


def enrichment_resume(spark: SparkSession, src: Sources, layout: CacheLayout, cutoff) -> DataFrame:
    """A refresh stopped at ``cutoff`` and then resumed with everything landed.

    The first pass sees only responses fetched at or before the cutoff and
    persists its caches; the second pass runs on all responses on top of
    them.  Because the earliest response decides and entries are never
    replaced, the final caches equal those of one uninterrupted run.
    """
    early = fetched_until(src, cutoff)
    geocode_refresh(spark, early, layout)
    weather_refresh(spark, early, layout)
    coords = geocode_refresh(spark, src, layout)
    weather_refresh(spark, src, layout)
    return coords


def full_refresh_run(spark: SparkSession, src: Sources, layout: CacheLayout, exported_at: str) -> DataFrame:
    """Refresh both caches, build the fact, export the star schema; return the summary row."""
    coords = geocode_refresh(spark, src, layout)
    weather = weather_refresh(spark, src, layout, coords)
    fact = fact_plans.order_fact_build(src, coords=coords, weather=weather)
    written = export.star_schema_csv_export(spark, fact, layout.export(), exported_at)
    return written.summary
