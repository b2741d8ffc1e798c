"""A daily weather cache that follows a growing range of order dates and asks only for the days it lacks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia import session
from pluvia.plans import orders as order_plans
from pluvia.plans.refresh import CacheLayout, geocoded_order_cities
from pluvia.sources import caches
from pluvia.sources.tables import Sources


def missing_stretches(cities: DataFrame, cached: DataFrame, bounds: DataFrame) -> DataFrame:
    """(customer_city, first_day, last_day): the longest stretches of wanted days without a row in ``cached``.

    Wanted are all days between the dates in ``bounds``, one row of (first_date, last_date), for each of ``cities``.
    The gaps are read off neighbouring cached days, so the wanted days themselves are never listed. ``cached`` may
    hold a (customer_city, date) more than once.
    """
    wanted = cities.select("customer_city").distinct().join(F.broadcast(bounds.where("first_date is not null")))
    inside = wanted.join(cached.select("customer_city", "date"), "customer_city").where("date between first_date and last_date")
    # The days just outside the range stand for its ends.
    ends = wanted.select("customer_city", F.explode(F.array(F.date_sub("first_date", 1), F.date_add("last_date", 1))).alias("date"))
    held = inside.select("customer_city", "date").union(ends)
    following = held.withColumn("next", F.lead("date").over(Window.partitionBy("customer_city").orderBy("date")))
    return following.where(F.datediff("next", "date") > 1).select(
        "customer_city", F.date_add("date", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"))


def refresh_range(spark: SparkSession, src: Sources, coords: DataFrame, days: DataFrame, layout: CacheLayout) -> DataFrame:
    """Write requests for the days that the cache lacks, then add those of them that ``days`` has.

    Wanted are the dates from the first to the last order, in every city of an order that has coordinates. Returns
    (customer_city, start_date, end_date, days_added), one row per request. Cached days are never asked for again, nor
    replaced; a day that ``days`` lacks is asked for in the next run.
    """
    cached = caches.read_weather_cache(spark, layout.weather)
    cities = session.saved(geocoded_order_cities(src, coords).select("customer_city"), "weather_range_cities")
    gaps = missing_stretches(cities, cached, order_plans.purchase_date_bounds(src))
    asked = gaps.select("customer_city", F.date_format("first_day", "yyyy-MM-dd").alias("start_date"), F.date_format("last_day", "yyyy-MM-dd").alias("end_date"))
    path = layout.requests("weather_range")
    asked.write.parquet(path)
    asked = spark.read.parquet(path)
    new = session.saved(days.join(asked, "customer_city").where(F.col("date").between(F.to_date("start_date"), F.to_date("end_date"))), "weather_days_new")
    added = session.saved(new.groupBy("customer_city", "start_date", "end_date").agg(F.count("*").alias("days_added")), "weather_days_added")
    caches.append_weather_days(spark, layout.weather, new.drop("start_date", "end_date"))
    return asked.join(added, ["customer_city", "start_date", "end_date"], "left").select(
        "customer_city", "start_date", "end_date", F.coalesce("days_added", F.lit(0)).cast("long").alias("days_added"))


def orders_until(src: Sources, last: dt.date) -> Sources:
    """The sources as they stood when only orders up to the end of day ``last`` were exported."""
    return replace(src, shop_orders=src.shop_orders.where(F.col("order_purchase_timestamp") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))


def weather_range_refresh(spark: SparkSession, src: Sources, coords: DataFrame, days: DataFrame, layout: CacheLayout,
                          run_dates: Iterable[dt.date]) -> DataFrame:
    """One refresh for each of ``run_dates``, in order, each with the orders up to that date.

    Returns the requests of all runs. Continues from the cache in ``layout``.
    """
    none = spark.createDataFrame([], "run_date date, customer_city string, start_date string, end_date string, days_added long")
    runs = [
        refresh_range(spark, orders_until(src, day), coords, days, layout).select(F.lit(day).alias("run_date"), "*")
        for day in sorted(set(run_dates))
    ]
    return reduce(DataFrame.union, runs, none)
