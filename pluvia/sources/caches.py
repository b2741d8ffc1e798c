"""Persisted enrichment caches.

* The coordinate cache is an append-only table of (customer_city, lat, lon);
  NULL coordinates record a failed lookup, which counts as cached.
* The daily weather cache is an append-only Parquet table partitioned by
  ``customer_city`` (one partition per city), so a run reads only the cities
  it needs and a new city is a new partition.
* Single days added to it stand in a table beside it, ordered by city but not
  partitioned: each run adds days to every city, and a file for each city and
  run would soon be most of the work.  Reading the cache reads both.
* The coordinate cache can also be exchanged as one JSON object keyed by
  city, the form other tools keep it in.

Entries are only ever appended: new entries are anti-joined against the
existing cache before the write, so an existing entry is never replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sources import schemas

COORD_OBJECT = "map<string,struct<lat:double,lon:double>>"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- coordinate cache table ------------------------------------------------------


def read_coord_cache(spark: SparkSession, path: str) -> DataFrame:
    """The persisted coordinate cache; a missing table is an empty cache."""
    if not path_exists(spark, path):
        return _empty(spark, schemas.COORD_CACHE)
    return spark.read.schema(schemas.COORD_CACHE).parquet(path)


def append_coord_cache(spark: SparkSession, path: str, entries: DataFrame) -> None:
    """Append entries for cities the cache does not hold yet.

    The anti-join reads the cache as listed when the job is planned, so
    entries already there are never written again nor replaced.
    """
    existing = read_coord_cache(spark, path).select("customer_city")
    new = entries.select("customer_city", "lat", "lon").join(existing, "customer_city", "left_anti")
    new.write.mode("append").parquet(path)


# --- coordinate cache as one JSON object -------------------------------------------


def read_coord_cache_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a cache file holding one JSON object ``{city: {lat, lon} | null}``.

    A missing file is an empty cache.  JSON escapes in keys are decoded and
    keys keep case, accents and spaces.  A JSON object cannot be split, so
    each file is parsed by one task; the file holds one entry per city.
    """
    if not path_exists(spark, path):
        return _empty(spark, schemas.COORD_CACHE).withColumnRenamed("customer_city", "city")
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", COORD_OBJECT)).alias("city", "c"))
    return entries.select("city", F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon"))


def write_coord_cache_file(spark: SparkSession, coords: DataFrame, path: str) -> None:
    """Write (city, lat, lon) as one JSON object, NULL coordinates as ``null``.

    Each entry is rendered as one ``"city": {...}`` line by the executors.
    The object is assembled as a text file whose first line opens it and last
    line closes it; the entries stream through the single writer task,
    without being gathered into one value.  One entry (the smallest city)
    carries no leading comma and is placed right after the opening line.
    """
    key = F.to_json(F.array(F.col("city"))).substr(F.lit(2), F.length(F.to_json(F.array(F.col("city")))) - 2)
    value = F.when(F.col("lat").isNull(), F.lit("null")).otherwise(
        F.to_json(F.struct(F.col("lat"), F.col("lon")))
    )
    entry = F.concat(key, F.lit(": "), value)
    rendered = coords.filter(F.col("city").isNotNull()).select("city", entry.alias("value"))
    first = rendered.agg(F.min("city").alias("first_city"))
    # The minimum is one row, so broadcasting it is bounded.
    marked = rendered.withColumn("_k", F.lit(1)).join(F.broadcast(first.withColumn("_k", F.lit(1))), "_k").select(
        (F.col("city") == F.col("first_city")).alias("is_first"), "value"
    )
    opening = spark.createDataFrame([(0, "{")], "k int, value string")
    closing = spark.createDataFrame([(3, "}")], "k int, value string")
    entries = marked.select(
        F.when(F.col("is_first"), F.lit(1)).otherwise(F.lit(2)).alias("k"),
        F.when(F.col("is_first"), F.col("value")).otherwise(F.concat(F.lit(","), F.col("value"))).alias("value"),
    )
    lines = opening.unionByName(entries).unionByName(closing)
    # One file needs one writer; the sort inside that task spills to disk if needed.
    lines.repartition(1).sortWithinPartitions("k").select("value").write.text(path)


# --- daily weather cache -------------------------------------------------------------


def _days_path(path: str) -> str:
    return f"{path.rstrip('/')}_days"


def read_weather_cache(spark: SparkSession, path: str) -> DataFrame:
    """The persisted daily weather cache, with the days added singly; a missing table is an empty cache."""
    parts = [
        spark.read.schema(schemas.WEATHER_CACHE).parquet(p).select(*schemas.WEATHER_CACHE.fieldNames())
        for p in (path, _days_path(path)) if path_exists(spark, p)
    ]
    return reduce(DataFrame.union, parts) if parts else _empty(spark, schemas.WEATHER_CACHE)


def append_weather_cache(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Append the days of cities the cache does not hold yet, one partition per city."""
    cached = read_weather_cache(spark, path).select("customer_city").distinct()
    new = days.select(*schemas.WEATHER_CACHE.fieldNames()).join(cached, "customer_city", "left_anti")
    new.repartition("customer_city").write.mode("append").partitionBy("customer_city").parquet(path)


def append_weather_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Append the days that the cache does not hold yet, also for cities it knows.

    They are written in the order of their cities, so that a reader of few cities skips most of a file.
    """
    cached = read_weather_cache(spark, path).select("customer_city", "date")
    new = days.select(*schemas.WEATHER_CACHE.fieldNames()).join(cached, ["customer_city", "date"], "left_anti")
    new.repartition("customer_city").sortWithinPartitions("customer_city", "date").write.mode("append").parquet(_days_path(path))


def import_coord_cache_file(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Load a one-object cache file, write it back in that form, and return it re-read.

    Failed lookups stay ``null``; reading the written file gives the same
    (city, lat, lon) rows as the input file.
    """
    loaded = read_coord_cache_file(spark, path)
    write_coord_cache_file(spark, loaded, out_path)
    return read_coord_cache_file(spark, out_path)
