"""Request tables: what still has to be asked of the enrichment services.

The services themselves are called outside Spark.  These functions compute,
as distributed set operations, which keys are missing from the caches, so
that a run never asks again for anything already cached.  No request table
holds an API key or any other credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.functions import rules, timeparts
from pluvia.operators import rollups


def limit_cities(cities: DataFrame, cap: int | None, col: str = "customer_city") -> DataFrame:
    """Keep the first ``cap`` cities in ascending code-point order; None or 0 keeps all.

    The cap is the feature here (trial runs ask for a few cities only), and
    ``orderBy(...).limit(n)`` runs as a distributed top-n.
    """
    if not cap:
        return cities
    return cities.orderBy(col).limit(int(cap))


def order_cities(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct non-null customer city texts of delivered orders."""
    placed = rollups.delivered_orders(shop_orders).select("customer_id").join(
        customers.select("customer_id", "customer_city"), "customer_id"
    )
    return placed.select("customer_city").filter(F.col("customer_city").isNotNull()).distinct()


def geocode_requests(cities: DataFrame, cached_cities: DataFrame, cap: int | None = None) -> DataFrame:
    """Cities not yet in the coordinate cache, with the geocoder query text.

    A city is cached when the cache holds any entry for it, a failed lookup
    (NULL coordinates) included.
    """
    wanted = limit_cities(cities, cap)
    cached = cached_cities.select(F.col("customer_city")).distinct()
    missing = wanted.join(cached, "customer_city", "left_anti")
    return missing.select(
        "customer_city", F.concat(rules.title_case(F.col("customer_city")), F.lit(",BR")).alias("query")
    )


def weather_requests(geocoded: DataFrame, cached_cities: DataFrame, bounds: DataFrame,
                     cap: int | None = None) -> DataFrame:
    """Geocoded cities still lacking usable daily weather, with the range to ask for.

    ``geocoded`` holds (customer_city, lat, lon) for cities with coordinates;
    ``bounds`` is the one-row global (first_date, last_date) of purchases,
    attached to every request through a broadcast of that single row.
    """
    wanted = limit_cities(geocoded, cap)
    cached = cached_cities.select("customer_city").distinct()
    missing = wanted.join(cached, "customer_city", "left_anti")
    one_row = F.broadcast(
        bounds.select(
            F.lit(1).alias("_k"),
            F.date_format("first_date", "yyyy-MM-dd").alias("start_date"),
            F.date_format("last_date", "yyyy-MM-dd").alias("end_date"),
        )
    )
    return missing.withColumn("_k", F.lit(1)).join(one_row, "_k").select(
        "customer_city", "lat", "lon", "start_date", "end_date"
    )


def observation_requests(orders: DataFrame, zone: str = "America/Sao_Paulo") -> DataFrame:
    """One-hour point-observation windows at the purchase time of geocoded orders.

    ``orders`` carries customer_city, lat, lon and order_purchase_timestamp.
    Orders of one city in the same second share a request.
    """
    start = timeparts.local_epoch_seconds(F.col("order_purchase_timestamp"), zone)
    return (
        orders.filter(F.col("lat").isNotNull())
        .select("customer_city", "lat", "lon", start.alias("start_epoch"))
        .distinct()
        .withColumn("end_epoch", F.col("start_epoch") + F.lit(3600))
    )
