"""Places: coordinates by city and state, the nearest city with weather, rain while under way, and misspelt city names."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pluvia import session
from pluvia.functions import rules
from pluvia.operators import measures, rollups
from pluvia.plans.refresh import CacheLayout
from pluvia.sources import schemas
from pluvia.sources.tables import Sources

EARTH_KM = 6371.0


# --- coordinates by city and state -------------------------------------------------------


def places_of_orders(src: Sources) -> DataFrame:
    """(customer_city, customer_state): the distinct places of delivered orders, as given."""
    orders = rollups.delivered_orders(src.shop_orders).select("customer_id")
    placed = orders.join(src.customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
    return placed.select("customer_city", "customer_state").where("customer_city is not null").distinct()


def geocode_by_state(src: Sources) -> DataFrame:
    """(customer_city, customer_state, lat, lon, attempts): coordinates of each place of a delivered order.

    Of all responses for the city the earliest with a candidate in the right state decides, so a later success replaces
    a failure, and nothing replaces a success. attempts counts the responses, failed ones too.
    """
    responses = src.geocode_responses
    body = F.regexp_replace("body", r"^\s+", "")
    candidates = F.when(body.startswith("["), F.from_json(body, schemas.GEOCODE_CANDIDATES))
    found = responses.select("city", "fetched_at", "response_id", F.posexplode(candidates).alias("place", "c")).select(
        "city", "c.state", F.struct("c.lat", "c.lon").alias("at"), F.struct("fetched_at", "response_id", "place").alias("turn"))
    located = found.where("at.lat is not null and at.lon is not null").groupBy("city", "state").agg(F.min_by("at", "turn").alias("at"))
    attempts = responses.groupBy(F.col("city").alias("customer_city")).agg(F.count_distinct("response_id").alias("attempts"))
    places = places_of_orders(src).withColumn("state", rules.state_name(F.upper("customer_state")))
    return (
        places.join(located.withColumnRenamed("city", "customer_city"), ["customer_city", "state"], "left")
        .join(attempts, "customer_city", "left")
        .select("customer_city", "customer_state", "at.lat", "at.lon", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    )


def write_place_requests(places: DataFrame, layout: CacheLayout) -> str:
    """Write the places still without coordinates, with the query text to ask for; returns the new folder."""
    path = layout.requests("geocode_by_state")
    query = F.concat_ws(",", rules.title_case(F.col("customer_city")), rules.state_name(F.upper("customer_state")), F.lit("BR"))
    places.where("lat is null").select("customer_city", "customer_state", query.alias("query")).write.parquet(path)
    return path


# --- the nearest city with weather ---------------------------------------------------------


def distance_km(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """Great-circle distance of points given in degrees."""
    a_lat, a_lon, b_lat, b_lon = (F.radians(c) for c in (a_lat, a_lon, b_lat, b_lon))
    half = lambda d: F.pow(F.sin(d / 2), 2)
    chord = half(b_lat - a_lat) + F.cos(a_lat) * F.cos(b_lat) * half(b_lon - a_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(lat: Column, lon: Column, columns: Column) -> tuple[Column, Column]:
    """Row and column of a point if the globe is cut into ``columns`` cells around the equator."""
    return F.floor((lat + 90) * columns / 360), F.pmod(F.floor((lon + 180) * columns / 360), columns)


def _cells_around(lat: Column, lon: Column, columns: Column) -> Column:
    """The point's own cell and the eight around it, as an array of (y, x)."""
    y, x = _cell(lat, lon, columns)
    return F.array(*[F.struct((y + i).alias("y"), F.pmod(x + j, columns).alias("x")) for i in (-1, 0, 1) for j in (-1, 0, 1)])


def _edge_km(lat: Column, columns: Column) -> Column:
    """No point beyond the cells around is nearer than this: the next meridian but one cell away."""
    return EARTH_KM * F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(360 / columns)))


def nearest_places(points: DataFrame, places: DataFrame, size: int = 8) -> DataFrame:
    """(lat, lon, cities, reach): up to ``size`` of ``places`` (city, lat, lon) nearest to each of ``points`` (lat, lon).

    No other place is nearer than ``reach``, the distance of the last one in km. Each point looks into the smallest cells
    that have enough places around it, so dense regions don't compare everything with everything. Points far from
    all places are left out.
    """
    widths = [4096, 1024, 256, 64, 16]
    columns, at = F.col("columns"), (F.col("lat"), F.col("lon"))
    first = Window.partitionBy("lat", "lon").orderBy("city")
    named = places.select("city", "lat", "lon").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= size).drop("n")
    y, x = _cell(*at, columns)
    there = named.withColumn("columns", F.explode(F.lit(widths))).select(
        "columns", y.alias("y"), x.alias("x"), F.struct("city", "lat", "lon").alias("place"))
    around = points.select("lat", "lon").distinct().withColumn("columns", F.explode(F.lit(widths))).select(
        "lat", "lon", "columns", F.inline(_cells_around(*at, columns)))
    held = around.join(there.groupBy("columns", "y", "x").count(), ["columns", "y", "x"]).groupBy("lat", "lon", "columns").agg(F.sum("count").alias("n"))
    fitting = held.groupBy("lat", "lon").agg(F.coalesce(F.max(F.when(F.col("n") >= 4 * size, columns)), F.lit(widths[-1])).alias("columns"))
    km = distance_km(*at, F.col("place.lat"), F.col("place.lon"))
    near = around.join(fitting, ["lat", "lon", "columns"]).join(there, ["columns", "y", "x"]).withColumn("km", km).where(F.col("km") < _edge_km(F.col("lat"), columns))
    ranked = near.withColumn("n", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("km", "place.city"))).where(F.col("n") <= size)
    return ranked.groupBy("lat", "lon").agg(F.collect_list("place.city").alias("cities"), F.max("km").alias("reach"))


def _best(pairs: DataFrame) -> DataFrame:
    """The nearest ``lender`` of each wanted row; at equal distances the row's own city, then the smallest name."""
    rank = F.struct("km", (F.col("lender.city") != F.col("customer_city")).alias("other"), F.col("lender.city").alias("name"))
    return pairs.groupBy("customer_city", "date", "lat", "lon").agg(F.min_by(F.struct("km", "lender"), rank).alias("best"))


def nearest_lender(wanted: DataFrame, lenders: DataFrame, columns: int = 256) -> DataFrame:
    """The nearest of ``lenders`` (city, date, lat, lon, ...) for each row of ``wanted`` (customer_city, date, lat, lon).

    Adds the lender as ``lender`` and its distance as ``km``. The cities nearest to each place are found once for all dates,
    and the first of them that lends on the date is the answer. Only rows for which none of them does search the date's own
    lenders: the globe is cut into cells, ``columns`` around the equator; a point compares with the cells around its own. What
    they hold is final if it is nearer than their edge; the other points go on with cells four times as wide, and last with the
    whole date. At equal distances the point's own city comes first, then the smallest name. Points on a date without any
    lender are left out.
    """
    keys = ["customer_city", "date", "lat", "lon"]
    km = distance_km(F.col("lat"), F.col("lon"), F.col("lender.lat"), F.col("lender.lon"))
    rest = session.saved(wanted.select(*keys).distinct(), "nearest_lender")
    near = session.saved(nearest_places(rest, lenders), "nearest_places")
    asked = rest.join(near, ["lat", "lon"]).select(*keys, "reach", F.explode(F.array_distinct(F.array_append("cities", F.col("customer_city")))).alias("city"))
    offers = asked.join(lenders.select("city", "date", F.struct("*").alias("lender")), ["city", "date"]).withColumn("km", km)
    found = session.saved(rest.join(_best(offers.where("km <= reach")), keys, "left"), "nearest_lender")
    done = [found.where("best is not null").select(*keys, "best.km", "best.lender")]
    # Dates are few, whatever the number of cities.
    rest = session.saved(found.where("best is null").drop("best").join(F.broadcast(lenders.select("date").distinct()), "date", "left_semi"), "nearest_lender")
    if rest.isEmpty():
        return done[0]
    lenders = lenders.join(F.broadcast(rest.select("date").distinct()), "date", "left_semi").select(*lenders.columns)
    while True:
        if columns > 4:
            around, edge = _cells_around(F.col("lat"), F.col("lon"), F.lit(columns)), _edge_km(F.col("lat"), F.lit(columns))
            y, x = _cell(F.col("lat"), F.col("lon"), F.lit(columns))
        else:
            around, y, x = F.array(F.struct(F.lit(0).alias("y"), F.lit(0).alias("x"))), F.lit(0), F.lit(0)
        there = lenders.select(F.struct("*").alias("lender"), "date", y.alias("y"), x.alias("x"))
        pairs = rest.select("*", F.inline(around)).join(there, ["date", "y", "x"]).withColumn("km", km)
        found = session.saved(rest.join(_best(pairs), keys, "left"), "nearest_lender")
        final = F.coalesce(F.col("best.km") < edge, F.lit(False)) if columns > 4 else F.col("best").isNotNull()
        done.append(found.where(final).select(*keys, "best.km", "best.lender"))
        if columns <= 4:
            return reduce(DataFrame.union, done)
        rest, columns = found.where(~final).drop("best"), columns // 4


def nearest_city_weather(fact: DataFrame, coords: DataFrame, weather: DataFrame) -> DataFrame:
    """(order_id, weather_city, distance_km, temp_mean_c, rain_mm, weather_category) for every order of the fact.

    An order without weather takes that of the nearest city with a mean temperature on its purchase day, however far;
    one with weather keeps it at distance 0. All is null without coordinates or without any such city.
    """
    values = ["temp_mean_c", "rain_mm", "weather_category"]
    lenders = session.saved(
        weather.where("temp_mean_c is not null").join(coords.where("lat is not null and lon is not null"), "customer_city")
        .select(F.col("customer_city").alias("city"), "date", "lat", "lon", *values), "weather_lenders")
    orders = session.saved(fact.select("order_id", "customer_city", F.col("purchase_date").alias("date"), "lat", "lon", *values), "orders_to_lend")
    own = orders.where("temp_mean_c is not null").select("order_id", F.col("customer_city").alias("weather_city"), F.lit(0.0).alias("distance_km"), *values)
    without = orders.where("temp_mean_c is null").drop(*values)
    lent = nearest_lender(without.where("lat is not null and lon is not null"), lenders)
    borrowed = without.join(lent.drop("lat", "lon"), ["customer_city", "date"], "left").select(
        "order_id", F.col("lender.city").alias("weather_city"), F.round("km", 1).alias("distance_km"), *[f"lender.{v}" for v in values])
    return own.union(borrowed)


# --- rain while an order was under way -----------------------------------------------------


def running_rain(weather: DataFrame) -> DataFrame:
    """(customer_city, date, first, last, days, rainy, rain): the city's measured days, rainy days and rain up to each date.

    Every date from the city's first to its last has a row, so any stretch of days is the difference of two rows.
    """
    amount = F.col("rain_mm").cast("decimal(28,10)")  # exact: a difference of sums equals the sum of its days
    city = Window.partitionBy("customer_city")
    so_far = city.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    sums = weather.where("date is not null").select(
        "customer_city", "date", F.min("date").over(city).alias("first"), F.max("date").over(city).alias("last"),
        F.count("rain_mm").over(so_far).alias("days"), measures.count_if(F.col("rain_mm") >= 1).over(so_far).alias("rainy"),
        F.coalesce(F.sum(amount).over(so_far), F.lit(0)).alias("rain"), F.lead("date").over(city.orderBy("date")).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), F.col("date"))
    return sums.withColumn("date", F.explode(F.sequence("date", until))).drop("next")


def transit_rain(orders: DataFrame, weather: DataFrame) -> DataFrame:
    """Rain in the customer's city over the days from purchase to delivery, for each row of ``orders``.

    ``orders`` is the fact with order_delivered_customer_date. Returns order_id, transit_days, weather_days (with a measured
    amount), rainy_days, rain_mm and delivery_delay_days. An order that never arrived, or before its purchase, has no days.
    """
    end = F.to_date("order_delivered_customer_date")
    days = F.greatest(F.coalesce(F.datediff(end, "purchase_date") + 1, F.lit(0)), F.lit(0)).cast("long")
    rows = orders.select("order_id", F.when(F.col("lat").isNotNull(), F.col("customer_city")).alias("customer_city"), "purchase_date",
                         end.alias("end"), days.alias("transit_days"), "delivery_delay_days")
    sums = session.saved(running_rain(weather), "running_rain")
    ranges = sums.groupBy("customer_city").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    under_way = (F.col("transit_days") > 0) & (F.col("purchase_date") <= F.col("last")) & (F.col("end") >= F.col("first"))
    bounded = rows.join(ranges, "customer_city", "left").select(
        "order_id", "customer_city", "transit_days", "delivery_delay_days",
        F.when(under_way, F.least("end", "last")).alias("to"), F.when(under_way, F.date_sub("purchase_date", 1)).alias("before"))
    at = lambda name: sums.select("customer_city", F.col("date").alias(name), F.struct("days", "rainy", "rain").alias(f"{name}_sums"))
    both = bounded.join(at("to"), ["customer_city", "to"], "left").join(at("before"), ["customer_city", "before"], "left")
    between = lambda c: F.coalesce(F.col(f"to_sums.{c}"), F.lit(0)) - F.coalesce(F.col(f"before_sums.{c}"), F.lit(0))
    return both.select(
        "order_id", "transit_days", between("days").alias("weather_days"), between("rainy").alias("rainy_days"),
        F.when(between("days") > 0, between("rain").cast("double")).alias("rain_mm"), "delivery_delay_days")


# --- city names that differ by spelling ------------------------------------------------------


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """Lower case, without accents, with single inner spaces."""
    def fold(text: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
        return " ".join(unicodedata.normalize("NFC", plain).split())
    return texts.map(fold)


def city_spelling_suspects(customers: DataFrame) -> DataFrame:
    """Pairs of different city texts of one state whose folded forms are at most one edit apart.

    Forms one edit apart share a form with at most one letter left out, which finds them by an equality join; the edit distance then
    confirms them. likely_city has more customers, or comes first in code-point order at a tie.
    """
    texts = customers.where("customer_city is not null").groupBy(F.upper("customer_state").alias("customer_state"), "customer_city").agg(
        F.count("*").alias("customers"))
    texts = session.saved(texts.withColumn("form", folded("customer_city")), "city_texts")
    size = F.length("form")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, size)))
    keys = F.array_distinct(F.concat(F.array("form"), F.when(size > 0, shorter).otherwise(F.array().cast("array<string>"))))
    index = texts.select("customer_state", "form").distinct().select("customer_state", "form", F.explode(keys).alias("key"))
    pairs = (
        index.join(index.withColumnRenamed("form", "other"), ["customer_state", "key"]).where("form < other")
        .select("customer_state", "form", "other").distinct()
        .withColumn("edits", F.levenshtein("form", "other", 1)).where("edits = 1")
    )
    one = texts.select("customer_state", "form", F.struct((-F.col("customers")).alias("less"), F.col("customer_city").alias("city")).alias("a"))
    two = one.select("customer_state", F.col("form").alias("other"), F.col("a").alias("b"))
    same = one.join(two.withColumnRenamed("other", "form"), ["customer_state", "form"]).where("a < b").select("customer_state", "a", "b", F.lit(0).alias("edits"))
    apart = pairs.join(one, ["customer_state", "form"]).join(two, ["customer_state", "other"]).select("customer_state", "a", "b", "edits")
    return same.union(apart).select("customer_state", F.least("a", "b").alias("likely"), F.greatest("a", "b").alias("rare"), "edits").select(
        "customer_state", F.col("rare.city").alias("customer_city"), F.col("likely.city").alias("likely_city"), "edits",
        (-F.col("rare.less")).alias("customers"), (-F.col("likely.less")).alias("likely_customers"))
