"""Star schema: the fact's dimensions, the wide join and the summary record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.functions import rules

DEFAULT_START = dt.date(2016, 1, 1)
DEFAULT_END = dt.date(2018, 12, 31)

DIM_DATE_COLUMNS = [
    "date", "year", "month", "month_name", "quarter", "week", "day_of_week", "is_weekend", "season", "year_month",
]
DIM_GEOGRAPHY_COLUMNS = ["customer_city", "customer_state", "region", "lat", "lon"]


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Inclusive daily calendar with English names and ISO week numbers.

    The week is the ISO week while the year is the calendar year, so
    2016-01-01 is in week 53.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        rules.season(F.month(d)).alias("season"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def dim_geography(fact: DataFrame) -> DataFrame:
    """One row per (city, state) of the fact, sorted by state then city.

    Region depends on the state and coordinates on the city text, so every
    fact row of a pair carries the same values; ``min`` picks them without a
    second pass.  Pairs with NULL coordinates are kept.
    """
    return (
        fact.groupBy("customer_city", "customer_state")
        .agg(F.min("region").alias("region"), F.min("lat").alias("lat"), F.min("lon").alias("lon"))
        .orderBy(F.asc_nulls_last("customer_state"), F.asc_nulls_last("customer_city"))
        .select(*DIM_GEOGRAPHY_COLUMNS)
    )


def dim_category(fact: DataFrame) -> DataFrame:
    """Distinct non-null main categories, ascending, with their macro group."""
    cats = fact.select("main_category").filter(F.col("main_category").isNotNull()).distinct()
    return cats.select(
        "main_category", rules.category_group(F.col("main_category")).alias("category_group")
    ).orderBy("main_category")


DIM_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("weather_category", T.StringType()),
        T.StructField("is_precipitation", T.BooleanType()),
        T.StructField("comfort_score", T.LongType()),
        T.StructField("online_shopping_tendency", T.StringType()),
    ]
)


def dim_weather(spark: SparkSession) -> DataFrame:
    """The seven weather categories with precipitation, comfort and tendency."""
    return spark.createDataFrame(rules.WEATHER_DIMENSION, DIM_WEATHER_SCHEMA)


def star_wide_join(fact: DataFrame, dates: DataFrame, geography: DataFrame, categories: DataFrame,
                   weather: DataFrame) -> DataFrame:
    """Relate the fact to its four dimensions: one wide row per fact row.

    The date and weather dimensions have a fixed size and the categories come
    from the fixed table of translated names, so these three are broadcast.
    The geography dimension grows with the fact and is left to the planner's
    measured-size decision.
    Geography is related on city *and* state (NULL equal to NULL), so a city
    name found in two states does not duplicate facts.
    """
    f = fact.alias("f")
    d = F.broadcast(dates.select("date", "month_name", "quarter", "week", "year_month")).alias("d")
    g = geography.select(
        F.col("customer_city").alias("g_city"), F.col("customer_state").alias("g_state"),
        F.col("region").alias("geo_region"),
    )
    c = F.broadcast(categories.select(F.col("main_category").alias("c_cat"), "category_group"))
    w = F.broadcast(weather.withColumnRenamed("weather_category", "w_cat"))
    return (
        f.join(d, F.col("f.purchase_date") == F.col("d.date"), "left")
        .join(g, F.col("f.customer_city").eqNullSafe(g.g_city) & F.col("f.customer_state").eqNullSafe(g.g_state), "left")
        .join(c, F.col("f.main_category") == c.c_cat, "left")
        .join(w, F.col("f.weather_category") == w.w_cat, "left")
        .select(
            F.col("f.order_id").alias("order_id"), "month_name", "quarter", "week", "year_month",
            "geo_region", "category_group", "is_precipitation", "comfort_score", "online_shopping_tendency",
        )
    )


def summary_kpis(fact: DataFrame, exported_at: str) -> DataFrame:
    """The exported summary record, rounded half to even.

    ``cities_with_weather`` counts orders (not cities) that have a mean
    temperature, as the published summary does.
    """
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.bround(F.sum("order_revenue"), 2).alias("total_revenue_brl"),
        F.bround(F.avg("ticket_medio"), 2).alias("avg_ticket_brl"),
        F.bround(F.avg(F.col("is_rainy").cast("double")) * 100.0, 1).alias("rainy_orders_pct"),
        F.count("temp_mean_c").alias("cities_with_weather"),
        F.date_format(F.min("purchase_date"), "yyyy-MM-dd").alias("date_range_start"),
        F.date_format(F.max("purchase_date"), "yyyy-MM-dd").alias("date_range_end"),
        F.lit(exported_at).cast("string").alias("exported_at"),
    )
