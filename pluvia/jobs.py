"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the raw tables under ``base_dir`` (``<name>.parquet``),
builds what it needs lazily and returns a DataFrame; nothing is collected.
Jobs that write files (caches, exports, streams) write under a fresh folder
inside the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia import session
from pluvia.operators import decode, measures, requests, rollups
from pluvia.plans import export, forecast, link_audit, places, refresh, reports, series, star, weather_ranges
from pluvia.plans import fact as fact_plans
from pluvia.plans import orders as order_plans
from pluvia.sources.tables import load_sources
from pluvia.streaming import live_fact, streams


def _fact(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The order fact, or with ``columns`` just those, read from the tables behind them."""
    return fact_plans.order_fact_build(load_sources(spark, base_dir), columns=list(columns) or None)


# --- order grain --------------------------------------------------------------


def order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders rolled up with lines, payments, reviews and customer place."""
    return order_plans.order_rollup(load_sources(spark, base_dir))


def order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar, delivery, region, season, period and ticket features per delivered order."""
    return order_plans.order_features(load_sources(spark, base_dir))


def payments_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.payments_per_order(load_sources(spark, base_dir).order_payments)


def reviews_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.reviews_per_order(load_sources(spark, base_dir).order_reviews)


def revenue_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.revenue_per_order(load_sources(spark, base_dir).order_items)


def main_category_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    src = load_sources(spark, base_dir)
    return rollups.main_category_per_order(src.order_items, src.products, src.category_names)


def purchase_date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_plans.purchase_date_bounds(load_sources(spark, base_dir))


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_plans.load_profile(load_sources(spark, base_dir))


def load_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_plans.load_profile(load_sources(spark, base_dir), approximate=True)


# --- decoders -----------------------------------------------------------------


def geocode_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.geocode_decode(load_sources(spark, base_dir).geocode_responses)


def daily_weather_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.daily_weather_decode(load_sources(spark, base_dir).weather_responses)


def weather_day_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    days = decode.weather_day_classes(decode.daily_weather_decode(load_sources(spark, base_dir).weather_responses))
    return days.select("city", "date", "weather_desc", "weather_category")


def observation_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.observation_decode(load_sources(spark, base_dir).observation_responses).drop(
        "latitude", "longitude", "fetched_at"
    )


def observation_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode.observation_fallback(load_sources(spark, base_dir).observation_responses)


# --- fact and star schema -------------------------------------------------------


def order_fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 36-column enriched order fact."""
    return _fact(spark, base_dir)


def dim_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_geography(_fact(spark, base_dir, *star.DIM_GEOGRAPHY_COLUMNS))


def dim_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.dim_category(_fact(spark, base_dir, "main_category"))


def star_wide_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact related to its four dimensions, one wide row per order.

    The fact feeds the join and two of the dimensions, so it is computed
    once and the columns they use are written to the shared folder.
    """
    used = ["order_id", "purchase_date", "main_category", "weather_category", *star.DIM_GEOGRAPHY_COLUMNS]
    f = session.saved(_fact(spark, base_dir, *used), "star_wide_join")
    return star.star_wide_join(f, star.dim_date(spark), star.dim_geography(f), star.dim_category(f), star.dim_weather(spark))


def summary_kpis(spark: SparkSession, base_dir: str, exported_at: str | None = None) -> DataFrame:
    exported_at = exported_at or dt.datetime.now().isoformat()
    used = ["order_revenue", "ticket_medio", "is_rainy", "temp_mean_c", "purchase_date"]
    return star.summary_kpis(_fact(spark, base_dir, *used), exported_at)


# --- measures per region ---------------------------------------------------------


def _by_region(name: str, *columns: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return measures.by_region(_fact(spark, base_dir, "region", *columns), name)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} measure per region of the order fact."
    return job


total_revenue = _by_region("total_revenue", "order_revenue")
avg_ticket = _by_region("avg_ticket", "ticket_medio")
total_orders = _by_region("total_orders")
avg_review = _by_region("avg_review", "review_score")
avg_delay = _by_region("avg_delay", "delivery_delay_days")
avg_order_temp = _by_region("avg_order_temp", "temp_mean_c")
extreme_heat_orders = _by_region("extreme_heat_orders", "temp_band")
rainy_electronics_revenue = _by_region("rainy_electronics_revenue", "main_category", "is_rainy", "order_revenue")
late_pct = _by_region("late_pct", "is_late")
rainy_avg_delay = _by_region("rainy_avg_delay", "is_rainy", "delivery_delay_days")
satisfaction_score = _by_region("satisfaction_score", "review_score")


def rain_revenue_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rain_revenue_lift(_fact(spark, base_dir, "region", "is_rainy", "order_revenue"))


def revenue_per_order_kpi(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_per_order_kpi(_fact(spark, base_dir, "region", "order_revenue"))


def revenue_target_attainment(spark: SparkSession, base_dir: str, factor: float = 1.15) -> DataFrame:
    return reports.revenue_target_attainment(_fact(spark, base_dir, "region", "order_revenue"), factor)


def measures_by_slicer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's measures by season and rain for the south and southeast.

    Measures that override different filters read the fact separately, so it is written once.
    """
    used = ["season", "is_rainy", "region", "order_revenue", "ticket_medio", "review_score", "delivery_delay_days",
            "temp_mean_c", "temp_band", "main_category", "rain_mm", "is_late"]
    return reports.measures_by_slicer(session.saved(_fact(spark, base_dir, *used), "measures_by_slicer"))


def export_link_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """References between the exports that lead nowhere, counted per link; their rows are written to ``out_dir``."""
    src = load_sources(spark, base_dir)
    link_audit.write_unmatched(src, out_dir or session.run_dir(spark, "export_link_audit"))
    return link_audit.export_link_audit(src)


def _place_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of every city with orders, with its weather and orders.

    The orders per city and day are few rows but used twice, so they are written once.
    """
    src = load_sources(spark, base_dir)
    fact = _fact(spark, base_dir, "region", "customer_city", "purchase_date").where(F.col("customer_city").isNotNull())
    sales = fact.groupBy("region", "customer_city", "purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    first, last = order_plans.purchase_date_bounds(src).first()
    return reports.place_days(session.saved(sales, "place_days"), fact_plans.daily_weather(src), first, last)


def weather_demand_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each kind of weather changes a city's number of orders, days without sales included."""
    return reports.weather_demand_effect(_place_days(spark, base_dir))


def weather_effect_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """The effect of each kind of weather on orders with a 95% interval, from redrawn dates."""
    days = session.saved(_place_days(spark, base_dir), "weather_effect_interval")
    return series.weather_effect_interval(days, reports.weather_demand_effect(days))


def geocode_by_state(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Coordinates of every city and state of an order; writes requests for the places still without any."""
    found = session.saved(places.geocode_by_state(load_sources(spark, base_dir)), "geocode_by_state")
    places.write_place_requests(found, _layout(spark, "geocode_by_state", root))
    return found


def nearest_city_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase day's weather of every order, from the nearest city that has any."""
    src = load_sources(spark, base_dir)
    weather = session.saved(fact_plans.daily_weather(src), "nearest_city_weather")
    used = ["order_id", "customer_city", "purchase_date", "lat", "lon", "temp_mean_c", "rain_mm", "weather_category"]
    fact = fact_plans.order_fact_build(src, weather=weather, columns=used)
    return places.nearest_city_weather(fact, fact_plans.coordinates(src), weather)


def transit_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rain in the customer's city over all days an order was under way."""
    src = load_sources(spark, base_dir)
    orders = _fact(spark, base_dir, "order_id", "customer_city", "purchase_date", "order_delivered_customer_date", "lat", "delivery_delay_days")
    return places.transit_rain(orders, fact_plans.daily_weather(src))


def transit_rain_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """How delivery delay goes with the mean daily rain under way, per region."""
    return reports.transit_rain_by_region(transit_rain(spark, base_dir), _fact(spark, base_dir, "order_id", "region"))


def city_spelling_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """City names of one state that are probably one city spelt differently."""
    return places.city_spelling_suspects(load_sources(spark, base_dir).customers)


def category_sales_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders of each category and region for the four weeks after the last order."""
    first, last = order_plans.purchase_date_bounds(load_sources(spark, base_dir)).first()
    return series.category_sales_arima(_fact(spark, base_dir, "region", "main_category", "purchase_date"), first, last)


def growth_by_slicer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth and year-to-date revenue of credit-card orders per region, for the months of 2018."""
    fact = _fact(spark, base_dir, "region", "payment_type", "purchase_date", "order_revenue")
    return reports.growth(fact, dt.date(2018, 1, 1), dt.date(2018, 12, 31), ["region"], {"payment_type": ["credit_card"]})


def category_mean_rain(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_mean_rain(_fact(spark, base_dir, "region", "main_category", "rain_mm"))


def top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_category(_fact(spark, base_dir, "region", "main_category", "order_revenue"))


# --- reports -------------------------------------------------------------------------


def _report(fn, *columns: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_fact(spark, base_dir, *columns))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


season_revenue_share = _report(reports.season_revenue_share, "season", "order_revenue")
region_revenue_share = _report(reports.region_revenue_share, "region", "order_revenue")
dry_season_share = _report(reports.dry_season_share, "season", "order_revenue")
payment_type_share = _report(reports.payment_type_share, "payment_type", "order_revenue")
season_by_category = _report(reports.season_by_category, "season", "main_category", "order_revenue")
category_group_weather_mix = _report(reports.category_group_weather_mix, "main_category", "weather_category", "order_revenue")
weather_sales_by_region = _report(reports.weather_sales_by_region, "region", "weather_category", "order_revenue", "ticket_medio")
temp_band_by_region = _report(reports.temp_band_by_region, "region", "temp_band", "order_revenue", "ticket_medio")
rain_vs_dry_sales = _report(reports.rain_vs_dry_sales, "weather_category", "is_rainy", "order_revenue", "ticket_medio")
late_rate_by_weather = _report(reports.late_rate_by_weather, "weather_category", "is_late", "delivery_delay_days")
kpi_overview = _report(reports.kpi_overview, "order_revenue", "ticket_medio", "is_rainy", "review_score", "is_late")
dashboard_measure_grid = _report(reports.dashboard_measure_grid, "region", "weather_category", "main_category", "purchase_date", "order_revenue", "ticket_medio", "is_late", "review_score")
category_rain_lift = _report(reports.category_rain_lift, "main_category", "is_rainy", "order_revenue")
geocode_coverage = _report(reports.geocode_coverage, "lat")
weather_coverage = _report(reports.weather_coverage, "temp_mean_c")
mom_growth = _report(reports.mom_growth, "purchase_date", "order_revenue")
yoy_growth = _report(reports.yoy_growth, "purchase_date", "order_revenue")
ytd_revenue = _report(reports.ytd_revenue, "purchase_date", "order_revenue")
city_day_sales_weather = _report(reports.city_day_sales_weather, "customer_city", "purchase_date", "order_revenue", "temp_mean_c", "rain_mm", "weather_category")
rain_delay_correlation = _report(reports.rain_delay_correlation, "region", "rain_mm", "delivery_delay_days")
rain_revenue_correlation_by_category = _report(reports.rain_revenue_correlation_by_category, "main_category", "customer_city", "purchase_date", "rain_mm", "order_revenue")
delivery_delay_quantiles_approx = _report(reports.delivery_delay_quantiles_approx, "region", "delivery_delay_days")


# --- request tables -----------------------------------------------------------------


def geocode_requests(spark: SparkSession, base_dir: str, cap: int | None = None) -> DataFrame:
    """Cities of delivered orders with no landed geocoder response yet, with query text."""
    src = load_sources(spark, base_dir)
    cities = requests.order_cities(src.shop_orders, src.customers)
    cached = src.geocode_responses.select(F.col("city").alias("customer_city"))
    return requests.geocode_requests(cities, cached, cap)


def weather_requests(spark: SparkSession, base_dir: str, cap: int | None = None) -> DataFrame:
    """Geocoded cities of delivered orders still lacking usable daily weather."""
    src = load_sources(spark, base_dir)
    geocoded = refresh.geocoded_order_cities(src, fact_plans.coordinates(src))
    cached = decode.usable_daily_cities(src.weather_responses, "customer_city")
    return requests.weather_requests(geocoded, cached, order_plans.purchase_date_bounds(src), cap)


def observation_requests(spark: SparkSession, base_dir: str, zone: str = "America/Sao_Paulo") -> DataFrame:
    """One-hour observation windows at the purchase time of geocoded delivered orders."""
    src = load_sources(spark, base_dir)
    orders = rollups.delivered_orders(src.shop_orders).select("customer_id", "order_purchase_timestamp")
    placed = orders.join(src.customers.select("customer_id", "customer_city"), "customer_id", "left")
    located = placed.join(fact_plans.coordinates(src), "customer_city", "left")
    return requests.observation_requests(located, zone)


# --- cache refresh and export (write under the session's checkpoint folder) ---------


def _layout(spark: SparkSession, job: str, root: str | None) -> refresh.CacheLayout:
    """The caches under ``root``, which a later run continues from; a new folder without one."""
    return refresh.CacheLayout(root or session.run_dir(spark, job))


def geocode_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh a coordinate cache from the landed geocoder responses."""
    src = load_sources(spark, base_dir)
    return refresh.geocode_refresh(spark, src, _layout(spark, "geocode_refresh", root))


def weather_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh a daily weather cache for the geocoded cities of delivered orders."""
    src = load_sources(spark, base_dir)
    return refresh.weather_refresh(spark, src, _layout(spark, "weather_refresh", root), fact_plans.coordinates(src))


def weather_range_refresh(spark: SparkSession, base_dir: str, run_dates: list[dt.date] | None = None, root: str | None = None) -> DataFrame:
    """Refresh a daily weather cache as the range of order dates grows, asking only for missing days.

    Each run sees the orders up to its date: by default mid 2017, the first quarter of 2018 and the last order.
    """
    src = load_sources(spark, base_dir)
    if run_dates is None:
        last = order_plans.purchase_date_bounds(src).first().last_date
        run_dates = [dt.date(2017, 6, 30), dt.date(2018, 3, 31), *([last] if last else [])]
    days = session.saved(fact_plans.daily_weather(src), "weather_range_refresh")
    layout = _layout(spark, "weather_range_refresh", root)
    return weather_ranges.weather_range_refresh(spark, src, fact_plans.coordinates(src), days, layout, run_dates)


def enrichment_resume(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """A refresh stopped at ``cutoff`` and resumed; returns the final coordinate cache.

    Without a cutoff the stop is placed at the median fetch time of the
    landed geocoder responses (one aggregate value read on the driver).
    """
    src = load_sources(spark, base_dir)
    if cutoff is None:
        cutoff = src.geocode_responses.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    return refresh.enrichment_resume(spark, src, _layout(spark, "enrichment_resume", None), cutoff)


def star_schema_csv_export(spark: SparkSession, base_dir: str, exported_at: str | None = None) -> DataFrame:
    """Write the star schema as CSV plus the JSON summary; returns rows written per table."""
    exported_at = exported_at or dt.datetime.now().isoformat()
    out = session.run_dir(spark, "star_schema_csv_export")
    return export.star_schema_csv_export(spark, _fact(spark, base_dir), out, exported_at).counts


def full_refresh_run(spark: SparkSession, base_dir: str, exported_at: str | None = None, root: str | None = None) -> DataFrame:
    """Refresh both caches, build the fact, export the star schema; returns the summary."""
    exported_at = exported_at or dt.datetime.now().isoformat()
    src = load_sources(spark, base_dir)
    return refresh.full_refresh_run(spark, src, _layout(spark, "full_refresh_run", root), exported_at)


# --- streams (read the landed table as a stream, return the view once caught up) ---


def _stream_paths(spark: SparkSession, job: str, root: str | None) -> streams.StreamPaths:
    """The stream's folder ``root``, whose checkpoint a later run continues from; a new folder without one."""
    return streams.StreamPaths(root or session.run_dir(spark, job))


def stream_geocode_cache(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Decode geocoder responses as they land; returns the coordinate cache once caught up."""
    paths = _stream_paths(spark, "stream_geocode_cache", root)
    landed = streams.read_table_landing(spark, base_dir, "geocode_responses")
    streams.run_until_caught_up(streams.start_geocode_cache(landed, paths))
    return streams.geocode_cache_view(spark, paths)


def stream_weather_cache(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Decode archive responses as they land; returns the daily weather cache once caught up."""
    paths = _stream_paths(spark, "stream_weather_cache", root)
    landed = streams.read_table_landing(spark, base_dir, "weather_responses")
    streams.run_until_caught_up(streams.start_weather_cache(landed, paths))
    return streams.weather_cache_view(spark, paths)


def stream_order_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append enriched fact rows as order rows land; returns the fact once caught up."""
    paths = _stream_paths(spark, "stream_order_fact", root)
    src = load_sources(spark, base_dir)
    children = streams.order_children(spark, src, os.path.join(paths.root, "children"))
    coords, weather = streams.materialized_lookups(spark, src, paths.root)
    landed = streams.read_table_landing(spark, base_dir, "shop_orders")
    streams.run_until_caught_up(streams.start_order_fact(landed, children, src, coords, weather, paths))
    return streams.order_fact_view(spark, paths)


def live_order_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Revise the order fact as any of its nine tables grows; returns it once caught up."""
    history, fact = live_fact.live_paths(root or session.run_dir(spark, "live_order_fact"))
    landed = {name: streams.read_table_landing(spark, base_dir, name) for name in live_fact.TABLES}
    streams.run_until_caught_up(live_fact.start_history(landed, history))
    streams.run_until_caught_up(live_fact.start_fact(spark, history, fact))
    return live_fact.fact_view(spark, fact)


def stream_city_day_revenue(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running orders and revenue per city and day as order rows land."""
    paths = _stream_paths(spark, "stream_city_day_revenue", root)
    landed = streams.read_table_landing(spark, base_dir, "shop_orders")
    streams.run_until_caught_up(streams.start_city_day_revenue(landed, paths))
    return streams.city_day_revenue_view(spark, load_sources(spark, base_dir), paths)


def sales_weather_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders and revenue per region forecast from the day's weather (last 90 days held out)."""
    used = ["region", "customer_city", "purchase_date", "order_revenue", "temp_mean_c", "rain_mm"]
    return forecast.sales_weather_forecast(_fact(spark, base_dir, *used))
