"""Results that must not depend on the session zone, on the order of sums, or on how a table is stored."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pluvia import jobs
from pluvia.functions import timeparts
from pluvia.operators import decode, measures
from pluvia.plans import export, forecast, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_time_arithmetic_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2017, 10, 16, 0, 0), dt.datetime(2017, 10, 15)), (dt.datetime(2017, 10, 14, 23), dt.datetime(2017, 10, 15)),
                (dt.datetime(2017, 10, 14), dt.datetime(2017, 10, 15)), (dt.datetime(2017, 10, 16, 1), dt.datetime(2017, 10, 15))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(timeparts.floor_days_between(F.col("a"), F.col("b"))).collect()] == [1, -1, -1, 1]
        late = spark.createDataFrame([(dt.datetime(2017, 10, 14, 21, 30),)], "t timestamp_ntz")
        assert late.select(timeparts.local_epoch_seconds(F.col("t"), "America/Sao_Paulo")).first()[0] == 1508027400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_doubles_are_written_exactly(spark):
    values = [1.2345678901234567e-05, 1e-19, 1e22, -1.5e7, 12345678.25, 0.1, -3e-4, 0.0, 1.7976931348623157e308, 1e7]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in export.as_ptbr_text(df).collect()]
    assert [float(t.replace(",", ".")) for t in texts] == values
    assert all("E" not in t and "e" not in t for t in texts) and texts[2] == "1" + "0" * 22 + ",0"


def test_reports_scan_only_the_tables_behind_them(spark):
    base = data_dir("sf0.01")
    def tables(name):
        text = plan(getattr(jobs, name)(spark, base))
        return {t for t in ("shop_orders", "customers", "order_items", "products", "order_payments", "order_reviews", "geocode_responses", "weather_responses") if f"/{t}.parquet" in text}
    assert tables("total_orders") == {"shop_orders", "customers"}
    assert tables("total_revenue") == {"shop_orders", "customers", "order_items"}
    assert tables("mom_growth") == {"shop_orders", "order_items"}
    assert tables("avg_order_temp") == {"shop_orders", "customers", "geocode_responses", "weather_responses"}


def test_equal_sums_in_another_order_tie(spark):
    rows = [("S", c, v) for c, vs in {"a": (0.1, 0.2, 0.3), "b": (0.3, 0.2, 0.1), "c": (0.5,)}.items() for v in vs]
    fact = spark.createDataFrame(rows, "region string, main_category string, order_revenue double")
    for parts in (1, 3, 7):
        assert {r.main_category for r in reports.top_category(fact.repartition(parts)).collect()} == {"a", "b"}


def test_constant_rain_has_no_correlation(spark):
    fact = spark.createDataFrame([("S", 1.7, i) for i in range(40)], "region string, rain_mm double, delivery_delay_days long")
    for parts in (1, 5):
        assert reports.rain_delay_correlation(fact.repartition(parts)).first().correlation is None


def test_geocoder_list_after_a_line_break(spark):
    body = '\n\t [{"lat": 1.5, "lon": 2.5}]'
    df = spark.createDataFrame([("x", body, dt.datetime(2020, 1, 1), 1)], "city string, body string, fetched_at timestamp_ntz, response_id long")
    assert decode.geocode_decode(df).first().lat == 1.5


def test_forecast_keeps_every_region_day(spark):
    fact = jobs.order_fact_build(spark, data_dir("sf0.01"))
    cutoff = dt.date(2018, 6, 1)
    want = fact.filter(F.col("purchase_date") >= F.lit(cutoff)).select("region", "purchase_date").distinct().count()
    got = forecast.sales_weather_forecast(fact, cutoff)
    assert got.count() == want
    assert got.filter("temp is null and predicted_orders is not null").count() == 0


def test_refresh_on_the_same_root_asks_for_nothing_cached(spark, scratch):
    base = data_dir("sf0.001")
    first = jobs.full_refresh_run(spark, base, "now", scratch).collect()
    assert jobs.full_refresh_run(spark, base, "now", scratch).collect() == first
    requested = [{r.customer_city for r in spark.read.parquet(p).collect()} for p in glob.glob(f"{scratch}/requests/geocode/*")]
    cached = {r.customer_city for r in spark.read.parquet(f"{scratch}/coord_cache").collect()}
    assert len(requested) == 2 and cached and min(requested, key=len).isdisjoint(cached)


@pytest.mark.parametrize("name,table", [("stream_geocode_cache", "geocode_responses"), ("stream_weather_cache", "weather_responses")])
def test_streams_read_files_and_folders_and_continue(spark, scratch, name, table):
    base = data_dir("sf0.001")
    spark.read.parquet(f"{base}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/in/{table}.parquet")
    job = getattr(jobs, name)
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(job(spark, base))
    assert rows(job(spark, f"{scratch}/in", f"{scratch}/run")) == whole
    assert rows(job(spark, f"{scratch}/in", f"{scratch}/run")) == whole


def test_measures_override_only_their_own_filters(spark):
    rows = [("S", "Verão", True, True, 10.0), ("S", "Verão", False, False, 20.0), ("S", "Inverno", False, False, 30.0),
            ("N", "Verão", True, False, 40.0), ("S", "Inverno", None, False, 5.0)]
    fact = spark.createDataFrame(rows, "region string, season string, is_rainy boolean, is_late boolean, order_revenue double")
    late = {r.is_late: r.late_pct for r in measures.evaluate(fact, ["late_pct"], ["is_late"]).collect()}
    assert late == {True: 100.0, False: 25.0}
    got = {(r.season, r.is_rainy): r for r in measures.evaluate(
        fact, ["total_revenue", "season_revenue", "season_share_pct", "rainy_revenue"], ["season", "is_rainy"], {"region": ["S"]}).collect()}
    assert len(got) == 4
    assert (got["Verão", True].season_revenue, got["Verão", False].rainy_revenue, got["Verão", False].season_share_pct) == (70.0, 10.0, 40.0)
    assert got["Inverno", None].total_revenue == 5.0


def test_every_dashboard_measure_has_a_value(spark):
    row = jobs.measures_by_slicer(spark, data_dir("sf0.01")).first()
    assert len(row) == 20 and all(v is not None for v in row)


def test_growth_and_running_revenue_by_group(spark):
    rows = [("S", dt.date(2017, 1, 5), 10.0), ("S", dt.date(2017, 2, 5), 15.0), (None, dt.date(2017, 1, 5), 8.0), ("S", dt.date(2018, 1, 1), 20.0)]
    fact = spark.createDataFrame(rows, "region string, purchase_date date, order_revenue double")
    month = {(r.region, r.year_month): r.mom_growth_pct for r in reports.mom_growth(fact, by=("region",)).collect()}
    assert len(month) == 72 and month["S", "2017-02"] == 50.0 and month[None, "2017-02"] == -100.0
    year = {(r.region, r.year_month): r.yoy_growth_pct for r in reports.yoy_growth(fact, by=("region",)).collect()}
    assert year["S", "2018-01"] == 100.0
    day = {(r.region, r.date): r.ytd_revenue for r in reports.ytd_revenue(fact, by=("region",)).collect()}
    assert day["S", dt.date(2017, 12, 31)] == 25.0 and day[None, dt.date(2017, 6, 1)] == 8.0
