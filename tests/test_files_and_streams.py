"""Round trips of the written files, cache refresh reruns, stream restarts and approximate answers."""

from __future__ import annotations

import glob
import json
import math
import os
import zoneinfo

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from compare import diff
from conftest import data_dir
from pluvia import jobs
from pluvia.operators import decode
from pluvia.plans import export, forecast, refresh
from pluvia.sources import caches, schemas
from pluvia.sources.tables import load_sources
from pluvia.streaming import streams


def _sorted_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_csv_cell_format(spark, scratch):
    df = spark.createDataFrame([(1.5, True, "a;b", None, 12345678.25, 0.0001)],
                               "x double, b boolean, s string, n string, big double, small double")
    out = os.path.join(scratch, "t.csv")
    export.write_ptbr_csv(df, out, single_file=True)
    text = open(glob.glob(os.path.join(out, "part-*"))[0], encoding="utf-8").read()
    header, line = text.split("\n")[:2]
    assert header == "\ufeffx;b;s;n;big;small"
    assert line == '1,5;True;"a;b";;12345678,25;0,0001'


def test_star_schema_export_round_trip(spark, scratch):
    src = load_sources(spark, data_dir("sf0.001"))
    fact = jobs.order_fact_build(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "export")
    result = export.star_schema_csv_export(spark, fact, out, "2024-01-01T00:00:00")
    counts = {r.table_name: r.row_count for r in result.counts.collect()}
    assert counts["fact_orders"] == fact.count()
    assert counts["dim_date"] == 1096 and counts["dim_weather"] == 7 and counts["summary"] == 1
    back = export.read_ptbr_csv(spark, os.path.join(out, "fact_orders.csv"), fact.schema)
    assert back.columns == fact.columns
    assert diff(back.toPandas(), fact.toPandas(), rel=0.0) is None
    summary_files = glob.glob(os.path.join(out, "summary.json", "part-*"))
    record = json.loads(open(summary_files[0], encoding="utf-8").read())
    assert set(record) == {"total_orders", "total_revenue_brl", "avg_ticket_brl", "rainy_orders_pct",
                           "cities_with_weather", "date_range_start", "date_range_end", "exported_at"}
    assert src is not None


def test_coord_cache_file_round_trip_keeps_nulls_and_escapes(spark, scratch):
    # Made-up cache entries with accents, quotes, spaces and a failed lookup.
    rows = [("são paulo", -23.5, -46.6), ('vila "x"', None, None), (" lagoa ", 1.0, 2.0)]
    coords = spark.createDataFrame(rows, "city string, lat double, lon double")
    first = os.path.join(scratch, "cache1")
    caches.write_coord_cache_file(spark, coords, first)
    parsed = json.loads(open(glob.glob(os.path.join(first, "part-*"))[0], encoding="utf-8").read())
    assert parsed == {"são paulo": {"lat": -23.5, "lon": -46.6}, 'vila "x"': None, " lagoa ": {"lat": 1.0, "lon": 2.0}}
    again = caches.import_coord_cache_file(spark, first, os.path.join(scratch, "cache2"))
    assert _sorted_rows(again) == _sorted_rows(coords)
    assert caches.read_coord_cache_file(spark, os.path.join(scratch, "missing")).count() == 0


def test_refresh_rerun_asks_nothing_cached(spark, scratch):
    src = load_sources(spark, data_dir("sf0.01"))
    layout = refresh.CacheLayout(scratch)
    first = _sorted_rows(refresh.geocode_refresh(spark, src, layout))
    second = _sorted_rows(refresh.geocode_refresh(spark, src, layout))
    assert first == second
    logs = sorted(glob.glob(os.path.join(scratch, "requests", "geocode", "*")), key=os.path.getmtime)
    asked_again = {r.customer_city for r in spark.read.parquet(logs[-1]).collect()}
    assert not asked_again & {r[0] for r in first}
    expected = decode.geocode_decode(src.geocode_responses, "customer_city")
    assert set(first) <= set(_sorted_rows(expected))
    w1 = _sorted_rows(refresh.weather_refresh(spark, src, layout))
    w2 = _sorted_rows(refresh.weather_refresh(spark, src, layout))
    assert w1 == w2 and len(w1) > 0
    wlogs = sorted(glob.glob(os.path.join(scratch, "requests", "weather", "*")), key=os.path.getmtime)
    cached_cities = {r[0] for r in w1}
    assert not {r.customer_city for r in spark.read.parquet(wlogs[-1]).collect()} & cached_cities


def test_resume_after_stop_equals_one_run(spark, scratch):
    src = load_sources(spark, data_dir("sf0.01"))
    whole = refresh.CacheLayout(os.path.join(scratch, "whole"))
    coords_once = _sorted_rows(refresh.geocode_refresh(spark, src, whole))
    weather_once = _sorted_rows(refresh.weather_refresh(spark, src, whole))
    for cutoff in ["2018-11-05 08:00:10", "2018-11-06 09:00:30", "2030-01-01 00:00:00"]:
        layout = refresh.CacheLayout(os.path.join(scratch, cutoff.replace(" ", "_").replace(":", "")))
        coords = refresh.enrichment_resume(spark, src, layout, cutoff)
        assert _sorted_rows(coords) == coords_once
        assert _sorted_rows(caches.read_weather_cache(spark, layout.weather)) == weather_once


def _land_in_pieces(spark, table_path, landing, pieces=3, repeat_every=7):
    """Copy a table into several files, with repeated rows and the newest rows landing first."""
    pdf = pq.read_table(table_path).to_pandas()
    pdf = pdf.sort_values(pdf.columns[0], ascending=False, kind="stable").reset_index(drop=True)
    repeats = pdf.iloc[::repeat_every]
    os.makedirs(landing, exist_ok=True)
    chunks = np.array_split(pd.concat([pdf, repeats], ignore_index=True), pieces)
    return chunks


def _write_piece(chunk, landing, i):
    chunk.to_parquet(os.path.join(landing, f"piece-{i:03d}.parquet"), index=False)


def test_stream_order_fact_restarts_without_loss_or_repeats(spark, scratch):
    base = data_dir("sf0.01")
    src = load_sources(spark, base)
    landing = os.path.join(scratch, "landing")
    chunks = _land_in_pieces(spark, os.path.join(base, "shop_orders.parquet"), landing)
    paths = streams.StreamPaths(os.path.join(scratch, "stream"))
    children = streams.order_children(spark, src, os.path.join(scratch, "children"))
    coords, weather = streams.materialized_lookups(spark, src, scratch)
    for i, chunk in enumerate(chunks):
        _write_piece(chunk, landing, i)
        landed = streams.read_landing(spark, landing, schemas.SHOP_ORDERS, max_files_per_trigger=1)
        query = streams.start_order_fact(landed, children, src, coords, weather, paths)
        streams.run_until_caught_up(query)
    got = streams.order_fact_view(spark, paths)
    want = jobs.order_fact_build(spark, base)
    assert got.count() == want.count() == got.select("order_id").distinct().count()
    assert diff(got.toPandas(), want.toPandas()) is None


def test_stream_geocode_cache_any_arrival_order(spark, scratch):
    base = data_dir("sf0.01")
    landing = os.path.join(scratch, "landing")
    chunks = _land_in_pieces(spark, os.path.join(base, "geocode_responses.parquet"), landing, pieces=4)
    paths = streams.StreamPaths(os.path.join(scratch, "stream"))
    for i, chunk in enumerate(chunks):
        _write_piece(chunk, landing, i)
        landed = streams.read_landing(spark, landing, schemas.GEOCODE_RESPONSES)
        streams.run_until_caught_up(streams.start_geocode_cache(landed, paths))
    got = _sorted_rows(streams.geocode_cache_view(spark, paths))
    assert got == _sorted_rows(jobs.geocode_decode(spark, base))


def test_stream_city_day_revenue_counts_each_order_once(spark, scratch):
    base = data_dir("sf0.01")
    landing = os.path.join(scratch, "landing")
    chunks = _land_in_pieces(spark, os.path.join(base, "shop_orders.parquet"), landing, pieces=2)
    paths = streams.StreamPaths(os.path.join(scratch, "stream"))
    for i, chunk in enumerate(chunks):
        _write_piece(chunk, landing, i)
        landed = streams.read_landing(spark, landing, schemas.SHOP_ORDERS)
        streams.run_until_caught_up(streams.start_city_day_revenue(landed, paths))
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.city_day_revenue_view(spark, load_sources(spark, base), paths).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in
            jobs.city_day_sales_weather(spark, base).select("customer_city", "purchase_date", "orders", "revenue").collect()}
    assert got.keys() == want.keys()
    for k, (n, rev) in want.items():
        assert got[k][0] == n
        assert (rev is None and got[k][1] is None) or math.isclose(got[k][1], rev, rel_tol=1e-9)


def test_load_profile_approx_within_five_percent(spark):
    exact = jobs.load_profile(spark, data_dir("sf0.1")).first()
    approx = jobs.load_profile_approx(spark, data_dir("sf0.1")).first()
    assert approx.delivered_orders == exact.delivered_orders
    assert approx.first_purchase_date == exact.first_purchase_date
    assert abs(approx.distinct_cities - exact.distinct_cities) <= 0.05 * exact.distinct_cities


def test_delay_quantiles_within_rank_tolerance(spark):
    fact = jobs.order_fact_build(spark, data_dir("sf0.01")).select("region", "delivery_delay_days").toPandas()
    got = {r.region: r for r in jobs.delivery_delay_quantiles_approx(spark, data_dir("sf0.01")).collect()}
    for region, grp in fact.dropna().groupby("region"):
        values = np.sort(grp["delivery_delay_days"].to_numpy())
        n = len(values)
        assert got[region].n == n
        for q, v in [(0.5, got[region].p50), (0.9, got[region].p90), (0.99, got[region].p99)]:
            exact_rank = math.ceil(q * n)
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_forecast_coefficients_match_least_squares(spark):
    fact = jobs.order_fact_build(spark, data_dir("sf0.01"))
    days = forecast.region_days(fact).toPandas().dropna(subset=["temp"])
    coefs = {r.region: r for r in forecast.fit(forecast.region_days(fact)).collect()}
    for region, grp in days.groupby("region"):
        x = np.column_stack([np.ones(len(grp)), grp.temp, grp.rain, grp.weekend])
        for target in forecast.TARGETS:
            beta = np.linalg.solve(x.T @ x + forecast.RIDGE * np.eye(4), x.T @ grp[target].to_numpy())
            got = [getattr(coefs[region], f"{target}_{a}") for a in forecast.FEATURES]
            assert np.allclose(got, beta, rtol=1e-6, atol=1e-6)


def test_observation_requests_match_zoneinfo(spark):
    base = data_dir("sf0.01")
    got = jobs.observation_requests(spark, base).toPandas()
    fact = jobs.order_fact_build(spark, base).select("order_id", "customer_city", "lat").toPandas()
    orders = pd.read_parquet(os.path.join(base, "shop_orders.parquet"))
    merged = fact.merge(orders.drop_duplicates("order_id"), on="order_id").dropna(subset=["lat"])
    zone = zoneinfo.ZoneInfo("America/Sao_Paulo")
    want = {(c, int(ts.to_pydatetime().replace(tzinfo=zone, fold=0).timestamp()))
            for c, ts in zip(merged.customer_city, merged.order_purchase_timestamp)}
    assert set(zip(got.customer_city, got.start_epoch)) == want
    assert (got.end_epoch - got.start_epoch == 3600).all()


def test_geocode_requests_title_case_and_cache(spark):
    base = data_dir("sf0.01")
    got = jobs.geocode_requests(spark, base).toPandas()
    asked = set(pd.read_parquet(os.path.join(base, "geocode_responses.parquet")).city)
    assert not set(got.customer_city) & asked
    for city, query in zip(got.customer_city, got["query"]):
        assert query == city.title() + ",BR"
    capped = jobs.geocode_requests(spark, base, cap=5).toPandas()
    assert len(capped) <= 5
