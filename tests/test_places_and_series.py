"""Coordinates by state, nearest cities, running rain, weekly forecasts and redrawn weather effects against plain versions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pluvia import jobs
from pluvia.functions.rules import STATE_NAMES
from pluvia.plans import fact as fact_plans
from pluvia.plans import places, reports, series
from pluvia.sources.tables import load_sources


def plain_candidates(body):
    try:
        found = json.loads(body)
    except ValueError:
        return []
    return found if isinstance(found, list) else []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coordinates_by_state_equal_plain_search(spark, scratch, scale):
    base = data_dir(scale)
    orders, customers, responses = (pd.read_parquet(f"{base}/{t}.parquet") for t in ("shop_orders", "customers", "geocode_responses"))
    placed = orders[orders.order_status == "delivered"].merge(customers, on="customer_id").dropna(subset=["customer_city"])
    responses = responses.drop_duplicates("response_id").sort_values(["fetched_at", "response_id"])
    want = set()
    for city, state in set(zip(placed.customer_city, placed.customer_state)):
        own = responses[responses.city == city]
        fits = [c for b in own.body for c in plain_candidates(b)
                if c.get("lat") is not None and c.get("lon") is not None and c.get("state") == STATE_NAMES.get((state or "").upper(), "none")]
        at = (fits[0]["lat"], fits[0]["lon"]) if fits else (None, None)
        want.add((city, state, *at, len(own)))
    got = jobs.geocode_by_state(spark, base, scratch).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    asked = spark.read.parquet(glob.glob(f"{scratch}/requests/geocode_by_state/*")[0]).collect()
    assert {(r.customer_city, r.customer_state) for r in asked} == {w[:2] for w in want if w[2] is None}


def test_the_fact_takes_coordinates_by_state(spark):
    # Made-up places: one name in two states.
    orders = spark.createDataFrame([("x", "SP"), ("x", "RJ"), ("x", "AC")], "customer_city string, customer_state string")
    coords = spark.createDataFrame([("x", "SP", 1.0, 2.0), ("x", "RJ", 3.0, 4.0)], "customer_city string, customer_state string, lat double, lon double")
    got = {r.customer_state: r.lat for r in fact_plans.with_coordinates(orders, coords).collect()}
    assert got == {"SP": 1.0, "RJ": 3.0, "AC": None}
    base = data_dir("sf0.001")
    src = load_sources(spark, base)
    by_state = places.geocode_by_state(src)
    fact = fact_plans.order_fact_build(src, coords=by_state)
    assert fact.count() == jobs.order_fact_build(spark, base).count()


def test_nearest_point_on_the_whole_globe(spark):
    r = random.Random(6)
    point = lambda: (r.choice([r.uniform(-90, 90), r.uniform(-2, 2), 90.0, -90.0]), r.choice([r.uniform(-180, 180), 180.0, -180.0, 179.9]))
    day = dt.date(2020, 1, 1)
    lenders = [(f"l{i}", day, *point()) for i in range(60)] + [("twin", day, 5.0, 5.0), ("also", day, 5.0, 5.0)]
    wanted = [(f"w{i}", day, *point()) for i in range(150)] + [("twin", day, 5.0, 5.0), ("none", day, 5.0, 5.0), ("late", dt.date(2021, 1, 1), 0.0, 0.0)]

    def km(a, b):
        (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
        chord = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))

    got = {x.customer_city: x for x in places.nearest_lender(
        spark.createDataFrame(wanted, "customer_city string, date date, lat double, lon double"),
        spark.createDataFrame(lenders, "city string, date date, lat double, lon double")).collect()}
    assert len(got) == len(wanted) - 1 and "late" not in got
    assert got["twin"].lender.city == "twin" and got["none"].lender.city == "also"
    for name, _, *at in wanted[:-1]:
        assert got[name].km == pytest.approx(min(km(at, lender[2:]) for lender in lenders), abs=1e-6)


def test_nearest_city_compares_few_lenders_in_dense_regions(spark, monkeypatch):
    r = random.Random(7)
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    # Made-up places: a dense region, thirty names at one spot, and one place far away.
    spots = [(f"l{i:03}", r.uniform(-20, -19), r.uniform(-45, -44)) for i in range(400)] + [(f"s{i:02}", -19.5, -44.5) for i in range(30)] + [("far", 10.0, 20.0)]
    lenders = [(city, day, lat, lon) for city, lat, lon in spots for day in days[:2] if day == days[0] or lon > -44.2]  # on the second day most of the region has none
    wanted = [(f"w{i}", day, lat, lon) for i, (lat, lon) in enumerate([(r.uniform(-20, -19), r.uniform(-45, -44)) for _ in range(100)] + [(-19.5, -44.5)]) for day in days]
    wanted += [("s20", days[0], -19.5, -44.5), ("l001", days[0], -19.5, -44.5)]
    compared, best = [], places._best
    monkeypatch.setattr(places, "_best", lambda pairs: compared.append(pairs.count()) or best(pairs))
    search = lambda rows: {(x.customer_city, x.date): x for x in places.nearest_lender(
        spark.createDataFrame(rows, "customer_city string, date date, lat double, lon double"),
        spark.createDataFrame(lenders, "city string, date date, lat double, lon double")).collect()}
    first_day = [w for w in wanted if w[1] == days[0]]
    assert len(search(first_day)) == len(first_day) and sum(compared) <= 9 * len(first_day)
    got = search(wanted)
    assert len(got) == len([w for w in wanted if w[1] != days[2]])
    km = lambda a, b: 2 * 6371 * math.asin(math.sqrt(math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2))
    for (city, day), x in got.items():
        near = min((round(km((x.lat, x.lon), at), 9), name != city, name) for name, on, *at in lenders if on == day)
        assert (x.lender.city, x.km) == (near[2], pytest.approx(near[0], abs=1e-6))


def test_rain_under_way_over_gaps(spark):
    d = lambda n: dt.date(2020, 1, n)
    rain = {1: 0.1, 2: 0.2, 3: None, 6: 5.5, 7: 1.0}
    weather = spark.createDataFrame([("a", d(k), v) for k, v in rain.items()], "customer_city string, date date, rain_mm double")
    spans = [(s, e) for s in range(1, 11) for e in range(max(1, s - 1), 11)]
    rows = [(f"{s}-{e}", "a", d(s), dt.datetime(2020, 1, e, 13), 1.0, 0) for s, e in spans] + [("lost", "a", d(1), None, 1.0, 0), ("nowhere", "a", d(1), dt.datetime(2020, 1, 9), None, 0)]
    orders = spark.createDataFrame(rows, "order_id string, customer_city string, purchase_date date, order_delivered_customer_date timestamp_ntz, lat double, delivery_delay_days long")
    got = {r.order_id: r for r in places.transit_rain(orders, weather).collect()}
    for s, e in spans:
        days = [rain[k] for k in range(s, e + 1) if rain.get(k) is not None]
        r = got[f"{s}-{e}"]
        assert (r.transit_days, r.weather_days, r.rainy_days) == (max(0, e - s + 1), len(days), sum(v >= 1 for v in days))
        assert r.rain_mm == (pytest.approx(sum(days)) if days else None)
    assert (got["lost"].transit_days, got["lost"].rain_mm, got["nowhere"].transit_days, got["nowhere"].weather_days) == (0, None, 9, 0)


def test_transit_rain_report(spark):
    got = {r.region: r for r in jobs.transit_rain_by_region(spark, data_dir("sf0.01")).collect()}
    rows = jobs.transit_rain(spark, data_dir("sf0.01")).toPandas().merge(jobs.order_fact_build(spark, data_dir("sf0.01")).select("order_id", "region").toPandas())
    rows = rows.dropna(subset=["rain_mm", "delivery_delay_days"])
    for region, part in rows.groupby("region"):
        assert got[region].n_pairs == len(part)
        if len(part) > 2:
            assert got[region].correlation == pytest.approx(np.corrcoef(part.rain_mm / part.weather_days, part.delivery_delay_days.astype(float))[0, 1])


def test_city_names_with_odd_texts(spark):
    # Made-up spellings: accents, spaces, one letter apart, an empty name, other scripts.
    names = [("SP", "são paulo", 5), ("sp", "Sao  Paulo ", 1), ("SP", "sao paolo", 1), ("SP", "sao pauloo", 5), ("RJ", "sao paulo", 9), ("SP", "", 1), ("SP", " x", 1), ("SP", "서울", 1), ("SP", "서욱", 2), ("SP", None, 3)]
    df = spark.createDataFrame([(s, c) for s, c, n in names for _ in range(n)], "customer_state string, customer_city string")
    got = {(r.customer_city, r.likely_city): r.edits for r in places.city_spelling_suspects(df).collect()}
    assert got == {("Sao  Paulo ", "são paulo"): 0, ("sao paolo", "são paulo"): 1, ("são paulo", "sao pauloo"): 1, ("Sao  Paulo ", "sao pauloo"): 1,
                   ("sao paolo", "Sao  Paulo "): 1, (" x", ""): 1, ("서울", "서욱"): 1}


def test_weekly_forecast_equals_least_squares(spark):
    base = data_dir("sf0.01")
    fact = jobs.order_fact_build(spark, base).select("region", "main_category", "purchase_date").toPandas()
    first, last = fact.purchase_date.min(), fact.purchase_date.max()
    got = {k: g.sort_values("date") for k, g in jobs.category_sales_arima(spark, base).toPandas().groupby(["region", "main_category"])}
    groups = fact.dropna().groupby(["region", "main_category"])
    assert len(got) == len(groups)
    solved = 0
    for key, rows in groups:
        y = np.zeros((last - first).days + 1)
        np.add.at(y, [(d - first).days for d in rows.purchase_date], 1)
        z = y[7:] - y[:-7]
        x = np.column_stack([np.ones(len(z) - 7), z[6:-1], z[:-7]])
        assert list(got[key].date) == [last + dt.timedelta(days=k) for k in range(1, 29)]
        if np.linalg.matrix_rank(x) < 3:
            assert got[key].forecast_orders.isna().all()
            continue
        solved += 1
        c, a, b = np.linalg.lstsq(x, z[7:], rcond=None)[0]
        for _ in range(28):
            y = np.append(y, y[-7] + c + a * (y[-1] - y[-8]) + b * (y[-7] - y[-14]))
        assert np.allclose(got[key].forecast_orders.astype(float), y[-28:], atol=1e-4)
    assert solved > 20
    assert series.forecast_weekly(np.zeros(100, np.int64)) == [None] * 28 and series.forecast_weekly(np.ones(9, np.int64)) == [None] * 28


def test_effect_intervals_from_redrawn_dates(spark):
    rng = np.random.default_rng(5)
    dates = [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(120)]
    # Made-up sales: two places share their weather; rain costs orders, and snow is too rare to judge.
    kinds = ["snow" if k < 5 else rng.choice(["rain", "sun"]) for k in range(120)]
    rows = [("S", p, d, k, int(rng.poisson(3 if k == "rain" else 5)), 4.0 + 0.1 * i) for i, p in enumerate("ab") for d, k in zip(dates, kinds)]
    days = spark.createDataFrame(rows, "region string, customer_city string, date date, weather_category string, orders long, normal double")
    run = lambda df: {r.weather_category: r for r in series.weather_effect_interval(df, reports.weather_demand_effect(df)).collect()}
    got = run(days)
    assert got["snow"].low_pct is None and got["snow"].effect_pct is not None
    assert {k: tuple(v) for k, v in run(days.repartition(7).orderBy(F.rand(1))).items()} == {k: tuple(v) for k, v in got.items()}
    table = pd.DataFrame(rows, columns=["region", "place", "date", "kind", "orders", "normal"]).groupby(["kind", "date"])[["orders", "normal"]].sum()
    for kind in ("rain", "sun"):
        sums = table.loc[kind].reindex(dates).fillna(0).to_numpy()
        draws = np.random.default_rng(1).integers(0, 120, (40_000, 120))
        o, e = sums[draws].sum(axis=1).T
        effects = np.sort((o / e - 1) * 100)
        rank = lambda v: np.searchsorted(effects, v) / len(effects)
        assert 0.018 < rank(got[kind].low_pct) < 0.032 and 0.968 < rank(got[kind].high_pct) < 0.982


def test_intervals_hold_the_published_effects(spark):
    want = {(r.region, r.weather_category): r.effect_pct for r in jobs.weather_demand_effect(spark, data_dir("sf0.01")).collect()}
    got = jobs.weather_effect_interval(spark, data_dir("sf0.01")).collect()
    assert {(r.region, r.weather_category) for r in got} == set(want) and any(r.low_pct is not None for r in got)
    for r in got:
        assert r.effect_pct == pytest.approx(want[r.region, r.weather_category])
        assert r.low_pct is None or r.low_pct <= r.effect_pct <= r.high_pct
