"""Requests for missing days only, against a plain day-by-day calculation."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from conftest import data_dir
from pluvia import jobs
from pluvia.plans import weather_ranges
from pluvia.sources import caches

DAY = dt.timedelta(days=1)


def plain_runs(spark, base, run_dates):
    """(requests, cache) with a set of cached days per city, one day at a time."""
    coords = {r.city for r in jobs.geocode_decode(spark, base).collect() if r.lat is not None}
    have: dict = {}
    for r in jobs.daily_weather_decode(spark, base).collect():
        have.setdefault(r.city, {})[r.date] = have.get(r.city, {}).get(r.date, 0) + 1
    orders = [(r.purchase_date, r.customer_city) for r in jobs.order_fact_build(spark, base).select("purchase_date", "customer_city").collect()]
    requests, cache = [], set()
    for run in run_dates:
        seen = [o for o in orders if o[0] <= run]
        if not seen:
            continue
        first, last = min(o[0] for o in seen), max(o[0] for o in seen)
        for city in {c for _, c in seen} & coords:
            day = first
            while day <= last:
                start = day
                while day <= last and (city, day) not in cache:
                    day += DAY
                if day > start:
                    requests.append((run, city, str(start), str(day - DAY)))
                day += DAY
        added = []
        for run_, city, start, end in [r for r in requests if r[0] == run]:
            days = [d for d in have.get(city, {}) if d and start <= str(d) <= end]
            added.append(((run_, city, start, end), sum(have[city][d] for d in days)))
            cache |= {(city, d) for d in days}
        requests = [r for r in requests if r[0] != run] + [(*r, n) for r, n in added]
    return sorted(requests), cache


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_missing_days_are_asked_for(spark, scratch, scale):
    base = data_dir(scale)
    runs = [dt.date(2016, 1, 1), dt.date(2017, 6, 30), dt.date(2018, 3, 31), dt.date(2018, 10, 31)]
    got = jobs.weather_range_refresh(spark, base, runs, scratch).collect()
    want, cache = plain_runs(spark, base, runs)
    assert want and sorted(map(tuple, got)) == want
    assert {(r.customer_city, r.date) for r in caches.read_weather_cache(spark, f"{scratch}/weather_cache").collect()} == cache
    assert len(glob.glob(f"{scratch}/requests/weather_range/*")) == len(runs)
    again = jobs.weather_range_refresh(spark, base, runs[-1:], scratch).collect()
    assert {r.days_added for r in again} <= {0}, "cached days are not asked for again"


def test_the_final_cache_equals_a_single_refresh(spark, scratch):
    base = data_dir("sf0.001")
    jobs.weather_range_refresh(spark, base, root=scratch)
    bounds = jobs.purchase_date_bounds(spark, base).first()
    rows = lambda df: sorted(map(str, df.collect()))
    once = jobs.weather_refresh(spark, base)
    assert rows(caches.read_weather_cache(spark, f"{scratch}/weather_cache")) == rows(once.where(once.date.between(*bounds)))


def test_stretches_around_cached_days(spark):
    d = lambda n: dt.date(2020, 1, n)
    cached = spark.createDataFrame([("a", d(1)), ("a", d(4)), ("a", d(4)), ("a", d(5)), ("a", d(20)), ("b", None)], "customer_city string, date date")
    cities = spark.createDataFrame([("a",), ("b",), ("b",)], "customer_city string")
    bounds = spark.createDataFrame([(d(1), d(7))], "first_date date, last_date date")
    got = weather_ranges.missing_stretches(cities, cached, bounds).collect()
    assert sorted(map(tuple, got)) == [("a", d(2), d(3)), ("a", d(6), d(7)), ("b", d(1), d(7))]


def test_added_days_need_no_file_for_each_city(spark, scratch):
    path = f"{scratch}/weather_cache"
    names = caches.schemas.WEATHER_CACHE.fieldNames()
    row = lambda city, day, rain: tuple({"customer_city": city, "date": dt.date(2020, 1, day), "rain_mm": rain}.get(c) for c in names)
    days = lambda rows: spark.createDataFrame(rows, caches.schemas.WEATHER_CACHE)
    caches.append_weather_cache(spark, path, days([row("c0", 1, 0.5)]))
    for day in (1, 2):
        caches.append_weather_days(spark, path, days([row(f"c{i}", d, 2.0) for i in range(60) for d in range(1, day + 1)]))
    got = {(r.customer_city, r.date.day): r.rain_mm for r in caches.read_weather_cache(spark, path).collect()}
    assert got == {(f"c{i}", d): 0.5 if (i, d) == (0, 1) else 2.0 for i in range(60) for d in (1, 2)}, "cached days are never replaced"
    assert caches.read_weather_cache(spark, path).count() == 120
    assert len(glob.glob(f"{scratch}/**/*.parquet", recursive=True)) < 20
