"""Edge cases of the classifiers, time arithmetic, roll-ups and decoders on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvia.functions import rules, timeparts
from pluvia.operators import decode, measures, rollups
from pluvia.plans import reports, star


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_weather_category_thresholds(spark):
    rows = [(10.0, 35.0), (1.0, 35.0), (0.9, 30.0), (0.0, 24.0), (0.0, 15.0), (0.0, 16.0), (None, None),
            (float("nan"), 31.0)]
    got = _values(spark, rows, "rain double, temp double", rules.weather_category(F.col("rain"), F.col("temp")))
    assert got == ["Chuva intensa", "Chuva leve", "Calor extremo", "Quente", "Frio", "Agradável", "Agradável",
                   "Calor extremo"]


def test_temp_band_edges(spark):
    rows = [(-11.0,), (-10.0,), (10.0,), (18.0,), (24.0,), (30.0,), (50.0,), (None,)]
    got = _values(spark, rows, "t double", rules.temp_band(F.col("t")))
    assert got == [None, "Muito frio", "Frio", "Agradável", "Quente", "Muito quente", None, None]


def test_is_rainy_and_ticket(spark):
    assert _values(spark, [(0.9,), (1.0,), (None,)], "r double", rules.is_rainy(F.col("r"))) == [False, True, False]
    got = _values(spark, [(100.0, 4), (100.0, 0), (None, None)], "rev double, n long",
                  rules.ticket_medio(F.col("rev"), F.col("n")))
    assert got == [25.0, 100.0, None]


def test_period_season_region(spark):
    hours = _values(spark, [(5,), (6,), (12,), (18,), (22,), (23,), (None,)], "h int", rules.period_of_day(F.col("h")))
    assert hours == ["Madrugada", "Manhã", "Tarde", "Noite", "Noite", "Madrugada", "Madrugada"]
    seasons = _values(spark, [(12,), (2,), (3,), (6,), (9,), (None,)], "m int", rules.season(F.col("m")))
    assert seasons == ["Verão", "Verão", "Outono", "Inverno", "Primavera", "Primavera"]
    regions = _values(spark, [("SP",), ("sp",), ("XX",), (None,), ("DF",)], "s string", rules.region(F.col("s")))
    assert regions == ["Sudeste", "Desconhecido", "Desconhecido", "Desconhecido", "Centro-Oeste"]


def test_heat_index_defaults(spark):
    got = _values(spark, [(None,)], "t double", rules.heat_index(F.col("t")))
    assert round(got[0], 4) == 27.2534


def test_category_group_substrings(spark):
    rows = [("home_construction",), ("party_supplies",), ("market_place",), ("unknown",), (None,), ("Electronics",)]
    got = _values(spark, rows, "c string", rules.category_group(F.col("c")))
    assert got == ["Casa e Decoração", "Livros e Cultura", "Alimentos", "Outros", "Outros", "Eletrônicos"]


def test_wmo_description_unknown_code(spark):
    got = _values(spark, [(0,), (96,), (None,), (99,)], "c int", rules.weather_desc(F.col("c")))
    assert got == ["Céu limpo", "Desconhecido", "Desconhecido", "Tempestade com granizo"]


def test_title_case_after_non_letters(spark):
    rows = [("santa barbara d'oeste",), ("são joão del-rei",), ("  vila  nova ",)]
    got = _values(spark, rows, "c string", rules.title_case(F.col("c")))
    assert got == ["Santa Barbara D'Oeste", "São João Del-Rei", "  Vila  Nova "]


def test_delay_days_floor(spark):
    est = dt.datetime(2018, 5, 10)
    offsets = [-25, -1, 14, 25]
    rows = [(est + dt.timedelta(hours=h), est) for h in offsets] + [(None, est)]
    got = _values(spark, rows, "d timestamp_ntz, e timestamp_ntz",
                  timeparts.floor_days_between(F.col("d"), F.col("e")))
    assert got == [-2, -1, 0, 1, None]


def test_local_epoch_seconds_with_daylight_saving(spark):
    # 2017-10-15 00:30 does not exist in Sao Paulo (clocks jumped to 01:00); the offset before (-03) applies.
    rows = [(dt.datetime(2017, 3, 1, 12, 0, 0),), (dt.datetime(2017, 10, 15, 0, 30, 0),),
            (dt.datetime(2018, 2, 17, 23, 30, 0),)]
    got = _values(spark, rows, "t timestamp_ntz", timeparts.local_epoch_seconds(F.col("t"), "America/Sao_Paulo"))
    utc = dt.timezone.utc
    assert got[0] == int(dt.datetime(2017, 3, 1, 15, 0, tzinfo=utc).timestamp())
    assert got[1] == int(dt.datetime(2017, 10, 15, 3, 30, tzinfo=utc).timestamp())
    # 23:30 on 2018-02-17 happened twice; the earlier reading is at -02.
    assert got[2] == int(dt.datetime(2018, 2, 18, 1, 30, tzinfo=utc).timestamp())


def test_weekend_and_day_name(spark):
    rows = [(dt.datetime(2018, 1, 6, 10),), (dt.datetime(2018, 1, 8, 10),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(timeparts.is_weekend(F.col("t")), timeparts.day_name(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, "Saturday"), (False, "Monday"), (False, None)]


def test_payment_mode_ties_and_nulls(spark):
    rows = [("a", 1, "voucher", 1, 10.0), ("a", 2, "boleto", 3, 5.0), ("b", 1, None, 1, 7.0),
            ("c", 1, "credit_card", 2, 1.0), ("c", 2, "credit_card", 1, 1.0), ("c", 3, "boleto", 1, 1.0)]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_type string, "
                                     "payment_installments long, payment_value double")
    got = {r.order_id: tuple(r)[1:] for r in rollups.payments_per_order(df).collect()}
    assert got == {"a": (15.0, 3, "boleto"), "b": (7.0, 1, None), "c": (3.0, 2, "credit_card")}


def test_main_category_per_order(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p_null"), ("o1", 2, "p_null"), ("o1", 3, "p_toys"), ("o2", 1, "p_null"),
         ("o3", 1, "p_toys"), ("o3", 2, "p_home")],
        "order_id string, order_item_id long, product_id string")
    products = spark.createDataFrame([("p_null", None), ("p_toys", "brinquedos"), ("p_home", "casa")],
                                     "product_id string, product_category_name string")
    names = spark.createDataFrame([("brinquedos", "toys"), ("casa", "home")],
                                  "product_category_name string, product_category_name_english string")
    got = {r.order_id: r.main_category for r in rollups.main_category_per_order(items, products, names).collect()}
    assert got == {"o1": "toys", "o2": "unknown", "o3": "home"}


def test_revenue_per_order_null_prices(spark):
    items = spark.createDataFrame([("o1", 1, None, 2.0), ("o2", 1, 10.0, None), ("o2", 2, 5.0, 1.0)],
                                  "order_id string, order_item_id long, price double, freight_value double")
    got = {r.order_id: tuple(r)[1:] for r in rollups.revenue_per_order(items).collect()}
    assert got == {"o1": (0.0, 2.0, 1), "o2": (15.0, 1.0, 2)}


def test_geocode_decode_failures(spark):
    t0 = dt.datetime(2018, 11, 1)
    # Made-up landed responses: an empty list, an error object, an HTML page, truncated JSON, a success.
    rows = [
        (1, "a", 200, "[]", t0),
        (2, "b", 401, '{"cod":401, "message": "Invalid API key."}', t0),
        (3, "c", 502, "<html><body>Bad Gateway</body></html>", t0),
        (4, "d", 200, '[{"name": "D", "lat": -1.5', t0),
        (5, "e", 200, '[{"lat": -2.5, "lon": -40.25}, {"lat": 1.0, "lon": 1.0}]', t0),
        (6, "a", 200, '[{"lat": 9.0, "lon": 9.0}]', t0 + dt.timedelta(days=1)),
        (7, "f", 200, '[{"lat": 3.0, "lon": 4.0}]', t0),
        (8, "f", 200, "[]", t0),
    ]
    df = spark.createDataFrame(rows, "response_id long, city string, status_code int, body string, "
                                     "fetched_at timestamp_ntz")
    got = {r.city: (r.lat, r.lon) for r in decode.geocode_decode(df).collect()}
    assert got == {"a": (None, None), "b": (None, None), "c": (None, None), "d": (None, None),
                   "e": (-2.5, -40.25), "f": (3.0, 4.0)}


def test_daily_decode_skips_unusable(spark):
    t0 = dt.datetime(2018, 11, 1)
    body = ('{"daily": {"time": ["2018-01-01", "2018-01-02"], "temperature_2m_max": [30.0, null],'
            ' "temperature_2m_min": [20.0, 19.0], "temperature_2m_mean": [25.0, null],'
            ' "precipitation_sum": [0.0, 12.5], "windspeed_10m_max": [10.0, 11.0], "weathercode": [0, 96]}}')
    rows = [
        (1, "x", 429, '{"error": true, "reason": "limit"}', t0),
        (2, "x", 200, "{}", t0 + dt.timedelta(hours=1)),
        (3, "x", 200, body, t0 + dt.timedelta(hours=2)),
        (4, "x", 200, body.replace("25.0", "99.0"), t0 + dt.timedelta(hours=3)),
        (5, "y", 400, '{"error": true}', t0),
    ]
    df = spark.createDataFrame(rows, "response_id long, city string, status_code int, body string, "
                                     "fetched_at timestamp_ntz")
    got = decode.weather_day_classes(decode.daily_weather_decode(df)).orderBy("date").collect()
    assert [(r.city, r.date, r.temp_mean_c, r.rain_mm, r.weather_desc, r.weather_category) for r in got] == [
        ("x", dt.date(2018, 1, 1), 25.0, 0.0, "Céu limpo", "Quente"),
        ("x", dt.date(2018, 1, 2), None, 12.5, "Desconhecido", "Chuva intensa"),
    ]


def test_observation_fallback_outcomes(spark):
    t0 = dt.datetime(2018, 11, 8)
    hist_ok = ('{"cod": "200", "list": [{"main": {"temp": 20.0, "humidity": 50}, "wind": {"speed": 2.25},'
               ' "weather": [{"main": "Rain", "description": "chuva"}], "rain": {"1h": 0.5}}]}')
    hist_empty = '{"cod": "200", "list": []}'
    current = ('{"main": {"temp": 25.0}, "wind": {"speed": 1.0},'
               ' "weather": [{"main": "Clear", "description": "céu limpo"}], "cod": 200}')
    # Made-up observation responses covering the three outcomes.
    rows = [
        (1, "a", 0.0, 0.0, 100, "history", 200, hist_ok, t0),
        (2, "b", 0.0, 0.0, 100, "history", 200, hist_empty, t0),
        (3, "b", 0.0, 0.0, 100, "current", 200, current, t0 + dt.timedelta(seconds=1)),
        (4, "c", 0.0, 0.0, 100, "history", 401, '{"cod":401}', t0),
        (5, "c", 0.0, 0.0, 100, "current", 429, '{"cod":429}', t0),
    ]
    df = spark.createDataFrame(rows, "response_id long, city string, latitude double, longitude double, "
                                     "obs_epoch long, endpoint string, status_code int, body string, "
                                     "fetched_at timestamp_ntz")
    got = {r.city: r for r in decode.observation_fallback(df).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].source, got["a"].rain_mm, got["a"].wind_kmh, got["a"].humidity) == (
        "openweather_history", 0.5, 8.1, 50.0)
    assert (got["b"].source, got["b"].rain_mm, got["b"].humidity, got["b"].weather_desc) == (
        "openweather_current", 0.0, None, "céu limpo")


def test_calendar_shift_handles_gap_months(spark):
    fact = spark.createDataFrame(
        [(dt.date(2017, 1, 10), 100.0), (dt.date(2017, 3, 5), 150.0)], "purchase_date date, order_revenue double")
    got = {r.year_month: r for r in reports.mom_growth(fact).collect()}
    assert len(got) == 36
    assert (got["2017-01"].mom_growth_pct, got["2017-02"].mom_growth_pct, got["2017-03"].mom_growth_pct) == (
        0.0, -100.0, 0.0)
    assert got["2017-03"].prev_revenue is None


def test_top_category_keeps_ties(spark):
    fact = spark.createDataFrame(
        [("Sul", "a", 10.0), ("Sul", "b", 10.0), ("Sul", "c", 5.0), ("Norte", None, None)],
        "region string, main_category string, order_revenue double")
    got = sorted(tuple(r) for r in reports.top_category(fact).collect())
    assert got == [("Sul", "a", 10.0), ("Sul", "b", 10.0)]


def test_dim_date_default_range(spark):
    dates = star.dim_date(spark)
    assert dates.count() == 1096
    first = dates.orderBy("date").first()
    assert (first.year, first.week, first.month_name, first.day_of_week) == (2016, 53, "January", "Friday")


def test_context_replacing_measure_ignores_its_own_slicer(spark):
    fact = spark.createDataFrame(
        [("Sul", True, 10.0), ("Sul", False, 5.0), ("Norte", True, 1.0)],
        "region string, is_rainy boolean, order_revenue double")
    by_rain = {r.is_rainy: r for r in measures.evaluate(fact, ["total_revenue", "rainy_revenue"], ["is_rainy"]).collect()}
    # rainy_revenue fixes is_rainy itself, so it is the same on both rows.
    assert by_rain[True].rainy_revenue == by_rain[False].rainy_revenue == 11.0
    assert (by_rain[True].total_revenue, by_rain[False].total_revenue) == (11.0, 5.0)
    sliced = measures.evaluate(fact, ["total_revenue", "rainy_revenue"], [], {"is_rainy": [False]}).first()
    assert (sliced.total_revenue, sliced.rainy_revenue) == (5.0, 11.0)
    grid = measures.evaluate(fact, ["total_revenue", "rainy_revenue"], ["region", "is_rainy"])
    got = sorted((r.region, r.is_rainy, r.total_revenue, r.rainy_revenue) for r in grid.collect())
    assert got == [("Norte", True, 1.0, 1.0), ("Sul", False, 5.0, 10.0), ("Sul", True, 10.0, 10.0)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [(f"o{i % 13}", i % 3, None if i % 17 == 0 else "boleto" if i % 2 else "voucher", i, float(i))
            for i in range(200)]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential long, payment_type string, "
                                     "payment_installments long, payment_value double").repartition(partitions)
    got = sorted(tuple(r) for r in rollups.payments_per_order(df).collect())
    base = sorted(tuple(r) for r in rollups.payments_per_order(df.coalesce(1)).collect())
    assert got == base
