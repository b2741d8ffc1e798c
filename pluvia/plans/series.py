"""Day series: seasonal forecasts per category, and how sure a weather effect is."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK, AHEAD = 7, 28


def _determinant(m: list[list[int]]) -> int:
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_weekly(y: np.ndarray) -> tuple[float, float, float] | None:
    """(c, a, b) of z(t) = c + a z(t-1) + b z(t-7) with z(t) = y(t) - y(t-7), by least squares over whole numbers.

    The normal equations are solved in exact arithmetic, so None says for certain that many solutions are equally good.
    """
    z = y[WEEK:] - y[:-WEEK]
    if len(z) <= WEEK:
        return None
    x = np.stack([np.ones(len(z) - WEEK, np.int64), z[WEEK - 1:-1], z[:-WEEK]])
    left, right = (x @ x.T).tolist(), (x @ z[WEEK:]).tolist()
    whole = _determinant(left)
    if whole == 0:
        return None
    replaced = lambda k: [[right[i] if j == k else left[i][j] for j in range(3)] for i in range(3)]
    return tuple(_determinant(replaced(k)) / whole for k in range(3))


def forecast_weekly(y: np.ndarray, days: int = AHEAD) -> list[float | None]:
    """The next ``days`` values by the fitted model, earlier forecasts standing in for days not yet seen."""
    model = fit_weekly(y)
    if model is None:
        return [None] * days
    c, a, b = model
    seen = y.astype(float).tolist()
    z = lambda t: seen[t] - seen[t - WEEK]
    for t in range(len(seen), len(seen) + days):
        seen.append(seen[t - WEEK] + c + a * z(t - 1) + b * z(t - WEEK))
    return [round(v, 4) for v in seen[-days:]]


def category_sales_arima(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(region, main_category, date, forecast_orders): daily orders of the 28 days after ``last``, per region and category.

    A seasonal ARIMA with a week as its season, over all days from ``first``. A task gets the counts of one series, at
    most a row per day. A series that doesn't determine the model has null forecasts.
    """
    counts = fact.where("main_category is not null").groupBy("region", "main_category", "purchase_date").agg(F.count("*").alias("orders"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros((last - first).days + 1, np.int64)
        y[[(d - first).days for d in rows.purchase_date]] = rows.orders
        dates = [last + dt.timedelta(days=k) for k in range(1, AHEAD + 1)]
        return pd.DataFrame({"region": rows.region.iloc[0], "main_category": rows.main_category.iloc[0], "date": dates,
                             "forecast_orders": pd.array(forecast_weekly(y), "Float64")})

    return counts.groupBy("region", "main_category").applyInPandas(
        forecast, "region string, main_category string, date date, forecast_orders double")


def weather_effect_interval(place_days: DataFrame, effects: DataFrame, redraws: int = 10_000, chunks: int = 20, least_days: int = 30) -> DataFrame:
    """(region, weather_category, effect_pct, low_pct, high_pct): a 95% interval for each of ``effects``.

    Each redraw takes as many of the region's dates, at random and with repetition, as it has; a date brings all places of
    the region, so days that shared their weather stay together. Draws depend on the region and the redraw's number alone, and sums are
    exact, so the order of rows doesn't matter. With under ``least_days`` dates with orders there is no interval.
    """
    per_date = place_days.groupBy("region", "date", "weather_category").agg(
        F.sum("orders").cast("double").alias("orders"), F.sum(F.col("normal").cast("decimal(28,12)")).cast("double").alias("expected"))
    per_date = per_date.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def redrawn(rows: pd.DataFrame) -> pd.DataFrame:
        region, chunk = rows.region.iloc[0], int(rows.chunk.iloc[0])
        dates = np.unique(rows.date.to_numpy())
        at = np.searchsorted(dates, rows.date.to_numpy())
        rng = np.random.default_rng([zlib.crc32(str(region).encode()), chunk])
        times = rng.multinomial(len(dates), np.full(len(dates), 1 / len(dates)), size=redraws // chunks).astype(float)

        def effects_of() -> Iterator[pd.DataFrame]:
            for category in rows.weather_category.unique():
                of = (rows.weather_category == category).to_numpy() if category is not None else rows.weather_category.isna().to_numpy()
                sums = np.zeros((2, len(dates)))
                sums[0, at[of]], sums[1, at[of]] = rows.orders[of], rows.expected[of]
                # Added up date by date in one order, not by a library that may split the sum.
                orders, expected = (np.add.reduce(times * s, axis=1) for s in sums)
                effect = np.divide(orders, expected, out=np.full(len(orders), np.nan), where=expected > 0)
                yield pd.DataFrame({"region": region, "weather_category": category, "effect": (effect[expected > 0] - 1) * 100})

        return pd.concat(effects_of())

    drawn = per_date.groupBy("region", "chunk").applyInPandas(redrawn, "region string, weather_category string, effect double")
    key = ["region", "weather_category"]
    limits = drawn.groupBy(*key).agg(F.percentile("effect", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    sold = place_days.where("orders > 0").groupBy(*key).agg(F.count_distinct("date").alias("days"))
    named = lambda df, side: df.select(*[F.col(k).alias(f"{side}_{k}") for k in key], df.columns[-1])
    match = lambda side: F.col("region").eqNullSafe(F.col(f"{side}_region")) & F.col("weather_category").eqNullSafe(F.col(f"{side}_weather_category"))
    sure = F.coalesce(F.col("days"), F.lit(0)) >= least_days
    return (
        effects.select(*key, "effect_pct").join(named(limits, "limit"), match("limit"), "left").join(named(sold, "sold"), match("sold"), "left")
        .select(*key, "effect_pct", F.when(sure, F.col("limits")[0]).alias("low_pct"), F.when(sure, F.col("limits")[1]).alias("high_pct"))
    )
