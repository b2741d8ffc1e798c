"""Weather-driven daily sales forecast per region.

A per-region linear model of daily orders and revenue on the day's weather
(mean temperature, rain) and a weekend flag, fitted by least squares on the
days before a cutoff and applied to the days from the cutoff on, using those
days' observed weather as the expected weather.  The held-out days keep
their actual figures next to the forecast, so accuracy can be read off.

Fitting is distributed: every task adds its region-days into the normal
equations (X'X and X'y, a few dozen sums per region) and only those sums
are shuffled; each region's small system is then solved in one
``applyInPandas`` call whose input is one row.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia import session

FEATURES = ["one", "temp", "rain", "weekend"]
TARGETS = ["orders", "revenue"]
RIDGE = 1e-6


def region_days(fact: DataFrame) -> DataFrame:
    """Daily orders and revenue per region with the region's mean weather that day.

    The region's weather is the mean over its customer cities that have a
    weather reading that day, each city counted once (not once per order); it is
    NULL on a day without any reading.  The fact is read once: city-days first,
    region-days from those.
    """
    known = F.col("temp_mean_c").isNotNull()
    city_days = fact.groupBy("region", "customer_city", "purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_revenue").alias("revenue"),
        F.max("temp_mean_c").alias("temp"),
        F.max(F.when(known, F.coalesce("rain_mm", F.lit(0.0)))).alias("rain"),
    )
    return city_days.groupBy("region", "purchase_date").agg(
        F.sum("orders").cast("double").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.avg("temp").alias("temp"), F.avg("rain").alias("rain"),
    ).select(
        "region",
        F.col("purchase_date").alias("date"),
        "temp",
        "rain",
        (F.weekday("purchase_date") >= 5).cast("double").alias("weekend"),
        "orders",
        "revenue",
    )


def _normal_equations(days: DataFrame) -> DataFrame:
    x = {"one": F.lit(1.0), "temp": F.col("temp"), "rain": F.col("rain"), "weekend": F.col("weekend")}
    sums = []
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            sums.append(F.sum(x[a] * x[b]).alias(f"xx_{a}_{b}"))
        for t in TARGETS:
            sums.append(F.sum(x[a] * F.col(t)).alias(f"xy_{a}_{t}"))
    return days.groupBy("region").agg(F.count(F.lit(1)).alias("n_train"), *sums)


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    row = pdf.iloc[0]
    k = len(FEATURES)
    xtx = np.zeros((k, k))
    for i, a in enumerate(FEATURES):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{a}_{FEATURES[j]}"]
    out = {"region": [row["region"]], "n_train": [int(row["n_train"])]}
    for t in TARGETS:
        xty = np.array([row[f"xy_{a}_{t}"] for a in FEATURES])
        coef = np.linalg.solve(xtx + RIDGE * np.eye(k), xty)
        for a, c in zip(FEATURES, coef):
            out[f"{t}_{a}"] = [float(c)]
    return pd.DataFrame(out)


def _coef_schema() -> str:
    cols = ["region string", "n_train bigint"] + [f"{t}_{a} double" for t in TARGETS for a in FEATURES]
    return ", ".join(cols)


def fit(days: DataFrame) -> DataFrame:
    """Least-squares coefficients per region for orders and revenue, from the days with known weather."""
    return _normal_equations(days.filter(F.col("temp").isNotNull())).groupBy("region").applyInPandas(_solve, _coef_schema())


def predict(days: DataFrame, coefs: DataFrame) -> DataFrame:
    """Apply each region's coefficients to its days; without weather or coefficients the forecast is NULL.

    The coefficient table has one row per region, and regions are the fixed
    set of macro regions plus 'Desconhecido', so it is broadcast.
    """
    joined = days.join(F.broadcast(coefs), "region", "left")
    x = {"one": F.lit(1.0), "temp": F.col("temp"), "rain": F.col("rain"), "weekend": F.col("weekend")}
    preds = {}
    for t in TARGETS:
        expr = None
        for a in FEATURES:
            term = F.col(f"{t}_{a}") * x[a]
            expr = term if expr is None else expr + term
        preds[f"predicted_{t}"] = expr
    return joined.select(
        "region", "date", "temp", "rain", F.col("weekend").cast("boolean").alias("is_weekend"),
        preds["predicted_orders"].alias("predicted_orders"),
        preds["predicted_revenue"].alias("predicted_revenue"),
        F.col("orders").cast("long").alias("actual_orders"),
        F.col("revenue").alias("actual_revenue"),
        "n_train",
    )


def sales_weather_forecast(fact: DataFrame, cutoff: dt.date | None = None, holdout_days: int = 90) -> DataFrame:
    """Forecast daily orders and revenue per region for the days from ``cutoff`` on.

    Without a cutoff the last ``holdout_days`` days of purchases are held
    out (the cutoff is read from one aggregate value).
    """
    # The region-days are few; written once, the cutoff, the fit and the forecast all start from them.
    days = session.saved(region_days(fact), "region_days")
    if cutoff is None:
        last = days.agg(F.max("date")).first()[0]
        cutoff = last - dt.timedelta(days=holdout_days - 1) if last else dt.date(1970, 1, 1)
    train = days.filter(F.col("date") < F.lit(cutoff))
    test = days.filter(F.col("date") >= F.lit(cutoff))
    return predict(test, fit(train))
