"""Business reports over the order fact.

Each report is one aggregation of the fact, sometimes followed by a window
over the already aggregated rows (shares, calendar shifts, ranks).  The
windows without partition keys only ever see a handful of aggregated rows
(regions, seasons, buckets, months), never the fact itself.  Aggregations are
partial: every task pre-aggregates before the shuffle, so a hot region or
city costs one row per task, not one per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.functions import rules
from pluvia.operators import measures as M
from pluvia.plans import star

def _n() -> Column:
    return F.count(F.lit(1))


def _revenue() -> Column:
    return F.sum("order_revenue")


def _share(value: str, kept: list[str] | None = None) -> Column:
    return M.share_of_total(value, kept or [])


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# --- measures per region ----------------------------------------------------


def measure_by_region(fact: DataFrame, name: str) -> DataFrame:
    return M.by_region(fact, name)


def rain_revenue_lift(fact: DataFrame) -> DataFrame:
    """Revenue on rainy versus non-rainy purchase days and the lift, per region."""
    return M.evaluate(fact, ["rainy_revenue", "dry_revenue", "rain_lift_pct"], ["region"])


def revenue_per_order_kpi(fact: DataFrame) -> DataFrame:
    return M.by_region(fact, "revenue_per_order_kpi").withColumnRenamed("revenue_per_order_kpi", "revenue_per_order")


def revenue_target_attainment(fact: DataFrame, factor: float = 1.15) -> DataFrame:
    """Revenue against a target ``factor`` times above it, per region."""
    agg = fact.groupBy("region").agg(_revenue().alias("revenue"))
    target = F.col("revenue") * F.lit(float(factor))
    return agg.select(
        "region", "revenue", target.alias("revenue_target"), M.pct(F.col("revenue"), target).alias("attainment_pct")
    )


SLICER_MEASURES = [
    "total_revenue", "total_orders", "avg_ticket", "avg_review", "avg_delay", "rainy_revenue", "dry_revenue",
    "rain_lift_pct", "avg_order_temp", "extreme_heat_orders", "season_revenue", "season_share_pct",
    "rainy_electronics_revenue", "category_mean_rain", "late_pct", "rainy_avg_delay", "satisfaction_score",
    "revenue_per_order_kpi",
]


def measures_by_slicer(fact: DataFrame, by: tuple[str, ...] = ("season", "is_rainy"),
                       slicers: dict[str, list] | None = None) -> DataFrame:
    """The dashboard's measures for any group keys under any slicers, by default the south and southeast."""
    slicers = {"region": ["Sudeste", "Sul"]} if slicers is None else slicers
    return M.evaluate(fact, SLICER_MEASURES, list(by), slicers).withColumnRenamed("revenue_per_order_kpi", "revenue_per_order")


def place_days(sales: DataFrame, days: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Every day of every place of the sales, with its weather_category, orders and the place's normal orders.

    ``sales`` holds the orders per region, customer_city and purchase_date; ``days`` the weather_category of every
    customer_city and date. Days from ``first`` to ``last`` count whether anything was sold or not. The normal day
    is the place's mean over its days of that month, so a region's normal orders add up to its orders.
    """
    place = ["region", "customer_city"]
    open_days = days.where(F.col("date").between(F.lit(first), F.lit(last))).select("customer_city", "date", "weather_category")
    sold = sales.select(*place, F.col("purchase_date").alias("date"), "orders")
    return (
        sales.select(*place).distinct().join(open_days, "customer_city")
        .join(sold, [*place, "date"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
        .withColumn("normal", F.avg("orders").over(Window.partitionBy(*place, F.trunc("date", "month"))))
    )


def weather_demand_effect(per_day: DataFrame) -> DataFrame:
    """Orders under each kind of weather against the same city's normal day in that month, per region of ``place_days``.

    Normal orders are added up as decimals, so the sum doesn't depend on the order of the rows.
    """
    normal = F.sum(F.col("normal").cast("decimal(28,12)")).cast("double")
    expected = F.col("expected_orders")
    return per_day.groupBy("region", "weather_category").agg(
        _n().alias("place_days"), F.sum("orders").alias("orders"), normal.alias("expected_orders"),
    ).withColumn("effect_pct", F.when(expected > 0, (F.col("orders") / expected - 1) * 100))


def category_rain_lift(fact: DataFrame) -> DataFrame:
    """Revenue on rainy versus non-rainy purchase days and the lift, per product macro group."""
    grouped = fact.withColumn("category_group", rules.category_group(F.col("main_category")))
    return M.evaluate(grouped, ["rainy_revenue", "dry_revenue", "rain_lift_pct"], ["category_group"])


def category_mean_rain(fact: DataFrame) -> DataFrame:
    """Mean over categories of each category's mean rain, per region.

    Each category (NULL counting as one) weighs the same, however many
    orders it has; categories without any rain value are skipped.
    """
    per_cat = fact.groupBy("region", "main_category").agg(F.avg("rain_mm").alias("m"))
    return per_cat.groupBy("region").agg(F.avg("m").alias("category_mean_rain"))


def top_category(fact: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Top main category by revenue in each group of ``by``, every tie kept.

    Money is added up as a decimal: sums of doubles depend on their order, which would part equal totals.
    """
    money = F.sum(F.col("order_revenue").cast("decimal(28,6)")).alias("revenue")
    per_cat = fact.groupBy(*by, "main_category").agg(money)
    return M.top_n_with_ties(per_cat, list(by), "revenue", 1).select(*by, "main_category", F.col("revenue").cast("double").alias("revenue"))


# --- share and mix reports --------------------------------------------------


def season_revenue_share(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("season").agg(_revenue().alias("season_revenue"))
    return agg.select("season", "season_revenue", _share("season_revenue").alias("season_share_pct"))


def region_revenue_share(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("region").agg(_revenue().alias("revenue"))
    return agg.select("region", "revenue", _share("revenue").alias("share_pct"))


def dry_season_share(fact: DataFrame, dry_seasons: tuple[str, ...] = ("Outono", "Inverno")) -> DataFrame:
    """Revenue share of the drier seasons ('seca') against the wetter ones ('chuvosa')."""
    period = F.when(F.col("season").isin(*dry_seasons), "seca").otherwise("chuvosa")
    agg = fact.groupBy(period.alias("period")).agg(_n().alias("orders"), _revenue().alias("revenue"))
    return agg.select("period", "orders", "revenue", _share("revenue").alias("share_pct"))


def payment_type_share(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("payment_type").agg(_n().alias("orders"), _revenue().alias("revenue"))
    return agg.select(
        "payment_type", "orders", _share("orders").alias("orders_pct"), "revenue", _share("revenue").alias("revenue_pct")
    )


def season_by_category(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("season", "main_category").agg(_n().alias("orders"), _revenue().alias("revenue"))
    return agg.select("season", "main_category", "orders", "revenue",
                      _share("revenue", ["main_category"]).alias("share_pct"))


def category_group_weather_mix(fact: DataFrame) -> DataFrame:
    grouped = fact.withColumn("category_group", rules.category_group(F.col("main_category")))
    agg = grouped.groupBy("category_group", "weather_category").agg(_n().alias("orders"), _revenue().alias("revenue"))
    return agg.select("category_group", "weather_category", "orders", "revenue",
                      _share("revenue", ["category_group"]).alias("share_pct"))


def _sales(keys: list[Column | str], fact: DataFrame) -> DataFrame:
    return fact.groupBy(*keys).agg(_n().alias("orders"), _revenue().alias("revenue"), F.avg("ticket_medio").alias("avg_ticket"))


def weather_sales_by_region(fact: DataFrame, by_category: bool = False) -> DataFrame:
    """Flagship: orders, revenue and mean ticket by region and weather category."""
    keys = ["region", "weather_category"] + (["main_category"] if by_category else [])
    return _sales(keys, fact)


def temp_band_by_region(fact: DataFrame) -> DataFrame:
    return _sales(["region", "temp_band"], fact)


def rain_vs_dry_sales(fact: DataFrame) -> DataFrame:
    """Orders, revenue and ticket on rainy, dry and unknown-weather days.

    Orders without weather form their own 'unknown' bucket rather than
    counting as dry.
    """
    bucket = (
        F.when(F.col("weather_category").isNull(), "unknown").when(F.col("is_rainy"), "rainy").otherwise("dry")
    )
    agg = _sales([bucket.alias("bucket")], fact)
    return agg.select("bucket", "orders", "revenue", "avg_ticket", _share("orders").alias("orders_pct"))


def late_rate_by_weather(fact: DataFrame) -> DataFrame:
    return fact.groupBy("weather_category").agg(
        _n().alias("orders"),
        M.pct(M.count_if(F.col("is_late")), _n()).alias("late_pct"),
        F.avg("delivery_delay_days").alias("avg_delay"),
    )


def kpi_overview(fact: DataFrame) -> DataFrame:
    """Headline figures in one row, unrounded."""
    return fact.agg(
        _revenue().alias("total_revenue"),
        F.avg("ticket_medio").alias("avg_ticket"),
        _n().alias("total_orders"),
        M.pct(M.count_if(F.col("is_rainy")), _n()).alias("rainy_orders_pct"),
        F.avg("review_score").alias("avg_review"),
        M.pct(M.count_if(F.col("is_late")), _n()).alias("late_pct"),
    )


def dashboard_measure_grid(fact: DataFrame) -> DataFrame:
    """Core measures precomputed on the dashboard's slicing grain.

    Rows of the grid add up to the fact's order and revenue totals, so any
    coarser slice of the dashboard can be answered from the grid.
    """
    keyed = fact.withColumns(
        {
            "category_group": rules.category_group(F.col("main_category")),
            "year_month": F.date_format("purchase_date", "yyyy-MM"),
        }
    )
    return keyed.groupBy("region", "weather_category", "category_group", "year_month").agg(
        _n().alias("orders"),
        _revenue().alias("revenue"),
        F.avg("ticket_medio").alias("avg_ticket"),
        M.pct(M.count_if(F.col("is_late")), _n()).alias("late_pct"),
        F.avg("review_score").alias("avg_review"),
    )


# --- coverage and profile ---------------------------------------------------


def geocode_coverage(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count("lat").alias("orders_with_coords"), _n().alias("total_orders"))


def weather_coverage(fact: DataFrame) -> DataFrame:
    return fact.agg((F.avg(F.col("temp_mean_c").isNotNull().cast("double")) * 100.0).alias("weather_pct"))


# --- calendar series --------------------------------------------------------


def _month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    return months.select(
        F.date_format("m", "yyyy-MM").alias("year_month"),
        (F.year("m") * 12 + F.month("m")).alias("month_index"),
    )


def _on_calendar(fact: DataFrame, calendar: DataFrame, period: Column, name: str, by: tuple[str, ...]) -> DataFrame:
    """Revenue for every period of ``calendar`` in every group of ``by``; the calendar has a fixed size."""
    sums = fact.groupBy(*by, period.alias(name)).agg(_revenue().alias("revenue"))
    if by:
        calendar = fact.select(*by).distinct().join(F.broadcast(calendar))
    return M.join_on_keys(calendar, sums, [*by, name])


def _growth(fact: DataFrame, start: dt.date, end: dt.date, months: int, names: tuple[str, str], by: tuple[str, ...]) -> DataFrame:
    calendar = _month_spine(fact.sparkSession, start, end)
    series = _on_calendar(fact, calendar, F.date_format("purchase_date", "yyyy-MM"), "year_month", by)
    before, growth = names
    out = series.withColumn(before, M.calendar_shift("revenue", "month_index", months, by))
    change = M.pct(F.coalesce(F.col("revenue"), F.lit(0.0)) - F.col(before), F.col(before))
    return out.select(*by, "year_month", "revenue", before, change.alias(growth))


def mom_growth(fact: DataFrame, start: dt.date = star.DEFAULT_START, end: dt.date = star.DEFAULT_END,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Month-over-month revenue growth over every calendar month of the range, in each group of ``by``."""
    return _growth(fact, start, end, 1, ("prev_revenue", "mom_growth_pct"), by)


def yoy_growth(fact: DataFrame, start: dt.date = star.DEFAULT_START, end: dt.date = star.DEFAULT_END,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue growth of each calendar month against the same month a year earlier, in each group of ``by``."""
    return _growth(fact, start, end, 12, ("prev_year_revenue", "yoy_growth_pct"), by)


def ytd_revenue(fact: DataFrame, start: dt.date = star.DEFAULT_START, end: dt.date = star.DEFAULT_END,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Year-to-date running revenue for every day of the calendar, in each group of ``by``."""
    days = star.dim_date(fact.sparkSession, start, end).select("date", "year")
    series = _on_calendar(fact, days, F.col("purchase_date"), "date", by)
    return series.select(*by, "date", M.running_ytd("revenue", "year", "date", by).alias("ytd_revenue"))


def growth(fact: DataFrame, start: dt.date, end: dt.date, by: list[str] | None = None, slicers: dict[str, list] | None = None) -> DataFrame:
    """Monthly growth, yearly growth and year-to-date revenue of each group, for the months from ``start`` to ``end``.

    ``by`` and ``slicers`` (allowed values) may name any columns of the fact; a null key is a group. The dates only choose the
    months shown: each still compares with the months before it, which may lie outside. Every month's revenue is sent to
    the months that use it, so a group costs a few rows per month and no window or self-join.
    """
    by = by or []
    rows = M.sliced(fact, slicers or {})
    month_of = lambda d: F.year(d) * 12 + F.month(d) - 1
    sums = rows.groupBy(*by, month_of("purchase_date").alias("_month")).agg(_revenue().alias("_sum"))
    shown = F.when(F.col("_to") == F.col("_month"), F.col("_sum"))
    year_end = F.col("_month") + 11 - F.col("_month") % 12
    used_by = F.array_distinct(F.concat(F.sequence(F.col("_month"), year_end), F.array(F.col("_month") + 1, F.col("_month") + 12)))
    same_year = F.floor(F.col("_to") / 12) == F.floor(F.col("_month") / 12)
    series = sums.withColumn("_to", F.explode(used_by)).groupBy(*by, "_to").agg(
        F.max(shown).alias("revenue"),
        F.max(F.when(F.col("_to") == F.col("_month") + 1, F.col("_sum"))).alias("prev_revenue"),
        F.max(F.when(F.col("_to") == F.col("_month") + 12, F.col("_sum"))).alias("prev_year_revenue"),
        F.sum(F.when(same_year, F.col("_sum"))).alias("ytd_revenue"))
    # The calendar has a fixed size, whatever the data.
    calendar = _month_spine(fact.sparkSession, start, end).select("year_month", (F.col("month_index") - 1).alias("_to"))
    groups = rows.select(*by).distinct() if by else rows.agg(F.count("*").alias("_n")).where("_n > 0").drop("_n")
    out = M.join_on_keys(groups.join(F.broadcast(calendar)), series, [*by, "_to"])
    change = lambda before: M.pct(F.coalesce(F.col("revenue"), F.lit(0.0)) - F.col(before), F.col(before))
    return out.select(
        *by, "year_month", "revenue", "prev_revenue", change("prev_revenue").alias("mom_growth_pct"),
        "prev_year_revenue", change("prev_year_revenue").alias("yoy_growth_pct"), "ytd_revenue")


# --- rain-effect analysis ---------------------------------------------------


def city_day_sales_weather(fact: DataFrame) -> DataFrame:
    """Daily sales per customer city with that day's weather.

    Every order of one city and day carries the same weather, so ``max``
    reads it without a join back to the weather table.
    """
    return fact.groupBy("customer_city", "purchase_date").agg(
        _n().alias("orders"),
        _revenue().alias("revenue"),
        F.max("temp_mean_c").alias("temp_mean_c"),
        F.max("rain_mm").alias("rain_mm"),
        F.max("weather_category").alias("weather_category"),
    )


def _pearson(x: str, y: str, n: Column) -> Column:
    """Pearson coefficient over rows where both are present; NULL if n < 2 or a side is constant.

    Written as covariance over the product of standard deviations with a safe
    division, because ``corr`` raises under ANSI mode for a constant input.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    # Merged partial deviations of a constant can come out slightly above zero.
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when((n >= 2) & varies, _nan_to_null(r))


def rain_delay_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of purchase-day rain and delivery delay, per region.

    Only rows where both values are present are pairs; Spark's ``corr``
    skips a row when either input is NULL.
    """
    pairs = fact.select(
        "region",
        F.col("rain_mm").alias("x"),
        F.col("delivery_delay_days").cast("double").alias("y"),
    )
    n_pairs = M.count_if(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.groupBy("region").agg(
        n_pairs.alias("n_pairs"), _pearson("x", "y", n_pairs).alias("correlation")
    )


def transit_rain_by_region(transit: DataFrame, regions: DataFrame) -> DataFrame:
    """Pearson correlation of delivery delay and mean daily rain while under way, per region.

    ``transit`` has the rain of every order, ``regions`` (order_id, region) its region. Orders without measured rain or
    without a delay are no pairs.
    """
    mean = F.try_divide(F.col("rain_mm"), F.col("weather_days")).alias("x")
    pairs = transit.join(regions, "order_id").select("region", mean, F.col("delivery_delay_days").cast("double").alias("y"))
    n_pairs = M.count_if(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pairs.groupBy("region").agg(n_pairs.alias("n_pairs"), _pearson("x", "y", n_pairs).alias("correlation"))


def rain_revenue_correlation_by_category(fact: DataFrame) -> DataFrame:
    """Correlation of daily rain and daily category revenue over city-days, per category."""
    days = (
        fact.filter(F.col("rain_mm").isNotNull())
        .groupBy("main_category", "customer_city", "purchase_date")
        .agg(F.max("rain_mm").alias("x"), F.coalesce(_revenue(), F.lit(0.0)).alias("y"))
    )
    return days.groupBy("main_category").agg(
        _n().alias("n_days"), _pearson("x", "y", _n()).alias("correlation")
    )


def delivery_delay_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per region.

    ``percentile_approx`` keeps a bounded quantile sketch per task and merges
    sketches, so a region holding most orders never needs its delays sorted
    in one place.  With ``accuracy`` a the rank error is at most n / a.
    """
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    agg = fact.filter(F.col("delivery_delay_days").isNotNull()).groupBy("region").agg(
        _n().alias("n"), q.alias("q")
    )
    return agg.select(
        "region", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
