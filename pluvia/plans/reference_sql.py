"""Independent DuckDB SQL stating what the queries return.

Each statement reads the raw tables as views named after them.  The tests
run these statements with DuckDB and compare the results with the Spark jobs;
they are written from the definitions, not derived from the Spark code.
Queries whose answer is approximate, time-dependent or written to files have
no statement here.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return "".join(line for line in fh if not line.lstrip().startswith("--"))


def fact_sql() -> str:
    """The enriched order fact."""
    return _read("fact_orders.sql")


# Category macro group of main_category by keyword, first group wins.
CATEGORY_GROUP_SQL = """CASE
    WHEN lower(main_category) SIMILAR TO '.*(electronics|computer|tablet|telephony).*' THEN 'Eletrônicos'
    WHEN lower(main_category) SIMILAR TO '.*(furniture|home|bed|bath|kitchen).*' THEN 'Casa e Decoração'
    WHEN lower(main_category) SIMILAR TO '.*(fashion|shoes|watches|sport).*' THEN 'Moda e Esporte'
    WHEN lower(main_category) SIMILAR TO '.*(health|beauty|perfumery|baby).*' THEN 'Saúde e Beleza'
    WHEN lower(main_category) SIMILAR TO '.*(food|drinks|market).*' THEN 'Alimentos'
    WHEN lower(main_category) SIMILAR TO '.*(auto|construction|tools).*' THEN 'Auto e Ferramentas'
    WHEN lower(main_category) SIMILAR TO '.*(books|music|dvds|art).*' THEN 'Livros e Cultura'
    ELSE 'Outros' END"""


def _pct(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0.0) * 100.0"


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
            f"AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 THEN corr({x}, {y}) END")


_MONTHS = """(SELECT strftime(m, '%Y-%m') AS year_month, year(m) * 12 + month(m) AS month_index
    FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m))"""

_MONTHLY = f"""monthly AS (
    SELECT s.year_month, s.month_index, r.revenue FROM {_MONTHS} s
    LEFT JOIN (SELECT strftime(purchase_date, '%Y-%m') AS year_month, sum(order_revenue) AS revenue
               FROM fact GROUP BY 1) r ON s.year_month = r.year_month)"""

# Per-query statements over the fact (a CTE named ``fact``).
OVER_FACT: dict[str, str] = {
    "order_fact_build": "SELECT * FROM fact",
    "order_rollup": """SELECT order_id, customer_id, customer_city, customer_state, order_revenue, order_freight,
        items_count, main_category, total_payment, installments, payment_type, review_score FROM fact""",
    "order_features": """SELECT order_id, purchase_date, purchase_year, purchase_month, purchase_dow, purchase_hour,
        is_weekend, delivery_delay_days, is_late, season, period_of_day, region, ticket_medio FROM fact""",
    "purchase_date_bounds": "SELECT min(purchase_date) AS first_date, max(purchase_date) AS last_date FROM fact",
    "load_profile": """SELECT CAST(count(*) AS BIGINT) AS delivered_orders, min(purchase_date) AS first_purchase_date,
        max(purchase_date) AS last_purchase_date, CAST(count(DISTINCT customer_city) AS BIGINT) AS distinct_cities
        FROM fact""",
    "geocode_coverage": """SELECT CAST(count(lat) AS BIGINT) AS orders_with_coords,
        CAST(count(*) AS BIGINT) AS total_orders FROM fact""",
    "weather_coverage": """SELECT avg(CASE WHEN temp_mean_c IS NOT NULL THEN 1.0 ELSE 0.0 END) * 100.0 AS weather_pct
        FROM fact""",
    "total_revenue": "SELECT region, sum(order_revenue) AS total_revenue FROM fact GROUP BY region",
    "avg_ticket": "SELECT region, avg(ticket_medio) AS avg_ticket FROM fact GROUP BY region",
    "total_orders": "SELECT region, CAST(count(*) AS BIGINT) AS total_orders FROM fact GROUP BY region",
    "avg_review": "SELECT region, avg(review_score) AS avg_review FROM fact GROUP BY region",
    "avg_delay": "SELECT region, avg(delivery_delay_days) AS avg_delay FROM fact GROUP BY region",
    "rain_revenue_lift": f"""SELECT region, rainy_revenue, dry_revenue,
        {_pct('coalesce(rainy_revenue, 0) - dry_revenue', 'dry_revenue')} AS rain_lift_pct
        FROM (SELECT region, sum(CASE WHEN is_rainy THEN order_revenue END) AS rainy_revenue,
                     sum(CASE WHEN NOT is_rainy THEN order_revenue END) AS dry_revenue
              FROM fact GROUP BY region)""",
    "avg_order_temp": "SELECT region, avg(temp_mean_c) AS avg_order_temp FROM fact GROUP BY region",
    "extreme_heat_orders": """SELECT region,
        CAST(count(*) FILTER (WHERE temp_band = 'Muito quente') AS BIGINT) AS extreme_heat_orders
        FROM fact GROUP BY region""",
    "season_revenue_share": f"""SELECT season, season_revenue,
        {_pct('season_revenue', 'sum(season_revenue) OVER ()')} AS season_share_pct
        FROM (SELECT season, sum(order_revenue) AS season_revenue FROM fact GROUP BY season)""",
    "mom_growth": f"""WITH {_MONTHLY}
        SELECT a.year_month, a.revenue, b.revenue AS prev_revenue,
               {_pct('coalesce(a.revenue, 0) - b.revenue', 'b.revenue')} AS mom_growth_pct
        FROM monthly a LEFT JOIN monthly b ON b.month_index = a.month_index - 1""",
    "yoy_growth": f"""WITH {_MONTHLY}
        SELECT a.year_month, a.revenue, b.revenue AS prev_year_revenue,
               {_pct('coalesce(a.revenue, 0) - b.revenue', 'b.revenue')} AS yoy_growth_pct
        FROM monthly a LEFT JOIN monthly b ON b.month_index = a.month_index - 12""",
    "growth_by_slicer": f"""WITH cards AS (SELECT region, purchase_date AS d, order_revenue AS v FROM fact WHERE payment_type = 'credit_card'),
        shown AS (SELECT region, CAST(m AS DATE) AS m FROM (SELECT DISTINCT region FROM cards), range(DATE '2018-01-01', DATE '2019-01-01', INTERVAL 1 MONTH) t(m)),
        sums AS (SELECT s.region, s.m,
                sum(v) FILTER (WHERE date_trunc('month', d) = s.m) AS revenue,
                sum(v) FILTER (WHERE date_trunc('month', d) = s.m - INTERVAL 1 MONTH) AS prev_revenue,
                sum(v) FILTER (WHERE date_trunc('month', d) = s.m - INTERVAL 1 YEAR) AS prev_year_revenue,
                sum(v) FILTER (WHERE year(d) = year(s.m) AND d < s.m + INTERVAL 1 MONTH) AS ytd_revenue
            FROM shown s LEFT JOIN cards c ON c.region IS NOT DISTINCT FROM s.region GROUP BY s.region, s.m)
        SELECT region, strftime(m, '%Y-%m') AS year_month, revenue, prev_revenue,
               {_pct('coalesce(revenue, 0) - prev_revenue', 'prev_revenue')} AS mom_growth_pct, prev_year_revenue,
               {_pct('coalesce(revenue, 0) - prev_year_revenue', 'prev_year_revenue')} AS yoy_growth_pct, ytd_revenue
        FROM sums""",
    "top_category": """WITH c AS (SELECT region, main_category, sum(order_revenue) AS revenue
                                 FROM fact GROUP BY region, main_category)
        SELECT region, main_category, revenue FROM c
        WHERE revenue IS NOT NULL
          AND revenue = (SELECT max(revenue) FROM c c2 WHERE c2.region = c.region)""",
    "rainy_electronics_revenue": """SELECT region,
        sum(CASE WHEN main_category = 'electronics' AND is_rainy THEN order_revenue END) AS rainy_electronics_revenue
        FROM fact GROUP BY region""",
    "category_mean_rain": """SELECT region, avg(m) AS category_mean_rain
        FROM (SELECT region, main_category, avg(rain_mm) AS m FROM fact GROUP BY region, main_category)
        GROUP BY region""",
    "late_pct": f"SELECT region, {_pct('count(*) FILTER (WHERE is_late)', 'count(*)')} AS late_pct FROM fact GROUP BY region",
    "rainy_avg_delay": """SELECT region, avg(CASE WHEN is_rainy THEN delivery_delay_days END) AS rainy_avg_delay
        FROM fact GROUP BY region""",
    "satisfaction_score": """SELECT region, avg(CASE WHEN review_score > 0 THEN review_score END) AS satisfaction_score
        FROM fact GROUP BY region""",
    "ytd_revenue": """SELECT d AS date,
            sum(r.revenue) OVER (PARTITION BY year(d) ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS ytd_revenue
        FROM (SELECT CAST(d AS DATE) AS d FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)) s
        LEFT JOIN (SELECT purchase_date, sum(order_revenue) AS revenue FROM fact GROUP BY purchase_date) r
          ON r.purchase_date = s.d""",
    "revenue_target_attainment": f"""SELECT region, revenue, revenue * 1.15 AS revenue_target,
        {_pct('revenue', 'revenue * 1.15')} AS attainment_pct
        FROM (SELECT region, sum(order_revenue) AS revenue FROM fact GROUP BY region)""",
    "revenue_per_order_kpi": """SELECT region,
        coalesce(sum(order_revenue) / count(*), 0.0) AS revenue_per_order FROM fact GROUP BY region""",
    "weather_sales_by_region": """SELECT region, weather_category, CAST(count(*) AS BIGINT) AS orders,
        sum(order_revenue) AS revenue, avg(ticket_medio) AS avg_ticket FROM fact GROUP BY region, weather_category""",
    "rain_vs_dry_sales": f"""SELECT bucket, orders, revenue, avg_ticket, {_pct('orders', 'sum(orders) OVER ()')} AS orders_pct
        FROM (SELECT CASE WHEN weather_category IS NULL THEN 'unknown' WHEN is_rainy THEN 'rainy' ELSE 'dry' END
                     AS bucket, CAST(count(*) AS BIGINT) AS orders, sum(order_revenue) AS revenue,
                     avg(ticket_medio) AS avg_ticket
              FROM fact GROUP BY 1)""",
    "temp_band_by_region": """SELECT region, temp_band, CAST(count(*) AS BIGINT) AS orders,
        sum(order_revenue) AS revenue, avg(ticket_medio) AS avg_ticket FROM fact GROUP BY region, temp_band""",
    "season_by_category": f"""SELECT season, main_category, orders, revenue,
        {_pct('revenue', 'sum(revenue) OVER (PARTITION BY main_category)')} AS share_pct
        FROM (SELECT season, main_category, CAST(count(*) AS BIGINT) AS orders, sum(order_revenue) AS revenue
              FROM fact GROUP BY season, main_category)""",
    "late_rate_by_weather": f"""SELECT weather_category, CAST(count(*) AS BIGINT) AS orders,
        {_pct('count(*) FILTER (WHERE is_late)', 'count(*)')} AS late_pct,
        avg(delivery_delay_days) AS avg_delay FROM fact GROUP BY weather_category""",
    "region_revenue_share": f"""SELECT region, revenue, {_pct('revenue', 'sum(revenue) OVER ()')} AS share_pct
        FROM (SELECT region, sum(order_revenue) AS revenue FROM fact GROUP BY region)""",
    "dry_season_share": f"""SELECT period, orders, revenue, {_pct('revenue', 'sum(revenue) OVER ()')} AS share_pct
        FROM (SELECT CASE WHEN season IN ('Outono', 'Inverno') THEN 'seca' ELSE 'chuvosa' END AS period,
                     CAST(count(*) AS BIGINT) AS orders, sum(order_revenue) AS revenue FROM fact GROUP BY 1)""",
    "payment_type_share": f"""SELECT payment_type, orders, {_pct('orders', 'sum(orders) OVER ()')} AS orders_pct,
        revenue, {_pct('revenue', 'sum(revenue) OVER ()')} AS revenue_pct
        FROM (SELECT payment_type, CAST(count(*) AS BIGINT) AS orders, sum(order_revenue) AS revenue
              FROM fact GROUP BY payment_type)""",
    "kpi_overview": f"""SELECT sum(order_revenue) AS total_revenue, avg(ticket_medio) AS avg_ticket,
        CAST(count(*) AS BIGINT) AS total_orders,
        {_pct('count(*) FILTER (WHERE is_rainy)', 'count(*)')} AS rainy_orders_pct,
        avg(review_score) AS avg_review, {_pct('count(*) FILTER (WHERE is_late)', 'count(*)')} AS late_pct
        FROM fact""",
    "dashboard_measure_grid": f"""SELECT region, weather_category, {CATEGORY_GROUP_SQL} AS category_group,
        strftime(purchase_date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS orders,
        sum(order_revenue) AS revenue, avg(ticket_medio) AS avg_ticket,
        {_pct('count(*) FILTER (WHERE is_late)', 'count(*)')} AS late_pct, avg(review_score) AS avg_review
        FROM fact GROUP BY 1, 2, 3, 4""",
    "city_day_sales_weather": """SELECT customer_city, purchase_date, CAST(count(*) AS BIGINT) AS orders,
        sum(order_revenue) AS revenue, max(temp_mean_c) AS temp_mean_c, max(rain_mm) AS rain_mm,
        max(weather_category) AS weather_category FROM fact GROUP BY customer_city, purchase_date""",
    "rain_delay_correlation": f"""SELECT region, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT)
            AS n_pairs, {_corr('x', 'y')} AS correlation
        FROM (SELECT region,
                     CASE WHEN delivery_delay_days IS NOT NULL THEN rain_mm END AS x,
                     CASE WHEN rain_mm IS NOT NULL THEN CAST(delivery_delay_days AS DOUBLE) END AS y
              FROM fact) GROUP BY region""",
    "rain_revenue_correlation_by_category": f"""SELECT main_category, CAST(count(*) AS BIGINT) AS n_days,
            {_corr('x', 'y')} AS correlation
        FROM (SELECT main_category, customer_city, purchase_date, max(rain_mm) AS x,
                     coalesce(sum(order_revenue), 0.0) AS y
              FROM fact WHERE rain_mm IS NOT NULL GROUP BY 1, 2, 3)
        GROUP BY main_category""",
    "category_group_weather_mix": f"""SELECT category_group, weather_category, orders, revenue,
        {_pct('revenue', 'sum(revenue) OVER (PARTITION BY category_group)')} AS share_pct
        FROM (SELECT {CATEGORY_GROUP_SQL} AS category_group, weather_category, CAST(count(*) AS BIGINT) AS orders,
                     sum(order_revenue) AS revenue FROM fact GROUP BY 1, 2)""",
    "dim_geography": """SELECT customer_city, customer_state, min(region) AS region, min(lat) AS lat, min(lon) AS lon
        FROM fact GROUP BY customer_city, customer_state""",
    "dim_category": f"""SELECT main_category, {CATEGORY_GROUP_SQL} AS category_group
        FROM (SELECT DISTINCT main_category FROM fact WHERE main_category IS NOT NULL)""",
    "star_wide_join": f"""SELECT f.order_id, d.month_name, d.quarter, d.week, d.year_month, g.region AS geo_region,
            c.category_group, w.is_precipitation, w.comfort_score, w.online_shopping_tendency
        FROM fact f
        LEFT JOIN (SELECT CAST(d AS DATE) AS date, strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER)
                          AS quarter, CAST(weekofyear(d) AS INTEGER) AS week, strftime(d, '%Y-%m') AS year_month
                   FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) t(d)) d
          ON f.purchase_date = d.date
        LEFT JOIN (SELECT customer_city, customer_state, min(region) AS region FROM fact GROUP BY 1, 2) g
          ON f.customer_city IS NOT DISTINCT FROM g.customer_city
         AND f.customer_state IS NOT DISTINCT FROM g.customer_state
        LEFT JOIN (SELECT main_category, {CATEGORY_GROUP_SQL} AS category_group
                   FROM (SELECT DISTINCT main_category FROM fact WHERE main_category IS NOT NULL)) c
          ON f.main_category = c.main_category
        LEFT JOIN (VALUES ('Céu limpo', false, 5, 'Neutra'), ('Agradável', false, 4, 'Neutra'),
                          ('Chuva leve', true, 3, 'Alta'), ('Chuva intensa', true, 2, 'Alta'),
                          ('Quente', false, 3, 'Neutra'), ('Calor extremo', false, 2, 'Alta'),
                          ('Frio', false, 3, 'Alta'))
                  w(weather_category, is_precipitation, comfort_score, online_shopping_tendency)
          ON f.weather_category = w.weather_category""",
}

# Statements over the raw tables only.
OVER_TABLES: dict[str, str] = {
    "payments_per_order": """WITH ranked AS (
            SELECT order_id, payment_type,
                   row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) AS rn
            FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type)
        SELECT p.order_id, p.total_payment, p.installments, r.payment_type
        FROM (SELECT order_id, sum(payment_value) AS total_payment, max(payment_installments) AS installments
              FROM order_payments GROUP BY order_id) p
        LEFT JOIN (SELECT order_id, payment_type FROM ranked WHERE rn = 1) r ON p.order_id = r.order_id""",
    "reviews_per_order": """SELECT order_id, avg(review_score) AS review_score, CAST(count(*) AS BIGINT) AS review_rows
        FROM order_reviews GROUP BY order_id""",
    "revenue_per_order": """SELECT order_id, coalesce(sum(price), 0.0) AS order_revenue,
        coalesce(sum(freight_value), 0.0) AS order_freight, CAST(count(order_item_id) AS BIGINT) AS items_count
        FROM order_items GROUP BY order_id""",
    "main_category_per_order": """WITH lines AS (
            SELECT i.order_id, t.product_category_name_english AS cat FROM order_items i
            LEFT JOIN products p ON i.product_id = p.product_id
            LEFT JOIN category_names t ON p.product_category_name = t.product_category_name),
        ranked AS (
            SELECT order_id, cat, row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, cat) AS rn
            FROM lines WHERE cat IS NOT NULL GROUP BY order_id, cat)
        SELECT o.order_id, coalesce(r.cat, 'unknown') AS main_category
        FROM (SELECT DISTINCT order_id FROM order_items) o
        LEFT JOIN (SELECT order_id, cat FROM ranked WHERE rn = 1) r ON o.order_id = r.order_id""",
    "city_spelling_suspects": """WITH texts AS (SELECT upper(customer_state) AS s, customer_city AS c, count(*) AS n,
                trim(regexp_replace(strip_accents(lower(customer_city)), '\\s+', ' ', 'g')) AS f
            FROM customers WHERE customer_city IS NOT NULL GROUP BY ALL)
        SELECT a.s AS customer_state, a.c AS customer_city, b.c AS likely_city, CAST(levenshtein(a.f, b.f) AS INTEGER) AS edits,
            a.n AS customers, b.n AS likely_customers
        FROM texts a JOIN texts b ON a.s = b.s AND a.c <> b.c AND (b.n > a.n OR (b.n = a.n AND b.c < a.c))
        WHERE abs(length(a.f) - length(b.f)) <= 1 AND levenshtein(a.f, b.f) <= 1""",
    "geocode_decode": """SELECT city,
            CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[0].lat') AS DOUBLE) END AS lat,
            CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[0].lon') AS DOUBLE) END AS lon
        FROM (SELECT city, CASE WHEN json_valid(body) THEN body END AS body,
                     row_number() OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS rn
              FROM geocode_responses) WHERE rn = 1""",
}


# Over the fact and the classified weather days.
WEATHER_DEMAND_EFFECT = """
    places AS (SELECT DISTINCT region, customer_city FROM fact WHERE customer_city IS NOT NULL),
    sold AS (SELECT region, customer_city, purchase_date, count(*) AS n FROM fact GROUP BY ALL),
    place_days AS (
        SELECT p.region, p.customer_city, w.date, w.weather_category, coalesce(s.n, 0) AS n
        FROM places p JOIN weather w ON w.city = p.customer_city
        LEFT JOIN sold s ON s.region = p.region AND s.customer_city = p.customer_city AND s.purchase_date = w.date
        WHERE w.date >= (SELECT min(purchase_date) FROM fact) AND w.date <= (SELECT max(purchase_date) FROM fact)),
    months AS (SELECT region, customer_city, year(date) AS y, month(date) AS m, avg(n) AS normal FROM place_days GROUP BY ALL)
    SELECT d.region, d.weather_category, count(*) AS place_days, CAST(sum(d.n) AS BIGINT) AS orders,
           sum(m.normal) AS expected_orders,
           CASE WHEN sum(m.normal) > 0 THEN (sum(d.n) / sum(m.normal) - 1) * 100 END AS effect_pct
    FROM place_days d JOIN months m ON m.region = d.region AND m.customer_city = d.customer_city
        AND m.y = year(d.date) AND m.m = month(d.date)
    GROUP BY d.region, d.weather_category"""


_KM = """2 * 6371 * asin(sqrt(least(1, power(sin(radians(l.lat - f.lat) / 2), 2)
    + cos(radians(f.lat)) * cos(radians(l.lat)) * power(sin(radians(l.lon - f.lon) / 2), 2))))"""
NEAREST_CITY_WEATHER = f"""
    lenders AS (SELECT w.*, c.lat, c.lon FROM weather w JOIN coordinates c USING (city) WHERE c.lat IS NOT NULL AND w.temp_mean_c IS NOT NULL),
    ranked AS (SELECT f.order_id, l.city, {_KM} AS km, l.temp_mean_c, l.rain_mm, l.weather_category,
            row_number() OVER (PARTITION BY f.order_id ORDER BY {_KM}, l.city <> f.customer_city, l.city) AS rn
        FROM fact f JOIN lenders l ON l.date = f.purchase_date WHERE f.lat IS NOT NULL)
    SELECT f.order_id, r.city AS weather_city, round(r.km, 1) AS distance_km, r.temp_mean_c, r.rain_mm, r.weather_category
    FROM fact f LEFT JOIN ranked r ON r.order_id = f.order_id AND r.rn = 1"""

TRANSIT_RAIN = """
    ends AS (SELECT order_id, any_value(CAST(order_delivered_customer_date AS DATE)) AS e FROM shop_orders WHERE order_status = 'delivered' GROUP BY order_id)
    SELECT f.order_id, CAST(coalesce(greatest(any_value(e) - any_value(purchase_date) + 1, 0), 0) AS BIGINT) AS transit_days,
        count(w.rain_mm) AS weather_days, count(*) FILTER (WHERE w.rain_mm >= 1) AS rainy_days, sum(w.rain_mm) AS rain_mm,
        any_value(delivery_delay_days) AS delivery_delay_days
    FROM fact f JOIN ends USING (order_id)
    LEFT JOIN weather w ON w.city = f.customer_city AND f.lat IS NOT NULL AND w.date BETWEEN f.purchase_date AND ends.e
    GROUP BY f.order_id"""


def _weather_days_sql() -> str:
    """Decoded and classified daily weather, cut out of the fact statement."""
    sql = fact_sql()
    start = sql.index("w_usable AS (")
    end = sql.index("base AS (")
    return "WITH " + sql[start:end].rstrip().rstrip(",")


def all_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    fact = fact_sql().strip()
    out = {}
    for name, body in OVER_FACT.items():
        body = body.strip()
        if body.upper().startswith("WITH "):
            out[name] = f"WITH fact AS ({fact}),\n{body[5:]}"
        else:
            out[name] = f"WITH fact AS ({fact})\n{body}"
    out.update(OVER_TABLES)
    days = _weather_days_sql()
    out["daily_weather_decode"] = (
        days + "\nSELECT city, date, temp_max_c, temp_min_c, temp_mean_c, rain_mm, wind_kmh, wmo_code, "
        "'open_meteo' AS source FROM weather"
    )
    out["weather_day_classes"] = days + "\nSELECT city, date, weather_desc, weather_category FROM weather"
    out["weather_demand_effect"] = f"{days},\nfact AS ({fact}),\n{WEATHER_DEMAND_EFFECT}"
    coordinates = OVER_TABLES["geocode_decode"]
    out["nearest_city_weather"] = f"{days},\nfact AS ({fact}),\ncoordinates AS ({coordinates}),\n{NEAREST_CITY_WEATHER}"
    out["transit_rain"] = f"{days},\nfact AS ({fact}),\n{TRANSIT_RAIN}"
    return out
