-- The enriched order fact, stated in DuckDB SQL over the raw tables.
-- Independent statement of what order_fact_build returns; used by the tests.
WITH orders_d AS (
    SELECT order_id,
           any_value(customer_id) AS customer_id,
           any_value(order_purchase_timestamp) AS ts,
           any_value(order_delivered_customer_date) AS delivered,
           any_value(order_estimated_delivery_date) AS estimated
    FROM shop_orders
    WHERE order_status = 'delivered'
    GROUP BY order_id
),
items_r AS (
    SELECT order_id,
           coalesce(sum(price), 0.0) AS order_revenue,
           coalesce(sum(freight_value), 0.0) AS order_freight,
           CAST(count(order_item_id) AS BIGINT) AS items_count
    FROM order_items
    GROUP BY order_id
),
line_cat AS (
    SELECT i.order_id, t.product_category_name_english AS cat
    FROM order_items i
    LEFT JOIN products p ON i.product_id = p.product_id
    LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
),
cat_ranked AS (
    SELECT order_id, cat,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, cat ASC) AS rn
    FROM line_cat
    WHERE cat IS NOT NULL
    GROUP BY order_id, cat
),
main_cat AS (
    SELECT o.order_id, coalesce(c.cat, 'unknown') AS main_category
    FROM (SELECT DISTINCT order_id FROM order_items) o
    LEFT JOIN (SELECT order_id, cat FROM cat_ranked WHERE rn = 1) c ON o.order_id = c.order_id
),
pay AS (
    SELECT order_id, sum(payment_value) AS total_payment, max(payment_installments) AS installments
    FROM order_payments
    GROUP BY order_id
),
pay_ranked AS (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type ASC) AS rn
    FROM order_payments
    WHERE payment_type IS NOT NULL
    GROUP BY order_id, payment_type
),
rev AS (
    SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY order_id
),
geo_first AS (
    SELECT city, CASE WHEN json_valid(body) THEN body END AS body FROM (
        SELECT city, body, row_number() OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS rn
        FROM geocode_responses
    ) WHERE rn = 1
),
coords AS (
    SELECT city AS customer_city,
           CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[0].lat') AS DOUBLE) END AS lat,
           CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[0].lon') AS DOUBLE) END AS lon
    FROM geo_first
),
w_usable AS (
    SELECT city, fetched_at, response_id, body
    FROM (SELECT city, fetched_at, response_id, CASE WHEN json_valid(body) THEN body END AS body
          FROM weather_responses WHERE status_code = 200)
    WHERE json_type(body, '$.daily') = 'OBJECT'
),
w_first AS (
    SELECT city, body FROM (
        SELECT city, body, row_number() OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS rn
        FROM w_usable
    ) WHERE rn = 1
),
w_lists AS (
    SELECT city,
           CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
           CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS mx,
           CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS mn,
           CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS me,
           CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS pr,
           CAST(json_extract(body, '$.daily.windspeed_10m_max') AS DOUBLE[]) AS wi,
           CAST(json_extract(body, '$.daily.weathercode') AS INTEGER[]) AS wc
    FROM w_first
),
w_days AS (
    SELECT city, CAST(unnest(t) AS DATE) AS date, unnest(mx) AS temp_max_c, unnest(mn) AS temp_min_c,
           unnest(me) AS temp_mean_c, unnest(pr) AS rain_mm, unnest(wi) AS wind_kmh, unnest(wc) AS wmo_code
    FROM w_lists
),
weather AS (
    SELECT city, date, temp_max_c, temp_min_c, temp_mean_c, rain_mm, wind_kmh, wmo_code,
           CASE wmo_code
               WHEN 0 THEN 'Céu limpo' WHEN 1 THEN 'Predominantemente limpo' WHEN 2 THEN 'Parcialmente nublado'
               WHEN 3 THEN 'Nublado' WHEN 45 THEN 'Nevoeiro' WHEN 48 THEN 'Nevoeiro com geada'
               WHEN 51 THEN 'Garoa leve' WHEN 53 THEN 'Garoa moderada' WHEN 55 THEN 'Garoa intensa'
               WHEN 61 THEN 'Chuva fraca' WHEN 63 THEN 'Chuva moderada' WHEN 65 THEN 'Chuva forte'
               WHEN 71 THEN 'Neve fraca' WHEN 80 THEN 'Pancadas de chuva' WHEN 81 THEN 'Pancadas moderadas'
               WHEN 82 THEN 'Pancadas violentas' WHEN 95 THEN 'Tempestade' WHEN 99 THEN 'Tempestade com granizo'
               ELSE 'Desconhecido' END AS weather_desc,
           CASE WHEN rain_mm >= 10 THEN 'Chuva intensa' WHEN rain_mm >= 1 THEN 'Chuva leve'
                WHEN temp_mean_c >= 30 THEN 'Calor extremo' WHEN temp_mean_c >= 24 THEN 'Quente'
                WHEN temp_mean_c <= 15 THEN 'Frio' ELSE 'Agradável' END AS weather_category
    FROM w_days
),
base AS (
    SELECT o.order_id, o.customer_id, o.ts, o.delivered, o.estimated,
           c.customer_city, c.customer_state,
           i.order_revenue, i.order_freight, i.items_count, m.main_category,
           p.total_payment, p.installments, pr.payment_type, r.review_score
    FROM orders_d o
    LEFT JOIN customers c ON o.customer_id = c.customer_id
    LEFT JOIN items_r i ON o.order_id = i.order_id
    LEFT JOIN main_cat m ON o.order_id = m.order_id
    LEFT JOIN pay p ON o.order_id = p.order_id
    LEFT JOIN (SELECT order_id, payment_type FROM pay_ranked WHERE rn = 1) pr ON o.order_id = pr.order_id
    LEFT JOIN rev r ON o.order_id = r.order_id
),
feat AS (
    SELECT b.*,
           CAST(b.ts AS DATE) AS purchase_date,
           CAST(year(b.ts) AS BIGINT) AS purchase_year,
           CAST(month(b.ts) AS BIGINT) AS purchase_month,
           dayname(b.ts) AS purchase_dow,
           CAST(hour(b.ts) AS BIGINT) AS purchase_hour,
           coalesce(isodow(b.ts) >= 6, false) AS is_weekend,
           CAST(floor((epoch_us(b.delivered) - epoch_us(b.estimated)) / 86400000000.0) AS BIGINT) AS delivery_delay_days,
           CASE WHEN b.customer_state IN ('SP', 'RJ', 'MG', 'ES') THEN 'Sudeste'
                WHEN b.customer_state IN ('RS', 'SC', 'PR') THEN 'Sul'
                WHEN b.customer_state IN ('BA', 'CE', 'PE', 'MA', 'PB', 'RN', 'AL', 'SE', 'PI') THEN 'Nordeste'
                WHEN b.customer_state IN ('AM', 'PA', 'RO', 'RR', 'AC', 'AP', 'TO') THEN 'Norte'
                WHEN b.customer_state IN ('MT', 'MS', 'GO', 'DF') THEN 'Centro-Oeste'
                ELSE 'Desconhecido' END AS region,
           CASE WHEN month(b.ts) IN (12, 1, 2) THEN 'Verão' WHEN month(b.ts) IN (3, 4, 5) THEN 'Outono'
                WHEN month(b.ts) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS season,
           CASE WHEN hour(b.ts) >= 6 AND hour(b.ts) < 12 THEN 'Manhã'
                WHEN hour(b.ts) >= 12 AND hour(b.ts) < 18 THEN 'Tarde'
                WHEN hour(b.ts) >= 18 AND hour(b.ts) < 23 THEN 'Noite' ELSE 'Madrugada' END AS period_of_day,
           b.order_revenue / CASE WHEN b.items_count < 1 THEN 1 ELSE b.items_count END AS ticket_medio
    FROM base b
),
enriched AS (
    SELECT f.*, g.lat, g.lon, w.temp_mean_c, w.temp_max_c, w.temp_min_c, w.rain_mm, w.wind_kmh,
           w.weather_desc, w.weather_category
    FROM feat f
    LEFT JOIN coords g ON f.customer_city = g.customer_city
    LEFT JOIN weather w ON f.customer_city = w.city AND f.purchase_date = w.date AND g.lat IS NOT NULL
)
SELECT order_id, customer_id, purchase_date, purchase_year, purchase_month, purchase_dow, purchase_hour,
       customer_city, customer_state, region, main_category, order_revenue, order_freight, total_payment,
       items_count, ticket_medio, installments, payment_type, review_score, is_weekend,
       coalesce(rain_mm >= 1, false) AS is_rainy,
       coalesce(delivery_delay_days, 0) > 0 AS is_late,
       season, period_of_day, temp_mean_c, temp_max_c, temp_min_c, rain_mm, wind_kmh, weather_desc,
       weather_category,
       CASE WHEN temp_mean_c >= -10 AND temp_mean_c < 10 THEN 'Muito frio'
            WHEN temp_mean_c >= 10 AND temp_mean_c < 18 THEN 'Frio'
            WHEN temp_mean_c >= 18 AND temp_mean_c < 24 THEN 'Agradável'
            WHEN temp_mean_c >= 24 AND temp_mean_c < 30 THEN 'Quente'
            WHEN temp_mean_c >= 30 AND temp_mean_c < 50 THEN 'Muito quente' END AS temp_band,
       coalesce(temp_mean_c, 25.0) + 0.33 * (0.6 * 6.105 * exp(17.27 * coalesce(temp_mean_c, 25.0)
           / (237.7 + coalesce(temp_mean_c, 25.0)))) - 4 AS heat_index,
       delivery_delay_days, lat, lon
FROM enriched
