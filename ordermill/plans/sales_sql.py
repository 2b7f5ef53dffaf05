"""Reference SQL (DuckDB dialect) for the sales reports."""

from ordermill.plans.facts_sql import ENRICHED, LATEST, RUN_DATE

SALES_BY_BUYER_COUNTRY = "WITH " + ENRICHED + """,
numbered AS (SELECT *, row_number() OVER () AS line FROM enriched),
matched AS (
  SELECT n.*, c.valid_from IS NOT NULL AS has_version, c.country AS customer_country,
         row_number() OVER (PARTITION BY n.line ORDER BY c.valid_from DESC NULLS LAST, c.version_id DESC NULLS LAST, c.country DESC NULLS LAST) AS nth
  FROM numbered n LEFT JOIN customer_snapshot c
    ON c.customer_id = n.customer_id AND c.valid_from <= n.order_ts AND (c.valid_to IS NULL OR c.valid_to > n.order_ts)
)
SELECT CAST(order_ts AS DATE) AS sales_date, has_version, customer_country, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(line_amount) AS DECIMAL(38, 2)) AS gross_revenue
FROM matched WHERE nth = 1 GROUP BY ALL"""

# The rate of the latest day on or before a line's or group's day.
RATE = "(SELECT arg_max(r.usd_rate, r.rate_date) FROM exchange_rates r WHERE r.currency = {0}.currency AND r.rate_date <= {0}.day)"

REVENUE_BY_CURRENCY = "WITH " + ENRICHED + f""",
parts AS (SELECT CAST(order_ts AS DATE) AS day, currency, sum(line_amount) AS revenue FROM enriched GROUP BY ALL),
rated AS (SELECT p.*, {RATE.format("p")} AS usd_rate FROM parts p),
totals AS (SELECT day, sum(revenue) AS total FROM parts GROUP BY day),
stored AS (SELECT sales_date AS day, sum(gross_revenue) AS fact_revenue FROM fct_daily_sales WHERE sales_date IS NOT NULL GROUP BY sales_date)
SELECT coalesce(r.day, s.day) AS sales_date, r.currency, CAST(r.revenue AS DECIMAL(38, 2)) AS revenue,
       CAST(round(CAST(r.revenue AS DECIMAL(20, 2)) * CAST(r.usd_rate AS DECIMAL(12, 6)), 2) AS DECIMAL(38, 2)) AS usd_revenue,
       CAST(s.fact_revenue AS DECIMAL(38, 2)) AS fact_revenue, CAST(s.fact_revenue - t.total AS DECIMAL(38, 2)) AS difference
FROM rated r JOIN totals t USING (day) FULL JOIN stored s ON s.day = r.day"""

SOLD = LATEST + """,
sold AS (SELECT * REPLACE (substring(currency, 1, 3) AS currency, substring(country, 1, 64) AS country), CAST(order_ts AS DATE) AS day
         FROM latest WHERE status = 'completed')"""

PRODUCT_MONTHS = "WITH " + SOLD + f""",
rated AS (SELECT s.*, {RATE.format("s")} AS usd_rate FROM sold s)
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS sales_month, country, product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(coalesce(round(sum(CAST(quantity * unit_price AS DECIMAL(16, 2)) * CAST(usd_rate AS DECIMAL(12, 6))), 2), 0) AS DECIMAL(38, 2)) AS usd_revenue,
       CAST(count(*) FILTER (usd_rate IS NULL) AS BIGINT) AS unconverted_lines
FROM rated GROUP BY ALL"""

RETURNING_CUSTOMERS = "WITH " + SOLD + """,
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_ts) AS DATE) AS week FROM sold WHERE customer_id IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS customers,
       (SELECT count(DISTINCT customer_id) FROM cohorts o WHERE o.cohort_week = c.cohort_week) AS cohort_size
FROM cohorts c GROUP BY cohort_week, weeks_later"""


SCORED_CUSTOMERS = "WITH " + SOLD + f""",
rated AS (SELECT s.*, {RATE.format("s")} AS usd_rate FROM sold s WHERE customer_id IS NOT NULL AND day <= {RUN_DATE}),
totals AS (
  SELECT customer_id, max(day) AS last_order, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(coalesce(round(sum(CAST(quantity * unit_price AS DECIMAL(16, 2)) * CAST(usd_rate AS DECIMAL(12, 6))), 2), 0) AS DECIMAL(38, 2)) AS usd_revenue
  FROM rated GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY usd_revenue) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM totals"""

PRODUCT_PAIRS = "WITH " + SOLD + """,
held AS (SELECT DISTINCT order_id, product_id FROM sold WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(any_value(sa.orders) AS DOUBLE) * any_value(sb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

# The last known week's orders, dealt to the weekdays as in the last four weeks.
ORDER_FORECAST = f"""WITH daily AS (
  SELECT country, CAST(order_ts AS DATE) AS day, count(DISTINCT order_id) AS orders FROM raw_orders
  WHERE CAST(order_ts AS DATE) <= {RUN_DATE} GROUP BY ALL
),
days AS (
  SELECT country, {RUN_DATE} + ahead AS sales_date, ahead <= 0 AS is_test, {RUN_DATE} - CASE WHEN ahead <= 0 THEN 14 ELSE 0 END AS known
  FROM (SELECT DISTINCT country FROM daily), (SELECT CAST(unnest(range(-13, 15)) AS INTEGER) AS ahead)
),
summed AS (
  SELECT s.country, s.sales_date, s.is_test, coalesce(sum(d.orders) FILTER (d.day > s.known - 7), 0) AS last_week, sum(d.orders) AS four_weeks,
         coalesce(sum(d.orders) FILTER ((s.sales_date - d.day) % 7 = 0), 0) AS same_weekday
  FROM days s LEFT JOIN daily d ON d.country IS NOT DISTINCT FROM s.country AND d.day <= s.known AND d.day > s.known - 28
  GROUP BY ALL
)
SELECT country, sales_date, is_test,
       CASE WHEN is_test THEN (SELECT coalesce(sum(orders), 0) FROM daily d WHERE d.country IS NOT DISTINCT FROM s.country AND d.day = s.sales_date) END::BIGINT AS actual,
       coalesce(same_weekday / four_weeks * last_week, 0) AS forecast
FROM summed s"""
