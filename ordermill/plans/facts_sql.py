"""Reference SQL (DuckDB dialect) for the order-line and fact reports."""

ORDER_COLUMNS_SQL = "order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price, currency, country, status, updated_at"

DISTINCT_LINES = f"SELECT DISTINCT {ORDER_COLUMNS_SQL} FROM raw_orders"

LATEST = """
latest AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, order_line_id, order_ts
      ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, currency DESC NULLS LAST,
               country DESC NULLS LAST, status DESC NULLS LAST) AS version_rank
    FROM raw_orders) WHERE version_rank = 1
)"""

LATEST_LINE_VERSIONS = "WITH " + LATEST + f"\nSELECT {ORDER_COLUMNS_SQL} FROM latest"

# Staged lines: text cut to its declared length in characters.
STAGED = """
staged AS (
  SELECT order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price,
         substring(currency, 1, 3) AS currency, substring(country, 1, 64) AS country,
         substring(status, 1, 16) AS status, updated_at
  FROM raw_orders
)"""

STAGED_LINES = "WITH " + STAGED + "\nSELECT * FROM staged"

COMPLETED_LINES = f"SELECT {ORDER_COLUMNS_SQL} FROM raw_orders WHERE status = 'completed'"

ENRICHED = STAGED + """,
enriched AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(14, 2)) AS line_amount FROM staged WHERE status = 'completed'
)"""

ENRICHED_LINES = "WITH " + ENRICHED + "\nSELECT * FROM enriched"


def daily(source: str) -> str:
    return f"""
SELECT CAST(order_ts AS DATE) AS sales_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS gross_revenue
FROM {source} GROUP BY 1"""


DAILY_SALES_OF_LATEST_VERSIONS = (
    "WITH "
    + LATEST
    + """,
latest_staged AS (SELECT * FROM latest WHERE substring(status, 1, 16) = 'completed')"""
    + daily("latest_staged")
)

HWM = """
hwm AS (SELECT coalesce(max(sales_date), DATE '1900-01-01') AS d FROM fct_daily_sales)"""

FACT_HIGH_WATER_MARK = "SELECT coalesce(max(sales_date), DATE '1900-01-01') AS high_water_mark FROM fct_daily_sales"

LINES_IN_LOOKBACK = (
    "WITH "
    + ENRICHED
    + ","
    + HWM
    + """
SELECT * FROM enriched WHERE CAST(order_ts AS DATE) >= (SELECT d FROM hwm) - INTERVAL 2 DAY"""
)

FULL = """
full_delta AS (""" + daily("raw_orders WHERE status = 'completed'") + """
)"""

FACT_WITH_REBUILT_DAYS = (
    "WITH "
    + FULL
    + """
SELECT * FROM full_delta
UNION ALL
SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
WHERE sales_date IS NULL OR sales_date NOT IN (SELECT sales_date FROM full_delta)"""
)

FULLY_REFRESHED_FACT = daily("raw_orders WHERE status = 'completed'")

NEXT_INCREMENTAL_FACT = (
    "WITH "
    + HWM
    + """,
delta AS ("""
    + daily("raw_orders WHERE status = 'completed' AND CAST(order_ts AS DATE) >= (SELECT d FROM hwm) - INTERVAL 2 DAY")
    + """
)
SELECT * FROM delta
UNION ALL
SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
WHERE sales_date IS NULL OR sales_date NOT IN (SELECT sales_date FROM delta)"""
)

BACKFILLED_FACT = (
    "WITH "
    + HWM
    + """,
span AS (SELECT d - INTERVAL 13 DAY AS lo, d AS hi FROM hwm),
recomputed AS ("""
    + daily(
        "raw_orders WHERE status = 'completed' AND CAST(order_ts AS DATE) BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)"
    )
    + """
)
SELECT * FROM recomputed
UNION ALL
SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
WHERE sales_date IS NULL OR sales_date < (SELECT lo FROM span) OR sales_date > (SELECT hi FROM span)"""
)

RUN_DATE = "(SELECT CAST(max(landed_at) AS DATE) FROM feed_batches)"

REVENUE_MISMATCHES = (
    "WITH "
    + ENRICHED
    + f""",
start_day AS (SELECT {RUN_DATE} - INTERVAL 7 DAY AS d),
stored AS (
  SELECT sales_date, CAST(sum(gross_revenue) AS DECIMAL(38, 2)) AS fact_revenue FROM fct_daily_sales
  WHERE sales_date >= (SELECT d FROM start_day) GROUP BY 1),
lines AS (
  SELECT CAST(order_ts AS DATE) AS sales_date, CAST(sum(line_amount) AS DECIMAL(38, 2)) AS line_revenue FROM enriched
  WHERE CAST(order_ts AS DATE) >= (SELECT d FROM start_day) GROUP BY 1)
SELECT coalesce(s.sales_date, l.sales_date) AS sales_date, s.fact_revenue, l.line_revenue,
       CAST(CASE WHEN s.sales_date IS NOT NULL AND l.sales_date IS NOT NULL THEN s.fact_revenue - l.line_revenue END AS DECIMAL(38, 2)) AS difference
FROM stored s FULL OUTER JOIN lines l ON s.sales_date = l.sales_date
WHERE s.sales_date IS NULL OR l.sales_date IS NULL OR abs(s.fact_revenue - l.line_revenue) > 0.01"""
)

FUTURE_DATED_LINES = f"""
SELECT {ORDER_COLUMNS_SQL} FROM raw_orders WHERE CAST(order_ts AS DATE) > {RUN_DATE}"""

LATEST_FACT_DAYS = """
SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
ORDER BY sales_date DESC NULLS FIRST LIMIT 10"""

STORED_LINES = f"SELECT {ORDER_COLUMNS_SQL} FROM raw_orders"

LINES_WITH_RESENT_LOAD = f"""
SELECT {ORDER_COLUMNS_SQL} FROM raw_orders
UNION ALL
SELECT {ORDER_COLUMNS_SQL} FROM raw_orders WHERE updated_at >= TIMESTAMP '2026-04-16 00:00:00'"""

SALES_BY_CURRENCY = """
SELECT CAST(order_ts AS DATE) AS sales_date, substring(currency, 1, 3) AS currency,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS gross_revenue
FROM raw_orders WHERE status = 'completed' GROUP BY 1, 2"""
