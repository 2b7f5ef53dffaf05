"""Reference SQL (DuckDB dialect) for the quality checks."""

from ordermill.plans.facts_sql import RUN_DATE

NOT_NULL_TESTS = """
SELECT 'not_null' AS "check", table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'src_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM raw_orders
  UNION ALL SELECT 'src_orders', 'order_line_id', count(*) FILTER (WHERE order_line_id IS NULL) FROM raw_orders
  UNION ALL SELECT 'src_orders', 'order_ts', count(*) FILTER (WHERE order_ts IS NULL) FROM raw_orders
  UNION ALL SELECT 'src_orders', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM raw_orders
  UNION ALL SELECT 'orders_enriched', 'line_amount', count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL)
            FROM raw_orders WHERE status = 'completed'
  UNION ALL SELECT 'fct_daily_sales', 'sales_date', count(*) FILTER (WHERE sales_date IS NULL) FROM fct_daily_sales
  UNION ALL SELECT 'fct_daily_sales', 'orders', count(*) FILTER (WHERE orders IS NULL) FROM fct_daily_sales
  UNION ALL SELECT 'fct_daily_sales', 'gross_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM fct_daily_sales
  UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customer_snapshot
)"""

UNIQUE_DAYS = """
SELECT 'unique' AS "check", 'fct_daily_sales' AS table_name, 'sales_date' AS column_name,
       CAST(count(*) AS BIGINT) AS failures, count(*) = 0 AS passed
FROM (SELECT sales_date FROM fct_daily_sales WHERE sales_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""

FACT_EXISTS = """
SELECT 'exists' AS "check", 'fct_daily_sales' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(0 AS BIGINT) AS failures, true AS passed"""

FACT_NON_EMPTY = """
SELECT 'non_empty' AS "check", 'fct_daily_sales' AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures, count(*) > 0 AS passed,
       CAST(count(*) AS BIGINT) AS row_count
FROM fct_daily_sales"""

DISTINCT_DAYS = """
SELECT 'distinct_count' AS "check", 'fct_daily_sales' AS table_name, 'sales_date' AS column_name,
       CAST(count(*) - count(DISTINCT sales_date) AS BIGINT) AS failures, count(*) = count(DISTINCT sales_date) AS passed
FROM fct_daily_sales"""

FACT_FRESHNESS = f"""
WITH t AS (SELECT CAST({RUN_DATE} - INTERVAL 2 DAY AS DATE) AS threshold),
m AS (SELECT max(sales_date) AS max_date FROM fct_daily_sales)
SELECT 'freshness' AS "check", 'fct_daily_sales' AS table_name, 'sales_date' AS column_name,
       CAST(CASE WHEN coalesce(max_date >= threshold, false) THEN 0 ELSE 1 END AS BIGINT) AS failures,
       coalesce(max_date >= threshold, false) AS passed, max_date, threshold
FROM m, t"""

FACT_NON_NEGATIVE = """
SELECT 'non_negative' AS "check", 'fct_daily_sales' AS table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'orders' AS column_name, count(*) FILTER (WHERE orders < 0) AS failures FROM fct_daily_sales
  UNION ALL SELECT 'units_sold', count(*) FILTER (WHERE units_sold < 0) FROM fct_daily_sales
  UNION ALL SELECT 'gross_revenue', count(*) FILTER (WHERE gross_revenue < 0) FROM fct_daily_sales
)"""

FACT_NULL_COUNTS = """
SELECT 'null_count' AS "check", 'fct_daily_sales' AS table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'sales_date' AS column_name, count(*) FILTER (WHERE sales_date IS NULL) AS failures FROM fct_daily_sales
  UNION ALL SELECT 'orders', count(*) FILTER (WHERE orders IS NULL) FROM fct_daily_sales
  UNION ALL SELECT 'units_sold', count(*) FILTER (WHERE units_sold IS NULL) FROM fct_daily_sales
  UNION ALL SELECT 'gross_revenue', count(*) FILTER (WHERE gross_revenue IS NULL) FROM fct_daily_sales
)"""


def report_over(fact: str, run_date: str = RUN_DATE) -> str:
    """The six post-build checks over ``fact``, cut after the first failure."""
    return f"""
WITH f AS (SELECT * FROM {fact}),
checks AS (
  SELECT 0 AS pos, 'exists' AS "check", true AS passed, CAST(0 AS BIGINT) AS failures
  UNION ALL SELECT 1, 'non_empty', count(*) > 0, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM f
  UNION ALL SELECT 2, 'distinct_count', count(*) = count(DISTINCT sales_date), count(*) - count(DISTINCT sales_date) FROM f
  UNION ALL SELECT 3, 'freshness', coalesce(max(sales_date) >= CAST({run_date} - INTERVAL 2 DAY AS DATE), false),
                   CASE WHEN coalesce(max(sales_date) >= CAST({run_date} - INTERVAL 2 DAY AS DATE), false) THEN 0 ELSE 1 END FROM f
  UNION ALL SELECT 4, 'non_negative',
                   count(*) FILTER (WHERE orders < 0) + count(*) FILTER (WHERE units_sold < 0) + count(*) FILTER (WHERE gross_revenue < 0) = 0,
                   count(*) FILTER (WHERE orders < 0) + count(*) FILTER (WHERE units_sold < 0) + count(*) FILTER (WHERE gross_revenue < 0) FROM f
  UNION ALL SELECT 5, 'null_count',
                   count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE orders IS NULL)
                     + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE gross_revenue IS NULL) = 0,
                   count(*) FILTER (WHERE sales_date IS NULL) + count(*) FILTER (WHERE orders IS NULL)
                     + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE gross_revenue IS NULL) FROM f
)
SELECT "check", passed, CAST(failures AS BIGINT) AS failures FROM checks
WHERE pos <= coalesce((SELECT min(pos) FROM checks WHERE NOT passed), 99)"""


FACT_QUALITY_REPORT = report_over("fct_daily_sales")

ACCEPTED_STATUSES = """
SELECT 'accepted_values' AS "check", 'src_orders' AS table_name, 'status' AS column_name,
       CAST(count(*) FILTER (WHERE substring(status, 1, 16) NOT IN ('completed', 'cancelled', 'pending')) AS BIGINT) AS failures,
       count(*) FILTER (WHERE substring(status, 1, 16) NOT IN ('completed', 'cancelled', 'pending')) = 0 AS passed
FROM raw_orders"""
