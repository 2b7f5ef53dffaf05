"""Reference SQL (DuckDB dialect) for whole runs."""

from ordermill.plans.checks_sql import report_over
from ordermill.plans.customers_sql import MERGED_HISTORY
from ordermill.plans.facts_sql import daily
from ordermill.plans.landing_sql import APPENDED

# The next fact over ``lines``: days from the stored high-water mark minus two
# recomputed, older stored days kept.
def next_fact(lines: str) -> str:
    return f"""
hwm AS (SELECT coalesce(max(sales_date), DATE '1900-01-01') AS d FROM fct_daily_sales),
delta AS ({daily(lines + " WHERE status = 'completed' AND CAST(order_ts AS DATE) >= (SELECT d FROM hwm) - INTERVAL 2 DAY")}),
next_fact AS (
  SELECT * FROM delta
  UNION ALL
  SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
  WHERE sales_date IS NULL OR sales_date NOT IN (SELECT sales_date FROM delta)
)"""


MARTS_REPORT = (
    "WITH "
    + next_fact("(SELECT order_id, order_ts, quantity, unit_price, substring(status, 1, 16) AS status FROM raw_orders)")
    + "\n"
    + report_over("next_fact").replace("WITH f AS", ", f AS", 1)
).replace("WITH \nhwm", "WITH hwm")

NIGHTLY_LATEST_DAYS = (
    "WITH "
    + APPENDED
    + """,
lines AS (
  SELECT order_id, order_ts, quantity, unit_price, status FROM raw_orders
  UNION ALL
  SELECT order_id, order_ts, quantity, unit_price, status FROM appended
  WHERE batch_id NOT IN (SELECT batch_id FROM load_log)
),"""
    + next_fact("lines")
    + """
SELECT * FROM next_fact ORDER BY sales_date DESC NULLS FIRST LIMIT 10"""
)

LATE_LANDED_LINES = (
    "WITH "
    + APPENDED
    + """,
hwm AS (SELECT coalesce(max(sales_date), DATE '1900-01-01') AS d FROM fct_daily_sales)
SELECT batch_id, order_id, order_line_id, order_ts, CAST(order_ts AS DATE) AS sales_date FROM appended
WHERE status = 'completed' AND CAST(order_ts AS DATE) < (SELECT d FROM hwm) - INTERVAL 2 DAY"""
)

LATENESS_OF_LANDED_LINES = (
    "WITH "
    + APPENDED
    + """
SELECT a.batch_id, CAST(date_diff('day', CAST(a.order_ts AS DATE), CAST(b.landed_at AS DATE)) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS lines
FROM appended a JOIN feed_batches b USING (batch_id) WHERE a.status = 'completed' GROUP BY 1, 2"""
)

# The fact after replaying each accepted file in arrival order. File k's
# update uses the cutoff max(H, latest completed day of the stored lines and
# files before k) - 2, with H the stored high-water mark (file 1 uses H - 2);
# a line counts on its day when that day is on or after its own file's cutoff
# (stored lines use file 1's), and recomputed days replace stored ones.
REPLAYED = APPENDED + """,
loaded_files AS (
  SELECT a.batch_id, b.landed_at,
         max(CASE WHEN a.status = 'completed' THEN CAST(a.order_ts AS DATE) END) AS latest
  FROM appended a JOIN feed_batches b USING (batch_id) GROUP BY 1, 2),
marks AS (
  SELECT coalesce(max(sales_date), DATE '1900-01-01') AS hwm FROM fct_daily_sales),
stored_latest AS (
  SELECT max(CAST(order_ts AS DATE)) AS d FROM raw_orders WHERE status = 'completed'),
ordered AS (
  SELECT batch_id, row_number() OVER (ORDER BY landed_at, batch_id) AS k,
         max(latest) OVER (ORDER BY landed_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM loaded_files),
cutoffs AS (
  SELECT batch_id, k,
         CASE WHEN k = 1 THEN (SELECT hwm FROM marks)
              ELSE greatest((SELECT hwm FROM marks),
                            coalesce(greatest(coalesce(earlier, (SELECT d FROM stored_latest)),
                                              coalesce((SELECT d FROM stored_latest), earlier)),
                                     (SELECT hwm FROM marks)))
         END - INTERVAL 2 DAY AS cutoff
  FROM ordered),
counted AS (
  SELECT r.order_id, r.order_ts, r.quantity, r.unit_price FROM raw_orders r
  WHERE r.status = 'completed' AND EXISTS (SELECT 1 FROM cutoffs)
    AND CAST(r.order_ts AS DATE) >= (SELECT cutoff FROM cutoffs WHERE k = 1)
  UNION ALL
  SELECT a.order_id, a.order_ts, a.quantity, a.unit_price FROM appended a JOIN cutoffs c USING (batch_id)
  WHERE a.status = 'completed' AND CAST(a.order_ts AS DATE) >= c.cutoff),
delta AS (""" + daily("counted") + """),
replayed AS (
  SELECT * FROM delta
  UNION ALL
  SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
  WHERE sales_date IS NULL OR sales_date NOT IN (SELECT sales_date FROM delta)
)"""

REPLAYED_FACT = "WITH " + REPLAYED + "\nSELECT * FROM replayed"

REPLAY_DRIFT = (
    "WITH "
    + REPLAYED
    + """,
all_lines AS (
  SELECT order_id, order_ts, quantity, unit_price, status FROM raw_orders
  UNION ALL SELECT order_id, order_ts, quantity, unit_price, status FROM appended),
rebuilt AS ("""
    + daily("all_lines WHERE status = 'completed'")
    + """)
SELECT coalesce(a.sales_date, b.sales_date) AS sales_date,
       a.orders AS a_orders, a.units_sold AS a_units_sold, a.gross_revenue AS a_gross_revenue,
       b.orders AS b_orders, b.units_sold AS b_units_sold, b.gross_revenue AS b_gross_revenue
FROM replayed a FULL OUTER JOIN rebuilt b ON a.sales_date = b.sales_date
WHERE a.sales_date IS NULL OR b.sales_date IS NULL
   OR a.orders IS DISTINCT FROM b.orders OR a.units_sold IS DISTINCT FROM b.units_sold
   OR a.gross_revenue IS DISTINCT FROM b.gross_revenue"""
)

# Stored lines and those of every accepted landed file.
ALL_LINES = APPENDED + """,
all_lines AS (
  SELECT order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price, substring(currency, 1, 3) AS currency,
         substring(country, 1, 64) AS country, substring(status, 1, 16) AS status, updated_at FROM raw_orders
  UNION ALL SELECT * EXCLUDE (batch_id) FROM appended
)"""

STAGED_AFTER_INGEST = "WITH " + ALL_LINES + "\nSELECT * FROM all_lines"

ENRICHED_AFTER_INGEST = "WITH " + ALL_LINES + "\nSELECT *, CAST(quantity * unit_price AS DECIMAL(14, 2)) AS line_amount FROM all_lines WHERE status = 'completed'"

NIGHTLY_REFRESHED_FACT = "WITH " + APPENDED + """,
resumed AS (
  SELECT order_id, order_ts, quantity, unit_price, status FROM raw_orders
  UNION ALL SELECT order_id, order_ts, quantity, unit_price, status FROM appended WHERE batch_id NOT IN (SELECT batch_id FROM load_log)
)""" + daily("resumed WHERE status = 'completed'")

REFRESHED_TOUCHED_DAYS = "WITH " + ALL_LINES + f""",
touched AS (SELECT DISTINCT CAST(order_ts AS DATE) AS day FROM appended WHERE status = 'completed'),
redone AS ({daily("all_lines WHERE status = 'completed' AND CAST(order_ts AS DATE) IN (SELECT day FROM touched)")})
SELECT * FROM redone
UNION ALL SELECT sales_date, orders, units_sold, gross_revenue FROM fct_daily_sales
WHERE sales_date IS NULL OR sales_date NOT IN (SELECT day FROM touched)"""

RELEASED_MARTS = "WITH " + next_fact("raw_orders") + f""",
next_history AS ({MERGED_HISTORY}),
old AS (SELECT sales_date, orders, units_sold, gross_revenue, (SELECT count(*) FROM customer_snapshot) AS history_rows FROM fct_daily_sales)
SELECT 'stopped' AS state, * FROM old
UNION ALL SELECT 'restored', * FROM old
UNION ALL SELECT 'published', *, (SELECT count(*) FROM next_history) FROM next_fact"""

ATTRIBUTES_OF_NEW_LINES = "WITH " + APPENDED + """
SELECT customer_id, country, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST) AS nth
  FROM appended WHERE customer_id IS NOT NULL) WHERE nth = 1"""
