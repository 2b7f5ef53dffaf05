"""Reference SQL (DuckDB dialect) for the landing-feed reports, over views
named after the input tables. Tests compare each report with its SQL."""

# Feed rows with the eleven fields parsed: whole-number ids, numeric amounts
# (NaN allowed) and zone-less times of the accepted shape; other text NULL.
PARSED_FEED = r"""
parsed AS (
  SELECT batch_id, line_no,
    CASE WHEN regexp_matches(trim(order_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
    CASE WHEN regexp_matches(trim(order_line_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(order_line_id) AS BIGINT) END AS order_line_id,
    CASE WHEN regexp_matches(trim(order_ts), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
         THEN TRY_CAST(replace(trim(order_ts), 'T', ' ') AS TIMESTAMP) END AS order_ts,
    CASE WHEN regexp_matches(trim(customer_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_matches(trim(product_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id,
    CASE WHEN regexp_matches(trim(quantity), '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$')
         THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity,
    CASE WHEN regexp_matches(trim(unit_price), '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$')
         THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS unit_price,
    currency, country, status,
    CASE WHEN regexp_matches(trim(updated_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
         THEN TRY_CAST(replace(trim(updated_at), 'T', ' ') AS TIMESTAMP) END AS updated_at
  FROM order_feed
)"""

# Cleaning step by step: status, amounts, exact copies (lowest line_no
# kept), unparsed times, then the latest version per line key.
CLEANING = r"""
kept AS (
  SELECT * FROM parsed
  WHERE status IN ('completed', 'cancelled', 'pending')
    AND quantity > 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)
),
first_copies AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price,
                   currency, country, status, updated_at
      ORDER BY line_no) AS copy_rank
    FROM kept) WHERE copy_rank = 1
),
timed AS (SELECT * FROM first_copies WHERE order_ts IS NOT NULL AND updated_at IS NOT NULL),
cleaned AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, order_id, order_line_id, order_ts
      ORDER BY updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
               unit_price DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST) AS version_rank
    FROM timed) WHERE version_rank = 1
)"""

CLEANED = PARSED_FEED + "," + CLEANING

CLEANED_FEED = "WITH " + CLEANED + "\nSELECT * FROM cleaned"

FILES_MISSING_COLUMNS = r"""
WITH required(name) AS (
  VALUES ('order_id'), ('order_line_id'), ('order_ts'), ('customer_id'), ('product_id'), ('quantity'),
         ('unit_price'), ('currency'), ('country'), ('status'), ('updated_at')
)
SELECT b.batch_id, r.name AS missing_column
FROM feed_batches b CROSS JOIN required r
WHERE NOT list_contains(string_split(b.header, ','), r.name)
"""

FEED_ALLOWED_STATUS = """
SELECT batch_id, line_no, status FROM order_feed WHERE status IN ('completed', 'cancelled', 'pending')
"""

FEED_PARSED_TIMES = "WITH " + PARSED_FEED + "\nSELECT batch_id, line_no, order_ts, updated_at FROM parsed"

FEED_POSITIVE_AMOUNTS = (
    "WITH "
    + PARSED_FEED
    + """
SELECT batch_id, line_no, quantity, unit_price FROM parsed
WHERE quantity > 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)"""
)

FEED_PARSED_TIME_ROWS = (
    "WITH "
    + PARSED_FEED
    + """
SELECT batch_id, line_no, order_ts, updated_at FROM parsed WHERE order_ts IS NOT NULL AND updated_at IS NOT NULL"""
)

SAMPLE = CLEANED + """,
sampled AS (
  SELECT * EXCLUDE (sample_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id
      ORDER BY updated_at, order_id NULLS FIRST, order_line_id NULLS FIRST, order_ts NULLS FIRST) AS sample_rank
    FROM cleaned) WHERE sample_rank <= 200
)"""

SAMPLED_ROWS = "WITH " + SAMPLE + "\nSELECT * FROM sampled"

VIOLATIONS = SAMPLE + """,
violations AS (
  SELECT batch_id, line_no, field, 'missing' AS rule FROM (
    UNPIVOT (SELECT batch_id, line_no,
                    (order_id IS NULL) AS order_id, (order_line_id IS NULL) AS order_line_id, (order_ts IS NULL) AS order_ts,
                    (customer_id IS NULL) AS customer_id, (product_id IS NULL) AS product_id, (quantity IS NULL) AS quantity,
                    (unit_price IS NULL) AS unit_price, (currency IS NULL) AS currency, (country IS NULL) AS country,
                    (status IS NULL) AS status, (updated_at IS NULL) AS updated_at
             FROM sampled)
    ON COLUMNS(* EXCLUDE (batch_id, line_no)) INTO NAME field VALUE is_null)
  WHERE is_null
  UNION ALL
  SELECT batch_id, line_no, 'quantity', 'not_whole' FROM sampled WHERE quantity <> floor(quantity)
)"""

SAMPLED_CONTRACT_VIOLATIONS = "WITH " + VIOLATIONS + "\nSELECT * FROM violations"

CLEANED_TEXT_TOO_LONG = (
    "WITH "
    + CLEANED
    + """
SELECT batch_id, column_name, too_long FROM (
  SELECT batch_id, 'currency' AS column_name, count(*) FILTER (WHERE length(currency) > 3) AS too_long FROM cleaned GROUP BY 1
  UNION ALL
  SELECT batch_id, 'country', count(*) FILTER (WHERE length(country) > 64) FROM cleaned GROUP BY 1
  UNION ALL
  SELECT batch_id, 'status', count(*) FILTER (WHERE length(status) > 16) FROM cleaned GROUP BY 1
) WHERE too_long > 0"""
)

OUTCOMES = VIOLATIONS + r""",
missing AS (
  SELECT DISTINCT b.batch_id FROM feed_batches b,
    (VALUES ('order_id'), ('order_line_id'), ('order_ts'), ('customer_id'), ('product_id'), ('quantity'),
            ('unit_price'), ('currency'), ('country'), ('status'), ('updated_at')) r(name)
  WHERE NOT list_contains(string_split(b.header, ','), r.name)
),
bad AS (
  SELECT DISTINCT batch_id FROM order_feed
  WHERE (quantity IS NOT NULL AND NOT regexp_matches(trim(quantity), '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$'))
     OR (unit_price IS NOT NULL AND NOT regexp_matches(trim(unit_price), '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])$'))
),
broken AS (SELECT DISTINCT batch_id FROM violations),
unstorable AS (
  SELECT DISTINCT batch_id FROM cleaned
  WHERE quantity <> floor(quantity) OR quantity > 2147483647
     OR length(currency) > 3 OR length(country) > 64 OR length(status) > 16
),
counts AS (SELECT batch_id, count(*) AS n FROM order_feed GROUP BY 1),
clean_counts AS (SELECT batch_id, count(*) AS n FROM cleaned GROUP BY 1),
outcomes AS (
  SELECT b.batch_id,
    coalesce(c.n, 0)::BIGINT AS source_rows,
    CASE WHEN b.batch_id IN (SELECT batch_id FROM missing) OR b.batch_id IN (SELECT batch_id FROM bad) THEN NULL
         ELSE coalesce(cc.n, 0) END::BIGINT AS validated_rows,
    CASE WHEN b.batch_id IN (SELECT batch_id FROM missing) THEN 'missing_columns'
         WHEN b.batch_id IN (SELECT batch_id FROM bad) THEN 'bad_number'
         WHEN b.batch_id IN (SELECT batch_id FROM broken) THEN 'contract'
         WHEN b.batch_id IN (SELECT batch_id FROM unstorable) THEN 'not_storable'
         ELSE 'loaded' END AS outcome
  FROM feed_batches b LEFT JOIN counts c USING (batch_id) LEFT JOIN clean_counts cc USING (batch_id)
)"""

FILE_REPORT = (
    "WITH "
    + OUTCOMES
    + """
SELECT batch_id, source_rows, validated_rows,
       (CASE WHEN outcome = 'loaded' THEN validated_rows ELSE 0 END)::BIGINT AS loaded_rows, outcome
FROM outcomes"""
)

# Rows appended by an ingest of every accepted file, in the stored types.
APPENDED = OUTCOMES + """,
appended AS (
  SELECT c.batch_id, c.order_id, c.order_line_id, c.order_ts, c.customer_id, c.product_id,
         CAST(c.quantity AS INTEGER) AS quantity,
         CAST(round(CAST(c.unit_price AS DECIMAL(38, 12)), 2) AS DECIMAL(12, 2)) AS unit_price,
         c.currency, c.country, c.status, c.updated_at
  FROM cleaned c JOIN outcomes o USING (batch_id) WHERE o.outcome = 'loaded'
)"""

HELD_BACK_ROWS = (
    "WITH "
    + OUTCOMES
    + """,
loaded AS (SELECT batch_id FROM outcomes WHERE outcome = 'loaded')
SELECT f.batch_id, f.line_no, 'file_' || o.outcome AS reason
FROM order_feed f JOIN outcomes o USING (batch_id) WHERE o.outcome <> 'loaded'
UNION ALL
SELECT p.batch_id, p.line_no,
  CASE WHEN p.status IS NULL OR p.status NOT IN ('completed', 'cancelled', 'pending') THEN 'status'
       WHEN NOT (coalesce(p.quantity > 0 AND NOT isnan(p.quantity), false)
                 AND coalesce(p.unit_price > 0 AND NOT isnan(p.unit_price), false)) THEN 'amount'
       WHEN p.line_no NOT IN (SELECT line_no FROM first_copies fc WHERE fc.batch_id = p.batch_id) THEN 'duplicate'
       WHEN p.order_ts IS NULL OR p.updated_at IS NULL THEN 'missing_time'
       ELSE 'superseded' END AS reason
FROM parsed p
WHERE p.batch_id IN (SELECT batch_id FROM loaded)
  AND NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.batch_id = p.batch_id AND c.line_no = p.line_no)"""
)

INGESTED_ROWS = "WITH " + APPENDED + "\nSELECT * FROM appended"

RESTART_INGESTED_ROWS = (
    "WITH "
    + APPENDED
    + "\nSELECT * FROM appended WHERE batch_id NOT IN (SELECT batch_id FROM load_log)"
)

# Landing files read back from CSV: ids and amounts parsed, times and text as written.
FEED_READ_FROM_CSV = (
    "WITH "
    + PARSED_FEED
    + """
SELECT p.batch_id, p.line_no, p.order_id, p.order_line_id, f.order_ts, p.customer_id, p.product_id,
       p.quantity, p.unit_price, p.currency, p.country, p.status, f.updated_at
FROM parsed p JOIN order_feed f USING (batch_id, line_no)"""
)

# Latest version of each line over every accepted file; the later file wins ties.
LATEST_ACROSS_FILES = (
    "WITH "
    + APPENDED
    + """
SELECT order_id, order_line_id, order_ts, customer_id, product_id, quantity, unit_price, currency, country, status, updated_at
FROM (
  SELECT a.*, row_number() OVER (
    PARTITION BY order_id, order_line_id, order_ts
    ORDER BY updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST,
             b.landed_at DESC, a.batch_id DESC) AS r
  FROM appended a JOIN feed_batches b USING (batch_id)) WHERE r = 1"""
)

# Daily sales of accepted completed lines, each file judged against the
# latest completed day of earlier files minus two days.
DAILY_SALES_WITH_LAG = (
    "WITH "
    + APPENDED
    + """,
file_latest AS (
  SELECT b.batch_id, b.landed_at, max(CASE WHEN a.status = 'completed' THEN CAST(a.order_ts AS DATE) END) AS d
  FROM appended a JOIN feed_batches b USING (batch_id) GROUP BY 1, 2),
cutoffs AS (
  SELECT batch_id, max(d) OVER (ORDER BY landed_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 DAY AS cutoff
  FROM file_latest),
counted AS (
  SELECT a.* FROM appended a JOIN cutoffs c USING (batch_id)
  WHERE a.status = 'completed' AND (c.cutoff IS NULL OR CAST(a.order_ts AS DATE) >= c.cutoff))
SELECT CAST(order_ts AS DATE) AS sales_date, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS gross_revenue
FROM counted GROUP BY 1"""
)

# Rows of rejected files without a fault of their own, cleaned after the faulty ones left.
RECOVERED_ROWS = "WITH " + OUTCOMES + """,
sound AS (
  SELECT p.* FROM parsed p JOIN outcomes o USING (batch_id)
  WHERE o.outcome <> 'loaded' AND p.batch_id NOT IN (SELECT batch_id FROM missing)
    AND COLUMNS(p.*) IS NOT NULL AND quantity = floor(quantity) AND quantity <= 2147483647
    AND unit_price < 9999999999.995 AND length(currency) <= 3 AND length(country) <= 64 AND length(status) <= 16
),
recovered AS (WITH """ + CLEANING.replace("FROM parsed", "FROM sound") + """ SELECT * FROM cleaned)
SELECT batch_id, line_no, order_id, order_line_id, order_ts, customer_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(round(CAST(unit_price AS DECIMAL(38, 12)), 2) AS DECIMAL(12, 2)) AS unit_price, currency, country, status, updated_at
FROM recovered"""
