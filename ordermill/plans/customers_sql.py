"""Reference SQL (DuckDB dialect) for the customer history jobs."""

ATTRIBUTES = """
attributes AS (
  SELECT customer_id, country, status, updated_at FROM (
    SELECT customer_id, substring(country, 1, 64) AS country, substring(status, 1, 16) AS status, updated_at,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY updated_at DESC NULLS LAST, substring(country, 1, 64) DESC NULLS LAST,
                                       substring(status, 1, 16) DESC NULLS LAST) AS attribute_rank
    FROM raw_orders WHERE customer_id IS NOT NULL) WHERE attribute_rank = 1
)"""

LATEST_CUSTOMER_ATTRIBUTES = "WITH " + ATTRIBUTES + "\nSELECT * FROM attributes"

# Time as text: seconds, then the fraction without trailing zeros when it is not zero.
VERSION_ID = """md5(CAST(customer_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond(updated_at) % 1000000 = 0 THEN ''
          ELSE '.' || rtrim(lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') END)"""

INITIAL_HISTORY = (
    "WITH "
    + ATTRIBUTES
    + f"""
SELECT customer_id, country, status, updated_at, {VERSION_ID} AS version_id,
       updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM attributes"""
)

MERGED_HISTORY = (
    "WITH "
    + ATTRIBUTES
    + f""",
open_from AS (SELECT customer_id, max(valid_from) AS m FROM customer_snapshot WHERE valid_to IS NULL GROUP BY 1),
newer AS (
  SELECT a.* FROM attributes a LEFT JOIN open_from o USING (customer_id)
  WHERE o.m IS NULL OR a.updated_at > o.m),
closing AS (SELECT n.customer_id, n.updated_at AS close_at FROM newer n JOIN open_from o USING (customer_id))
SELECT customer_id, country, status, updated_at, version_id, valid_from, valid_to
FROM customer_snapshot WHERE valid_to IS NOT NULL
UNION ALL
SELECT s.customer_id, s.country, s.status, s.updated_at, s.version_id, s.valid_from, c.close_at
FROM customer_snapshot s LEFT JOIN closing c USING (customer_id) WHERE s.valid_to IS NULL
UNION ALL
SELECT customer_id, country, status, updated_at, {VERSION_ID}, updated_at, CAST(NULL AS TIMESTAMP) FROM newer"""
)

CUSTOMER_DIMENSION = """
SELECT customer_id, country, status, valid_from, valid_to, valid_to IS NULL AS is_current FROM customer_snapshot"""

CURRENT_CUSTOMER_VERSIONS = """
SELECT customer_id, country, status, valid_from FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC NULLS LAST, version_id DESC NULLS LAST) AS r
  FROM customer_snapshot WHERE valid_to IS NULL) WHERE r = 1"""

# Pairs are listed outright here; the Spark job counts them without pairing.
HISTORY_VIOLATIONS = """
WITH v AS (SELECT row_number() OVER () AS i, * FROM customer_snapshot),
pairs AS (
  SELECT a.customer_id, count(*) AS n FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.i < b.i
  WHERE a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31')
    AND a.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31')
  GROUP BY 1),
opens AS (SELECT customer_id, count(*) FILTER (WHERE valid_to IS NULL) AS open_versions FROM customer_snapshot GROUP BY 1)
SELECT o.customer_id, CAST(o.open_versions AS BIGINT) AS open_versions, CAST(coalesce(p.n, 0) AS BIGINT) AS overlapping_pairs
FROM opens o LEFT JOIN pairs p USING (customer_id)
WHERE o.open_versions > 1 OR coalesce(p.n, 0) > 0"""

REBUILT_HISTORY = f"""
WITH versions AS (
  SELECT * FROM (
    SELECT customer_id, substring(country, 1, 64) AS country, substring(status, 1, 16) AS status, updated_at,
           row_number() OVER (PARTITION BY customer_id, updated_at
                              ORDER BY substring(country, 1, 64) DESC NULLS LAST, substring(status, 1, 16) DESC NULLS LAST) AS nth
    FROM raw_orders WHERE customer_id IS NOT NULL) WHERE nth = 1
)
SELECT customer_id, country, status, updated_at, {VERSION_ID} AS version_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM versions"""
