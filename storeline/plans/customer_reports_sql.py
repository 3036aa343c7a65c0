"""Customer-page jobs stated as SQL over the raw pages (DuckDB dialect)."""

from storeline.plans.audit_reports_sql import CUSTOMER_IDS_CTE
from storeline.plans.reports_sql import CURRENT_ORDERS

INTEGER_TEXT = r"'\s*[+-]?[0-9]+\s*'"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_TEXT}) THEN TRY_CAST(trim({expr}) AS BIGINT) END"


PARSED_CTE = CUSTOMER_IDS_CTE + f""",
fields AS (
  SELECT page_id, position, users_stores_id, run_id, fetched_at, rec, cid,
         json_type(rec, '$.id') AS id_type,
         json_extract_string(rec, '$.created_at') AS t_created,
         json_extract_string(rec, '$.updated_at') AS t_updated,
         json_extract_string(rec, '$.orders_count') AS t_count,
         json_extract_string(rec, '$.total_spent') AS t_spent,
         nullif(json_extract_string(rec, '$.last_order_id'), '') AS t_last,
         json_type(rec, '$.verified_email') AS b_verified,
         json_type(rec, '$.tax_exempt') AS b_exempt
  FROM record_ids),
typed AS (
  SELECT *,
         TRY_CAST(t_created AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(t_updated AS TIMESTAMPTZ) AS updated_at,
         {_int('t_count')} AS orders_count,
         TRY_CAST(t_spent AS DECIMAL(18,2)) AS total_spent,
         {_int('t_last')} AS last_order_id,
         CASE WHEN b_verified = 'BOOLEAN' THEN json_extract(rec, '$.verified_email')::BOOLEAN END
           AS verified_email,
         CASE WHEN b_exempt = 'BOOLEAN' THEN json_extract(rec, '$.tax_exempt')::BOOLEAN END
           AS tax_exempt
  FROM fields),
checked AS (
  SELECT *,
    CASE WHEN id_type IS NULL OR id_type = 'NULL' THEN 'id'
         WHEN cid IS NULL THEN 'id'
         WHEN t_created IS NOT NULL AND created_at IS NULL THEN 'created_at'
         WHEN t_updated IS NOT NULL AND updated_at IS NULL THEN 'updated_at'
         WHEN t_count IS NOT NULL AND orders_count IS NULL THEN 'orders_count'
         WHEN t_spent IS NOT NULL AND total_spent IS NULL THEN 'total_spent'
         WHEN t_last IS NOT NULL AND last_order_id IS NULL THEN 'last_order_id'
         WHEN b_verified IS NOT NULL AND b_verified NOT IN ('NULL', 'BOOLEAN') THEN 'verified_email'
         WHEN b_exempt IS NOT NULL AND b_exempt NOT IN ('NULL', 'BOOLEAN') THEN 'tax_exempt'
    END AS fail_field,
    CASE WHEN id_type IS NULL OR id_type = 'NULL' THEN 'missing'
         WHEN cid IS NULL THEN 'not_numeric' ELSE 'bad_cast' END AS fail_kind
  FROM typed),
parsed AS (
  SELECT page_id, position, users_stores_id, run_id, cid AS customer_id, created_at,
         updated_at, json_extract_string(rec, '$.first_name') AS first_name,
         json_extract_string(rec, '$.last_name') AS last_name, orders_count,
         json_extract_string(rec, '$.state') AS state, total_spent, last_order_id,
         nullif(json_extract_string(rec, '$.note'), '') AS note, verified_email,
         nullif(json_extract_string(rec, '$.multipass_identifier'), '') AS multipass_identifier,
         tax_exempt, nullif(json_extract_string(rec, '$.tags'), '') AS tags,
         nullif(json_extract_string(rec, '$.last_order_name'), '') AS last_order_name,
         json_extract_string(rec, '$.email') AS email,
         nullif(json_extract_string(rec, '$.phone'), '') AS phone,
         json_extract_string(rec, '$.currency') AS currency,
         fetched_at, rec
  FROM checked WHERE fail_field IS NULL),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, customer_id
      ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM parsed) WHERE rn = 1)"""

CLEAN_IDS_SQL = "WITH" + CUSTOMER_IDS_CTE + """
SELECT page_id, position, users_stores_id, cid AS id FROM record_ids WHERE cid IS NOT NULL"""

PARSE_CUSTOMERS_SQL = "WITH" + PARSED_CTE + """
SELECT * EXCLUDE (fetched_at, rec) FROM parsed"""

CUSTOMER_RECORD_QUARANTINE_SQL = "WITH" + PARSED_CTE + """
SELECT page_id, position, users_stores_id, run_id, fail_field AS field,
       CASE WHEN fail_field = 'id' THEN fail_kind ELSE 'bad_cast' END AS reason,
       CAST(json_extract(rec, '$.' || fail_field) AS VARCHAR) AS value
FROM checked WHERE fail_field IS NOT NULL"""

PAGE_QUALITY_REPORT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'throttled'
                 WHEN NOT json_valid(body) THEN 'bad_json'
                 WHEN json_type(json_extract(body, '$.' || regexp_extract(url, '([^/?#]+)\\.json', 1)))
                      IS DISTINCT FROM 'ARRAY' THEN 'wrong_key'
                 ELSE 'good' END AS kind
  FROM customer_pages),
g AS (
  SELECT *, CASE WHEN kind = 'good' THEN json_array_length(json_extract(body,
              '$.' || regexp_extract(url, '([^/?#]+)\\.json', 1))) ELSE 0 END AS n,
         kind = 'good' AND row_number() OVER (PARTITION BY users_stores_id, run_id, url, kind
                                              ORDER BY page_id) > 1 AS rep
  FROM k)
SELECT users_stores_id, run_id, count(*) AS pages,
       count(*) FILTER (WHERE kind = 'throttled') AS throttled,
       count(*) FILTER (WHERE kind = 'bad_json') AS bad_json,
       count(*) FILTER (WHERE kind = 'wrong_key') AS wrong_key,
       count(*) FILTER (WHERE kind = 'good') AS good,
       count(*) FILTER (WHERE rep) AS repeated,
       CAST(sum(n) AS BIGINT) AS records
FROM g GROUP BY ALL"""

RECENT_CUSTOMERS_SQL = "WITH" + PARSED_CTE + """
SELECT users_stores_id,
       CAST(row_number() OVER (PARTITION BY users_stores_id
                               ORDER BY updated_at DESC NULLS FIRST, customer_id) AS INTEGER) AS rank,
       customer_id, updated_at, first_name, last_name, email
FROM newest"""

CUSTOMER_ORDERS_RECONCILE_SQL = "WITH" + PARSED_CTE + "," + CURRENT_ORDERS + """,
counted AS (
  SELECT users_stores_id, customer_id, count(*) AS n, sum(total_price) AS s
  FROM current_orders WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT c.users_stores_id, c.customer_id, c.orders_count AS stated_orders,
       coalesce(o.n, 0) AS counted_orders, c.total_spent AS stated_spent,
       CAST(coalesce(o.s, 0) AS DECIMAL(38,2)) AS counted_spent,
       coalesce(c.orders_count = coalesce(o.n, 0) AND c.total_spent = coalesce(o.s, 0), false)
         AS matches
FROM newest c LEFT JOIN counted o USING (users_stores_id, customer_id)"""

EXPLODE_CUSTOMER_ADDRESSES_SQL = "WITH" + PARSED_CTE + """,
arr AS (
  SELECT users_stores_id, customer_id,
         CASE json_type(rec, '$.addresses')
              WHEN 'ARRAY' THEN json_extract(rec, '$.addresses')
              WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(rec, '$.addresses'))
                                       THEN json(json_extract_string(rec, '$.addresses')) END
         END AS a
  FROM newest)
SELECT users_stores_id, customer_id, CAST(i - 1 AS INTEGER) AS address_index,
       json_extract_string(a, '$[' || (i - 1) || '].city') AS city,
       json_extract_string(a, '$[' || (i - 1) || '].country_code') AS country_code,
       json_extract_string(a, '$[' || (i - 1) || '].zip') AS zip,
       TRY_CAST(json_extract(a, '$[' || (i - 1) || '].default') AS BOOLEAN) AS is_default
FROM arr, range(1, CAST(json_array_length(a) AS BIGINT) + 1) r(i)
WHERE json_type(a) = 'ARRAY'"""
