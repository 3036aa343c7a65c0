"""Store directory, audit and child-fetch jobs stated as SQL over the raw tables (DuckDB)."""

from storeline.plans.reports_sql import CURRENT_ORDERS, CURRENT_PRODUCTS, KPI_CTE, WINDOW_ORDERS_CTE


def _current(table: str) -> str:
    return f"""
current_{table} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, id
      ORDER BY updated_at DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM {table}) WHERE rn = 1)"""


CURRENT_ORDERS_SQL = "WITH" + CURRENT_ORDERS + """
SELECT users_stores_id, id, order_name, email, created_at, processed_at, updated_at,
       cancelled_at, financial_status, currency, total_price, customer_id, customer_name,
       customer_email, line_items
FROM current_orders"""

CURRENT_PRODUCTS_SQL = "WITH" + CURRENT_PRODUCTS + """
SELECT users_stores_id, id, title, product_type, status, created_at, updated_at, variants
FROM current_products"""

USER_STORES_CTE = """
user_stores AS (
  SELECT u.userid AS user_id, u.username, m.users_stores_id, m.store_id, s.shop_name,
         s.is_active
  FROM user_shops m JOIN app_users u ON u.userid = m.user_id
  JOIN shops s ON s.store_id = m.store_id
  WHERE s.is_active)"""

USER_STORES_SQL = "WITH" + USER_STORES_CTE + """
SELECT * FROM user_stores"""

# Customer ids of good pages, parsed as exact decimals and rounded half up.
CUSTOMER_IDS_CTE = """
good_pages AS (
  SELECT page_id, users_stores_id, run_id, fetched_at,
         json_extract(body, '$.' || regexp_extract(url, '([^/?#]+)\\.json', 1)) AS arr
  FROM customer_pages
  WHERE status = 200 AND json_valid(body)),
records AS (
  SELECT page_id, users_stores_id, run_id, fetched_at, CAST(i - 1 AS INTEGER) AS position,
         arr -> ('$[' || (i - 1) || ']') AS rec
  FROM good_pages, range(1, CAST(json_array_length(arr) AS BIGINT) + 1) r(i)
  WHERE json_type(arr) = 'ARRAY'),
record_ids AS (
  SELECT *, TRY_CAST(ROUND(TRY_CAST(json_extract_string(rec, '$.id') AS DECIMAL(38,6)), 0)
                     AS BIGINT) AS cid
  FROM records)"""

TABLE_COUNTS_CTE = CUSTOMER_IDS_CTE + """,
ids AS (
  SELECT users_stores_id, 'o' AS kind, id FROM order_feed
  UNION SELECT users_stores_id, 'c', cid FROM record_ids WHERE cid IS NOT NULL
  UNION SELECT users_stores_id, 'p', id FROM product_feed
  UNION SELECT users_stores_id, 'r', id FROM refund_feed),
counts AS (
  SELECT users_stores_id,
         count(*) FILTER (WHERE kind = 'o') AS o, count(*) FILTER (WHERE kind = 'c') AS c,
         count(*) FILTER (WHERE kind = 'p') AS p, count(*) FILTER (WHERE kind = 'r') AS r
  FROM ids WHERE id IS NOT NULL GROUP BY ALL),
table_counts AS (
  SELECT t.users_stores_id, coalesce(o, 0) AS total_orders, coalesce(c, 0) AS total_customers,
         coalesce(p, 0) AS total_products, coalesce(r, 0) AS total_refunds
  FROM user_shops t LEFT JOIN counts c ON c.users_stores_id = t.users_stores_id)"""

TABLE_COUNTS_SQL = "WITH" + TABLE_COUNTS_CTE + """
SELECT * FROM table_counts"""

ACTIVE_STORES_PAGE_SQL = "WITH" + USER_STORES_CTE + "," + TABLE_COUNTS_CTE + """
SELECT s.user_id, s.users_stores_id, s.shop_name,
       coalesce(c.total_orders, 0) AS total_orders, coalesce(c.total_customers, 0) AS total_customers,
       coalesce(c.total_products, 0) AS total_products, coalesce(c.total_refunds, 0) AS total_refunds
FROM user_stores s LEFT JOIN table_counts c ON c.users_stores_id = s.users_stores_id"""

USER_STORE_KPIS_SQL = "WITH" + USER_STORES_CTE + "," + KPI_CTE + """
SELECT s.user_id, s.users_stores_id, s.shop_name, k.total_sales, k.total_orders,
       k.avg_order_val, k.total_customers, k.refund_rate
FROM user_stores s LEFT JOIN kpi k ON k.users_stores_id = s.users_stores_id"""

REFUND_FANOUT_SQL = """
WITH r AS (SELECT DISTINCT users_stores_id, id, order_id FROM refund_feed),
per_order AS (SELECT users_stores_id, order_id, count(DISTINCT id) AS n FROM r GROUP BY ALL),
known AS (SELECT DISTINCT users_stores_id, id FROM order_feed)
SELECT users_stores_id,
       count(DISTINCT id) AS refunds,
       (SELECT count(*) FROM per_order p WHERE p.users_stores_id = r.users_stores_id)
         AS refunded_orders,
       (SELECT count(*) FROM per_order p WHERE p.users_stores_id = r.users_stores_id AND n >= 2)
         AS multi_refund_orders,
       count(DISTINCT id) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM known k WHERE k.users_stores_id = r.users_stores_id
                                 AND k.id = r.order_id)) AS orphan_refunds
FROM r GROUP BY users_stores_id"""

ORPHAN_LINE_ITEMS_SQL = "WITH" + CURRENT_ORDERS + """,
lines AS (
  SELECT users_stores_id, li.product_id, li.quantity, li.price
  FROM current_orders, unnest(line_items) AS t(li))
SELECT users_stores_id, product_id, count(*) AS lines,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM lines l
WHERE product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM product_feed p WHERE p.users_stores_id = l.users_stores_id AND p.id = l.product_id)
GROUP BY ALL"""


def _dupes(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, users_stores_id, run_id, sum(n) AS rows, count(*) AS ids,
       count(*) FILTER (WHERE n > 1) AS repeated_ids, sum(n - d) AS exact_copies
FROM (SELECT users_stores_id, run_id, id, sum(c) AS n, count(*) AS d
      FROM (SELECT users_stores_id, run_id, id, count(*) AS c
            FROM (SELECT *, md5(CAST(x AS VARCHAR)) AS h FROM {feed} x)
            GROUP BY users_stores_id, run_id, id, h)
      GROUP BY ALL)
GROUP BY ALL"""


DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _dupes(f) + ")"
    for f in ("order_feed", "product_feed", "variant_feed", "inventory_item_feed", "refund_feed"))


def _summary(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, s.users_stores_id, s.run_id, s.rows, s.ids, s.min_updated_at,
       s.max_updated_at,
       (SELECT count(*) FROM {feed} f WHERE f.users_stores_id = s.users_stores_id
          AND f.run_id = s.run_id AND f.updated_at < s.prior) AS late_rows
FROM (SELECT *, max(max_updated_at) OVER (PARTITION BY users_stores_id ORDER BY run_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT users_stores_id, run_id, count(*) AS rows, count(DISTINCT id) AS ids,
                   min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
            FROM {feed} GROUP BY ALL)) s"""


SYNC_RUN_SUMMARY_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _summary(f) + ")"
    for f in ("order_feed", "product_feed", "variant_feed", "inventory_item_feed"))

PRODUCT_VARIANT_INVENTORY_LINKS_SQL = ("WITH" + _current("variant_feed") + ","
                                       + _current("product_feed") + ","
                                       + _current("inventory_item_feed") + """
SELECT v.users_stores_id, v.id AS variant_id, v.product_id,
       p.id IS NOT NULL AS product_known,
       coalesce(len(list_filter(p.variants, lambda e: e.id = v.id)) > 0, false) AS listed,
       i.id IS NOT NULL AS item_known,
       coalesce(len(list_filter(p.variants, lambda e: e.id = v.id)) > 0
                AND list_filter(p.variants, lambda e: e.id = v.id)[1].price = v.price, false)
         AS price_agrees
FROM current_variant_feed v
LEFT JOIN current_product_feed p ON p.users_stores_id = v.users_stores_id AND p.id = v.product_id
LEFT JOIN current_inventory_item_feed i
  ON i.users_stores_id = v.users_stores_id AND i.id = v.inventory_item_id""")

INVENTORY_ITEM_IDS_CTE = """
wanted AS (
  SELECT DISTINCT users_stores_id, v.inventory_item_id
  FROM product_feed, unnest(variants) AS t(v)
  WHERE run_id = 2 AND v.inventory_item_id IS NOT NULL)"""

INVENTORY_ITEM_IDS_SQL = "WITH" + INVENTORY_ITEM_IDS_CTE + """
SELECT * FROM wanted"""

INVENTORY_ITEMS_BY_IDS_SQL = "WITH" + INVENTORY_ITEM_IDS_CTE + """
SELECT users_stores_id, id, sku, cost, tracked, updated_at FROM (
  SELECT i.*, row_number() OVER (PARTITION BY i.users_stores_id, i.id
                                 ORDER BY updated_at DESC, fetched_at DESC) AS rn
  FROM inventory_item_feed i JOIN wanted w
    ON w.users_stores_id = i.users_stores_id AND w.inventory_item_id = i.id
  WHERE i.run_id <= 2) WHERE rn = 1"""

REFUNDS_OF_ORDERS_SQL = """
WITH parents AS (SELECT DISTINCT users_stores_id, id FROM order_feed WHERE run_id = 2)
SELECT users_stores_id, order_id, id, created_at, amount FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY run_id DESC, fetched_at DESC) AS rn
  FROM refund_feed r JOIN parents p ON p.users_stores_id = r.users_stores_id AND p.id = r.order_id
  WHERE r.run_id <= 2) WHERE rn = 1"""

UNION_BATCHES_SQL = """
SELECT 'orders' AS source, users_stores_id, id, updated_at, total_price,
       CAST(NULL AS BIGINT) AS order_id, run_id FROM order_feed
UNION ALL
SELECT 'refunds', users_stores_id, id, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS DECIMAL(18,2)),
       order_id, run_id FROM refund_feed"""

INSERT_NEW_KEYS_SQL = """
SELECT store_id, name, row_number() OVER (PARTITION BY name ORDER BY store_id) = 1 AS inserted
FROM (SELECT store_id, lower(trim(shop_name, ' ')) AS name FROM shops)"""

VARIANT_PRICE_HISTORY_SQL = """
WITH v AS (
  SELECT users_stores_id, id AS variant_id, updated_at, price, min(fetched_at) AS fetched_at,
         min(run_id) AS run_id, min(product_id) AS product_id
  FROM variant_feed GROUP BY users_stores_id, id, updated_at, price),
m AS (
  SELECT *, lag(price) OVER w AS previous_price, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY users_stores_id, variant_id
                      ORDER BY updated_at, fetched_at, price))
SELECT users_stores_id, variant_id, product_id, updated_at, run_id, previous_price, price
FROM m WHERE rn = 1 OR price IS DISTINCT FROM previous_price"""

INVENTORY_COST_MARGIN_SQL = ("WITH" + WINDOW_ORDERS_CTE + ","
                             + _current("variant_feed") + "," + _current("inventory_item_feed")
                             + """,
lines AS (
  SELECT users_stores_id, li.product_id, li.variant_id, li.quantity,
         li.quantity * li.price AS revenue
  FROM window_orders, unnest(line_items) AS t(li)),
j AS (
  SELECT l.*, i.cost FROM lines l
  LEFT JOIN current_variant_feed v ON v.users_stores_id = l.users_stores_id AND v.id = l.variant_id
  LEFT JOIN current_inventory_item_feed i
    ON i.users_stores_id = l.users_stores_id AND i.id = v.inventory_item_id),
agg AS (
  SELECT users_stores_id, product_id, count(*) AS lines,
         count(*) FILTER (WHERE cost IS NULL) AS lines_without_cost,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(quantity * cost), 0) AS DECIMAL(38,2)) AS cost
  FROM j WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(revenue - cost AS DECIMAL(38,2)) AS margin FROM agg""")

SALES_RESTATEMENTS_SQL = """
WITH runs AS (SELECT DISTINCT users_stores_id, run_id AS run FROM order_feed),
states AS (
  SELECT r.run, o.*, min(o.run_id) OVER (PARTITION BY o.users_stores_id, r.run, o.id) AS first_run
  FROM runs r JOIN order_feed o ON o.users_stores_id = r.users_stores_id AND o.run_id <= r.run
  QUALIFY row_number() OVER (PARTITION BY o.users_stores_id, r.run, o.id
                             ORDER BY updated_at DESC, run_id DESC, page_no DESC, position DESC) = 1),
totals AS (
  SELECT users_stores_id, run, CAST(date_trunc('month', processed_at) AS DATE) AS month, count(*) AS orders,
         coalesce(sum(total_price), 0) AS sales, coalesce(sum(total_price) FILTER (WHERE first_run = run), 0) AS fresh
  FROM states GROUP BY ALL),
grid AS (
  SELECT r.users_stores_id, r.run, m.month, coalesce(t.orders, 0) AS orders, coalesce(t.sales, 0) AS sales,
         coalesce(t.fresh, 0) AS fresh
  FROM runs r JOIN (SELECT DISTINCT users_stores_id, month FROM totals) m USING (users_stores_id)
  LEFT JOIN totals t ON t.users_stores_id = r.users_stores_id AND t.run = r.run AND t.month = m.month),
steps AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(sales, 1, 0) OVER w AS sales_before
  FROM grid WINDOW w AS (PARTITION BY users_stores_id, month ORDER BY run))
SELECT users_stores_id, run AS run_id, month, orders, CAST(sales AS DECIMAL(38,2)) AS total_sales,
       CAST(fresh AS DECIMAL(38,2)) AS new_sales, CAST(sales - sales_before - fresh AS DECIMAL(38,2)) AS restated_sales
FROM steps WHERE orders <> orders_before OR sales <> sales_before"""

LIST_PRICE_DEVIATIONS_SQL = ("WITH" + CURRENT_ORDERS + """,
lines AS (
  SELECT o.users_stores_id, o.id AS order_id, o.created_at, CAST(i - 1 AS INTEGER) AS line_index, o.line_items[i] AS l
  FROM current_orders o JOIN user_shops u USING (users_stores_id)
  JOIN shops s ON s.store_id = u.store_id AND s.currency = o.currency, unnest(range(1, len(o.line_items) + 1)) AS t(i)),
listed AS (
  SELECT n.*, v.price AS list_price, v.updated_at AS list_since
  FROM lines n JOIN variant_feed v
    ON v.users_stores_id = n.users_stores_id AND v.id = n.l.variant_id AND v.updated_at <= n.created_at
  QUALIFY row_number() OVER (PARTITION BY n.users_stores_id, order_id, line_index
                             ORDER BY v.updated_at DESC, v.fetched_at DESC, v.run_id DESC) = 1)
SELECT users_stores_id, order_id, line_index, l.variant_id AS variant_id, l.quantity AS quantity, l.price AS price,
       list_price, list_since, CAST((list_price - l.price) * l.quantity AS DECIMAL(38,2)) AS loss
FROM listed WHERE l.price <> list_price""")
