"""Loads and bookmark jobs stated as SQL over the raw tables (DuckDB dialect)."""

ORDER_COLUMNS = """users_stores_id, id, order_name, email, created_at, processed_at, updated_at,
       cancelled_at, financial_status, currency, total_price, customer_id, customer_name,
       customer_email, line_items"""

ORDERS_FULL_LOAD_SQL = f"""
SELECT {ORDER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY users_stores_id, id
                               ORDER BY page_no, position, fetched_at) AS rn
  FROM order_feed WHERE run_id = 1) WHERE rn = 1"""

# Bookmark in force at run r: the greatest updated_at of the tenant's earlier runs.
ORDERS_REPLAY_CTE = """
per_run AS (
  SELECT users_stores_id, run_id, max(updated_at) AS run_max FROM order_feed
  WHERE run_id <= 18 GROUP BY ALL),
marks AS (
  SELECT *, max(run_max) OVER (PARTITION BY users_stores_id ORDER BY run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark
  FROM per_run),
tagged AS (
  SELECT f.*, m.bookmark,
         f.run_id = 1 OR m.bookmark IS NULL OR f.updated_at >= m.bookmark AS accepted
  FROM order_feed f JOIN marks m USING (users_stores_id, run_id)),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, id
      ORDER BY run_id DESC,
               CASE WHEN run_id = 1 THEN NULL ELSE updated_at END DESC NULLS LAST,
               CASE WHEN run_id = 1 THEN -page_no ELSE page_no END DESC,
               CASE WHEN run_id = 1 THEN -position ELSE position END DESC,
               CASE WHEN run_id = 1 THEN -epoch_us(fetched_at) ELSE epoch_us(fetched_at) END DESC
    ) AS rn
    FROM tagged WHERE accepted) WHERE rn = 1)"""

ORDERS_INCREMENTAL_LOAD_SQL = "WITH" + ORDERS_REPLAY_CTE + f"""
SELECT {ORDER_COLUMNS} FROM stored"""

MISSED_LATE_UPDATES_SQL = "WITH" + ORDERS_REPLAY_CTE + """
SELECT DISTINCT t.users_stores_id, t.id, t.run_id, t.updated_at AS skipped_updated_at,
       s.updated_at AS stored_updated_at, t.bookmark
FROM tagged t LEFT JOIN stored s USING (users_stores_id, id)
WHERE NOT t.accepted AND (s.updated_at IS NULL OR t.updated_at > s.updated_at)"""

SEED_BOOKMARKS_SQL = """
SELECT users_stores_id, table_name, load_type, last_watermark FROM sync_bookmarks
UNION ALL
SELECT t.users_stores_id, n.table_name, NULL, NULL
FROM user_shops t,
     (VALUES ('customers'), ('orders'), ('products'), ('inventory_items'), ('refunds'),
             ('variants'), ('transactions'), ('fulfillments')) n(table_name)
WHERE NOT EXISTS (SELECT 1 FROM sync_bookmarks b
                  WHERE b.users_stores_id = t.users_stores_id AND b.table_name = n.table_name)"""

ADVANCE_BOOKMARKS_SQL = """
WITH batch AS (SELECT users_stores_id, max(updated_at) AS m FROM order_feed
               WHERE run_id = 2 GROUP BY ALL)
SELECT b.users_stores_id, b.table_name,
       CASE WHEN b.table_name = 'orders' AND x.m IS NOT NULL THEN 'Incremental'
            ELSE b.load_type END AS load_type,
       CASE WHEN b.table_name = 'orders' AND x.m IS NOT NULL
            THEN greatest(coalesce(b.last_watermark, x.m), x.m)
            ELSE b.last_watermark END AS last_watermark
FROM sync_bookmarks b LEFT JOIN batch x USING (users_stores_id)
UNION ALL
SELECT x.users_stores_id, 'orders', 'Incremental', x.m FROM batch x
WHERE NOT EXISTS (SELECT 1 FROM sync_bookmarks b
                  WHERE b.users_stores_id = x.users_stores_id AND b.table_name = 'orders')"""

RESET_BOOKMARKS_SQL = """
SELECT users_stores_id, table_name, load_type,
       CASE WHEN table_name = 'orders' THEN NULL ELSE last_watermark END AS last_watermark
FROM sync_bookmarks"""

SYNC_FRESHNESS_SQL = """
WITH grid AS (
  SELECT t.users_stores_id, s.shop_name, n.table_name
  FROM user_shops t LEFT JOIN shops s ON s.store_id = t.store_id,
       (VALUES ('customers'), ('orders'), ('products'), ('inventory_items'), ('refunds'),
               ('variants')) n(table_name)),
j AS (
  SELECT g.*, CASE WHEN b.last_watermark = TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN NULL
                   ELSE b.last_watermark END AS mark
  FROM grid g LEFT JOIN sync_bookmarks b USING (users_stores_id, table_name)),
a AS (
  SELECT *, floor(epoch(TIMESTAMPTZ '2025-06-24 12:00:00+00') - epoch(mark)) AS s FROM j)
SELECT users_stores_id, shop_name, table_name,
       CASE WHEN mark IS NULL THEN 'N/A'
            ELSE strftime(timezone('UTC', mark), '%Y-%m-%d %I:%M:%S %p') END AS last_sync,
       CASE WHEN mark IS NULL THEN 'Never'
            WHEN s < 60 THEN CAST(CAST(s AS BIGINT) AS VARCHAR) || ' seconds ago'
            WHEN s < 3600 THEN CAST(CAST(floor(s / 60) AS BIGINT) AS VARCHAR) || ' minute'
                 || CASE WHEN floor(s / 60) > 1 THEN 's' ELSE '' END || ' ago'
            WHEN s < 86400 THEN CAST(CAST(floor(s / 3600) AS BIGINT) AS VARCHAR) || ' hour'
                 || CASE WHEN floor(s / 3600) > 1 THEN 's' ELSE '' END || ' ago'
            ELSE CAST(CAST(floor(s / 86400) AS BIGINT) AS VARCHAR) || ' day'
                 || CASE WHEN floor(s / 86400) > 1 THEN 's' ELSE '' END || ' ago' END AS age
FROM a"""


def _sync_stores_sql() -> str:
    from storeline.plans.customer_reports_sql import PARSED_CTE
    feeds = "\n  UNION ALL ".join(
        f"SELECT users_stores_id, '{t}' AS table_name, {u} AS updated_at FROM {f} "
        f"WHERE run_id = 2 AND id IS NOT NULL"
        for t, f, u in (("orders", "order_feed", "updated_at"),
                        ("products", "product_feed", "updated_at"),
                        ("variants", "variant_feed", "updated_at"),
                        ("inventory_items", "inventory_item_feed", "updated_at"),
                        ("refunds", "refund_feed", "CAST(NULL AS TIMESTAMPTZ)")))
    return "WITH" + PARSED_CTE + f""",
marks AS (
  SELECT users_stores_id, table_name,
         CASE WHEN last_watermark IN (TIMESTAMPTZ '1900-01-01 00:00:00+00',
                                      TIMESTAMPTZ '2000-01-01 00:00:00+00')
              THEN NULL ELSE last_watermark END AS b
  FROM sync_bookmarks),
feeds AS (
  {feeds}
  UNION ALL SELECT users_stores_id, 'customers', updated_at FROM checked
  WHERE run_id = 2 AND fail_field IS NULL),
errs AS (
  SELECT DISTINCT users_stores_id FROM checked
  WHERE run_id = 2 AND fail_field IS NOT NULL AND fail_field <> 'id'),
counts AS (
  SELECT f.users_stores_id, f.table_name, count(*) AS n
  FROM feeds f LEFT JOIN marks m USING (users_stores_id, table_name)
  WHERE f.table_name = 'refunds' OR m.b IS NULL OR f.updated_at >= m.b
  GROUP BY ALL),
grid AS (
  SELECT t.users_stores_id, n.table_name
  FROM user_shops t,
       (VALUES ('customers'), ('orders'), ('products'), ('inventory_items'), ('refunds'),
               ('variants')) n(table_name))
SELECT g.users_stores_id, g.table_name, 'Incremental' AS mode,
       CAST(CASE WHEN g.table_name = 'customers' AND e.users_stores_id IS NOT NULL THEN 0
                 ELSE coalesce(c.n, 0) END AS BIGINT) AS rows,
       CASE WHEN g.table_name = 'customers' AND e.users_stores_id IS NOT NULL THEN 'error'
            ELSE 'ok' END AS status
FROM grid g
LEFT JOIN counts c USING (users_stores_id, table_name)
LEFT JOIN errs e ON e.users_stores_id = g.users_stores_id AND g.table_name = 'customers'"""


SYNC_STORES_SQL = _sync_stores_sql()


def _catalogue_replay(feed: str, columns: str) -> str:
    """Run 1 keeps the first fetch; later runs keep versions at or after the bookmark."""
    return f"""
WITH per_run AS (
  SELECT users_stores_id, run_id, max(updated_at) AS run_max FROM {feed}
  WHERE run_id <= 18 GROUP BY ALL),
marks AS (
  SELECT *, max(run_max) OVER (PARTITION BY users_stores_id ORDER BY run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bookmark
  FROM per_run),
accepted AS (
  SELECT f.* FROM {feed} f JOIN marks m USING (users_stores_id, run_id)
  WHERE f.run_id = 1 OR m.bookmark IS NULL OR f.updated_at >= m.bookmark)
SELECT {columns} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY users_stores_id, id
    ORDER BY run_id DESC,
             CASE WHEN run_id = 1 THEN -epoch_us(fetched_at) ELSE epoch_us(updated_at) END DESC,
             CASE WHEN run_id = 1 THEN -epoch_us(updated_at) ELSE epoch_us(fetched_at) END DESC
  ) AS rn FROM accepted) WHERE rn = 1"""


PRODUCTS_LOAD_SQL = _catalogue_replay(
    "product_feed", "users_stores_id, id, title, product_type, status, created_at, updated_at, "
                    "variants")
VARIANTS_LOAD_SQL = _catalogue_replay(
    "variant_feed", "users_stores_id, id, product_id, inventory_item_id, title, sku, price, "
                    "updated_at")
INVENTORY_ITEMS_LOAD_SQL = _catalogue_replay(
    "inventory_item_feed", "users_stores_id, id, sku, cost, tracked, country_code_of_origin, "
                           "updated_at")

REFUNDS_LOAD_SQL = """
SELECT users_stores_id, id, order_id, created_at, amount, note FROM (
  SELECT *, row_number() OVER (PARTITION BY users_stores_id, id
                               ORDER BY run_id DESC, fetched_at DESC) AS rn
  FROM refund_feed) WHERE rn = 1"""
