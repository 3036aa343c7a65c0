"""The streaming totals stated as plain SQL over the raw feeds (DuckDB dialect)."""

CURRENT_ORDERS = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, id
      ORDER BY updated_at DESC, run_id DESC, page_no DESC, position DESC) AS rn
    FROM order_feed) WHERE rn = 1)"""

STREAM_DAILY_REVENUE_SQL = "WITH" + CURRENT_ORDERS + """
SELECT users_stores_id, CAST(timezone('UTC', processed_at) AS DATE) AS sales_date,
       count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
FROM current_orders WHERE processed_at IS NOT NULL GROUP BY ALL"""

STREAM_KPI_TOTALS_SQL = "WITH" + CURRENT_ORDERS + """,
refunded AS (SELECT DISTINCT users_stores_id, order_id FROM refund_feed)
SELECT o.users_stores_id, count(*) AS total_orders,
       CAST(sum(o.total_price) AS DECIMAL(38,2)) AS total_sales,
       count(DISTINCT o.email) AS total_customers,
       count(r.order_id) AS refunded_orders
FROM current_orders o LEFT JOIN refunded r
  ON r.users_stores_id = o.users_stores_id AND r.order_id = o.id
GROUP BY ALL"""
