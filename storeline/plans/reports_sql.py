"""The dashboard reports stated as plain SQL over the raw tables (DuckDB dialect).

Each constant computes the same rows as the report of the same name in
``storeline.plans.reports`` with its default parameters; the tests run both and
compare. Tables are referred to by name (``order_feed``, ``product_feed``, ...).
"""

CURRENT_ORDERS = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, id
      ORDER BY updated_at DESC NULLS LAST, run_id DESC NULLS LAST,
               page_no DESC NULLS LAST, position DESC NULLS LAST) AS rn
    FROM order_feed) WHERE rn = 1)"""

WINDOW_ORDERS_CTE = CURRENT_ORDERS + """,
window_orders AS (
  SELECT * FROM current_orders
  WHERE processed_at IS NOT NULL
    AND CAST(timezone('UTC', processed_at) AS DATE)
        BETWEEN DATE '2024-06-25' AND DATE '2025-06-24')"""

LINES_CTE = WINDOW_ORDERS_CTE + """,
lines AS (
  SELECT users_stores_id, id AS order_id, CAST(i - 1 AS INTEGER) AS line_index,
         line_items[i].id AS line_id, line_items[i].product_id AS product_id,
         line_items[i].quantity AS quantity, line_items[i].price AS price,
         CAST(line_items[i].quantity * line_items[i].price AS DECIMAL(38,2)) AS revenue
  FROM window_orders, range(1, len(line_items) + 1) r(i))"""

CURRENT_PRODUCTS = """
current_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY users_stores_id, id
      ORDER BY updated_at DESC NULLS LAST, fetched_at DESC NULLS LAST) AS rn
    FROM product_feed) WHERE rn = 1)"""

PRODUCT_REVENUE_CTE = LINES_CTE + """,
product_revenue AS (
  SELECT users_stores_id, product_id,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS quantity
  FROM lines WHERE product_id IS NOT NULL GROUP BY ALL),""" + CURRENT_PRODUCTS + """,
titled AS (
  SELECT r.users_stores_id, r.product_id, p.title AS products, r.revenue, r.quantity
  FROM product_revenue r JOIN current_products p
    ON p.users_stores_id = r.users_stores_id AND p.id = r.product_id)"""

WINDOW_ORDERS_SQL = "WITH" + WINDOW_ORDERS_CTE + """
SELECT users_stores_id, id, processed_at, created_at, total_price, email FROM window_orders"""

EXPLODE_LINE_ITEMS_SQL = "WITH" + LINES_CTE + """
SELECT users_stores_id, order_id, line_index, line_id, product_id, quantity, price FROM lines"""

LINE_REVENUE_SQL = "WITH" + LINES_CTE + """
SELECT users_stores_id, order_id, line_index, product_id, quantity, price, revenue FROM lines"""

PRODUCT_REVENUE_SQL = "WITH" + PRODUCT_REVENUE_CTE + """
SELECT * FROM product_revenue"""

PRODUCT_REVENUE_TITLED_SQL = "WITH" + PRODUCT_REVENUE_CTE + """
SELECT * FROM titled"""


def _top(k: int) -> str:
    return """,
top AS (
  SELECT * FROM (
    SELECT users_stores_id,
           CAST(row_number() OVER (PARTITION BY users_stores_id
                                   ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
           product_id, products, revenue, quantity
    FROM titled) WHERE rank <= %d)""" % k


TOP_PRODUCTS_SQL = "WITH" + PRODUCT_REVENUE_CTE + _top(10) + """
SELECT * FROM top"""

REVENUE_SHARE_SQL = "WITH" + PRODUCT_REVENUE_CTE + _top(8) + """,
by_title AS (
  SELECT users_stores_id, products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM top GROUP BY ALL)
SELECT users_stores_id, products, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY users_stores_id) = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE)
                 / CAST(sum(revenue) OVER (PARTITION BY users_stores_id) AS DOUBLE) END AS share
FROM by_title"""

BEST_WORST_LINE_SQL = "WITH" + LINES_CTE + """,
ranked AS (
  SELECT users_stores_id, product_id, revenue,
         row_number() OVER (PARTITION BY users_stores_id
                            ORDER BY revenue DESC, product_id ASC NULLS LAST) AS best_rn,
         row_number() OVER (PARTITION BY users_stores_id
                            ORDER BY revenue ASC, product_id ASC NULLS LAST) AS worst_rn
  FROM lines WHERE revenue IS NOT NULL)
SELECT b.users_stores_id, b.product_id AS best_product_id, b.revenue AS best_revenue,
       w.product_id AS worst_product_id, w.revenue AS worst_revenue
FROM ranked b JOIN ranked w ON b.users_stores_id = w.users_stores_id
WHERE b.best_rn = 1 AND w.worst_rn = 1"""

KPI_CTE = WINDOW_ORDERS_CTE + """,
refunded AS (SELECT DISTINCT users_stores_id, order_id FROM refund_feed),
flagged AS (
  SELECT o.*, r.order_id IS NOT NULL AS refunded
  FROM window_orders o LEFT JOIN refunded r
    ON r.users_stores_id = o.users_stores_id AND r.order_id = o.id),
agg AS (
  SELECT users_stores_id, sum(total_price) AS s, count(*) AS n,
         count(DISTINCT email) AS c, sum(CAST(refunded AS BIGINT)) AS r
  FROM flagged GROUP BY ALL),
kpi AS (
  SELECT t.users_stores_id,
         CAST(coalesce(a.s, 0) AS DECIMAL(38,2)) AS total_sales,
         CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0
              ELSE CAST(coalesce(a.s, 0) AS DOUBLE) / a.n END AS avg_order_val,
         CAST(coalesce(a.c, 0) AS BIGINT) AS total_customers,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0
              ELSE CAST(a.r AS DOUBLE) / a.n END AS refund_rate
  FROM user_shops t LEFT JOIN agg a ON a.users_stores_id = t.users_stores_id)"""

KPI_SUMMARY_SQL = "WITH" + KPI_CTE + """
SELECT * FROM kpi"""

STORE_SALES_RANKING_SQL = "WITH" + KPI_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, users_stores_id) AS INTEGER) AS rank,
       users_stores_id, total_sales, total_orders,
       CASE WHEN sum(total_sales) OVER () = 0 THEN 0.0
            ELSE CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM kpi"""

DAILY_ORDERS_REVENUE_SQL = "WITH" + WINDOW_ORDERS_CTE + """
SELECT users_stores_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(*) AS orders, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS revenue
FROM window_orders GROUP BY ALL"""

SALES_OVER_TIME_SQL = "WITH" + WINDOW_ORDERS_CTE + """
SELECT users_stores_id, CAST(timezone('UTC', processed_at) AS DATE) AS sales_date,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_sales
FROM window_orders GROUP BY ALL"""

TRAILING_REVENUE_SQL = "WITH" + WINDOW_ORDERS_CTE + """,
recent AS (
  SELECT users_stores_id, sum(total_price) AS s FROM window_orders
  WHERE created_at >= TIMESTAMPTZ '2025-06-24 12:00:00+00' - INTERVAL 168 HOUR GROUP BY ALL)
SELECT t.users_stores_id, CAST(coalesce(r.s, 0) AS DECIMAL(38,2)) AS revenue_7d
FROM user_shops t LEFT JOIN recent r ON r.users_stores_id = t.users_stores_id"""

CUSTOMER_LTV_SQL = "WITH" + WINDOW_ORDERS_CTE + """,
agg AS (
  SELECT users_stores_id, customer_id, customer_name, customer_email, currency,
         count(*) AS orders, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_spent
  FROM window_orders
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
    AND customer_email IS NOT NULL AND currency IS NOT NULL
  GROUP BY ALL)
SELECT users_stores_id,
       CAST(row_number() OVER (PARTITION BY users_stores_id
            ORDER BY total_spent DESC, customer_id, customer_name, customer_email, currency)
            AS INTEGER) AS rank,
       customer_id, customer_name, customer_email, currency, orders, total_spent
FROM agg"""

DAILY_REVENUE_LOCAL_TIME_SQL = "WITH" + CURRENT_ORDERS + """,
zones AS (
  SELECT u.users_stores_id, coalesce(s.iana_timezone, 'UTC') AS zone
  FROM user_shops u LEFT JOIN shops s ON s.store_id = u.store_id),
dated AS (
  SELECT o.users_stores_id, o.total_price,
         CAST(timezone(coalesce(z.zone, 'UTC'), o.processed_at) AS DATE) AS local_date
  FROM current_orders o LEFT JOIN zones z ON z.users_stores_id = o.users_stores_id
  WHERE o.processed_at IS NOT NULL)
SELECT users_stores_id, local_date, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
FROM dated WHERE local_date BETWEEN DATE '2024-06-25' AND DATE '2025-06-24'
GROUP BY ALL"""


def _presets(d: str) -> str:
    """The sixteen presets for the date expression ``d`` as rows (preset, start, end)."""
    w, m, q, y = (f"CAST(date_trunc('{u}', {d}) AS DATE)" for u in ("week", "month", "quarter",
                                                                   "year"))
    rows = [
        ("Today", d, d), ("Yesterday", f"{d} - 1", f"{d} - 1"),
        ("Last 7 days", f"{d} - 6", d), ("Last 30 days", f"{d} - 29", d),
        ("Last 60 days", f"{d} - 59", d), ("Last 90 days", f"{d} - 89", d),
        ("Last 365 days", f"{d} - 364", d),
        ("Last week", f"{w} - 7", f"{w} - 1"),
        ("Last month", f"CAST({m} - INTERVAL 1 MONTH AS DATE)", f"{m} - 1"),
        ("Last quarter", f"CAST({q} - INTERVAL 3 MONTH AS DATE)", f"{q} - 1"),
        ("Week to date", w, d),
        ("Last year", f"CAST({y} - INTERVAL 1 YEAR AS DATE)", f"{y} - 1"),
        ("Month to date", m, d), ("Quarter to date", q, d), ("Year to date", y, d),
        ("Custom Dates", f"{d} - 7", d),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{p}' AS preset, CAST({s} AS DATE) AS start_date, CAST({e} AS DATE) AS end_date"
        for p, s, e in rows)


DATE_WINDOWS_SQL = """
WITH ref AS (SELECT CAST(timezone('UTC', max(fetched_at)) AS DATE) AS d FROM order_feed),
w AS (""" + _presets("(SELECT d FROM ref)") + """)
SELECT preset, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS days FROM w"""

KPI_ALL_PRESETS_SQL = "WITH" + CURRENT_ORDERS + """,
w AS (""" + _presets("DATE '2025-06-24'") + """),
refunded AS (SELECT DISTINCT users_stores_id, order_id FROM refund_feed),
flagged AS (
  SELECT o.users_stores_id, o.id, o.total_price, o.email,
         CAST(timezone('UTC', o.processed_at) AS DATE) AS d,
         r.order_id IS NOT NULL AS refunded
  FROM current_orders o LEFT JOIN refunded r
    ON r.users_stores_id = o.users_stores_id AND r.order_id = o.id
  WHERE o.processed_at IS NOT NULL),
agg AS (
  SELECT f.users_stores_id, w.preset, sum(total_price) AS s, count(*) AS n,
         count(DISTINCT email) AS c, sum(CAST(refunded AS BIGINT)) AS r
  FROM flagged f JOIN w ON f.d BETWEEN w.start_date AND w.end_date GROUP BY ALL)
SELECT t.users_stores_id, w.preset, w.start_date, w.end_date,
       CAST(coalesce(a.s, 0) AS DECIMAL(38,2)) AS total_sales,
       CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE CAST(coalesce(a.s, 0) AS DOUBLE) / a.n END
         AS avg_order_val,
       CAST(coalesce(a.c, 0) AS BIGINT) AS total_customers,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE CAST(a.r AS DOUBLE) / a.n END AS refund_rate
FROM user_shops t CROSS JOIN w
LEFT JOIN agg a ON a.users_stores_id = t.users_stores_id AND a.preset = w.preset"""

FINANCIAL_STATUS_MIX_SQL = "WITH" + WINDOW_ORDERS_CTE + """,
per AS (
  SELECT users_stores_id, financial_status, count(*) AS orders,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_sales
  FROM window_orders GROUP BY ALL)
SELECT users_stores_id, financial_status, orders, total_sales,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY users_stores_id) AS order_share
FROM per"""

BOUGHT_TOGETHER_SQL = "WITH" + CURRENT_ORDERS + """,
held AS (
  SELECT DISTINCT users_stores_id, id, unnest(line_items).product_id AS product_id FROM current_orders),
known AS (SELECT * FROM held WHERE product_id IS NOT NULL),
product_orders AS (
  SELECT users_stores_id, product_id, count(*) AS product_orders FROM known GROUP BY ALL),
pairs AS (
  SELECT a.users_stores_id, a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM known a JOIN known b ON a.users_stores_id = b.users_stores_id AND a.id = b.id
                           AND a.product_id <> b.product_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY users_stores_id, product_id
                                    ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rank
  FROM pairs)
SELECT users_stores_id, product_id, rank, companion_id, orders_together, product_orders,
       orders_together / product_orders AS confidence
FROM ranked JOIN product_orders USING (users_stores_id, product_id) WHERE rank <= 5"""

CUSTOMER_COHORTS_SQL = "WITH" + CURRENT_ORDERS + """,
known AS (
  SELECT users_stores_id, customer_id, total_price,
         CAST(date_trunc('month', timezone('UTC', processed_at)) AS DATE) AS month
  FROM current_orders WHERE customer_id IS NOT NULL AND processed_at IS NOT NULL),
cohorts AS (
  SELECT users_stores_id, customer_id, min(month) AS cohort_month FROM known GROUP BY ALL),
sizes AS (
  SELECT users_stores_id, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT users_stores_id, cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM known JOIN cohorts USING (users_stores_id, customer_id) JOIN sizes USING (users_stores_id, cohort_month)
GROUP BY users_stores_id, cohort_month, month, cohort_size"""

MONTHLY_NET_SALES_SQL = "WITH" + CURRENT_ORDERS + """,
current_refunds AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY users_stores_id, id
                                 ORDER BY run_id DESC, fetched_at DESC) AS rn
    FROM refund_feed) WHERE rn = 1),
entries AS (
  SELECT users_stores_id, processed_at AS time, currency, 1 AS orders, total_price AS sold,
         0 AS refunds, NULL AS amount
  FROM current_orders
  UNION ALL
  SELECT r.users_stores_id, r.created_at, o.currency, 0, NULL, 1, r.amount
  FROM current_refunds r LEFT JOIN current_orders o
    ON o.users_stores_id = r.users_stores_id AND o.id = r.order_id)
SELECT users_stores_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, currency,
       CAST(sum(orders) AS BIGINT) AS orders,
       CAST(coalesce(sum(sold), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(refunds) AS BIGINT) AS refunds,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS refunded,
       CAST(coalesce(sum(sold), 0) - coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS net_sales
FROM entries GROUP BY ALL"""


ACTIVE_CUSTOMERS_TREND_SQL = "WITH" + CURRENT_ORDERS + """,
bought AS (SELECT DISTINCT users_stores_id, email, CAST(timezone('UTC', processed_at) AS DATE) AS bought_on
           FROM current_orders WHERE email IS NOT NULL AND processed_at IS NOT NULL),
days AS (SELECT users_stores_id, CAST(d.day AS DATE) AS day
         FROM user_shops, (SELECT unnest(generate_series(DATE '2024-06-25', DATE '2025-06-24', INTERVAL 1 DAY)) AS day) d)
SELECT d.users_stores_id, d.day,
       count(DISTINCT email) FILTER (bought_on > d.day - 7) AS active_7,
       count(DISTINCT email) FILTER (bought_on > d.day - 30) AS active_30,
       count(DISTINCT email) FILTER (bought_on > d.day - 60) AS active_60,
       count(DISTINCT email) FILTER (bought_on > d.day - 90) AS active_90,
       count(DISTINCT email) AS active_365
FROM days d LEFT JOIN bought b ON b.users_stores_id = d.users_stores_id AND bought_on BETWEEN d.day - 364 AND d.day
GROUP BY ALL"""
