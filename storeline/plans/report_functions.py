"""The store reports as table functions for a user's own SQL.

Joined laterally, a function takes its store and dates from each row of a query:

    SELECT s.users_stores_id, k.total_sales
    FROM users_stores_mapping s, LATERAL store_kpis(s.users_stores_id, DATE'2025-01-01', DATE'2025-01-31') k

Spark plans all calls of a query as one join. Windows meet orders by day, so thousands of
overlapping windows need no comparison of every window with every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import local_date
from storeline.operators import kpis, versions
from storeline.plans import audit_reports
from storeline.session import configure
from storeline.sources.tables import Warehouse

# The store stands among a call's own rows: as a condition on a view, Spark would push it into the view before it
# turns the calls into a join.
DAYS = """(SELECT store AS asked, explode(if(from_date <= to_date, sequence(from_date, to_date), array())) AS day) days
        JOIN report_orders o ON o.sales_date = days.day AND o.users_stores_id = days.asked"""
FUNCTIONS = {
    "store_kpis(store BIGINT, from_date DATE, to_date DATE)": ("""
        total_sales DECIMAL(38,2), total_orders BIGINT, avg_order_val DOUBLE, total_customers BIGINT, refund_rate DOUBLE""", f"""
        SELECT coalesce(sum(o.total_price), 0), count(o.id),
               coalesce(CAST(coalesce(sum(o.total_price), 0) AS DOUBLE) / nullif(count(o.id), 0), 0),
               count(DISTINCT o.email), coalesce(CAST(count_if(o.refunded) AS DOUBLE) / nullif(count(o.id), 0), 0)
        FROM {DAYS}"""),
    "store_sales(store BIGINT, from_date DATE, to_date DATE)": ("""
        sales_date DATE, total_sales DECIMAL(38,2)""", f"""
        SELECT o.sales_date, coalesce(sum(o.total_price), 0)
        FROM {DAYS} GROUP BY o.sales_date"""),
    "store_counts(store BIGINT)": ("""
        orders BIGINT, customers BIGINT, products BIGINT, refunds BIGINT""", """
        SELECT c.total_orders, c.total_customers, c.total_products, c.total_refunds 
        FROM (SELECT store AS asked) JOIN report_counts c ON c.users_stores_id = asked"""),
    "stores_of_user(person BIGINT)": ("""
        users_stores_id BIGINT, store_id BIGINT, shop_name STRING""", """
        SELECT s.users_stores_id, s.store_id, s.shop_name 
        FROM (SELECT person AS asked) JOIN report_stores s ON s.user_id = asked"""),
}
# Each store's last 90 days up to its newest order, next to its all-time counts.
LATEST_WINDOWS = """
SELECT w.users_stores_id, w.from_date, w.to_date, k.total_sales, k.total_orders, k.avg_order_val, k.total_customers, k.refund_rate,
       c.orders AS all_orders, c.customers AS all_customers
FROM (SELECT users_stores_id, date_sub(max(sales_date), 89) AS from_date, max(sales_date) AS to_date
      FROM report_orders GROUP BY users_stores_id) w,
     LATERAL store_kpis(w.users_stores_id, w.from_date, w.to_date) k, LATERAL store_counts(w.users_stores_id) c
"""


def register_functions(spark: SparkSession, folder: str) -> None:
    """Register the functions, and the views they read, for this session.

    ``store_kpis`` and ``store_sales`` take a store and two dates, both included, by UTC processed date.
    ``store_counts`` takes a store, and ``stores_of_user`` a user. Stores and windows without orders have zeros
    (``store_sales`` has no rows for days without orders).
    """
    configure(spark)
    wh = Warehouse(spark, folder)
    orders = versions.current_orders(wh.order_feed, (TENANT, "id", "processed_at", "total_price", "email"))
    flagged = kpis.flag_refunded(orders, wh.table("refund_feed", [TENANT, "order_id"]))
    views = {"report_orders": flagged.withColumn("sales_date", local_date("processed_at")).where(F.col("sales_date").isNotNull()),
             "report_counts": audit_reports.table_counts(spark, folder), "report_stores": audit_reports.user_stores(spark, folder)}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for call, (columns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {call} RETURNS TABLE({columns}) RETURN {body}")


def report_functions(spark: SparkSession, folder: str, query: str = LATEST_WINDOWS) -> DataFrame:
    """Run ``query`` with the report functions at hand."""
    register_functions(spark, folder)
    return spark.sql(query)
