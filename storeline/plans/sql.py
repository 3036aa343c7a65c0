"""Parameterised SQL over the entity tables.

The stored state of every entity is registered as a temporary view (orders,
products, variants, inventory_items, refunds, customers, and the directory
tables), and the user's query runs through ``spark.sql`` with bound named
parameters, never string formatting. It can also call the reports as table functions (see
``report_functions``). The views are lazy: a query that reads
two columns of one table scans only those.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from storeline import TENANT
from storeline.operators import versions
from storeline.plans import customer_reports
from storeline.plans.report_functions import register_functions
from storeline.session import configure
from storeline.sources.tables import Warehouse

# Sales per store in a time range, the dashboard's most common question.
SALES_BY_STORE = """
SELECT users_stores_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
FROM orders
WHERE processed_at >= :start AND processed_at < :end
GROUP BY users_stores_id
"""


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the entity tables of ``folder`` as temporary views; returns their names."""
    configure(spark)
    wh = Warehouse(spark, folder)
    views = {
        "orders": versions.current_orders(wh.order_feed),
        "products": versions.current_products(wh.product_feed),
        "variants": versions.current_catalogue(wh.variant_feed, versions.VARIANT_COLUMNS),
        "inventory_items": versions.current_catalogue(wh.inventory_item_feed,
                                                      versions.INVENTORY_ITEM_COLUMNS),
        "refunds": versions.current_refunds(wh.refund_feed),
        "customers": customer_reports.newest_customers(spark, folder),
        "users": wh.table("app_users", ["userid", "username", "email"]),
        "stores": wh.table("shops", ["store_id", "shop_name", "is_active", "updated_at"]),
        "users_stores_mapping": wh.table("user_shops", [TENANT, "store_id", "user_id"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, folder: str, query: str = SALES_BY_STORE,
            params: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``query`` with named parameters over the entity tables of ``folder``."""
    import datetime as dt
    register_views(spark, folder)
    register_functions(spark, folder)
    if params is None and query is SALES_BY_STORE:
        params = {"start": dt.datetime(2024, 6, 25, tzinfo=dt.timezone.utc),
                  "end": dt.datetime(2025, 6, 25, tzinfo=dt.timezone.utc)}
    return spark.sql(query, args=dict(params or {}))


# The default query of ``run_sql`` stated over the raw order feed (DuckDB).
SALES_BY_STORE_CHECK_SQL = """
WITH current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY users_stores_id, id
      ORDER BY updated_at DESC, run_id DESC, page_no DESC, position DESC) AS rn
    FROM order_feed) WHERE rn = 1)
SELECT users_stores_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_sales
FROM current_orders
WHERE processed_at >= TIMESTAMPTZ '2024-06-25 00:00:00+00'
  AND processed_at < TIMESTAMPTZ '2025-06-25 00:00:00+00'
GROUP BY users_stores_id"""
