"""Dashboard reports over a warehouse folder, for every store at once.

Each job takes ``(spark, folder)`` plus its parameters and returns a lazy
DataFrame. ``folder`` holds the feeds and control tables as
``<folder>/<table>.parquet``. Orders are resolved to their newest version
before any window is applied, because a later version may move an order in
or out of the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import preset_windows
from storeline.operators import baskets, forecast, kpis, monthly, sales, versions
from storeline.session import configure
from storeline.sources.tables import Warehouse

# The dashboard's default window: the year up to the last sync of the data set.
FROM_DATE = dt.date(2024, 6, 25)
TO_DATE = dt.date(2025, 6, 24)
ZONE = "UTC"
NOW = dt.datetime(2025, 6, 24, 12, 0, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 6, 24)

WINDOW_COLUMNS = (TENANT, "id", "processed_at", "created_at", "total_price", "email")


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, folder)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The stored orders table as read from the order feed."""
    return versions.current_orders(_wh(spark, folder).order_feed)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_products(_wh(spark, folder).product_feed)


def orders_in_window(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                     zone: str = ZONE, tenants: Iterable[int] | None = None,
                     columns=WINDOW_COLUMNS, stored_orders: str | None = None) -> DataFrame:
    """Current orders of the window.

    By default the newest version of every order is resolved from the feed,
    and only then filtered, because a later version may move an order in or
    out of the window. With ``stored_orders`` (the orders table a load wrote,
    partitioned by tenant) the versions are already resolved: the tenant
    filter prunes partitions and the date range reaches the parquet scan. The
    results then describe what the sync stored, which follows its bookmark
    rules (a version that arrived late may have been skipped).
    """
    if stored_orders is not None:
        configure(spark)
        current = spark.read.parquet(stored_orders).select(*columns)
        current = current.withColumn(TENANT, F.col(TENANT).cast("long"))
        if tenants is not None:
            current = current.where(F.col(TENANT).isin(list(tenants)))
            tenants = None
    else:
        current = versions.current_orders(_wh(spark, folder).order_feed, columns)
    return sales.window_orders(current, from_date, to_date, zone, tenants)


def window_orders(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                  zone: str = ZONE, tenants: Iterable[int] | None = None) -> DataFrame:
    return orders_in_window(spark, folder, from_date, to_date, zone, tenants)


def date_windows(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The sixteen presets for ``as_of``; by default the UTC date of the last sync."""
    feed = _wh(spark, folder).order_feed
    if as_of is None:
        ref = feed.agg(F.to_date(F.max("fetched_at")).alias("d"))
    else:
        ref = spark.range(1).select(F.lit(as_of).cast("date").alias("d"))
    return ref.select(F.explode(preset_windows(F.col("d"))).alias("w")).select(
        "w.preset", "w.start_date", "w.end_date", F.col("w.days").cast("int").alias("days"))


def _lines(spark, folder, from_date=FROM_DATE, to_date=TO_DATE, zone=ZONE) -> DataFrame:
    orders = orders_in_window(spark, folder, from_date, to_date, zone,
                              columns=(TENANT, "id", "processed_at", "line_items"))
    return orders


def explode_line_items(spark: SparkSession, folder: str, from_date=FROM_DATE,
                       to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return sales.explode_line_items(_lines(spark, folder, from_date, to_date, zone))


def line_revenue(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                 zone: str = ZONE) -> DataFrame:
    return sales.line_revenue(_lines(spark, folder, from_date, to_date, zone))


def product_revenue(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                    zone: str = ZONE) -> DataFrame:
    return sales.product_revenue(line_revenue(spark, folder, from_date, to_date, zone))


def product_revenue_titled(spark: SparkSession, folder: str, from_date=FROM_DATE,
                           to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    products = versions.current_products(_wh(spark, folder).product_feed,
                                         (TENANT, "id", "title"))
    return sales.with_product_titles(
        product_revenue(spark, folder, from_date, to_date, zone), products)


def top_products(spark: SparkSession, folder: str, k: int = 10, from_date=FROM_DATE,
                 to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return sales.top_products(
        product_revenue_titled(spark, folder, from_date, to_date, zone), k)


def revenue_share(spark: SparkSession, folder: str, k: int = 8, from_date=FROM_DATE,
                  to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return sales.revenue_share(top_products(spark, folder, k, from_date, to_date, zone))


def best_worst_line(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                    zone: str = ZONE) -> DataFrame:
    return sales.best_worst_line(line_revenue(spark, folder, from_date, to_date, zone))


def _tenants(spark, folder) -> DataFrame:
    return _wh(spark, folder).table("user_shops", [TENANT])


def _refunds(spark, folder) -> DataFrame:
    return _wh(spark, folder).table("refund_feed", [TENANT, "order_id"])


def kpi_summary(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                zone: str = ZONE, stored_orders: str | None = None) -> DataFrame:
    orders = orders_in_window(spark, folder, from_date, to_date, zone,
                              stored_orders=stored_orders)
    return kpis.kpi_summary(orders, _refunds(spark, folder), _tenants(spark, folder))


def kpi_all_presets(spark: SparkSession, folder: str, as_of=AS_OF, zone: str = ZONE) -> DataFrame:
    orders = versions.current_orders(_wh(spark, folder).order_feed, WINDOW_COLUMNS)
    return kpis.kpi_by_preset(orders, _refunds(spark, folder), _tenants(spark, folder),
                              as_of, zone)


def daily_orders_revenue(spark: SparkSession, folder: str, from_date=FROM_DATE,
                         to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return kpis.daily_orders_revenue(
        orders_in_window(spark, folder, from_date, to_date, zone), zone)


def sales_over_time(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                    zone: str = ZONE) -> DataFrame:
    return kpis.sales_over_time(orders_in_window(spark, folder, from_date, to_date, zone), zone)


def trailing_revenue(spark: SparkSession, folder: str, now=NOW, from_date=FROM_DATE,
                     to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return kpis.trailing_revenue(orders_in_window(spark, folder, from_date, to_date, zone),
                                 _tenants(spark, folder), now)


def customer_ltv(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                 zone: str = ZONE) -> DataFrame:
    cols = (TENANT, "id", "processed_at", "total_price", *kpis.LTV_KEYS)
    return kpis.customer_ltv(orders_in_window(spark, folder, from_date, to_date, zone,
                                              columns=cols))


def store_sales_ranking(spark: SparkSession, folder: str, from_date=FROM_DATE,
                        to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    return kpis.store_sales_ranking(kpi_summary(spark, folder, from_date, to_date, zone))


def tenant_zones(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return (wh.table("user_shops", [TENANT, "store_id"])
              .join(wh.table("shops", ["store_id", "iana_timezone"]), "store_id", "left")
              .select(TENANT, F.col("iana_timezone").alias("zone")))


def daily_revenue_local_time(spark: SparkSession, folder: str, from_date=FROM_DATE,
                             to_date=TO_DATE) -> DataFrame:
    orders = versions.current_orders(_wh(spark, folder).order_feed,
                                     (TENANT, "id", "processed_at", "total_price"))
    return kpis.daily_revenue_local_time(orders, tenant_zones(spark, folder), from_date, to_date)


def financial_status_mix(spark: SparkSession, folder: str, from_date=FROM_DATE,
                         to_date=TO_DATE, zone: str = ZONE) -> DataFrame:
    """Orders and sales per store and payment status over the window."""
    orders = orders_in_window(spark, folder, from_date, to_date, zone,
                              columns=(TENANT, "id", "processed_at", "total_price",
                                       "financial_status"))
    return kpis.financial_status_mix(orders)


def bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products most often in the same order, over all orders."""
    return baskets.bought_together(
        versions.current_orders(_wh(spark, folder).order_feed, (TENANT, "id", "line_items")), k)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new customers order again in later months, and what they spend."""
    return monthly.customer_cohorts(versions.current_orders(
        _wh(spark, folder).order_feed, (TENANT, "id", "customer_id", "processed_at", "total_price")))


def monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, refunds and net sales per store and currency, over all orders."""
    wh = _wh(spark, folder)
    orders = versions.current_orders(wh.order_feed, (TENANT, "id", "currency", "processed_at", "total_price"))
    return monthly.monthly_net_sales(orders, versions.current_refunds(wh.refund_feed))


def active_customers_trend(spark: SparkSession, folder: str, from_date=FROM_DATE, to_date=TO_DATE,
                           zone: str = ZONE) -> DataFrame:
    """Per store and day, how many different customers ordered in the last 7, 30, 60, 90 and 365 days."""
    orders = versions.current_orders(_wh(spark, folder).order_feed, (TENANT, "id", "processed_at", "email"))
    return kpis.active_customers(orders, _tenants(spark, folder), from_date, to_date, zone=zone)


def sales_forecast(spark: SparkSession, folder: str, from_date: str = "2025-05-27", days: int = 28) -> DataFrame:
    """Expected orders and sales of every store and day from ``from_date`` on."""
    configure(spark)
    wh = Warehouse(spark, folder)
    orders = versions.current_orders(wh.order_feed, (TENANT, "id", "processed_at", "total_price"))
    return forecast.sales_forecast(wh.table("user_shops", [TENANT]), orders, from_date, days)
