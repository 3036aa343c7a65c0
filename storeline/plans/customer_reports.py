"""Jobs over the recorded customer pages of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import customers, sinks, versions
from storeline.operators.sales import MONEY_SUM
from storeline.session import configure, scratch_folder
from storeline.sources import pages as page_ops
from storeline.sources.tables import Warehouse, spread

PAGE_COLUMNS = ("page_id", TENANT, "resource", "url", "page_no", "status", "link", "body",
                "run_id", "fetched_at")


def customer_pages(spark: SparkSession, folder: str, first_run: int | None = None,
                   last_run: int | None = None) -> DataFrame:
    """The recorded pages, of the given runs only if runs are given."""
    configure(spark)
    pages = Warehouse(spark, folder).table("customer_pages", PAGE_COLUMNS)
    if first_run is not None:
        pages = pages.where(F.col("run_id") >= first_run)
    if last_run is not None:
        pages = pages.where(F.col("run_id") <= last_run)
    return spread(pages)


def records(spark: SparkSession, folder: str, keep=("fetched_at",), first_run: int | None = None,
            last_run: int | None = None) -> DataFrame:
    """Every record of every good customer page, as variants."""
    return page_ops.page_elements(customer_pages(spark, folder, first_run, last_run), keep)


def unwrap_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.unwrap_pages(customer_pages(spark, folder))


def clean_ids(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Records with a usable id; those with a text that is no number go to ``quarantine``."""
    found = records(spark, folder, ())
    sinks.write_quarantine(customers.rejected_ids(found),
                           quarantine or scratch_folder(spark, "rejected-ids"))
    return customers.clean_ids(found)


def parse_customers(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Records that load, typed; the others go to the table ``quarantine``."""
    customer_record_quarantine(spark, folder, quarantine)
    return customers.parse_customers(records(spark, folder, ()))


def customer_record_quarantine(spark: SparkSession, folder: str,
                               quarantine: str | None = None) -> DataFrame:
    """Write the records that cannot be loaded to ``quarantine`` and return that table."""
    rejects = customers.quarantine(records(spark, folder, ()))
    path = quarantine or scratch_folder(spark, "rejected-records")
    sinks.write_quarantine(rejects, path)
    return sinks.read_quarantine(spark, path, rejects)


def page_quality_report(spark: SparkSession, folder: str,
                        quarantine: str | None = None) -> DataFrame:
    """Page counts by kind; pages that are not good go to ``quarantine`` with their reason."""
    pages = customer_pages(spark, folder)
    sinks.write_quarantine(page_ops.rejected_pages(pages),
                           quarantine or scratch_folder(spark, "rejected-pages"))
    return page_ops.page_quality(pages)


def newest_customers(spark: SparkSession, folder: str) -> DataFrame:
    typed = customers.parse_records(records(spark, folder)).where(
        F.col("fail_field").isNull())
    return customers.newest_customers(typed)


def recent_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.recent_customers(newest_customers(spark, folder))


def explode_customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return customers.explode_addresses(newest_customers(spark, folder))


def customer_orders_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's stated order count and spend against the current orders."""
    cust = newest_customers(spark, folder).select(
        TENANT, "customer_id", F.col("orders_count").alias("stated_orders"),
        F.col("total_spent").alias("stated_spent"))
    orders = versions.current_orders(Warehouse(spark, folder).order_feed,
                                     (TENANT, "id", "customer_id", "total_price"))
    counted = (orders.where(F.col("customer_id").isNotNull())
               .groupBy(TENANT, "customer_id")
               .agg(F.count(F.lit(1)).alias("counted_orders"),
                    F.sum("total_price").alias("counted_spent")))
    joined = cust.join(counted, [TENANT, "customer_id"], "left")
    c_orders = F.coalesce(F.col("counted_orders"), F.lit(0)).cast("long")
    c_spent = F.coalesce(F.col("counted_spent"), F.lit(0)).cast(MONEY_SUM)
    matches = F.coalesce((F.col("stated_orders") == c_orders)
                         & (F.col("stated_spent") == c_spent), F.lit(False))
    return joined.select(TENANT, "customer_id", "stated_orders", c_orders.alias("counted_orders"),
                         "stated_spent", c_spent.alias("counted_spent"), matches.alias("matches"))


def page_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    return page_ops.walk_chains(customer_pages(spark, folder))
