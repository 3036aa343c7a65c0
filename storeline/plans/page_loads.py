"""Loading recorded API pages of orders, refunds and the catalogue into stored tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import kpis, records, sales, sinks
from storeline.plans.loads import INVENTORY_ITEMS, ORDERS, PRODUCTS, REFUNDS, VARIANTS, RunResult, TableStore
from storeline.session import configure, scratch_folder
from storeline.sources import pages as page_ops
from storeline.sources.tables import Warehouse

LOG = logging.getLogger(__name__)
NEWEST = tuple((name, "desc") for name in ("updated_at", "fetched_at", "page_id", "position"))
REFUND_COLUMNS = (TENANT, "id", "order_id", "created_at", "updated_at", "amount", "note")
# Per resource: how its table is keyed and ordered, its record type, and the columns named otherwise.
RESOURCES = {
    "orders": (ORDERS, records.ORDER, {
        "order_name": "name", "customer_id": "customer.id", "customer_name": "customer.name",
        "customer_email": "customer.email"}),
    "products": (PRODUCTS, records.PRODUCT, {}),
    "variants": (VARIANTS, records.VARIANT, {}),
    "inventory_items": (INVENTORY_ITEMS, records.INVENTORY_ITEM, {}),
    "refunds": (replace(REFUNDS, columns=REFUND_COLUMNS, uses_bookmark=True), records.REFUND, {}),
}
# Resources fetched page by page for a parent: the parent's resource, and the column that names it.
PARENTS = {"variants": ("products", "product_id"), "refunds": ("orders", "order_id")}


def parent_id(parent: str) -> Column:
    """The id of the record that a page's url is a child of, as in ``products/7/variants.json``."""
    return F.regexp_extract("url", rf"/{parent}/(\d+)/[^/]+\.json", 1).try_cast("long")


def stored(store: TableStore, resource: str, *internal: str) -> DataFrame:
    """The stored table of a resource; empty before its first load. Columns named in ``internal`` are added."""
    spec, fields, names = RESOURCES[resource]
    rows = store.read(resource)
    if rows is None:
        none = store.spark.createDataFrame([], "_none string").select(F.parse_json("_none").alias("rec"))
        typed = records.typed_records(none, fields).withColumn(TENANT, F.lit(0).cast("long"))
        if resource in PARENTS:
            typed = typed.withColumn(PARENTS[resource][1], F.lit(None).cast("long"))
        rows = typed.select(*[F.col(names.get(c, c)).alias(c) for c in spec.columns],
                            *[F.lit(None).cast("long").alias(c) for c in internal])
    return rows.select(*spec.columns, *internal)


def load_pages(store: TableStore, pages: DataFrame, resource: str) -> DataFrame:
    """Apply every run of ``pages`` to the table ``resource`` of ``store``, and return the table."""
    apply_pages(store, pages, resource)
    return stored(store, resource)


def apply_pages(store: TableStore, pages: DataFrame, resource: str, commit: bool = True) -> RunResult:
    """Apply every run of ``pages`` to the table ``resource`` of ``store``.

    A run keeps records updated at or after the tenant's bookmark; of a repeated
    id the newest one wins and replaces the stored row. The bookmark moves after the data is
    written: to the greatest update time, or for refunds to the start of the last run that kept
    one. Pages that aren't good, and records that fail their types, go to the store's quarantine.
    Applying a run again changes nothing. Without ``commit``, moving the bookmarks is left to the caller.
    """
    spec, fields, names = RESOURCES[resource]
    starts = {}
    if resource == "refunds":
        starts["run_starts"] = pages.groupBy(TENANT, "run_id").agg(F.min("fetched_at").alias("start"))
    pages = pages.where(F.col("resource") == resource)
    sinks.write_quarantine(page_ops.rejected_pages(pages), f"{store.root}/_quarantine/{resource}_pages")
    typed = records.typed_records(page_ops.page_elements(pages, ("fetched_at", "url")), fields)
    if resource in PARENTS:
        parent, column = PARENTS[resource]
        typed = typed.withColumn(column, parent_id(parent))
    typed = typed.persist()
    try:
        sinks.write_quarantine(records.rejected(typed), f"{store.root}/_quarantine/{resource}_records")
        rows = typed.where("fail_field is null").select(
            *[F.col(names.get(c, c)).alias(c) for c in spec.columns], "run_id", "fetched_at", "page_id", "position")
        result = store.load(replace(spec, full_order=NEWEST, latest_order=NEWEST), rows, commit=commit, **starts)
        return result if commit else replace(result, bookmarks=result.bookmarks.checkpoint())
    finally:
        typed.unpersist()


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return Warehouse(spark, folder).table("resource_pages", (
        "page_id", TENANT, "resource", "url", "status", "body", "run_id", "fetched_at"))


def order_pages_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The stored orders table after loading every run of order pages."""
    pages = _pages(spark, folder)
    return load_pages(TableStore(spark, store_root or scratch_folder(spark, "order-pages")), pages, "orders")


def catalog_pages_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load product, variant and inventory pages; returns each stored variant with its product and item."""
    pages = _pages(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "catalogue-pages"))
    products, variants, items = (load_pages(store, pages, r) for r in ("products", "variants", "inventory_items"))
    products = products.select(TENANT, F.col("id").alias("product_id"), F.col("title").alias("product_title"),
                               F.col("status").alias("product_status"))
    items = items.select(TENANT, F.col("id").alias("inventory_item_id"), "cost", "tracked")
    return (variants.withColumnsRenamed({"id": "variant_id", "title": "variant_title"})
            .join(products, [TENANT, "product_id"], "left").join(items, [TENANT, "inventory_item_id"], "left")
            .select(TENANT, "variant_id", "product_id", "product_title", "product_status", "variant_title", "sku",
                    "price", "inventory_item_id", "cost", "tracked"))


def refund_pages_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The stored refunds table after loading every run of refund pages, each refund with its order."""
    pages = _pages(spark, folder)
    return load_pages(TableStore(spark, store_root or scratch_folder(spark, "refund-pages")), pages, "refunds")


def pages_to_dashboard(spark: SparkSession, folder: str, from_date: str = "2025-03-27", to_date: str = "2025-06-24",
                       store_root: str | None = None) -> DataFrame:
    """Load order, refund and product pages, then report every store's window from the stored tables.

    One row per store: its KPIs over the orders processed from ``from_date`` to ``to_date`` (UTC), and the stored
    product with the most line revenue among them. If loading one table fails, the error is logged, the others
    load, and the report uses that table as it was stored before.
    """
    pages = _pages(spark, folder)
    store = TableStore(spark, store_root or scratch_folder(spark, "page-dashboard"))
    for resource in ("orders", "refunds", "products"):
        try:
            load_pages(store, pages, resource)
        except Exception:
            LOG.exception("Loading %s failed; the other tables go on", resource)
    orders, refunds, products = (stored(store, r) for r in ("orders", "refunds", "products"))
    window = sales.window_orders(orders, from_date, to_date)
    tenants = Warehouse(spark, folder).table("user_shops", [TENANT])
    titled = sales.with_product_titles(sales.product_revenue(sales.line_revenue(window)), products)
    best = sales.top_products(titled, 1).select(
        TENANT, F.col("product_id").alias("top_product_id"), F.col("products").alias("top_product_title"),
        F.col("revenue").alias("top_product_revenue"))
    return kpis.kpi_summary(window, refunds, tenants).join(best, TENANT, "left")
