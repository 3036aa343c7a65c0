"""Store directory, audits, child fetches and approximate statistics per folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import (approx, audits, children, customers, fields, list_prices, monthly, stores,
                                 versions)
from storeline.operators import kpis as kpi_ops
from storeline.operators import sales
from storeline.plans import customer_reports, reports
from storeline.session import checkpoint_root, configure
from storeline.sources import pages as page_ops
from storeline.sources.tables import FEEDS, Warehouse

RUN = 2


def _wh(spark, folder) -> Warehouse:
    configure(spark)
    return Warehouse(spark, folder)


def user_stores(spark: SparkSession, folder: str, active_only: bool = True,
                user_id: int | None = None, users_stores_id: int | None = None,
                shop_name: str | None = None) -> DataFrame:
    wh = _wh(spark, folder)
    return stores.user_stores(wh.app_users, wh.user_shops, wh.shops, active_only, user_id,
                              users_stores_id, shop_name)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time distinct orders, customers, products and refunds per tenant."""
    wh = _wh(spark, folder)
    customer_ids = customers.clean_ids(customer_reports.records(spark, folder, ()))
    return stores.table_counts(wh.table("user_shops", [TENANT]), [
        ("total_orders", wh.table("order_feed", [TENANT, "id"])),
        ("total_customers", customer_ids.select(TENANT, "id")),
        ("total_products", wh.table("product_feed", [TENANT, "id"])),
        ("total_refunds", wh.table("refund_feed", [TENANT, "id"])),
    ])


def active_stores_page(spark: SparkSession, folder: str) -> DataFrame:
    links = user_stores(spark, folder)
    counts = table_counts(spark, folder)
    joined = links.join(counts, TENANT, "left")
    return joined.select("user_id", TENANT, "shop_name",
                         *[F.coalesce(k, F.lit(0)).cast("long").alias(k)
                           for k in stores.COUNT_KINDS])


def user_store_kpis(spark: SparkSession, folder: str) -> DataFrame:
    links = user_stores(spark, folder)
    k = reports.kpi_summary(spark, folder)
    return links.join(k, TENANT, "left").select("user_id", TENANT, "shop_name",
                                                *kpi_ops.KPI_COLUMNS)


def refund_fanout(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return audits.refund_fanout(wh.table("refund_feed", [TENANT, "id", "order_id"]),
                                wh.table("order_feed", [TENANT, "id"]))


def orphan_line_items(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    orders = versions.current_orders(wh.order_feed, (TENANT, "id", "line_items"))
    return audits.orphan_line_items(sales.explode_line_items(orders),
                                    wh.table("product_feed", [TENANT, "id"]))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    out = None
    for name in FEEDS:
        part = audits.duplicate_keys(wh.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def sync_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    out = None
    for name in FEEDS[:4]:
        part = audits.run_summary(wh.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def product_variant_inventory_links(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return audits.variant_links(
        versions.current_catalogue(wh.variant_feed, (TENANT, "id", "product_id",
                                                     "inventory_item_id", "price")),
        versions.current_catalogue(wh.product_feed, (TENANT, "id", "variants")),
        versions.current_catalogue(wh.inventory_item_feed, (TENANT, "id")))


def inventory_item_ids(spark: SparkSession, folder: str, run: int = RUN) -> DataFrame:
    products = _wh(spark, folder).table("product_feed", [TENANT, "run_id", "variants"])
    return children.inventory_item_ids(products.where(F.col("run_id") == run))


def inventory_items_by_ids(spark: SparkSession, folder: str, run: int = RUN) -> DataFrame:
    items = _wh(spark, folder).inventory_item_feed.where(F.col("run_id") <= run)
    return children.items_by_ids(items, inventory_item_ids(spark, folder, run))


def refunds_of_orders(spark: SparkSession, folder: str, run: int = RUN) -> DataFrame:
    wh = _wh(spark, folder)
    parents = wh.table("order_feed", [TENANT, "id", "run_id"]).where(F.col("run_id") == run)
    refunds = wh.refund_feed.where(F.col("run_id") <= run)
    return children.refunds_of_parents(refunds, parents)


def union_batches(spark: SparkSession, folder: str,
                  runs: Iterable[int] | None = None) -> DataFrame:
    wh = _wh(spark, folder)
    orders = wh.table("order_feed", [TENANT, "id", "updated_at", "total_price", "run_id"])
    refunds = wh.table("refund_feed", [TENANT, "id", "order_id", "run_id"])
    if runs is not None:
        runs = list(runs)
        orders = orders.where(F.col("run_id").isin(runs))
        refunds = refunds.where(F.col("run_id").isin(runs))
    return children.union_batches([("orders", orders), ("refunds", refunds)]).select(
        "source", TENANT, "id", "updated_at", "total_price", "order_id", "run_id")


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(reports.orders_in_window(spark, folder),
                                            _wh(spark, folder).table("user_shops", [TENANT]))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_order_value_quantiles(reports.orders_in_window(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_products(reports.line_revenue(spark, folder))


def insert_new_keys(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Register shop names not stored yet; report which batch rows were rejected.

    The batch is every shop with its name trimmed of ASCII spaces and lower-cased,
    in store_id order; the first row of each name is inserted, later ones are
    rejected. Only inserted rows are appended to ``target``, and only when
    their name is not there already.
    """
    from storeline.operators import sinks
    from storeline.session import scratch_folder
    shops = _wh(spark, folder).table("shops", ["store_id", "shop_name"])
    batch = shops.select("store_id", F.lower(F.trim(F.col("shop_name"))).alias("name"))
    marked = sinks.first_of_each_key(batch, F.col("name"), [F.col("store_id").asc()])
    path = target or scratch_folder(spark, "shop-names")
    new = marked.where("inserted").select("name", "store_id")
    existing = sinks.read_stored(spark, path)
    if existing is not None:
        new = sinks.insert_if_absent(new, existing.select("name"), ["name"])
    new.write.mode("append").parquet(path)
    return marked.select("store_id", "name", "inserted")


def variant_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes of every variant across its fetched versions."""
    return audits.price_changes(_wh(spark, folder).variant_feed)


def inventory_cost_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Window line revenue against inventory item cost per store and product."""
    wh = _wh(spark, folder)
    orders = reports.orders_in_window(spark, folder,
                                      columns=(TENANT, "id", "processed_at", "line_items"))
    lines = orders.select(TENANT, F.explode("line_items").alias("l")).select(
        TENANT, F.col("l.product_id").alias("product_id"),
        F.col("l.variant_id").alias("variant_id"), F.col("l.quantity").alias("quantity"),
        (F.col("l.quantity").cast("decimal(10,0)") * F.col("l.price")).alias("revenue"))
    return audits.cost_margin(
        lines,
        versions.current_catalogue(wh.variant_feed, (TENANT, "id", "inventory_item_id")),
        versions.current_catalogue(wh.inventory_item_feed, (TENANT, "id", "cost")))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each sync run changed every store's monthly sales."""
    return monthly.sales_restatements(_wh(spark, folder).order_feed)


def list_price_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines in the shop's currency that were sold above or below the list price of their time."""
    wh = _wh(spark, folder)
    currencies = wh.table("user_shops", [TENANT, "store_id"]).join(wh.table("shops", ["store_id", "currency"]), "store_id")
    orders = versions.current_orders(wh.order_feed, (TENANT, "id", "created_at", "currency", "line_items")).join(
        currencies.drop("store_id"), [TENANT, "currency"])
    return list_prices.deviations(orders, list_prices.price_periods(wh.variant_feed))


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that recorded API pages hold, with its types and the runs that sent it."""
    wh = _wh(spark, folder)
    checkpoint_root(spark)
    columns = ("page_id", TENANT, "resource", "url", "status", "body", "run_id")
    pages = wh.table("customer_pages", columns).unionByName(wh.table("resource_pages", columns))
    # Dealt out by page, as one file can hold all the long ones. Held, so that no filter on parsed pages runs before that.
    pages = pages.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "page_id").persist()
    try:
        return fields.field_types(page_ops.page_elements(pages, ("resource",)))
    finally:
        pages.unpersist()
