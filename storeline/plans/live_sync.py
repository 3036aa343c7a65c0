"""Syncing stores straight from their API into the stored tables, in one step."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import children, sinks
from storeline.operators import customers as cust
from storeline.plans import page_loads
from storeline.plans.loads import CUSTOMERS, RUN, RunResult, TableStore
from storeline.sources import live
from storeline.sources import pages as page_ops

LOG = logging.getLogger(__name__)
# Tables whose records are found through those of the first one.
FAMILIES = (("customers",), ("orders", "refunds"), ("products", "variants", "inventory_items"))
REPORT_SCHEMA = f"{TENANT} long, table_name string, id long, parent_id long, updated_at timestamp"


def _load_customers(store: TableStore, pages: DataFrame) -> tuple[RunResult, DataFrame]:
    """Load customer pages without moving bookmarks; also returns the newest record of each fetched customer."""
    sinks.write_quarantine(page_ops.rejected_pages(pages), f"{store.root}/_quarantine/customers_pages")
    typed = cust.parse_records(page_ops.page_elements(pages, ("fetched_at",))).drop("rec").persist()
    try:
        sinks.write_quarantine(cust.rejected(typed), f"{store.root}/_quarantine/customers_records")
        times = pages.groupBy(TENANT, "run_id").agg(F.max("fetched_at").alias("load_time"))
        result = store.load(CUSTOMERS, typed.where("fail_field is null"), commit=False, load_times=times)
        fetched = cust.newest_customers(result.tagged.where("_accepted")).select(
            TENANT, F.col("customer_id").alias("id"), "updated_at").checkpoint()
        return replace(result, bookmarks=result.bookmarks.checkpoint()), fetched
    finally:
        typed.unpersist()


def _requests(store: TableStore, shops: DataFrame, table: str, fetched: dict[str, DataFrame]) -> DataFrame:
    """What to ask every store for, from its bookmark of ``table`` on."""
    marks = store.bookmarks()
    if marks is None:
        shops = shops.withColumn("since", F.lit(None).cast("timestamp"))
    else:
        shops = shops.join(marks.where(F.col("table_name") == table).select(
            TENANT, F.col("last_watermark").alias("since")), TENANT, "left")
    if table == "inventory_items":
        ids = children.inventory_item_ids(fetched["products"]).withColumnRenamed("inventory_item_id", "id")
        return live.of_ids(shops, ids, table)
    if table in page_loads.PARENTS:
        parent = page_loads.PARENTS[table][0]
        return live.of_parents(shops, fetched[parent], parent, table)
    return live.listed(shops, table)


def _recorded(store: TableStore, pages: DataFrame, table: str, run: int) -> DataFrame:
    """Write fetched pages under the store, so that no later step asks the API again."""
    path = f"{store.root}/_pages/{table}/{run}"
    pages = pages.withColumns({"page_id": F.monotonically_increasing_id(), "run_id": F.lit(run).cast("long")})
    pages.write.parquet(path)
    return store.spark.read.schema(pages.schema).parquet(path)


def sync(store: TableStore, shops: DataFrame, fetch: Callable[[DataFrame], DataFrame] = live.fetch) -> DataFrame:
    """Fetch what changed in every store since its bookmarks, and load it into the six tables of ``store``.

    ``shops`` is ``(users_stores_id, host)``, one row per tenant; ``fetch`` turns requests into pages. Customers,
    orders and products are listed; refunds are asked for per fetched order, variants per fetched product, and
    inventory items by the ids in fetched products. Returns one row per fetched record that loads, with the order
    of a refund or the product of a variant as ``parent_id``.

    Whatever a store did answer is loaded. Bookmarks move when all tables found through one another are written,
    and never past the start of the sync. A tenant with a failed request keeps its bookmarks of those tables, and so
    do all tenants if loading one of them fails: the next sync asks for the same records again.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run = int(started.timestamp() * 1000)
    reports = [store.spark.createDataFrame([], REPORT_SCHEMA)]
    for tables in FAMILIES:
        results, fetched, failed = {}, {}, []
        for table in tables:
            try:
                pages = _recorded(store, fetch(_requests(store, shops, table, fetched)), table, run)
                failed.append(pages.where(F.col("status") == live.FAILED).select(TENANT))
                if table == "customers":
                    results[table], fetched[table] = _load_customers(store, pages)
                else:
                    results[table] = page_loads.apply_pages(store, pages, table, commit=False)
                    fetched[table] = page_loads.stored(store, table, RUN).where(F.col(RUN) == run)
                parent = page_loads.PARENTS.get(table)
                reports.append(fetched[table].select(
                    TENANT, F.lit(table).alias("table_name"), "id",
                    (F.col(parent[1]) if parent else F.lit(None)).cast("long").alias("parent_id"), "updated_at"))
            except Exception:
                LOG.exception("Syncing %s failed; other tables go on", table)
                if table == tables[0]:
                    break
        if len(results) == len(tables):
            held = reduce(DataFrame.unionByName, failed).distinct()
            store.commit({table: replace(result, bookmarks=result.bookmarks.join(held, TENANT, "left_anti").withColumn(
                "max_updated_at", F.least("max_updated_at", F.lit(started)))) for table, result in results.items()})
    return reduce(DataFrame.unionByName, reports)
