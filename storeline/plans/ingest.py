"""Sync jobs over a warehouse folder: loads, replays, bookmarks and the full sync.

Each job takes ``(spark, folder)`` and writes its tables to ``store_root``
(by default a new folder under the session's shared checkpoint folder), then
returns the written table read back, without internal columns.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import bookmarks as bm
from storeline.operators import customers as cust
from storeline.operators import sinks, versions
from storeline.plans import customer_reports
from storeline.plans.loads import (CUSTOMERS, ORDERS, SPECS, EntitySpec, RunResult, TableStore,
                                   apply_runs)
from storeline.session import configure, scratch_folder
from storeline.sources.tables import Warehouse

FEED_OF = {"orders": "order_feed", "products": "product_feed", "variants": "variant_feed",
           "inventory_items": "inventory_item_feed", "refunds": "refund_feed"}
LAST_RUN = 18
NOW = dt.datetime(2025, 6, 24, 12, 0, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, store_root: str | None, name: str) -> TableStore:
    configure(spark)
    return TableStore(spark, store_root or scratch_folder(spark, name))


def _public(df: DataFrame, spec: EntitySpec) -> DataFrame:
    return df.select(*spec.columns)


def feed_rows(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    return Warehouse(spark, folder).table(FEED_OF[spec.table])


_PERSISTED: list[DataFrame] = []


def typed_customer_records(spark: SparkSession, folder: str, first_run: int | None = None,
                           last_run: int | None = None) -> DataFrame:
    """Every customer record of the good pages of some runs (default all), typed, with its page's fetched_at.

    Parsed once and persisted for the several branches of a load that read
    it; a lost block is recomputed from the pages. Call
    ``release_customer_rows`` after use.
    """
    recs = customer_reports.records(spark, folder, ("fetched_at",), first_run, last_run)
    typed = cust.parse_records(recs).drop("rec").persist()
    _PERSISTED.append(typed)
    return typed


def customer_rows(spark: SparkSession, folder: str, typed: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(loadable records, failed batches, load times) of every run of customer pages.

    A batch (tenant, run) fails when one of its records fails a cast. The
    load time of a tenant's run is the greatest fetched_at of its pages in
    that run.
    """
    if typed is None:
        typed = typed_customer_records(spark, folder)
    ok = typed.where(F.col("fail_field").isNull())
    failed = (typed.where(F.col("fail_reason") == "bad_cast")
                   .select(TENANT, "run_id").distinct())
    times = (customer_reports.customer_pages(spark, folder)
             .groupBy(TENANT, "run_id").agg(F.max("fetched_at").alias("load_time")))
    return ok, failed, times


def load_entity(spark: SparkSession, folder: str, table: str, first_run: int = 1,
                last_run: int | None = None, full_first: bool = True,
                store_root: str | None = None) -> DataFrame:
    """Replay runs ``first_run..last_run`` of one entity into a stored table.

    The first run is a Full load when ``full_first``; later runs are
    bookmark-filtered upserts. Refunds are always upserted without a bookmark.
    """
    spec = SPECS[table]
    store = _store(spark, store_root, table)
    if spec is CUSTOMERS:
        typed = typed_customer_records(spark, folder, first_run, last_run)
        rows, failed, times = customer_rows(spark, folder, typed)
        kw = {"failed_batches": failed, "load_times": times}
    else:
        rows, kw = feed_rows(spark, folder, spec), {}
    cond = F.col("run_id") >= first_run
    if last_run is not None:
        cond = cond & (F.col("run_id") <= last_run)
    full = [first_run] if (full_first and spec.uses_bookmark) else []
    try:
        if spec is CUSTOMERS:
            sinks.write_quarantine(cust.rejected(typed), store.root + "/_quarantine/customer_records")
        store.load(spec, rows.where(cond), full_runs=full, **kw)
    finally:
        if spec is CUSTOMERS:
            release_customer_rows()
    return _public(store.read(table), spec)


def release_customer_rows() -> None:
    while _PERSISTED:
        _PERSISTED.pop().unpersist()


def orders_full_load(spark, folder, run: int = 1, store_root=None) -> DataFrame:
    return load_entity(spark, folder, "orders", run, run, True, store_root)


def orders_incremental_load(spark, folder, last_run: int = LAST_RUN, store_root=None):
    return load_entity(spark, folder, "orders", 1, last_run, True, store_root)


def products_load(spark, folder, last_run: int = LAST_RUN, store_root=None):
    return load_entity(spark, folder, "products", 1, last_run, True, store_root)


def variants_load(spark, folder, last_run: int = LAST_RUN, store_root=None):
    return load_entity(spark, folder, "variants", 1, last_run, True, store_root)


def inventory_items_load(spark, folder, last_run: int = LAST_RUN, store_root=None):
    return load_entity(spark, folder, "inventory_items", 1, last_run, True, store_root)


def refunds_load(spark, folder, store_root=None):
    return load_entity(spark, folder, "refunds", 1, None, False, store_root)


def customers_full_load(spark, folder, run: int = 1, store_root=None):
    return load_entity(spark, folder, "customers", run, run, True, store_root)


def customers_incremental_load(spark, folder, last_run: int = LAST_RUN, store_root=None):
    return load_entity(spark, folder, "customers", 1, last_run, True, store_root)


def missed_late_updates(spark: SparkSession, folder: str, last_run: int = LAST_RUN) -> DataFrame:
    """Order versions the bookmark filter skipped although they are newer than what is stored."""
    configure(spark)
    rows = feed_rows(spark, folder, ORDERS).where(F.col("run_id") <= last_run)
    result = apply_runs(ORDERS, rows, full_runs=[1])
    skipped = (result.tagged.where(~F.col("_accepted"))
               .select(TENANT, "id", "run_id", F.col("updated_at").alias("skipped_updated_at"),
                       F.col("_bookmark").alias("bookmark")).distinct())
    stored = result.table.select(TENANT, "id", F.col("updated_at").alias("stored_updated_at"))
    j = skipped.join(stored, [TENANT, "id"], "left")
    return j.where(F.col("stored_updated_at").isNull()
                   | (F.col("skipped_updated_at") > F.col("stored_updated_at"))).select(
        TENANT, "id", "run_id", "skipped_updated_at", "stored_updated_at", "bookmark")


def _bookmark_table(spark, folder) -> DataFrame:
    return Warehouse(spark, folder).table("sync_bookmarks", list(bm.BOOKMARK_COLUMNS))


def _write_back(spark, store_root, name, rows: DataFrame) -> DataFrame:
    store = _store(spark, store_root, name)
    store.write_bookmarks(rows)
    return store.bookmarks()


def seed_bookmarks(spark: SparkSession, folder: str, store_root=None) -> DataFrame:
    configure(spark)
    tenants = Warehouse(spark, folder).table("user_shops", [TENANT])
    return _write_back(spark, store_root, "bookmarks",
                       bm.seed(_bookmark_table(spark, folder), tenants))


def advance_bookmarks(spark: SparkSession, folder: str, run: int = 2,
                      mode: str = "Incremental", store_root=None) -> DataFrame:
    """Load run ``run``'s orders, then record the batch; returns the bookmark table.

    A failed load raises before any bookmark has moved.
    """
    configure(spark)
    store = TableStore(spark, store_root or scratch_folder(spark, "bookmarks"),
                       initial_bookmarks=_bookmark_table(spark, folder))
    rows = feed_rows(spark, folder, ORDERS).where(F.col("run_id") == run)
    store.load(ORDERS, rows, commit=False, full_runs=[run] if mode == "Full" else [])
    batch = rows.groupBy(TENANT).agg(F.max("updated_at").alias("max_updated_at"))
    store.write_bookmarks(bm.advance(store.bookmarks(), batch, "orders", mode))
    return store.bookmarks()


def reset_bookmarks(spark: SparkSession, folder: str, tables: Iterable[str] = ("orders",),
                    tenants: Iterable[int] | None = None, store_root=None) -> DataFrame:
    configure(spark)
    return _write_back(spark, store_root, "bookmarks",
                       bm.reset(_bookmark_table(spark, folder), tables, tenants))


def sync_freshness(spark: SparkSession, folder: str, now=NOW) -> DataFrame:
    configure(spark)
    wh = Warehouse(spark, folder)
    tenants = (wh.table("user_shops", [TENANT, "store_id"])
               .join(wh.table("shops", ["store_id", "shop_name"]), "store_id", "left"))
    return bm.freshness(tenants, _bookmark_table(spark, folder), now)


def export_json_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Current orders as JSON lines, one text file set per tenant."""
    configure(spark)
    orders = versions.current_orders(Warehouse(spark, folder).order_feed)
    lines = sinks.json_lines(orders, [TENANT, "id"])
    path = out_path or scratch_folder(spark, "orders-json")
    sinks.write_json_lines(lines, path)
    return lines


LOG = logging.getLogger(__name__)
# Tables fetched as children of another one's records.
PARENT_OF = {"variants": "products", "inventory_items": "products", "refunds": "orders"}
DEFAULT_MODES = {t: "Incremental" for t in bm.SYNCED_TABLES}


def sync_stores(spark: SparkSession, folder: str, run: int = 2,
                modes: Mapping[str, str] | None = None, store_root: str | None = None) -> DataFrame:
    """Sync every tenant's six tables from run ``run`` and report rows and status.

    The store starts from the folder's bookmark table. Each table's batch is
    the run's records, filtered by the tenant's bookmark in Incremental mode
    (refunds never are). Each table is written in its mode, touching only the
    tenants in its batch; the bookmarks of all tables that were written are
    then advanced in one commit. Customer records that fail a cast are
    quarantined, and a tenant whose customer batch holds one reports
    ``error`` for customers while its other tables load. A table whose load
    fails as a whole reports ``error`` for every tenant, and the tables fetched
    as its children ``skipped``; their bookmarks stay, and the others go on.
    """
    modes = {**DEFAULT_MODES, **(modes or {})}
    configure(spark)
    store = TableStore(spark, store_root or scratch_folder(spark, "sync"),
                       initial_bookmarks=_bookmark_table(spark, folder))
    tenants = Warehouse(spark, folder).table("user_shops", [TENANT])

    def load(table: str) -> tuple[RunResult, DataFrame | None]:
        spec, failed, kw = SPECS[table], None, {}
        if spec is CUSTOMERS:
            typed = typed_customer_records(spark, folder, run, run)
            sinks.write_quarantine(cust.rejected(typed), store.root + "/_quarantine/customer_records")
            rows, failed, times = customer_rows(spark, folder, typed)
            kw = {"failed_batches": failed, "load_times": times}
        else:
            rows = feed_rows(spark, folder, spec).where(F.col("run_id") == run)
        full = modes[table] == "Full" and spec.uses_bookmark
        return store.load(spec, rows.where(F.col(spec.key).isNotNull()), commit=False,
                          full_runs=[run] if full else [], **kw), failed

    results, reports, broken = {}, [], set()
    try:
        for table in ("orders", "customers", "products", "variants", "inventory_items",
                      "refunds"):
            rep, status = tenants.withColumn("rows", F.lit(0)), F.lit("ok")
            if PARENT_OF.get(table) in broken:
                status = F.lit("skipped")
            else:
                try:
                    results[table], failed = load(table)
                    counted = (results[table].tagged.where(F.col("_accepted")).groupBy(TENANT)
                               .agg(F.count(F.lit(1)).alias("rows")))
                    rep = tenants.join(counted, TENANT, "left")
                    if failed is not None:
                        rep = rep.join(failed.select(TENANT).distinct()
                                       .withColumn("_err", F.lit(True)), TENANT, "left")
                        status = F.when(F.col("_err"), F.lit("error")).otherwise(F.lit("ok"))
                except Exception:
                    LOG.exception("Loading %s failed; the other tables go on", table)
                    broken.add(table)
                    status = F.lit("error")
            reports.append(rep.select(
                TENANT, F.lit(table).alias("table_name"), F.lit(modes[table]).alias("mode"),
                F.when(status == "ok", F.coalesce("rows", F.lit(0))).otherwise(F.lit(0))
                 .cast("long").alias("rows"), status.alias("status")))
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        # Counted once, while the typed customer records are still held.
        out = out.checkpoint(eager=True)
        store.commit(results)
        return out
    finally:
        release_customer_rows()


def _feed_path(folder: str, table: str) -> str:
    from storeline.sources.tables import table_path
    return table_path(folder, table)


def order_stream_sync(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Stream the order feed into the orders table; returns the final table."""
    from storeline.streaming.sync import order_sync
    store = order_sync(spark, _feed_path(folder, "order_feed"),
                       store_root or scratch_folder(spark, "order-stream"))
    return _public(store.read("orders"), ORDERS)


def customer_stream_sync(spark: SparkSession, folder: str,
                         store_root: str | None = None) -> DataFrame:
    """Stream the customer pages into the customers table; returns the final table."""
    from storeline.streaming.sync import customer_sync
    store = customer_sync(spark, _feed_path(folder, "customer_pages"),
                          store_root or scratch_folder(spark, "customer-stream"))
    return _public(store.read("customers"), CUSTOMERS)


def stream_daily_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from storeline.streaming import totals
    return totals.stream_daily_revenue(spark, _feed_path(folder, "order_feed"),
                                       root or scratch_folder(spark, "daily-revenue"))


def stream_kpi_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from storeline.streaming import totals
    return totals.stream_kpi_totals(spark, _feed_path(folder, "order_feed"),
                                    _feed_path(folder, "refund_feed"),
                                    root or scratch_folder(spark, "kpi-totals"))


def fetch_requests(spark: SparkSession, folder: str, resource: str = "customers") -> DataFrame:
    """One fetch request per tenant: its shop host and its bookmark for ``resource``."""
    wh = Warehouse(spark, folder)
    marks = (wh.table("sync_bookmarks", list(bm.BOOKMARK_COLUMNS))
             .where(F.col("table_name") == resource)
             .select(TENANT, bm.effective(F.col("last_watermark")).alias("since")))
    return (wh.table("user_shops", [TENANT, "store_id"])
              .join(wh.table("shops", ["store_id", "shop_name"]), "store_id")
              .join(marks, TENANT, "left")
              .select(TENANT, F.trim(F.col("shop_name")).alias("host"),
                      F.lit(resource).alias("resource"), "since"))


def read_api(spark: SparkSession, folder: str, resource: str = "customers",
             recorded_run: int | str | None = "all") -> DataFrame:
    """Fetch ``resource`` for every tenant, following next links from its bookmark.

    The pages are replayed from the folder's recorded customer pages, of all runs or
    of the run ``recorded_run``, and have its ``run_id``. With None they come from the network.
    """
    from storeline.sources import api
    from storeline.sources.tables import table_path
    configure(spark)
    reqs = fetch_requests(spark, folder, resource)
    if recorded_run is None:
        return api.fetch_pages(reqs, api.HttpTransport)
    pages = spark.read.parquet(table_path(folder, "customer_pages"))
    return api.replay_pages(reqs, pages if recorded_run == "all" else pages.where(F.col("run_id") == recorded_run))
