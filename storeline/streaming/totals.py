"""Streaming totals over the order feed: daily revenue and all-time KPIs per store.

Both streams know the newest version of every order; an older version that arrives late changes
nothing. Daily revenue keeps an order's versions as keyed state of the stream and adds each micro-batch's
changes to the stored days. The all-time KPIs keep it in a state table partitioned by tenant: a
micro-batch works out the totals of the tenants it touches from the prospective state, writes them, and then
writes the state, so replaying it after a failure gives the same tables. No event-time
watermark is used: updates of any age apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import local_date
from storeline.operators import sinks
from storeline.operators.sales import MONEY_SUM
from storeline.operators.versions import first_per_key, order_newest
from storeline.session import configure
from storeline.streaming.runs import landed_schema, run_stream, stream_of

KEYS = [TENANT, "id"]
VERSION = ["updated_at", "run_id", "page_no", "position"]
STATE_COLUMNS = [*KEYS, *VERSION, "processed_at", "total_price", "email"]


def newer_versions(batch: DataFrame, state: DataFrame | None) -> DataFrame:
    """The batch's newest version per order, where it is newer than the stored one.

    Adds ``old_processed_at`` (NULL for a new order) and ``_replaces``.
    """
    cand = first_per_key(batch.select(*STATE_COLUMNS), KEYS, order_newest())
    if state is None:
        return (cand.withColumn("old_processed_at", F.lit(None).cast("timestamp"))
                    .withColumn("_replaces", F.lit(False)))
    old = state.select(*KEYS, F.struct(*VERSION).alias("_old_v"),
                       F.col("processed_at").alias("old_processed_at"))
    j = cand.join(old, KEYS, "left")
    newer = F.col("_old_v").isNull() | (F.struct(*VERSION) > F.col("_old_v"))
    return (j.where(newer).withColumn("_replaces", F.col("_old_v").isNotNull())
             .drop("_old_v"))


def prospective_state(state: DataFrame | None, newer: DataFrame) -> DataFrame:
    """Stored versions of the touched tenants with the newer versions applied."""
    fresh = newer.select(*STATE_COLUMNS)
    if state is None:
        return fresh
    touched = fresh.select(TENANT).distinct()
    kept = (state.select(*STATE_COLUMNS).join(touched, TENANT, "left_semi")
                 .join(fresh.select(*KEYS), KEYS, "left_anti"))
    return kept.unionByName(fresh)


class OrderState:
    """The newest-version table of a totals stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_state/orders_latest"

    def read(self) -> DataFrame | None:
        return sinks.read_stored(self.spark, self.path)

    def write(self, rows: DataFrame) -> None:
        sinks.write_tenants(rows.select(*STATE_COLUMNS), self.path)


DAILY = f"{TENANT} long, sales_date date, orders long, total_sales decimal(38,2)"


def daily_changes(orders: DataFrame) -> DataFrame:
    """What each micro-batch of an order stream changes in the daily totals.

    The state of an order is its versions, each with the time of the micro-batch that brought it. Those of earlier
    micro-batches tell which day the order has counted in so far, so a micro-batch costs as much as the orders in it.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is processed again
    version = F.struct(*VERSION, "sales_date", "total_price", "seen")
    known = orders.withColumn("seen", now).groupBy(*KEYS).agg(F.collect_set(version).alias("versions")).withColumn("now", now).select(
        TENANT, F.array_max("versions").alias("new"),
        F.array_max(F.filter("versions", lambda v: v["seen"] != F.col("now"))).alias("old"))
    newer = known.where(F.col("old").isNull() | (F.struct(*[f"new.{c}" for c in VERSION]) > F.struct(*[f"old.{c}" for c in VERSION])))
    signed = F.array(F.struct(F.lit(-1).cast("long").alias("sign"), F.col("old").alias("v")),
                     F.struct(F.lit(1).cast("long").alias("sign"), F.col("new").alias("v")))
    return newer.select(TENANT, F.inline(signed)).where("v.sales_date is not null").select(
        TENANT, "v.sales_date", F.col("sign").alias("orders"), (F.col("sign") * F.col("v.total_price")).alias("total_sales"),
        F.when(F.col("v.total_price").isNull(), 0).otherwise(F.col("sign")).alias("priced"))


def add_to_days(spark: SparkSession, path: str, changes: DataFrame, batch_id: int) -> None:
    """Add one micro-batch's changes to the stored daily totals of the tenants they concern.

    Every row of a tenant names the micro-batch that wrote it. A micro-batch that is processed again after a failure
    passes over the tenants it had already written, so each change counts once.
    """
    changes = changes.groupBy(TENANT, "sales_date").agg(
        *[F.sum(name).alias(name) for name in ("orders", "total_sales", "priced")]).persist()
    try:
        stored = sinks.read_stored(spark, path)
        if stored is not None:
            done = stored.where(F.col("batch_id") >= batch_id).select(TENANT).distinct()
            changes = changes.join(done, TENANT, "left_anti")
            mine = stored.join(changes.select(TENANT).distinct(), TENANT, "left_semi").drop("batch_id")
            changes = mine.unionByName(changes)
        # Days that an order has left stay with zeros: they tell which micro-batch wrote them.
        days = changes.groupBy(TENANT, "sales_date").agg(
            F.sum("orders").alias("orders"), F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"),
            F.sum("priced").alias("priced")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.write_tenants(days.checkpoint(eager=True), path)
    finally:
        changes.unpersist()


def stream_daily_revenue(spark: SparkSession, feed_path: str, root: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Daily orders and sales per tenant, by UTC processed date, kept current from the order feed.

    The versions of every order are keyed state of the stream. A newer version takes back what the
    older one had added to its day; an older one that arrives late changes nothing.
    """
    configure(spark)
    path = f"{root.rstrip('/')}/daily_revenue"
    orders = stream_of(spark, feed_path, landed_schema(spark, feed_path), files_per_batch).select(
        *KEYS, F.unix_micros("updated_at").alias("updated_at"), *VERSION[1:], local_date("processed_at", "UTC").alias("sales_date"), "total_price")
    changes = daily_changes(orders)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_stream(spark, changes, lambda df, i: add_to_days(spark, path, df, i),
                   f"{root.rstrip('/')}/_checkpoints/daily_revenue", output_mode="update")
    finally:
        spark.conf.set(provider, before)
    stored = sinks.read_stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], DAILY)
    return stored.where("orders > 0").select(
        TENANT, "sales_date", "orders", F.when(F.col("priced") > 0, F.col("total_sales")).alias("total_sales"))


KPI_COLUMNS = (TENANT, "total_orders", "total_sales", "total_customers", "refunded_orders")


def kpi_batch(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Apply one micro-batch of order and refund rows to the all-time KPI table."""
    root = root.rstrip("/")
    state = OrderState(spark, root)
    refunded_path = f"{root}/_state/refunded_orders"
    result_path = f"{root}/kpi_totals"
    orders = batch.where(F.col("kind") == "order")
    refunds = (batch.where(F.col("kind") == "refund")
               .select(TENANT, F.col("order_id").alias("id")).distinct())
    stored = state.read()
    refunded = sinks.read_stored(spark, refunded_path)
    newer = newer_versions(orders, stored).persist()
    new_refunds = (refunds if refunded is None
                   else refunds.join(refunded, KEYS, "left_anti")).persist()
    try:
        if newer.isEmpty() and new_refunds.isEmpty():
            return
        touched = newer.select(TENANT).unionByName(new_refunds.select(TENANT)).distinct()
        future = prospective_state(stored, newer)
        if stored is not None:
            untouched_new = stored.select(*STATE_COLUMNS).join(
                newer.select(TENANT).distinct(), TENANT, "left_anti")
            future_all = future.unionByName(untouched_new)
        else:
            future_all = future
        all_refunded = new_refunds if refunded is None else refunded.unionByName(new_refunds)
        latest = future_all.join(touched, TENANT, "left_semi")
        flagged = latest.join(all_refunded.withColumn("_r", F.lit(1)), KEYS, "left")
        totals = flagged.groupBy(TENANT).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_price").cast(MONEY_SUM).alias("total_sales"),
            F.count_distinct("email").alias("total_customers"),
            F.count("_r").alias("refunded_orders"))
        sinks.write_tenants(totals.select(*KPI_COLUMNS).checkpoint(eager=True), result_path)
        if not new_refunds.isEmpty():
            changed = new_refunds.select(TENANT).distinct()
            sinks.write_tenants(all_refunded.join(changed, TENANT, "left_semi")
                                .checkpoint(eager=True), refunded_path)
        if not newer.isEmpty():
            state.write(future.checkpoint(eager=True))
    finally:
        newer.unpersist()
        new_refunds.unpersist()


def stream_kpi_totals(spark: SparkSession, order_path: str, refund_path: str, root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    configure(spark)
    o_schema = landed_schema(spark, order_path)
    r_schema = landed_schema(spark, refund_path)
    orders = stream_of(spark, order_path, o_schema, files_per_batch).select(
        F.lit("order").alias("kind"), *STATE_COLUMNS, F.lit(None).cast("long").alias("order_id"))
    refunds = stream_of(spark, refund_path, r_schema, files_per_batch).select(
        F.lit("refund").alias("kind"), TENANT, "id", F.lit(None).cast("timestamp").alias(
            "updated_at"), "run_id", F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(None).cast("decimal(18,2)").alias("total_price"),
        F.lit(None).cast("string").alias("email"), "order_id")
    run_stream(spark, orders.unionByName(refunds),
               lambda df, i: kpi_batch(spark, root, df),
               f"{root.rstrip('/')}/_checkpoints/kpi_totals")
    return sinks.read_stored(spark, f"{root.rstrip('/')}/kpi_totals").select(*KPI_COLUMNS)
