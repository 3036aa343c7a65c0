"""The whole analytics dashboard for every store and every date preset, in one job.

The snapshot has one row per (store, preset) with the KPI figures, the daily
series, the top products with their revenue shares, the best and worst
order lines and the trailing seven-day revenue. Orders are tagged with the
presets that contain their processed date (a filter over a 16-element array,
no join); line revenue is first totalled per (store, product, day), so each
line is read once and only the small daily totals are tagged. Every list in
a row is bounded: at most 366 days, ten products, eight shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import local_date, preset_windows
from storeline.operators import kpis, sales, versions
from storeline.operators.sales import MONEY_SUM
from storeline.session import configure, scratch_folder
from storeline.operators import sinks
from storeline.sources.tables import Warehouse

AS_OF = dt.date(2025, 6, 24)
NOW = dt.datetime(2025, 6, 24, 12, 0, tzinfo=dt.timezone.utc)


def _tag(df: DataFrame, day_col: str, as_of) -> DataFrame:
    windows = preset_windows(F.lit(as_of).cast("date"))
    return df.select("*", F.explode(F.filter(
        windows, lambda w: (F.col(day_col) >= w["start_date"]) & (F.col(day_col) <= w["end_date"])
    )).alias("_w")).withColumn("preset", F.col("_w.preset")).drop("_w")


def snapshot(orders: DataFrame, products: DataFrame, refunds: DataFrame, tenants: DataFrame,
             as_of=AS_OF, now=NOW, zone: str = "UTC", k: int = 10, share_k: int = 8) -> DataFrame:
    key = [TENANT, "preset"]
    kpi = kpis.kpi_by_preset(orders, refunds, tenants, as_of, zone)

    o = orders.where(F.col("processed_at").isNotNull()).withColumn(
        "_day", local_date("processed_at", zone))
    tagged = _tag(o.select(TENANT, "_day", "created_at", "total_price"), "_day", as_of)
    daily_rows = (tagged.withColumn("day", local_date("created_at", zone))
                  .groupBy(*key, "day")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))
    daily = daily_rows.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("day", "orders", "revenue"))).alias("daily"))
    cutoff = F.lit(now).cast("timestamp") - F.expr("INTERVAL 168 HOURS")
    trailing = tagged.groupBy(*key).agg(F.coalesce(F.sum(F.when(
        F.col("created_at") >= cutoff, F.col("total_price"))), F.lit(0)).cast(MONEY_SUM)
        .alias("revenue_7d"))

    lines = sales.with_line_revenue(sales.explode_line_items(o, ("_day",)))
    per_day = (lines.where(F.col("product_id").isNotNull())
               .groupBy(TENANT, "product_id", "_day")
               .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    per_preset = (_tag(per_day, "_day", as_of).groupBy(*key, "product_id")
                  .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                       F.sum("quantity").cast("long").alias("quantity")))
    titles = products.select(TENANT, F.col("id").alias("product_id"),
                             F.col("title").alias("products"))
    titled = per_preset.join(titles, [TENANT, "product_id"])
    order = Window.partitionBy(*key).orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = titled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    top = ranked.groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct("rank", "product_id", "products", "revenue", "quantity"))).alias("top_products"))
    share_rows = (ranked.where(F.col("rank") <= share_k).groupBy(*key, "products")
                  .agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy(*key))
    shares = (share_rows.withColumn("share", F.when(total == 0, 0.0).otherwise(
        F.col("revenue").cast("double") / total.cast("double")))
        .groupBy(*key).agg(F.collect_list(F.struct("products", "revenue", "share"))
                           .alias("revenue_share")))

    line_day = sales.extremes(sales.line_range(lines, TENANT, "product_id", "_day"), TENANT, "_day")
    best_worst = _tag(line_day, "_day", as_of).groupBy(*key).agg(
        F.max("best").alias("best"), F.min("worst").alias("worst")).select(
        *key, F.struct(F.col("best.p").alias("product_id"),
                       F.col("best.k.revenue").cast(MONEY_SUM).alias("revenue")).alias("best_line"),
        F.struct(F.col("worst.p").alias("product_id"),
                 F.col("worst.k.revenue").cast(MONEY_SUM).alias("revenue")).alias("worst_line"))

    out = kpi
    for part in (daily, top, shares, best_worst, trailing):
        out = out.join(part, key, "left")
    return out.withColumn("revenue_7d", F.coalesce("revenue_7d", F.lit(0).cast(MONEY_SUM)))


def analytics_page_snapshot(spark: SparkSession, folder: str, as_of=AS_OF, now=NOW,
                            out_path: str | None = None) -> DataFrame:
    """Materialise the dashboard snapshot of every store and preset as a table."""
    configure(spark)
    wh = Warehouse(spark, folder)
    orders = versions.current_orders(
        wh.order_feed, (TENANT, "id", "processed_at", "created_at", "total_price", "email",
                        "line_items"))
    products = versions.current_products(wh.product_feed, (TENANT, "id", "title"))
    snap = snapshot(orders, products, wh.table("refund_feed", [TENANT, "order_id"]),
                    wh.table("user_shops", [TENANT]), as_of, now)
    path = out_path or scratch_folder(spark, "dashboard")
    sinks.write_tenants(snap, path)
    return sinks.read_stored(spark, path)
