"""Approximate per-store statistics with stated error bounds.

- distinct customers: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation; its buffer is a fixed 16k registers per store, merged
  map-side, so a huge store costs the same as a small one.
- order value quantiles: Greenwald-Khanna sketches (``percentile_approx``);
  the answer is always an actual order total, with rank error at most
  ``1/accuracy`` of the store's orders.
- heavy products: exact partial-aggregated totals per (store, product) and a
  threshold at a fraction of the store's revenue. The totals are one small row
  per product, so exact values are as cheap as a sketch and carry no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import TENANT


def approx_distinct_customers(orders: DataFrame, tenants: DataFrame, rsd: float = 0.01) -> DataFrame:
    est = orders.groupBy(TENANT).agg(F.approx_count_distinct("email", rsd).alias("_n"))
    return (tenants.select(TENANT).join(est, TENANT, "left")
                   .select(TENANT, F.coalesce("_n", F.lit(0)).cast("double")
                           .alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    priced = orders.where(F.col("total_price").isNotNull())
    q = priced.groupBy(TENANT).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(TENANT, F.col("orders").cast("long"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of their store's line revenue."""
    rev = lines.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
    per = rev.groupBy(TENANT, "product_id").agg(F.sum("revenue").alias("_r"))
    # One total per store, joined back (a store with many products is not
    # gathered into one window partition).
    totals = per.groupBy(TENANT).agg(F.sum("_r").alias("_t"))
    return (per.join(totals, TENANT)
               .where((F.col("_t") != 0) & (F.col("_r") >= F.col("_t") * F.lit(share)))
               .select(TENANT, "product_id", F.col("_r").cast("double").alias("est_revenue")))
