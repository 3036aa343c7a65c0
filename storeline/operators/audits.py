"""Data-quality audits over the change feeds.

These are the checks a sync team runs before trusting first-wins and
latest-wins resolution: repeated keys, exact copies, late versions, dangling
links and refunds of unknown orders. Every aggregate first groups on a
fine-grained key (record id or whole row) and only then per tenant and run, so
no step gathers a whole store in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.sales import MONEY_SUM


def refund_fanout(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunds, refunded orders, orders refunded twice or more, and orphan refunds."""
    r = refunds.select(TENANT, "id", "order_id").distinct()
    known = orders.select(TENANT, F.col("id").alias("order_id")).distinct()
    per_order = (r.groupBy(TENANT, "order_id")
                  .agg(F.count_distinct("id").alias("n"))
                  .groupBy(TENANT)
                  .agg(F.count(F.lit(1)).alias("refunded_orders"),
                       F.sum((F.col("n") >= 2).cast("long")).alias("multi_refund_orders")))
    orphans = (r.join(known, [TENANT, "order_id"], "left_anti")
                .groupBy(TENANT).agg(F.count_distinct("id").alias("orphan_refunds")))
    totals = r.groupBy(TENANT).agg(F.count_distinct("id").alias("refunds"))
    out = totals.join(per_order, TENANT, "left").join(orphans, TENANT, "left")
    return out.select(TENANT, F.col("refunds").cast("long"),
                      F.coalesce("refunded_orders", F.lit(0)).cast("long").alias("refunded_orders"),
                      F.coalesce("multi_refund_orders", F.lit(0)).cast("long")
                       .alias("multi_refund_orders"),
                      F.coalesce("orphan_refunds", F.lit(0)).cast("long").alias("orphan_refunds"))


def orphan_line_items(lines: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Products named by order lines that the tenant's catalogue never held."""
    known = product_feed.select(TENANT, F.col("id").alias("product_id")).distinct()
    totals = lines.where(F.col("product_id").isNotNull()).groupBy(TENANT, "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(MONEY_SUM)
         .alias("revenue"))
    return totals.join(known, [TENANT, "product_id"], "left_anti")


def duplicate_keys(feed: DataFrame, name: str) -> DataFrame:
    """Rows, distinct ids, repeated ids and exact copies per tenant and run of one feed."""
    per_id = feed.groupBy(TENANT, "run_id", "id").agg(F.count(F.lit(1)).alias("_rows"))
    totals = per_id.groupBy(TENANT, "run_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum((F.col("_rows") > 1).cast("long")).alias("repeated_ids"))
    # Whole rows are compared only where an id is repeated.
    again = per_id.where("_rows > 1").select(
        F.col(TENANT).alias("_t"), F.col("run_id").alias("_r"), F.col("id").alias("_i"))
    copies = (feed.join(again, F.col(TENANT).eqNullSafe(F.col("_t")) & F.col("run_id").eqNullSafe(F.col("_r"))
                        & F.col("id").eqNullSafe(F.col("_i")), "left_semi")
              .groupBy(*feed.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
              .groupBy(F.col(TENANT).alias("_t"), F.col("run_id").alias("_r")).agg(F.sum("_more").alias("_more")))
    return totals.join(copies, F.col(TENANT).eqNullSafe(F.col("_t")) & F.col("run_id").eqNullSafe(F.col("_r")),
                       "left").withColumn("exact_copies", F.coalesce("_more", F.lit(0)).cast("long")).select(F.lit(name).alias("feed"), TENANT, "run_id", "rows", "ids", "repeated_ids",
             "exact_copies")


def run_summary(feed: DataFrame, name: str) -> DataFrame:
    """Per tenant and run: rows, ids, update range and versions that arrived late.

    A row is late when its updated_at is before the greatest updated_at of the
    same tenant in all earlier runs. The running maximum is a window over the
    small per-(tenant, run) summary, never over the rows.
    """
    f = feed.select(TENANT, "run_id", "id", "updated_at")
    per_run = f.groupBy(TENANT, "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
        F.min("updated_at").alias("min_updated_at"), F.max("updated_at").alias("max_updated_at"))
    earlier = Window.partitionBy(TENANT).orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    per_run = per_run.withColumn("_prior_max", F.max("max_updated_at").over(earlier))
    late = (f.join(per_run.select(TENANT, "run_id", "_prior_max"), [TENANT, "run_id"])
              .where(F.col("updated_at") < F.col("_prior_max"))
              .groupBy(TENANT, "run_id").agg(F.count(F.lit(1)).alias("late_rows")))
    return (per_run.join(late, [TENANT, "run_id"], "left")
                   .select(F.lit(name).alias("feed"), TENANT, "run_id",
                           F.col("rows").cast("long"), F.col("ids").cast("long"),
                           "min_updated_at", "max_updated_at",
                           F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def variant_links(variants: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Check each current variant against its current product and inventory item."""
    p = products.select(TENANT, F.col("id").alias("product_id"),
                        F.col("variants").alias("_pv"), F.lit(True).alias("product_known"))
    i = items.select(TENANT, F.col("id").alias("inventory_item_id"),
                     F.lit(True).alias("item_known"))
    v = variants.select(TENANT, F.col("id").alias("variant_id"), "product_id",
                        "inventory_item_id", "price")
    j = (v.join(p, [TENANT, "product_id"], "left")
          .join(i, [TENANT, "inventory_item_id"], "left"))
    match = F.filter("_pv", lambda e: e["id"] == F.col("variant_id"))
    listed = F.coalesce(F.size(match) > 0, F.lit(False))
    agrees = F.coalesce(listed & (F.element_at(match, 1)["price"] == F.col("price")), F.lit(False))
    return j.select(TENANT, "variant_id", "product_id",
                    F.coalesce("product_known", F.lit(False)).alias("product_known"),
                    listed.alias("listed"),
                    F.coalesce("item_known", F.lit(False)).alias("item_known"),
                    agrees.alias("price_agrees"))


def price_changes(variant_feed: DataFrame) -> DataFrame:
    """Every fetched variant version whose price differs from the version before it.

    Versions are ordered per (tenant, variant) by updated_at, then fetch time;
    exact re-fetches of a version count once. The first version of a variant
    is reported with a NULL previous price. The window is keyed by variant,
    so a large store spreads over all tasks.
    """
    versions = variant_feed.select(TENANT, F.col("id").alias("variant_id"), "product_id",
                                   "updated_at", "fetched_at", "run_id", "price")
    first_fetch = (versions.groupBy(TENANT, "variant_id", "updated_at", "price")
                   .agg(F.min("fetched_at").alias("fetched_at"), F.min("run_id").alias("run_id"),
                        F.min("product_id").alias("product_id")))
    w = Window.partitionBy(TENANT, "variant_id").orderBy("updated_at", "fetched_at", "price")
    prev = F.lag("price").over(w)
    marked = first_fetch.withColumn("previous_price", prev).withColumn(
        "_is_first", F.row_number().over(w) == 1)
    changed = marked.where(F.col("_is_first") | ~F.col("price").eqNullSafe(
        F.col("previous_price")))
    return changed.select(TENANT, "variant_id", "product_id", "updated_at", "run_id",
                          "previous_price", "price")


def cost_margin(lines: DataFrame, variants: DataFrame, items: DataFrame) -> DataFrame:
    """Line revenue against inventory cost per tenant and product.

    Lines are summed per variant, which then finds its inventory item (current
    versions); cost = quantity x item cost. Lines without a known cost count in
    revenue but not in cost, and are counted apart.
    """
    v = variants.select(TENANT, F.col("id").alias("variant_id"), "inventory_item_id")
    i = items.select(TENANT, F.col("id").alias("inventory_item_id"), "cost")
    totals = lines.where(F.col("product_id").isNotNull()).groupBy(TENANT, "product_id", "variant_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n"))
    j = totals.join(v, [TENANT, "variant_id"], "left").join(i, [TENANT, "inventory_item_id"], "left")
    agg = j.groupBy(TENANT, "product_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity").cast("decimal(19,0)") * F.col("cost")), F.lit(0))
         .cast(MONEY_SUM).alias("cost"),
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("cost").isNull(), F.col("n")).otherwise(0)).alias("lines_without_cost"))
    return agg.select(TENANT, "product_id", "lines", "lines_without_cost", "revenue", "cost",
                      (F.col("revenue") - F.col("cost")).cast(MONEY_SUM).alias("margin"))
