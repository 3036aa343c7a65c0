"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.ranking import top_within


def bought_together(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that most often share an order with each product of a tenant.

    Repeated lines of a product count once, lines without a product not at
    all. Ties go to the lowest companion id. ``confidence`` is the share of the
    product's orders that hold the companion too.

    Orders with the same products are counted as one basket before products are
    paired, and each pair is built once and mirrored after it has been summed.
    """
    products = F.array_sort(F.array_distinct(F.filter(
        F.transform("line_items", lambda line: line["product_id"]), lambda p: p.isNotNull())))
    baskets = (orders.select(TENANT, products.alias("products")).where(F.size("products") > 0)
                     .groupBy(TENANT, "products").agg(F.count(F.lit(1)).alias("n")))
    each = baskets.select(TENANT, "n", "products", F.posexplode("products").alias("at", "product_id"))
    product_orders = each.groupBy(TENANT, "product_id").agg(F.sum("n").alias("product_orders"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = (each.select(TENANT, "n", "product_id", F.explode(later).alias("companion_id"))
                 .groupBy(TENANT, "product_id", "companion_id").agg(F.sum("n").alias("orders_together")))
    mirrored = F.explode(F.array(
        F.struct(F.col("product_id").alias("a"), F.col("companion_id").alias("b")),
        F.struct(F.col("companion_id").alias("a"), F.col("product_id").alias("b"))))
    both = pairs.select(TENANT, "orders_together", mirrored.alias("pair")).select(
        TENANT, F.col("pair.a").alias("product_id"), F.col("pair.b").alias("companion_id"), "orders_together")
    top = top_within(both, [TENANT, "product_id"],
                     [F.col("orders_together").desc(), F.col("companion_id").asc()], k)
    return top.join(product_orders, [TENANT, "product_id"]).select(
        TENANT, "product_id", "rank", "companion_id", "orders_together", "product_orders",
        (F.col("orders_together") / F.col("product_orders")).alias("confidence"))
