"""Comparing what order lines were sold for with the list prices of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.sales import MONEY_SUM
from storeline.operators.versions import first_per_key


def price_periods(variant_versions: DataFrame) -> DataFrame:
    """The list price of every variant from each ``updated_at`` (``list_since``) until the next one."""
    newest = first_per_key(variant_versions, [TENANT, "id", "updated_at"],
                           [F.col("fetched_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()])
    following = F.lead("updated_at").over(Window.partitionBy(TENANT, "id").orderBy("updated_at"))
    return newest.where("updated_at is not null").select(
        TENANT, F.col("id").alias("variant_id"), F.col("price").alias("list_price"),
        F.col("updated_at").alias("list_since"), following.alias("list_until"))


def deviations(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Order lines whose price differs from the list price when the order was placed, and the loss.

    A line meets at most one period of its variant. The join is on the variant, so that a best-seller's lines can be
    split over tasks with its few periods copied to each.
    """
    lines = orders.select(TENANT, F.col("id").alias("order_id"), "created_at",
                          F.posexplode("line_items").alias("line_index", "line")).select(
        TENANT, "order_id", "created_at", "line_index", "line.variant_id", "line.quantity", "line.price")
    listed = lines.where("variant_id is not null and price is not null").join(periods, [TENANT, "variant_id"]).where(
        "created_at >= list_since and (list_until is null or created_at < list_until) and price != list_price")
    loss = (F.col("list_price") - F.col("price")) * F.col("quantity").cast("decimal(10,0)")
    return listed.select(TENANT, "order_id", "line_index", "variant_id", "quantity", "price", "list_price",
                         "list_since", loss.cast(MONEY_SUM).alias("loss"))
