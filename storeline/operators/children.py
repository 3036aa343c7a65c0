"""Child records fetched for the parents of a run, and batch unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.versions import first_per_key


def inventory_item_ids(products: DataFrame) -> DataFrame:
    """Distinct (tenant, inventory_item_id) named by the products' variants."""
    ids = products.select(TENANT, F.explode("variants").alias("v")).select(
        TENANT, F.col("v.inventory_item_id").alias("inventory_item_id"))
    return ids.where(F.col("inventory_item_id").isNotNull()).distinct()


def items_by_ids(items: DataFrame, wanted: DataFrame) -> DataFrame:
    """The newest version of each wanted inventory item; absent ids give no rows.

    ``wanted`` is ``(users_stores_id, inventory_item_id)``; the filter is a
    semi join, so an empty list reads nothing back.
    """
    keys = wanted.select(TENANT, F.col("inventory_item_id").alias("id"))
    chosen = items.join(keys, [TENANT, "id"], "left_semi")
    newest = first_per_key(chosen, [TENANT, "id"],
                           [F.col("updated_at").desc_nulls_last(),
                            F.col("fetched_at").desc_nulls_last()])
    return newest.select(TENANT, "id", "sku", "cost", "tracked", "updated_at")


def refunds_of_parents(refunds: DataFrame, parents: DataFrame) -> DataFrame:
    """Refunds whose order is a parent, one row per refund id, stamped with the order.

    The newest fetched version wins (greatest run_id, then latest fetched_at).
    """
    keys = parents.select(TENANT, F.col("id").alias("order_id")).distinct()
    chosen = refunds.join(keys, [TENANT, "order_id"], "left_semi")
    newest = first_per_key(chosen, ["id"], [F.col("run_id").desc_nulls_last(),
                                            F.col("fetched_at").desc_nulls_last()])
    return newest.select(TENANT, "order_id", "id", "created_at", "amount")


def union_batches(batches: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Append batches by column name; a column missing from a batch is NULL for its rows.

    ``batches`` pairs a source label with a DataFrame; repeats are kept.
    """
    out = None
    for label, df in batches:
        part = df.withColumn("source", F.lit(label))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
