"""Resolving record versions: the stored state of every entity from its feed.

A feed row is one version of one record, fetched in a sync run. The stored
table holds one row per ``(users_stores_id, id)``. Which version wins is an
ordering: the newest ``updated_at`` for the current state, the first arrival
for a full load. Both are a ``row_number() == 1`` per key, which Spark plans
as a partial per-partition top-1 (``WindowGroupLimit``) before the shuffle, so
only one candidate per key and partition crosses the network. Keys are the
fine-grained record key, never the tenant alone, so a large store spreads over
all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT

ORDER_COLUMNS = (
    TENANT, "id", "order_name", "email", "created_at", "processed_at", "updated_at",
    "cancelled_at", "financial_status", "currency", "total_price", "customer_id",
    "customer_name", "customer_email", "line_items",
)
PRODUCT_COLUMNS = (TENANT, "id", "title", "product_type", "status", "created_at",
                   "updated_at", "variants")
VARIANT_COLUMNS = (TENANT, "id", "product_id", "inventory_item_id", "title", "sku",
                   "price", "updated_at")
INVENTORY_ITEM_COLUMNS = (TENANT, "id", "sku", "cost", "tracked",
                          "country_code_of_origin", "updated_at")
REFUND_COLUMNS = (TENANT, "id", "order_id", "created_at", "amount", "note")


def _desc(*names: str) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def order_newest() -> list[Column]:
    """Newest order version first: greatest updated_at, then the latest arrival."""
    return _desc("updated_at", "run_id", "page_no", "position")


def catalogue_newest() -> list[Column]:
    """Newest version of products, variants and inventory items."""
    return _desc("updated_at", "fetched_at")


def refund_newest() -> list[Column]:
    """Refunds carry no update time: the latest run wins, then the latest fetch."""
    return _desc("run_id", "fetched_at")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order``. Exact copies count once."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_orders(order_feed: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """The stored orders table: the newest fetched version of every order."""
    needed = list(dict.fromkeys([*columns, "updated_at", "run_id", "page_no", "position"]))
    latest = first_per_key(order_feed.select(*needed), [TENANT, "id"], order_newest())
    return latest.select(*columns)


def current_products(product_feed: DataFrame,
                     columns: Sequence[str] = PRODUCT_COLUMNS) -> DataFrame:
    """The stored products table: newest ``updated_at``, then latest ``fetched_at``."""
    needed = list(dict.fromkeys([*columns, "updated_at", "fetched_at"]))
    return first_per_key(product_feed.select(*needed), [TENANT, "id"],
                         catalogue_newest()).select(*columns)


def current_catalogue(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Newest version of any catalogue feed (variants, inventory items)."""
    needed = list(dict.fromkeys([*columns, "updated_at", "fetched_at"]))
    return first_per_key(feed.select(*needed), [TENANT, "id"], catalogue_newest()).select(*columns)


def current_refunds(refund_feed: DataFrame,
                    columns: Sequence[str] = REFUND_COLUMNS) -> DataFrame:
    """One row per refund: the version of the greatest run, then latest fetch."""
    needed = list(dict.fromkeys([*columns, "run_id", "fetched_at"]))
    return first_per_key(refund_feed.select(*needed), [TENANT, "id"],
                         refund_newest()).select(*columns)
