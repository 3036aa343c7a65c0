"""Users, their stores, and all-time counts per store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import TENANT

COUNT_KINDS = ("total_orders", "total_customers", "total_products", "total_refunds")


def user_stores(users: DataFrame, links: DataFrame, shops: DataFrame, active_only: bool = True,
                user_id: int | None = None, users_stores_id: int | None = None,
                shop_name: str | None = None) -> DataFrame:
    """Users joined to their shops through the tenant links, without credentials.

    Links whose user or shop does not exist drop out. ``shop_name`` compares exactly.
    """
    joined = (links.select(TENANT, "store_id", "user_id")
              .join(users.select(F.col("userid").alias("user_id"), "username"), "user_id")
              .join(shops.select("store_id", "shop_name", "is_active"), "store_id"))
    cond = F.lit(True)
    if active_only:
        cond = cond & F.col("is_active")
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    if users_stores_id is not None:
        cond = cond & (F.col(TENANT) == users_stores_id)
    if shop_name is not None:
        cond = cond & (F.col("shop_name") == shop_name)
    return joined.where(cond).select("user_id", "username", TENANT, "store_id", "shop_name",
                                     "is_active")


def table_counts(tenants: DataFrame, keyed: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Distinct record ids per tenant for each named source, 0 when absent.

    ``keyed`` pairs a count name with a DataFrame of ``(users_stores_id, id)``.
    The ids are de-duplicated by ``(tenant, kind, id)``, a fine-grained key,
    and then counted per tenant with map-side partial counts.
    """
    keyed = list(keyed)
    ids = None
    for kind, df in keyed:
        part = df.select(TENANT, F.lit(kind).alias("kind"), F.col("id"))
        ids = part if ids is None else ids.unionByName(part)
    counts = (ids.where(F.col("id").isNotNull()).distinct()
              .groupBy(TENANT).pivot("kind", [k for k, _ in keyed]).count())
    out = tenants.select(TENANT).join(counts, TENANT, "left")
    return out.select(TENANT, *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k)
                                for k, _ in keyed])
