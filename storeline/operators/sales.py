"""Order-level and line-level sales analytics over a calendar window.

Every function takes the current orders (``versions.current_orders`` or the
stored orders table) and works for all tenants at once: each result is keyed
by ``users_stores_id``. Line items are exploded once; product totals are
aggregated before any join with the catalogue, so the join sees one row per
product and tenant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import in_local_window
from storeline.operators.ranking import top_within

MONEY_SUM = "decimal(38,2)"


def window_orders(orders: DataFrame, from_date, to_date, zone: str = "UTC",
                  tenants: Iterable[int] | None = None,
                  date_column: str = "processed_at") -> DataFrame:
    """Orders whose ``date_column``, as a local date in ``zone``, is in ``[from_date, to_date]``.

    Orders with a NULL date are out. ``tenants`` restricts the stores (default all).
    """
    cond = in_local_window(date_column, from_date, to_date, zone)
    if tenants is not None:
        cond = cond & F.col(TENANT).isin(list(tenants))
    return orders.where(cond)


def explode_line_items(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line item, with its 0-based position; empty arrays give no rows.

    ``keep`` names order columns to carry along.
    """
    lines = orders.select(TENANT, F.col("id").alias("order_id"), *keep,
                          F.posexplode("line_items").alias("line_index", "line"))
    return lines.select(
        TENANT, "order_id", F.col("line_index").cast("int").alias("line_index"),
        F.col("line.id").alias("line_id"), F.col("line.product_id").alias("product_id"),
        F.col("line.quantity").alias("quantity"), F.col("line.price").alias("price"), *keep)


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue = quantity x price``, exact; NULL when either side is NULL."""
    revenue = (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(MONEY_SUM)
    return lines.withColumn("revenue", revenue)


def line_revenue(orders: DataFrame) -> DataFrame:
    return with_line_revenue(explode_line_items(orders)).select(
        TENANT, "order_id", "line_index", "product_id", "quantity", "price", "revenue")


def product_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and units per tenant and product, lines without a product dropped."""
    return (lines.where(F.col("product_id").isNotNull())
                 .groupBy(TENANT, "product_id")
                 .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                      F.sum("quantity").cast("long").alias("quantity")))


def with_product_titles(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product title within the tenant; unknown products drop out."""
    titles = products.select(TENANT, F.col("id").alias("product_id"),
                             F.col("title").alias("products"))
    return (totals.join(titles, [TENANT, "product_id"], "inner")
                  .select(TENANT, "product_id", "products", "revenue", "quantity"))


def top_order() -> list:
    """Most revenue first, ties by the lowest product id."""
    return [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]


def top_products(titled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue per tenant, ties by product id."""
    return top_within(titled, [TENANT], top_order(), k).select(
        TENANT, "rank", "product_id", "products", "revenue", "quantity")


def revenue_share(top: DataFrame) -> DataFrame:
    """Each title's share of the revenue of the given top rows of its tenant.

    Rows with equal titles merge (NULL titles form one group). The share is
    of the top rows' total, 0 when that total is 0.
    """
    by_title = (top.groupBy(TENANT, "products")
                   .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy(TENANT))
    share = F.when(total == 0, F.lit(0.0)).otherwise(
        F.col("revenue").cast("double") / total.cast("double"))
    return by_title.select(TENANT, "products", "revenue", share.alias("share"))


def line_range(lines: DataFrame, *keys: str) -> DataFrame:
    """The highest and the lowest line revenue per ``keys``."""
    return (lines.where(F.col("revenue").isNotNull()).groupBy(*keys)
                 .agg(F.max("revenue").alias("high"), F.min("revenue").alias("low")))


def extremes(ranges: DataFrame, *keys: str) -> DataFrame:
    """The structs ``best`` and ``worst`` per ``keys``: revenue at ``k.revenue``, product at ``p``."""
    pid = F.col("product_id")
    best_key = F.struct(F.col("high").alias("revenue"), pid.isNotNull(), F.bitwise_not(pid))
    worst_key = F.struct(F.col("low").alias("revenue"), pid.isNull(), pid)
    return ranges.groupBy(*keys).agg(
        F.max(F.struct(best_key.alias("k"), pid.alias("p"))).alias("best"),
        F.min(F.struct(worst_key.alias("k"), pid.alias("p"))).alias("worst"))


def best_worst_line(lines: DataFrame) -> DataFrame:
    """Per tenant, the line with the highest and the lowest revenue.

    Ties go to the lowest product id, NULL ids last. Lines are first reduced to
    each product's extremes by a hash aggregate; only those few rows are compared
    together with their product.
    """
    agg = extremes(line_range(lines, TENANT, "product_id"), TENANT)
    return agg.select(
        TENANT,
        F.col("best.p").alias("best_product_id"),
        F.col("best.k.revenue").cast(MONEY_SUM).alias("best_revenue"),
        F.col("worst.p").alias("worst_product_id"),
        F.col("worst.k.revenue").cast(MONEY_SUM).alias("worst_revenue"))
