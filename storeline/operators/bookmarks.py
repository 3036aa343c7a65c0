"""Sync bookmarks: per tenant and table, the last synced ``updated_at``.

A bookmark is a sync position, not an event-time watermark: an incremental
load reads records changed at or after it. Missing rows, NULL and the start
values 1900-01-01 and 2000-01-01 all mean "from the start". The bookmark
table is small (tenants x tables) and is rewritten whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline import TENANT

BOOKMARK_COLUMNS = (TENANT, "table_name", "load_type", "last_watermark")
BOOKMARK_SCHEMA = (f"{TENANT} long, table_name string, load_type string, "
                   "last_watermark timestamp")
# Tables that get a bookmark when a store is added.
SEEDED_TABLES = ("customers", "orders", "products", "inventory_items", "refunds", "variants",
                 "transactions", "fulfillments")
# Tables a sync loads.
SYNCED_TABLES = ("customers", "orders", "products", "inventory_items", "refunds", "variants")
# Start values that mean "never synced".
NEVER = (dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc),
         dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))


def effective(last_watermark: Column) -> Column:
    """The bookmark as a lower bound: NULL for "from the start"."""
    return F.when(~last_watermark.isin(*[F.lit(v) for v in NEVER]), last_watermark)


def seed(bookmarks: DataFrame, tenants: DataFrame,
         tables: Iterable[str] = SEEDED_TABLES) -> DataFrame:
    """Add a never-synced row for every missing (tenant, table); keep existing rows exactly."""
    wanted = tenants.select(TENANT, F.explode(F.array(*[F.lit(t) for t in tables]))
                            .alias("table_name")).distinct()
    missing = (wanted.join(bookmarks.select(TENANT, "table_name"), [TENANT, "table_name"],
                           "left_anti")
               .select(TENANT, "table_name", F.lit(None).cast("string").alias("load_type"),
                       F.lit(None).cast("timestamp").alias("last_watermark")))
    return bookmarks.select(*BOOKMARK_COLUMNS).unionByName(missing)


def advance(bookmarks: DataFrame, batch_max: DataFrame, table: str, load_type: str,
            keep_greater: bool = True) -> DataFrame:
    """Set the ``table`` bookmark of each tenant in ``batch_max`` (tenant, max_updated_at).

    With ``keep_greater`` the bookmark never moves backwards; a full load
    passes False to set it to the batch's maximum. Missing rows are created;
    every other row is returned unchanged.
    """
    upd = batch_max.select(TENANT, F.col("max_updated_at").alias("_new"))
    mine = bookmarks.where(F.col("table_name") == table)
    others = bookmarks.where((F.col("table_name") != table) | F.col("table_name").isNull())
    merged = mine.join(upd, TENANT, "full_outer")
    new = (F.greatest(F.col("last_watermark"), F.col("_new")) if keep_greater
           else F.coalesce(F.col("_new"), F.col("last_watermark")))
    touched = F.col("_new").isNotNull()
    out = merged.select(
        TENANT, F.lit(table).alias("table_name"),
        F.when(touched, F.lit(load_type)).otherwise(F.col("load_type")).alias("load_type"),
        F.when(touched, new).otherwise(F.col("last_watermark")).alias("last_watermark"))
    return others.select(*BOOKMARK_COLUMNS).unionByName(out)


def reset(bookmarks: DataFrame, tables: Iterable[str] = ("orders",),
          tenants: Iterable[int] | None = None) -> DataFrame:
    """Set chosen bookmarks to NULL (never synced), keeping load_type and all rows."""
    cond = F.col("table_name").isin(list(tables))
    if tenants is not None:
        cond = cond & F.col(TENANT).isin(list(tenants))
    return bookmarks.select(
        TENANT, "table_name", "load_type",
        F.when(cond, F.lit(None).cast("timestamp")).otherwise(F.col("last_watermark"))
         .alias("last_watermark"))


def age_in_words(seconds: Column) -> Column:
    """'N seconds ago' (always plural), then minutes, hours and days."""
    s = F.floor(seconds).cast("long")

    def unit(n: Column, name: str) -> Column:
        return F.concat(n.cast("string"), F.lit(f" {name}"),
                        F.when(n > 1, F.lit("s")).otherwise(F.lit("")), F.lit(" ago"))

    return (F.when(s < 60, F.concat(s.cast("string"), F.lit(" seconds ago")))
             .when(s < 3600, unit(F.floor(s / 60), "minute"))
             .when(s < 86400, unit(F.floor(s / 3600), "hour"))
             .otherwise(unit(F.floor(s / 86400), "day")))


def freshness(tenants: DataFrame, bookmarks: DataFrame, now,
              tables: Iterable[str] = SYNCED_TABLES) -> DataFrame:
    """Last sync time and its age in words per tenant and synced table."""
    grid = tenants.select(TENANT, "shop_name", F.explode(
        F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    j = grid.join(bookmarks.select(TENANT, "table_name", "last_watermark"),
                  [TENANT, "table_name"], "left")
    mark = F.when(F.col("last_watermark") != F.lit(NEVER[0]), F.col("last_watermark"))
    now_ts = F.lit(now).cast("timestamp")
    secs = (F.unix_micros(now_ts) - F.unix_micros(mark)) / 1_000_000
    return j.select(
        TENANT, "shop_name", "table_name",
        F.when(mark.isNull(), F.lit("N/A"))
         .otherwise(F.date_format(mark, "yyyy-MM-dd hh:mm:ss a")).alias("last_sync"),
        F.when(mark.isNull(), F.lit("Never")).otherwise(age_in_words(secs)).alias("age"))


def changed_since(feed: DataFrame, bookmarks: DataFrame, table: str,
                  column: str = "updated_at") -> DataFrame:
    """Feed rows changed at or after their tenant's ``table`` bookmark.

    A tenant without a bookmark, or with a start value, keeps every row. The
    bookmark table is one row per tenant and table; the join is left to AQE,
    which broadcasts it when it is small.
    """
    marks = (bookmarks.where(F.col("table_name") == table)
             .select(TENANT, effective(F.col("last_watermark")).alias("_since")))
    joined = feed.join(marks, TENANT, "left")
    return joined.where(F.col("_since").isNull() | (F.col(column) >= F.col("_since"))).drop("_since")
