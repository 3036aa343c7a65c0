"""Reading the stored tables of one warehouse folder.

A warehouse folder holds one parquet dataset per table, ``<folder>/<name>.parquet``.
Columns are always selected explicitly so that the scan reads only what a job
needs (the ``ReadSchema`` of the plan), and filters reach the parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("order_feed", "product_feed", "variant_feed", "inventory_item_feed", "refund_feed")
CONTROL = ("shops", "app_users", "user_shops", "sync_bookmarks")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``folder``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    A large table is read in many splits and is left alone; a table stored
    as one row group would otherwise run its CPU-heavy first stage (JSON
    parsing, explodes) in a single task. The round-robin shuffle is only
    added in that case.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Warehouse:
    """The tables of one folder, read lazily by name: ``wh.order_feed``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
