"""Writing entity tables: full refresh, upsert, insert-if-absent and JSON export.

Entity tables are parquet datasets partitioned by tenant. A write replaces
only the tenant partitions present in its output (dynamic partition
overwrite): other stores are never touched, and an empty batch changes
nothing. Spark stages the new files and swaps partitions at job commit, so
a task lost mid-write is simply retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data: a data file or a partition folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", "."))
               for st in fs.listStatus(hpath))


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write."""
    if not table_exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if TENANT in df.columns:
        # Partition values are inferred as int; the tenant key is a long.
        df = df.withColumn(TENANT, F.col(TENANT).cast("long"))
    return df


def finished(spark: SparkSession, path: str, prefix: str, mark: str = "_SUCCESS") -> list[int]:
    """The numbers ``n`` of the folders ``<path>/<prefix><n>`` that hold ``mark``, ascending.

    Spark writes the default mark when a table is complete.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path(path)):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(fs_path(path))]
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix)
                  and fs.exists(fs_path(f"{path}/{name}/{mark}")))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Store rejected rows by run; writing the rejects of a run again replaces them."""
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id").parquet(path))


def read_quarantine(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored rejects, with the columns and types of ``like``; empty if there are none."""
    if not table_exists(spark, path):
        return like.limit(0)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in like.schema])


def write_tenants(df: DataFrame, path: str, *partition: str, gathered: bool = False) -> None:
    """Replace the partitions present in ``df`` (by default one per tenant); leave the others alone.

    The ``rebalance`` hint lets AQE gather each tenant's rows into few tasks
    (few files per tenant partition), split a very large tenant over several
    tasks, and merge small ones. Rows that are ``gathered`` like that are written where they lie.
    """
    partition = partition or (TENANT,)
    rows = df if gathered else df.hint("rebalance", *partition)
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           update: Sequence[str] | None = None,
           stamp: tuple[str, Column] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    New keys are inserted whole. On a match, the columns in ``update`` (all
    non-key columns by default) take the batch value, NULL included, and the
    others keep the stored value; ``stamp = (column, value)`` sets one column
    on a match. Nothing is deleted. Presence flags, not ``coalesce``, decide
    which side a value comes from, so a NULL in the batch overwrites.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    update = set(cols if update is None else update)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols],
                      F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols],
                     F.lit(True).alias("_in_b"))
    j = t.join(b, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    out = []
    for c in cols:
        if stamp is not None and c == stamp[0]:
            expr = F.when(in_t & in_b, stamp[1]).when(in_b, F.col(f"_b_{c}")).otherwise(
                F.col(f"_t_{c}"))
        elif c in update:
            expr = F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}"))
        out.append(expr.alias(c))
    return j.select(*keys, *out)


def insert_if_absent(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target`` (to append)."""
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")


def first_of_each_key(batch: DataFrame, key: Column, order: Sequence[Column]) -> DataFrame:
    """Mark ``inserted`` on the first row of every key in ``order``; later rows are rejected."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(*order)
    return batch.withColumn("inserted", F.row_number().over(w) == 1)


def json_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row as one JSON object text, NULL fields written as ``null``.

    Decimals keep their exact text and timestamps are ISO 8601 in UTC.
    """
    line = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false",
                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return df.select(*keys, line.alias("line"))


def write_json_lines(lines: DataFrame, path: str, partition: str = TENANT) -> None:
    """One text file set per tenant, one JSON record per line."""
    (lines.select(partition, "line").hint("rebalance", partition).write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy(partition).text(path))
