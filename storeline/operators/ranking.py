"""Ranking rows within a group without putting a whole group in one task.

``row_number().over(Window.partitionBy(group))`` sorts every row of a group in
a single task; when one store holds a third of all rows that task becomes the
job. ``rank_within`` instead range-partitions on ``(group, order)`` so a large
group is split across many tasks, numbers rows inside each of those slices,
and adds to each slice the number of rows of the same group in earlier slices.
The offsets table has at most one row per (slice, group) pair that a slice
touches, i.e. fewer than ``slices + groups`` rows.

``top_within`` keeps the first ``k`` rows per group; Spark plans it with a
partial per-partition limit before the shuffle, so it is skew-safe as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", slices: int | None = None,
                kind: str = "int") -> DataFrame:
    """Number the rows of every group 1..n by ``order`` (ties broken by ``order`` only).

    ``order`` must make rows of a group distinct for the numbering to be
    deterministic. ``slices`` is the number of range partitions; by default
    the session's shuffle partition count. ``kind`` is the type of the rank;
    groups of over two billion rows need ``long``.
    """
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # An explicit partition count keeps AQE from coalescing the slices. The
    # sliced rows feed two branches (numbering and slice sizes); a reliable
    # checkpoint in the shared folder computes them once, so both branches
    # see the same slice ids, and cuts the lineage.
    sliced = (df.repartitionByRange(slices, *keys)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    numbered = sliced.withColumn("_local", F.row_number().over(local))
    sizes = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (slice, group) touched: bounded by slices + groups.
    joined = numbered.join(offsets.drop("_n"), ["_slice", *group]
                           if group else ["_slice"], "inner")
    return (joined.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast(kind))
                  .drop("_slice", "_local", "_offset"))
