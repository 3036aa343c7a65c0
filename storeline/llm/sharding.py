"""Equal shards along a Hilbert curve over document metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.operators.ranking import rank_within
from storeline.llm.common import cut, free_name, numbered

BITS = 5


def _edges(docs: DataFrame, name: str) -> list:
    """The values that cut a column into 2**5 parts of about equal row counts.

    Strings are ranked by their whole text. At most 2**16 runs of neighbouring ranks, with their
    counts, go to the driver.
    """
    shares = [k / 2**BITS for k in range(1, 2**BITS)]
    if dict(docs.dtypes)[name] != "string":
        found = docs.agg(F.percentile_approx(F.col(name).cast("double"), F.array(*map(F.lit, shares)))).first()[0]
        return sorted(set(found or []))
    values = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    ranked = cut(rank_within(values, [], [F.col("value").asc()], kind="long"))
    runs = ranked.groupBy(F.expr(f"(rank - 1) * {2**16} div {max(ranked.count(), 1)}").alias("run")).agg(
        F.min("value").alias("value"), F.sum("n").alias("n")).orderBy("run").collect()
    edges, total, seen = [], sum(r.n for r in runs), 0
    for r in runs:
        if any(seen < share * total <= seen + r.n for share in shares):
            edges.append(r.value)
        seen += r.n
    return edges


def hilbert_index(cells: Sequence[str], bits: int) -> Column:
    """The place of a cell on the Hilbert curve through a grid of ``2**bits`` cells a side.

    ``cells`` names int columns. From the highest bit down, the curve mirrors or swaps
    axes by the bits above; the Gray code of the turned coordinates, bits interleaved, is
    the place.
    """
    size, names = len(cells), [f"x{k}" for k in range(len(cells))]
    levels = F.expr(f"transform(sequence({bits - 1}, 1, -1), k -> shiftleft(1, k))") if bits > 1 else F.array()

    def turn(x: Column, level: Column) -> Column:
        axes = [x[n] for n in names]
        for k in range(size):
            below = level - 1
            set_here = axes[k].bitwiseAND(level) != 0
            swap = axes[0].bitwiseXOR(axes[k]).bitwiseAND(below)
            first = F.when(set_here, axes[0].bitwiseXOR(below)).otherwise(axes[0].bitwiseXOR(swap))
            if k:
                axes[k] = F.when(set_here, axes[k]).otherwise(axes[k].bitwiseXOR(swap))
            axes[0] = first
        return F.struct(*[a.cast("int").alias(n) for a, n in zip(axes, names)])

    def gray(x: Column) -> Column:
        axes = [x[n] for n in names]
        for k in range(1, size):
            axes[k] = axes[k].bitwiseXOR(axes[k - 1])
        flips = F.aggregate(levels, F.lit(0), lambda t, level: F.when(
            axes[-1].bitwiseAND(level) != 0, t.bitwiseXOR(level - 1)).otherwise(t))
        axes = [a.bitwiseXOR(flips) for a in axes]
        place = F.lit(0).cast("long")
        for bit in range(bits):
            for k in range(size):
                one = F.shiftright(axes[k], bit).bitwiseAND(F.lit(1)).cast("long")
                place = place + F.shiftleft(one, bit * size + size - 1 - k)
        return place

    start = F.struct(*[F.col(c).cast("int").alias(n) for c, n in zip(cells, names)])
    return F.aggregate(levels, start, turn, gray)


def shard(docs: DataFrame, dimensions: Sequence[str] = ("source", "lang", "n_chars"), shards: int = 8) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text`` and the ``dimensions``) to ``shards`` files of equal row counts.

    Each dimension is cut at its 2**5-quantiles over all rows, nulls first, and rows are
    ordered by the Hilbert index of their cells, then by the hash of their text and their id.
    Runs of that order are the shards, so each covers a small box of the metadata, and
    readers skip the others by file statistics. Returns ``doc_id``, the dimensions, ``size`` (UTF-8 bytes
    plus 1), ``text_crc32``, ``cell`` (the Hilbert index), ``shard`` and ``slot`` (from 0 in the
    shard). Counts of shards differ by one at most. Null texts count as empty; equal
    rows get neighbouring slots.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", *dimensions, (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    cells = []
    for k, name in enumerate(dimensions):
        cells.append(free_name(docs, f"c{k}"))
        rows = rows.withColumn(cells[k], sum((F.coalesce(F.col(name) >= F.lit(e), F.lit(False)).cast("int")
                                              for e in _edges(docs, name)), F.lit(0)))
    placed = rows.withColumn("cell", hilbert_index(cells, BITS)).select(
        "doc_id", *dimensions, "size", "text_crc32", "cell")
    ranked = cut(rank_within(placed, [], [F.col(c).asc_nulls_first() for c in ("cell", "text_crc32", "doc_id")],
                             kind="long"))
    total = ranked.count()
    return (ranked.withColumn("shard", F.expr(f"cast((rank - 1) * {shards} div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"rank - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("rank"))


def write_shards(docs: DataFrame, path: str, dimensions: Sequence[str] = ("source", "lang", "n_chars"),
                 shards: int = 8) -> None:
    """Write ``docs`` as one folder of Parquet files per shard, in slot order; every row is written once."""
    row, slot = free_name(docs, "row"), free_name(docs, "slot")
    rows = numbered(docs, row)
    placed = shard(rows.select(F.col(row).alias("doc_id"), "text", *dimensions), dimensions, shards).select(
        F.col("doc_id").alias(row), "shard", F.col("slot").alias(slot))
    (rows.drop("shard").join(placed, row).drop(row).repartitionByRange("shard", slot).sortWithinPartitions("shard", slot)
     .write.partitionBy("shard").parquet(path))
