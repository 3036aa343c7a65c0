"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine ``c`` lie ``sqrt(2 - 2 c)`` apart. Turned to their principal
axes, they are sorted by the cells of a grid of that width on the leading axes, and the
sequence is cut into blocks. Only blocks whose bounding boxes are near enough are joined;
inside a pair of blocks, intervals are halved until they are far apart or small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import cut, prepare
from storeline.llm.components import components

AXES = 8
LEAF = 128


def _turned(rows: np.ndarray, bases: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and their coordinates on the leading axes."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    basis = bases.get(rows.shape[1])
    lead = unit @ basis if basis is not None else unit[:, :AXES]
    return unit, np.pad(lead, ((0, 0), (0, AXES - lead.shape[1])))


def _cells(batches: Iterator[pa.RecordBatch], bases, reach: float) -> Iterator[pa.RecordBatch]:
    """The grid cell of every vector."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        sizes = np.array([len(v) for v in vectors])
        cells = np.zeros((len(vectors), AXES), np.int32)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            cells[at] = np.floor(_turned(np.array([vectors[i] for i in at], np.float64), bases.value)[1] / reach)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                         [*batch.schema.names, "cell"])


def _blocks(batches: Iterator[pa.RecordBatch], bases, rows: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of a partition into blocks of one space and at most ``rows`` rows."""
    space, held = None, []

    def packed() -> pa.RecordBatch:
        vectors = np.array([h[2] for h in held], np.float64)
        lead = _turned(vectors, bases.value)[1]
        return pa.RecordBatch.from_pydict({
            "block": pa.array([held[0][0]], pa.int64()), "space": pa.array([space], pa.string()),
            "low": [lead.min(axis=0).tolist()], "high": [lead.max(axis=0).tolist()],
            "nodes": [np.array([h[0] for h in held], np.int64).tobytes()],
            "copies": [np.array([h[1] for h in held], np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    for batch in batches:
        for of, *row in zip(*(batch.column(c).to_pylist() for c in ("space", "node", "copies", "vector"))):
            if held and (of != space or len(held) == rows):
                yield packed()
                held = []
            space = of
            held.append(row)
    if held:
        yield packed()


def _near(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return bool((gap * gap).sum() <= reach * reach)


def _leaves(a: np.ndarray, b: np.ndarray, reach: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals of two sequences that may hold neighbours, each pair once."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        if same and k > i or not _near(a[i:j], b[k:m], reach):
            continue
        if max(j - i, m - k) <= LEAF:
            yield slice(i, j), slice(k, m)
        elif same or j - i > LEAF and m - k > LEAF:
            x, y = (i + j) // 2, (k + m) // 2
            stack += [(i, x, k, y), (i, x, y, m), (x, j, k, y), (x, j, y, m)]
        elif j - i > LEAF:
            stack += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
        else:
            stack += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]


def _join(batches: Iterator[pa.RecordBatch], bases, reach: float, cosine: float) -> Iterator[pa.RecordBatch]:
    """The number of links that a pair of blocks gives each vector, and edges that connect the linked ones."""
    names = [f"{c}_{s}" for s in "ab" for c in ("nodes", "copies", "vectors")]
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in names)):
            nodes = [np.frombuffer(row[k], np.int64) for k in (0, 3)]
            copies = [np.frombuffer(row[k], np.int64) for k in (1, 4)]
            (ua, la), (ub, lb) = (_turned(np.frombuffer(row[k], np.float64).reshape(len(n), -1), bases.value)
                                  for k, n in zip((2, 5), nodes))
            same = nodes[0][0] == nodes[1][0]
            links = [np.zeros(len(n), np.int64) for n in nodes]
            shift = 0 if same else len(nodes[0])
            group, edges = np.arange(shift + len(nodes[1])), []
            for x, y in _leaves(la, lb, reach + 1e-6, same):
                near = ua[x] @ ub[y].T >= cosine
                if same and x == y:
                    near = np.tril(near, -1)
                links[0][x] += near @ copies[1][y]
                links[1][y] += copies[0][x] @ near
                for i in np.flatnonzero(near.any(axis=1)).tolist():
                    others = y.start + np.flatnonzero(near[i])
                    for of, k in zip(*np.unique(group[shift + others], return_index=True)):
                        if of != group[x.start + i]:
                            group[group == of] = group[x.start + i]
                            edges.append((nodes[0][x.start + i], nodes[1][others[k]]))
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            node = np.concatenate([nodes[0], nodes[1], a])
            count = np.concatenate([*links, np.zeros(len(a), np.int64)])
            other = np.concatenate([*nodes, b])
            kept = (count > 0) | (node != other)
            yield pa.RecordBatch.from_arrays([pa.array(v[kept]) for v in (node, count, other)],
                                             ["node", "links", "other"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, block_rows: int = 1024,
                           sample_rows: int = 20_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, in double precision.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``. Returns one row
    per row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links, its own included) and ``kept`` (that is its own). Null labels, null,
    empty and zero vectors, vectors with null or non-finite components and vectors of different
    lengths link with nothing. Equal vectors are joined as one and counted each. Rows may repeat or
    lack an id.

    The principal axes come from at most ``sample_rows`` vectors. They decide how many blocks are
    skipped, not what is found: turning keeps distances, and leading coordinates never exceed them.
    """
    spark = vectors.sparkSession
    prepare(spark)
    reach = float(np.sqrt(2 - 2 * cosine))
    vector = F.col("embedding").cast("array<double>")
    square = F.aggregate(vector, F.lit(0.0), lambda total, v: total + v * v)
    valid = F.col("label").isNotNull() & F.coalesce((square > 0) & (square < float("inf")), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(valid, F.xxhash64("label", vector)).alias("node"),
                          F.concat_ws("/", F.col("label").cast("string"), F.size("embedding")).alias("space"),
                          vector.alias("vector"))
    known = cut(rows.where("node is not null").groupBy("node").agg(
        F.first("space").alias("space"), F.first("vector").alias("vector"), F.count("*").alias("copies")))

    bases = {}
    sample = [r.vector for r in known.orderBy(F.xxhash64("node")).select("vector").limit(sample_rows).collect()]
    for size in {len(v) for v in sample}:
        part = np.array([v for v in sample if len(v) == size])
        part /= np.linalg.norm(part, axis=1, keepdims=True)
        bases[size] = np.linalg.eigh(np.cov(part.T, bias=True).reshape(size, size))[1][:, ::-1][:, :AXES]
    bases = spark.sparkContext.broadcast(bases)

    sorted_rows = known.mapInArrow(partial(_cells, bases=bases, reach=reach),
                                   "node long, space string, vector array<double>, copies long, cell array<int>")
    sorted_rows = sorted_rows.repartitionByRange("space", "cell", "node").sortWithinPartitions("space", "cell", "node")
    blocks = cut(sorted_rows.mapInArrow(
        partial(_blocks, bases=bases, rows=block_rows), "block long, space string, low array<double>, "
        "high array<double>, nodes binary, copies binary, vectors binary"))

    def side(name: str, more: int) -> DataFrame:
        """Blocks by the cells that they reach on the first axis."""
        cell = F.explode(F.expr(f"sequence(cast(floor(low[0] / {reach}) as int) - {more}, "
                                f"cast(floor(high[0] / {reach}) as int) + {more})"))
        return blocks.select("space", cell.alias("cell"), *(F.col(c).alias(f"{c}_{name}") for c in ("block", "low", "high")))

    gap = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                     lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gap, F.lit(0.0), lambda total, g: total + g * g) <= reach * reach + 1e-6
    pairs = side("a", 0).join(side("b", 1), ["space", "cell"]).where("block_a <= block_b").where(near)
    pairs = pairs.select("block_a", "block_b").distinct()
    for name in "ab":
        pairs = pairs.join(blocks.select(*(F.col(c).alias(f"{c}_{name}") for c in (
            "block", "nodes", "copies", "vectors"))), f"block_{name}")
    found = cut(pairs.mapInArrow(partial(_join, bases=bases, reach=reach, cosine=cosine),
                                 "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "other").where("node != other"))
    classes = cut(known.select("node", "copies").join(links, "node", "left").join(groups, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    rows = rows.select("vec_id", "node").join(classes, "node", "left")
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("lowest"))
    own = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("lowest"))
    return rows.join(lowest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        own.eqNullSafe(F.col("vec_id")).alias("kept"))
