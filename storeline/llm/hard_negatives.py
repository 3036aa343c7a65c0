"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Maximum inner products are searched as in LEMP. Each batch of candidates, sorted by length, is a bucket
with sorted lists of its unit vectors' coordinates. A query's score to beat and the bucket's greatest
length give the least cosine that still counts, and with it a feasible range of values for the query's
largest ("focus") coordinates. Only candidates in all of these ranges are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.common import cut, prepare
from storeline.llm.whitening import valid

QUERY_ROWS, ITEM_ROWS = 8192, 8192  # about as many of each meet in one cell of the search
FOCUS = 4
NO_ID = 2**63 - 1  # stands for a missing id: such rows come last among equal scores
SLACK = 1e-9
CELL = "ask long, slice long, item boolean, length double, row long, id long, label long, low double, high double, vector array<double>"
FOUND = "query long, id long, row long, score double"


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


class Bucket:
    """Candidates with their vectors, and lists of their unit vectors' coordinates in sorted order."""

    def __init__(self, batch: pa.RecordBatch):
        self.row, self.id, self.label = (batch.column(c).to_numpy() for c in ("row", "id", "label"))
        self.vectors = _vectors(batch)
        self.unit, lengths = _unit(self.vectors)
        self.longest = lengths.max()
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)


class Search:
    """The best ``k`` candidates so far of every query of one cell."""

    def __init__(self, batches: list[pa.RecordBatch], k: int, same_label: bool):
        column = lambda name: np.concatenate([b.column(name).to_numpy() for b in batches])
        self.query, self.row, self.label, self.low, self.high = map(column, ("id", "row", "label", "low", "high"))
        self.vectors = np.concatenate([_vectors(b) for b in batches])
        self.unit, self.lengths = _unit(self.vectors)
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]
        self.k, self.same_label = k, same_label
        self.to_beat = self.low / 100
        self.best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.float64))  # query, id, row, score

    def meet(self, bucket: Bucket) -> None:
        """Score the bucket's feasible candidates."""
        reach = self.lengths * bucket.longest
        cosine = np.divide(self.to_beat, reach, out=np.full(len(reach), -1.0), where=(reach > 0) & (self.to_beat > 0))
        open_ = np.flatnonzero(cosine <= 1 + SLACK)  # for the others, even the longest vector is too short
        # A unit vector within this angle of the query differs by at most as much in its angle to each axis.
        angle = np.arccos(np.clip(cosine[open_], -1, 1))[:, None]
        to_axis = np.arccos(np.clip(np.take_along_axis(self.unit, self.focus, axis=1)[open_], -1, 1))
        least = np.cos(np.minimum(np.pi, to_axis + angle)) - SLACK
        most = np.cos(np.maximum(0, to_axis - angle)) + SLACK
        start, end = np.zeros(least.shape, np.int64), np.zeros(least.shape, np.int64)
        for axis in np.unique(self.focus[open_]):
            at = self.focus[open_] == axis
            start[at] = np.searchsorted(bucket.lists[:, axis], least[at])
            end[at] = np.searchsorted(bucket.lists[:, axis], most[at], side="right")
        shortest = (end - start).argmin(axis=1)
        narrow = (end - start).min(axis=1, initial=len(bucket.row)) < len(bucket.row) / 8
        found = []
        for n in np.flatnonzero(narrow).tolist():
            q, s = open_[n], shortest[n]
            some = bucket.order[start[n, s]:end[n, s], self.focus[q, s]]
            values = bucket.unit[some[:, None], self.focus[q]]
            some = some[((values >= least[n]) & (values <= most[n])).all(axis=1)]
            found.append(self.verified(np.full(len(some), q), some, bucket.vectors[some] @ self.vectors[q], bucket))
        wide = open_[~narrow]  # ranges that spare little: one product of matrices is faster
        for part in np.array_split(wide, len(wide) // 1024 + 1):
            scores = self.vectors[part] @ bucket.vectors.T
            q, some = np.nonzero(scores >= self.to_beat[part][:, None])
            found.append(self.verified(part[q], some, scores[q, some], bucket))
            self.keep(found)
            found = []

    def verified(self, q: np.ndarray, some: np.ndarray, scores: np.ndarray, bucket: Bucket) -> tuple[np.ndarray, ...]:
        """The candidates that the query's label and bounds allow."""
        fits = ((bucket.label[some] == self.label[q]) == self.same_label) & (bucket.row[some] != self.row[q])
        fits &= (scores >= self.to_beat[q]) & (100 * scores >= self.low[q]) & (100 * scores <= self.high[q])
        return q[fits], bucket.id[some[fits]], bucket.row[some[fits]], scores[fits]

    def keep(self, found: list[tuple[np.ndarray, ...]]) -> None:
        """Merge ``found`` into the best, and raise the scores to beat."""
        q, id_, row, score = (np.concatenate(columns) for columns in zip(self.best, *found))
        order = np.lexsort((row, id_, -score, q))
        q = q[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        order = order[rank < self.k]
        self.best = q[rank < self.k], id_[order], row[order], score[order]
        full = q[rank == self.k - 1]
        self.to_beat[full] = np.maximum(self.to_beat[full], self.best[3][np.searchsorted(self.best[0], full, side="right") - 1])

    def result(self) -> pa.RecordBatch:
        q, *rest = self.best
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.query[q], *rest)], ["query", "id", "row", "score"])


def _search(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """Search every cell of a sorted partition: its queries come first, then its items by falling length."""
    cell, queries, search = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("ask", "slice", "item")]).astype(np.int64)
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if a == b:
                continue
            part, (*of, item) = batch.slice(a, b - a), keys[:, a].tolist()
            if of != cell:
                if search:
                    yield search.result()
                cell, queries, search = of, [], None
            if not item:
                queries.append(part)
            elif queries:
                search = search or Search(queries, k, same_label)
                search.meet(Bucket(part))
    if search:
        yield search.result()


def top_scores(queries: DataFrame, items: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` items with the greatest inner product for every query, ties by smaller id.

    ``items`` has ``row`` (a number of its own), ``id``, ``label`` and ``vector``; ``queries`` the same, with its
    own number as ``id``, the ``row`` it must not find, and bounds ``low`` and ``high`` of 100 times the score. Items are of the
    query's label or, without ``same_label``, of another. Queries and items meet in cells of bounded size; each
    item goes once to every group of about 8,192 queries. Returns ``query``, ``id``, ``row``, ``score`` and ``rank``.
    """
    asks, slices = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_ROWS), (items, ITEM_ROWS)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    share = lambda name, count: F.pmod(F.xxhash64(name), F.lit(count)).cast("long")
    columns = lambda item: (F.lit(item).alias("item"), (-length if item else F.lit(0.0)).alias("length"), "row", "id", "label")
    asked = queries.select(share("id", asks).alias("ask"), numbers(slices).alias("slice"), *columns(False), "low", "high", "vector")
    given = items.select(numbers(asks).alias("ask"), share("row", slices).alias("slice"), *columns(True),
                         F.lit(0.0).alias("low"), F.lit(0.0).alias("high"), "vector")
    cells = (asked.union(given).repartition(min(asks * slices, 10_000), "ask", "slice")
             .sortWithinPartitions("ask", "slice", "item", "length"))
    found = cells.mapInArrow(partial(_search, k=k, same_label=same_label), FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` that fulfil ``anchors``.

    ``vectors`` has ``vec_id`` (long), ``label`` (whole number) and ``embedding``; rows score each other by the inner
    product, which is exact for whole numbers while it stays below 2**46. An anchor's positives are the
    ``positives`` other rows of its label that score highest. For each of them, the negatives are the first ``negatives`` rows
    of other labels whose score is ``low_percent`` to ``high_percent`` of the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows without a label or vector, and vectors that are empty or hold null or non-finite components, take no part. Rows
    that repeat an id are rows of their own: each is searched, and each is another's positive. Rows without an id come last
    among equal scores. Vectors must have one length. Anchors without positives, and positives without
    negatives, return nothing.
    """
    prepare(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    rows = cut(vectors.where(valid(vector) & F.col("label").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.col("label").cast("long").alias("label"), vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")))
    asked = rows.where("anchor").withColumn("anchor_id", F.col("id"))
    infinite = F.lit(float("inf"))
    found = top_scores(asked.withColumn("id", F.col("row")).withColumns({"low": -infinite, "high": infinite}),
                       rows, positives, same_label=True)
    pairs = cut(found.select(F.col("query").alias("row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
                .join(asked, "row").withColumn("id", F.monotonically_increasing_id()))
    found = top_scores(pairs.withColumns({"low": low_percent * F.col("positive_score"), "high": high_percent * F.col("positive_score")}),
                       rows, negatives, same_label=False)
    known = lambda name: F.nullif(F.col(name), F.lit(NO_ID)).alias(name)
    return (found.select(F.col("id").alias("negative_id"), "rank", F.col("score").alias("negative_score"), "query")
            .join(pairs.select(F.col("id").alias("query"), "anchor_id", "positive_id", "positive_score"), "query")
            .select(known("anchor_id"), known("positive_id"), "rank", known("negative_id"), "positive_score", "negative_score"))
