"""Near-duplicate documents by SuperMinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import cut, if_small, in_groups, prepare
from storeline.llm.components import components
from storeline.llm.hashing import U64, distinct_shingles, mix, word_hashes
from storeline.llm.superminhash import band_keys, signatures

SLOTS, BANDS, WIDTH = 163, 32, 5
BATCH_BYTES = 1_000_000


def _sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    return distinct_shingles(*word_hashes([(t or "").encode() for t in texts]), words)


def _names(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name of every set, 0 for empty ones."""
    return np.array([mix(mix(s).sum(dtype=U64, keepdims=True) + U64(len(s)))[0] if len(s) else 0
                     for s in sets], U64).astype(np.int64)


def byte_ranges(texts: list[str | None], size: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` characters of text each."""
    start = total = 0
    for at, text in enumerate(texts, 1):
        total += len(text or "")
        if total >= size or at == len(texts):
            yield start, at
            start, total = at, 0


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in byte_ranges(texts):
            sets = _sets(texts[a:b], words)
            bands = band_keys(signatures(sets, SLOTS), BANDS, WIDTH) + np.arange(BANDS, dtype=U64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[a:b], "text_id": batch.column("text_id")[a:b],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": _names(sets),
                "bands": pa.ListArray.from_arrays(np.arange(0, (b - a) * BANDS + 1, BANDS, np.int32),
                                                  mix(bands).ravel().astype(np.int64))})


class _Members:
    """Documents of one group of candidates, with their sets, signatures and components."""

    def __init__(self, rows: pd.DataFrame, words: int, percent: int):
        self.rows = rows = rows.drop_duplicates("node").reset_index(drop=True)
        self.nodes = rows["node"].to_numpy()
        texts = rows["text"].tolist()
        parts = [_sets(texts[a:b], words) for a, b in byte_ranges(texts)]
        self.sets = [s for part in parts for s in part]
        self.sizes = np.array([len(s) for s in self.sets])
        self.signs = np.concatenate([signatures(part, SLOTS) for part in parts])
        self.group = np.arange(len(rows))
        self.percent = percent
        # Six standard deviations below the threshold: no similar pair is passed over.
        share = percent / 100
        self.least = SLOTS * share - 6 * np.sqrt(SLOTS * share * (1 - share)) - 1
        self.links: list[tuple[int, int]] = []

    def similar(self, x: int, y: int) -> bool:
        common = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
        return bool(100 * common >= self.percent * (self.sizes[x] + self.sizes[y] - common))

    def connect(self, x: int, others: np.ndarray) -> None:
        """Link ``x`` with each group among ``others`` that holds a similar document."""
        others = others[self.group[others] != self.group[x]]
        equal = (self.signs[others] == self.signs[x]).sum(axis=1)
        order = np.argsort(-equal, kind="stable")[:np.count_nonzero(equal >= self.least)]
        for y in others[order].tolist():
            if self.group[x] != self.group[y] and self.similar(x, y):
                self.group[self.group == self.group[y]] = self.group[x]
                self.links.append((x, y))

    def found(self) -> pd.DataFrame:
        at = np.array(self.links, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": self.nodes[at[:, 0]], "b": self.nodes[at[:, 1]]})


def _link_within(rows: pd.DataFrame, words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Join all groups among the documents of one part of a block."""
    members = _Members(rows, words, percent)
    for x in range(len(members.nodes)):
        members.connect(x, np.arange(x + 1, len(members.nodes)))
    yield members.found()


def _link_across(rows: pd.DataFrame, words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Join the visitors to one part of a block with the part's own documents."""
    members = _Members(rows, words, percent)
    members.group = np.unique(members.rows["root"].to_numpy(), return_inverse=True)[1]
    visits = members.rows["visits"].to_numpy(bool)
    for x in np.flatnonzero(visits).tolist():
        members.connect(x, np.flatnonzero(~visits))
    yield members.found()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    part_rows: int = 512) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct
    ones), ``component_id`` (the smallest ``doc_id`` of its group) and ``kept``
    (that is the row's own id). A text of fewer words is one shingle. Null and
    empty texts have no shingles and stand alone. A row without an id takes part
    like any other; it is kept only if no row of its group has an id, and then
    ``component_id`` is null. Rows that repeat an id get the same answer for the
    same text.

    Documents with equal sets are one node. Nodes that share one of 32 bands of
    five SuperMinHash values (a pair at similarity 0.8 shares none in 3 of a
    million cases) form a block. Every block is dealt to parts of about
    ``part_rows`` documents; each part links its documents by exact comparison
    of full sets. In blocks of several parts, those outside the block's largest
    group then visit the other parts, about ``part_rows`` of them at a time, so
    that no link between groups is missed and no task holds a whole block.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_id"))
    signed = cut(docs.mapInArrow(partial(_sign, words=words), "doc_id long, text_id long, "
                                 "n_shingles long, node long, bands array<long>"))
    nodes = cut(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("stands"),
        F.first("bands").alias("bands")).select("node", "stands.doc_id", "stands.text_id", "bands"))
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub < last").drop("last"))
    blocks = components(keyed.join(shared, "key").where("node > hub").select("node", "hub").distinct())

    sizes = blocks.groupBy("root").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    placed = cut(blocks.join(sizes, "root").join(nodes.drop("bands"), "node").select(
        "node", F.col("doc_id").alias("id"), F.col("text_id").alias("of"),
        F.col("root").alias("block"), "parts", F.pmod(F.xxhash64("node"), "parts").alias("part")))
    texts = docs.join(if_small(placed), F.expr("doc_id <=> id and text_id = of")).select(
        "node", "block", "parts", "part", "text")

    def grouped(df: DataFrame, work, *cell: str) -> DataFrame:
        df = df.withColumn("cell", F.xxhash64(*cell))
        run = in_groups(partial(work, words=words, percent=percent), "cell")
        return df.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")

    inner = cut(grouped(texts, _link_within, "block", "part"))
    wide = placed.where("parts > 1")
    if wide.isEmpty():
        links = inner
    else:
        links = inner.union(grouped(_visits(texts, wide, inner, part_rows), _link_across, "block", "part", "slice"))
    groups = components(links)
    joined = (signed.select("doc_id", "n_shingles", "node")
              .join(groups, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    lowest = cut(joined.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))


def _visits(texts: DataFrame, wide: DataFrame, links: DataFrame, part_rows: int) -> DataFrame:
    """Documents of blocks of several parts, at home and as visitors of the other parts.

    Visitors are those outside the largest group that the first pass found in their block.
    They come in slices of about ``part_rows``, each of which meets the part's own documents
    by itself. Blocks that are one group have no visitors and are left out.
    """
    found = wide.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = found.groupBy("block", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("block").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / part_rows).alias("slices")).where("slices > 0")
    found = cut(found.join(largest, "block").select(
        "node", "root", (F.col("root") != F.col("largest")).alias("loose"), "slices"))
    rows = texts.where("parts > 1").join(if_small(found), "node")
    home = rows.withColumn("visits", F.lit(False)).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    away = (rows.where("loose").withColumn("visits", F.lit(True))
            .withColumn("slice", F.pmod(F.xxhash64("node", F.lit("slice")), "slices"))
            .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("to != part").withColumn("part", F.col("to")).drop("to"))
    return home.unionByName(away)
