"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is looked up by what every copy of it has in
common: the smallest hash among its ``GRAM``-byte strings. Neighbouring start
positions mostly share that string, so a text falls into runs of starts, one
for every hundred bytes or so, and two equal strings always lie in runs of the same
smallest string. Most runs are settled as a whole: their smallest string occurs
once, or the bytes around it are the same in every place. Only runs whose surroundings
differ, as at the ends of a repeated passage, are compared start by start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.common import cut, if_small, kept_tables, prepare
from storeline.llm.hashing import INVERSE, U64, mix, powers, prefix_sums, window_hashes
from storeline.llm.near_duplicates import byte_ranges

GRAM = 0.64  # of the length
PLACE = U64(1023)


def runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings have their smallest part at the same place.

    Returns the text's number, the first start in it, the number of starts, the hash of the
    smallest part, and a hash of all bytes that the run's strings cover.
    """
    part = max(int(length * GRAM), length - int(PLACE))
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums = prefix_sums(data)
    scale = powers(INVERSE, len(sums))
    # The low bits hold how far ahead the smallest part lies, so that the first of equals wins.
    low = mix((sums[part:] - sums[:-part]) * scale[:len(data) - part + 1]) & ~PLACE
    wide, window = 1, length - part + 1
    while wide < window:
        step = min(wide, window - wide)
        low = np.minimum(low[:-step], low[step:] + U64(step))
        wide += step
    place = np.arange(len(low)) + (low & PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    start = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    of = text[start]
    end = np.minimum(np.append(start[1:], len(low)), begins[of] + sizes[of] - length + 1)
    fits = end > start
    start, end, of = start[fits], end[fits], of[fits]
    around = window_hashes(sums, start, end - 1 + length)
    around = mix(around + U64(0x9E37) * (place[start] - start).astype(U64) + (end - start).astype(U64))
    return of, start - begins[of], end - start, low[start] >> U64(10), around


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in byte_ranges(texts):
            of, start, size, gram, around = runs([(t or "").encode() for t in texts[a:b]], length)
            rows = pa.array(of + a)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_id").take(rows), pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(gram.astype(np.int64)), pa.array(around.astype(np.int64))],
                ["doc_id", "text_id", "start", "size", "gram", "around"])


def _starts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of the string at every start of the given runs."""
    for batch in batches:
        for text_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "spans"))):
            sums = prefix_sums(np.frombuffer(text.encode(), np.uint8))
            start = np.concatenate([np.arange(s["start"], s["end"]) for s in spans])
            value = mix(window_hashes(sums, start, start + length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.astype(np.int64)), pa.array(np.full(len(start), text_id)), pa.array(start.astype(np.int32))],
                ["value", "text_id", "start"])


def _spans(starts: DataFrame, length: int) -> DataFrame:
    """Per text, the bytes that strings from ``start`` up to before ``end`` cover, as separate stretches."""
    starts = starts.groupBy("text_id", "start").agg((F.max("end") - 1 + length).alias("end"))
    of = Window.partitionBy("text_id").orderBy("start")
    before = F.max("end").over(of.rowsBetween(Window.unboundedPreceding, -1))
    return (starts.withColumn("new", (F.coalesce(before, F.lit(-1)) < F.col("start")).cast("int"))
            .withColumn("nth", F.sum("new").over(of))
            .groupBy("text_id", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, left, at, spans = (text or "").encode(), [], 0, spans or []
            for span in spans:
                left.append(data[at:span["start"]])
                at = span["end"]
            left = b"".join([*left, data[at:]])
            out.append((len(data), len(data) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(
                columns, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte of ``docs`` that lies in a ``length``-byte string occurring twice or more.

    ``docs`` has ``doc_id`` (long) and ``text``, taken as UTF-8 bytes; null is empty.
    Occurrences may overlap or lie in one text, but never reach across texts; they are judged
    on the input, so every copy goes. Returns per row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate removed stretches), ``kept_sha256`` and ``kept``, the bytes left (a
    character may be cut at the end of a stretch). Rows may repeat or lack an id.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_id"))
    span = F.struct("start", F.expr("start + size").alias("end"))
    with kept_tables(spark) as keep:
        all_runs = keep(docs.where(F.octet_length("text") >= length).mapInArrow(
            partial(_runs, length=length),
            "doc_id long, text_id long, start int, size int, gram long, around long"))
        # Both sides of a join are plain tables where a key may be frequent: Spark can then split it.
        grams = keep(all_runs.groupBy("gram").agg(
            F.count("*").alias("n"), (F.min("around") < F.max("around")).alias("mixed")).where("n > 1"))
        shared = keep(all_runs.join(grams.drop("n"), "gram"))
        mixed = shared.where("mixed")
        kinds = keep(mixed.groupBy("gram", "around").agg(
            F.count("*").alias("n"), F.min(F.struct("text_id", F.col("doc_id").isNull().alias("no_id"),
                                                    "doc_id", "start", "size")).alias("one")))
        alike = mixed.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
        whole = shared.where("not mixed").unionByName(alike).select(
            "text_id", "start", F.expr("start + size").alias("end"))

        edges = cut(kinds.select("one.*").groupBy(F.col("text_id").alias("of"), F.col("doc_id").alias("id"))
                    .agg(F.collect_list(span).alias("spans")))
        starts = keep(docs.join(if_small(edges, 500_000), F.expr("text_id = of and doc_id <=> id"))
                      .select("text_id", "text", "spans").mapInArrow(
                          partial(_starts, length=length), "value long, text_id long, start int"))
        twice = keep(starts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value"))
        single = starts.join(twice, "value").select("text_id", "start", F.expr("start + 1").alias("end"))
        spans = cut(_spans(whole.union(single), length).withColumnRenamed("text_id", "of"))
    return docs.join(if_small(spans, 500_000), F.expr("text_id = of"), "left").select(
        "doc_id", "text", "spans").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, "
            "kept_sha256 string, kept binary")
