"""Packing tokenised documents into fixed-size training sequences.

The plan is made over the histogram of piece lengths, not over documents: best
fit, longest pieces first, places whole runs of equal pieces into runs of equal
gaps. Its size depends on the sequence size alone. Pieces then take the planned
places by joining on their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeline.llm.common import cut, prepare

PLACES = "length long, first long, last long, sequence long, offset long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = re.compile(r" (?=\s|$)")
LONG_SPACE = re.compile(r"\s{5000}")
KEPT_BYTES = 10_000_000


def byte_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file, without its added tokens."""
    made = json.loads(tokenizer)
    split = made["pre_tokenizer"] or {}
    if made["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError("the tokenizer must be a byte-level BPE without normalizer or prefix space")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in made["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, piece)): rank
             for piece, rank in made["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def added_tokens(tokenizer: str) -> dict[str, int]:
    """The ids of the tokens that a tokenizer file adds to its model, longest first."""
    added = json.loads(tokenizer)["added_tokens"]
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens must match wherever they stand, without the white space around them")
    return {token["content"]: token["id"] for token in sorted(added, key=lambda token: -len(token["content"]))}


class TokenIds(dict):
    """Token ids of texts as little-endian 32-bit bytes.

    A space before a visible character always starts a token, and tokens don't
    depend on what stands before them. So the ids of a word with its leading
    space are kept for its next occurrence. An added token that stands in a text,
    such as an end-of-text mark, has one id; the text on either side is encoded by itself.
    """

    def __init__(self, tokenizer: str):
        self.file, self.kept = tokenizer, 0
        self.encoding = byte_encoding(tokenizer)
        self.added = {token: np.array([number], "<u4").tobytes() for token, number in added_tokens(tokenizer).items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text):  # too long a run for the faster library's pattern
            return np.array(Tokenizer.from_str(self.file).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        made = self.encode(" " + word)
        if len(word) < 100:
            self.kept += 150 + len(word) + len(made)  # with what Python adds to both
            if self.kept > KEPT_BYTES:
                self.forget()
            self[word] = made
        return made

    def forget(self) -> None:
        self.clear()
        self.kept = 0

    def of(self, text: str) -> bytes:
        if self.marks is None or not self.marks.search(text):
            return self.between(text)
        return b"".join(self.added[part] if k % 2 else self.between(part)
                        for k, part in enumerate(self.marks.split(text)))

    def between(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if SPACES.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


token_ids = lru_cache(maxsize=1)(TokenIds)  # a worker keeps the vocabulary from task to task


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer, size: int, end: int) -> Iterator[pa.RecordBatch]:
    ids, ending = token_ids(tokenizer.value), np.array([end], "<u4").tobytes()
    part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
    for batch in batches:
        row, rest = [], []
        for k, text in enumerate(batch.column("text").to_pylist()):
            made = ids.of(text or "") + ending
            total = len(made) // 4
            at, length = 0, (total - 1) % size + 1
            while at < total:
                row.append(k)
                rest.append((at and (at - 1) // size + 1, at, length,
                             zlib.crc32(made[4 * at:4 * (at + length)]), part, seen[length]))
                seen[length] += 1
                at, length = at + length, size
        columns = np.array(rest, np.int64).reshape(-1, 6).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row, pa.int64())), *map(pa.array, columns)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    ids.forget()


def plan(counts: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Each row (length, first, last, sequence, offset) places the pieces ranked
    ``first`` to ``last`` within their length into consecutive sequences from
    ``sequence`` on, all at ``offset``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by room: (sequence, how many)
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, size) if gaps[r]), size)
            if room < size:
                first, many = gaps[room].pop()
            else:  # new sequences, each of which will take as many of these pieces as it can
                first, many = sequences, max(1, left // (size // length))
                sequences += many
            used = min(many, left)
            if used < many:
                gaps[room].append((first + used, many - used))
            placed.append((length, rank, rank + used - 1, first, size - room))
            gaps[room - length].append((first, used))
            rank, left = rank + used, left - used
    return placed


def pack(docs: DataFrame, tokenizer_path: str | None = None, size: int = 1024, end: int = 2) -> DataFrame:
    """Place every document of ``docs`` (``doc_id`` long, ``text``) in sequences of ``size`` tokens.

    ``tokenizer_path`` is a tokenizer file that the driver can read, by default
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``. Each text gets the id
    ``end`` behind its tokens; null and empty texts consist of it alone. Only
    documents of more than ``size`` tokens are cut, into full pieces behind a
    first one that takes the remainder.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` in the
    sequence, without gaps. Rows that repeat an id, or have none, are packed like others.
    """
    spark = docs.sparkSession
    prepare(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    pieces = cut(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_pieces, tokenizer=tokenizer, size=size, end=end), "doc_id long, piece long, start long, "
        "length long, ids_crc32 long, part long, nth long"))
    shares = cut(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    # One row per length, at most ``size`` of them.
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan(counts, size), PLACES)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = shares.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    return (ranked.join(F.broadcast(places.withColumnRenamed("length", "of")),
                        F.expr("length = of and rank between first and last"))
            .select("doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))


def sequences(docs: DataFrame, **options) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its pieces in order of their offset."""
    return pack(docs, **options).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length"))).alias("pieces"))
