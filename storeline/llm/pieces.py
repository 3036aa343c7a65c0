"""SentencePiece encoding and decoding of texts, through a table of distinct words.

Where no piece of a model holds a whitespace marker behind another character, no piece crosses from one
marked word to the next, so the ids of a text are those of its words in a row. The distinct words of a group
of texts form a table, which is segmented; its ids then return to the texts by position. Groups are what a
task reads in a row, so no text or word is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from storeline.llm.common import prepare

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")  # a run of markers and the word behind it
GROUP_CHARACTERS, GROUP_TEXTS = 8_000_000, 10_000

processor = lru_cache(maxsize=1)(lambda model: sentencepiece.SentencePieceProcessor(model_proto=model))


def splits_at_markers(model: bytes) -> bool:
    """Whether the ids of a text under ``model`` are those of its marked words in a row."""
    from sentencepiece import sentencepiece_model_pb2 as formats
    made = formats.ModelProto.FromString(model)
    rules = made.normalizer_spec
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not (
        rules.remove_extra_whitespaces or rules.precompiled_charsmap or made.trainer_spec.treat_whitespace_as_suffix)
    return plain and not any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in made.pieces)


def chunks(text: str) -> list[str]:
    """The marked words of a text; joined, they are the text behind one space."""
    return CHUNK.findall(" " + text.replace(MARKER, " ")) if text else []


class Slots(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


def _encode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """The ids of every text, through a table of the distinct words of each group of texts."""
    pieces = processor(model.value)
    marker = [pieces.piece_to_id(MARKER)]  # a space that ends a text; the library adds no marker to nothing
    rows, places, words, held = [], [], Slots(), 0

    def joined() -> pa.RecordBatch:
        table = pa.array([ids or marker for ids in pieces.encode([word[1:] for word in words], num_threads=1)],
                         pa.large_list(pa.int32()))
        found = table.take(pa.array(np.concatenate(places)))
        ends = found.offsets.to_numpy()[np.cumsum([0, *map(len, places)])].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.ListArray.from_arrays(ends, found.values)], ["doc_id", "ids"])

    for batch in batches:
        for row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
            rows.append(row)
            places.append(np.array([words[word] for word in chunks(text or "")], np.int64))
            held += len(text or "")
            if held >= GROUP_CHARACTERS or len(rows) >= GROUP_TEXTS:
                yield joined()
                rows, places, words, held = [], [], Slots(), 0
    if rows:
        yield joined()


def _model(spark: SparkSession, path: str | None) -> Broadcast:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    if not splits_at_markers(model):
        raise ValueError("the model must keep white space as it is, and no piece may cross a whitespace marker")
    return spark.sparkContext.broadcast(model)


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """The piece ids of every text of ``docs`` (``doc_id`` long, ``text``), without begin or end ids.

    ``model_path`` is a SentencePiece file that the driver can read, by default ``piece_bpe_32k.model`` in the
    folder ``TOKENIZER_DIR``. Returns ``doc_id`` and ``ids``, as the library gives them for the whole text; null and empty
    texts have none. Rows that repeat an id, or have none, are encoded each. A word of any length is segmented whole.

    A word is segmented once for each group of about 8 million characters of text.
    """
    spark = docs.sparkSession
    prepare(spark)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_encode, model=_model(spark, model_path)), "doc_id long, ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    pieces = processor(model.value)
    for batch in batches:
        *kept, ids = batch.columns
        texts = pa.array([pieces.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in ids], pa.string())
        yield pa.RecordBatch.from_arrays([*kept, texts], [*batch.schema.names[:-1], "decoded"])


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null without ids.

    All other columns stay but one that is named ``decoded`` already.
    """
    spark = encoded.sparkSession
    prepare(spark)
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = StructType([*encoded.select(*kept).schema, StructField("decoded", StringType())])
    return encoded.select(*kept, F.col("ids").cast(ArrayType(IntegerType())).alias("decoded")).mapInArrow(
        partial(_decode, model=_model(spark, model_path)), schema)
