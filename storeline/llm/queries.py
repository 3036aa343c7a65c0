"""The corpus operators over the tables of one folder, as jobs of ``(spark, folder)``.

Texts and lists are reduced to digests here; the operators return them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import (decontamination, line_spread, near_duplicates, packing, pieces, pseudonyms,
                           quality, repeated_passages, sharding, token_counts, vector_duplicates)
from storeline.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), size=1024, end=2)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), 400).drop("kept")


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over source, language and length."""
    placed = sharding.shard(read_table(spark, folder, "documents"), ("source", "lang", "n_chars"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "cell")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels.

    Documents whose ids leave 1 when their CRC is divided by 3 are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"]).where(~held_out)
    model = quality.train(docs, labels.withColumnRenamed("quality", "label"))
    return quality.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in 13-word passages of benchmark items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.98)


def boilerplate_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that appear on five or more sources."""
    return line_spread.remove_spread_lines(read_table(spark, folder, "documents"), "source", 5)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "change-me") -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key)


def encoded_and_decoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and of the text that they decode to."""
    encoded = pieces.decode(pieces.encode(read_table(spark, folder, "documents")))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
