"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``labels`` and
``benchmark``, and returns the documents it keeps with their columns; the last returns
the places of their tokens. :func:`run` writes each stage's result to the shared checkpoint
folder, so that a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm import decontamination, line_spread, near_duplicates, packing, quality
from storeline.llm.common import cut, free_name, if_small, numbered
from storeline.session import scratch_folder
from storeline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on ``labels.quality``, rejects."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.where("score >= 0.5").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear on five or more sources."""
    return line_spread.remove_spread_lines(docs, "source", 5).select(
        *[F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    groups = cut(near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words=5, percent=80)
                 .select(F.col("doc_id").alias(row), F.col("component_id").alias("group"), "kept"))
    shared = cut(groups.where("not kept").select("group").distinct())
    members = cut(groups.join(if_small(shared), "group").join(rows.select(row, "doc_id"), row))
    first = members.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", row)).alias("first")).select(f"first.{row}")
    others = cut(members.select(row).join(first, row, "left_anti"))
    return rows.join(if_small(others), row, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    # Computed once: a filter on top would split every text again for each use of its words.
    judged = cut(decontamination.contamination(
        rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias(row), "contaminated"))
    return rows.join(if_small(judged.where("contaminated").select(row)), row, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return packing.pack(docs, size=1024, end=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
