"""Removal of boilerplate lines by the number of sites that they appear on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import cut, free_name, if_small, kept_tables

SKETCH_BITS = 12


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _name(line: Column) -> Column:
    """The hash that stands for a line, white space around it aside; null for blank lines."""
    plain = F.btrim(line, F.lit(" \t\r"))
    return F.when(plain != "", F.xxhash64(plain))


def spread_lines(docs: DataFrame, site: str = "source", least_sites: int = 5) -> DataFrame:
    """The lines of ``docs`` that appear on at least ``least_sites`` sites: ``line`` (a hash),
    ``sites`` and ``exact`` (whether ``sites`` is a count or an estimate).

    Only lines that occur that often can qualify. Their sites are first estimated by
    HyperLogLog sketches, which tasks build by themselves and aggregation merges; those
    within four standard errors of the threshold are counted exactly.
    """
    return _spread(_named(docs, site), least_sites)


def _named(docs: DataFrame, site: str, *keys: Column) -> DataFrame:
    """The site of every text and the names of its lines, in order."""
    return docs.select(*keys, F.col(site).cast("string").alias("site"),
                       F.transform(_lines(F.col("text")), _name).alias("lines"))


def _spread(named: DataFrame, least_sites: int) -> DataFrame:
    seen = named.where("site is not null").select(F.explode("lines").alias("line"), "site").where("line is not null")
    often = cut(seen.groupBy("line").agg(F.count("*").alias("rows")).where(F.col("rows") >= least_sites).select("line"))
    sketches = cut(seen.join(if_small(often), "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")))
    error = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    near = F.abs(F.col("sites") - least_sites) <= F.ceil(F.lit(least_sites * error)) + 1
    exact = seen.join(if_small(sketches.where(near).select("line")), "line").groupBy("line").agg(
        F.count_distinct("site").alias("sites")).withColumn("exact", F.lit(True))
    return sketches.where(~near).withColumn("exact", F.lit(False)).unionByName(exact).where(
        F.col("sites") >= least_sites)


def remove_spread_lines(docs: DataFrame, site: str = "source", least_sites: int = 5) -> DataFrame:
    """``docs`` without the lines that appear on at least ``least_sites`` different sites.

    ``docs`` has ``doc_id``, ``text`` and the column ``site``. All columns are
    returned, ``text`` changed, with ``lines_removed`` added; all rows stay. A text without any other
    line is a copied document rather than one with boilerplate; it stays as it is,
    for document deduplication to judge. Blank lines, null texts and rows without a site are never the
    reason for a removal, though a row without a site loses lines that are boilerplate elsewhere.
    Copies of a line on one site count once.
    """
    with kept_tables(docs.sparkSession) as keep:
        named = keep(_named(docs, site, F.xxhash64("doc_id", "text").alias("row")))  # a few bytes a line: texts are split here, and once more to cut them
        spread = cut(_spread(named, least_sites).select("line"))
        hits = cut(named.select("row", F.explode("lines").alias("line")).join(if_small(spread), "line")
                   .groupBy("row").agg(F.collect_set("line").alias("lines")))
    row, drop, left = (free_name(docs, name) for name in ("row", "drop", "left"))
    hits = hits.toDF(row, drop)
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(drop, _name(line)), F.lit(False)))
    joined = docs.join(if_small(hits, 500_000), F.xxhash64("doc_id", "text") == F.col(row), "left").withColumn(
        left, F.when(F.col(drop).isNotNull(), kept))
    changed = F.exists(left, lambda line: _name(line).isNotNull())
    return joined.select(
        *[F.when(changed, F.array_join(left, "\n")).otherwise(F.col(c)).alias(c) if c == "text" else F.col(c)
          for c in docs.columns if c != "lines_removed"],
        F.when(changed, F.size(lines) - F.size(left)).otherwise(0).alias("lines_removed"))
