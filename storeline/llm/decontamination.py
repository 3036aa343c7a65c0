"""Benchmark passages in documents, found by a prefix-filtered join of shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import cut, if_small

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and characters beyond ASCII, A-Z lowered."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), NOT_WORD, -1), lambda w: w != "")


def _shingles(of: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words of the array ``of``."""
    last = F.size(of) - size
    run = lambda k: F.xxhash64(*[F.get(F.col(of), k + i) for i in range(size)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items' words, with the items that hold it."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(
                F.sequence(F.lit(0), last), lambda k: F.slice("words", k + 1, window))).alias("window"))
            .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("id", F.xxhash64("window")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 4,
                  percent: int = 5) -> DataFrame:
    """Words of each document that lie in passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a passage), ``items`` (ids of the
    items with such passages, sorted as strings) and ``contaminated`` (at least
    ``percent`` % of the words are hit). Null and empty texts have no words; items without
    words, and null item ids, are passed over. Rows that repeat or lack an id are judged by
    their own text.

    An occurrence of a passage holds its rarest shingle. All places of benchmark
    shingles in the documents give their frequencies; each passage then joins only the
    places of its rarest one, its position there fixes where the passage would start, and
    the words from there on are compared.
    """
    docs = docs.select("doc_id", "text")
    passages = cut(_windows(items, window).withColumn("size", F.least(F.size("window"), F.lit(shingle))))
    sizes = [r.size for r in passages.select("size").distinct().collect()]  # 1 to ``shingle``
    if not sizes:
        return _judge(docs.select("doc_id", words(F.col("text")).alias("words"), F.lit(None).cast(
            "array<struct<start:int,window:array<string>,items:array<string>>>").alias("starts")), percent)

    def parts(df: DataFrame, of: str, size: int, *keep: str) -> DataFrame:
        return df.select(*keep, F.lit(size).alias("size"), F.posexplode(_shingles(of, size)).alias("at", "key"))

    inside = None
    for size in sizes:
        part = parts(passages.where(F.col("size") == size), "window", size, "id")
        inside = part if inside is None else inside.union(part)
    inside = cut(inside)
    known = if_small(cut(inside.select("size", "key").distinct()))
    row = F.xxhash64("doc_id", "text")  # rows without an id meet only passages of their own text
    split = docs.select(row.alias("of"), words(F.col("text")).alias("words"))
    places = None
    for size in sizes:
        part = parts(split, "words", size, "of").join(known.where(F.col("size") == size).drop("size"), "key")
        part = part.select("of", "size", "key", F.col("at").alias("place"))
        places = part if places is None else places.union(part)
    places = cut(places)

    seen = places.groupBy("size", "key").agg(F.count("*").alias("n"))
    # A passage with a shingle that no document has doesn't occur.
    rarest = (inside.join(seen, ["size", "key"], "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "size", "key")).alias("rare"))
        .where("rare.n > 0").select("id", "rare.*").drop("n"))
    starts = (places.join(rarest, ["size", "key"]).where("place >= at")
              .select("of", F.expr("place - at").alias("start"), "id")
              .join(passages.select("id", "window", "items"), "id")
              .groupBy("of")
              .agg(F.collect_set(F.struct("start", "window", "items")).alias("starts")))
    starts = if_small(cut(starts), 10_000)
    return _judge(docs.join(starts, row == F.col("of"), "left")
                  .select("doc_id", words(F.col("text")).alias("words"), "starts"), percent)


def _judge(docs: DataFrame, percent: int) -> DataFrame:
    """Keep the starts at which the passage's words stand, and count the words they cover."""
    n = F.size("words")
    found = F.filter("starts", lambda s: (s.start + F.size(s.window) <= n) & (
        F.slice("words", s.start + 1, F.size(s.window)) == s.window))
    covered = F.array_distinct(F.flatten(F.transform(
        "found", lambda s: F.sequence(s.start, s.start + F.size(s.window) - 1))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda s: s["items"]))))
    hit = F.when(F.size("found") > 0, F.size(covered)).otherwise(0)
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", n.cast("long").alias("n_words"), F.coalesce(found, F.array()).alias("found"))
            .select("doc_id", "n_words", hit.cast("long").alias("n_hit"),
                    F.when(F.size("found") > 0, ids).otherwise(none).alias("items"))
            .withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words")))
