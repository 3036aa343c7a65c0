"""Recorded API pages: validation, unwrapping and chain reconstruction.

A page row is one HTTP response: ``page_id, users_stores_id, resource, url,
page_no, status, link, body, run_id, fetched_at``. A good page has status 200
and a JSON body holding an array under the resource key, the last path segment
before ``.json`` in its url (``.../customers.json`` -> ``customers``,
``.../orders/7/refunds.json`` -> ``refunds``).

Bodies are parsed once into Spark's ``variant`` type: invalid JSON yields NULL
(``try_parse_json``), numbers keep their exact decimal value (ids above 2^53
stay exact) and each record is carried on as a variant, so later steps never
parse the text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT

PAGE_KINDS = ("throttled", "bad_json", "wrong_key", "good")


def resource_key(url: Column | str = "url") -> Column:
    """The last path segment before ``.json`` in ``url``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, r"([^/?#]+)\.json", 1)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``_records`` (array<variant> or NULL) and ``kind`` to every page.

    kind is ``throttled`` (status other than 200), ``bad_json`` (status 200,
    body not valid JSON), ``wrong_key`` (valid JSON without an array under the
    resource key) or ``good``.
    """
    ok = F.col("status") == 200
    doc = F.when(ok, F.expr("try_parse_json(body)"))
    parsed = pages.withColumn("_doc", doc).withColumn("_key", resource_key("url"))
    records = F.expr("try_variant_get(_doc, concat('$.', _key), 'array<variant>')")
    kind = (F.when(~ok | F.col("status").isNull(), "throttled")
             .when(F.col("_doc").isNull(), "bad_json")
             .when(F.col("_records").isNull(), "wrong_key")
             .otherwise("good"))
    return (parsed.withColumn("_records", F.when(F.col("_key") != "", records))
                  .withColumn("kind", kind)
                  .drop("_doc", "_key"))


def page_elements(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every good page, as a variant column ``rec``.

    Columns: page_id, users_stores_id, run_id, position (0-based), rec, and
    the page columns named in ``keep``.
    """
    good = classify_pages(pages).where(F.col("kind") == "good")
    return good.select("page_id", TENANT, "run_id", *keep,
                       F.posexplode("_records").alias("position", "rec")).withColumn(
        "position", F.col("position").cast("int"))


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per record: page_id, tenant, run_id, position and the compact JSON text."""
    return page_elements(pages).select("page_id", TENANT, "run_id", "position",
                                       F.to_json("rec").alias("record"))


def page_quality(pages: DataFrame) -> DataFrame:
    """Page counts by kind per tenant and run, with repeated urls and record counts.

    ``repeated`` counts good pages whose url already appeared on a good page
    with a smaller page_id in the same tenant and run.
    """
    kinds = classify_pages(pages).select(
        TENANT, "run_id", "page_id", "url", "kind",
        F.when(F.col("kind") == "good", F.size("_records")).otherwise(0).alias("n_records"))
    first_url = Window.partitionBy(TENANT, "run_id", "url", "kind").orderBy("page_id")
    marked = kinds.withColumn(
        "repeat", (F.col("kind") == "good") & (F.row_number().over(first_url) > 1))
    counts = [F.sum((F.col("kind") == k).cast("long")).alias(k) for k in PAGE_KINDS[:-1]]
    return marked.groupBy(TENANT, "run_id").agg(
        F.count(F.lit(1)).alias("pages"), *counts,
        F.sum((F.col("kind") == "good").cast("long")).alias("good"),
        F.sum(F.col("repeat").cast("long")).alias("repeated"),
        F.sum("n_records").cast("long").alias("records"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not good, with the reason, for the quarantine table."""
    return (classify_pages(pages).where(F.col("kind") != "good")
            .select("page_id", TENANT, "run_id", "url", "status",
                    F.col("kind").alias("reason")))


def next_url(link: Column | str = "link") -> Column:
    """The url of the ``rel="next"`` part of a Link header, NULL when absent."""
    link = F.col(link) if isinstance(link, str) else link
    url = F.regexp_extract(link, r'<([^>]*)>\s*;\s*rel="?next"?', 1)
    return F.when(url != "", url)


def walk_chains(pages: DataFrame) -> DataFrame:
    """Follow next links from each first page to order the pages of every fetch.

    Only status-200 pages count, and per tenant, run and url only the one with
    the smallest page_id. A chain starts at a page whose url has no
    ``page_info`` parameter. The walk uses pointer doubling: after round ``i``
    every start knows all pages within ``2**i`` steps, so a chain of ``n``
    pages takes about ``log2(n)`` rounds, each a join of the reached pages
    with the jump table. Both tables are checkpointed every round to cut
    lineage. A page reached from several starts keeps its smallest step.

    Returns page_id, users_stores_id, run_id, chain_start, step (1-based) and
    broken: true on the last page of a chain when it names a next url that
    no counted page has.
    """
    ok = pages.where(F.col("status") == 200).select(
        "page_id", TENANT, "run_id", "url", next_url("link").alias("next_url"))
    first = Window.partitionBy(TENANT, "run_id", "url").orderBy("page_id")
    nodes = (ok.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
               .checkpoint(eager=True))
    targets = nodes.select(TENANT, "run_id", F.col("url").alias("next_url"),
                           F.col("page_id").alias("target"))
    jump = (nodes.join(targets, [TENANT, "run_id", "next_url"])
                 .select("page_id", "target").checkpoint(eager=True))
    starts = nodes.where(~F.col("url").rlike(r"[?&]page_info=")).select(
        F.col("page_id").alias("chain_start"), F.col("page_id").alias("node"),
        F.lit(1).cast("long").alias("step"))
    reached = starts.checkpoint(eager=True)
    size = 1
    while True:
        moved = (reached.join(jump, reached["node"] == jump["page_id"])
                 .select("chain_start", F.col("target").alias("node"),
                         (F.col("step") + size).alias("step")))
        fresh = moved.join(reached.select("chain_start", "node"), ["chain_start", "node"],
                           "left_anti")
        if fresh.isEmpty():
            break
        both = reached.unionByName(moved)
        reached = (both.groupBy("chain_start", "node").agg(F.min("step").alias("step"))
                       .checkpoint(eager=True))
        jump = (jump.alias("a").join(jump.alias("b"), F.col("a.target") == F.col("b.page_id"))
                    .select(F.col("a.page_id").alias("page_id"), F.col("b.target").alias("target"))
                    .checkpoint(eager=True))
        size *= 2
    best = Window.partitionBy("node").orderBy("step", "chain_start")
    placed = (reached.withColumn("_r", F.row_number().over(best)).where("_r = 1")
                     .select(F.col("node").alias("page_id"), "chain_start", "step"))
    last = Window.partitionBy("chain_start").orderBy(F.col("step").desc())
    info = nodes.select("page_id", TENANT, "run_id", "next_url")
    known = nodes.select(TENANT, "run_id", F.col("url").alias("next_url"),
                         F.lit(True).alias("_known"))
    out = (placed.join(info, "page_id")
                 .join(known, [TENANT, "run_id", "next_url"], "left")
                 .withColumn("_is_last", F.row_number().over(last) == 1))
    broken = (F.col("_is_last") & F.col("next_url").isNotNull()
              & F.col("_known").isNull())
    return out.select("page_id", TENANT, "run_id", "chain_start",
                      F.col("step").cast("int").alias("step"), broken.alias("broken"))
