"""Requests to the store API as rows, built by Spark and answered in tasks.

A request row names its store, resource and url, and what the url asks for: ``since``, and ``parent_id``
or ``ids`` where it is for the children of a record or for chosen records. ``fetch`` answers requests
from the network; any other function from requests to pages can take its place, such as one that reads recorded data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.ranking import rank_within
from storeline.session import ship_package
from storeline.sources.api import API_VERSION, PAGE_SCHEMA, PAGE_SIZE, HttpTransport, walk

FAILED = 0  # the status of the row that stands for a request without a whole answer
PAGE_COLUMNS = [TENANT, "resource", "url", "page_no", "status", "link", "body", "fetched_at"]


def _requests(rows: DataFrame, resource: str, path: Column, *asked: str) -> DataFrame:
    """Requests for rows with a ``host`` and a lower bound ``since``, which may be NULL."""
    since = F.date_format("since", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ids = F.concat(F.lit("&ids="), F.array_join("ids", ",")) if "ids" in asked else F.lit("")
    url = F.concat(F.lit("https://"), "host", F.lit(f"/admin/api/{API_VERSION}/"), path,
                   F.lit(f".json?limit={PAGE_SIZE}"), F.lit("&status=any" if resource == "orders" else ""), ids,
                   F.coalesce(F.concat(F.lit("&updated_at_min="), since), F.lit("")))
    return rows.select(TENANT, F.lit(resource).alias("resource"), url.alias("url"), since.alias("since"), *asked)


def listed(shops: DataFrame, resource: str) -> DataFrame:
    """One request per store, for all its records of a resource."""
    return _requests(shops, resource, F.lit(resource))


def of_parents(shops: DataFrame, parents: DataFrame, parent: str, resource: str) -> DataFrame:
    """One request per parent record ``(users_stores_id, id)``, for its children."""
    rows = parents.select(TENANT, F.col("id").alias("parent_id")).distinct().join(shops, TENANT)
    return _requests(rows, resource, F.concat(F.lit(f"{parent}/"), "parent_id", F.lit(f"/{resource}")), "parent_id")


def of_ids(shops: DataFrame, ids: DataFrame, resource: str, chunk: int = PAGE_SIZE) -> DataFrame:
    """Requests for the records ``(users_stores_id, id)``, at most ``chunk`` in each."""
    numbered = rank_within(ids.select(TENANT, "id").distinct(), [TENANT], [F.col("id").asc()], kind="long")
    parts = numbered.groupBy(TENANT, F.floor((F.col("rank") - 1) / chunk).alias("part")).agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    return _requests(parts.join(shops, TENANT), resource, F.lit(resource), "ids")


def answer(transport, tenant: int, resource: str, url: str) -> Iterator[tuple]:
    """All pages of a request. If it can't be completed, a row of status ``FAILED`` with the reason comes last."""
    try:
        yield from walk(transport, tenant, resource, url)
    except Exception as error:  # whatever goes wrong with one store must not stop the others
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield tenant, resource, url, 0, FAILED, None, f"{type(error).__name__}: {error}", now


def batches_of(pages: Iterator[tuple], rows: int = 1000, characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Pages of any requests in batches bounded by rows and text, so that a task never holds a whole history."""
    held, size = [], 0
    for page in pages:
        held.append(page)
        size += len(page[PAGE_COLUMNS.index("body")] or "")
        if len(held) >= rows or size >= characters:
            yield pd.DataFrame(held, columns=PAGE_COLUMNS)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=PAGE_COLUMNS)


def fetch(requests: DataFrame, transport_factory: Callable = HttpTransport) -> DataFrame:
    """The raw pages of every request, from the network. Each task calls ``transport_factory`` once."""
    ship_package(requests.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        yield from batches_of(page for tenant, resource, url in rows for page in answer(transport, tenant, resource, url))

    # With a number given, small requests are not gathered into one task: they cost waiting, not bytes.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.select(TENANT, "resource", "url").repartition(tasks, TENANT, "url").mapInPandas(run, PAGE_SCHEMA)
