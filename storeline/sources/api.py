"""Fetching resources from the store API, one task per group of tenants.

``fetch_pages`` turns a DataFrame of fetch requests (tenant, shop host,
resource, lower bound) into the raw pages of every request, following the
``rel="next"`` links of each response. Pagination within one request is
serial by nature, so the parallelism comes from tenants and resources: the
requests are spread over tasks with ``repartition`` and fetched in
``mapInPandas``. The result has the shape of recorded pages and goes through
the same unwrapping and parsing as they do.

The HTTP transport is injectable: ``HttpTransport`` calls the API with a
timeout and backs off on 429 and 5xx answers, and ``RecordedTransport``
replays pages recorded earlier, for tests and backfills without network.
``replay_pages`` does so for whole tables of recorded pages: Spark joins them to the requests.
Access tokens are read on the executor from a per-shop environment variable
and never enter rows, options or logs.

``StoreApiDataSource`` exposes the same fetch as ``spark.read.format("store_api")``, and ``StoreRecordsDataSource``
gives one row per record as ``store_records``: filters on the store, the resource and ``updated_at``
decide what is requested at all.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import deque
from collections.abc import Iterable, Iterator
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import TENANT

PAGE_SCHEMA = (f"{TENANT} long, resource string, url string, page_no int, status int, "
               "link string, body string, fetched_at timestamp")
RECORD_SCHEMA = f"{TENANT} long, resource string, updated_at timestamp, record string, url string, fetched_at timestamp"
API_VERSION = "2024-01"
PAGE_SIZE = 250
NEXT_LINK = re.compile(r'<([^>]*)>\s*;\s*rel="?next"?')


def first_url(host: str, resource: str, since: str | None, page_size: int = PAGE_SIZE,
              extra: dict | None = None) -> str:
    """The first page of a resource: ``updated_at_min`` bound, plus ``status=any`` for orders."""
    params = {"limit": str(page_size)}
    if since:
        params["updated_at_min"] = since
    if resource == "orders":
        params["status"] = "any"
    params.update(extra or {})
    query = urllib.parse.urlencode(params, safe=":,")
    return f"https://{host}/admin/api/{API_VERSION}/{resource}.json?{query}"


def next_link(link: str | None) -> str | None:
    if not link:
        return None
    m = NEXT_LINK.search(link)
    return m.group(1) if m else None


class HttpTransport:
    """GET with a timeout, retrying 429 and 5xx answers with exponential back-off."""

    def __init__(self, timeout: float = 30.0, retries: int = 5, backoff: float = 1.0,
                 token_env_prefix: str = "STORE_TOKEN_"):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.token_env_prefix = token_env_prefix

    def _headers(self, host: str) -> dict:
        key = self.token_env_prefix + re.sub(r"[^A-Za-z0-9]", "_", host).upper()
        token = os.environ.get(key)
        return {"X-Shopify-Access-Token": token} if token else {}

    def get(self, url: str, tenant: int | None = None) -> tuple[int, str | None, str]:
        host = urllib.parse.urlparse(url).hostname or ""
        for attempt in range(self.retries + 1):
            req = urllib.request.Request(url, headers=self._headers(host))
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.headers.get("Link"), resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if status == 429 or status >= 500:
                    if attempt < self.retries:
                        time.sleep(self.backoff * (2 ** attempt))
                        continue
                return status, err.headers.get("Link"), body
        return 599, None, ""


class RecordedTransport:
    """Serves pages recorded in a pages table instead of calling the API.

    Pages are matched within the requesting tenant: a first page (no
    ``page_info``) by host and resource, later pages by their ``page_info``;
    repeated requests of the same page return the recorded attempts in order
    (a throttled answer, then its retry). Only pages of ``tenants`` are loaded.
    """

    def __init__(self, path: str, run_id: int, tenants: Iterable[int]):
        self.path = path
        self.run_id = run_id
        self.tenants = set(tenants)
        self._by_key: dict | None = None

    def _load(self) -> None:
        import pyarrow.parquet as pq
        table = pq.read_table(self.path, columns=["page_id", TENANT, "url", "status", "link",
                                                  "body", "run_id"],
                              filters=[("run_id", "=", self.run_id), (TENANT, "in", self.tenants)])
        self._by_key = {}
        for row in sorted(table.to_pylist(), key=lambda r: r["page_id"]):
            key = (row[TENANT], *_page_key(row["url"]))
            self._by_key.setdefault(key, []).append(row)

    def get(self, url: str, tenant: int | None = None) -> tuple[int, str | None, str]:
        if self._by_key is None:
            self._load()
        queue = self._by_key.get((tenant, *_page_key(url)), [])
        if not queue:
            return 404, None, '{"errors":"Not Found"}'
        row = queue.pop(0) if len(queue) > 1 else queue[0]
        return row["status"], row["link"], row["body"]


class PageStream:
    """Serves the recorded pages of one tenant and run, like ``RecordedTransport``, from rows in
    the order of their recording. Only pages passed over on the way to a later one are held.
    """

    def __init__(self, rows: Iterator):
        self.rows = rows
        self.held: dict[tuple, deque] = {}
        self.last: tuple = (None, None)

    def get(self, url: str, tenant: int | None = None) -> tuple[int, str | None, str]:
        key = _page_key(url)
        if self.held.get(key):
            self.last = key, self.held[key].popleft()
        else:
            for row in self.rows:
                found = _page_key(row.url)
                if found == key:
                    self.last = key, row
                    break
                self.held.setdefault(found, deque()).append(row)
        if self.last[0] != key:
            return 404, None, '{"errors":"Not Found"}'
        row = self.last[1]
        return row.status, row.link, row.body


def _page_key(url: str) -> tuple[str, str, str]:
    parts = urllib.parse.urlparse(url)
    info = urllib.parse.parse_qs(parts.query).get("page_info", [""])[0]
    return parts.hostname or "", parts.path, info


RETRIES = 10


def _whole(body: str, resource: str) -> bool:
    """Whether the body is complete and has the records asked for."""
    try:
        return resource in json.loads(body)
    except (TypeError, ValueError):
        return False


def _instant(record: object) -> dt.datetime | None:
    """When a record was last updated, None if it doesn't say."""
    try:
        return dt.datetime.fromisoformat(record["updated_at"]).astimezone(dt.timezone.utc)
    except (KeyError, TypeError, ValueError):
        return None


def walk(transport, tenant: int, resource: str, url: str) -> Iterator[tuple]:
    """Yield every page of one request, following next links to the last page.

    Throttled pages, and bodies that were cut off or lack the resource, are asked
    for again, up to ten times in a row. Any other answer, and a link back to a page already read, raises: an
    incomplete chain never looks like a complete one.
    """
    page_no, retries, seen = 0, 0, set()
    while url:
        status, link, body = transport.get(url, tenant)
        page_no += 1
        yield (tenant, resource, url, page_no, status, link, body,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        if status == 429 or status == 200 and not _whole(body, resource):
            retries += 1
            if retries > RETRIES:
                raise OSError(f"no whole answer after {RETRIES} retries: {url}")
            continue
        if status != 200:
            raise OSError(f"status {status}: {url}")
        seen.add(url)
        retries, url = 0, next_link(link)
        if url in seen:
            raise OSError(f"next links repeat a page: {url}")


def fetch_pages(requests: DataFrame, transport_factory, tasks: int | None = None) -> DataFrame:
    """Raw pages for every request row: (users_stores_id, host, resource, since).

    ``transport_factory`` is called once per task on the executor.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                since = None if pd.isna(r.since) else str(r.since)
                url = first_url(r.host, r.resource, since)
                pages = walk(transport, int(getattr(r, TENANT)), r.resource, url)
                while rows := list(itertools.islice(pages, 20)):
                    yield pd.DataFrame(rows, columns=[TENANT, "resource", "url", "page_no", "status",
                                                      "link", "body", "fetched_at"])

    from storeline.session import ship_package
    ship_package(requests.sparkSession)
    reqs = requests.select(TENANT, "host", "resource",
                           F.date_format("since", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("since"))
    n = tasks or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reqs.repartition(n, TENANT, "resource").mapInPandas(run, PAGE_SCHEMA)


def replay_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Like ``fetch_pages``, from recorded ``pages``: every request is answered once for each run
    that has pages of its tenant and resource, and ``run_id`` is added.

    Each task reads the pages of its own tenants and runs, one after the other.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for pdf in batches for r in pdf.itertuples(index=False))
        for (tenant, run_id, host, resource, since), recorded in itertools.groupby(rows, attrgetter(*request)):
            walked = walk(PageStream(recorded), tenant, resource, first_url(host, resource, since))
            while part := list(itertools.islice(walked, 20)):
                yield pd.DataFrame([(*page, run_id) for page in part], columns=[
                    TENANT, "resource", "url", "page_no", "status", "link", "body", "fetched_at", "run_id"])

    from storeline.session import ship_package
    ship_package(requests.sparkSession)
    request = [TENANT, "run_id", "host", "resource", "since"]
    reqs = requests.select(TENANT, "host", "resource", F.coalesce(
        F.date_format("since", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")).alias("since")).distinct()
    return (pages.select(TENANT, "run_id", "resource", "page_id", "url", "status", "link", "body")
                 .join(reqs, [TENANT, "resource"]).repartition(*request)
                 .sortWithinPartitions(*request, "page_id").mapInPandas(run, PAGE_SCHEMA + ", run_id long"))


try:
    from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, In,
                                        InputPartition)

    class _RequestPartition(InputPartition):
        def __init__(self, requests: list[dict]):
            self.requests = requests

    class StoreApiReader(DataSourceReader):
        def __init__(self, options: dict):
            self.requests = json.loads(options.get("requests", "[]"))
            self.per_task = int(options.get("requestsPerTask", "8"))
            self.recorded = options.get("recordedPages")
            self.run_id = int(options.get("recordedRun", "0"))

        def partitions(self):
            r = self.requests
            return [_RequestPartition(r[i:i + self.per_task])
                    for i in range(0, len(r), self.per_task)] or [_RequestPartition([])]

        def read(self, partition):
            tenants = [int(req[TENANT]) for req in partition.requests]
            transport = (RecordedTransport(self.recorded, self.run_id, tenants) if self.recorded
                         else HttpTransport())
            for req in partition.requests:
                url = first_url(req["host"], req["resource"], req.get("since"))
                yield from walk(transport, int(req[TENANT]), req["resource"], url)

    class StoreApiDataSource(DataSource):
        """``spark.read.format("store_api").option("requests", json_list).load()``."""

        @classmethod
        def name(cls):
            return "store_api"

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return StoreApiReader(self.options)

    class StoreRecordsReader(StoreApiReader):
        """Reads records, and requests only what the query's filters let through."""

        def pushFilters(self, filters):
            for one in filters:
                name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
                if name in (TENANT, "resource") and isinstance(one, (EqualTo, In)):
                    wanted = set(one.value) if isinstance(one, In) else {one.value}
                    self.requests = [r for r in self.requests if r[name] in wanted]
                    continue
                if name == "updated_at" and isinstance(one, (GreaterThan, GreaterThanOrEqual)):
                    moment = one.value if one.value.tzinfo else one.value.replace(tzinfo=dt.timezone.utc)
                    since = moment.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
                    self.requests = [{**r, "since": max(r.get("since") or "", since)} for r in self.requests]
                yield one  # Spark still checks it: the API takes whole seconds, and may send more than it was asked for

        def read(self, partition):
            for tenant, resource, url, _, status, _, body, fetched_at in super().read(partition):
                for record in json.loads(body)[resource] if status == 200 and _whole(body, resource) else ():
                    yield tenant, resource, _instant(record), json.dumps(record), url, fetched_at

    class StoreRecordsDataSource(StoreApiDataSource):
        """``spark.read.format("store_records")`` with the options of ``store_api``."""

        @classmethod
        def name(cls):
            return "store_records"

        def schema(self):
            return RECORD_SCHEMA

        def reader(self, schema):
            return StoreRecordsReader(self.options)

except ImportError:  # Spark without the Python Data Source API
    StoreApiDataSource = StoreRecordsDataSource = None


def register(spark: SparkSession) -> None:
    from storeline.session import configure, ship_package
    configure(spark)
    ship_package(spark)
    if StoreApiDataSource is not None:
        spark.dataSource.register(StoreApiDataSource)
        spark.dataSource.register(StoreRecordsDataSource)


CHILD_SCHEMA = PAGE_SCHEMA + ", parent_id long"


def child_url(host: str, parent_resource: str, parent_id: int, child: str,
              since: str | None = None, page_size: int = PAGE_SIZE) -> str:
    """First page of a child collection, e.g. ``orders/{id}/refunds.json``, bounded below like ``first_url``."""
    return first_url(host, f"{parent_resource}/{parent_id}/{child}", since, page_size)


def fetch_children(parents: DataFrame, parent_resource: str, child: str, transport_factory,
                   tasks: int | None = None) -> DataFrame:
    """Raw pages of ``child`` for every parent ``(users_stores_id, host, id)``.

    With a column ``since``, the tenant's bookmark for the children, only children updated at or after it are
    asked for.

    Each page is stamped with its ``parent_id``; a parent without children
    yields its (empty) first page, which unwrapping turns into no rows.
    Parents are spread over tasks by (tenant, id), so one large store's
    parents are fetched in parallel.
    """
    from storeline.session import ship_package
    ship_package(parents.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            pages = (page + (int(r.id),) for r in pdf.itertuples(index=False) for page in walk(
                transport, int(getattr(r, TENANT)), child, child_url(
                    r.host, parent_resource, int(r.id), child, None if pd.isna(r.since) else r.since)))
            while rows := list(itertools.islice(pages, 20)):
                yield pd.DataFrame(rows, columns=[TENANT, "resource", "url", "page_no", "status",
                                                  "link", "body", "fetched_at", "parent_id"])

    n = tasks or int(parents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    since = (F.date_format("since", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "since" in parents.columns
             else F.lit(None).cast("string"))
    return (parents.select(TENANT, "host", "id", since.alias("since")).distinct()
                   .repartition(n, TENANT, "id").mapInPandas(run, CHILD_SCHEMA))


def fetch_by_ids(keys: DataFrame, resource: str, transport_factory, chunk: int = PAGE_SIZE,
                 tasks: int | None = None) -> DataFrame:
    """Raw pages of ``resource`` for the ids in ``keys`` ``(users_stores_id, host, id)``.

    Ids are de-duplicated and numbered within each tenant (a large tenant is
    numbered across tasks), then grouped into requests of at most ``chunk``
    ids (``?ids=1,2,3``). No ids means no request.
    """
    from storeline.operators.ranking import rank_within
    from storeline.session import ship_package
    ship_package(keys.sparkSession)
    ids = keys.select(TENANT, "host", "id").where(F.col("id").isNotNull()).distinct()
    numbered = rank_within(ids, [TENANT], [F.col("id").asc()], rank_col="_n")
    requests = (numbered.groupBy(TENANT, "host", F.floor((F.col("_n") - 1) / chunk).alias("_c"))
                .agg(F.array_join(F.sort_array(F.collect_list(F.col("id").cast("string"))), ",")
                     .alias("ids")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            pages = (page for r in pdf.itertuples(index=False) for page in walk(
                transport, int(getattr(r, TENANT)), resource, first_url(r.host, resource, None, extra={"ids": r.ids})))
            while rows := list(itertools.islice(pages, 20)):
                yield pd.DataFrame(rows, columns=[TENANT, "resource", "url", "page_no", "status",
                                                  "link", "body", "fetched_at"])

    n = tasks or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(n, TENANT, "_c").mapInPandas(run, PAGE_SCHEMA)
