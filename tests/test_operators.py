"""Sinks, bookmarks, chains, the API fetch and approximate statistics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storeline.operators import bookmarks, sinks
from storeline.plans import audit_reports, customer_reports, ingest, reports
from storeline.sources import api
from storeline.sources import pages as page_ops

UTC = dt.timezone.utc


def test_upsert_overwrites_only_update_columns_even_with_null(spark):
    target = spark.createDataFrame(
        [(1, 10, "old note", "a@x", dt.datetime(2024, 1, 1)), (1, 11, "keep", "b@x", None)],
        "t long, id long, note string, email string, updated_at timestamp")
    batch = spark.createDataFrame(
        [(1, 10, "new note", None, dt.datetime(2024, 2, 1)),
         (1, 12, "fresh", "c@x", dt.datetime(2024, 2, 2))],
        "t long, id long, note string, email string, updated_at timestamp")
    stamp = F.lit(dt.datetime(2024, 3, 1, tzinfo=UTC)).cast("timestamp")
    out = {r.id: r for r in sinks.upsert(target, batch, ["t", "id"], update=["email"],
                                         stamp=("updated_at", stamp)).collect()}
    assert out[10].note == "old note" and out[10].email is None
    assert out[10].updated_at == dt.datetime(2024, 3, 1)
    assert out[11].note == "keep" and out[12].note == "fresh"
    assert out[12].updated_at == dt.datetime(2024, 2, 2)


def test_insert_if_absent_and_first_of_each_key(spark):
    target = spark.createDataFrame([("a",)], "name string")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "store_id long, name string")
    marked = sinks.first_of_each_key(batch, F.col("name"), [F.col("store_id")])
    assert {r.store_id: r.inserted for r in marked.collect()} == {1: True, 2: True, 3: False}
    new = sinks.insert_if_absent(marked.where("inserted"), target, ["name"])
    assert [r.name for r in new.collect()] == ["b"]


def test_age_in_words(spark):
    df = spark.createDataFrame([(1.0,), (60.0,), (7199.0,), (172800.0,), (86400.5,)], "s double")
    words = [r.w for r in df.select(bookmarks.age_in_words(F.col("s")).alias("w")).collect()]
    assert words == ["1 seconds ago", "1 minute ago", "1 hour ago", "2 days ago", "1 day ago"]


def test_freshness_never_and_format(spark):
    tenants = spark.createDataFrame([(1, "shop")], "users_stores_id long, shop_name string")
    marks = spark.createDataFrame(
        [(1, "orders", "Full", dt.datetime(2025, 6, 24, 11, 59, 0, tzinfo=UTC)),
         (1, "customers", None, dt.datetime(1900, 1, 1, tzinfo=UTC))],
        "users_stores_id long, table_name string, load_type string, last_watermark timestamp")
    now = dt.datetime(2025, 6, 24, 12, 0, tzinfo=UTC)
    got = {r.table_name: (r.last_sync, r.age)
           for r in bookmarks.freshness(tenants, marks, now).collect()}
    assert got["orders"] == ("2025-06-24 11:59:00 AM", "1 minute ago")
    assert got["customers"] == ("N/A", "Never")
    assert got["refunds"] == ("N/A", "Never")


def test_advance_never_moves_back_and_creates_rows(spark):
    marks = spark.createDataFrame(
        [(1, "orders", "Full", dt.datetime(2024, 5, 1)), (2, "orders", None, None)],
        "users_stores_id long, table_name string, load_type string, last_watermark timestamp")
    batch = spark.createDataFrame(
        [(1, dt.datetime(2024, 4, 1)), (2, dt.datetime(2024, 4, 2)), (3, dt.datetime(2024, 4, 3))],
        "users_stores_id long, max_updated_at timestamp")
    got = {r.users_stores_id: (r.load_type, r.last_watermark)
           for r in bookmarks.advance(marks, batch, "orders", "Incremental").collect()}
    assert got[1] == ("Incremental", dt.datetime(2024, 5, 1))
    assert got[2] == ("Incremental", dt.datetime(2024, 4, 2))
    assert got[3] == ("Incremental", dt.datetime(2024, 4, 3))


def _brute_chains(rows):
    """Walk next links one page at a time, the obvious way."""
    counted = {}
    for pid, tenant, run, url, link in sorted(rows):
        counted.setdefault((tenant, run, url), (pid, link))
    by_url = {k: v for k, v in counted.items()}
    best = {}
    for (tenant, run, url), (pid, link) in counted.items():
        if "page_info=" in url:
            continue
        step, cur, seen = 1, (tenant, run, url), set()
        while cur in by_url and cur not in seen:
            seen.add(cur)
            p, lk = by_url[cur]
            if p not in best or (step, pid) < best[p][:2]:
                best[p] = (step, pid)
            nxt = None
            if lk and 'rel="next"' in lk:
                nxt = [part.split(">")[0].lstrip(" <") for part in lk.split(",")
                       if 'rel="next"' in part][0]
            cur = (tenant, run, nxt) if nxt else None
            step += 1
    return best


def test_chain_walk_matches_brute_force(spark, small):
    pages = customer_reports.customer_pages(spark, small)
    got = {r.page_id: (r.step, r.chain_start) for r in page_ops.walk_chains(pages).collect()}
    rows = [(r.page_id, r.users_stores_id, r.run_id, r.url, r.link)
            for r in pages.where("status = 200").collect()]
    assert got == _brute_chains(rows)


def test_chain_walk_flags_a_broken_chain(spark):
    base = "https://s.example/admin/api/2024-01/customers.json"
    rows = [(1, 1, "customers", base + "?limit=1", 1, 200, f'<{base}?page_info=b>; rel="next"',
             "{}", 1, None),
            (2, 1, "customers", base + "?page_info=b", 2, 200, f'<{base}?page_info=c>; rel="next"',
             "{}", 1, None)]
    pages = spark.createDataFrame(rows, "page_id long, users_stores_id long, resource string, "
                                  "url string, page_no int, status int, link string, body string, "
                                  "run_id long, fetched_at timestamp")
    got = {r.page_id: (r.step, r.broken) for r in page_ops.walk_chains(pages).collect()}
    assert got == {1: (1, False), 2: (2, True)}


def test_recorded_fetch_returns_the_recorded_pages(spark, small):
    fetched = ingest.read_api(spark, small, recorded_run=1).where("status = 200")
    recorded = (customer_reports.customer_pages(spark, small)
                .where("run_id = 1 and status = 200"))
    got = {(r.users_stores_id, r.body) for r in fetched.collect()}
    want = {(r.users_stores_id, r.body) for r in recorded.collect()}
    assert got and got == want


def test_recorded_fetch_replays_every_run(spark, medium):
    columns = ["users_stores_id", "run_id", "status", "body"]
    fetched = ingest.read_api(spark, medium).select(columns)
    # A whole page that was recorded twice is read once.
    recorded = customer_reports.customer_pages(spark, medium).where("status = 200").select(columns).distinct()
    assert fetched.select("run_id").distinct().count() == 18
    assert recorded.exceptAll(fetched.where("status = 200")).isEmpty()


@pytest.mark.parametrize("answers", [[(500, None, "{}")], [(200, None, '{"orders": [')] * 12,
                                     [(200, '<u>; rel="next"', '{"orders": []}')] * 2])
def test_an_incomplete_chain_raises(answers):
    class Api:
        def get(self, url, tenant=None):
            return answers.pop(0)

    with pytest.raises(OSError):
        list(api.walk(Api(), 1, "orders", "u"))


def test_next_link_helper():
    assert api.next_link('<a>; rel="previous", <b>; rel="next"') == "b"
    assert api.next_link('<a>; rel="previous"') is None
    assert api.first_url("s.example", "orders", "2024-01-01T00:00:00Z").endswith(
        "limit=250&updated_at_min=2024-01-01T00:00:00Z&status=any")


def test_approx_distinct_within_bounds(spark, medium):
    exact = {r.users_stores_id: r.total_customers
             for r in reports.kpi_summary(spark, medium).collect()}
    for r in audit_reports.approx_distinct_customers(spark, medium).collect():
        e = exact[r.users_stores_id]
        bound = 0.05 * e if e >= 100 else 5
        assert abs(r.approx_customers - e) <= bound


def test_approx_quantiles_are_actual_totals_within_rank_error(spark, small):
    orders = reports.orders_in_window(spark, small).where("total_price is not null")
    values = {}
    for r in orders.collect():
        values.setdefault(r.users_stores_id, []).append(r.total_price)
    for r in audit_reports.approx_order_value_quantiles(spark, small).collect():
        xs = sorted(values[r.users_stores_id])
        n = len(xs)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_products_cover_the_threshold(spark, small):
    exact = reports.product_revenue(spark, small)
    totals = {r.users_stores_id: r.t for r in exact.groupBy("users_stores_id")
              .agg(F.sum("revenue").alias("t")).collect()}
    got = {(r.users_stores_id, r.product_id): r.est_revenue
           for r in audit_reports.approx_top_products(spark, small).collect()}
    for r in exact.collect():
        t = float(totals[r.users_stores_id])
        key = (r.users_stores_id, r.product_id)
        if t > 0 and float(r.revenue) >= 0.01 * t:
            assert key in got and abs(got[key] - float(r.revenue)) <= 0.001 * t
        if key in got:
            assert float(r.revenue) >= 0.005 * t


def test_changed_since_keeps_rows_at_or_after_the_bookmark(spark):
    feed = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1)), (1, 2, dt.datetime(2024, 2, 1)),
         (2, 3, dt.datetime(2020, 1, 1)), (3, 4, dt.datetime(2020, 1, 1))],
        "users_stores_id long, id long, updated_at timestamp")
    marks = spark.createDataFrame(
        [(1, "orders", None, dt.datetime(2024, 2, 1)),
         (2, "orders", None, dt.datetime(1900, 1, 1))],
        "users_stores_id long, table_name string, load_type string, last_watermark timestamp")
    got = sorted(r.id for r in bookmarks.changed_since(feed, marks, "orders").collect())
    assert got == [2, 3, 4]


def test_explode_json_field_from_array_text_or_twice_encoded_text(spark):
    import json
    from storeline.operators.json_fields import explode_json_field
    items = [{"product_id": 7, "quantity": 2, "price": "9.50"}, {"quantity": 1}]
    df = spark.createDataFrame([(1, json.dumps(items)), (2, json.dumps(json.dumps(items))),
                                (3, "[]"), (4, None)], "id long, line_items string")
    out = explode_json_field(df, "line_items", {"product_id": "bigint", "quantity": "int",
                                                "price": "decimal(18,2)"}, keep=("id",))
    rows = sorted((r.id, r.element_index, r.product_id, r.quantity, str(r.price))
                  for r in out.collect())
    assert rows == [(1, 0, 7, 2, "9.50"), (1, 1, None, 1, "None"),
                    (2, 0, 7, 2, "9.50"), (2, 1, None, 1, "None")]


def test_child_and_id_fetches_with_a_fake_transport(spark):
    import json as _json
    import urllib.parse as up

    class FakeApi:
        """Answers made up for the test: two refunds for order 5, none for order 6,
        and one inventory item per requested id."""

        def get(self, url, tenant=None):
            parts = up.urlparse(url)
            if parts.path.endswith("/orders/5/refunds.json"):
                return 200, None, _json.dumps({"refunds": [{"id": 50}, {"id": 51}]})
            if parts.path.endswith("/refunds.json"):
                return 200, None, _json.dumps({"refunds": []})
            ids = up.parse_qs(parts.query)["ids"][0].split(",")
            return 200, None, _json.dumps({"inventory_items": [{"id": int(i)} for i in ids]})

    parents = spark.createDataFrame([(1, "a.example", 5), (1, "a.example", 6)],
                                    "users_stores_id long, host string, id long")
    pages = api.fetch_children(parents, "orders", "refunds", FakeApi)
    recs = page_ops.page_elements(pages.withColumn("page_id", F.monotonically_increasing_id())
                                  .withColumn("run_id", F.lit(1).cast("long")), ("parent_id",))
    got = sorted((r.parent_id, r.position) for r in recs.collect())
    assert got == [(5, 0), (5, 1)]

    keys = spark.createDataFrame([(1, "a.example", i) for i in range(1, 8)] + [(1, "a.example", 3)],
                                 "users_stores_id long, host string, id long")
    pages = api.fetch_by_ids(keys, "inventory_items", FakeApi, chunk=3)
    assert pages.count() == 3
    bodies = [_json.loads(r.body)["inventory_items"] for r in pages.collect()]
    assert sorted(x["id"] for b in bodies for x in b) == list(range(1, 8))
    assert max(len(b) for b in bodies) <= 3


def test_store_api_data_source_reads_recorded_pages(spark, small):
    import json as _json
    import os

    api.register(spark)
    recorded = customer_reports.customer_pages(spark, small).where("run_id = 1")
    reqs = ingest.fetch_requests(spark, small).join(
        recorded.select("users_stores_id").distinct(), "users_stores_id", "left_semi").select(
        "users_stores_id", "host", "resource",
        F.date_format("since", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("since"))
    requests = [r.asDict() for r in reqs.collect()]
    pages = (spark.read.format("store_api")
             .option("requests", _json.dumps(requests))
             .option("recordedPages", os.path.join(small, "customer_pages.parquet"))
             .option("recordedRun", "1").load())
    via_source = {(r.users_stores_id, r.page_no, r.status, r.body) for r in pages.collect()}
    via_tasks = {(r.users_stores_id, r.page_no, r.status, r.body)
                 for r in ingest.read_api(spark, small, recorded_run=1).collect()}
    assert via_source == via_tasks and len(via_source) > 0


def test_filters_on_records_reach_the_requests(spark, small):
    import json as _json
    import os

    api.register(spark)
    first = customer_reports.customer_pages(spark, small).where("run_id = 1").select("users_stores_id").distinct()
    requests = [r.asDict() for r in ingest.fetch_requests(spark, small).join(first, "users_stores_id", "left_semi").select(
        "users_stores_id", "host", "resource", F.lit(None).cast("string").alias("since")).collect()]
    records = (spark.read.format("store_records").option("requests", _json.dumps(requests))
               .option("recordedPages", os.path.join(small, "customer_pages.parquet")).option("recordedRun", "1").load())
    every = records.collect()
    assert every and all("updated_at_min" not in r.url for r in every)
    tenant, moment = every[0].users_stores_id, sorted(r.updated_at for r in every if r.updated_at)[len(every) // 2]
    newer = records.where((F.col("updated_at") >= F.lit(moment)) & (F.col("users_stores_id") == tenant)).collect()
    assert {r.record for r in newer} == {r.record for r in every if r.users_stores_id == tenant and r.updated_at and r.updated_at >= moment}
    bound = spark.range(1).select(F.date_format(F.lit(moment), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    assert all(f"updated_at_min={bound}" in r.url for r in newer if "page_info" not in r.url)


def test_children_are_asked_for_since_their_own_bookmark():
    assert api.child_url("a.example", "orders", 5, "refunds", "2025-01-02T03:04:05Z").endswith(
        "/orders/5/refunds.json?limit=250&updated_at_min=2025-01-02T03:04:05Z")
