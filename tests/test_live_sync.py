"""Live syncs against a made-up store API that throttles, cuts bodies off and fails for one store."""

import json
import re
import urllib.parse

from storeline.plans import live_sync
from storeline.plans.loads import TableStore
from storeline.sources import live


def made_up_api(broken=()):
    """A transport over a few made-up records; urls that hold a text of ``broken`` always fail."""
    def record(number, day, **more):
        return {"id": number, "updated_at": f"2025-01-{day:02}T10:00:00+00:00", **more}

    def variants(*items):
        return [{"id": 1000 + i, "inventory_item_id": i} for i in items]

    data = {
        "customers": [record(1, 1), record(2, 5), record(3, 6, orders_count="many")],
        "orders": [record(n, n, total_price="5.00") for n in range(1, 8)],
        "products": [record(1, 2, variants=variants(501)), record(2, 8, variants=variants(502, 503))],
        "inventory_items": [record(501, 2), record(502, 8), record(503, 9), record(504, 9)],
        "orders/6/refunds": [record(61, 6, amount="1.00"), record(62, 1, amount="2.00")],
        "orders/2/refunds": [record(21, 9, amount="1.00")],
        "products/2/variants": [record(1502, 8, price="3.00"), record(1503, 1, price="4.00")],
    }

    class Api:
        def __init__(self):
            self.seen = {}

        def get(self, url, tenant):
            if any(text in url for text in broken):
                return 500, None, "{}"
            self.seen[url] = self.seen.get(url, 0) + 1
            path = re.search(r"/api/[^/]+/(.*)\.json", url)[1]
            asked = {k: v[0] for k, v in urllib.parse.parse_qs(urllib.parse.urlparse(url).query).items()}
            since = asked.get("updated_at_min", "")[:19]
            found = [r for r in data.get(path, []) if r["updated_at"] >= since
                     and ("ids" not in asked or str(r["id"]) in asked["ids"].split(","))]
            page = int(asked.get("page_info", 0))
            body = json.dumps({path.split("/")[-1]: found[3 * page:3 * page + 3]})
            if path == "orders" and self.seen[url] < 3:
                return (429, None, "{}") if self.seen[url] == 1 else (200, None, body[:-5])
            more = f'<{url.split("&page_info")[0]}&page_info={page + 1}>; rel="next"' if len(found) > 3 * page + 3 else None
            return 200, more, body

    return Api


def synced(spark, root, broken=()):
    marks = spark.createDataFrame(
        [(t, table, None, since) for t in (1, 2) for table, since in (
            ("orders", "2025-01-05 00:00:00"), ("products", "2025-01-08 10:00:00"), ("refunds", "2025-01-05 00:00:00"))],
        "users_stores_id long, table_name string, load_type string, since string").selectExpr(
        "users_stores_id", "table_name", "load_type", "cast(since as timestamp) as last_watermark")
    shops = spark.createDataFrame([(1, "a.example"), (2, "b.example")], "users_stores_id long, host string")
    store = TableStore(spark, root, initial_bookmarks=marks)
    rows = live_sync.sync(store, shops, lambda requests: live.fetch(requests, made_up_api(broken))).collect()
    found = sorted((r.users_stores_id, r.table_name, r.id, r.parent_id) for r in rows)
    days = {(r.users_stores_id, r.table_name): r.day for r in store.bookmarks().selectExpr(
        "*", "day(last_watermark) as day").collect()}
    return store, found, days


CHANGED = [("customers", 1, None), ("customers", 2, None), ("inventory_items", 502, None), ("inventory_items", 503, None),
           ("orders", 5, None), ("orders", 6, None), ("orders", 7, None), ("products", 2, None), ("refunds", 61, 6),
           ("variants", 1502, 2), ("variants", 1503, 2)]


def test_changed_records_and_their_children_are_loaded_once(spark, scratch):
    store, found, days = synced(spark, scratch)
    assert found == [(t, *row) for t in (1, 2) for row in CHANGED]
    assert (days[1, "orders"], days[1, "products"], days[2, "customers"], days[1, "inventory_items"]) == (7, 8, 5, 9)
    assert store.read("refunds").count() == 2
    rejected = spark.read.parquet(f"{scratch}/_quarantine/customers_records").collect()
    assert {(r.users_stores_id, r.field, r.value) for r in rejected} == {(t, "orders_count", '"many"') for t in (1, 2)}
    # The next sync asks only for what changed since.
    _, found, _ = synced(spark, scratch)
    assert {row[1:3] for row in found if row[0] == 1} == {
        ("customers", 2), ("orders", 7), ("products", 2), ("variants", 1502), ("inventory_items", 503)}
    assert store.read("orders").count() == 6


def test_a_failed_request_stops_no_other_store_and_is_made_up_for(spark, scratch):
    store, found, days = synced(spark, scratch, ["b.example/admin/api/2024-01/orders/6/refunds"])
    assert found == [(t, *row) for t in (1, 2) for row in CHANGED if (t, row[0]) != (2, "refunds")]
    assert (days[1, "orders"], days[2, "orders"], days[2, "products"]) == (7, 5, 8)
    _, found, days = synced(spark, scratch)
    assert (2, "refunds", 61, 6) in found and days[2, "orders"] == 7
    assert store.read("refunds").count() == 2


def test_a_table_that_cannot_be_loaded_keeps_its_bookmarks(spark, scratch, monkeypatch):
    load = live_sync.page_loads.apply_pages

    def failing(store, pages, resource, commit):
        if resource == "orders":
            raise OSError("made up for the test")
        return load(store, pages, resource, commit)

    monkeypatch.setattr(live_sync.page_loads, "apply_pages", failing)
    _, found, days = synced(spark, scratch)
    assert found == [(t, *row) for t in (1, 2) for row in CHANGED if row[0] not in ("orders", "refunds")]
    assert (days[1, "orders"], days[1, "products"]) == (5, 8)


def test_small_answers_share_batches():
    page = (1, "refunds", "https://made.up/refunds.json", 1, 200, None, '{"refunds": []}', None)
    assert [len(b) for b in live.batches_of(iter([page] * 2500))] == [1000, 1000, 500]
    large = (*page[:6], "x" * 3_000_000, None)
    assert [len(b) for b in live.batches_of(iter([large] * 5))] == [2, 2, 1]
