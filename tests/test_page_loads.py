"""Loads of recorded pages against a plain run-by-run model, and records that fail their types."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from storeline.operators.records import ORDER, typed_records
from storeline.plans import page_loads
from storeline.plans.loads import TableStore


def instant(text):
    return text and dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)


def amount(text):
    return None if text is None else Decimal(str(text)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def number(value):
    return None if value is None else int(Decimal(str(value)).quantize(Decimal(1), ROUND_HALF_UP))


def model(spark, folder, resource, convert, starts=None):
    """Apply the runs one by one to a dictionary. With ``starts``, bookmarks are the starts of runs."""
    stored, marks, runs = {}, {}, {}
    pages = spark.read.parquet(f"{folder}/resource_pages.parquet").where(f"resource = '{resource}' and status = 200")
    for page in pages.collect():
        try:
            found = json.loads(page.body, parse_float=Decimal)[resource]
        except (ValueError, KeyError):
            continue
        for position, record in enumerate(found if isinstance(found, list) else []):
            try:
                row = convert(record, page.url)
                if row["id"] is not None:
                    rank = (instant(record["updated_at"]), page.fetched_at, page.page_id, position)
                    runs.setdefault((page.run_id, page.users_stores_id), []).append((rank, row))
            except (InvalidOperation, ValueError):
                pass
    for (run, tenant), rows in sorted(runs.items()):
        kept = [r for r in rows if tenant not in marks or r[0][0] >= marks[tenant]]
        for _, row in sorted(kept, key=lambda r: r[0]):
            stored[tenant, row["id"]] = row
        if kept:
            marks[tenant] = starts[run, tenant] if starts else max(r[0][0] for r in kept)
    return stored


def test_order_pages_equal_the_run_by_run_model(spark, small, scratch):
    def convert(r, url):
        lines = r.get("line_items")
        lines = json.loads(lines) if isinstance(lines, str) else lines
        for line in lines or []:
            number(line.get("quantity")), amount(line.get("price")), number(line.get("product_id"))
        return {"id": number(r.get("id")), "total": amount(r.get("total_price")), "at": instant(r.get("processed_at")),
                "customer": number((r.get("customer") or {}).get("id")), "lines": None if lines is None else len(lines)}

    want = model(spark, small, "orders", convert)
    rows = page_loads.order_pages_load(spark, small, scratch).selectExpr(
        "*", "unix_micros(processed_at) as micros").collect()
    got = {(r.users_stores_id, r.id): (r.total_price, r.micros, r.customer_id, r.line_items and len(r.line_items))
           for r in rows}
    assert len(rows) == len(got) == len(want) > 0
    assert got == {k: (r["total"], r["at"] and int(r["at"].timestamp() * 1_000_000), r["customer"], r["lines"])
                   for k, r in want.items()}
    # Loading the same pages again changes nothing.
    again = page_loads.order_pages_load(spark, small, scratch)
    assert again.count() == len(rows)
    assert spark.read.parquet(scratch + "/_quarantine/orders_pages").where("reason = 'good'").isEmpty()


def test_catalogue_pages_equal_the_run_by_run_model(spark, small, scratch):
    def variant(r, url):
        return {"id": number(r.get("id")), "price": amount(r.get("price")), "item": number(r.get("inventory_item_id")),
                "product": int(re.search(r"/products/(\d+)/", url)[1])}

    def item(r, url):
        return {"id": number(r.get("id")), "cost": amount(r.get("cost"))}

    want, items = model(spark, small, "variants", variant), model(spark, small, "inventory_items", item)
    rows = page_loads.catalog_pages_load(spark, small, scratch).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        one = want[r.users_stores_id, r.variant_id]
        cost = items.get((r.users_stores_id, one["item"]), {}).get("cost")
        assert (r.product_id, r.price, r.inventory_item_id, r.cost) == (one["product"], one["price"], one["item"], cost)


def refund(r, url):
    return {"id": number(r.get("id")), "order": int(re.search(r"/orders/(\d+)/", url)[1]), "amount": amount(r.get("amount")),
            "note": r.get("note")}


def run_starts(spark, folder):
    pages = spark.read.parquet(f"{folder}/resource_pages.parquet").groupBy("run_id", "users_stores_id")
    return {(r.run_id, r.users_stores_id): r.start.astimezone(dt.timezone.utc)
            for r in pages.agg(F.min("fetched_at").alias("start")).collect()}


def test_refund_pages_equal_the_run_by_run_model(spark, medium, scratch):
    want = model(spark, medium, "refunds", refund, run_starts(spark, medium))
    everything = model(spark, medium, "refunds", refund, dict.fromkeys(run_starts(spark, medium), instant("1990-01-01T00:00:00Z")))
    got = {(r.users_stores_id, r.id): (r.order_id, r.amount, r.note) for r in page_loads.refund_pages_load(spark, medium, scratch).collect()}
    assert got == {k: (r["order"], r["amount"], r["note"]) for k, r in want.items()}
    assert 0 < len(want) < len(everything)  # refunds that changed before the bookmark and came after it are not stored
    # One run at a time gives the same table and bookmarks, and a replay changes neither.
    pages = spark.read.parquet(f"{medium}/resource_pages.parquet")
    steps = TableStore(spark, scratch + "/steps")
    for run in sorted({run for run, _ in run_starts(spark, medium)}):
        stepped = page_loads.load_pages(steps, pages.where(F.col("run_id") == run), "refunds")
    assert {(r.users_stores_id, r.id): (r.order_id, r.amount, r.note) for r in stepped.collect()} == got
    marks = lambda store: sorted((r.users_stores_id, r.last_watermark) for r in store.bookmarks().collect())
    before = marks(TableStore(spark, scratch))
    assert before == marks(steps)
    assert page_loads.refund_pages_load(spark, medium, scratch).count() == len(got) and marks(TableStore(spark, scratch)) == before


def test_dashboard_from_pages_reads_stored_tables_and_outlives_a_failed_one(spark, small, scratch, monkeypatch):
    rows = page_loads.pages_to_dashboard(spark, small, store_root=scratch).collect()
    store = TableStore(spark, scratch)
    orders = [o for o in store.read("orders").withColumn("day", F.to_date("processed_at")).collect()
              if o.day and dt.date(2025, 3, 27) <= o.day <= dt.date(2025, 6, 24)]
    refunded = {(r.users_stores_id, r.order_id) for r in store.read("refunds").collect()}
    titles = {(p.users_stores_id, p.id): p.title for p in store.read("products").collect()}
    assert len(rows) == spark.read.parquet(f"{small}/user_shops.parquet").count() and any(r.top_product_id for r in rows)
    for r in rows:
        mine = [o for o in orders if o.users_stores_id == r.users_stores_id]
        total = sum((o.total_price for o in mine if o.total_price is not None), Decimal(0))
        assert (r.total_orders, r.total_sales, r.total_customers) == (len(mine), total, len({o.email for o in mine if o.email is not None}))
        assert r.refund_rate == (sum((o.users_stores_id, o.id) in refunded for o in mine) / len(mine) if mine else 0)
        revenue = {}
        for line in (x for o in mine for x in o.line_items or []):
            if (r.users_stores_id, line.product_id) in titles:
                revenue[line.product_id] = revenue.get(line.product_id, Decimal(0)) + (
                    0 if line.quantity is None or line.price is None else line.quantity * line.price)
        best = min(revenue, key=lambda p: (-revenue[p], p), default=None)
        assert (r.top_product_id, r.top_product_title, r.top_product_revenue) == (
            best, titles.get((r.users_stores_id, best)), revenue.get(best))
    load = page_loads.load_pages

    def failing(store, pages, resource):
        if resource == "refunds":
            raise OSError("made up for the test")
        return load(store, pages, resource)

    monkeypatch.setattr(page_loads, "load_pages", failing)
    again = page_loads.pages_to_dashboard(spark, small, store_root=scratch + "/other").collect()
    assert {(r.users_stores_id, r.total_sales, r.top_product_id, r.refund_rate) for r in again} == {
        (r.users_stores_id, r.total_sales, r.top_product_id, 0.0) for r in rows}


def test_records_that_fail_their_types(spark):
    # Made up for this test.
    cases = {
        '{"id": "12.5", "total_price": "1.005", "line_items": "[{\\"id\\": 1, \\"quantity\\": 2}]"}': None,
        '{"name": "no id"}': "id", '{"id": "x1"}': "id", '{"id": 1, "total_price": "free"}': "total_price",
        '{"id": 1, "customer": {"id": "?"}}': "customer", '{"id": 1, "line_items": [{"price": "n/a"}]}': "line_items",
        '{"id": 1, "line_items": {}}': "line_items", '7': "id"}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "json string, want string")
    out = typed_records(rows.selectExpr("json", "want", "parse_json(json) as rec"), ORDER).collect()
    assert {r.json: r.fail_field for r in out} == cases
    good = next(r for r in out if r.want is None)
    assert (good.id, str(good.total_price), good.line_items[0].quantity) == (13, "1.01", 2)
