"""Loads: the one-job replay of many runs equals applying the runs one at a time."""

import contextlib
import io
import pathlib
import re

import pytest
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators import sinks
from storeline.plans import customer_reports, ingest, loads
from storeline.plans.loads import SPECS, TableStore
from tests.compare import spark_rows


def _stepwise(spark, folder, table, last_run, root):
    """Apply runs 1..last_run one by one through the stored table."""
    spec = SPECS[table]
    store = TableStore(spark, root)
    if table == "customers":
        rows, failed, times = ingest.customer_rows(spark, folder)
        kw = {"failed_batches": failed, "load_times": times}
    else:
        rows, kw = ingest.feed_rows(spark, folder, spec), {}
    first = 1
    for run in range(first, last_run + 1):
        full = [run] if (run == first and spec.uses_bookmark) else []
        store.load(spec, rows.where(F.col("run_id") == run), full_runs=full, **kw)
    return store.read(table).select(*spec.columns)


@pytest.mark.parametrize("table", ["orders", "products", "variants", "inventory_items",
                                   "refunds", "customers"])
def test_replay_equals_run_by_run(spark, small, scratch, table):
    last = 6
    if table == "refunds":
        one_job = ingest.load_entity(spark, small, table, 1, last, False,
                                     store_root=scratch + "/a")
    else:
        one_job = ingest.load_entity(spark, small, table, 1, last, True,
                                     store_root=scratch + "/a")
    steps = _stepwise(spark, small, table, last, scratch + "/b")
    a = sorted(spark_rows(one_job)[1], key=str)
    b = sorted(spark_rows(steps)[1], key=str)
    assert len(a) > 0
    assert a == b


def test_replaying_a_run_changes_nothing(spark, small, scratch):
    spec = SPECS["orders"]
    store = TableStore(spark, scratch)
    rows = ingest.feed_rows(spark, small, spec)
    store.load(spec, rows.where(F.col("run_id") == 1), full_runs=[1])
    store.load(spec, rows.where(F.col("run_id") == 2))
    before = sorted(spark_rows(store.read("orders"))[1], key=str)
    store.load(spec, rows.where(F.col("run_id") == 2))
    after = sorted(spark_rows(store.read("orders"))[1], key=str)
    assert before == after
    # Replaying the Full run 1 together with run 2 (as a replayed micro-batch
    # would) changes nothing either, and does not revert run 2.
    store.load(spec, rows.where(F.col("run_id") <= 2), full_runs=[1])
    again = sorted(spark_rows(store.read("orders"))[1], key=str)
    assert again == before


@pytest.mark.parametrize("table", ["orders", "customers"])
def test_replaying_older_runs_loses_nothing_later(spark, small, scratch, table):
    """Runs 1-6, then 1-3 again, then 4-6 give the table of one replay."""
    want = sorted(spark_rows(ingest.load_entity(spark, small, table, 1, 6, store_root=scratch + "/one"))[1], key=str)
    ingest.load_entity(spark, small, table, 1, 6, store_root=scratch + "/two")
    ingest.load_entity(spark, small, table, 1, 3, store_root=scratch + "/two")
    got = ingest.load_entity(spark, small, table, 4, 6, full_first=False, store_root=scratch + "/two")
    assert sorted(spark_rows(got)[1], key=str) == want


def test_a_load_rewrites_only_the_buckets_it_reaches(spark, small, scratch):
    spec = SPECS["orders"]
    rows = ingest.feed_rows(spark, small, spec)
    plain, store = TableStore(spark, scratch + "/plain"), TableStore(spark, scratch + "/buckets", buckets=8)
    same = lambda: sorted(spark_rows(plain.read("orders"))[1], key=str) == sorted(spark_rows(store.read("orders"))[1], key=str)
    files = lambda: {str(p.relative_to(store.path("orders"))): p.stat().st_mtime_ns
                     for p in pathlib.Path(store.path("orders")).rglob("*.parquet")}
    for target in (plain, store):
        target.load(spec, rows.where("run_id = 1"), full_runs=[1])
    assert same()
    tenant = rows.where("run_id = 1").groupBy(TENANT).count().orderBy(F.desc("count")).first()[0]
    one = rows.where(f"run_id = 1 and {TENANT} = {tenant}").orderBy(F.desc("updated_at"), "id").limit(1).withColumns(
        {"run_id": F.lit(2).cast("long"), "order_name": F.lit("changed")}).checkpoint()
    before = files()
    store = TableStore(spark, scratch + "/buckets")  # the layout is that of the stored table
    for target in (plain, store):
        target.load(spec, one)
    after = files()
    assert same() and store.read("orders").where("order_name = 'changed'").count() == 1
    changed = {name.rsplit("/", 1)[0] for name in before.keys() ^ after.keys()}
    assert len(changed) == 1 and changed.pop().startswith(f"{TENANT}={tenant}/") and len(before) > 10
    # A Full run with one order leaves nothing in the tenant's other buckets.
    for target in (plain, store):
        target.load(spec, one.withColumn("run_id", F.lit(3).cast("long")), full_runs=[3])
    assert same() and store.read("orders").where(F.col(TENANT) == tenant).count() == 1


def test_a_load_moves_whole_records_once(spark, small, scratch):
    """However large tables are, choosing versions and keeping stored rows share one shuffle of line items."""
    spec, store = SPECS["orders"], TableStore(spark, scratch)
    rows = ingest.feed_rows(spark, small, spec)
    store.load(spec, rows.where("run_id = 1"), full_runs=[1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = loads.apply_runs(spec, rows.where("run_id > 1"), state=store.read("orders"))
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            result.table.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan.getvalue(), re.M)
    assert len([s for s in shuffles if "line_items" in s]) == 1


@pytest.mark.parametrize("buckets", [1, 3])
def test_large_tenants_are_loaded_in_parts(spark, small, scratch, monkeypatch, buckets):
    want = sorted(spark_rows(ingest.load_entity(spark, small, "orders", 1, 4, store_root=scratch + "/whole"))[1], key=str)
    monkeypatch.setattr(loads, "PART_ROWS", 10)
    spec, store = SPECS["orders"], TableStore(spark, scratch + "/parts", buckets=buckets)
    rows = ingest.feed_rows(spark, small, spec)
    store.load(spec, rows.where("run_id <= 2"), full_runs=[1])
    store.load(spec, rows.where("run_id in (3, 4)"))
    assert sorted(spark_rows(store.read("orders").select(*spec.columns))[1], key=str) == want


def test_full_load_keeps_first_arrival_and_other_tenants(spark, scratch):
    spec = SPECS["orders"]
    cols = {c: None for c in spec.columns}

    def row(tenant, oid, run, page, pos, name):
        r = dict(cols, users_stores_id=tenant, id=oid, order_name=name,
                 updated_at=None, run_id=run, page_no=page, position=pos, fetched_at=None)
        return r

    base = ingest.feed_rows(spark, _folder(), spec).limit(0)
    data = [row(1, 10, 1, 1, 0, "first"), row(1, 10, 1, 2, 0, "second"),
            row(2, 20, 1, 1, 0, "other")]
    df = spark.createDataFrame(data, base.schema)
    store = TableStore(spark, scratch)
    store.load(spec, df, full_runs=[1])
    store.load(spec, df.where("users_stores_id = 1 and order_name = 'second'")
               .withColumn("run_id", F.lit(2).cast("long")), full_runs=[2])
    got = {(r.users_stores_id, r.id): r.order_name for r in store.read("orders").collect()}
    assert got == {(1, 10): "second", (2, 20): "other"}


def _folder():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_customer_full_load_rules(spark, scratch):
    import datetime as dt
    import json as _json

    from storeline.operators import customers as cust
    from storeline.sources import pages as page_ops

    url = "https://s.example/admin/api/2024-01/customers.json?limit=5"

    def page(pid, tenant, recs, minute):
        # Made-up customer pages for the test.
        return (pid, tenant, "customers", url, 1, 200, None, _json.dumps({"customers": recs}), 1,
                dt.datetime(2024, 1, 31, 2, minute))

    pages = spark.createDataFrame([
        page(1, 1, [{"id": 10, "first_name": "First", "updated_at": "2024-01-02T00:00:00Z",
                     "phone": ""},
                    {"id": 11, "first_name": "Only", "updated_at": "2024-01-05T00:00:00Z"}], 0),
        page(2, 1, [{"id": 10, "first_name": "Second", "updated_at": "2024-01-09T00:00:00Z"}], 1),
        page(3, 2, [{"id": 20, "total_spent": "n/a"}, {"id": 21}], 2),
    ], "page_id long, users_stores_id long, resource string, url string, page_no int, "
       "status int, link string, body string, run_id long, fetched_at timestamp")
    recs = page_ops.page_elements(pages, ("fetched_at",))
    typed = cust.parse_records(recs)
    ok = typed.where(F.col("fail_field").isNull())
    failed = typed.where(F.col("fail_reason") == "bad_cast").select("users_stores_id", "run_id")
    times = pages.groupBy("users_stores_id", "run_id").agg(F.max("fetched_at").alias("load_time"))
    store = TableStore(spark, scratch)
    store.load(SPECS["customers"], ok, full_runs=[1], failed_batches=failed, load_times=times)
    got = {(r.users_stores_id, r.customer_id): (r.first_name, r.phone)
           for r in store.read("customers").collect()}
    assert got == {(1, 10): ("First", None), (1, 11): ("Only", None)}
    marks = {(r.users_stores_id, r.table_name): (r.load_type, r.last_watermark)
             for r in store.bookmarks().collect()}
    assert marks == {(1, "customers"): ("Full", dt.datetime(2024, 1, 9))}


def test_failed_data_write_leaves_bookmarks_unchanged(spark, small, scratch):
    spec = SPECS["orders"]
    store = TableStore(spark, scratch)
    rows = ingest.feed_rows(spark, small, spec)
    store.load(spec, rows.where(F.col("run_id") == 1), full_runs=[1])
    before_marks = sorted(spark_rows(store.bookmarks())[1], key=str)
    before_table = sorted(spark_rows(store.read("orders"))[1], key=str)
    # Order names such as '#1001' fail this cast row by row while the write
    # job runs (ANSI mode).
    broken = rows.where(F.col("run_id") == 2).withColumn(
        "order_name", F.col("order_name").cast("int").cast("string"))
    with pytest.raises(Exception):
        store.load(spec, broken)
    assert sorted(spark_rows(store.bookmarks())[1], key=str) == before_marks
    assert sorted(spark_rows(store.read("orders"))[1], key=str) == before_table


def test_a_full_reload_replaces_its_tenants(spark, small, scratch):
    spec = SPECS["orders"]
    store = TableStore(spark, scratch + "/a")
    rows = ingest.feed_rows(spark, small, spec)
    store.load(spec, rows.where("run_id <= 5"), full_runs=[1])
    reload = rows.where("run_id = 3").persist()
    others = store.read("orders").join(reload.select(TENANT), TENANT, "left_anti")
    fresh = TableStore(spark, scratch + "/b")
    fresh.load(spec, reload, full_runs=[3])
    want = sorted(spark_rows(others.unionByName(fresh.read("orders")).select(*spec.columns))[1], key=str)
    store.load(spec, reload, full_runs=[3])
    assert sorted(spark_rows(store.read("orders").select(*spec.columns))[1], key=str) == want


def test_a_failing_table_does_not_stop_the_sync(spark, small, scratch, monkeypatch):
    plain = ingest.feed_rows

    def broken_orders(spark, folder, spec):
        rows = plain(spark, folder, spec)
        # Order names such as '#1001' fail this cast while the write job runs.
        return rows if spec.table != "orders" else rows.withColumn(
            "order_name", F.col("order_name").cast("int").cast("string"))

    monkeypatch.setattr(ingest, "feed_rows", broken_orders)
    got = ingest.sync_stores(spark, small, store_root=scratch)
    seen = {t: {r.status for r in got.where(F.col("table_name") == t).collect()} for t in SPECS}
    assert seen["orders"] == {"error"} and seen["refunds"] == {"skipped"}
    assert seen["products"] == seen["variants"] == seen["inventory_items"] == {"ok"}
    store = TableStore(spark, scratch)
    assert store.read("orders") is None and store.read("refunds") is None
    assert store.read("products").count() > 0
    first = spark.read.parquet(small + "/sync_bookmarks.parquet").where("table_name = 'orders'")
    marks = store.bookmarks().where("table_name = 'orders'").select(*first.columns)
    assert sorted(spark_rows(marks)[1], key=str) == sorted(spark_rows(first)[1], key=str)
    with pytest.raises(Exception):
        ingest.advance_bookmarks(spark, small, store_root=scratch + "/b")
    assert TableStore(spark, scratch + "/b").bookmarks() is None


def test_rejected_records_are_stored_once(spark, small, scratch):
    want = customer_reports.customer_record_quarantine(spark, small, scratch + "/all")
    rows = sorted(spark_rows(want)[1], key=str)
    assert rows
    for _ in range(2):
        ingest.customers_incremental_load(spark, small, store_root=scratch + "/store")
    path = scratch + "/store/_quarantine/customer_records"
    assert sorted(spark_rows(sinks.read_quarantine(spark, path, want))[1], key=str) == rows
    report = customer_reports.page_quality_report(spark, small, scratch + "/pages")
    bad = report.agg(F.sum(F.col("pages") - F.col("good"))).first()[0]
    assert spark.read.parquet(scratch + "/pages").count() == bad > 0
    customer_reports.clean_ids(spark, small, scratch + "/ids")
    ids = sinks.read_quarantine(spark, scratch + "/ids", want)
    assert ids.count() == want.where("reason = 'not_numeric'").count()
