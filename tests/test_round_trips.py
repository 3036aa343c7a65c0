"""Round trips for jobs without a SQL statement of their result."""

import json

from pyspark.sql import functions as F

from storeline.plans import customer_reports, dashboard, ingest, reports
from tests.compare import duck, spark_rows


def test_json_export_parses_back_to_current_orders(spark, small, scratch):
    lines = ingest.export_json_records(spark, small, out_path=scratch + "/json")
    orders = reports.current_orders(spark, small)
    parsed = lines.select(F.from_json("line", orders.schema).alias("o")).select("o.*")
    a = sorted(spark_rows(parsed)[1], key=str)
    b = sorted(spark_rows(orders)[1], key=str)
    assert a == b
    written = spark.read.text(scratch + "/json")
    assert written.count() == orders.count()


def test_unwrapped_records_equal_the_page_elements(spark, small):
    got = {(r.page_id, r.position): json.loads(r.record)
           for r in customer_reports.unwrap_pages(spark, small).collect()}
    _, rows = duck(small, """
        SELECT page_id, CAST(i - 1 AS INTEGER) AS position,
               CAST(json_extract(body, '$.customers[' || (i - 1) || ']') AS VARCHAR) AS rec
        FROM customer_pages,
             range(1, CAST(coalesce(json_array_length(json_extract(body, '$.customers')), 0)
                          AS BIGINT) + 1) r(i)
        WHERE status = 200 AND json_valid(body)
          AND json_type(json_extract(body, '$.customers')) = 'ARRAY'""")
    want = {(p, i): json.loads(rec) for p, i, rec in rows}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == value, key


def test_dashboard_snapshot_agrees_with_the_reports(spark, small, scratch):
    snap = dashboard.analytics_page_snapshot(spark, small, out_path=scratch + "/snap").where(
        F.col("preset") == "Last 365 days")
    kpi = {r.users_stores_id: (str(r.total_sales), r.total_orders, r.total_customers)
           for r in reports.kpi_summary(spark, small).collect()}
    top = {}
    for r in reports.top_products(spark, small).collect():
        top.setdefault(r.users_stores_id, []).append((r.rank, r.product_id, str(r.revenue)))
    daily = {}
    for r in reports.daily_orders_revenue(spark, small).collect():
        daily.setdefault(r.users_stores_id, []).append((str(r.day), r.orders, str(r.revenue)))
    for r in snap.collect():
        t = r.users_stores_id
        assert (str(r.total_sales), r.total_orders, r.total_customers) == kpi[t]
        assert [(p.rank, p.product_id, str(p.revenue)) for p in (r.top_products or [])] == \
            sorted(top.get(t, []))
        assert [(str(d.day), d.orders, str(d.revenue)) for d in (r.daily or [])] == \
            sorted(daily.get(t, []))
