"""Customer pages: parsing, quarantine and page checks against SQL, and edge cases."""

import json

import pytest
from pyspark.sql import functions as F

from storeline.operators import customers
from storeline.plans import customer_reports, customer_reports_sql
from storeline.sources import pages as page_ops
from tests.compare import assert_same

CASES = [
    ("clean_ids", customer_reports_sql.CLEAN_IDS_SQL),
    ("parse_customers", customer_reports_sql.PARSE_CUSTOMERS_SQL),
    ("customer_record_quarantine", customer_reports_sql.CUSTOMER_RECORD_QUARANTINE_SQL),
    ("page_quality_report", customer_reports_sql.PAGE_QUALITY_REPORT_SQL),
    ("recent_customers", customer_reports_sql.RECENT_CUSTOMERS_SQL),
    ("customer_orders_reconcile", customer_reports_sql.CUSTOMER_ORDERS_RECONCILE_SQL),
    ("explode_customer_addresses", customer_reports_sql.EXPLODE_CUSTOMER_ADDRESSES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small, name, sql):
    assert_same(getattr(customer_reports, name)(spark, small), small, sql)


URL = "https://shop-a.example/admin/api/2024-01/customers.json?limit=2"
PAGE_SCHEMA = ("page_id long, users_stores_id long, resource string, url string, page_no int, "
               "status int, link string, body string, run_id long, fetched_at timestamp")


def _pages(spark, bodies):
    rows = [(i + 1, 7, "customers", URL, 1, status, None, body, 1, None)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def _records(spark, recs):
    # Made-up customer records for the test.
    return page_ops.page_elements(_pages(spark, [(200, json.dumps({"customers": recs}))]))


def test_ids_are_exact_and_rounded(spark):
    recs = [{"id": None}, {"id": 123.0}, {"id": "9007199254740993"}, {"name": "no id"},
            {"id": "abc"}, {"id": "2.5"}]
    got = {r.position: r.id for r in customers.clean_ids(_records(spark, recs)).collect()}
    assert got == {1: 123, 2: 9007199254740993, 5: 3}


def test_empty_text_rules_and_rounding(spark):
    recs = [{"id": 1, "phone": "", "email": "", "total_spent": "1.005", "note": "",
             "verified_email": True, "orders_count": 3}]
    row = customers.parse_customers(_records(spark, recs)).collect()[0]
    assert row.phone is None and row.email == "" and row.note is None
    assert str(row.total_spent) == "1.01" and row.orders_count == 3


def test_failing_casts_go_to_quarantine_with_first_field(spark):
    recs = [{"id": 1, "total_spent": "n/a", "orders_count": "3.0"},
            {"id": 2, "verified_email": "true"},
            {"id": 3, "created_at": "2024-01-01T00:00:00+05:30"}]
    q = {r.position: (r.field, r.reason, r.value)
         for r in customers.quarantine(_records(spark, recs)).collect()}
    assert q == {0: ("orders_count", "bad_cast", '"3.0"'),
                 1: ("verified_email", "bad_cast", '"true"')}
    ok = customers.parse_customers(_records(spark, recs)).collect()
    assert [r.customer_id for r in ok] == [3]
    assert str(ok[0].created_at) == "2023-12-31 18:30:00"


def test_page_kinds(spark):
    bodies = [(429, '{"errors":"Too many requests"}'), (200, '{"customers": [{"id": 1'),
              (200, '{"customer": {"id": 1}}'), (200, '{"customers": [{"id": 1}, {"id": 2}]}')]
    kinds = [r.kind for r in page_ops.classify_pages(_pages(spark, bodies))
             .orderBy("page_id").collect()]
    assert kinds == ["throttled", "bad_json", "wrong_key", "good"]
    report = page_ops.page_quality(_pages(spark, bodies)).collect()[0]
    assert (report.pages, report.good, report.records) == (4, 1, 2)


def test_addresses_as_array_or_text_give_same_rows(spark):
    addr = [{"city": "Perth", "country_code": "AU", "zip": "6000", "default": True}]
    recs = [{"id": 1, "addresses": addr}, {"id": 2, "addresses": json.dumps(addr)},
            {"id": 3, "addresses": []}, {"id": 4}]
    typed = customers.parse_records(_records(spark, recs)).where(F.col("fail_field").isNull())
    rows = customers.explode_addresses(typed).orderBy("customer_id").collect()
    assert [(r.customer_id, r.city, r.zip, r.is_default) for r in rows] == [
        (1, "Perth", "6000", True), (2, "Perth", "6000", True)]


def test_next_link_parsing(spark):
    df = spark.createDataFrame([('<a>; rel="previous", <b>; rel="next"',), ('<a>; rel="previous"',),
                                (None,)], "link string")
    assert [r.n for r in df.select(page_ops.next_url("link").alias("n")).collect()] == [
        "b", None, None]
