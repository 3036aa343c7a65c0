"""Store directory, audits, child fetches, loads and bookmarks against SQL."""

import pytest

from storeline.plans import audit_reports, audit_reports_sql, ingest, ingest_sql, reports, sql
from tests.compare import assert_same

CASES = [
    (reports.current_orders, audit_reports_sql.CURRENT_ORDERS_SQL),
    (reports.current_products, audit_reports_sql.CURRENT_PRODUCTS_SQL),
    (audit_reports.user_stores, audit_reports_sql.USER_STORES_SQL),
    (audit_reports.table_counts, audit_reports_sql.TABLE_COUNTS_SQL),
    (audit_reports.active_stores_page, audit_reports_sql.ACTIVE_STORES_PAGE_SQL),
    (audit_reports.user_store_kpis, audit_reports_sql.USER_STORE_KPIS_SQL),
    (audit_reports.refund_fanout, audit_reports_sql.REFUND_FANOUT_SQL),
    (audit_reports.orphan_line_items, audit_reports_sql.ORPHAN_LINE_ITEMS_SQL),
    (audit_reports.duplicate_keys_report, audit_reports_sql.DUPLICATE_KEYS_REPORT_SQL),
    (audit_reports.sync_run_summary, audit_reports_sql.SYNC_RUN_SUMMARY_SQL),
    (audit_reports.product_variant_inventory_links,
     audit_reports_sql.PRODUCT_VARIANT_INVENTORY_LINKS_SQL),
    (audit_reports.inventory_item_ids, audit_reports_sql.INVENTORY_ITEM_IDS_SQL),
    (audit_reports.inventory_items_by_ids, audit_reports_sql.INVENTORY_ITEMS_BY_IDS_SQL),
    (audit_reports.refunds_of_orders, audit_reports_sql.REFUNDS_OF_ORDERS_SQL),
    (audit_reports.union_batches, audit_reports_sql.UNION_BATCHES_SQL),
    (audit_reports.insert_new_keys, audit_reports_sql.INSERT_NEW_KEYS_SQL),
    (ingest.orders_full_load, ingest_sql.ORDERS_FULL_LOAD_SQL),
    (ingest.orders_incremental_load, ingest_sql.ORDERS_INCREMENTAL_LOAD_SQL),
    (ingest.missed_late_updates, ingest_sql.MISSED_LATE_UPDATES_SQL),
    (ingest.seed_bookmarks, ingest_sql.SEED_BOOKMARKS_SQL),
    (ingest.advance_bookmarks, ingest_sql.ADVANCE_BOOKMARKS_SQL),
    (ingest.reset_bookmarks, ingest_sql.RESET_BOOKMARKS_SQL),
    (ingest.sync_freshness, ingest_sql.SYNC_FRESHNESS_SQL),
    (ingest.sync_stores, ingest_sql.SYNC_STORES_SQL),
    (ingest.products_load, ingest_sql.PRODUCTS_LOAD_SQL),
    (ingest.variants_load, ingest_sql.VARIANTS_LOAD_SQL),
    (ingest.inventory_items_load, ingest_sql.INVENTORY_ITEMS_LOAD_SQL),
    (ingest.refunds_load, ingest_sql.REFUNDS_LOAD_SQL),
    (sql.run_sql, sql.SALES_BY_STORE_CHECK_SQL),
    (audit_reports.variant_price_history, audit_reports_sql.VARIANT_PRICE_HISTORY_SQL),
    (audit_reports.inventory_cost_margin, audit_reports_sql.INVENTORY_COST_MARGIN_SQL),
    (audit_reports.sales_restatements, audit_reports_sql.SALES_RESTATEMENTS_SQL),
    (audit_reports.list_price_deviations, audit_reports_sql.LIST_PRICE_DEVIATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)
