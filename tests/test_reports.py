"""Dashboard reports against the same reports stated in SQL."""

import pytest

from storeline.plans import reports, reports_sql
from tests.compare import assert_same

CASES = [
    ("window_orders", reports_sql.WINDOW_ORDERS_SQL),
    ("explode_line_items", reports_sql.EXPLODE_LINE_ITEMS_SQL),
    ("line_revenue", reports_sql.LINE_REVENUE_SQL),
    ("product_revenue", reports_sql.PRODUCT_REVENUE_SQL),
    ("product_revenue_titled", reports_sql.PRODUCT_REVENUE_TITLED_SQL),
    ("top_products", reports_sql.TOP_PRODUCTS_SQL),
    ("revenue_share", reports_sql.REVENUE_SHARE_SQL),
    ("best_worst_line", reports_sql.BEST_WORST_LINE_SQL),
    ("kpi_summary", reports_sql.KPI_SUMMARY_SQL),
    ("store_sales_ranking", reports_sql.STORE_SALES_RANKING_SQL),
    ("daily_orders_revenue", reports_sql.DAILY_ORDERS_REVENUE_SQL),
    ("sales_over_time", reports_sql.SALES_OVER_TIME_SQL),
    ("trailing_revenue", reports_sql.TRAILING_REVENUE_SQL),
    ("customer_ltv", reports_sql.CUSTOMER_LTV_SQL),
    ("daily_revenue_local_time", reports_sql.DAILY_REVENUE_LOCAL_TIME_SQL),
    ("date_windows", reports_sql.DATE_WINDOWS_SQL),
    ("kpi_all_presets", reports_sql.KPI_ALL_PRESETS_SQL),
    ("financial_status_mix", reports_sql.FINANCIAL_STATUS_MIX_SQL),
    ("bought_together", reports_sql.BOUGHT_TOGETHER_SQL),
    ("customer_cohorts", reports_sql.CUSTOMER_COHORTS_SQL),
    ("monthly_net_sales", reports_sql.MONTHLY_NET_SALES_SQL),
    ("active_customers_trend", reports_sql.ACTIVE_CUSTOMERS_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small, name, sql):
    assert_same(getattr(reports, name)(spark, small), small, sql)


def test_presets_for_a_wednesday_across_a_leap_day(spark, small):
    got = {r.preset: (str(r.start_date), str(r.end_date), r.days)
           for r in reports.date_windows(spark, small, as_of="2024-03-06").collect()}
    assert got["Last 7 days"] == ("2024-02-29", "2024-03-06", 7)
    assert got["Last month"] == ("2024-02-01", "2024-02-29", 29)
    assert got["Last quarter"] == ("2023-10-01", "2023-12-31", 92)
    assert got["Last week"] == ("2024-02-26", "2024-03-03", 7)
    assert got["Last 365 days"] == ("2023-03-08", "2024-03-06", 365)
    assert got["Week to date"] == ("2024-03-04", "2024-03-06", 3)
    assert got["Last year"] == ("2023-01-01", "2023-12-31", 365)
    assert len(got) == 16


def test_sales_over_time_adds_up_to_kpi_total(spark, small):
    from pyspark.sql import functions as F
    daily = reports.sales_over_time(spark, small).groupBy("users_stores_id").agg(
        F.sum("total_sales").alias("s"))
    kpi = reports.kpi_summary(spark, small).where("total_orders > 0")
    diff = kpi.join(daily, "users_stores_id").where(F.col("s") != F.col("total_sales"))
    assert diff.count() == 0


def test_revenue_shares_add_up_to_one(spark, small):
    from pyspark.sql import functions as F
    sums = reports.revenue_share(spark, small).groupBy("users_stores_id").agg(
        F.sum("share").alias("s"), F.sum("revenue").alias("r"))
    bad = sums.where((F.col("r") != 0) & (F.abs(F.col("s") - 1) > 1e-9))
    assert bad.count() == 0


def test_window_edge_in_another_zone(spark):
    from storeline.operators import sales
    df = spark.createDataFrame([(1, 1, "2025-08-31 18:40:00")], "users_stores_id long, id long, t string")
    df = df.selectExpr("users_stores_id", "id", "cast(t as timestamp) as processed_at")
    assert sales.window_orders(df, "2025-09-01", "2025-09-01", "Asia/Kolkata").count() == 1
    assert sales.window_orders(df, "2025-09-01", "2025-09-01", "UTC").count() == 0


def test_stored_orders_prune_partitions_and_push_the_date_range(spark, small, scratch):
    from storeline.plans import ingest
    ingest.orders_incremental_load(spark, small, store_root=scratch)
    path = scratch + "/orders"
    window = reports.orders_in_window(spark, small, tenants=[1007], stored_orders=path)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(users_stores_id" in plan and "1007" in plan
    assert "PushedFilters: [IsNotNull(processed_at), GreaterThanOrEqual(processed_at" in plan
    # The stored table follows the sync's bookmark rules (late versions can be
    # skipped), so compare with the stored rows themselves.
    import datetime as dt
    stored = spark.read.parquet(path).where("users_stores_id = 1007").collect()
    want = sorted(r.id for r in stored if r.processed_at is not None
                  and dt.date(2024, 6, 25) <= r.processed_at.date() <= dt.date(2025, 6, 24))
    assert sorted(r.id for r in window.collect()) == want
