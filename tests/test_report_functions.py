"""Reports called as table functions in SQL equal the reports themselves."""

from storeline.plans import audit_reports, report_functions, reports
from storeline.plans.sql import run_sql
from tests.compare import spark_rows

WINDOWS = """
WITH asked AS (
  SELECT users_stores_id, date_sub(DATE'2025-06-24', back) AS from_date, date_add(date_sub(DATE'2025-06-24', back), days) AS to_date
  FROM users_stores_mapping, (SELECT explode(sequence(0, 400, 25)) AS back), (SELECT explode(array(-2, 0, 6, 90)) AS days))
"""


def _rows(df):
    return sorted(spark_rows(df)[1], key=str)


def test_kpis_and_counts_equal_the_reports(spark, small):
    got = run_sql(spark, small, """
        SELECT u.users_stores_id, k.* FROM users_stores_mapping u,
               LATERAL store_kpis(u.users_stores_id, CAST(:start AS DATE), CAST(:end AS DATE)) k""",
                  {"start": "2024-06-25", "end": "2025-06-24"})
    assert _rows(got) == _rows(reports.kpi_summary(spark, small))
    got = run_sql(spark, small, "SELECT u.users_stores_id, c.* FROM users_stores_mapping u, LATERAL store_counts(u.users_stores_id) c")
    assert _rows(got) == _rows(audit_reports.table_counts(spark, small))


def test_overlapping_windows_of_each_row(spark, small):
    got = run_sql(spark, small, WINDOWS + """
        SELECT a.*, k.total_orders, k.total_sales, k.total_customers
        FROM asked a, LATERAL store_kpis(a.users_stores_id, a.from_date, a.to_date) k""")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "report_orders" not in plan and "sales_date" in plan
    want = run_sql(spark, small, WINDOWS + """
        SELECT a.*, count(o.id), CAST(coalesce(sum(o.total_price), 0) AS DECIMAL(38,2)), count(DISTINCT o.email)
        FROM asked a LEFT JOIN report_orders o ON o.users_stores_id = a.users_stores_id AND o.sales_date BETWEEN a.from_date AND a.to_date
        GROUP BY ALL""")
    assert _rows(got) == _rows(want)


def test_series_and_stores_of_a_user(spark, small):
    user = audit_reports.user_stores(spark, small).first().user_id
    got = run_sql(spark, small, f"""
        SELECT s.users_stores_id, d.sales_date, d.total_sales
        FROM stores_of_user({user}) s, LATERAL store_sales(s.users_stores_id, DATE'2024-06-25', DATE'2025-06-24') d""")
    mine = audit_reports.user_stores(spark, small, user_id=user).select("users_stores_id")
    assert _rows(got) == _rows(reports.sales_over_time(spark, small).join(mine, "users_stores_id", "left_semi"))
    assert report_functions.report_functions(spark, small).where("total_orders > all_orders or total_orders = 0").isEmpty()
