"""Forecasts against what happened, and against repeating the days before."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storeline.operators.forecast import sales_forecast
from storeline.plans import reports


@pytest.mark.parametrize("size", ["small", "medium"])
def test_forecast_beats_repeating_the_last_four_weeks(spark, request, size):
    folder, start = request.getfixturevalue(size), dt.date(2025, 5, 27)
    before, after, expected = (defaultdict(lambda: [0, 0.0]) for _ in range(3))
    for r in reports.current_orders(spark, folder).withColumn("day", F.to_date("processed_at")).collect():
        age = (start - r.day).days
        for totals in [before] if 0 < age <= 28 else [after] if -28 < age <= 0 else []:
            totals[r.users_stores_id][0] += 1
            totals[r.users_stores_id][1] += float(r.total_price or 0)
    rows = reports.sales_forecast(spark, folder).collect()
    for r in rows:
        expected[r.users_stores_id][0] += r.expected_orders
        expected[r.users_stores_id][1] += r.expected_sales
    tenants = {r.users_stores_id for r in spark.read.parquet(f"{folder}/user_shops.parquet").collect()}
    days = {start + dt.timedelta(n) for n in range(28)}
    assert {(r.users_stores_id, r.day) for r in rows} == {(t, d) for t in tenants for d in days} and len(rows) == 28 * len(tenants)
    for value in (0, 1):
        error = lambda of: sum(abs(of[t][value] - after[t][value]) for t in tenants)
        assert error(expected) <= error(before)


def test_forecast_of_few_orders(spark):
    # Made up for this test: a steady store, one that opened yesterday, one without orders, and orders of the future.
    times = [(1, f"2025-01-{d:02} 12:00:00", 10) for d in range(1, 29)] + [(2, "2025-01-28 23:59:59", None),
                                                                           (3, "2025-01-29 00:00:00", 99), (1, None, 5)]
    orders = spark.createDataFrame(times, "users_stores_id long, at string, total_price int").selectExpr(
        "users_stores_id", "cast(at as timestamp) as processed_at", "cast(total_price as decimal(18,2)) as total_price")
    tenants = spark.createDataFrame([(1,), (2,), (3,)], "users_stores_id long")
    rows = sales_forecast(tenants, orders, "2025-01-29").collect()
    totals = {t: (round(sum(r.expected_orders for r in rows if r.users_stores_id == t), 6),
                  round(sum(r.expected_sales for r in rows if r.users_stores_id == t), 6)) for t in (1, 2, 3)}
    assert 26.9 < totals[1][0] < 28 and totals[1][1] == pytest.approx(10 * totals[1][0])
    assert totals[2] == totals[3] == (0, 0)
    # Nothing that comes later has an influence.
    known = orders.where("processed_at < timestamp'2025-01-29 00:00:00'")
    assert sorted(sales_forecast(tenants, known, "2025-01-29").collect()) == sorted(rows)
