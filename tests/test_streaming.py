"""Streams end equal to the batch results, however the input is split or restarted."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.plans import ingest
from storeline.streaming import totals, totals_sql
from tests.compare import assert_same, spark_rows


def _rows(df):
    return sorted(spark_rows(df)[1], key=str)


def _land(spark, folder, table, landing, pieces):
    """Write ``pieces`` (lists of run ids, a run may be split by page) as separate files."""
    feed = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    for i, (runs, half) in enumerate(pieces):
        part = feed.where(F.col("run_id").isin(runs))
        if half is not None:
            part = part.where((F.col("page_no") % 2) == half)
        part.coalesce(1).write.parquet(f"{landing}/piece={i:03d}")


def test_order_stream_equals_replay(spark, small, scratch):
    streamed = ingest.order_stream_sync(spark, small, store_root=scratch + "/s")
    replayed = ingest.orders_incremental_load(spark, small, store_root=scratch + "/r")
    assert _rows(streamed) == _rows(replayed)


def test_customer_stream_equals_replay(spark, small, scratch):
    streamed = ingest.customer_stream_sync(spark, small, store_root=scratch + "/s")
    replayed = ingest.customers_incremental_load(spark, small, store_root=scratch + "/r")
    assert _rows(streamed) == _rows(replayed)


def test_stream_daily_revenue_matches_sql(spark, small, scratch):
    got = ingest.stream_daily_revenue(spark, small, root=scratch)
    assert_same(got, small, totals_sql.STREAM_DAILY_REVENUE_SQL)


def test_stream_kpi_totals_matches_sql(spark, small, scratch):
    got = ingest.stream_kpi_totals(spark, small, root=scratch)
    assert_same(got, small, totals_sql.STREAM_KPI_TOTALS_SQL)


def test_daily_revenue_in_pieces_with_late_versions(spark, small, scratch):
    landing = scratch + "/landing"
    # Later runs first: older versions then arrive late and must change nothing.
    _land(spark, small, "order_feed", landing, [([5, 6, 7], None), ([1, 2], None),
                                               ([3, 4], None)])
    got = totals.stream_daily_revenue(spark, landing, scratch + "/out",
                                      files_per_batch=1)
    sql = totals_sql.STREAM_DAILY_REVENUE_SQL.replace(
        "FROM order_feed", "FROM order_feed WHERE run_id <= 7")
    assert_same(got, small, sql)


def test_daily_revenue_counts_each_change_once(spark, small, scratch):
    """Stopped between micro-batches, and with the last micro-batch written but processed again."""
    landing, out = scratch + "/landing", scratch + "/out"
    sql = totals_sql.STREAM_DAILY_REVENUE_SQL
    for upto, runs in ((2, [1, 2]), (4, [3, 4])):
        _land(spark, small, "order_feed", f"{landing}/{upto}", [(runs, None)])
        got = totals.stream_daily_revenue(spark, landing, out)
        assert_same(got, small, sql.replace("FROM order_feed", f"FROM order_feed WHERE run_id <= {upto}"))
    changes = spark.createDataFrame([(1007, dt.date(2024, 1, 5), 1, Decimal(5), 1)], totals.DAILY + ", priced long")
    before = _rows(totals.stream_daily_revenue(spark, landing, out))
    tenant = got.select("users_stores_id").first()[0]
    last = spark.read.parquet(out + "/daily_revenue").where(f"users_stores_id = {tenant}").first().batch_id
    totals.add_to_days(spark, out + "/daily_revenue", changes.withColumn("users_stores_id", F.lit(tenant).cast("long")), last)
    assert _rows(totals.stream_daily_revenue(spark, landing, out)) == before
