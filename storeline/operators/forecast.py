"""Expected orders and sales of every store for the days ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT

HALF_LIFE = 90  # days after which a past day counts half


def sales_forecast(tenants: DataFrame, orders: DataFrame, from_date: str | dt.date, days: int = 28,
                   half_life: int = HALF_LIFE) -> DataFrame:
    """One row per tenant and day, for ``from_date`` and the ``days - 1`` days after it.

    A store's level is the weighted mean of its days since its first order, and of at least ``days`` days. The
    first order itself is left out of it: the days are counted from that order on, so it says nothing about how often
    orders come. The week's shape is that of all stores together, as most have too few orders for one of
    their own. Only orders processed before ``from_date`` (UTC) count; stores with none or one get zeros.
    """
    start, fading = F.lit(str(from_date)).cast("date"), 0.5 ** (1 / half_life)
    day = F.to_date("processed_at")
    daily = (orders.where(day < start).groupBy(TENANT, day.alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("sales"))
             .withColumn("age", F.datediff(start, "day")).withColumn("weight", F.pow(F.lit(fading), F.col("age") - 1)))
    history = F.greatest(F.max("age"), F.lit(days))
    weights = (1 - F.pow(F.lit(fading), history)) / (1 - fading)
    weighted = lambda c: F.sum(F.col("weight") * F.col(c))
    repeated = 1 - F.min("weight") / weighted("orders")
    level = daily.groupBy(TENANT).agg(*[(weighted(c) * repeated / weights).alias(c) for c in ("orders", "sales")])
    week = daily.groupBy(F.dayofweek("day").alias("weekday")).agg(weighted("orders").alias("part"))
    shape = week.select("weekday", (7 * F.col("part") / F.sum("part").over(Window.partitionBy())).alias("shape"))
    ahead = tenants.select(TENANT, F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    expected = lambda c: F.greatest(F.coalesce(F.col(c) * F.col("shape"), F.lit(0.0)), F.lit(0.0)).alias(f"expected_{c}")
    return (ahead.withColumn("weekday", F.dayofweek("day")).join(shape, "weekday", "left").join(level, TENANT, "left")
            .select(TENANT, "day", expected("orders"), expected("sales")))
