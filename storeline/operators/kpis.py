"""Store-level KPIs and time series.

Every aggregate is keyed by the tenant and uses Spark's partial (map-side)
aggregation, so a store holding a large share of the orders is pre-reduced in
every task before the shuffle. Distinct counts are grouped on
``(tenant, value)`` first, which spreads a large store across tasks as well.
Tenants without orders get a row of zeros through a join from the tenant
list, never through a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.functions.dates import local_date, preset_windows
from storeline.operators.ranking import rank_within
from storeline.operators.sales import MONEY_SUM

KPI_COLUMNS = ("total_sales", "total_orders", "avg_order_val", "total_customers", "refund_rate")


def refunded_order_keys(refunds: DataFrame) -> DataFrame:
    """Distinct ``(tenant, order id)`` pairs having at least one refund."""
    return refunds.select(TENANT, F.col("order_id").alias("id")).distinct()


def flag_refunded(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add ``refunded`` (boolean): the order has any refund, counted once."""
    keys = refunded_order_keys(refunds).withColumn("refunded", F.lit(True))
    return (orders.join(keys, [TENANT, "id"], "left")
                  .withColumn("refunded", F.coalesce(F.col("refunded"), F.lit(False))))


def _kpi_aggregates() -> list[Column]:
    return [F.sum("total_price").alias("_sales"),
            F.count(F.lit(1)).alias("_orders"),
            F.count_distinct("email").alias("_customers"),
            F.sum(F.col("refunded").cast("long")).alias("_refunded")]


def _kpi_columns() -> list[Column]:
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("long")
    sales = F.coalesce(F.col("_sales"), F.lit(0)).cast(MONEY_SUM)
    refunded = F.coalesce(F.col("_refunded"), F.lit(0)).cast("double")
    return [sales.alias("total_sales"),
            orders.alias("total_orders"),
            F.when(orders == 0, F.lit(0.0)).otherwise(sales.cast("double") / orders)
             .alias("avg_order_val"),
            F.coalesce(F.col("_customers"), F.lit(0)).cast("long").alias("total_customers"),
            F.when(orders == 0, F.lit(0.0)).otherwise(refunded / orders).alias("refund_rate")]


def kpi_summary(window_orders: DataFrame, refunds: DataFrame, tenants: DataFrame) -> DataFrame:
    """Sales, orders, average order value, distinct emails and refund rate per tenant.

    ``tenants`` lists the stores to report (one column ``users_stores_id``);
    stores without orders in the window get zeros.
    """
    flagged = flag_refunded(window_orders.select(TENANT, "id", "total_price", "email"), refunds)
    agg = flagged.groupBy(TENANT).agg(*_kpi_aggregates())
    return (tenants.select(TENANT).join(agg, TENANT, "left")
                   .select(TENANT, *_kpi_columns()))


def kpi_by_preset(orders: DataFrame, refunds: DataFrame, tenants: DataFrame,
                  as_of, zone: str = "UTC") -> DataFrame:
    """The KPIs of every tenant for all sixteen presets of ``as_of`` in one pass.

    Sums, counts and refunded orders are first totalled per (tenant, day),
    and only those day rows are tagged with the presets that contain them.
    Distinct emails need the customer, not the day: each (tenant, email) row
    carries the set of days it ordered on (bounded by the calendar), and
    counts once in every preset that holds one of those days. So no order row
    is copied per preset. Tenant x preset rows without orders get zeros.
    """
    windows = preset_windows(F.lit(as_of).cast("date"))

    def presets_holding(day: Column) -> Column:
        return F.filter(windows, lambda w: (day >= w["start_date"]) & (day <= w["end_date"]))

    flagged = flag_refunded(
        orders.where(F.col("processed_at").isNotNull())
              .select(TENANT, "id", "total_price", "email",
                      local_date("processed_at", zone).alias("_day")), refunds)
    per_day = flagged.groupBy(TENANT, "_day").agg(
        F.sum("total_price").alias("_s"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("refunded").cast("long")).alias("_r"))
    sums = (per_day.select("*", F.explode(presets_holding(F.col("_day"))).alias("w"))
            .groupBy(TENANT, F.col("w.preset").alias("preset"))
            .agg(F.sum("_s").alias("_sales"), F.sum("_n").alias("_orders"),
                 F.sum("_r").alias("_refunded")))
    per_customer = (flagged.where(F.col("email").isNotNull())
                    .groupBy(TENANT, "email").agg(F.collect_set("_day").alias("_days")))
    holding = F.filter(windows, lambda w: F.exists(
        F.col("_days"), lambda d: (d >= w["start_date"]) & (d <= w["end_date"])))
    customers = (per_customer.select(TENANT, F.explode(holding).alias("w"))
                 .groupBy(TENANT, F.col("w.preset").alias("preset"))
                 .agg(F.count(F.lit(1)).alias("_customers")))
    agg = sums.join(customers, [TENANT, "preset"], "left")
    grid = tenants.select(TENANT, F.explode(windows).alias("w")).select(
        TENANT, "w.preset", "w.start_date", "w.end_date")
    return (grid.join(agg, [TENANT, "preset"], "left")
                .select(TENANT, "preset", "start_date", "end_date", *_kpi_columns()))


def active_customers(orders: DataFrame, tenants: DataFrame, from_date: str, to_date: str,
                     spans: Sequence[int] = (7, 30, 60, 90, 365), zone: str = "UTC") -> DataFrame:
    """Distinct emails that ordered in the last N days, for every tenant, day and N of ``spans``.

    A customer who orders counts from that day until N days later, or until the next order takes over.
    So each order day adds one where its stretch starts and takes one away behind its end, and a running
    sum over the days counts the customers: exact, and no order is compared with every day it counts for.
    """
    day = local_date("processed_at", zone)
    days = (orders.where(F.col("email").isNotNull()).select(TENANT, "email", day.alias("day"))
            .where(F.col("day") <= F.lit(to_date).cast("date")).distinct())
    following = F.lead("day").over(Window.partitionBy(TENANT, "email").orderBy("day"))
    stretches = days.withColumn("next", following).select(TENANT, "day", "next", F.explode(
        F.array(*map(F.lit, spans))).alias("span"))
    first = F.greatest("day", F.lit(from_date).cast("date"))
    behind = F.least(F.date_add("day", F.col("span")), "next")
    steps = stretches.withColumns({"first": first, "behind": behind}).where("first < behind").select(
        TENANT, "span", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
                                         F.struct(F.col("behind").alias("day"), F.lit(-1).alias("step")))))
    totals = steps.groupBy(TENANT, "day").agg(*[
        F.sum(F.when(F.col("span") == n, F.col("step"))).alias(f"_{n}") for n in spans])
    grid = tenants.select(TENANT, F.explode(F.sequence(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))).alias("day"))
    so_far = Window.partitionBy(TENANT).orderBy("day")  # one row per day of the calendar
    return grid.join(totals, [TENANT, "day"], "left").select(TENANT, "day", *[
        F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0)).alias(f"active_{n}") for n in spans])


def daily_orders_revenue(window_orders: DataFrame, zone: str = "UTC",
                         day_column: str = "created_at") -> DataFrame:
    """Orders and revenue per tenant and local day of ``day_column``."""
    return (window_orders.groupBy(TENANT, local_date(day_column, zone).alias("day"))
                         .agg(F.count(F.lit(1)).alias("orders"),
                              F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM)
                               .alias("revenue")))


def sales_over_time(window_orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """Total sales per tenant and processed local day; adds up to ``kpi_summary``."""
    return (window_orders.groupBy(TENANT, local_date("processed_at", zone).alias("sales_date"))
                         .agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM)
                              .alias("total_sales")))


def trailing_revenue(window_orders: DataFrame, tenants: DataFrame, now) -> DataFrame:
    """Revenue of orders created at or after ``now`` minus 168 hours, per tenant."""
    cutoff = F.lit(now).cast("timestamp") - F.expr("INTERVAL 168 HOURS")
    recent = (window_orders.where(F.col("created_at") >= cutoff)
                           .groupBy(TENANT).agg(F.sum("total_price").alias("_rev")))
    return (tenants.select(TENANT).join(recent, TENANT, "left")
                   .select(TENANT, F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM)
                           .alias("revenue_7d")))


LTV_KEYS = ("customer_id", "customer_name", "customer_email", "currency")


def customer_ltv(window_orders: DataFrame) -> DataFrame:
    """Orders and spend per identified customer and currency, ranked by spend.

    Orders missing any of the four customer fields are dropped. The rank is
    computed with ``rank_within``, so one very large store does not sort in a
    single task.
    """
    keyed = window_orders.dropna(subset=list(LTV_KEYS))
    agg = keyed.groupBy(TENANT, *LTV_KEYS).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"))
    order = [F.col("total_spent").desc()] + [F.col(k).asc() for k in LTV_KEYS]
    ranked = rank_within(agg, [TENANT], order)
    return ranked.select(TENANT, "rank", *LTV_KEYS, "orders", "total_spent")


def store_sales_ranking(kpis: DataFrame) -> DataFrame:
    """Rank tenants by sales with their share of all tenants' sales.

    The grand total is a scalar subquery over the ranked rows, which are already
    computed, not a join or a single-partition window.
    """
    ranked = rank_within(kpis, [], [F.col("total_sales").desc(), F.col(TENANT).asc()])
    total = ranked.select(F.sum("total_sales").cast("double")).scalar()
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("total_sales").cast("double") / total)
    return ranked.select("rank", TENANT, "total_sales", "total_orders",
                         F.coalesce(share, F.lit(0.0)).alias("share"))


def daily_revenue_local_time(orders: DataFrame, zones: DataFrame, from_date, to_date) -> DataFrame:
    """Orders and sales per tenant and local day, each tenant in its own zone.

    ``zones`` maps ``users_stores_id`` to ``zone`` (NULL means UTC). A literal
    UTC range a day wider than the window on each side reaches the scan; the
    exact per-tenant local date is tested after the join with the zones.
    """
    import datetime as dt
    from storeline.functions.dates import as_date
    lo, hi = as_date(from_date), as_date(to_date)
    coarse = ((F.col("processed_at") >= F.lit(dt.datetime.combine(
        lo - dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
        & (F.col("processed_at") < F.lit(dt.datetime.combine(
            hi + dt.timedelta(days=2), dt.time(), dt.timezone.utc))))
    z = zones.select(TENANT, F.coalesce(F.col("zone"), F.lit("UTC")).alias("zone"))
    dated = (orders.where(coarse).join(z, TENANT, "left")
                   .withColumn("local_date", local_date(
                       "processed_at", F.coalesce(F.col("zone"), F.lit("UTC")))))
    inside = dated.where((F.col("local_date") >= F.lit(lo)) & (F.col("local_date") <= F.lit(hi)))
    return (inside.groupBy(TENANT, "local_date")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.sum("total_price").cast(MONEY_SUM).alias("total_sales")))


def financial_status_mix(window_orders: DataFrame) -> DataFrame:
    """Orders, sales and share of orders per tenant and payment status over the window.

    Shows how much of a store's window revenue is paid, pending, refunded or
    voided. The per-tenant order total is a small aggregate joined back, not
    a window over the tenant's rows.
    """
    per = window_orders.groupBy(TENANT, "financial_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(MONEY_SUM).alias("total_sales"))
    totals = per.groupBy(TENANT).agg(F.sum("orders").alias("_all"))
    return (per.join(totals, TENANT)
               .select(TENANT, "financial_status", "orders", "total_sales",
                       (F.col("orders") / F.col("_all")).cast("double").alias("order_share")))
