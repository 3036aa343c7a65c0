"""Monthly views of all stored orders: customer cohorts and net sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline import TENANT
from storeline.operators.sales import MONEY_SUM


def month_of(time: str) -> Column:
    """The first day of the UTC month of a timestamp column."""
    return F.trunc(F.col(time).cast("date"), "month")


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM).alias(column)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Orders and spending of each month's new customers, by months since their first order.

    Orders without a customer or a processing time are left out. Orders are
    summed per customer and month before a customer's first month is looked
    up, so that a customer with very many orders is a few rows by then.
    """
    monthly = (orders.where("customer_id is not null and processed_at is not null")
               .groupBy(TENANT, "customer_id", month_of("processed_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")))
    first = F.min("month").over(Window.partitionBy(TENANT, "customer_id"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy(TENANT, "cohort_month", (months("month") - months("cohort_month")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), _total("revenue")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(
        Window.partitionBy(TENANT, "cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        TENANT, "cohort_month", "months_later", "cohort_size", "active_customers", "orders", "revenue",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def monthly_net_sales(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Gross sales, refunds and what remains per tenant, month and currency.

    A refund counts in its own month, with the currency of its order (NULL if
    the order isn't stored). Refunds are summed per order and month first, so
    one join brings each order and its refunds together.
    """
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast(MONEY_SUM)

    def entry(month: Column, *values: Column) -> Column:
        names = ("orders", "gross_sales", "refunds", "refunded")
        return F.struct(month.alias("month"), *(v.alias(n) for v, n in zip(values, names)))

    per_order = (refunds.groupBy(TENANT, "order_id", month_of("created_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), _total("amount"))
                 .groupBy(TENANT, F.col("order_id").alias("id"))
                 .agg(F.collect_list(entry(F.col("month"), none, no_money, F.col("n"), F.col("amount"))).alias("back")))
    price = F.coalesce("total_price", F.lit(0)).cast(MONEY_SUM)
    sold = orders.select(TENANT, "id", "currency", F.array(
        entry(month_of("processed_at"), F.lit(1).cast("long"), price, none, no_money)).alias("sold"))
    entries = F.concat(F.coalesce("sold", F.array()), F.coalesce("back", F.array()))
    totals = (sold.join(per_order, [TENANT, "id"], "full_outer")
              .select(TENANT, "currency", F.explode(entries).alias("e"))
              .groupBy(TENANT, F.col("e.month").alias("month"), "currency")
              .agg(F.sum("e.orders").alias("orders"), F.sum("e.gross_sales").cast(MONEY_SUM).alias("gross_sales"),
                   F.sum("e.refunds").alias("refunds"), F.sum("e.refunded").cast(MONEY_SUM).alias("refunded")))
    return totals.withColumn("net_sales", (F.col("gross_sales") - F.col("refunded")).cast(MONEY_SUM))


def sales_restatements(order_versions: DataFrame) -> DataFrame:
    """What each run changed in the monthly sales reported before it, split into new orders and corrections.

    An order enters the month of its newest version and leaves the month it was in before. Only these
    movements are summed, so an order that doesn't change in a run costs nothing there.
    """
    version = F.struct("updated_at", "run_id", "page_no", "position", "processed_at", "total_price")
    runs = Window.partitionBy(TENANT, "id").orderBy("run_id")
    states = (order_versions.groupBy(TENANT, "id", "run_id").agg(F.max(version).alias("batch"))
              .withColumn("now", F.max("batch").over(runs.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("before", F.lag("now").over(runs)))

    def movement(state: str, sign: int) -> Column:
        price = (sign * F.coalesce(F.col(f"{state}.total_price"), F.lit(0))).cast(MONEY_SUM)
        fresh = F.when(F.col("before").isNull(), price).otherwise(F.lit(0)).cast(MONEY_SUM)
        return F.struct(month_of(f"{state}.processed_at").alias("month"), F.lit(sign).cast("long").alias("orders"),
                        price.alias("sales"), fresh.alias("new_sales"))

    moved = (states.where("before is null or now.run_id > before.run_id")
             .select(TENANT, "run_id", F.explode(F.array(movement("now", 1), movement("before", -1))).alias("m"))
             .where("m.month is not null").groupBy(TENANT, "run_id", F.col("m.month").alias("month"))
             .agg(*[F.sum(f"m.{name}").alias(name) for name in ("orders", "sales", "new_sales")]))
    so_far = Window.partitionBy(TENANT, "month").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return (moved.withColumns({"_orders": F.sum("orders").over(so_far), "_sales": F.sum("sales").over(so_far)})
            .where("orders != 0 or sales != 0")
            .select(TENANT, "run_id", "month", F.col("_orders").alias("orders"),
                    F.col("_sales").cast(MONEY_SUM).alias("total_sales"),
                    F.col("new_sales").cast(MONEY_SUM).alias("new_sales"),
                    (F.col("sales") - F.col("new_sales")).cast(MONEY_SUM).alias("restated_sales")))
