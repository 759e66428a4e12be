"""How much there is to deliver: the backlog day by day, and the orders to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import month_label
from marketlens.plans.views import DATE_DIM_SQL, date_dim

# Statuses of orders that are no longer under way, even where no delivery time was recorded.
ENDED = ("delivered", "canceled", "unavailable")


def open_orders_by_day(order_headers: DataFrame) -> DataFrame:
    """Per day of the calendar: orders under way at midnight, and those of them a whole day past their promise.

    Each order adds one on the day it is purchased (or becomes overdue) and takes it away on the day
    it is delivered, so a day is the running sum of all changes up to it, however long orders stay
    open. Orders that ended at an unknown time are left out.
    """
    orders = order_headers.where(
        F.col("order_purchase_timestamp").isNotNull()
        & (F.col("order_delivered_customer_date").isNotNull() | ~F.coalesce(F.col("order_status").isin(*ENDED), F.lit(False)))
    )
    purchased, delivered = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")
    promise = F.to_date("order_estimated_delivery_date")
    # A promise for midnight is a day late when that day ends, any later one on the day after.
    late = F.when(F.col("order_estimated_delivery_date") > promise.cast("timestamp_ntz"), F.date_add(promise, 1)).otherwise(promise)
    overdue = F.when(late.isNotNull(), F.greatest(late, purchased))

    def change(day, opened: int, became_overdue: int):
        return F.struct(day.alias("date"), F.lit(opened).alias("opened"), F.lit(became_overdue).alias("became_overdue"))

    def unless_delivered(start, *changes: int):
        starts = F.when(delivered.isNull() | (delivered > start), change(start, *changes))
        ends = F.when(delivered > start, change(delivered, *(-x for x in changes)))
        return [starts, ends]

    events = F.array_compact(F.array(*unless_delivered(purchased, 1, 0), *unless_delivered(overdue, 0, 1)))
    changes = orders.select(F.inline(events)).groupBy("date").agg(F.sum("opened").alias("opened"), F.sum("became_overdue").alias("became_overdue"))
    # One row per day of the calendar, so the running sums need no partitions.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return date_dim(order_headers).select("date").join(changes, "date", "left").select(
        "date",
        F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("became_overdue").over(so_far), F.lit(0)).alias("overdue_orders"),
    )


OPEN_ORDERS_BY_DAY_SQL = f"""
WITH orders AS (
  SELECT order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered, order_estimated_delivery_date AS promised FROM order_headers
  WHERE order_delivered_customer_date IS NOT NULL OR coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')),
days AS (SELECT date, date + INTERVAL 1 DAY AS day_end FROM ({DATE_DIM_SQL}))
SELECT date, count(bought) AS open_orders, count(*) FILTER (WHERE promised + INTERVAL 24 HOUR <= day_end) AS overdue_orders
FROM days LEFT JOIN orders ON bought < day_end AND (delivered IS NULL OR delivered >= day_end)
GROUP BY date
"""


def order_forecast_by_state(facts: DataFrame, cutoff: str = "2018-06-01", months: int = 3) -> DataFrame:
    """Expected and true orders per customer state for each of the ``months`` from ``cutoff`` on.

    The marketplace's level is the monthly mean of the last three months before ``cutoff``; a state
    gets its share of the last twelve. A single state has too few orders for a level of its own, and
    its share moves slowly. States without an order before ``cutoff`` have no row. Later orders are
    only counted, never used.
    """
    start = F.to_timestamp_ntz(F.lit(cutoff))
    bought = F.col("order_purchase_timestamp")

    def within(first: int, last: int):
        """Purchases from ``first`` up to ``last`` months after the cutoff."""
        return (bought >= F.add_months(start, first).cast("timestamp_ntz")) & (bought < F.add_months(start, last).cast("timestamp_ntz"))

    # One small row per state: totals and shares are taken from these.
    states = facts.where(bought.isNotNull()).groupBy("customer_state").agg(
        F.count_if(bought < start).alias("before"),
        F.count_if(within(-12, 0)).alias("year"),
        F.count_if(within(-3, 0)).alias("quarter"),
        F.array(*(F.struct(month_label(F.add_months(start, m)).alias("order_month"), F.count_if(within(m, m + 1)).alias("orders")) for m in range(months))).alias("ahead"),
    ).where("before > 0")
    every = Window.partitionBy(F.lit(0))
    share = F.col("year") / F.greatest(F.sum("year").over(every), F.lit(1))
    forecast = states.withColumn("predicted_orders", share * F.sum("quarter").over(every) / 3)
    return forecast.select("customer_state", F.inline("ahead"), "predicted_orders")
