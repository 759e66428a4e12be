"""Which sellers are to blame for late deliveries: more than chance explains, and for what reason.

Unlike the seller scorecard, these jobs count an order once for each of its sellers, however many
lines it has, and use the fact table's rule: late means at least one whole day after the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.binomial import at_least
from marketlens.functions.expressions import whole_days
from marketlens.plans import sqltext as q
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables


def _is_late() -> Column:
    """The fact table's ``is_late`` as a boolean: NULL until delivery."""
    delay = whole_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return F.when(F.col("order_delivered_customer_date").isNotNull(), F.coalesce(delay > 0, F.lit(False)))


def seller_lateness_outliers(t: Tables, min_orders: int = 10, alpha: float = 0.05) -> DataFrame:
    """Sellers with at least ``min_orders`` orders, judged by a binomial test of their late orders.

    ``p_value`` is the chance of at least so many late orders among the seller's delivered ones at
    the marketplace's late rate. Judging many sellers finds some by chance, so an outlier's
    p-value times the number of judged sellers must not exceed ``alpha``.

    The counts per seller are stored once; the number of judged sellers and the result both
    come from there.
    """
    shared_dir(t.order_headers.sparkSession)
    orders = t.order_headers.select("order_id", _is_late().alias("late"))
    per_seller = (
        t.order_items.select("order_id", "seller_id").distinct().join(orders, "order_id")
        .groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.count("late").alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    )
    judged = per_seller.where(F.col("orders") >= min_orders).join(t.sellers.select("seller_id"), "seller_id", "left_semi").checkpoint()
    sellers = judged.count()
    late, delivered = orders.agg(F.count_if("late"), F.count("late")).first()
    p = at_least(F.col("late_orders"), F.col("delivered_orders"), F.lit(late / delivered if delivered else 0.0))
    counted = judged.select("seller_id", "delivered_orders", "late_orders", p.alias("p_value"))
    return counted.withColumn("is_outlier", F.col("p_value") * sellers <= alpha)


_FACTS_LATE_SQL = (
    "SELECT *, CASE WHEN order_delivered_customer_date IS NOT NULL THEN "
    f"coalesce({q.whole_days('order_delivered_customer_date', 'order_estimated_delivery_date')} > 0, false) END AS late FROM order_headers"
)

SELLER_LATENESS_OUTLIERS_SQL = f"""
WITH facts AS ({_FACTS_LATE_SQL}),
market AS (SELECT count(*) FILTER (WHERE late) / count(late) AS rate FROM facts),
judged AS (
  SELECT seller_id, count(late) AS n, count(*) FILTER (WHERE late) AS k
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) JOIN facts USING (order_id) SEMI JOIN sellers USING (seller_id)
  GROUP BY seller_id HAVING count(*) >= 10),
tested AS (
  SELECT seller_id, n, k, CASE WHEN k = 0 THEN 1.0 ELSE list_sum([
    exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) + j * ln(rate) + (n - j) * ln(1 - rate)) FOR j IN range(k, n + 1)]) END AS p
  FROM judged, market)
SELECT seller_id, n AS delivered_orders, k AS late_orders, p AS p_value, p * (SELECT count(*) FROM judged) <= 0.05 AS is_outlier
FROM tested
"""


def late_delivery_causes(t: Tables) -> DataFrame:
    """Late orders per seller, by whether the seller handed them to the carrier in time.

    The seller's limit in an order is the latest shipping limit among their own lines there. A
    handover exactly at the limit is in time; without handover or limit the cause is unknown.
    """
    late = t.order_headers.where(_is_late()).select("order_id", F.col("order_delivered_carrier_date").alias("handover"))
    own = t.order_items.groupBy("order_id", "seller_id").agg(F.max("shipping_limit_date").alias("limit"))
    known = own.join(late, "order_id").join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    overdue = F.col("handover") > F.col("limit")
    return known.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.count_if(overdue).alias("late_handover"),
        F.count_if(~overdue).alias("timely_handover"),
        F.count_if(overdue.isNull()).alias("unknown_handover"),
    )


LATE_DELIVERY_CAUSES_SQL = f"""
WITH facts AS ({_FACTS_LATE_SQL}),
own AS (SELECT order_id, seller_id, max(shipping_limit_date) AS lim FROM order_items GROUP BY ALL),
timed AS (SELECT seller_id, order_delivered_carrier_date > lim AS overdue FROM own JOIN facts USING (order_id) SEMI JOIN sellers USING (seller_id) WHERE late)
SELECT seller_id, count(*) AS late_orders, count(*) FILTER (WHERE overdue) AS late_handover,
       count(*) FILTER (WHERE NOT overdue) AS timely_handover, count(*) FILTER (WHERE overdue IS NULL) AS unknown_handover
FROM timed GROUP BY seller_id
"""
