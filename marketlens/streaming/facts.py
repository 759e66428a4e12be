"""Keeping the order fact table and monthly revenue current as source rows stream in.

The sources arrive as independent streams, in any order: a line, payment or review may come long
before or after its order. They are read as one stream, so a single checkpoint covers them all.

* Order facts: one streaming aggregation holds what has arrived for each order (its header, its
  distinct lines and payments, its latest review), each customer, each product and each category
  name. A row that arrives touches only the state of its own key, however long the history, and
  leaves a new version of it. The facts are computed from the current versions when they are read.
* Monthly revenue: each order's state holds its month and the value of its lines. When a row
  arrives, what the order added to its month before leaves with a minus sign and what it adds now
  with a plus, and a month is the sum of those.

Changes go through batch-keyed logs (see :mod:`marketlens.streaming.logs`), so a batch replayed
after a stop leaves no duplicate; the streaming checkpoint records which batches are committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import exact_ratio, month_label
from marketlens.plans.views import order_item_totals, with_measures
from marketlens.streaming.keyed import current_updates, log_sums, log_updates, review_rank, source_stream, start_query, with_history
from marketlens.streaming.logs import BATCH, latest_versions, summed

# Each source with the column whose values own a state.
FACT_SOURCES = {
    "order_headers": "order_id",
    "customers": "customer_id",
    "order_items": "order_id",
    "products": "product_id",
    "product_category_name_translation": "product_category_name",
    "order_payments": "order_id",
    "order_reviews": "order_id",
}
KEYS = ["kind", "key"]

# What the state keeps of a row beside its key: the columns of the facts, and those that decide
# between versions. Orders begin with how far they have come; a later version has more of these dates.
KEPT = {
    "order_headers": ("order_delivered_customer_date", "order_delivered_carrier_date", "order_approved_at",
                      "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"),
    "customers": ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "order_items": ("order_item_id", "product_id", "price", "freight_value"),
    "products": ("product_category_name",),
    "product_category_name_translation": ("product_category_name_english",),
    "order_payments": ("payment_sequential", "payment_type", "payment_installments", "payment_value"),
}


def envelope(streams: dict[str, DataFrame]) -> DataFrame:
    """All sources as one stream: the key that a row belongs to, and the row in its source's column."""
    rows = {name: F.struct(*columns) for name, columns in KEPT.items()} | {"order_reviews": review_rank()}
    parts = []
    for name, stream in streams.items():
        key = FACT_SOURCES[name]
        own = stream.where(F.col(key).isNotNull())
        parts.append(own.select(F.lit(key).alias("kind"), F.col(key).alias("key"), rows[name].alias(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def start_order_facts_stream(spark: SparkSession, source_dirs: dict[str, str], state_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep what the fact table needs current; ``source_dirs`` names a folder for each of ``FACT_SOURCES``.

    Copies of a line or payment count once. Of several versions of an order the one that has come
    furthest counts, of a customer, product or category name the greatest row.
    """
    streams = {name: source_stream(spark, name, source_dirs[name], max_files_per_trigger) for name in FACT_SOURCES}
    kept = {name: F.collect_set(name) if name in ("order_items", "order_payments") else F.max(name) for name in FACT_SOURCES}
    current = envelope(streams).groupBy(*KEYS).agg(*(column.alias(name) for name, column in kept.items()))
    return start_query(current, state_dir, log_updates(state_dir, KEYS), "update", available_now)


def payment_totals(payments: str) -> dict[str, Column]:
    """The columns of ``order_payment_totals`` for an array of an order's distinct payments."""
    values, types = (F.filter(F.col(payments)[c], lambda x: x.isNotNull()) for c in ("payment_value", "payment_type"))
    votes = F.transform(F.array_distinct(types), lambda t: F.struct((-F.size(F.filter(types, lambda x: x == t))).alias("votes"), t.alias("type")))
    money = "decimal(20,2)"
    return {
        "payment_value_total": F.aggregate(values, F.lit(None).cast(money), lambda total, x: (F.coalesce(total, F.lit(0).cast(money)) + x).cast(money)),
        "payment_installments_max": F.array_max(F.col(payments)["payment_installments"]),
        "payment_type": F.array_min(votes)["type"],
    }


def current_order_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact table as of the last finished micro-batch: one row per order received.

    An order's version has its header, payments and review side by side, so these need no join.
    """
    log = current_updates(spark, state_dir, KEYS, lambda updates, _: updates)

    def current(key: str, *names: str) -> DataFrame:
        return latest_versions(log.where(F.col("kind") == key).select(F.col("key").alias(key), *names, BATCH), [key])

    customers, products, translation = (
        current(FACT_SOURCES[name], name).where(F.col(name).isNotNull()).select(FACT_SOURCES[name], f"{name}.*")
        for name in ("customers", "products", "product_category_name_translation")
    )
    orders = current("order_id", "order_headers", "order_payments", "order_reviews").where(F.col("order_headers").isNotNull())
    orders = orders.select("order_id", "order_headers.*", "order_reviews.review_score",
                           *(column.alias(name) for name, column in payment_totals("order_payments").items()))
    lines = current("order_id", "order_items").select("order_id", F.inline("order_items"))
    items = order_item_totals(lines, products, translation)
    return with_measures(orders.join(items, "order_id", "left").join(customers, "customer_id", "left"))


# --------------------------------------------------------------------------- monthly revenue

REVENUE_SOURCES = ("order_headers", "order_items")


def _month_share(events: str, sign: int) -> Column:
    """The orders and revenue that an order with these events adds to its month, times ``sign``; null before the order has come.

    Copies of a line count once. If an order arrived with several months, the last one counts.
    """
    lines = F.array_distinct(F.transform(F.filter(events, lambda e: ~e.is_order), lambda e: F.struct(e["item"], e.cents)))
    order = F.array_max(F.transform(F.filter(events, lambda e: e.is_order), lambda e: F.struct(e.arrived, e.month)))
    cents = F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x.cents)
    return F.when(order.isNotNull(), F.struct(
        order.month.alias("order_month"), F.lit(sign).cast("long").alias("orders_count"), (cents * sign).alias("cents")))


def start_monthly_revenue_stream(spark: SparkSession, source_dirs: dict[str, str], state_dir: str,
                                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep orders and revenue per purchase month current; ``source_dirs`` names the ``REVENUE_SOURCES`` folders."""
    orders, items = (source_stream(spark, name, source_dirs[name], max_files_per_trigger) for name in REVENUE_SOURCES)
    cents = (F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))) * 100
    events = orders.select(
        "order_id", F.lit(0).alias("item"), F.lit(0).cast("long").alias("cents"), F.lit(True).alias("is_order"),
        month_label("order_purchase_timestamp").alias("month"),
    ).unionByName(items.select(
        "order_id", F.col("order_item_id").alias("item"), cents.cast("long").alias("cents"), F.lit(False).alias("is_order"),
        F.lit(None).cast("string").alias("month"),
    ))
    orders = with_history(events.where(F.col("order_id").isNotNull()), "order_id")
    shares = F.array(_month_share("after", 1), _month_share("before", -1))
    changes = orders.select(F.inline(F.filter(shares, lambda x: x.isNotNull())))
    return start_query(changes, state_dir, log_sums(state_dir, ["order_month"]), "update", available_now)


def current_monthly_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly revenue as of the last finished micro-batch (months left with no orders drop out)."""
    totals = current_updates(spark, state_dir, ["order_month"], summed).where(F.col("orders_count") > 0)
    months = totals.withColumn("revenue", (F.col("cents").cast("decimal(30,0)") / 100).cast("decimal(31,2)"))
    return months.select(
        "order_month",
        "orders_count",
        "revenue",
        exact_ratio(F.col("revenue"), F.col("orders_count"), 4, 2).cast("decimal(20,4)").alias("avg_order_value"),
    )
