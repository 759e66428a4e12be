"""The seller scorecard, kept current while order lines, orders and reviews stream in.

The three sources arrive in any order, so they are read as one stream of events keyed by order.
Each order's state holds its lines, its delivery and its reviews so far. When an event arrives,
what the order added to its sellers before leaves with a minus sign and what it adds now with a
plus; a seller's row is the sum of those. Work per event therefore depends on the size of its
order alone, however old the order or long the history.

State lives in a RocksDB store, on the executors' disks and in the checkpoint, not in memory:
orders are never dropped for lateness, so there is one small state for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.expressions import whole_days
from marketlens.plans.views import seller_scorecard, zip_centroids
from marketlens.streaming.keyed import current_updates, log_sums, source_stream, start_query, with_history
from marketlens.streaming.logs import summed

SOURCES = ("order_items", "order_headers", "order_reviews")

EVENT = {
    "seller_id": "string", "item": "int", "cents": "long", "priced": "int",
    "ordered": "int", "late": "int", "delay": "int",
    "rank": "string", "scored": "int", "score": "int",
}
MEASURES = ["orders_count", "cents", "priced_lines", "score_sum", "scored_lines", "late_orders_count", "late_delay_sum"]


def order_events(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines, orders and reviews as events of one shape; fields that an event lacks are 0 or empty."""

    def events(rows: DataFrame, **fields) -> DataFrame:
        columns = [fields.get(name, F.lit("" if kind == "string" else 0)).cast(kind).alias(name) for name, kind in EVENT.items()]
        return rows.where(F.col("order_id").isNotNull()).select("order_id", *columns)

    value = F.col("price") + F.col("freight_value")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    delay = whole_days("order_delivered_customer_date", "order_estimated_delivery_date")
    # Reviews rank as text in the order of latest_reviews: undated ones first, then the latest.
    parts = [F.coalesce(F.concat(F.lit("+"), F.col(c).cast("string")), F.lit("")) for c in
             ("review_creation_date", "review_answer_timestamp", "review_id", "review_score")]
    rank = F.concat_ws("\t", F.when(F.col("review_creation_date").isNull(), "1").otherwise("0"), *parts)
    return reduce(DataFrame.unionByName, [
        events(items.where(F.col("seller_id").isNotNull()), seller_id=F.col("seller_id"), item=F.col("order_item_id"),
               cents=F.coalesce(value * 100, F.lit(0)), priced=value.isNotNull()),
        events(orders, ordered=F.lit(1), late=F.coalesce(late, F.lit(False)), delay=F.coalesce(F.when(late, delay), F.lit(0))),
        events(reviews, rank=rank, scored=F.col("review_score").isNotNull(), score=F.coalesce("review_score", F.lit(0))),
    ])


def _shares(events: str, sign: int) -> Column:
    """What an order with these events adds to its sellers, as an array of rows with ``MEASURES``, times ``sign``.

    Copies of a line count once. The highest-ranked review counts. Of several versions of the
    order, the one that arrived last counts, within a micro-batch the one with the longest delay.
    Nothing is added before the order itself has come.
    """
    lines = F.array_distinct(F.transform(F.filter(events, lambda e: e.seller_id != ""), lambda e: F.struct(e["item"], e.seller_id, e.cents, e.priced)))
    order = F.array_max(F.transform(F.filter(events, lambda e: e.ordered == 1), lambda e: F.struct(e.arrived, e.late, e.delay)))
    review = F.array_max(F.transform(F.filter(events, lambda e: e["rank"] != ""), lambda e: F.struct(e["rank"], e.scored, e.score)))

    def row(seller: Column, *values) -> Column:
        return F.struct(seller.alias("seller_id"), *((F.lit(sign) * v).cast("long").alias(m) for m, v in zip(MEASURES, values)))

    def of_order(facts: Column) -> Column:
        lines, order, review = facts.lines, facts.order, facts.review
        score, scored = F.coalesce(review.score, F.lit(0)), F.coalesce(review.scored, F.lit(0))
        sellers = F.array_distinct(F.transform(lines, lambda x: x.seller_id))
        return F.concat(
            F.transform(sellers, lambda seller: row(seller, F.lit(1), *[F.lit(0)] * (len(MEASURES) - 1))),
            F.transform(lines, lambda x: row(x.seller_id, F.lit(0), x.cents, x.priced, score, scored, order.late, order.delay)),
        )

    # An array of one, so that each part is worked out once and not for every line.
    facts = F.filter(F.array(F.struct(lines.alias("lines"), order.alias("order"), review.alias("review"))), lambda x: x.order.isNotNull())
    return F.flatten(F.transform(facts, of_order))


def start_seller_performance_stream(spark: SparkSession, source_dirs: dict[str, str], state_dir: str,
                                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep every seller's measures current; ``source_dirs`` names a folder for each of ``SOURCES``."""
    streams = [source_stream(spark, name, source_dirs[name], max_files_per_trigger) for name in SOURCES]
    orders = with_history(order_events(*streams), "order_id")
    changes = orders.select(F.inline(F.concat(_shares("after", 1), _shares("before", -1))))
    return start_query(changes, state_dir, log_sums(state_dir, ["seller_id"]), "update", available_now)


def current_seller_performance(spark: SparkSession, state_dir: str, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """The scorecard as of the last finished micro-batch, with the columns of ``seller_performance``."""
    totals = current_updates(spark, state_dir, ["seller_id"], summed)
    revenue = F.when(F.col("priced_lines") > 0, F.col("cents").cast("decimal(21,0)") / 100)
    return seller_scorecard(totals.withColumn("revenue", revenue), sellers, zip_centroids(geolocation))
