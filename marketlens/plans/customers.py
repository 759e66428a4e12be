"""People as customers: whom to address in a campaign, and what to offer them besides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.reports import CUSTOMER_ORDER_HISTORY_SQL
from marketlens.plans.views import UNKNOWN_CATEGORY, category_labels
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables

SCORES = 5


def score_limits(rows: DataFrame, column: str, total: Column) -> Column:
    """The least values of ``column`` that score 2, 3, 4 and 5 among ``total`` rows; null where no value does.

    A value scores 1 + floor(5 b / total), where b rows have a lower one (null is lowest). b is
    exact and needs no global sort: equal values are counted first, then the distinct ones are
    split into ranges, and each range goes on from the rows of those before it.
    """
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # Stored, because range limits come from a sample and must not move between two readings.
    ranged = counts.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    starts = ranged.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.sum("n").over(earlier.orderBy("range")).alias("start"))
    within = F.sum("n").over(earlier.partitionBy("range").orderBy(F.col("value").asc_nulls_first()))
    lower = F.coalesce("start", F.lit(0)) + F.coalesce("within", F.lit(0))
    placed = ranged.withColumn("within", within).join(F.broadcast(starts), "range").select("value", lower.alias("lower"), total.alias("total"))
    return placed.agg(F.array(*(F.min(F.when(F.col("lower") * SCORES >= F.col("total") * s, F.col("value"))) for s in range(1, SCORES)))).scalar()


def customer_segments(history: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each person bought.

    ``history`` is the result of ``customer_order_history``. A score is the fifth of all people in
    which a value begins, so equal values always share one; 5 stands for the latest, most frequent
    and highest-value buyers. The history is computed once and stored.
    """
    shared_dir(history.sparkSession)
    people = history.select("customer_unique_id", "last_purchase", "orders_count", "total_value").checkpoint()
    total = F.lit(people.count())

    scores = {"recency_score": "last_purchase", "frequency_score": "orders_count", "value_score": "total_value"}
    limited = people.select("*", *(score_limits(people, column, total).alias(name) for name, column in scores.items()))

    def score(name: str, column: str) -> Column:
        return (F.size(F.filter(name, lambda limit: limit <= F.col(column))) + 1).cast("int").alias(name)

    return limited.select(*people.columns, *(score(*item) for item in scores.items()))


def _score_sql(column: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {column} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_SEGMENTS_SQL = f"""
SELECT customer_unique_id, last_purchase, orders_count, total_value, {_score_sql('last_purchase')} AS recency_score,
       {_score_sql('orders_count')} AS frequency_score, {_score_sql('total_value')} AS value_score
FROM ({CUSTOMER_ORDER_HISTORY_SQL})
"""


def category_affinity(t: Tables) -> DataFrame:
    """Pairs of categories with the people who bought both, in one order or over time.

    ``lift`` is how many times more people bought both than if the two had nothing to do with each
    other. A person's categories are those of all lines of all their orders, ``unknown`` included.

    People with the same categories are counted together before pairs are formed, so the pairs
    grow with the number of different combinations, not with the number of people.
    """
    shared_dir(t.order_items.sparkSession)
    people = t.order_headers.select("order_id", "customer_id").join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
    bought = t.order_items.select("order_id", "product_id").distinct().join(people.where("customer_unique_id IS NOT NULL"), "order_id")
    labelled = bought.join(category_labels(t.products, t.translation), "product_id", "left")
    label = F.coalesce("category_label", F.lit(UNKNOWN_CATEGORY)).alias("label")
    baskets = labelled.select("customer_unique_id", label).distinct().groupBy("customer_unique_id").agg(F.sort_array(F.collect_list("label")).alias("labels"))
    combined = baskets.groupBy("labels").agg(F.count(F.lit(1)).alias("people"))
    # Each label also pairs with itself, which counts its people, and an empty pair counts everyone.
    either = combined.select("people", "labels", F.explode("labels").alias("a")).select("people", "a", F.explode("labels").alias("b")).where("a <= b")
    everyone = combined.select("people", F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    pairs = either.unionByName(everyone).groupBy("a", "b").agg(F.sum("people").alias("people")).checkpoint()
    n = pairs.where("a IS NULL").select("people").scalar().cast("double")
    alone = pairs.where("a = b")
    return (
        pairs.where("a < b")
        .join(alone.select("a", F.col("people").alias("people_a")), "a")
        .join(alone.select("b", F.col("people").alias("people_b")), "b")
        .select(
            F.col("a").alias("category_a"),
            F.col("b").alias("category_b"),
            "people",
            "people_a",
            "people_b",
            (F.col("people") * n / (F.col("people_a").cast("double") * F.col("people_b"))).alias("lift"),
        )
    )


CATEGORY_AFFINITY_SQL = f"""
WITH labels AS (
  SELECT DISTINCT customer_unique_id, COALESCE(product_category_name_english, p.product_category_name, '{UNKNOWN_CATEGORY}') AS label
  FROM order_items JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
  LEFT JOIN products p USING (product_id) LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  WHERE customer_unique_id IS NOT NULL),
alone AS (SELECT label, count(*) AS people FROM labels GROUP BY label),
pairs AS (
  SELECT a.label AS category_a, b.label AS category_b, count(*) AS people
  FROM labels a JOIN labels b ON a.customer_unique_id = b.customer_unique_id AND a.label < b.label GROUP BY ALL)
SELECT category_a, category_b, pairs.people, a.people AS people_a, b.people AS people_b,
       pairs.people * (SELECT count(DISTINCT customer_unique_id)::DOUBLE FROM labels) / (a.people * b.people) AS lift
FROM pairs JOIN alone a ON a.label = category_a JOIN alone b ON b.label = category_b
"""
