"""Customer scores, category pairs and review words on small rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.plans.customers import customer_segments
from marketlens.plans.review_words import complaint_words
from marketlens.sources.schemas import SOURCE_SCHEMAS

HISTORY = "customer_unique_id string, last_purchase timestamp_ntz, orders_count long, total_value decimal(31,2), states long"


def _score(values: list, value) -> int:
    lower = sum(value is not None and (v is None or v < value) for v in values)
    return 1 + 5 * lower // len(values)


def test_scores_over_many_value_ranges(spark):
    rng = random.Random(8)
    ids = [(str(i), rng.choice([None, *range(40)]), min(1 + int(rng.expovariate(2)), 9), rng.randint(0, 500)) for i in range(733)]
    rows = spark.createDataFrame(ids, "customer_unique_id string, day int, orders_count long, cents int").select(
        "customer_unique_id", F.expr("timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(day)").alias("last_purchase"),
        "orders_count", (F.col("cents") / 100).cast("decimal(31,2)").alias("total_value"), F.lit(1).alias("states"))
    # Without merging small partitions, every value range gets rows of its own.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r[0]: tuple(r)[-3:] for r in customer_segments(rows).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    columns = list(zip(*ids))[1:]
    assert got == {row[0]: tuple(_score(c, v) for c, v in zip(columns, row[1:])) for row in ids}


def test_no_people(spark):
    assert customer_segments(spark.createDataFrame([], HISTORY)).collect() == []


def test_words_keep_accents_and_ignore_their_spelling(spark):
    texts = [
        (1, "Péssimo", "péssimo PÉSSIMO pessimo"), (5, "Não", None), (2, None, "não 1́a x2y \U0001F600ruim"),
        (None, "sem nota", ""), (3, "fim", "́de"), (3, "", ""), (1, "", "ΟΔΟΣ"),
    ]
    rows = [("r", f"o{i}", score, title, message, None, None) for i, (score, title, message) in enumerate(texts)] * 2
    got = {r["word"]: (r["reviews"], r["low_reviews"], str(r["low_share"])) for r in complaint_words(spark.createDataFrame(rows, SOURCE_SCHEMAS["order_reviews"])).collect()}
    assert got == {
        "péssimo": (1, 1, "1.0000"), "pessimo": (1, 1, "1.0000"), "não": (2, 1, "0.5000"), "a": (1, 1, "1.0000"), "x": (1, 1, "1.0000"),
        "y": (1, 1, "1.0000"), "ruim": (1, 1, "1.0000"), "fim": (1, 0, "0.0000"), "de": (1, 0, "0.0000"), "οδος": (1, 1, "1.0000"),
    }
