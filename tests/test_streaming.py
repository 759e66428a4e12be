"""Streaming jobs: arrivals in several waves with restarts end equal to the batch jobs, and
a micro-batch replayed after a failure changes nothing."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources.tables import read_source
from marketlens.streaming import keyed as SK

WAVES = 3


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _stage_wave(spark, data_dir, name, target, wave):
    rows = read_source(spark, data_dir, name)
    part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(WAVES)) == wave)
    part.repartition(2).write.mode("append").parquet(target)


def _run_waves(spark, data_dir, name, scratch, start):
    src, state = os.path.join(scratch, "in", name), os.path.join(scratch, "state")
    for wave in range(WAVES):
        _stage_wave(spark, data_dir, name, src, wave)
        start(src, state).awaitTermination()
    return state


def test_latest_reviews_stream_equals_batch(spark, odd, scratch):
    state = _run_waves(spark, odd, "order_reviews", scratch,
                       lambda src, st: SK.start_latest_reviews_stream(spark, src, st, max_files_per_trigger=1))
    assert _multiset(SK.current_latest_reviews(spark, state)) == _multiset(jobs.latest_reviews(spark, odd))


def test_zip_centroids_stream_equals_batch(spark, odd, scratch):
    state = _run_waves(spark, odd, "geolocation", scratch,
                       lambda src, st: SK.start_zip_centroids_stream(spark, src, st, max_files_per_trigger=1))
    assert _multiset(SK.current_zip_centroids(spark, state)) == _multiset(jobs.zip_centroids(spark, odd))


def _daily_batch(spark, data_dir):
    orders = read_source(spark, data_dir, "order_headers").where(F.col("order_delivered_customer_date").isNotNull())
    late = F.extract(F.lit("DAY"), F.col("order_delivered_customer_date") - F.col("order_estimated_delivery_date")) > 0
    return orders.groupBy(F.to_date("order_delivered_customer_date").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders")
    )


def test_daily_deliveries_stream_equals_batch_and_survives_restart(spark, odd, scratch):
    state = _run_waves(spark, odd, "order_headers", scratch,
                       lambda src, st: SK.start_daily_deliveries_stream(spark, src, st, max_files_per_trigger=1))
    expected = _multiset(_daily_batch(spark, odd))
    assert _multiset(SK.current_daily_deliveries(spark, state)) == expected
    src = os.path.join(scratch, "in", "order_headers")
    SK.start_daily_deliveries_stream(spark, src, state).awaitTermination()
    assert _multiset(SK.current_daily_deliveries(spark, state)) == expected


def test_replayed_batch_changes_nothing(spark, odd, scratch):
    state = os.path.join(scratch, "replay")
    updater = SK.DeliveryDeltaUpdater(state)
    orders = read_source(spark, odd, "order_headers")
    first, second = orders.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0), orders.where(
        F.pmod(F.xxhash64("order_id"), F.lit(2)) == 1
    )
    updater(first, 0)
    updater(second, 1)
    updater(second, 1)
    updater(first, 0)
    assert _multiset(SK.current_daily_deliveries(spark, state)) == _multiset(_daily_batch(spark, odd))


def test_order_version_arriving_again_is_counted_once(spark, odd, scratch):
    state = os.path.join(scratch, "versions")
    updater = SK.DeliveryDeltaUpdater(state)
    orders = read_source(spark, odd, "order_headers")
    updater(orders, 0)
    updater(orders.where(F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0), 1)
    assert _multiset(SK.current_daily_deliveries(spark, state)) == _multiset(_daily_batch(spark, odd))
