"""Invariants that hold on any input: one fact row per order, a gap-free calendar, rates in
[0, 1], and results that do not depend on how the inputs are partitioned."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from marketlens.plans import reports as R
from marketlens.plans import views as V
from marketlens.sources.tables import read_tables


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_one_fact_row_per_order(spark, odd):
    t = read_tables(spark, odd)
    facts = V.order_facts(t)
    n_orders = t.order_headers.count()
    assert facts.count() == n_orders
    assert facts.select("order_id").distinct().count() == n_orders


def test_calendar_has_no_gaps(spark, sf001):
    cal = V.date_dim(read_tables(spark, sf001).order_headers)
    row = cal.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n"),
                  F.count_distinct("date").alias("d")).first()
    assert row["n"] == row["d"] == (row["hi"] - row["lo"]).days + 1


def test_rates_between_zero_and_one(spark, odd):
    facts = V.order_facts(read_tables(spark, odd))
    checks = [
        (R.delay_by_state(facts), "late_rate"),
        (R.delay_trend(facts), "late_rate"),
        (R.headline_kpis(facts), "on_time_rate"),
        (R.repeat_customer_rate(facts), "repeat_rate"),
        (R.review_distribution(facts), "share"),
        (R.order_status_breakdown(facts), "share_of_orders"),
    ]
    for df, col in checks:
        assert df.where((F.col(col) < 0) | (F.col(col) > 1)).count() == 0, col


def test_results_ignore_input_partitioning(spark, odd):
    t = read_tables(spark, odd)
    shuffled = t.replace(**{name: df.repartition(5, F.rand(7)) for name, df in t.as_dict().items()})
    assert _multiset(V.order_facts(shuffled)) == _multiset(V.order_facts(t))
    assert _multiset(V.seller_performance(shuffled)) == _multiset(V.seller_performance(t))
    assert _multiset(V.zip_centroids(shuffled.geolocation)) == _multiset(V.zip_centroids(t.geolocation))
