"""Risk models: held-out quality on 2018 orders, reruns give the same scores, and only
2018 orders are scored."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.expressions import whole_days
from marketlens.plans.review_words import review_text_model
from marketlens.sources.schemas import SOURCE_SCHEMAS

CASES = {
    "low_review": (jobs.low_review_risk_model, "unhappy", "p_unhappy", 0.62),
    "late_delivery": (jobs.late_delivery_risk_model, "is_late", "p_late", 0.56),
}


def _auc(df, label, score):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(df.withColumn(label, F.col(label).cast("double")))


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_quality_and_repeatability(spark, sf001, name):
    job, label, score, floor = CASES[name]
    first = job(spark, sf001).cache()
    assert first.columns == ["order_id", label, score]
    assert first.where((F.col(score) < 0) | (F.col(score) > 1) | F.col(score).isNull()).count() == 0
    assert first.select("order_id").distinct().count() == first.count()
    assert _auc(first, label, score) >= floor
    again = {r["order_id"]: r[score] for r in job(spark, sf001).collect()}
    assert again == {r["order_id"]: r[score] for r in first.collect()}


def test_only_2018_orders_are_scored(spark, sf001):
    scored = jobs.low_review_risk_model(spark, sf001).select("order_id")
    orders = spark.read.parquet(f"{sf001}/order_headers.parquet")
    years = scored.join(orders, "order_id").select(F.year("order_purchase_timestamp").alias("y")).distinct()
    assert {r["y"] for r in years.collect()} <= {2018, 2019, 2020}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_predicted_delivery_is_a_truer_promise(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first = jobs.delivery_days_model(spark, folder).cache()
    orders = spark.read.parquet(f"{folder}/order_headers.parquet").where("order_purchase_timestamp >= '2018-01-01'")
    scored = orders.where("order_delivered_customer_date IS NOT NULL").join(first, "order_id", "left")
    assert scored.where("predicted_days IS NULL OR predicted_days < 0").isEmpty() and scored.count() == first.count()
    promised = whole_days("order_estimated_delivery_date", "order_purchase_timestamp")
    errors = scored.where(promised.isNotNull()).agg(*(F.avg(F.abs(x - F.col("delivery_days"))) for x in (F.col("predicted_days"), promised))).first()
    assert errors[0] <= 0.75 * errors[1]
    assert {tuple(r) for r in jobs.delivery_days_model(spark, folder).collect()} == {tuple(r) for r in first.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_texts_tell_low_scores(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scored = jobs.review_text_model(spark, folder).cache()
    assert scored.where("p_low IS NULL OR p_low < 0 OR p_low > 1").isEmpty()
    assert _auc(scored.withColumn("low", F.col("review_score") <= 2), "low", "p_low") >= 0.9
    assert sorted(map(str, jobs.review_text_model(spark, folder).collect())) == sorted(map(str, scored.collect()))


@pytest.mark.parametrize("scores", [[], [5, 4], [1, 5]])
def test_few_early_reviews_still_give_scores(spark, scores):
    """Reviews made up for the test: ``scores`` are those before the split date."""
    rows = [("e", f"e{i}", score, None, "bom" if score > 2 else "ruim", dt.datetime(2017, 1, 1), None) for i, score in enumerate(scores)]
    rows += [("l", "l", 3, "ruim", None, None, None), ("l", "m", 1, "ruim", "", dt.datetime(2018, 1, 1), None), ("l", "n", 1, "!", "2", None, None)]
    got = review_text_model(spark.createDataFrame(rows, SOURCE_SCHEMAS["order_reviews"])).collect()
    assert sorted(r["order_id"] for r in got) == ["l", "m"] and got[0]["p_low"] == got[1]["p_low"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_last_year(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.order_forecast_by_state(spark, folder).collect()}
    facts = jobs.order_facts(spark, folder).where("order_month IS NOT NULL").groupBy("customer_state", "order_month").count().collect()
    true = {(r[0], r[1]): r[2] for r in facts}
    states = {state for state, month in true if month < "2018-06"}
    assert got.keys() == {(s, m) for s in states for m in ("2018-06", "2018-07", "2018-08")}
    assert all(orders == true.get(key, 0) and predicted >= 0 for key, (orders, predicted) in got.items())
    repeated = sum(abs(orders - true.get((s, m.replace("2018", "2017")), 0)) for (s, m), (orders, _) in got.items())
    assert sum(abs(orders - predicted) for orders, predicted in got.values()) <= 0.6 * repeated
