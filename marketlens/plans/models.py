"""Models over the order fact table, trained and scored with Spark ML.

All of them are regressions on one-hot categories and numeric order features,
fitted on orders purchased before 2018 and used to score 2018 orders. Feature building is a
handful of joins and grouped aggregations keyed by ``order_id``; its result is stored once for
indexing, fitting and scoring. Fitting is MLlib's distributed L-BFGS, so no step gathers rows
on the driver. Scores are deterministic for the same input and settings.

* ``low_review_risk``: probability that an order ends with a review score of 1 or 2, from
  every fact column except the score itself (delivery outcome included).
* ``late_delivery_risk``: probability that an order arrives a whole day late, from what is
  known at purchase only: timing, promised lead time, customer location, lines, categories,
  sellers, prices, freight and payments. Short promises are far riskier than long ones and
  the effect flattens out after about two weeks, so the lead time also enters as 5-day
  bands and as an inverse.
* ``delivery_days``: how many days a delivery takes, from the same facts known at purchase and
  the distance between seller and customer. Robust (Huber) loss keeps the few deliveries that
  take months from lengthening every prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import whole_days
from marketlens.operators.lines import distinct_by_key
from marketlens.plans.views import zip_centroids
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables

SPLIT_DATE = "2018-01-01"


def _num(c: str | Column, default: float = 0.0) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(default))


def _fit_and_apply(rows: DataFrame, label: str, categorical: list[str], numeric: list[str], estimator: Estimator) -> DataFrame:
    """Fit on rows purchased before the split date and apply the model to the rest."""
    shared_dir(rows.sparkSession)
    ts = F.col("order_purchase_timestamp")
    split = F.to_timestamp_ntz(F.lit(SPLIT_DATE))
    prepared = rows.select(
        "order_id",
        F.col(label).cast("double").alias("label"),
        (ts < split).alias("_train"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in categorical],
        *[F.col(c).cast("double").alias(c) for c in numeric],
    ).sortWithinPartitions("order_id").checkpoint()  # A fixed order makes sums, and so the model, repeatable.
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"),
        estimator,
    ])
    return pipeline.fit(prepared.where(F.col("_train"))).transform(prepared.where(~F.col("_train")))


def _fit_and_score(rows: DataFrame, label: str, categorical: list[str], numeric: list[str], out: str) -> DataFrame:
    """Fit a logistic regression on rows before the split date, score the rest: (order_id, label, out)."""
    estimator = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                                   elasticNetParam=0.0, standardization=True)
    return _fit_and_apply(rows, label, categorical, numeric, estimator).select(
        "order_id", F.col("label").cast("int").alias(label), vector_to_array("probability")[1].alias(out)
    )


def low_review_risk_model(facts: DataFrame) -> DataFrame:
    """Score 2018 reviewed orders by the probability of a 1- or 2-star review."""
    rows = facts.where(F.col("review_score").isNotNull() & F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "order_purchase_timestamp",
        F.when(F.col("review_score") <= 2, 1).otherwise(0).alias("unhappy"),
        "order_status",
        "customer_state",
        "main_category",
        "payment_type",
        F.coalesce(F.col("is_late").cast("string"), F.lit("undelivered")).alias("late_class"),
        _num("delivery_delay_days").alias("delay_days"),
        F.greatest(_num("delivery_delay_days"), F.lit(0.0)).alias("days_past_promise"),
        _num("delivery_days").alias("delivery_days"),
        _num("items_count").alias("items_count"),
        F.log1p(_num("total_order_value")).alias("log_value"),
        _num("payment_installments_max").alias("installments"),
        (_num("payment_value_total") - _num("total_order_value")).alias("paid_minus_value"),
    )
    return _fit_and_score(
        rows,
        "unhappy",
        ["order_status", "customer_state", "main_category", "payment_type", "late_class"],
        ["delay_days", "days_past_promise", "delivery_days", "items_count", "log_value", "installments",
         "paid_minus_value"],
        "p_unhappy",
    )


def _seller_features(t: Tables) -> DataFrame:
    """Per order, from its lines as known at purchase: distinct sellers, the most frequent
    seller state, the latest shipping limit and the largest freight charge."""
    lines = distinct_by_key(
        t.order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "shipping_limit_date"),
        ["order_id", "order_item_id"],
    ).join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return lines.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.mode("seller_state", True).alias("seller_state"),
        F.max("shipping_limit_date").alias("last_shipping_limit"),
        F.max("freight_value").alias("max_freight"),
    )


def late_delivery_risk_model(t: Tables, facts: DataFrame) -> DataFrame:
    """Score 2018 delivered orders by the probability of arriving a whole day late."""
    purchase = F.col("order_purchase_timestamp")
    estimate = F.col("order_estimated_delivery_date")
    rows = (
        facts.where(F.col("is_late").isNotNull())
        .select("order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "is_late",
                "customer_state", "customer_zip_code_prefix", "main_category", "payment_type",
                "items_count", "items_price_total", "freight_total", "payment_installments_max")
        .join(_seller_features(t), "order_id", "left")
        .select(
            "order_id",
            "order_purchase_timestamp",
            "is_late",
            "customer_state",
            F.substring("customer_zip_code_prefix", 1, 2).alias("zip_region"),
            "main_category",
            "payment_type",
            "seller_state",
            F.when(F.col("seller_state") == F.col("customer_state"), "same").otherwise("other").alias("route_kind"),
            F.month(purchase).cast("string").alias("purchase_month"),
            F.dayofweek(purchase).cast("string").alias("purchase_weekday"),
            _num(whole_days(estimate, purchase)).alias("promised_days"),
            F.least(F.floor(_num(whole_days(estimate, purchase)) / 5), F.lit(12)).cast("int").cast("string").alias(
                "promised_band"
            ),
            (F.lit(1.0) / (F.lit(1.0) + F.greatest(_num(whole_days(estimate, purchase)), F.lit(0.0)))).alias(
                "promised_inverse"
            ),
            _num(whole_days(F.col("last_shipping_limit"), purchase)).alias("shipping_window_days"),
            _num(F.hour(purchase)).alias("purchase_hour"),
            _num("items_count").alias("items_count"),
            _num("sellers").alias("sellers"),
            F.log1p(_num("items_price_total")).alias("log_price"),
            F.log1p(_num("freight_total")).alias("log_freight"),
            F.log1p(_num("max_freight")).alias("log_max_freight"),
            _num("payment_installments_max").alias("installments"),
        )
    )
    return _fit_and_score(
        rows,
        "is_late",
        ["customer_state", "zip_region", "main_category", "payment_type", "seller_state", "route_kind",
         "purchase_month", "purchase_weekday", "promised_band"],
        ["promised_days", "promised_inverse", "shipping_window_days", "purchase_hour", "items_count", "sellers", "log_price",
         "log_freight", "log_max_freight", "installments"],
        "p_late",
    )


EARTH_KM = 6371.0


def _distances(t: Tables) -> DataFrame:
    """Per order: the kilometres between the customer and the farthest of its sellers."""
    places = zip_centroids(t.geolocation).select("zip_code_prefix", F.radians("lat").alias("lat"), F.radians("lng").alias("lng"))
    sellers = t.sellers.join(places, t.sellers["seller_zip_code_prefix"] == places["zip_code_prefix"])
    sellers = sellers.select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    customers = t.customers.join(places, t.customers["customer_zip_code_prefix"] == places["zip_code_prefix"])
    orders = t.order_headers.select("order_id", "customer_id").join(customers.select("customer_id", "lat", "lng"), "customer_id")
    half = F.pow(F.sin((F.col("lat") - F.col("seller_lat")) / 2), 2) + F.cos("lat") * F.cos("seller_lat") * F.pow(
        F.sin((F.col("lng") - F.col("seller_lng")) / 2), 2
    )
    lines = t.order_items.select("order_id", "seller_id").distinct().join(sellers, "seller_id").join(orders, "order_id")
    return lines.groupBy("order_id").agg(F.max(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).alias("km"))


def delivery_days_model(t: Tables, facts: DataFrame) -> DataFrame:
    """Predict the days from purchase to delivery of 2018 orders: (order_id, delivery_days, predicted_days).

    Estimates are cautious, by an amount that grows and shrinks with the promised time, so that
    time enters with a bend every few days. An order without an estimate, a known place or
    lines is predicted from what else is known.
    """
    purchase = F.col("order_purchase_timestamp")
    promised = whole_days("order_estimated_delivery_date", purchase)
    bends = {f"promised_over_{days}": F.greatest(_num(promised) - days, F.lit(0.0)) for days in range(5, 50, 5)}
    rows = (
        facts.where(F.col("delivery_days").isNotNull() & purchase.isNotNull())
        .select("order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "delivery_days",
                "customer_state", "main_category", "payment_type", "items_price_total", "freight_total", "items_count")
        .join(_seller_features(t), "order_id", "left")
        .join(_distances(t), "order_id", "left")
        .select(
            "order_id",
            "order_purchase_timestamp",
            "delivery_days",
            "customer_state",
            "seller_state",
            "main_category",
            "payment_type",
            F.dayofweek(purchase).cast("string").alias("purchase_weekday"),
            promised.isNull().cast("string").alias("no_promise"),
            F.col("km").isNull().cast("string").alias("no_distance"),
            _num(promised).alias("promised_days"),
            *[bend.alias(name) for name, bend in bends.items()],
            F.log1p(_num("km")).alias("log_km"),
            _num(whole_days(F.col("last_shipping_limit"), purchase)).alias("shipping_window_days"),
            _num("items_count").alias("items_count"),
            F.log1p(_num("items_price_total")).alias("log_price"),
            F.log1p(_num("freight_total")).alias("log_freight"),
        )
    )
    predicted = _fit_and_apply(
        rows,
        "delivery_days",
        ["customer_state", "seller_state", "main_category", "payment_type", "purchase_weekday", "no_promise", "no_distance"],
        ["promised_days", *bends, "log_km", "shipping_window_days", "items_count", "log_price", "log_freight"],
        LinearRegression(loss="huber", epsilon=1.1, maxIter=200, regParam=0.05, predictionCol="predicted_days"),
    )
    return predicted.select("order_id", F.col("label").cast("int").alias("delivery_days"), F.greatest("predicted_days", F.lit(0.0)).alias("predicted_days"))
