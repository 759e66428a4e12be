"""Runnable jobs: each takes ``(spark, data_dir)``, reads the marketplace sources under
``data_dir`` and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`marketlens.plans`, :mod:`marketlens.sources` and :mod:`marketlens.streaming`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.robust_centroid import robust_centroids
from marketlens.plans import approx as A
from marketlens.plans import customers as C
from marketlens.plans import lateness as LA
from marketlens.plans import models as M
from marketlens.plans import profile as PR
from marketlens.plans import publish as P
from marketlens.plans import quality as Q
from marketlens.plans import reports as R
from marketlens.plans import review_words as RW
from marketlens.plans import views as V
from marketlens.plans import workload as WL
from marketlens.session import work_path
from marketlens.sources import loading as L
from marketlens.sources.schemas import COORD
from marketlens.sources.tables import Tables, read_tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir)


def facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The fact table; naming the needed columns spares the joins that only serve others."""
    return V.order_facts(read_tables(spark, data_dir), *columns)


def sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.seller_performance(read_tables(spark, data_dir))


# --------------------------------------------------------------------------- views


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.zip_centroids(read_tables(spark, data_dir).geolocation)


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.latest_reviews(read_tables(spark, data_dir).order_reviews)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return V.order_item_totals(t.order_items, t.products, t.translation)


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.order_payment_totals(read_tables(spark, data_dir).order_payments)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers(spark, data_dir)


def seller_signed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.seller_signed_delay(read_tables(spark, data_dir))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.date_dim(read_tables(spark, data_dir).order_headers)


# --------------------------------------------------------------------------- reports


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.headline_kpis(facts(spark, data_dir, "is_late", "total_order_value", "review_score"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_revenue(facts(spark, data_dir, "order_month", "total_order_value"))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_state(facts(spark, data_dir, "customer_state", "total_order_value"))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_performance(facts(spark, data_dir, "main_category", "total_order_value", "review_score"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_categories(facts(spark, data_dir, "main_category", "total_order_value", "review_score"))


def delivery_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delivery_breakdown(facts(spark, data_dir, "is_late"))


def delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_by_state(facts(spark, data_dir, "customer_state", "delivery_delay_days", "is_late"))


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.delay_trend(facts(spark, data_dir, "order_month", "delivery_delay_days", "is_late"))


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_distribution(facts(spark, data_dir, "review_score"))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repeat_customer_rate(facts(spark, data_dir, "customer_unique_id"))


def review_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_by_category(facts(spark, data_dir, "main_category", "review_score"))


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_by_lateness(facts(spark, data_dir, "is_late", "review_score"))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sellers(sellers(spark, data_dir))


def seller_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seller_locations(sellers(spark, data_dir))


def worst_delay_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.worst_delay_sellers(sellers(spark, data_dir))


def late_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_seller_concentration(sellers(spark, data_dir))


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return R.revenue_yoy(V.order_facts(t, "order_month", "total_order_value"), V.date_dim(t.order_headers))


def sliced_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sliced_summary(facts(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_monthly_revenue(facts(spark, data_dir, "order_month", "main_category", "total_order_value"))


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_status_breakdown(facts(spark, data_dir, "order_status", "total_order_value"))


def freight_ratio_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.freight_ratio_by_state(facts(spark, data_dir, "customer_state", "items_price_total", "freight_total"))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_history(facts(spark, data_dir, "customer_unique_id", "customer_state", "order_purchase_timestamp", "total_order_value"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_retention(facts(spark, data_dir, "customer_unique_id", "order_month"))


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return R.delivery_by_route(t, V.order_facts(t, "order_id", "customer_state", "delivery_days", "is_late"))


def seller_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seller_monthly_performance(read_tables(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_mix_by_month(read_tables(spark, data_dir))


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.installment_profile(read_tables(spark, data_dir).order_payments)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_response_time(read_tables(spark, data_dir).order_reviews)


def seller_lateness_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.seller_lateness_outliers(read_tables(spark, data_dir))


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.late_delivery_causes(read_tables(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_affinity(read_tables(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_segments(customer_order_history(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.complaint_words(read_tables(spark, data_dir).order_reviews)


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return WL.open_orders_by_day(read_tables(spark, data_dir).order_headers)


def order_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return WL.order_forecast_by_state(facts(spark, data_dir, "customer_state", "order_purchase_timestamp"))


# --------------------------------------------------------------------------- data quality


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.profile_raw_tables(read_tables(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.primary_key_violations(read_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.foreign_key_violations(read_tables(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.not_null_violations(read_tables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.domain_violations(read_tables(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.key_uniqueness(read_tables(spark, data_dir))


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.exact_repeat_rows(read_tables(spark, data_dir))


def late_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_rule_reconciliation(read_tables(spark, data_dir).order_headers)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return Q.join_fanout(V.order_facts(t, "order_month"), V.date_dim(t.order_headers))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.payment_reconciliation(facts(spark, data_dir, "order_id", "order_status", "total_order_value", "payment_value_total"))


def orders_missing_children(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orders_missing_children(read_tables(spark, data_dir))


def timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.timeline_anomalies(read_tables(spark, data_dir).order_headers)


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.geolocation_outliers(read_tables(spark, data_dir).geolocation)


def customer_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return Q.customer_state_mismatch(t.customers, V.zip_centroids(t.geolocation))


def zip_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zip_city_spellings(read_tables(spark, data_dir).geolocation)


def dedup_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedup_row_counts(read_tables(spark, data_dir))


def view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.view_row_counts(spark, read_tables(spark, data_dir))


# --------------------------------------------------------------------------- robust and approximate


def robust_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = read_tables(spark, data_dir).geolocation
    return robust_centroids(
        geo, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", COORD.scale
    ).withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix")


def zip_centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = read_tables(spark, data_dir).geolocation
    return Q.zip_centroid_drift(V.zip_centroids(geo), robust_zip_centroids(spark, data_dir))


def seller_late_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seller_late_lift(read_tables(spark, data_dir))


def review_score_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_score_by_delay_band(facts(spark, data_dir, "delivery_delay_days", "review_score"))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_month(facts(spark, data_dir, "customer_unique_id", "order_month"))


def approx_seller_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_seller_order_counts(read_tables(spark, data_dir))


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_delivery_days_quantiles(facts(spark, data_dir, "customer_state", "delivery_days"))


# --------------------------------------------------------------------------- loading and publishing


def _output_dir(spark: SparkSession, data_dir: str) -> str:
    """Publishing root for a source folder: under ``marketlens.output.dir`` if set, else
    under the session's checkpoint folder, one sub-folder per source folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_path(spark, "marketlens", f"{data_dir.rstrip('/').split('/')[-1]}-{tag}")


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.load_raw_tables(spark, data_dir, _output_dir(spark, data_dir) + "/raw")


def assign_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.assign_review_keys(read_tables(spark, data_dir).order_reviews)


def review_text_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.review_text_decoding(read_tables(spark, data_dir).order_reviews)


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.validate_and_quarantine(L.read_raw_sources(spark, data_dir), _output_dir(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_marts(L.read_raw_sources(spark, data_dir), _output_dir(spark, data_dir))


def mart_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mart_dictionary(L.read_raw_sources(spark, data_dir), _output_dir(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.refresh_dashboard(L.read_raw_sources(spark, data_dir), _output_dir(spark, data_dir))


def republish_month(spark: SparkSession, data_dir: str, month: str = "2018-08") -> DataFrame:
    out = _output_dir(spark, data_dir)
    raw = L.read_raw_sources(spark, data_dir)
    if P.is_published(spark, out):
        P.validate_and_quarantine(raw, out)
    else:
        P.publish_marts(raw, out)
    return P.republish_month(spark, out, month)


# --------------------------------------------------------------------------- models


def low_review_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.low_review_risk_model(facts(spark, data_dir))


def late_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return M.late_delivery_risk_model(t, V.order_facts(t))


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return M.delivery_days_model(t, V.order_facts(t))


def review_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.review_text_model(read_tables(spark, data_dir).order_reviews)
