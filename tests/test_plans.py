"""Physical-plan checks over every batch job.

Jobs must stay JVM-side (no Python UDF except the Unicode folding of city spellings), never
plan a cartesian product or a nested-loop join, never read the review text columns unless
the job is about that text, and push the month slicer down to the order scan.
"""

from __future__ import annotations

import pytest

from marketlens import jobs

BATCH_JOBS = [
    "zip_centroids", "latest_reviews", "order_item_totals", "order_payment_totals", "order_facts",
    "seller_performance", "seller_signed_delay", "date_dim", "headline_kpis", "monthly_revenue",
    "revenue_by_state", "category_performance", "top_categories", "delivery_breakdown", "delay_by_state",
    "delay_trend", "review_distribution", "repeat_customer_rate", "review_by_category", "review_by_lateness",
    "top_sellers", "seller_locations", "worst_delay_sellers", "late_seller_concentration", "revenue_yoy",
    "sliced_summary", "category_monthly_revenue", "order_status_breakdown", "freight_ratio_by_state",
    "customer_order_history", "cohort_retention", "delivery_by_route", "seller_monthly_performance",
    "payment_mix_by_month", "installment_profile", "review_response_time", "primary_key_violations",
    "foreign_key_violations", "not_null_violations", "domain_violations", "key_uniqueness", "exact_repeat_rows",
    "late_rule_reconciliation", "join_fanout", "payment_reconciliation", "orders_missing_children",
    "timeline_anomalies", "geolocation_outliers", "customer_state_mismatch", "zip_city_spellings",
    "dedup_row_counts", "approx_distinct_customers_by_month", "approx_seller_order_counts",
    "approx_delivery_days_quantiles", "review_text_decoding", "assign_review_keys",
    "seller_late_lift", "review_score_by_delay_band",
]

# Jobs whose purpose involves every column of the raw reviews, text included.
READS_REVIEW_TEXT = {"review_text_decoding", "exact_repeat_rows", "assign_review_keys", "review_response_time"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name != "zip_city_spellings":
        assert "EvalPython" not in plan
    if name not in READS_REVIEW_TEXT:
        assert "review_comment_message" not in plan


def test_month_slicer_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.sliced_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "order_headers.parquet" in line][0]
    assert "order_purchase_timestamp" in scan.split("PushedFilters:")[1].split("]")[0]


@pytest.mark.parametrize("name", ["monthly_revenue", "delivery_breakdown", "category_monthly_revenue"])
def test_reviews_are_not_read_without_need(spark, sf001, name):
    assert "order_reviews.parquet" not in _plan(getattr(jobs, name)(spark, sf001))


# Which of customers and products the figures of a report come from.
TABLES_USED = {
    "headline_kpis": "", "monthly_revenue": "", "delivery_breakdown": "", "delay_trend": "", "review_distribution": "",
    "review_by_lateness": "", "revenue_yoy": "", "order_status_breakdown": "", "join_fanout": "", "payment_reconciliation": "",
    "review_score_by_delay_band": "", "category_performance": "products", "top_categories": "products",
    "review_by_category": "products", "category_monthly_revenue": "products", "revenue_by_state": "customers",
    "freight_ratio_by_state": "customers", "customer_order_history": "customers", "delay_by_state": "customers",
}


@pytest.mark.parametrize("name", sorted(TABLES_USED))
def test_reports_read_only_what_they_use(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    read = [table for table in ("customers", "products") if f"/{table}.parquet" in plan]
    assert read == TABLES_USED[name].split()
    assert ("product_category_name_translation.parquet" in plan) == ("products" in read)
