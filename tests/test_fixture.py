"""A hand-worked edge-case data set: every expected value below was derived by hand.

The rows are made up for the test. They cover a delivery at 14:00 on the promised day,
a delivery 36 hours early, an undelivered and an unpaid order, an order with no lines,
an untranslated and a missing category, tied category and payment votes, a NULL-dated
review that wins, two identical-date reviews, a seller without a location, a seller that
sold nothing, and an exact half in a coordinate mean.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens.plans import quality as Q
from marketlens.plans import reports as R
from marketlens.plans import views as V
from marketlens.sources.schemas import SOURCE_SCHEMAS
from marketlens.sources.tables import tables_from_dict


def ts(s: str | None):
    return dt.datetime.fromisoformat(s) if s else None


def _rows(schema, given: list[dict]):
    return [tuple(r.get(f.name) for f in schema.fields) for r in given]


@pytest.fixture(scope="module")
def t(spark):
    data = {
        "customers": [
            dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix="01037", customer_city="sao paulo", customer_state="SP"),
            dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix="01037", customer_city="sao paulo", customer_state="SP"),
            dict(customer_id="c3", customer_unique_id="u2", customer_zip_code_prefix="20040", customer_city="rio de janeiro", customer_state="RJ"),
            dict(customer_id="c4", customer_unique_id="u3", customer_zip_code_prefix="20040", customer_city="rio de janeiro", customer_state="RJ"),
            dict(customer_id="c5", customer_unique_id="u4", customer_zip_code_prefix="30110", customer_city="belo horizonte", customer_state="MG"),
        ],
        "sellers": [
            dict(seller_id="s1", seller_zip_code_prefix="01037", seller_city="sao paulo", seller_state="SP"),
            dict(seller_id="s2", seller_zip_code_prefix="99999", seller_city="curitiba", seller_state="PR"),
            dict(seller_id="s3", seller_zip_code_prefix="20040", seller_city="rio de janeiro", seller_state="RJ"),
        ],
        "product_category_name_translation": [
            dict(product_category_name="beleza_saude", product_category_name_english="health_beauty"),
            dict(product_category_name="cama_mesa_banho", product_category_name_english="bed_bath_table"),
        ],
        "products": [
            dict(product_id="p1", product_category_name="beleza_saude"),
            dict(product_id="p2", product_category_name="cama_mesa_banho"),
            dict(product_id="p3", product_category_name="pc_gamer"),
            dict(product_id="p4"),
        ],
        "geolocation": [
            dict(geolocation_zip_code_prefix="01037", geolocation_lat=D("-23.545620"), geolocation_lng=D("-46.639292"),
                 geolocation_city="são paulo", geolocation_state="SP"),
            dict(geolocation_zip_code_prefix="01037", geolocation_lat=D("-23.545621"), geolocation_lng=D("-46.639294"),
                 geolocation_city="sao paulo", geolocation_state="SP"),
            dict(geolocation_zip_code_prefix="20040", geolocation_lat=D("-22.900000"), geolocation_lng=D("-43.100000"),
                 geolocation_city="rio de janeiro", geolocation_state="RJ"),
        ],
        "order_headers": [
            dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=ts("2018-01-28 10:00:00"),
                 order_delivered_customer_date=ts("2018-02-10 14:00:00"), order_estimated_delivery_date=ts("2018-02-10 00:00:00")),
            dict(order_id="o2", customer_id="c2", order_status="delivered", order_purchase_timestamp=ts("2018-01-30 09:00:00"),
                 order_delivered_customer_date=ts("2018-02-15 08:00:00"), order_estimated_delivery_date=ts("2018-02-12 00:00:00")),
            dict(order_id="o3", customer_id="c3", order_status="delivered", order_purchase_timestamp=ts("2018-02-01 12:00:00"),
                 order_delivered_customer_date=ts("2018-02-08 12:00:00"), order_estimated_delivery_date=ts("2018-02-10 00:00:00")),
            dict(order_id="o4", customer_id="c4", order_status="shipped", order_purchase_timestamp=ts("2018-02-02 08:00:00"),
                 order_estimated_delivery_date=ts("2018-02-20 00:00:00")),
            dict(order_id="o5", customer_id="c5", order_status="canceled", order_purchase_timestamp=ts("2018-02-03 23:59:00"),
                 order_estimated_delivery_date=ts("2018-02-21 00:00:00")),
        ],
        "order_items": [
            dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=D("100.00"), freight_value=D("10.00")),
            dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", price=D("50.00"), freight_value=D("5.00")),
            dict(order_id="o2", order_item_id=1, product_id="p3", seller_id="s1", price=D("200.00"), freight_value=D("20.00")),
            dict(order_id="o3", order_item_id=1, product_id="p4", seller_id="s2", price=D("30.00"), freight_value=D("3.00")),
            dict(order_id="o4", order_item_id=1, product_id="p1", seller_id="s2", price=D("40.00"), freight_value=D("4.00")),
        ],
        "order_payments": [
            dict(order_id="o1", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value=D("100.00")),
            dict(order_id="o1", payment_sequential=2, payment_type="credit_card", payment_installments=3, payment_value=D("65.00")),
            dict(order_id="o2", payment_sequential=1, payment_type="boleto", payment_installments=1, payment_value=D("220.00")),
            dict(order_id="o3", payment_sequential=1, payment_type="credit_card", payment_installments=2, payment_value=D("33.00")),
            dict(order_id="o5", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value=D("15.00")),
        ],
        "order_reviews": [
            dict(review_id="r1", order_id="o1", review_score=2, review_creation_date=ts("2018-02-11 00:00:00")),
            dict(review_id="r2", order_id="o1", review_score=5, review_creation_date=ts("2018-02-13 00:00:00")),
            dict(review_id="r3", order_id="o2", review_score=1),
            dict(review_id="r4", order_id="o2", review_score=3, review_creation_date=ts("2018-02-16 00:00:00")),
            dict(review_id="r5", order_id="o3", review_score=2, review_creation_date=ts("2018-02-09 00:00:00")),
            dict(review_id="r5", order_id="o3", review_score=4, review_creation_date=ts("2018-02-09 00:00:00")),
        ],
    }
    frames = {n: spark.createDataFrame(_rows(SOURCE_SCHEMAS[n], rows), SOURCE_SCHEMAS[n]) for n, rows in data.items()}
    return tables_from_dict(frames)


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_centroids(t):
    got = _by(V.zip_centroids(t.geolocation), "zip_code_prefix")
    assert (got["01037"]["lat"], got["01037"]["lng"], got["01037"]["city"]) == (D("-23.545621"), D("-46.639293"), "sao paulo")
    assert (got["20040"]["lat"], got["20040"]["state"]) == (D("-22.900000"), "RJ")


def test_latest_reviews(t):
    got = {k: v["review_score"] for k, v in _by(V.latest_reviews(t.order_reviews), "order_id").items()}
    assert got == {"o1": 5, "o2": 1, "o3": 4}


def test_order_facts(t):
    got = _by(V.order_facts(t), "order_id")
    cols = ("order_month", "delivery_days", "delivery_delay_days", "is_late", "items_count", "main_category",
            "items_price_total", "freight_total", "total_order_value", "payment_type", "payment_installments_max",
            "payment_value_total", "review_score")
    expected = {
        "o1": ("2018-01", 13, 0, 0, 2, "bed_bath_table", D("150.00"), D("15.00"), D("165.00"), "credit_card", 3, D("165.00"), 5),
        "o2": ("2018-01", 15, 3, 1, 1, "pc_gamer", D("200.00"), D("20.00"), D("220.00"), "boleto", 1, D("220.00"), 1),
        "o3": ("2018-02", 7, -1, 0, 1, "unknown", D("30.00"), D("3.00"), D("33.00"), "credit_card", 2, D("33.00"), 4),
        "o4": ("2018-02", None, None, None, 1, "health_beauty", D("40.00"), D("4.00"), D("44.00"), None, None, None, None),
        "o5": ("2018-02", None, None, None, None, None, None, None, D("0.00"), "voucher", 1, D("15.00"), None),
    }
    assert {k: tuple(v[c] for c in cols) for k, v in got.items()} == expected


def test_seller_views(t):
    perf = _by(V.seller_performance(t), "seller_id")
    assert set(perf) == {"s1", "s2"}
    s1, s2 = perf["s1"], perf["s2"]
    assert (s1["lat"], s1["lng"], s1["orders_count"], s1["revenue"]) == (D("-23.545621"), D("-46.639293"), 2, D("385.00"))
    assert (s1["avg_review_score"], s1["avg_delay_days"], s1["late_orders_count"]) == (D("3.67"), D("1.0"), 3)
    assert (s2["lat"], s2["orders_count"], s2["revenue"], s2["avg_review_score"]) == (None, 2, D("77.00"), D("4.00"))
    assert (s2["avg_delay_days"], s2["late_orders_count"]) == (None, 0)
    signed = _by(V.seller_signed_delay(t), "seller_id")
    assert (signed["s1"]["avg_delay_days"], signed["s2"]["avg_delay_days"]) == (D("1.0"), D("-1.0"))


def test_calendar(t):
    rows = sorted(V.date_dim(t.order_headers).collect(), key=lambda r: r["date"])
    assert [r["date"] for r in rows] == [dt.date(2018, 1, 28) + dt.timedelta(days=i) for i in range(7)]
    assert (rows[0]["day_of_week"], rows[0]["day_name"], rows[0]["month_name"]) == (0, "Sunday   ", "Jan")


def test_reports(t):
    facts = V.order_facts(t)
    k = R.headline_kpis(facts).first()
    assert (k["orders_count"], k["revenue"], k["avg_review_score"], k["on_time_rate"]) == (5, D("462.00"), D("3.3333"), D("0.6667"))
    monthly = {r["order_month"]: r["revenue"] for r in R.monthly_revenue(facts).collect()}
    assert monthly == {"2018-01": D("385.00"), "2018-02": D("77.00")}
    assert R.repeat_customer_rate(facts).first()["repeat_rate"] == D("0.2500")
    breakdown = {r["delivery_status"]: (r["orders_count"], r["share_of_delivered"]) for r in R.delivery_breakdown(facts).collect()}
    assert breakdown == {"on_time": (2, D("0.6667")), "late": (1, D("0.3333")), "undelivered": (2, None)}


def test_quality_counts(spark, t):
    assert Q.primary_key_violations(t).count() == 0
    assert Q.foreign_key_violations(t).count() == 0
    assert Q.not_null_violations(t).count() == 0
    assert Q.domain_violations(t).count() == 0
    counts = {r["view_name"]: r["row_count"] for r in Q.view_row_counts(spark, t).collect()}
    assert counts == {"v_order_facts": 5, "v_geolocation": 2, "v_seller_performance": 2, "v_date_dim": 7}
    dedup = {r["label"]: r["row_count"] for r in Q.dedup_row_counts(t).collect()}
    assert dedup == {"order_reviews": 6, "v_reviews_clean": 3, "geolocation": 3, "v_geolocation": 2}
    keys = {r["key_columns"]: (r["rows"], r["distinct_keys"]) for r in Q.key_uniqueness(t).collect() if r["table_name"] == "order_reviews"}
    assert keys["review_id"] == (6, 5)
    rule = Q.late_rule_reconciliation(t.order_headers).first()
    assert (rule["delivered_orders"], rule["on_time_whole_days"], rule["on_time_timestamps"], rule["differing_orders"]) == (
        3, D("0.6667"), D("0.3333"), 1
    )
    fan = Q.join_fanout(V.order_facts(t), V.date_dim(t.order_headers))
    assert sum(r["joined_rows"] for r in fan.collect()) == 17


def test_fact_and_seller_revenue_agree_without_nulls(t):
    facts = V.order_facts(t).where(F.col("items_count").isNotNull())
    perf = V.seller_performance(t)
    assert facts.agg(F.sum("total_order_value")).first()[0] == perf.agg(F.sum("revenue")).first()[0] == D("462.00")
