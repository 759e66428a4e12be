"""Reports with non-default parameters: other slicers and groupings, other k and
minimum-order thresholds, checked against the reference SQL with the same parameters."""

from __future__ import annotations

from marketlens.plans import reports as R
from marketlens.plans import views as V
from marketlens.sources.tables import read_tables
from oracle import compare


def test_sliced_summary_by_status_for_one_month(spark, sf001):
    facts = V.order_facts(read_tables(spark, sf001))
    got = R.sliced_summary(facts, by=["order_status"], year=2017, month=11)
    sql = (
        R.SLICED_SUMMARY_SQL.replace("SELECT customer_state, main_category,", "SELECT order_status,")
        .replace("GROUP BY customer_state, main_category", "GROUP BY order_status")
        .replace("WHERE year(order_purchase_timestamp) = 2018",
                 "WHERE year(order_purchase_timestamp) = 2017 AND month(order_purchase_timestamp) = 11")
    )
    compare(got, sf001, sql)


def test_sliced_summary_without_year(spark, sf001):
    facts = V.order_facts(read_tables(spark, sf001))
    got = R.sliced_summary(facts, by=["customer_state", "main_category"], year=None)
    compare(got, sf001, R.SLICED_SUMMARY_SQL.replace("WHERE year(order_purchase_timestamp) = 2018", ""))


def test_top_k_parameters(spark, sf001):
    t = read_tables(spark, sf001)
    facts, perf = V.order_facts(t), V.seller_performance(t)
    compare(R.top_categories(facts, k=3), sf001, R.TOP_CATEGORIES_SQL.replace("LIMIT 10", "LIMIT 3"))
    compare(R.top_sellers(perf, k=4), sf001, R.TOP_SELLERS_SQL.replace("LIMIT 10", "LIMIT 4"))
    compare(
        R.worst_delay_sellers(perf, min_orders=30, k=5),
        sf001,
        R.WORST_DELAY_SELLERS_SQL.replace("orders_count >= 10", "orders_count >= 30").replace("LIMIT 10", "LIMIT 5"),
    )
    compare(
        R.late_seller_concentration(perf, min_orders=30, k=5),
        sf001,
        R.LATE_SELLER_CONCENTRATION_SQL.replace("orders_count >= 10", "orders_count >= 30").replace("LIMIT 10", "LIMIT 5"),
    )


def test_seller_late_lift_parameters(spark, sf001):
    t = read_tables(spark, sf001)
    sql = R.SELLER_LATE_LIFT_SQL.replace("orders_count >= 10", "orders_count >= 20").replace(
        "* all_late * 2", "* all_late * 1"
    )
    compare(R.seller_late_lift(t, min_orders=20, min_lift=1), sf001, sql)
