"""Reports over the order fact table and the seller scorecard.

Each report is one aggregation over a view: ``groupBy`` with partial (map-side) aggregation,
so a hot group such as the largest state costs one pre-aggregated row per task. Totals that
a share divides by come from a single global aggregate used as a scalar subquery (one row,
computed once), never from a collected value or a join. Top-k reports sort with ``orderBy(...).limit(k)``, which Spark plans as a
per-task top-k followed by one merge of ``k`` rows per task.

Rounding rules: means and rates are exact and rounded half away from zero (4 places unless
stated); ties in every ranking break on the key, ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.expressions import exact_mean, exact_ratio, exact_share, month_label, rounded_quotient
from marketlens.operators.lines import distinct_by_key
from marketlens.plans import sqltext as q
from marketlens.plans.views import DATE_DIM_SQL, ITEM_LINES_SQL, ORDER_FACTS_SQL, SELLER_PERFORMANCE_SQL, seller_line_rollup
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables

REVENUE = DecimalType(31, 2)
RATE = DecimalType(10, 4)
MEAN_VALUE = DecimalType(20, 4)
DAYS = DecimalType(14, 4)

FACTS_CTE = f"WITH facts AS ({ORDER_FACTS_SQL})"
SELLERS_CTE = f"WITH perf AS ({SELLER_PERFORMANCE_SQL})"


def _revenue(c: str = "total_order_value") -> Column:
    return F.sum(c).cast(REVENUE)


def _on_time_rate() -> Column:
    return exact_share(F.col("is_late") == 0).cast(RATE)


# --------------------------------------------------------------------------- overview


def headline_kpis(facts: DataFrame) -> DataFrame:
    """One row: orders, revenue (with freight), mean review score and on-time rate of
    delivered orders under the whole-day rule."""
    return facts.agg(
        F.count(F.lit(1)).alias("orders_count"),
        _revenue().alias("revenue"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
        _on_time_rate().alias("on_time_rate"),
    )


HEADLINE_KPIS_SQL = f"""{FACTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score,
       CAST({q.share('is_late = 0', 'is_late')} AS DECIMAL(10,4)) AS on_time_rate
FROM facts
"""


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value per purchase month that has orders."""
    return facts.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders_count"),
        _revenue().alias("revenue"),
        exact_mean("total_order_value", 4, 2).cast(MEAN_VALUE).alias("avg_order_value"),
    )


MONTHLY_REVENUE_SQL = f"""{FACTS_CTE}
SELECT order_month, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue,
       CAST({q.mean('total_order_value', 4, 2)} AS DECIMAL(20,4)) AS avg_order_value
FROM facts GROUP BY order_month
"""


def revenue_by_state(facts: DataFrame) -> DataFrame:
    """Revenue and orders per customer state as stored; the NULL state is a group."""
    return facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders_count"), _revenue().alias("revenue")
    )


REVENUE_BY_STATE_SQL = f"""{FACTS_CTE}
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue
FROM facts GROUP BY customer_state
"""


def category_performance(facts: DataFrame) -> DataFrame:
    """Orders, revenue, mean order value and mean review per main category; each order's
    whole value goes to its main category, and orders without lines form the NULL group."""
    return facts.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("orders_count"),
        _revenue().alias("revenue"),
        exact_mean("total_order_value", 4, 2).cast(MEAN_VALUE).alias("avg_order_value"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
    )


CATEGORY_PERFORMANCE_SQL = f"""{FACTS_CTE}
SELECT main_category, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue,
       CAST({q.mean('total_order_value', 4, 2)} AS DECIMAL(20,4)) AS avg_order_value,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score
FROM facts GROUP BY main_category
"""


def _top_k(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str]) -> DataFrame:
    """First ``k`` rows under ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` is planned as a take-ordered: each task keeps its best ``k``
    and one merge of those candidates ranks them, so at most ``k`` rows per task move.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *cols)


def top_categories(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest revenue, ties to the lowest name."""
    perf = category_performance(facts).where(F.col("main_category").isNotNull())
    return _top_k(
        perf,
        [F.col("revenue").desc_nulls_last(), F.col("main_category").asc()],
        k,
        ["main_category", "revenue", "orders_count"],
    )


def _top_k_sql(source: str, order: str, k: int, cols: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols} "
        f"FROM {source} ORDER BY {order} LIMIT {k}"
    )


TOP_CATEGORIES_SQL = f"""{FACTS_CTE},
perf AS (SELECT main_category, CAST(count(*) AS BIGINT) AS orders_count,
                CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue
         FROM facts WHERE main_category IS NOT NULL GROUP BY main_category)
{_top_k_sql('perf', 'revenue DESC NULLS LAST, main_category', 10, 'main_category, revenue, orders_count')}
"""


# --------------------------------------------------------------------------- delivery


def delivery_breakdown(facts: DataFrame) -> DataFrame:
    """Always three rows: on-time, late and undelivered orders, with the on-time and late
    shares of delivered orders."""
    counts = facts.agg(
        F.count_if(F.col("is_late") == 0).alias("on_time"),
        F.count_if(F.col("is_late") == 1).alias("late"),
        F.count_if(F.col("is_late").isNull()).alias("undelivered"),
    )
    delivered = F.col("on_time") + F.col("late")
    rows = F.array(
        F.struct(F.lit("on_time").alias("delivery_status"), F.col("on_time").alias("orders_count"),
                 exact_ratio(F.col("on_time"), delivered, 4).alias("share")),
        F.struct(F.lit("late").alias("delivery_status"), F.col("late").alias("orders_count"),
                 exact_ratio(F.col("late"), delivered, 4).alias("share")),
        F.struct(F.lit("undelivered").alias("delivery_status"), F.col("undelivered").alias("orders_count"),
                 F.lit(None).cast(RATE).alias("share")),
    )
    return counts.select(F.inline(rows)).select(
        "delivery_status", "orders_count", F.col("share").cast(RATE).alias("share_of_delivered")
    )


DELIVERY_BREAKDOWN_SQL = f"""{FACTS_CTE},
c AS (SELECT count(*) FILTER (WHERE is_late = 0) AS on_time, count(*) FILTER (WHERE is_late = 1) AS late,
             count(*) FILTER (WHERE is_late IS NULL) AS undelivered FROM facts)
SELECT 'on_time' AS delivery_status, CAST(on_time AS BIGINT) AS orders_count,
       CAST({q.int_ratio('on_time', 'on_time + late', 4)} AS DECIMAL(10,4)) AS share_of_delivered FROM c
UNION ALL
SELECT 'late', CAST(late AS BIGINT), CAST({q.int_ratio('late', 'on_time + late', 4)} AS DECIMAL(10,4)) FROM c
UNION ALL
SELECT 'undelivered', CAST(undelivered AS BIGINT), CAST(NULL AS DECIMAL(10,4)) FROM c
"""


def _delay_measures() -> list[Column]:
    late = F.col("is_late") == 1
    return [
        F.count("is_late").alias("delivered_orders"),
        exact_mean("is_late", 4).cast(RATE).alias("late_rate"),
        exact_mean("delivery_delay_days", 4).cast(DAYS).alias("avg_delay_days"),
        exact_mean(F.when(late, F.col("delivery_delay_days")), 4).cast(DAYS).alias("avg_late_delay_days"),
    ]


def _delay_measures_sql() -> str:
    return f"""CAST(count(is_late) AS BIGINT) AS delivered_orders,
       CAST({q.mean('is_late', 4)} AS DECIMAL(10,4)) AS late_rate,
       CAST({q.mean('delivery_delay_days', 4)} AS DECIMAL(14,4)) AS avg_delay_days,
       CAST({q.mean('CASE WHEN is_late = 1 THEN delivery_delay_days END', 4)} AS DECIMAL(14,4)) AS avg_late_delay_days"""


def delay_by_state(facts: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, late rate, mean signed delay and mean delay of
    late orders; states without deliveries are kept."""
    return facts.groupBy("customer_state").agg(*_delay_measures())


DELAY_BY_STATE_SQL = f"""{FACTS_CTE}
SELECT customer_state, {_delay_measures_sql()}
FROM facts GROUP BY customer_state
"""


def delay_trend(facts: DataFrame) -> DataFrame:
    """The delay measures per purchase month, grouped on the fact table's own month so no
    calendar join can multiply rows."""
    return facts.groupBy("order_month").agg(*_delay_measures())


DELAY_TREND_SQL = f"""{FACTS_CTE}
SELECT order_month, {_delay_measures_sql()}
FROM facts GROUP BY order_month
"""


# --------------------------------------------------------------------------- customers and reviews


def review_distribution(facts: DataFrame) -> DataFrame:
    """Count and share of reviewed orders per latest review score."""
    scored = facts.where(F.col("review_score").isNotNull())
    per_score = scored.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders_count"))
    total = scored.agg(F.count(F.lit(1))).scalar()
    return per_score.select(
        "review_score", "orders_count", exact_ratio(F.col("orders_count"), total, 4).cast(RATE).alias("share")
    )


REVIEW_DISTRIBUTION_SQL = f"""{FACTS_CTE},
per AS (SELECT review_score, count(*) AS n FROM facts WHERE review_score IS NOT NULL GROUP BY review_score),
tot AS (SELECT count(*) AS total FROM facts WHERE review_score IS NOT NULL)
SELECT review_score, CAST(n AS BIGINT) AS orders_count, CAST({q.int_ratio('n', 'total', 4)} AS DECIMAL(10,4)) AS share
FROM per, tot
"""


def repeat_customer_rate(facts: DataFrame) -> DataFrame:
    """Share of people (``customer_unique_id``) with two or more orders."""
    per_person = facts.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers")
    ).select(
        "customers",
        "repeat_customers",
        exact_ratio(F.col("repeat_customers"), F.col("customers"), 4).cast(RATE).alias("repeat_rate"),
    )


REPEAT_CUSTOMER_RATE_SQL = f"""{FACTS_CTE},
per AS (SELECT customer_unique_id, count(*) AS n FROM facts WHERE customer_unique_id IS NOT NULL GROUP BY 1),
agg AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers FROM per)
SELECT CAST(customers AS BIGINT) AS customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
       CAST({q.int_ratio('repeat_customers', 'customers', 4)} AS DECIMAL(10,4)) AS repeat_rate
FROM agg
"""


def review_by_category(facts: DataFrame) -> DataFrame:
    """Reviewed orders and mean review score per main category, unreviewed categories kept."""
    return facts.groupBy("main_category").agg(
        F.count("review_score").alias("reviewed_orders"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
    )


REVIEW_BY_CATEGORY_SQL = f"""{FACTS_CTE}
SELECT main_category, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score
FROM facts GROUP BY main_category
"""


def review_by_lateness(facts: DataFrame) -> DataFrame:
    """Orders, reviewed orders and mean score for on-time, late and undelivered orders."""
    return facts.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count("review_score").alias("reviewed_orders"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
    )


REVIEW_BY_LATENESS_SQL = f"""{FACTS_CTE}
SELECT is_late, CAST(count(*) AS BIGINT) AS orders_count, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score
FROM facts GROUP BY is_late
"""


# --------------------------------------------------------------------------- sellers


def top_sellers(perf: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue (NULL last), ties to the lowest id."""
    return _top_k(
        perf,
        [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()],
        k,
        ["seller_id", "seller_state", "revenue", "orders_count"],
    )


TOP_SELLERS_SQL = f"""{SELLERS_CTE}
{_top_k_sql('perf', 'revenue DESC NULLS LAST, seller_id', 10, 'seller_id, seller_state, revenue, orders_count')}
"""


def seller_locations(perf: DataFrame) -> DataFrame:
    """Sellers, orders and revenue per known seller coordinate, for the seller map."""
    return perf.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


SELLER_LOCATIONS_SQL = f"""{SELLERS_CTE}
SELECT lat, lng, CAST(count(*) AS BIGINT) AS sellers, CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue
FROM perf WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY lat, lng
"""


def worst_delay_sellers(perf: DataFrame, min_orders: int = 10, k: int = 10) -> DataFrame:
    """Among sellers with at least ``min_orders`` orders, the ``k`` with the longest mean
    delay of late lines (NULL last), ties to the lowest id."""
    return _top_k(
        perf.where(F.col("orders_count") >= min_orders),
        [F.col("avg_delay_days").desc_nulls_last(), F.col("seller_id").asc()],
        k,
        ["seller_id", "avg_delay_days", "late_orders_count", "orders_count"],
    )


WORST_DELAY_SELLERS_SQL = f"""{SELLERS_CTE},
eligible AS (SELECT * FROM perf WHERE orders_count >= 10)
{_top_k_sql('eligible', 'avg_delay_days DESC NULLS LAST, seller_id', 10, 'seller_id, avg_delay_days, late_orders_count, orders_count')}
"""


def late_seller_concentration(perf: DataFrame, min_orders: int = 10, k: int = 10) -> DataFrame:
    """Share and running share of all late lines owed to the ``k`` sellers (with at least
    ``min_orders`` orders) that have the most late lines. The total covers every seller.

    The sellers' counts are stored once and serve both the total and the ranking."""
    shared_dir(perf.sparkSession)
    perf = perf.select("seller_id", "orders_count", "late_orders_count").checkpoint()
    top = _top_k(
        perf.where(F.col("orders_count") >= min_orders),
        [F.col("late_orders_count").desc_nulls_last(), F.col("seller_id").asc()],
        k,
        ["seller_id", "late_orders_count"],
    )
    total = perf.agg(F.sum("late_orders_count")).scalar()
    running = F.sum("late_orders_count").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select(
        "rank",
        "seller_id",
        "late_orders_count",
        exact_ratio(F.col("late_orders_count"), total, 4).cast(RATE).alias("share"),
        exact_ratio(running, total, 4).cast(RATE).alias("running_share"),
    )


LATE_SELLER_CONCENTRATION_SQL = f"""{SELLERS_CTE},
eligible AS (SELECT * FROM perf WHERE orders_count >= 10),
top AS ({_top_k_sql('eligible', 'late_orders_count DESC NULLS LAST, seller_id', 10, 'seller_id, late_orders_count')}),
tot AS (SELECT sum(late_orders_count) AS total FROM perf)
SELECT rank, seller_id, late_orders_count,
       CAST({q.int_ratio('late_orders_count', 'total', 4)} AS DECIMAL(10,4)) AS share,
       CAST({q.int_ratio('sum(late_orders_count) OVER (ORDER BY rank)', 'total', 4)} AS DECIMAL(10,4)) AS running_share
FROM top, tot
"""


# --------------------------------------------------------------------------- calendar-driven


def revenue_yoy(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-free monthly revenue from the calendar beside the same month a year earlier.

    The daily calendar is first reduced to one row per month, so joining it to the monthly
    revenue cannot multiply rows.
    """
    months = calendar.groupBy("year_month").agg(F.first("year").alias("year"), F.first("month").alias("month"))
    revenue = facts.groupBy(F.col("order_month").alias("year_month")).agg(_revenue().alias("revenue"))
    series = months.join(revenue, "year_month", "left").select(
        "year_month", "year", "month", F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue")
    )
    prior = series.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_year_revenue")
    )
    growth = exact_ratio(F.col("revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"), 4, 2, 2)
    return series.join(prior, ["year", "month"], "left").select(
        "year_month",
        "year",
        "month",
        "revenue",
        "prior_year_revenue",
        F.when(F.col("prior_year_revenue") != 0, growth).cast(MEAN_VALUE).alias("yoy_growth"),
    )


REVENUE_YOY_SQL = f"""{FACTS_CTE},
cal AS ({DATE_DIM_SQL}),
months AS (SELECT year_month, any_value(year) AS year, any_value(month) AS month FROM cal GROUP BY year_month),
rev AS (SELECT order_month, sum(total_order_value) AS revenue FROM facts GROUP BY order_month),
series AS (SELECT m.year_month, m.year, m.month, CAST(COALESCE(r.revenue, 0) AS DECIMAL(31,2)) AS revenue
           FROM months m LEFT JOIN rev r ON r.order_month = m.year_month)
SELECT s.year_month, s.year, s.month, s.revenue, p.revenue AS prior_year_revenue,
       CAST(CASE WHEN p.revenue <> 0 THEN
         CAST(sign((s.revenue - p.revenue) * 100) * ((2 * abs(CAST((s.revenue - p.revenue) * 100 AS HUGEINT)) * 10000
              + abs(CAST(p.revenue * 100 AS HUGEINT))) // (2 * abs(CAST(p.revenue * 100 AS HUGEINT))))
              * sign(p.revenue) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) END AS DECIMAL(20,4)) AS yoy_growth
FROM series s LEFT JOIN series p ON p.year = s.year - 1 AND p.month = s.month
"""


def sliced_summary(
    facts: DataFrame,
    by: Sequence[str] = ("customer_state", "main_category"),
    year: int | None = 2018,
    month: int | None = None,
) -> DataFrame:
    """The headline measures per grouping under a year and month slicer.

    The slicer filters on the purchase timestamp as a half-open range, so it reaches the
    Parquet scan as a pushed-down predicate (and prunes month partitions of published facts).
    """
    ts = F.col("order_purchase_timestamp")
    kept = facts
    if year is not None:
        lo_month, hi = (month or 1), None
        lo = F.make_timestamp_ntz(F.lit(year), F.lit(lo_month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        if month is None:
            hi = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        else:
            ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
            hi = F.make_timestamp_ntz(F.lit(ny), F.lit(nm), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        kept = kept.where((ts >= lo) & (ts < hi))
    elif month is not None:
        kept = kept.where(F.month(ts) == month)
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders_count"),
        _revenue().alias("revenue"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
        _on_time_rate().alias("on_time_rate"),
    )


SLICED_SUMMARY_SQL = f"""{FACTS_CTE}
SELECT customer_state, main_category, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score,
       CAST({q.share('is_late = 0', 'is_late')} AS DECIMAL(10,4)) AS on_time_rate
FROM facts WHERE year(order_purchase_timestamp) = 2018
GROUP BY customer_state, main_category
"""


# --------------------------------------------------------------------------- more breakdowns


def category_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Orders and revenue per main category and purchase month (NULL category kept)."""
    return facts.groupBy("main_category", "order_month").agg(
        F.count(F.lit(1)).alias("orders_count"), _revenue().alias("revenue")
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""{FACTS_CTE}
SELECT main_category, order_month, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(total_order_value) AS DECIMAL(31,2)) AS revenue
FROM facts GROUP BY main_category, order_month
"""


def order_status_breakdown(facts: DataFrame) -> DataFrame:
    """Orders, revenue and share of all orders per order status as stored."""
    total = facts.agg(F.count(F.lit(1))).scalar()
    return facts.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders_count"), _revenue().alias("revenue")
    ).select(
        "order_status", "orders_count", "revenue",
        exact_ratio(F.col("orders_count"), total, 4).cast(RATE).alias("share_of_orders"),
    )


ORDER_STATUS_BREAKDOWN_SQL = f"""{FACTS_CTE},
per AS (SELECT order_status, count(*) AS n, sum(total_order_value) AS revenue FROM facts GROUP BY order_status),
tot AS (SELECT count(*) AS total FROM facts)
SELECT order_status, CAST(n AS BIGINT) AS orders_count, CAST(revenue AS DECIMAL(31,2)) AS revenue,
       CAST({q.int_ratio('n', 'total', 4)} AS DECIMAL(10,4)) AS share_of_orders
FROM per, tot
"""


def freight_ratio_by_state(facts: DataFrame) -> DataFrame:
    """Freight as a share of item price per customer state, over orders with both totals."""
    priced = facts.where(F.col("items_price_total").isNotNull() & F.col("freight_total").isNotNull())
    return priced.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("items_price_total").cast(DecimalType(30, 2)).alias("price_total"),
        F.sum("freight_total").cast(DecimalType(30, 2)).alias("freight_total"),
    ).select(
        "customer_state", "orders_count", "price_total", "freight_total",
        exact_ratio(F.col("freight_total"), F.col("price_total"), 4, 2, 2).cast(DAYS).alias("freight_ratio"),
    )


FREIGHT_RATIO_BY_STATE_SQL = f"""{FACTS_CTE},
per AS (SELECT customer_state, count(*) AS n, sum(items_price_total) AS price_total, sum(freight_total) AS freight_total
        FROM facts WHERE items_price_total IS NOT NULL AND freight_total IS NOT NULL GROUP BY customer_state)
SELECT customer_state, CAST(n AS BIGINT) AS orders_count, CAST(price_total AS DECIMAL(30,2)) AS price_total,
       CAST(freight_total AS DECIMAL(30,2)) AS freight_total,
       CAST({q.int_ratio('freight_total * 100', 'price_total * 100', 4)} AS DECIMAL(14,4)) AS freight_ratio
FROM per
"""


def customer_order_history(facts: DataFrame) -> DataFrame:
    """Per person: orders, first and last purchase, total value and distinct states."""
    return facts.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        _revenue().alias("total_value"),
        F.count_distinct("customer_state").alias("states"),
    )


CUSTOMER_ORDER_HISTORY_SQL = f"""{FACTS_CTE}
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS orders_count, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase, CAST(sum(total_order_value) AS DECIMAL(31,2)) AS total_value,
       CAST(count(DISTINCT customer_state) AS BIGINT) AS states
FROM facts WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""


def _month_index(label: Column) -> Column:
    """``yyyy-MM`` label as a running month number (year * 12 + month)."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def cohort_retention(facts: DataFrame) -> DataFrame:
    """People per first-purchase month who order again 0, 1, 2, ... months later.

    Orders are first reduced to distinct (person, month) pairs with map-side partial
    aggregation, so a person with very many orders is a handful of rows before any window;
    the cohort of each person is the minimum month over that small set.
    """
    person_months = (
        facts.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", "order_month")
        .distinct()
    )
    with_cohort = person_months.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    ).withColumn("months_since", _month_index(F.col("order_month")) - _month_index(F.col("cohort_month")))
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", "customers", size.alias("cohort_size"),
    ).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        exact_ratio(F.col("customers"), F.col("cohort_size"), 4).cast(RATE).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""{FACTS_CTE},
pm AS (SELECT DISTINCT customer_unique_id, order_month FROM facts
       WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
c AS (SELECT customer_unique_id, order_month,
             min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM pm),
agg AS (SELECT cohort_month,
               CAST((CAST(substr(order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_month, 6, 2) AS INTEGER))
                  - (CAST(substr(cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_since,
               count(*) AS customers FROM c GROUP BY ALL),
sz AS (SELECT cohort_month, customers AS cohort_size FROM agg WHERE months_since = 0)
SELECT a.cohort_month, a.months_since, CAST(a.customers AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST({q.int_ratio('a.customers', 's.cohort_size', 4)} AS DECIMAL(10,4)) AS retention
FROM agg a JOIN sz s ON s.cohort_month = a.cohort_month
"""


def delivery_by_route(t: Tables, facts: DataFrame) -> DataFrame:
    """Delivery time and late rate per route (seller state to customer state).

    Lines are reduced to (route, order) pairs inside the ``order_id`` partitioning of their
    join with the facts, then counted per route; an order with sellers in two states belongs
    to both routes.
    """
    lines = distinct_by_key(
        t.order_items.select("order_id", "order_item_id", "seller_id"), ["order_id", "order_item_id"]
    )
    sellers = t.sellers.select("seller_id", "seller_state")
    delivered = facts.where(F.col("is_late").isNotNull()).select(
        "order_id", "customer_state", "is_late", "delivery_days"
    )
    per_order = (
        lines.join(sellers, "seller_id", "inner")
        .join(delivered, "order_id", "inner")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.first("is_late").alias("is_late"),
            F.first("delivery_days").alias("delivery_days"),
        )
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        exact_mean("is_late", 4).cast(RATE).alias("late_rate"),
        exact_mean("delivery_days", 4).cast(DAYS).alias("avg_delivery_days"),
    )


DELIVERY_BY_ROUTE_SQL = f"""{FACTS_CTE},
lines AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_items),
per_order AS (
  SELECT s.seller_state, f.customer_state, l.order_id, count(*) AS lines,
         any_value(f.is_late) AS is_late, any_value(f.delivery_days) AS delivery_days
  FROM lines l JOIN sellers s ON s.seller_id = l.seller_id
  JOIN facts f ON f.order_id = l.order_id AND f.is_late IS NOT NULL
  GROUP BY s.seller_state, f.customer_state, l.order_id)
SELECT seller_state, customer_state, CAST(sum(lines) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS orders,
       CAST({q.mean('is_late', 4)} AS DECIMAL(10,4)) AS late_rate,
       CAST({q.mean('delivery_days', 4)} AS DECIMAL(14,4)) AS avg_delivery_days
FROM per_order GROUP BY seller_state, customer_state
"""


def seller_monthly_performance(t: Tables) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue and late lines (raw timestamps)."""
    lines = distinct_by_key(
        t.order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value"),
        ["order_id", "order_item_id"],
    ).join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    orders = t.order_headers.select(
        "order_id",
        month_label("order_purchase_timestamp").alias("order_month"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
    )
    per_order = (
        lines.join(orders, "order_id", "inner")
        .groupBy("seller_id", "order_month", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
            F.count_if(F.col("late")).alias("late_lines"),
        )
    )
    return per_order.groupBy("seller_id", "order_month").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(DecimalType(21, 2)).alias("revenue"),
        F.sum("late_lines").alias("late_lines"),
    )


SELLER_MONTHLY_PERFORMANCE_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_items)
SELECT l.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(sum(l.price + l.freight_value) AS DECIMAL(21,2)) AS revenue,
       CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS BIGINT) AS late_lines
FROM lines l JOIN order_headers o ON o.order_id = l.order_id
WHERE l.seller_id IN (SELECT seller_id FROM sellers)
GROUP BY l.seller_id, order_month
"""


def _distinct_payments(order_payments: DataFrame) -> DataFrame:
    return distinct_by_key(
        order_payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        ["order_id", "payment_sequential"],
    )


def payment_mix_by_month(t: Tables) -> DataFrame:
    """Payments, value and share of the month's value per purchase month and payment type."""

    months = t.order_headers.select("order_id", month_label("order_purchase_timestamp").alias("order_month"))
    per_type = (
        _distinct_payments(t.order_payments)
        .join(months, "order_id", "inner")
        .groupBy("order_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("payment_value"))
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("order_month"))
    return per_type.select(
        "order_month", "payment_type", "payments", F.col("payment_value").cast(DecimalType(20, 2)).alias("payment_value"),
        exact_ratio(F.col("payment_value"), month_total, 4, 2, 2).cast(RATE).alias("share_of_value"),
    )


PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH pays AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments),
per AS (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month, p.payment_type, count(*) AS payments,
               sum(p.payment_value) AS payment_value
        FROM pays p JOIN order_headers o ON o.order_id = p.order_id GROUP BY ALL),
tot AS (SELECT *, sum(payment_value) OVER (PARTITION BY order_month) AS month_total FROM per)
SELECT order_month, payment_type, CAST(payments AS BIGINT) AS payments, CAST(payment_value AS DECIMAL(20,2)) AS payment_value,
       CAST(CASE WHEN month_total <> 0 THEN {q.int_ratio('payment_value * 100', 'month_total * 100', 4)} END AS DECIMAL(10,4)) AS share_of_value
FROM tot
"""


def installment_profile(order_payments: DataFrame) -> DataFrame:
    """Card payments per instalment count (NULL and 0 kept) with total and mean value."""
    cards = _distinct_payments(order_payments).where(F.col("payment_type") == "credit_card")
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(DecimalType(20, 2)).alias("total_value"),
        exact_mean("payment_value", 4, 2).cast(DAYS).alias("avg_value"),
    )


INSTALLMENT_PROFILE_SQL = f"""
WITH pays AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments)
SELECT payment_installments, CAST(count(*) AS BIGINT) AS payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST({q.mean('payment_value', 4, 2)} AS DECIMAL(14,4)) AS avg_value
FROM pays WHERE payment_type = 'credit_card' GROUP BY payment_installments
"""


def _interval_micros(later: Column, earlier: Column) -> Column:
    """Exact microseconds between two zone-less timestamps, from the interval's fields."""
    span = later - earlier
    whole = (
        F.extract(F.lit("DAY"), span).cast("long") * 86_400
        + F.extract(F.lit("HOUR"), span).cast("long") * 3_600
        + F.extract(F.lit("MINUTE"), span).cast("long") * 60
    )
    seconds = F.extract(F.lit("SECOND"), span)
    return (whole.cast(DecimalType(20, 0)) * 1_000_000 + seconds * 1_000_000).cast(DecimalType(38, 0))


def review_response_time(order_reviews: DataFrame) -> DataFrame:
    """Reviews, answered reviews and mean hours to answer per review score (repeats once)."""
    distinct = order_reviews.dropDuplicates()
    micros = _interval_micros(F.col("review_answer_timestamp"), F.col("review_creation_date"))
    answered = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    per = distinct.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(answered).alias("answered"),
        F.sum(F.when(answered, micros)).alias("_micros"),
    )
    return per.select(
        "review_score", "reviews", "answered",
        rounded_quotient(F.col("_micros"), F.col("answered") * 3_600_000_000, 4).cast(DecimalType(20, 4)).alias(
            "avg_response_hours"
        ),
    )


REVIEW_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews),
per AS (SELECT review_score, count(*) AS reviews,
               count(*) FILTER (WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL) AS answered,
               sum(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) AS micros
        FROM r GROUP BY review_score)
SELECT review_score, CAST(reviews AS BIGINT) AS reviews, CAST(answered AS BIGINT) AS answered,
       CAST({q.int_ratio('micros', 'answered * 3600000000', 4)} AS DECIMAL(20,4)) AS avg_response_hours
FROM per
"""


# --------------------------------------------------------------------------- delay and reviews


def _delay_band(days: Column) -> Column:
    """Whole-day delay past the estimate as a band label; NULL delay means undelivered or
    no estimate."""
    return (
        F.when(days.isNull(), "no_delivery")
        .when(days < 0, "early")
        .when(days == 0, "on_the_day")
        .when(days <= 3, "late_1_3")
        .when(days <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )


def review_score_by_delay_band(facts: DataFrame) -> DataFrame:
    """Orders, reviewed orders, mean review score and share of 1-2 star reviews per band of
    whole-day delay: early, on the day, 1-3, 4-7 and 8+ days late, and no delivery."""
    return facts.groupBy(_delay_band(F.col("delivery_delay_days")).alias("delay_band")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count("review_score").alias("reviewed_orders"),
        exact_mean("review_score", 4).cast(RATE).alias("avg_review_score"),
        exact_share(F.col("review_score") <= 2).cast(RATE).alias("low_score_share"),
    )


REVIEW_SCORE_BY_DELAY_BAND_SQL = f"""{FACTS_CTE},
banded AS (SELECT *, CASE WHEN delivery_delay_days IS NULL THEN 'no_delivery'
                          WHEN delivery_delay_days < 0 THEN 'early'
                          WHEN delivery_delay_days = 0 THEN 'on_the_day'
                          WHEN delivery_delay_days <= 3 THEN 'late_1_3'
                          WHEN delivery_delay_days <= 7 THEN 'late_4_7'
                          ELSE 'late_8_plus' END AS delay_band FROM facts)
SELECT delay_band, CAST(count(*) AS BIGINT) AS orders_count, CAST(count(review_score) AS BIGINT) AS reviewed_orders,
       CAST({q.mean('review_score', 4)} AS DECIMAL(10,4)) AS avg_review_score,
       CAST({q.share('review_score <= 2', 'review_score')} AS DECIMAL(10,4)) AS low_score_share
FROM banded GROUP BY delay_band
"""


# --------------------------------------------------------------------------- late sellers


def seller_late_lift(t: Tables, min_orders: int = 10, min_lift: int = 2) -> DataFrame:
    """Sellers with at least ``min_orders`` orders whose share of late lines is at least
    ``min_lift`` times the marketplace's share.

    Lines are the seller scorecard's: distinct lines of known sellers and orders, late when the
    delivery timestamp is after the estimate, out of the lines whose order has both times.
    ``lift`` = (late / timed) / (all late / all timed), exact, 4 places; the threshold is
    applied to the exact ratio. Marketplace totals cover every seller; they and the result come
    from one stored rollup.
    """
    shared_dir(t.sellers.sparkSession)
    rollup = seller_line_rollup(t).join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    rollup = rollup.select("seller_id", "orders_count", "timed_lines", "late_orders_count").checkpoint()
    all_late = rollup.agg(F.sum("late_orders_count")).scalar()
    all_timed = rollup.agg(F.sum("timed_lines")).scalar()
    late, timed = F.col("late_orders_count"), F.col("timed_lines")
    lifted = (late * all_timed) >= (timed * all_late * min_lift)
    return rollup.where((F.col("orders_count") >= min_orders) & (timed > 0) & (all_late > 0) & lifted).select(
        "seller_id",
        "orders_count",
        timed.alias("timed_lines"),
        late.alias("late_lines"),
        exact_ratio(late, timed, 4).cast(RATE).alias("late_share"),
        rounded_quotient(late * all_timed, timed * all_late, 4).cast(DAYS).alias("lift"),
    )


SELLER_LATE_LIFT_SQL = f"""
WITH lines AS ({ITEM_LINES_SQL}),
per_line AS (
  SELECT l.seller_id, l.order_id,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL AS timed
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  WHERE l.seller_id IN (SELECT seller_id FROM sellers)),
per_seller AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders_count, count(*) FILTER (WHERE timed) AS timed_lines,
         count(*) FILTER (WHERE late) AS late_lines FROM per_line GROUP BY seller_id),
tot AS (SELECT sum(late_lines) AS all_late, sum(timed_lines) AS all_timed FROM per_seller)
SELECT seller_id, CAST(orders_count AS BIGINT) AS orders_count, CAST(timed_lines AS BIGINT) AS timed_lines,
       CAST(late_lines AS BIGINT) AS late_lines,
       CAST({q.int_ratio('late_lines', 'timed_lines', 4)} AS DECIMAL(10,4)) AS late_share,
       CAST({q.int_ratio('late_lines * all_timed', 'timed_lines * all_late', 4)} AS DECIMAL(14,4)) AS lift
FROM per_seller, tot
WHERE orders_count >= 10 AND timed_lines > 0 AND all_late > 0
  AND CAST(late_lines AS HUGEINT) * all_timed >= CAST(timed_lines AS HUGEINT) * all_late * 2
"""
