"""The analysis views: per-order rollups, the order fact table, seller scorecards,
postal-code centroids and the calendar.

Each function maps input DataFrames to one DataFrame and is lazy; Catalyst inlines the
rollups into the consumers, prunes unread columns and pushes filters into the scans.
Reference SQL in DuckDB's dialect sits beside each view as a constant named after it.

Shuffle layout. ``order_facts`` joins the orders to their customers first (one shuffle of
the narrow header rows on ``customer_id``), then to the three per-order rollups, which are
already hash-partitioned on ``order_id`` by their own aggregation, so the final joins add no
exchange on their side. The seller views aggregate per ``(seller_id, order_id)`` inside the
``order_id`` partitioning of the line/order join and only then shuffle on ``seller_id`` with
map-side partial sums, so a seller holding a large share of all lines costs one small
pre-aggregated row per map task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.expressions import exact_mean, exact_ratio, month_label, whole_days
from marketlens.operators.lines import distinct_by_key
from marketlens.plans import sqltext as q
from marketlens.plans.mart_columns import MART_COLUMNS
from marketlens.sources.schemas import COORD
from marketlens.sources.tables import Tables

UNKNOWN_CATEGORY = "unknown"
FACT_COLUMNS = [name for name, _, _ in MART_COLUMNS["order_facts"]]


# --------------------------------------------------------------------------- centroids


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One location per postal prefix: exact mean coordinates (6 places) and the most
    frequent city and state, voted separately, ties to the lowest value."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        exact_mean("geolocation_lat", 6, COORD.scale).cast(DecimalType(10, 6)).alias("lat"),
        exact_mean("geolocation_lng", 6, COORD.scale).cast(DecimalType(10, 6)).alias("lng"),
        F.mode("geolocation_city", True).alias("city"),
        F.mode("geolocation_state", True).alias("state"),
    )


def _mode_cte(name: str, source: str, key: str, value: str) -> str:
    return (
        f"{name} AS (SELECT k, v FROM (SELECT {key} AS k, {value} AS v, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {value}) AS rn FROM {source} "
        f"WHERE {value} IS NOT NULL GROUP BY {key}, {value}) WHERE rn = 1)"
    )


ZIP_CENTROIDS_SQL = f"""
WITH {_mode_cte('city_vote', 'geolocation', 'geolocation_zip_code_prefix', 'geolocation_city')},
{_mode_cte('state_vote', 'geolocation', 'geolocation_zip_code_prefix', 'geolocation_state')},
means AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         CAST({q.mean('geolocation_lat', 6, 15)} AS DECIMAL(10,6)) AS lat,
         CAST({q.mean('geolocation_lng', 6, 15)} AS DECIMAL(10,6)) AS lng
  FROM geolocation GROUP BY geolocation_zip_code_prefix)
SELECT m.zip_code_prefix, m.lat, m.lng, c.v AS city, s.v AS state
FROM means m
LEFT JOIN city_vote c ON c.k IS NOT DISTINCT FROM m.zip_code_prefix
LEFT JOIN state_vote s ON s.k IS NOT DISTINCT FROM m.zip_code_prefix
"""


# --------------------------------------------------------------------------- reviews


def latest_reviews(order_reviews: DataFrame) -> DataFrame:
    """The most recent review of each order.

    Latest creation date wins and a NULL date ranks before every date; then the latest answer
    (NULL last), the highest review id, the highest score. Grouped by ``order_id`` only, so a
    review id filed under two orders can win in both; the NULL order id is one group.
    """
    # A grouped maximum, unlike a window, has one row per order that the optimizer knows of: it
    # drops the join to this rollup, and the scan, where a report uses no review.
    newest = F.max(
        F.struct(
            F.col("review_creation_date").isNull().alias("undated"),
            "review_creation_date",
            "review_answer_timestamp",
            "review_id",
            "review_score",
        )
    )
    return (
        order_reviews.groupBy("order_id")
        .agg(newest.alias("newest"))
        .select("order_id", "newest.review_score", "newest.review_creation_date")
    )


LATEST_REVIEWS_SQL = """
SELECT order_id, review_score, review_creation_date FROM (
  SELECT order_id, review_score, review_creation_date,
         row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS FIRST,
           review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
           review_score DESC NULLS LAST) AS rn
  FROM order_reviews) WHERE rn = 1
"""


# --------------------------------------------------------------------------- per-order rollups


def category_labels(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``product_id`` with its English category, else its original category."""
    return products.select("product_id", "product_category_name").join(
        translation.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("category_label"),
    )


def order_item_totals(order_items: DataFrame, products: DataFrame, translation: DataFrame, labels: bool = True) -> DataFrame:
    """Per order of ``order_items``: lines, price and freight totals and, with ``labels``, the
    category label held by most lines (ties to the lowest label; ``unknown`` when a line has none)."""
    # Repeats are dropped before the product join: the join is then followed by the
    # order_id shuffle of the rollup, which leaves adaptive execution free to split the
    # partition of a very popular product.
    lines = distinct_by_key(
        order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value"),
        ["order_id", "order_item_id"],
    )
    totals = [
        F.count(F.lit(1)).alias("items_count"),
        F.sum("price").alias("items_price_total"),
        F.sum("freight_value").alias("freight_total"),
    ]
    if labels:
        lines = lines.join(category_labels(products, translation), "product_id", "left")
        totals.append(F.mode(F.coalesce("category_label", F.lit(UNKNOWN_CATEGORY)), True).alias("main_category"))
    return lines.groupBy("order_id").agg(*totals)


ITEM_LINES_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items
"""

ORDER_ITEM_TOTALS_SQL = f"""
WITH lines AS ({ITEM_LINES_SQL}),
labelled AS (
  SELECT l.*, COALESCE(t.product_category_name_english, p.product_category_name, '{UNKNOWN_CATEGORY}') AS label
  FROM lines l
  LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name),
{_mode_cte('label_vote', 'labelled', 'order_id', 'label')}
SELECT l.order_id, CAST(count(*) AS BIGINT) AS items_count,
       CAST(sum(price) AS DECIMAL(20,2)) AS items_price_total,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_total,
       any_value(v.v) AS main_category
FROM labelled l LEFT JOIN label_vote v ON v.k = l.order_id
GROUP BY l.order_id
"""


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Per order of ``order_payments``: total paid, highest instalment count and the payment
    type held by most payments (ties to the lowest type)."""
    pays = distinct_by_key(
        order_payments.select(
            "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
        ),
        ["order_id", "payment_sequential"],
    )
    return pays.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.mode("payment_type", True).alias("payment_type"),
    )


PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments
"""

ORDER_PAYMENT_TOTALS_SQL = f"""
WITH pays AS ({PAYMENTS_SQL}),
{_mode_cte('type_vote', 'pays', 'order_id', 'payment_type')}
SELECT p.order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value_total,
       max(payment_installments) AS payment_installments_max, any_value(v.v) AS payment_type
FROM pays p LEFT JOIN type_vote v ON v.k = p.order_id
GROUP BY p.order_id
"""


# --------------------------------------------------------------------------- order facts


CUSTOMER_COLUMNS = ("customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix")


def order_facts(t: Tables, *columns: str) -> DataFrame:
    """The order-grain fact table: every order with its customer, delivery measures, line
    and payment rollups and latest review score. No status is excluded.

    ``columns`` limits it to those named. The optimizer drops scans and rollups of columns that
    nobody reads, but it cannot tell that customers and products have one row per key, so these
    are joined only when a column of theirs is wanted.
    """
    headers = t.order_headers.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    if not columns or set(columns) & set(CUSTOMER_COLUMNS):
        headers = headers.join(t.customers.select("customer_id", *CUSTOMER_COLUMNS), "customer_id", "left")
    items = order_item_totals(t.order_items, t.products, t.translation, labels=not columns or "main_category" in columns)
    pays = order_payment_totals(t.order_payments)
    reviews = latest_reviews(t.order_reviews).select("order_id", "review_score")
    joined = headers.join(items, "order_id", "left").join(pays, "order_id", "left").join(reviews, "order_id", "left")
    return with_measures(joined, *columns)


def with_measures(joined: DataFrame, *columns: str) -> DataFrame:
    """The fact table, or ``columns`` of it, from orders that already have their customer, rollups and review score."""
    delivered = F.col("order_delivered_customer_date")
    delay = whole_days(delivered, "order_estimated_delivery_date")
    money = DecimalType(20, 2)
    price, freight = (F.coalesce(F.col(c), F.lit(0).cast(money)) for c in ("items_price_total", "freight_total"))
    computed = {
        "order_month": month_label("order_purchase_timestamp"),
        "delivery_days": whole_days(delivered, "order_purchase_timestamp"),
        "delivery_delay_days": delay,
        "is_late": F.when(delivered.isNull(), F.lit(None).cast("int")).when(delay > 0, F.lit(1)).otherwise(F.lit(0)),
        "total_order_value": price + freight,
    }
    return joined.select(*(computed.get(c, F.col(c)).alias(c) for c in columns or FACT_COLUMNS))


ORDER_FACTS_SQL = f"""
WITH item_totals AS ({ORDER_ITEM_TOTALS_SQL}),
pay_totals AS ({ORDER_PAYMENT_TOTALS_SQL}),
latest AS ({LATEST_REVIEWS_SQL})
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       c.customer_zip_code_prefix, o.order_status, o.order_purchase_timestamp,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       {q.whole_days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS delivery_days,
       {q.whole_days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} AS delivery_delay_days,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
            WHEN {q.whole_days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} > 0 THEN 1
            ELSE 0 END AS is_late,
       i.items_count, i.main_category, i.items_price_total, i.freight_total,
       CAST(COALESCE(i.items_price_total, 0) + COALESCE(i.freight_total, 0) AS DECIMAL(21,2)) AS total_order_value,
       p.payment_type, p.payment_installments_max, p.payment_value_total, r.review_score
FROM order_headers o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN item_totals i ON i.order_id = o.order_id
LEFT JOIN pay_totals p ON p.order_id = o.order_id
LEFT JOIN latest r ON r.order_id = o.order_id
"""


# --------------------------------------------------------------------------- sellers


def seller_line_rollup(t: Tables) -> DataFrame:
    """Per seller id: line-weighted measures over distinct lines whose order exists.

    Lines and orders meet on ``order_id``; measures are first summed per (seller, order)
    inside that partitioning and then per seller, so the distinct-order count needs no
    separate distinct aggregation.
    """
    lines = distinct_by_key(
        t.order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value"),
        ["order_id", "order_item_id"],
    )
    orders = t.order_headers.select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    scores = latest_reviews(t.order_reviews).select("order_id", "review_score")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    late = delivered > estimate
    delay = whole_days(delivered, estimate)
    per_line = lines.join(orders, "order_id", "inner").join(scores, "order_id", "left").select(
        "seller_id",
        "order_id",
        (F.col("price") + F.col("freight_value")).alias("line_value"),
        F.col("review_score").cast("long").alias("score"),
        late.alias("late"),
        delay.cast("long").alias("delay"),
    )
    per_order = per_line.groupBy("seller_id", "order_id").agg(
        F.sum("line_value").alias("revenue"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored_lines"),
        F.count_if(F.col("late")).alias("late_lines"),
        F.sum(F.when(F.col("late"), F.col("delay"))).alias("late_delay_sum"),
        F.sum("delay").alias("delay_sum"),
        F.count("delay").alias("timed_lines"),
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored_lines").alias("scored_lines"),
        F.sum("late_lines").alias("late_orders_count"),
        F.sum("late_delay_sum").alias("late_delay_sum"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("timed_lines").alias("timed_lines"),
    )


def seller_scorecard(rollup: DataFrame, sellers: DataFrame, centroids: DataFrame, signed: bool = False) -> DataFrame:
    """Place and measures of each known seller of ``rollup``, which has the columns of ``seller_line_rollup``.

    The mean delay covers late lines only, or every delivered line if ``signed``.
    """
    cents = centroids.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), "lat", "lng")
    known = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    joined = rollup.join(known, "seller_id", "inner").join(cents, "seller_zip_code_prefix", "left")
    if signed:
        delay_days = exact_ratio(F.col("delay_sum"), F.col("timed_lines"), 1)
    else:
        delay_days = exact_ratio(F.col("late_delay_sum"), F.col("late_orders_count"), 1)
    cols = [
        "seller_id",
        "seller_city",
        "seller_state",
        "lat",
        "lng",
        "orders_count",
        F.col("revenue").cast(DecimalType(21, 2)).alias("revenue"),
        exact_ratio(F.col("score_sum"), F.col("scored_lines"), 2).cast(DecimalType(10, 2)).alias("avg_review_score"),
        delay_days.cast(DecimalType(10, 1)).alias("avg_delay_days"),
    ]
    if not signed:
        cols.append("late_orders_count")
    return joined.select(*cols)


def _seller_view(t: Tables, centroids: DataFrame | None, signed: bool) -> DataFrame:
    places = centroids if centroids is not None else zip_centroids(t.geolocation)
    return seller_scorecard(seller_line_rollup(t), t.sellers, places, signed)


def seller_performance(t: Tables, centroids: DataFrame | None = None) -> DataFrame:
    """Per seller with at least one line of an existing order: location, distinct orders,
    revenue, mean review (2 places), mean whole-day delay of late lines (1 place) and late
    lines. Late here compares raw timestamps, so a same-day delivery after midnight is late,
    and every measure is weighted by line, not by order."""
    return _seller_view(t, centroids, signed=False)


def seller_signed_delay(t: Tables, centroids: DataFrame | None = None) -> DataFrame:
    """The superseded seller view: mean signed whole-day delay over every delivered line,
    early ones included, with no late count; kept for comparison."""
    return _seller_view(t, centroids, signed=True)


def _seller_sql(signed: bool) -> str:
    delay = q.whole_days("o.order_delivered_customer_date", "o.order_estimated_delivery_date")
    late = "o.order_delivered_customer_date > o.order_estimated_delivery_date"
    if signed:
        avg_delay = q.mean("delay", 1)
        extra = ""
    else:
        avg_delay = q.int_ratio("sum(delay) FILTER (WHERE late)", "count(*) FILTER (WHERE late)", 1)
        extra = ", CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders_count"
    return f"""
WITH lines AS ({ITEM_LINES_SQL}),
latest AS ({LATEST_REVIEWS_SQL}),
cents AS ({ZIP_CENTROIDS_SQL}),
per_line AS (
  SELECT l.seller_id, l.order_id, l.price + l.freight_value AS line_value, r.review_score,
         {late} AS late, {delay} AS delay
  FROM lines l JOIN order_headers o ON o.order_id = l.order_id
  LEFT JOIN latest r ON r.order_id = l.order_id),
agg AS (
  SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders_count,
         CAST(sum(line_value) AS DECIMAL(21,2)) AS revenue,
         CAST({q.mean('review_score', 2)} AS DECIMAL(10,2)) AS avg_review_score,
         CAST({avg_delay} AS DECIMAL(10,1)) AS avg_delay_days{extra}
  FROM per_line GROUP BY seller_id)
SELECT s.seller_id, s.seller_city, s.seller_state, c.lat, c.lng, a.orders_count, a.revenue,
       a.avg_review_score, a.avg_delay_days{', a.late_orders_count' if not signed else ''}
FROM agg a JOIN sellers s ON s.seller_id = a.seller_id
LEFT JOIN cents c ON c.zip_code_prefix = s.seller_zip_code_prefix
"""


SELLER_PERFORMANCE_SQL = _seller_sql(signed=False)
SELLER_SIGNED_DELAY_SQL = _seller_sql(signed=True)


# --------------------------------------------------------------------------- calendar


def date_dim(order_headers: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date, both included.

    The bounds are a single global aggregate (partial per task, one row to merge); the
    day rows are generated from that one row, so the calendar never scans the orders twice.
    """
    bounds = order_headers.agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("lo"),
        F.max(F.to_date("order_purchase_timestamp")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
    )


DATE_DIM_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS year_month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(strftime(d, '%A'), 9, ' ') AS day_name
FROM (SELECT unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)),
                                    max(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS d
      FROM order_headers)
WHERE d IS NOT NULL
"""
