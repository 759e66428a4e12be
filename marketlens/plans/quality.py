"""Data-quality jobs: each returns the violations or the counts it checks, as a DataFrame.

The sources arrive with declared keys, references, required columns and length limits that
nothing enforces at load time, so these jobs find what breaks them. Every check is a
grouped aggregation with map-side partial aggregation before its shuffle; references are
checked as an anti join of pre-aggregated child values against the parent keys, so a hot
child value (a seller holding a large share of all lines) is one row by the time it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.functions.expressions import exact_share, whole_days
from marketlens.functions.text import folded
from marketlens.operators.robust_centroid import great_circle_km
from marketlens.plans import sqltext as q
from marketlens.plans import views as V
from marketlens.sources.schemas import (
    COLUMN_LIMITS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
)
from marketlens.sources.tables import Tables

RATE = DecimalType(10, 4)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------------------------- keys


def primary_key_violations(t: Tables) -> DataFrame:
    """Key values that are NULL or on more than one row, for the seven declared keys."""
    frames = t.as_dict()
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        k1 = F.col(keys[0]).cast("string")
        k2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        counted = frames[table].groupBy(k1.alias("key_1"), k2.alias("key_2")).agg(F.count(F.lit(1)).alias("row_count"))
        broken = (F.col("row_count") > 1) | F.col("key_1").isNull()
        if len(keys) > 1:
            broken = broken | F.col("key_2").isNull()
        parts.append(counted.where(broken).select(F.lit(table).alias("table_name"), "key_1", "key_2", "row_count"))
    return _union(parts)


def _pk_sql() -> str:
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        k2 = f"CAST({keys[1]} AS VARCHAR)" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
        null_check = " OR ".join(f"key_{i + 1} IS NULL" for i in range(len(keys)))
        parts.append(
            f"SELECT '{table}' AS table_name, CAST({keys[0]} AS VARCHAR) AS key_1, {k2} AS key_2, "
            f"CAST(count(*) AS BIGINT) AS row_count FROM {table} GROUP BY ALL "
            f"HAVING count(*) > 1 OR {null_check}"
        )
    return "\nUNION ALL\n".join(parts)


PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql()


def foreign_key_violations(t: Tables) -> DataFrame:
    """Non-NULL references that match no parent key, per reference and missing value."""
    frames = t.as_dict()
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        refs = frames[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("child_value")).agg(
            F.count(F.lit(1)).alias("child_rows")
        )
        keys = frames[parent].select(F.col(parent_column).alias("child_value"))
        parts.append(
            refs.join(keys, "child_value", "left_anti").select(
                F.lit(f"{child}.{column}").alias("reference"), "child_value", "child_rows"
            )
        )
    return _union(parts)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS reference, {col} AS child_value, CAST(count(*) AS BIGINT) AS child_rows "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pc in FOREIGN_KEYS
)


def not_null_violations(t: Tables) -> DataFrame:
    """Rows missing a required value outside the keys, identified by their key."""
    frames = t.as_dict()
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        key = PRIMARY_KEYS[table][0]
        for column in columns:
            parts.append(
                frames[table].where(F.col(column).isNull()).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).alias("row_key")
                )
            )
    return _union(parts)


NOT_NULL_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, customer_id AS row_key
FROM customers WHERE customer_unique_id IS NULL
"""


def _too_long(table: str) -> Column:
    """Array of (column_name, value) for the string columns of one row over their limits."""
    checks = [
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, n in COLUMN_LIMITS[table].items()
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def domain_violations(t: Tables) -> DataFrame:
    """String values longer than their declared limit, per table, column and value.

    Each table is scanned once: the over-long values of a row are gathered into an array and
    exploded, then counted per value with partial aggregation.
    """
    frames = t.as_dict()
    parts = []
    for table in SOURCE_SCHEMAS:
        if not COLUMN_LIMITS[table]:
            continue
        bad = frames[table].select(F.explode(_too_long(table)).alias("v")).select("v.column_name", "v.value")
        parts.append(
            bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "column_name", "value", "row_count"
            )
        )
    return _union(parts)


DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {table} WHERE length({c}) > {n} GROUP BY {c}"
    for table, limits in COLUMN_LIMITS.items()
    for c, n in limits.items()
)

# Candidate keys checked by key_uniqueness: (table, key columns).
CANDIDATE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_reviews", ("review_id",)),
    ("order_reviews", ("order_id",)),
    ("order_reviews", ("review_id", "order_id")),
    ("customers", ("customer_unique_id",)),
)


def key_uniqueness(t: Tables) -> DataFrame:
    """Rows against distinct values (no NULL part) and rows with a NULL part, per candidate key."""
    frames = t.as_dict()
    parts = []
    for table, keys in CANDIDATE_KEYS:
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(
            frames[table].agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
                F.count_if(any_null).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                "rows", "distinct_keys", "null_keys",
            )
        )
    return _union(parts)


KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT CASE WHEN {' AND '.join(k + ' IS NOT NULL' for k in keys)} THEN row({', '.join(keys)}) END) AS BIGINT) AS distinct_keys, "
    f"CAST(count(*) FILTER (WHERE {' OR '.join(k + ' IS NULL' for k in keys)}) AS BIGINT) AS null_keys FROM {table}"
    for table, keys in CANDIDATE_KEYS
)


def exact_repeat_rows(t: Tables) -> DataFrame:
    """Rows, distinct rows and repeated copies per raw table (NULLs equal, text exact).

    One shuffle per table: rows are grouped on every column, then the group sizes give
    both counts.
    """
    parts = []
    for table, df in t.as_dict().items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            grouped.agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(table).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                "distinct_rows",
                (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
            )
        )
    return _union(parts)


EXACT_REPEAT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows"
    for table in SOURCE_SCHEMAS
)


# --------------------------------------------------------------------------- delivery rules


def late_rule_reconciliation(order_headers: DataFrame) -> DataFrame:
    """On-time rate by whole days against raw timestamps, and the orders the rules split."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    days = whole_days(delivered, estimate)
    timed = order_headers.where(delivered.isNotNull() & estimate.isNotNull())
    return timed.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        exact_share(days <= 0).cast(RATE).alias("on_time_whole_days"),
        exact_share(delivered <= estimate).cast(RATE).alias("on_time_timestamps"),
        F.count_if((days <= 0) & (delivered > estimate)).alias("differing_orders"),
    )


_DAYS = q.whole_days("order_delivered_customer_date", "order_estimated_delivery_date")
LATE_RULE_RECONCILIATION_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST({q.share(f'{_DAYS} <= 0', 'order_id')} AS DECIMAL(10,4)) AS on_time_whole_days,
       CAST({q.share('order_delivered_customer_date <= order_estimated_delivery_date', 'order_id')} AS DECIMAL(10,4)) AS on_time_timestamps,
       CAST(count(*) FILTER (WHERE {_DAYS} <= 0 AND order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS differing_orders
FROM order_headers
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""


def join_fanout(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Months where joining the daily calendar on year_month would multiply fact rows.

    Both sides are counted per month first and only the counts are joined, so the check
    never produces the multiplied rows it reports.
    """
    fact_rows = facts.groupBy(F.col("order_month")).agg(F.count(F.lit(1)).alias("fact_rows"))
    cal_rows = calendar.groupBy(F.col("year_month").alias("order_month")).agg(F.count(F.lit(1)).alias("calendar_rows"))
    return fact_rows.join(cal_rows, "order_month", "inner").where(F.col("calendar_rows") > 1).select(
        "order_month", "fact_rows", "calendar_rows", (F.col("fact_rows") * F.col("calendar_rows")).alias("joined_rows")
    )


JOIN_FANOUT_SQL = f"""WITH facts AS ({V.ORDER_FACTS_SQL}),
cal AS ({V.DATE_DIM_SQL}),
f AS (SELECT order_month, count(*) AS n FROM facts GROUP BY order_month),
c AS (SELECT year_month, count(*) AS n FROM cal GROUP BY year_month)
SELECT f.order_month, CAST(f.n AS BIGINT) AS fact_rows, CAST(c.n AS BIGINT) AS calendar_rows,
       CAST(f.n * c.n AS BIGINT) AS joined_rows
FROM f JOIN c ON c.year_month = f.order_month WHERE c.n > 1
"""


def payment_reconciliation(facts: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their lines plus freight."""
    paid = F.coalesce(F.col("payment_value_total"), F.lit(0).cast(DecimalType(20, 2)))
    diff = (paid - F.col("total_order_value")).cast(DecimalType(22, 2))
    return facts.select(
        "order_id", "order_status", "total_order_value", "payment_value_total", diff.alias("difference")
    ).where(F.col("difference") != 0)


PAYMENT_RECONCILIATION_SQL = f"""WITH facts AS ({V.ORDER_FACTS_SQL})
SELECT order_id, order_status, total_order_value, payment_value_total,
       CAST(COALESCE(payment_value_total, 0) - total_order_value AS DECIMAL(22,2)) AS difference
FROM facts WHERE COALESCE(payment_value_total, 0) - total_order_value <> 0
"""


def orders_missing_children(t: Tables) -> DataFrame:
    """Orders lacking a line, a payment or a review, with a flag for each kind.

    The three child tables are reduced to their order ids and stacked, so one aggregation
    (with map-side partial aggregation) tells which kinds exist for each order.
    """
    def kind(df: DataFrame, name: str) -> DataFrame:
        flags = [F.lit(k == name).alias(k) for k in ("has_items", "has_payments", "has_review")]
        return df.select("order_id", *flags)

    present = (
        kind(t.order_items, "has_items")
        .unionByName(kind(t.order_payments, "has_payments"))
        .unionByName(kind(t.order_reviews, "has_review"))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*[F.max(k).alias(k) for k in ("has_items", "has_payments", "has_review")])
    )
    flags = [F.coalesce(F.col(k), F.lit(False)).alias(k) for k in ("has_items", "has_payments", "has_review")]
    return (
        t.order_headers.select("order_id", "order_status")
        .join(present, "order_id", "left")
        .select("order_id", "order_status", *flags)
        .where(~(F.col("has_items") & F.col("has_payments") & F.col("has_review")))
    )


ORDERS_MISSING_CHILDREN_SQL = """
SELECT o.order_id, o.order_status,
       EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) AS has_items,
       EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS has_payments,
       EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id) AS has_review
FROM order_headers o
WHERE NOT (has_items AND has_payments AND has_review)
"""


def _timeline_rules() -> list[tuple[str, Column]]:
    """Timeline rules as (anomaly name, condition on an order_headers row)."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    is_delivered = F.col("order_status") == "delivered"
    return [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approval", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        ("delivered_before_purchase", delivered < purchase),
        ("delivered_without_date", is_delivered & delivered.isNull()),
        ("undelivered_with_date", ~F.coalesce(is_delivered, F.lit(False)) & delivered.isNotNull()),
    ]


def timeline_anomalies(order_headers: DataFrame) -> DataFrame:
    """One row per order and broken timeline rule; a NULL time breaks no ordering rule.

    Evaluated in one pass: the names of the broken rules are gathered per row and exploded.
    """
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _timeline_rules()]
    broken = F.filter(F.array(*names), lambda x: x.isNotNull())
    return order_headers.select("order_id", F.explode(broken).alias("anomaly"))


TIMELINE_ANOMALIES_SQL = """
SELECT order_id, 'approved_before_purchase' AS anomaly FROM order_headers WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval' FROM order_headers WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier' FROM order_headers WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_before_purchase' FROM order_headers WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, 'delivered_without_date' FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'undelivered_with_date' FROM order_headers
  WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
"""


# --------------------------------------------------------------------------- locations


def geolocation_outliers(geolocation: DataFrame) -> DataFrame:
    """Postal prefixes with samples outside the country's bounding box (bounds inside)."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = F.when(
        lat.isNotNull() & lng.isNotNull(), (lat < -34) | (lat > 6) | (lng < -74) | (lng > -34)
    )
    return (
        geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count(F.lit(1)).alias("samples"), F.count_if(outside).alias("outside_samples"))
        .where(F.col("outside_samples") > 0)
    )


GEOLOCATION_OUTLIERS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE geolocation_lat < -34 OR geolocation_lat > 6
                                OR geolocation_lng < -74 OR geolocation_lng > -34) AS BIGINT) AS outside_samples
FROM geolocation GROUP BY geolocation_zip_code_prefix
HAVING count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL AND
       (geolocation_lat < -34 OR geolocation_lat > 6 OR geolocation_lng < -74 OR geolocation_lng > -34)) > 0
"""


def customer_state_mismatch(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Customers whose state (trimmed, upper-cased) differs from their prefix's centroid state."""
    cents = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("state").alias("centroid_state"))
    return (
        customers.select("customer_id", "customer_zip_code_prefix", "customer_state")
        .join(cents, "customer_zip_code_prefix", "inner")
        .where(F.col("customer_state").isNotNull() & (F.upper(F.trim("customer_state")) != F.col("centroid_state")))
        .select("customer_id", "customer_zip_code_prefix", "customer_state", "centroid_state")
    )


CUSTOMER_STATE_MISMATCH_SQL = f"""WITH cents AS ({V.ZIP_CENTROIDS_SQL})
SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_state, g.state AS centroid_state
FROM customers c JOIN cents g ON g.zip_code_prefix = c.customer_zip_code_prefix
WHERE c.customer_state IS NOT NULL AND upper(trim(c.customer_state)) <> g.state
"""


# --------------------------------------------------------------------------- view checks


def dedup_row_counts(t: Tables) -> DataFrame:
    """Rows of reviews and geolocation before and after their de-duplicating views."""
    def count(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("label"), "row_count")

    return _union([
        count(t.order_reviews, "order_reviews"),
        count(t.geolocation, "geolocation"),
        count(V.latest_reviews(t.order_reviews), "v_reviews_clean"),
        count(V.zip_centroids(t.geolocation), "v_geolocation"),
    ])


DEDUP_ROW_COUNTS_SQL = f"""
SELECT 'order_reviews' AS label, CAST(count(*) AS BIGINT) AS row_count FROM order_reviews
UNION ALL SELECT 'geolocation', CAST(count(*) AS BIGINT) FROM geolocation
UNION ALL SELECT 'v_reviews_clean', CAST(count(*) AS BIGINT) FROM ({V.LATEST_REVIEWS_SQL})
UNION ALL SELECT 'v_geolocation', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)
"""

def register_views(spark: SparkSession, t: Tables) -> dict[str, DataFrame]:
    """Expose the five analysis views by name for SQL users, replacing earlier definitions."""
    centroids = V.zip_centroids(t.geolocation)
    views = {
        "v_order_facts": V.order_facts(t),
        "v_geolocation": centroids,
        "v_seller_performance": V.seller_performance(t, centroids),
        "v_reviews_clean": V.latest_reviews(t.order_reviews),
        "v_date_dim": V.date_dim(t.order_headers),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, t: Tables) -> DataFrame:
    """Register the views, then count four of them through SQL (the review view is not counted)."""
    register_views(spark, t)
    return spark.sql(
        """
        SELECT 'v_order_facts' AS view_name, count(*) AS row_count FROM v_order_facts
        UNION ALL SELECT 'v_geolocation', count(*) FROM v_geolocation
        UNION ALL SELECT 'v_seller_performance', count(*) FROM v_seller_performance
        UNION ALL SELECT 'v_date_dim', count(*) FROM v_date_dim
        """
    )


VIEW_ROW_COUNTS_SQL = f"""
SELECT 'v_order_facts' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM order_headers
UNION ALL SELECT 'v_geolocation', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)
UNION ALL SELECT 'v_seller_performance', CAST(count(*) AS BIGINT) FROM ({V.SELLER_PERFORMANCE_SQL})
UNION ALL SELECT 'v_date_dim', CAST(count(*) AS BIGINT) FROM ({V.DATE_DIM_SQL})
"""



def zip_city_spellings(geolocation: DataFrame) -> DataFrame:
    """Postal prefixes whose samples spell the city several ways: raw spellings, cities after
    normalization (trim, lower case, accents removed) and the normalized city on most rows.

    Rows are first counted per (prefix, raw city) with partial aggregation; only the distinct
    spellings pass through the Python normalizer, and the mapping is joined back.
    """
    counts = (
        geolocation.where(F.col("geolocation_city").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), F.col("geolocation_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spellings = counts.select("city").distinct().select("city", folded(F.col("city")).alias("norm"))
    per_norm = counts.join(spellings, "city", "inner").groupBy("zip_code_prefix", "norm").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("raw")
    )
    best = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("norm").alias("norm")))
    return (
        per_norm.groupBy("zip_code_prefix")
        .agg(
            F.sum("raw").alias("raw_spellings"),
            F.count(F.lit(1)).alias("normalized_cities"),
            best.alias("best"),
        )
        .where(F.col("raw_spellings") > 1)
        .select("zip_code_prefix", "raw_spellings", "normalized_cities", F.col("best.norm").alias("top_city"))
    )


def zip_centroid_drift(centroids: DataFrame, robust: DataFrame) -> DataFrame:
    """Per postal prefix: the plain mean centroid, the robust centroid and the distance in
    km between them, so prefixes dragged away by stray samples stand out. Prefixes whose
    samples all lack coordinates have no robust centre and are left out."""
    plain = centroids.select("zip_code_prefix", F.col("lat").alias("mean_lat"), F.col("lng").alias("mean_lng"))
    robust_cols = robust.select(
        "zip_code_prefix", F.col("lat").alias("robust_lat"), F.col("lng").alias("robust_lng"),
        "samples", "kept_samples",
    )
    drift = great_circle_km(
        F.col("mean_lat").cast("double"), F.col("mean_lng").cast("double"), F.col("robust_lat"), F.col("robust_lng")
    )
    return plain.join(robust_cols, "zip_code_prefix", "inner").select(
        "zip_code_prefix", "mean_lat", "mean_lng", "robust_lat", "robust_lng", "samples", "kept_samples",
        F.round(drift, 3).alias("drift_km"),
    )
