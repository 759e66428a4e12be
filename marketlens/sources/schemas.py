"""Declared schemas, keys, references and column limits of the nine marketplace sources.

Every job reads its inputs through these declarations, so a source that drifts from them
fails loudly instead of producing plausible wrong numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
I = IntegerType()
TS = TimestampNTZType()
MONEY = DecimalType(10, 2)
SIZE = DecimalType(18, 4)
COORD = DecimalType(18, 15)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _struct(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

SELLERS = _struct(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

PRODUCTS = _struct(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", SIZE),
    ("product_length_cm", SIZE),
    ("product_height_cm", SIZE),
    ("product_width_cm", SIZE),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", COORD),
    ("geolocation_lng", COORD),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

ORDER_HEADERS = _struct(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _struct(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

# Reviews once loaded carry a generated surrogate key in front of the source columns.
KEYED_REVIEWS = StructType([StructField("review_pk", LongType(), False)] + ORDER_REVIEWS.fields)

# The nine sources, in load order (reference tables first, then transactions).
SOURCE_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "product_category_name_translation": CATEGORY_TRANSLATION,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
}

# Declared primary keys; geolocation and the raw reviews have none on purpose.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "product_category_name_translation": ("product_category_name",),
    "products": ("product_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)

# Required columns outside the primary keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_unique_id",),
}


def _limit(column: str) -> int | None:
    """Declared character limit of a string column, or None when it has no limit."""
    if column.endswith("_id") and column not in ("order_item_id",):
        return 64
    if column.endswith("zip_code_prefix"):
        return 10
    if column.endswith("_city") or column.startswith("product_category_name"):
        return 100
    if column.endswith("_state"):
        return 2
    if column in ("order_status", "payment_type"):
        return 20
    return None


# Character limits per table and string column, derived from the naming rules above.
COLUMN_LIMITS: dict[str, dict[str, int]] = {
    table: {
        f.name: _limit(f.name)
        for f in schema.fields
        if isinstance(f.dataType, StringType) and _limit(f.name) is not None
    }
    for table, schema in SOURCE_SCHEMAS.items()
}
