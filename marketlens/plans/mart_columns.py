"""What the published marts hold: a description of each mart, and type and meaning of its columns.

The descriptions are stored in the catalog with the marts, so that ``DESCRIBE order_facts`` shows
them to the people who build reports.
"""

MART_NOTES = {
    "order_facts": "One row per order, of any status",
    "zip_centroids": "One location per postal prefix",
    "latest_reviews": "The most recent review of each order",
    "seller_performance": "One row per seller with a line in an existing order; measures count lines",
    "date_dim": "Every day from the first to the last purchase",
}

MART_COLUMNS = {
    "order_facts": [
        ("order_id", "string", "Order"),
        ("customer_id", "string", "Customer record of this order"),
        ("customer_unique_id", "string", "Person, the same over several orders"),
        ("customer_city", "string", "City as recorded"),
        ("customer_state", "string", "State as recorded"),
        ("customer_zip_code_prefix", "string", "Postal prefix, leading zeros kept"),
        ("order_status", "string", "Status at export"),
        ("order_purchase_timestamp", "timestamp_ntz", "Purchase"),
        ("order_month", "string", "Month of purchase, yyyy-MM"),
        ("order_delivered_customer_date", "timestamp_ntz", "Delivery; empty if not delivered"),
        ("order_estimated_delivery_date", "timestamp_ntz", "Promised delivery date"),
        ("delivery_days", "int", "Whole 24-hour days from purchase to delivery"),
        ("delivery_delay_days", "int", "Whole 24-hour days from promise to delivery; negative if early"),
        ("is_late", "int", "1 if at least one whole day late, 0 if not, empty if not delivered"),
        ("items_count", "bigint", "Lines"),
        ("main_category", "string", "Category of most lines"),
        ("items_price_total", "decimal(20,2)", "Sum of line prices"),
        ("freight_total", "decimal(20,2)", "Sum of freight"),
        ("total_order_value", "decimal(21,2)", "Prices and freight; 0 without lines"),
        ("payment_type", "string", "Type of most payments"),
        ("payment_installments_max", "int", "Highest number of instalments"),
        ("payment_value_total", "decimal(20,2)", "Sum of payments"),
        ("review_score", "int", "Score of the latest review, 1 to 5"),
    ],
    "zip_centroids": [
        ("zip_code_prefix", "string", "Postal prefix, leading zeros kept"),
        ("lat", "decimal(10,6)", "Mean latitude of its samples"),
        ("lng", "decimal(10,6)", "Mean longitude of its samples"),
        ("city", "string", "City of most samples"),
        ("state", "string", "State of most samples"),
    ],
    "latest_reviews": [
        ("order_id", "string", "Order"),
        ("review_score", "int", "Score, 1 to 5"),
        ("review_creation_date", "timestamp_ntz", "Day the review was asked for"),
    ],
    "seller_performance": [
        ("seller_id", "string", "Seller"),
        ("seller_city", "string", "City as recorded"),
        ("seller_state", "string", "State as recorded"),
        ("lat", "decimal(10,6)", "Latitude of the postal prefix"),
        ("lng", "decimal(10,6)", "Longitude of the postal prefix"),
        ("orders_count", "bigint", "Distinct orders"),
        ("revenue", "decimal(21,2)", "Prices and freight of all lines"),
        ("avg_review_score", "decimal(10,2)", "Mean review score over lines"),
        ("avg_delay_days", "decimal(10,1)", "Mean whole days of delay over late lines"),
        ("late_orders_count", "bigint", "Lines delivered after the promised time"),
    ],
    "date_dim": [
        ("date", "date", "Day"),
        ("year", "int", "Year"),
        ("month", "int", "Month, 1 to 12"),
        ("month_name", "string", "Short English month name"),
        ("year_month", "string", "yyyy-MM, as order_month"),
        ("quarter", "int", "Quarter, 1 to 4"),
        ("day_of_week", "int", "0 for Sunday to 6 for Saturday"),
        ("day_name", "string", "English weekday, padded to nine characters"),
    ],
}
