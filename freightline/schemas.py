"""Schemas of the raw landing files, the star-schema warehouse and the BI export.

Every reader in the library binds to these explicit types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw order lines as an order system lands them, one row per file line.
ORDER_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("product_card_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("order_city", T.StringType()),
        T.StructField("order_date_dateorders", T.StringType()),
        T.StructField("shipping_date_dateorders", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("days_for_shipment_scheduled", T.IntegerType()),
        T.StructField("days_for_shipping_real", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("benefit_per_order", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("f_name", T.StringType()),
        T.StructField("l_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("product_card_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("order_city", T.StringType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_card_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("shipping_date", T.TimestampNTZType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("days_scheduled", T.IntegerType()),
        T.StructField("days_real", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("benefit_per_order", T.DoubleType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("order_quantity", T.IntegerType()),
        T.StructField("late_delivery_risk", T.IntegerType()),
    ]
)

# What the sender says each landing file held.
LANDING_MANIFEST = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("expected_lines", T.LongType()),
        T.StructField("checksum", T.LongType()),
    ]
)

# Warehouse tables in the order they are created and loaded: dimensions first, then facts.
STAR_TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_location": DIM_LOCATION,
    "fact_orders": FACT_ORDERS,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "landing_manifest": LANDING_MANIFEST,
    **STAR_TABLES,
}

# File order of raw lines: a landing (loaded_at, source_file), then the line inside its file.
LINE_ORDER = ("loaded_at", "source_file", "line_no")
# A physical line of a landing; rows equal on these columns are verbatim copies.
LINE_KEY = ("source_file", "line_no", "loaded_at")
LANDING_KEY = ("source_file", "loaded_at")

GEOGRAPHY = ("market", "order_region", "order_country", "order_city")

# Raw customer attributes and their dimension names.
CUSTOMER_ATTRIBUTES = {
    "customer_fname": "f_name",
    "customer_lname": "l_name",
    "customer_segment": "segment",
    "customer_city": "city",
    "customer_state": "state",
    "customer_country": "country",
}
PRODUCT_ATTRIBUTES = ("product_name", "category_name", "department_name", "product_price")

# Raw line columns renamed on their way into the fact table.
FACT_RENAMES = {
    "days_for_shipment_scheduled": "days_scheduled",
    "days_for_shipping_real": "days_real",
    "sales": "sales_amount",
    "order_item_quantity": "order_quantity",
}

# The order statuses an order system may send, spelled exactly.
ORDER_STATUSES = (
    "COMPLETE",
    "PENDING_PAYMENT",
    "PROCESSING",
    "PENDING",
    "CLOSED",
    "ON_HOLD",
    "CANCELED",
    "SUSPECTED_FRAUD",
    "PAYMENT_REVIEW",
)

# Local date-time format of the raw order and shipping date texts.
RAW_DATETIME_FORMAT = "M/d/yyyy H:mm"
