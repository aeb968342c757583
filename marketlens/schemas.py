"""Declared schemas of the ten marketplace source tables.

Every table is read with these names and types, so a renamed or retyped
column fails at load time instead of turning into silent nulls later on.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()
TS = T.TimestampNTZType()
B = T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", S),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

SHOP_ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", D),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS = _schema(("product_id", S), ("product_category_name", S), *[(m, D) for m in PRODUCT_MEASURES])

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

STATE_BOUNDARIES = _schema(
    ("sigla", S),
    ("state_name", S),
    ("geometry", B),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "geolocation": GEOLOCATION,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
    "state_boundaries": STATE_BOUNDARIES,
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
