"""The denormalised sales fact.

Grain: one row per (item row, review row, payment row) of an order.
Orders without items or reviews drop; orders without payments keep one
row per item x review with NULL payment columns. Repeated input rows are
kept and each multiplies, so every count or mean over the fact is weighted
by that fan-out.

Plan shape. The dimension joins (sellers, products, category translation)
run at item grain, before the order-level fan-out, and drop items whose
category has no English name early. The order-keyed inputs (orders,
items, reviews, payments) then meet on ``order_id``, so they share one
hash partitioning and the three joins need no re-shuffle between them.
The translation table has a fixed size and is broadcast; for sellers and
products the join strategy is left to adaptive execution, which
broadcasts them only when their measured size is below the threshold and
otherwise splits skewed seller partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import STAGE_DATES, clean_products, clean_reviews, forward_fill_orders
from marketlens.schemas import PRODUCT_MEASURES
from marketlens.sources.tables import MarketTables

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "seller_zip_code_prefix",
    "seller_city",
    "seller_state",
    "product_category_name",
    *PRODUCT_MEASURES,
    "review_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "product_category_name_english",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)


def enrich_items(
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    keep_untranslated: bool = False,
) -> DataFrame:
    """Items with their seller, cleaned product and English category (item grain).

    ``keep_untranslated=True`` left-joins the translation, keeping products
    whose category has no English name with a NULL English name.
    """
    how = "left" if keep_untranslated else "inner"
    products_en = products.join(F.broadcast(translation), "product_category_name", how)
    return items.join(sellers, "seller_id").join(products_en, "product_id")


def join_order_level(orders: DataFrame, items_full: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Join enriched items, reviews and payments to their orders; all keyed by ``order_id``."""
    fact = (
        orders.join(items_full, "order_id")
        .join(reviews, "order_id")
        .join(payments, "order_id", "left")
    )
    return fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])


def join_sales_fact(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    translation: DataFrame,
    payments: DataFrame,
    keep_untranslated: bool = False,
) -> DataFrame:
    """Join already-cleaned inputs into the fact (see the module docstring for the grain)."""
    items_full = enrich_items(items, sellers, products, translation, keep_untranslated)
    return join_order_level(orders, items_full, reviews, payments)


def build_sales_fact(tables: MarketTables, keep_untranslated: bool = False, stage_dates: bool = True) -> DataFrame:
    """Clean orders (forward fill), products and reviews, then join the fact.

    ``stage_dates=False`` leaves out the three dates that the forward fill
    fills, and with them its work, for reports that don't read them.
    """
    return join_sales_fact(
        forward_fill_orders(tables.orders) if stage_dates else tables.orders.drop(*STAGE_DATES),
        tables.items,
        tables.sellers,
        clean_products(tables.products),
        clean_reviews(tables.reviews),
        tables.translation,
        tables.payments,
        keep_untranslated=keep_untranslated,
    )
