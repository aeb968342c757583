"""Cleaning jobs: the cleaned reviews, products and orders the sales fact is built on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning as C
from marketlens.plans.fact import CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL, ORDERS_FORWARD_FILL_SQL
from marketlens.sources.tables import load_tables


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_reviews(load_tables(spark, root).reviews)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with 'otros' for missing categories and exact medians for missing measures."""
    return C.clean_products(load_tables(spark, root).products)


def product_median_fill_approx(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`clean_products` with ``percentile_approx`` medians (rank error about n / 10000)."""
    return C.clean_products(load_tables(spark, root).products, exact=False)


def orders_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return C.forward_fill_orders(load_tables(spark, root).orders)


def orders_fill_by_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose missing dates are filled from the same buyer's previous orders, which may have been bought jointly."""
    t = load_tables(spark, root)
    return C.fill_orders_by_buyer(t.orders, t.customers)


ORDERS_FORWARD_FILL_ORDERED_SQL = (
    "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date "
    f"FROM ({ORDERS_FORWARD_FILL_SQL})"
)

ORDERS_FILL_BY_BUYER_SQL = (
    "SELECT order_id, customer_id, customer_unique_id, order_status, order_purchase_timestamp, "
    + ", ".join(
        f"CASE WHEN customer_unique_id IS NULL THEN {c} ELSE last_value({c} IGNORE NULLS) OVER w END AS {c}" for c in C.STAGE_DATES
    )
    + ", order_estimated_delivery_date FROM shop_orders LEFT JOIN customers USING (customer_id) "
    "WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

__all__ = [
    "clean_reviews",
    "clean_products",
    "product_median_fill_approx",
    "orders_forward_fill",
    "orders_fill_by_buyer",
    "CLEAN_REVIEWS_SQL",
    "CLEAN_PRODUCTS_SQL",
    "ORDERS_FORWARD_FILL_ORDERED_SQL",
    "ORDERS_FILL_BY_BUYER_SQL",
]
