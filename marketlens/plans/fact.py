"""Sales-fact jobs over a folder of source tables.

``sales_fact_build`` cleans orders (forward fill), products (category and
median fills) and reviews (text fills, NaN scores), joins the fact at
item x review x payment grain and writes it as a parquet table under the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.fact import build_sales_fact
from marketlens.schemas import PRODUCT_MEASURES
from marketlens.session import new_run_dir, write_table
from marketlens.sources.tables import load_tables


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact over the tables under ``root``."""
    return build_sales_fact(load_tables(spark, root))


def report_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact without the dates of approval and delivery, which most reports don't read: a lazy plan."""
    return build_sales_fact(load_tables(spark, root), stage_dates=False)


def sales_fact_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the fact and write it to ``target`` (a new run folder by default); return the table."""
    path = target or f"{new_run_dir(spark, 'sales_fact')}/sales_fact"
    return write_table(sales_fact(spark, root), path)


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_FILLED_ORDER_COLUMNS = (
    "customer_id",
    "order_status",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Forward-filled orders: every column but the order keys takes the last
# non-null value at or above the row in (purchase time, order id) order.
ORDERS_FORWARD_FILL_SQL = (
    "SELECT order_id, "
    + ", ".join(
        f"last_value({c} IGNORE NULLS) OVER w AS {c}" if c in _FILLED_ORDER_COLUMNS else c
        for c in (
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    )
    + " FROM shop_orders WINDOW w AS (ORDER BY order_purchase_timestamp, order_id"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

# Products with 'otros' for a missing category and exact medians for missing measures.
CLEAN_PRODUCTS_SQL = (
    "SELECT p.product_id, coalesce(p.product_category_name, 'otros') AS product_category_name, "
    + ", ".join(f"coalesce({_no_nan('p.' + m)}, m.{m}) AS {m}" for m in PRODUCT_MEASURES)
    + " FROM products p CROSS JOIN (SELECT "
    + ", ".join(f"median({_no_nan(m)}) AS {m}" for m in PRODUCT_MEASURES)
    + " FROM products) m"
)

# Reviews with fill text for missing title and message, NaN scores as NULL.
CLEAN_REVIEWS_SQL = (
    "SELECT review_id, order_id, "
    + _no_nan("review_score")
    + " AS review_score, coalesce(review_comment_title, 'None') AS review_comment_title, "
    "coalesce(review_comment_message, 'No Comment') AS review_comment_message, "
    "review_creation_date, review_answer_timestamp FROM order_reviews"
)

# The sales fact: item x review x payment rows of cleaned inputs.
SALES_FACT_SQL = f"""
WITH o AS ({ORDERS_FORWARD_FILL_SQL}),
     p AS ({CLEAN_PRODUCTS_SQL}),
     r AS ({CLEAN_REVIEWS_SQL})
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       s.seller_zip_code_prefix, s.seller_city, s.seller_state, p.product_category_name,
       {", ".join("p." + m for m in PRODUCT_MEASURES)},
       r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
       r.review_creation_date, r.review_answer_timestamp, t.product_category_name_english,
       pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value
FROM o
JOIN order_items i ON o.order_id = i.order_id
JOIN sellers s ON i.seller_id = s.seller_id
JOIN p ON i.product_id = p.product_id
JOIN r ON o.order_id = r.order_id
JOIN category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN order_payments pay ON o.order_id = pay.order_id
"""


def over_fact(select: str) -> str:
    """SQL that runs ``select`` (reading ``fact``) over the sales fact."""
    return f"WITH fact AS ({SALES_FACT_SQL}) {select}"
