"""Further marketplace views: seller logistics and ratings, category revenue, freight, payments,
review answers and returning buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import baskets, lateness
from marketlens.operators import payments as P
from marketlens.operators import reports as R
from marketlens.session import new_run_dir, write_table
from marketlens.sources.tables import load_tables


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.seller_delivery_performance(t.items, t.orders)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.category_revenue_share(t.items, t.orders, t.products, t.translation)


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return R.review_response_time(load_tables(spark, root).reviews)


def repeat_buyer_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.repeat_buyer_rate_by_state(t.orders, t.customers)


def seller_rating_vs_lateness(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.seller_rating_vs_lateness(t.items, t.orders, t.reviews)


def freight_ratio_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.freight_ratio_by_state(t.items, t.orders, t.customers)


def delivery_promise_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_promise_accuracy(load_tables(spark, root).orders)


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.buyer_cohort_retention(t.orders, t.customers)


def payment_installments_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.payment_installments_profile(load_tables(spark, root).payments)


def category_voucher_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return P.category_voucher_revenue(t.items, t.payments, t.products, t.translation)


def freight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return P.freight_by_distance(t.items, t.orders, t.customers, t.sellers, t.geolocation)


def order_payment_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every order's reconciliation; those that aren't balanced are also written to ``target/unbalanced``."""
    t = load_tables(spark, root)
    target = target or new_run_dir(spark, "order_payment_reconciliation")
    checked = write_table(P.order_payment_reconciliation(t.orders, t.items, t.payments), f"{target}/orders")
    write_table(checked.where("result != 'balanced'"), f"{target}/unbalanced")
    return checked


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return baskets.sales_cube(t.items, t.orders, t.customers, t.products, t.translation)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(load_tables(spark, root).items)


def seller_cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return baskets.seller_cohort_revenue(t.items, t.orders)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return lateness.late_delivery_risk(t.orders, t.items, t.customers, t.sellers)


SALES_CUBE_SQL = (
    "WITH i AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items), "
    "f AS (SELECT i.order_id, i.price, i.freight_value, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, "
    "c.customer_state AS state, t.product_category_name_english AS category FROM i "
    "LEFT JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN customers c ON o.customer_id = c.customer_id "
    "LEFT JOIN products p ON i.product_id = p.product_id "
    "LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) "
    "SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END, "
    "CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'all') AS level, month, state, category, "
    "count(DISTINCT order_id) AS orders, count(*) AS items, sum(price) AS revenue, sum(freight_value) AS freight "
    "FROM f GROUP BY CUBE (month, state, category)"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH p AS (SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.order_id) AS orders "
    "FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2) "
    "SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_product_id, orders FROM p "
    "WINDOW w AS (PARTITION BY product_id ORDER BY orders DESC, other_product_id) QUALIFY row_number() OVER w <= 10"
)
SELLER_COHORT_REVENUE_SQL = (
    "WITH s AS (SELECT i.seller_id, i.price, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month "
    "FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i JOIN shop_orders o ON i.order_id = o.order_id), "
    "c AS (SELECT seller_id, min(month) AS cohort_month FROM s GROUP BY 1) "
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, "
    "count(DISTINCT seller_id) AS sellers, sum(price) AS revenue FROM s JOIN c USING (seller_id) GROUP BY 1, 2"
)
SELLER_RATING_VS_LATENESS_SQL = (
    "WITH r AS (SELECT order_id, sum(review_score) AS s, count(*) AS n FROM order_reviews "
    "WHERE review_score IS NOT NULL AND NOT isnan(review_score) GROUP BY 1), "
    "h AS (SELECT i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date AS carrier, r.s, r.n "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN r ON r.order_id = i.order_id "
    "WHERE o.order_delivered_carrier_date IS NOT NULL AND i.seller_id IS NOT NULL) "
    "SELECT seller_id, count(*) AS items_handed_over, "
    "(count(*) FILTER (WHERE carrier > shipping_limit_date)) / count(*) AS late_share, "
    "sum(s) / sum(n) AS avg_score FROM h GROUP BY 1"
)
FREIGHT_RATIO_BY_STATE_SQL = (
    "SELECT c.customer_state AS state, count(*) AS items, sum(i.price) AS revenue, sum(i.freight_value) AS freight, "
    "sum(i.freight_value) / sum(i.price) AS freight_ratio "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id "
    "WHERE c.customer_state IS NOT NULL GROUP BY 1"
)
SELLER_DELIVERY_PERFORMANCE_SQL = (
    "SELECT i.seller_id, count(*) AS items_handed_over, "
    "count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_handovers, "
    "avg((epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at)) / 86400.0) AS avg_handover_days "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    "WHERE o.order_delivered_carrier_date IS NOT NULL AND i.seller_id IS NOT NULL GROUP BY 1"
)
CATEGORY_REVENUE_SHARE_SQL = (
    "WITH per AS (SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, "
    "CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, t.product_category_name_english AS category, "
    "count(*) AS items, sum(i.price) AS revenue "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    "JOIN products p ON i.product_id = p.product_id "
    "JOIN category_translation t ON p.product_category_name = t.product_category_name "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT year, month, category, items, revenue, revenue / sum(revenue) OVER (PARTITION BY year, month) AS share "
    "FROM per"
)
REVIEW_RESPONSE_TIME_SQL = (
    "SELECT CAST(review_score AS INTEGER) AS score, count(*) AS reviews, "
    "avg((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0) AS avg_answer_hours "
    "FROM order_reviews WHERE review_score IS NOT NULL AND NOT isnan(review_score) GROUP BY 1"
)
REPEAT_BUYER_RATE_BY_STATE_SQL = (
    "WITH per AS (SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS orders "
    "FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id "
    "WHERE c.customer_state IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT customer_state AS state, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers, "
    "(count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate FROM per GROUP BY 1"
)
