"""Report jobs: each takes a session and a source folder and returns a lazy result.

Fact reports build the sales fact lazily; Catalyst prunes the fact's
columns to those a report reads. Each job has a SQL statement of the same
result beside it, over views named like the source tables, used to check
the job in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import reports as R
from marketlens.plans.fact import CLEAN_REVIEWS_SQL, over_fact, report_fact, sales_fact
from marketlens.session import materialize
from marketlens.sources.tables import load_tables

# ------------------------------------------------------------------ fact-based


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten English categories with the most fact rows."""
    return R.top_categories(report_fact(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_category(report_fact(spark, root))


def first_20_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.first_categories(report_fact(spark, root), 20)


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_per_customer(report_fact(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_customers(report_fact(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.status_counts(report_fact(spark, root))


def satisfaction_shares(spark: SparkSession, root: str) -> DataFrame:
    return R.satisfaction_shares(report_fact(spark, root))


def avg_score_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_score_by_customer(report_fact(spark, root))


def avg_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.avg_score_by_category(report_fact(spark, root))


def top_rated_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.top_rated_categories(report_fact(spark, root))


def items_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return R.items_by_seller(report_fact(spark, root))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return R.top_sellers(report_fact(spark, root))


def delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_time(sales_fact(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_sales(report_fact(spark, root))


def monthly_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales pivoted by year; the monthly table is written once, so the
    fact is built once for both the year list and the pivot."""
    monthly = materialize(spark, R.monthly_sales(report_fact(spark, root)), "monthly_sales")
    years = sorted(r["year"] for r in monthly.select("year").distinct().collect())
    return R.pivot_years(monthly, years)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_weekday(report_fact(spark, root))


# ----------------------------------------------------------------- table-based


def customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.customers_by_state(load_tables(spark, root).customers)


def sellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.sellers_by_state(load_tables(spark, root).sellers)


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_type_counts(load_tables(spark, root).payments)


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_by_weekday(load_tables(spark, root).orders)


def orders_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return R.orders_by_time_of_day(load_tables(spark, root).orders)


def purchase_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return R.purchase_date_parts(load_tables(spark, root).orders)


def orders_per_person(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.orders_per_person(t.orders, t.customers)


def distinct_buyers_by_state_approx(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.distinct_buyers_by_state_approx(t.orders, t.customers)


def delivery_time_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.delivery_time_by_state(t.orders, t.customers)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.monthly_revenue(t.items, t.orders)


def review_classes(spark: SparkSession, root: str) -> DataFrame:
    return R.review_classes(load_tables(spark, root).reviews)


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return R.untranslated_categories(t.products, t.translation, t.items)


# ------------------------------------------------------------------------- SQL

_CLASS_SQL = "CASE WHEN review_score >= 4 THEN 'Excelente!' WHEN review_score = 3 THEN 'Buena' ELSE 'Mala' END"
_WEEKDAY_SQL = "(isodow(order_purchase_timestamp) - 1)"

SALES_BY_CATEGORY_SQL = over_fact(
    "SELECT product_category_name_english AS category, count(*) AS sales FROM fact "
    "WHERE product_category_name_english IS NOT NULL GROUP BY 1"
)
TOP_CATEGORIES_SQL = over_fact(
    "SELECT product_category_name_english AS category, count(*) AS sales FROM fact "
    "WHERE product_category_name_english IS NOT NULL GROUP BY 1 ORDER BY sales DESC, category LIMIT 10"
)
FIRST_20_CATEGORIES_SQL = over_fact(
    "SELECT CAST(row_number() OVER (ORDER BY sales DESC, category) AS INTEGER) AS rank, category, sales FROM ("
    "SELECT product_category_name_english AS category, count(*) AS sales FROM fact "
    "WHERE product_category_name_english IS NOT NULL GROUP BY 1 ORDER BY sales DESC, category LIMIT 20)"
)
ORDERS_PER_CUSTOMER_SQL = over_fact(
    "SELECT customer_id, count(*) AS total_ordered FROM fact WHERE customer_id IS NOT NULL GROUP BY 1"
)
TOP_CUSTOMERS_SQL = over_fact(
    "SELECT customer_id, count(*) AS total_ordered FROM fact WHERE customer_id IS NOT NULL GROUP BY 1 "
    "ORDER BY total_ordered DESC, customer_id LIMIT 10"
)
STATUS_COUNTS_SQL = over_fact(
    "SELECT order_status, count(*) AS rows FROM fact WHERE order_status IS NOT NULL GROUP BY 1"
)
SATISFACTION_SHARES_SQL = over_fact(
    f"SELECT review_class, rows, rows / sum(rows) OVER () AS share FROM ("
    f"SELECT {_CLASS_SQL} AS review_class, count(*) AS rows FROM fact GROUP BY 1)"
)
AVG_SCORE_BY_CUSTOMER_SQL = over_fact(
    "SELECT customer_id, avg(review_score) AS avg_score FROM fact WHERE customer_id IS NOT NULL GROUP BY 1"
)
AVG_SCORE_BY_CATEGORY_SQL = over_fact(
    "SELECT product_category_name_english AS category, avg(review_score) AS avg_score, count(*) AS rows "
    "FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1"
)
TOP_RATED_CATEGORIES_SQL = over_fact(
    "SELECT category, avg_score FROM (SELECT product_category_name_english AS category, "
    "avg(review_score) AS avg_score FROM fact WHERE product_category_name_english IS NOT NULL GROUP BY 1) "
    "WHERE avg_score IS NOT NULL ORDER BY avg_score DESC, category LIMIT 10"
)
ITEMS_BY_SELLER_SQL = over_fact(
    "SELECT seller_id, count(*) AS items FROM fact WHERE seller_id IS NOT NULL GROUP BY 1"
)
TOP_SELLERS_SQL = over_fact(
    "SELECT seller_id, count(*) AS items FROM fact WHERE seller_id IS NOT NULL GROUP BY 1 "
    "ORDER BY items DESC, seller_id LIMIT 10"
)
DELIVERY_TIME_SQL = over_fact(
    "SELECT order_id, CAST(epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp) AS BIGINT) "
    "AS delivery_seconds FROM fact"
)
MONTHLY_SALES_SQL = over_fact(
    "SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, "
    "CAST(month(order_purchase_timestamp) AS INTEGER) AS month, "
    "monthname(order_purchase_timestamp) AS month_name, count(*) AS sales FROM fact "
    "WHERE year(order_purchase_timestamp) > 2016 GROUP BY 1, 2, 3"
)
SALES_BY_WEEKDAY_SQL = over_fact(
    f"SELECT CAST({_WEEKDAY_SQL} AS INTEGER) AS weekday, dayname(order_purchase_timestamp) AS day_name, "
    "count(*) AS sales FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"
)
CUSTOMERS_BY_STATE_SQL = (
    "SELECT customer_state AS state, count(*) AS customers FROM customers "
    "WHERE customer_state IS NOT NULL GROUP BY 1"
)
SELLERS_BY_STATE_SQL = (
    "SELECT seller_state AS state, count(*) AS sellers FROM sellers WHERE seller_state IS NOT NULL GROUP BY 1"
)
PAYMENT_TYPE_COUNTS_SQL = (
    "SELECT payment_type, count(*) AS payments FROM order_payments WHERE payment_type IS NOT NULL GROUP BY 1"
)
ORDERS_BY_WEEKDAY_SQL = (
    f"SELECT CAST({_WEEKDAY_SQL} AS INTEGER) AS weekday, "
    f"['Lun','Mar','Mier','Jue','Vier','Sab','Dom'][{_WEEKDAY_SQL} + 1] AS label, count(*) AS orders "
    "FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"
)
_BUCKET_SQL = (
    "CASE WHEN hour(order_purchase_timestamp) <= 6 THEN 0 WHEN hour(order_purchase_timestamp) <= 12 THEN 1 "
    "WHEN hour(order_purchase_timestamp) <= 18 THEN 2 ELSE 3 END"
)
_TIME_DAY_SQL = f"['Madrugrada','Mañana','Tarde','Noche'][{_BUCKET_SQL} + 1]"
ORDERS_BY_TIME_OF_DAY_SQL = (
    f"SELECT CAST({_BUCKET_SQL} AS INTEGER) AS bucket, {_TIME_DAY_SQL} AS time_of_day, count(*) AS orders "
    "FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"
)
PURCHASE_DATE_PARTS_SQL = (
    "SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS order_purchase_year, "
    "CAST(month(order_purchase_timestamp) AS INTEGER) AS order_purchase_month, "
    "strftime(order_purchase_timestamp, '%b') AS order_purchase_month_name, "
    "strftime(order_purchase_timestamp, '%Y%m') AS order_purchase_year_month, "
    "strftime(order_purchase_timestamp, '%Y%m%d') AS order_purchase_date, "
    "CAST(day(order_purchase_timestamp) AS INTEGER) AS order_purchase_day, "
    f"CAST({_WEEKDAY_SQL} AS INTEGER) AS order_purchase_dayofweek, "
    "strftime(order_purchase_timestamp, '%a') AS order_purchase_dayofweek_name, "
    "CAST(hour(order_purchase_timestamp) AS INTEGER) AS order_purchase_hour, "
    f"{_TIME_DAY_SQL} AS order_purchase_time_day FROM shop_orders"
)
ORDERS_PER_PERSON_SQL = (
    "SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, "
    "min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase "
    "FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id "
    "WHERE c.customer_unique_id IS NOT NULL GROUP BY 1"
)
DELIVERY_TIME_BY_STATE_SQL = (
    "SELECT c.customer_state AS state, count(*) AS orders, "
    "avg((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400.0) AS avg_delivery_days, "
    "count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders "
    "FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id "
    "WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL "
    "AND c.customer_state IS NOT NULL GROUP BY 1"
)
MONTHLY_REVENUE_SQL = (
    "SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, "
    "CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, count(*) AS items, "
    "sum(i.price) AS revenue, sum(i.freight_value) AS freight "
    "FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    "WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"
)
REVIEW_CLASSES_SQL = (
    "SELECT review_id, order_id, review_score, "
    f"{_CLASS_SQL} AS review_class FROM ({CLEAN_REVIEWS_SQL})"
)
UNTRANSLATED_CATEGORIES_SQL = (
    "WITH lost AS (SELECT product_id, product_category_name FROM products p "
    "WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation t "
    "WHERE t.product_category_name = p.product_category_name)) "
    "SELECT l.product_category_name, count(DISTINCT l.product_id) AS products, "
    "count(i.product_id) AS items FROM lost l LEFT JOIN order_items i ON i.product_id = l.product_id GROUP BY 1"
)
