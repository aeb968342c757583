"""Streaming jobs over the marketplace tables.

Each job streams one source table into running counts under ``target``
(a folder that persists between runs) with its checkpoint in
``target/_checkpoint``; calling it again resumes where it stopped. Each
run ends by writing the current counts as a committed snapshot table under
``target/snapshots``. Without a target the job runs once, into a fresh
folder under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import default_stop_words
from marketlens.operators.text import review_tokens
from marketlens.schemas import ORDER_ITEMS, ORDER_REVIEWS, SHOP_ORDERS
from marketlens.session import new_run_dir
from marketlens.streaming import counts as S


def stream_order_status_counts(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Running orders per status."""
    orders = S.stream_table(spark, root, "shop_orders", SHOP_ORDERS, files_per_batch)
    schema = S.run_to_table(S.running_counts(orders, ["order_status"], "orders"), target, f"{target}/_checkpoint")
    S.compact(spark, target, ["order_status"], "orders", min_epochs=1)
    return S.current_counts(spark, target, ["order_status"], "orders", schema)


def stream_daily_item_counts(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Running items per shipping-limit day; late items still update their day."""
    items = S.stream_table(spark, root, "order_items", ORDER_ITEMS, files_per_batch)
    daily = S.running_counts(
        items.where(F.col("shipping_limit_date").isNotNull()), [F.to_date("shipping_limit_date").alias("ds")], "items"
    )
    schema = S.run_to_table(daily, target, f"{target}/_checkpoint")
    S.compact(spark, target, ["ds"], "items", min_epochs=1)
    return S.current_counts(spark, target, ["ds"], "items", schema)


def stream_review_word_counts(
    spark: SparkSession, root: str, target: str, stop_words: Iterable[str] | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running word occurrences over every commented review, whatever its score."""
    stop = list(stop_words) if stop_words is not None else default_stop_words(spark)
    reviews = S.stream_table(spark, root, "order_reviews", ORDER_REVIEWS, files_per_batch)
    words = review_tokens(reviews, stop).select(F.explode_outer("tokens").alias("word")).where(F.col("word").isNotNull())
    schema = S.run_to_table(S.running_counts(words, ["word"], "occurrences"), target, f"{target}/_checkpoint")
    S.compact(spark, target, ["word"], "occurrences", min_epochs=1)
    return S.current_counts(spark, target, ["word"], "occurrences", schema)


def orders_status_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_order_status_counts(spark, root, target or new_run_dir(spark, "orders_status_stream"))


def daily_items_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_daily_item_counts(spark, root, target or new_run_dir(spark, "daily_items_stream"))


def review_word_count_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_review_word_counts(spark, root, target or new_run_dir(spark, "review_word_count_stream"))


ORDERS_STATUS_STREAM_SQL = "SELECT order_status, count(*) AS orders FROM shop_orders GROUP BY 1"
DAILY_ITEMS_STREAM_SQL = (
    "SELECT CAST(shipping_limit_date AS DATE) AS ds, count(*) AS items FROM order_items "
    "WHERE shipping_limit_date IS NOT NULL GROUP BY 1"
)
