"""Review-text jobs. The stop-word list defaults to Spark ML's Portuguese list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.text import default_stop_words
from marketlens.operators import text as X
from marketlens.operators.sentiment import predict_review_classes
from marketlens.plans.fact import CLEAN_REVIEWS_SQL
from marketlens.sources.tables import load_tables


def _stop(spark: SparkSession, stop_words: Iterable[str] | None) -> list[str]:
    return list(stop_words) if stop_words is not None else default_stop_words(spark)


def commented_reviews(spark: SparkSession, root: str) -> DataFrame:
    return X.commented_reviews(load_tables(spark, root).reviews)


def review_class_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The satisfaction class of each commented review, predicted from its comment by models that haven't seen its order."""
    return predict_review_classes(load_tables(spark, root).reviews)


def review_tokens(spark: SparkSession, root: str, stop_words: Iterable[str] | None = None) -> DataFrame:
    return X.review_tokens(load_tables(spark, root).reviews, _stop(spark, stop_words))


def review_word_counts(spark: SparkSession, root: str, stop_words: Iterable[str] | None = None) -> DataFrame:
    return X.review_word_counts(load_tables(spark, root).reviews, _stop(spark, stop_words))


def top_review_words(spark: SparkSession, root: str) -> DataFrame:
    return top_words_of(spark, root)


def top_words_of(spark: SparkSession, root: str, stop_words: Iterable[str] | None = None, k: int = 20) -> DataFrame:
    """The k most frequent words per reported score (5, 4, 1), with the given stop words."""
    return X.top_words(review_word_counts(spark, root, stop_words), k)


COMMENTED_REVIEWS_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_message "
    f"FROM ({CLEAN_REVIEWS_SQL}) WHERE review_comment_message <> 'No Comment'"
)
