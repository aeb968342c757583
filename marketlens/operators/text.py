"""Review text: commented reviews, token lists and word frequencies by score.

Tokenising is one native expression (see :mod:`marketlens.functions.text`),
so the word count is scan -> filter -> generate -> partial aggregate ->
shuffle -> final aggregate, with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import tokens
from marketlens.operators.cleaning import NO_COMMENT, clean_reviews

# Scores whose word frequencies are reported.
REPORTED_SCORES = (5, 4, 1)


def commented_reviews(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews whose message is not exactly the no-comment fill value."""
    msg = F.col("review_comment_message")
    # Same rows as filtering the cleaned message, written on the raw column so
    # that both predicates reach the parquet scan.
    kept = reviews.where(msg.isNotNull() & (msg != F.lit(NO_COMMENT)))
    return clean_reviews(kept).select(
        "review_id", "order_id", "review_score", "review_comment_message"
    )


def review_tokens(reviews: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Each commented review with its lower-case, punctuation-free, stop-word-free words."""
    return commented_reviews(reviews).select(
        "review_id", "order_id", "review_score", tokens("review_comment_message", stop_words).alias("tokens")
    )


def word_counts(tokenised: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``keys``), repeats within a review counted.

    ``explode_outer`` plus a NULL filter keeps Catalyst from adding a
    ``size(tokens) > 0`` pre-filter, which would tokenise every text twice.
    """
    exploded = tokenised.select(*keys, F.explode_outer("tokens").alias("word")).where(F.col("word").isNotNull())
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def review_word_counts(
    reviews: DataFrame, stop_words: Iterable[str], scores: Sequence[int] = REPORTED_SCORES
) -> DataFrame:
    """Word occurrences for the reviews scored exactly ``scores``, keyed by (score, word)."""
    tok = review_tokens(reviews, stop_words)
    chosen = tok.where(F.col("review_score").isin([float(s) for s in scores])).withColumn(
        "score", F.col("review_score").cast("int")
    )
    return word_counts(chosen, ["score"]).select("score", "word", "occurrences")


def top_words(counts: DataFrame, k: int = 20, key: str = "score") -> DataFrame:
    """The k most frequent words per ``key``; ties by word in code-point order.

    A ``row_number() <= k`` filter lets Spark insert a per-task group limit
    before the shuffle, so each task sends at most k words per key.
    """
    w = Window.partitionBy(key).orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "word", "occurrences")
