"""Frequent two-word phrases of reviews that arrive as a stream, in bounded memory.

Per score, a frequent-items sketch (Spark's ``approx_top_k``) tracks a fixed
number of phrases, however many occur. Every micro-batch is summed up in
sketches of its own, on each task first, and merged into those of the
micro-batch before. The result is written to a new folder and committed under
the number of the micro-batch. One that runs again after a failure starts
from the same earlier state, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import strip_punctuation, words
from marketlens.operators.text import REPORTED_SCORES, commented_reviews
from marketlens.plans.commits import attempt_path, commit, committed_locations
from marketlens.schemas import ORDER_REVIEWS
from marketlens.session import new_run_dir, write_table
from marketlens.streaming.counts import run_available, stream_table

#: Phrases tracked per score. A count is at most 3.5/32768 of all phrases too high.
TRACKED = 20_000
#: Share of all phrases of a score from which a phrase is reported: those of a thousandth
#: always are, those under half of that never.
SHARE = 0.00075
#: More phrases than can reach the share.
MOST = 2_000


def review_phrases(reviews: DataFrame) -> DataFrame:
    """(score, phrase) for each two neighbouring words of the comments with a reported score; stop words stay."""
    chosen = commented_reviews(reviews).where(F.col("review_score").isin([float(score) for score in REPORTED_SCORES]))
    split = chosen.select(F.col("review_score").cast("int").alias("score"), words(strip_punctuation("review_comment_message")).alias("words"))
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    phrases = F.zip_with(F.slice("words", F.lit(1), pairs), F.slice("words", F.lit(2), pairs), lambda a, b: F.concat_ws(" ", a, b))
    return split.select("score", F.explode_outer(phrases).alias("phrase")).where(F.col("phrase").isNotNull())


def summarise(phrases: DataFrame) -> DataFrame:
    """One row per score: ``total``, the number of phrases, and ``sketch``."""
    return phrases.groupBy("score").agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k_accumulate(phrase, {TRACKED})").alias("sketch"))


def merge(summaries: DataFrame) -> DataFrame:
    """Summaries of several parts as one row per score."""
    return summaries.groupBy("score").agg(F.sum("total").alias("total"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))


def frequent_phrases(summary: DataFrame) -> DataFrame:
    """The phrases of a summary that reach the share, with their (approximate) number."""
    found = summary.select("score", "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {MOST})")).alias("found"))
    return found.where(F.col("found.count") >= SHARE * F.col("total")).select("score", F.col("found.item").alias("phrase"), F.col("found.count").alias("occurrences"))


def _state(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The summary after the last committed micro-batch (before number ``before``), if there is one."""
    folders = {int(epoch): folder for epoch, folder in committed_locations(spark, f"{target}/_epochs").items()}
    known = [epoch for epoch in folders if before is None or epoch < before]
    return spark.read.parquet(folders[max(known)]) if known else None


def stream_review_phrases(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the reviews that are new since the last run on ``target``; returns the table of all frequent phrases so far."""

    def add(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        earlier, new = _state(session, target, before=epoch), summarise(batch)
        folder = attempt_path(f"{target}/summaries/{epoch}")
        (merge(earlier.unionByName(new)) if earlier else new).write.parquet(folder)
        commit(session, f"{target}/_epochs", str(epoch), location=folder)

    phrases = review_phrases(stream_table(spark, root, "order_reviews", ORDER_REVIEWS, files_per_batch))
    run_available(phrases, add, f"{target}/_checkpoint")
    summary = _state(spark, target)
    found = frequent_phrases(summary) if summary else spark.createDataFrame([], "score int, phrase string, occurrences long")
    return write_table(found, attempt_path(f"{target}/phrases"))


def review_phrases_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Phrases that recur in good and bad reviews, read as a stream; a ``target`` goes on where its last run stopped."""
    return stream_review_phrases(spark, root, target or new_run_dir(spark, "review_phrases_stream"))
