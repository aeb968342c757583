"""Keep the latest version of each review while review exports arrive in batches.

The table holds one row per (review_id, order_id): the version with the
latest ``review_answer_timestamp``, then the later ``review_creation_date``,
then (only to make ties deterministic) the larger remaining values. That
choice is a maximum over a total order of the rows, so merging is
associative, commutative and idempotent: the table does not depend on how
rows are split into batches, on batch order, or on a batch being applied
twice.

A batch holds the reviews created on one day. Applying it appends its rows
to the target; the table is the latest version per key over all batches.
So a daily run writes that day's rows only, however large the table is.

Layout under ``target``: ``batches/attempt-*`` hold the rows of the days that
were pending in one run, in the order of days. ``_commits`` has one entry per
day with the number of its rows and a sum over their hashes. A day whose rows
differ from its entry (late reviews, say) is applied again. Now and then the
batches are folded: the table is written to ``folded/attempt-*``, and later
reads start there. A run that stops before its commit leaves files that
nothing reads. One run writes to a target at a time. Nothing is overwritten
or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.commits import attempt_path, commit, commit_all, commits
from marketlens.schemas import ORDER_REVIEWS
from marketlens.session import new_run_dir
from marketlens.sources.tables import load_tables

KEY = ("review_id", "order_id")
VALUE_ORDER = (
    "review_answer_timestamp",
    "review_creation_date",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)
COLUMNS = [f.name for f in ORDER_REVIEWS.fields]
FOLD = "folded"


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (review_id, order_id): the maximum in the merge order."""
    best = F.max(F.struct(*[F.col(c) for c in VALUE_ORDER])).alias("__best")
    return rows.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"__best.{c}").alias(c) for c in VALUE_ORDER]).select(
        *COLUMNS
    )


def applied_days(spark: SparkSession, target: str) -> dict[str, str]:
    """Day -> what the log says of its rows, for every day applied so far."""
    return {m["batch"]: m["detail"] for m in commits(spark, f"{target}/_commits") if m["batch"] != FOLD}


def _unfolded(spark: SparkSession, target: str) -> list[str]:
    """The folders that make up the table: the latest fold, if any, and the batches since."""
    folders: list[str] = []
    for marker in commits(spark, f"{target}/_commits"):
        if marker["batch"] == FOLD:
            folders = [marker["location"]]
        elif marker["location"] not in folders:
            folders.append(marker["location"])
    return folders


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every review in any batch."""
    folders = _unfolded(spark, target)
    if not folders:
        return spark.createDataFrame([], ORDER_REVIEWS)
    return latest_per_key(spark.read.schema(ORDER_REVIEWS).parquet(*folders))


def fold(spark: SparkSession, target: str) -> None:
    """Write the current table in one piece, from where later reads start."""
    folder = attempt_path(f"{target}/folded")
    current_table(spark, target).write.parquet(folder)
    commit(spark, f"{target}/_commits", FOLD, location=folder)


def apply_daily_batches(spark: SparkSession, reviews: DataFrame, target: str, fold_after: int = 30) -> DataFrame:
    """Apply ``reviews`` as one batch per ``review_creation_date`` day; return the table.

    Days already applied with the very same rows are left out. Only one line
    per day comes to the driver. The table is folded once ``fold_after`` runs
    have added batches to it.
    """
    day = F.coalesce(F.date_format("review_creation_date", "yyyy-MM-dd"), F.lit("none"))
    hashes = F.sum(F.pmod(F.xxhash64(*COLUMNS), F.lit(1 << 31)))
    found = reviews.groupBy(day.alias("day")).agg(F.concat_ws(":", F.count(F.lit(1)), hashes).alias("rows")).collect()
    done = applied_days(spark, target)
    pending = {r["day"]: r["rows"] for r in sorted(found) if done.get(r["day"]) != r["rows"]}
    if pending:
        folder = attempt_path(f"{target}/batches")
        rows = reviews.select(*COLUMNS, day.alias("day"))
        if done:
            rows = rows.where(F.col("day").isin(list(pending)))
        rows.repartitionByRange("day").sortWithinPartitions("day").write.parquet(folder)
        commit_all(spark, f"{target}/_commits", pending, folder)
        if len(_unfolded(spark, target)) > fold_after:
            fold(spark, target)
    return current_table(spark, target)


def review_latest_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the reviews under ``root`` to the table in ``target`` (a new one by default)."""
    return apply_daily_batches(spark, load_tables(spark, root).reviews, target or new_run_dir(spark, "review_upsert"))


REVIEW_LATEST_UPSERT_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    "review_creation_date, review_answer_timestamp FROM ("
    "SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_answer_timestamp DESC, "
    "review_creation_date DESC, review_score DESC, review_comment_title DESC, review_comment_message DESC) AS rn "
    "FROM order_reviews) WHERE rn = 1"
)
