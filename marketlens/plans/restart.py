"""Build the sales fact month by month, resuming after a stop.

Layout under ``target``:

* ``_stage/attempt-*/...``: the inputs, cleaned once and keyed by purchase
  month. The forward fill and the product medians need whole tables, so
  they run once here, and so do the item-grain joins to sellers, products
  and English categories. Orders, enriched items, reviews and payments are
  written partitioned by the order's purchase month, so each monthly batch
  reads only its own files and only joins on ``order_id``. The stage is
  committed in ``_stage_commits`` and reused by later runs.
* ``fact/<yyyy-MM>/attempt-*``: one attempt folder per try at a month.
* ``_commits``: one marker per committed month, naming its attempt folder.

A month's rows go to a new attempt folder, then its marker is written. A
stop before the marker leaves an attempt nobody reads; the next run writes
the month again into a new folder and commits that. Readers follow the
markers only, so no month is lost or counted twice, whatever the number of
stops, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_products, clean_reviews, forward_fill_orders
from marketlens.operators.fact import FACT_COLUMNS, enrich_items, join_order_level
from marketlens.plans.commits import attempt_path, commit, committed_locations
from marketlens.session import new_run_dir
from marketlens.sources.tables import load_tables

MONTH = "purchase_month"
NO_MONTH = "none"
STAGED = ("orders", "items", "reviews", "payments")


class StopRequested(RuntimeError):
    """Raised after ``stop_after`` batches, to rehearse a stop in the middle of a run."""


def _month(ts: str = "order_purchase_timestamp"):
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(NO_MONTH))


def _write_by_month(df: DataFrame, path: str) -> None:
    """One folder per month, in few files: rows of a month are brought together, large months split."""
    df.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)


def stage_inputs(spark: SparkSession, root: str, target: str) -> str:
    """Clean the inputs once, partitioned by purchase month; return the stage folder."""
    done = committed_locations(spark, f"{target}/_stage_commits")
    if "stage" in done:
        return done["stage"]
    stage = attempt_path(f"{target}/_stage")
    t = load_tables(spark, root)
    orders = forward_fill_orders(t.orders).withColumn(MONTH, _month())
    _write_by_month(orders, f"{stage}/orders")
    months = spark.read.parquet(f"{stage}/orders").select("order_id", MONTH)
    items_full = enrich_items(t.items, t.sellers, clean_products(t.products), t.translation)
    for name, df in (("items", items_full), ("reviews", clean_reviews(t.reviews)), ("payments", t.payments)):
        _write_by_month(df.join(months, "order_id"), f"{stage}/{name}")
    commit(spark, f"{target}/_stage_commits", "stage", location=stage)
    return stage


def open_stage(spark: SparkSession, stage: str) -> dict[str, DataFrame]:
    """The staged tables, each listed once; filtering one month prunes to its folder."""
    return {name: spark.read.parquet(f"{stage}/{name}") for name in STAGED}


def _month_of(df: DataFrame, month: str) -> DataFrame:
    return df.where(F.col(MONTH) == F.lit(month)).drop(MONTH)


def month_fact(staged: dict[str, DataFrame], month: str) -> DataFrame:
    """The fact rows of one purchase month, from the staged inputs."""
    return join_order_level(*[_month_of(staged[name], month) for name in STAGED])


def build_fact_by_month(
    spark: SparkSession, root: str, target: str, stop_after: int | None = None
) -> DataFrame:
    """Write the fact one purchase month at a time, skipping committed months.

    ``stop_after`` commits that many new months and then raises
    :class:`StopRequested`; calling again with the same ``target`` resumes.
    Returns the committed fact, equal to the one-shot build once all months
    are committed.
    """
    staged = open_stage(spark, stage_inputs(spark, root, target))
    months = sorted(r[MONTH] for r in staged["orders"].select(MONTH).distinct().collect())
    done = committed_locations(spark, f"{target}/_commits")
    new = 0
    for month in months:
        if month in done:
            continue
        if stop_after is not None and new >= stop_after:
            raise StopRequested(f"stopped before month {month}")
        folder = attempt_path(f"{target}/fact/{month}")
        month_fact(staged, month).write.parquet(folder)
        commit(spark, f"{target}/_commits", month, location=folder)
        new += 1
    return committed_fact(spark, target)


def committed_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows of committed months only."""
    folders = [folder for _, folder in sorted(committed_locations(spark, f"{target}/_commits").items())]
    if not folders:
        stage = committed_locations(spark, f"{target}/_stage_commits")["stage"]
        return month_fact(open_stage(spark, stage), NO_MONTH).limit(0)
    return spark.read.parquet(*folders).select(*FACT_COLUMNS)


def sales_fact_restart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the fact in ``target`` (a new folder by default), going on where an earlier run stopped."""
    return build_fact_by_month(spark, root, target or new_run_dir(spark, "sales_fact_restart"))
