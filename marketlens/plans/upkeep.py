"""Keep the written sales fact up to date as orders, items, payments and reviews arrive in batches.

Inputs lie in arrival tables: append-only, with the name of a batch in the
column ``arrival``. A batch may hold anything: new orders, reviews of old
ones, orders that come months late or after their items. For each batch

1. the forward fill runs again over the purchase months that the batch can
   change: those of its orders, up to the next month that has every date of
   its own. It notes which values come from the new orders, so that only the
   orders filled with one of these count as changed;
2. the orders to renew are the new and changed ones and those with new items,
   payments or reviews. Only arrivals that hold rows of these are read again, once for
   all waiting batches, and only these orders are joined;
3. their fact rows are written under the number of the batch, beside the list
   of renewed orders, and the batch is committed with a marker.

An order's current fact rows are those of the last batch that renewed it.
Nothing is overwritten, so readers see the state before or after a batch and
a stopped run goes on with the batch that it had not committed.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import STAGE_DATES, clean_products, clean_reviews, forward_fill
from marketlens.operators.fact import FACT_COLUMNS, enrich_items, join_order_level
from marketlens.plans.commits import attempt_path, commit, commits
from marketlens.session import materialize, new_run_dir, write_table
from marketlens.sources.tables import load_tables

ARRIVAL, VERSION = "arrival", "version"
DETAILS = ("items", "reviews", "payments")
#: Batches worked out side by side.
THREADS = 6


def month(ts: str = "order_purchase_timestamp") -> Column:
    return F.date_format(ts, "yyyy-MM")


def months_to_fill(known: dict[str, list[str]], new: set[str]) -> tuple[set[str], set[str]]:
    """The months whose filled dates can change with the ``new`` months' orders, and those to read for that.

    ``known`` lists for every month the columns that have a value in it. Values
    are carried on up to the first later month that has one in each column, and
    come from no further back than the last earlier month that does.
    """
    months, changed, read = sorted(known), set(), set()
    whole = [len(known[m]) == len(STAGE_DATES) for m in months]
    for i in (months.index(m) for m in new):
        after = next((j for j in range(i + 1, len(months)) if whole[j]), len(months) - 1)
        before = next((j for j in range(i - 1, -1, -1) if whole[j]), 0)
        changed.update(months[i : after + 1])
        read.update(months[before : after + 1])
    return changed, read


def changed_orders(orders: DataFrame, batch: str, changed: set[str]) -> DataFrame:
    """Filled orders of the ``changed`` months that are new in ``batch`` or take a date from one that is."""
    is_new = F.col(ARRIVAL) == batch
    marked = orders.withColumns({c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), is_new.alias("new"))) for c in STAGE_DATES})
    filled = forward_fill(marked, ["order_purchase_timestamp", "order_id"], STAGE_DATES)
    affected = reduce(Column.__or__, [F.coalesce(F.col(f"{c}.new"), F.lit(False)) for c in STAGE_DATES], is_new)
    return filled.where(month().isin(*changed) & affected).withColumns({c: F.col(f"{c}.value") for c in STAGE_DATES}).drop(ARRIVAL)


def _read(spark: SparkSession, folders: list[str], part: str) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{part}" for folder in folders])


@dataclass
class Batches:
    """All batches of a fact, in the order they were added, with their folders and the columns that each month's new orders fill."""

    arrived: dict[str, DataFrame]
    names: list[str]
    folders: list[str]
    filled: list[dict[str, list[str]]]
    rows: dict[str, DataFrame] = field(default_factory=dict)

    def so_far(self, name: str, version: int) -> DataFrame:
        return self.arrived[name].where(F.col(ARRIVAL).isin(*self.names[: version + 1]))

    def write_renewed(self, version: int) -> None:
        """The orders that batch number ``version`` brings or fills anew, and the ids of all orders to renew."""
        batch, folder, known = self.names[version], self.folders[version], {}
        for months in self.filled[: version + 1]:
            known |= {m: sorted({*known.get(m, []), *columns}) for m, columns in months.items()}
        changed, read = months_to_fill(known, set(self.filled[version]))
        orders = changed_orders(self.so_far("orders", version).where(month().isin(*read)), batch, changed)
        orders = write_table(orders.withColumn(VERSION, F.lit(version)), f"{folder}/orders")
        touched = [orders.select("order_id"), *[self.arrived[name].where(F.col(ARRIVAL) == batch).select("order_id") for name in DETAILS]]
        reduce(DataFrame.unionAll, touched).distinct().withColumn(VERSION, F.lit(version)).write.parquet(f"{folder}/renewed")

    def gather_rows(self, versions: range) -> None:
        """The rows of all orders that each of the ``versions`` renews, written by version: one pass serves all of them."""
        spark, last = self.arrived["orders"].sparkSession, versions[-1]
        number = F.array_position(F.array(*[F.lit(name) for name in self.names]), F.col(ARRIVAL)).cast("int") - 1
        held = {name: self.so_far(name, last).withColumn("at", number).drop(ARRIVAL) for name in DETAILS}
        held["orders"] = _read(spark, self.folders[: last + 1], "orders").withColumnRenamed(VERSION, "at")
        renewed = _read(spark, [self.folders[version] for version in versions], "renewed")
        # Which arrivals and batches hold rows of these orders: reads ids only.
        ids = reduce(DataFrame.unionAll, [df.select(F.lit(name).alias("name"), "at", "order_id") for name, df in held.items()])
        places = ids.join(renewed.select("order_id"), "order_id", "left_semi").select("name", "at").distinct().collect()
        folder = new_run_dir(spark, "renewed_rows")

        def write(name: str) -> DataFrame:
            holding = F.col("at").isin(*[r["at"] for r in places if r["name"] == name])
            rows = held[name].where(holding).join(renewed, "order_id").where(F.col("at") <= F.col(VERSION))
            if name == "orders":
                latest = F.max("at").over(Window.partitionBy("order_id", VERSION))
                rows = rows.withColumn("latest", latest).where(F.col("at") == F.col("latest")).drop("latest")
            rows = rows.drop("at")
            rows.write.partitionBy(VERSION).parquet(f"{folder}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        with ThreadPoolExecutor(THREADS) as pool:
            self.rows = dict(zip(held, pool.map(write, held)))

    def write_fact(self, version: int, sellers: DataFrame, products: DataFrame, translation: DataFrame) -> None:
        """The fact rows of all orders that batch number ``version`` renews."""
        rows = {name: df.where(F.col(VERSION) == version).drop(VERSION) for name, df in self.rows.items()}
        items = enrich_items(rows["items"], sellers, products, translation)
        fact = join_order_level(rows["orders"], items, clean_reviews(rows["reviews"]), rows["payments"])
        fact.withColumn(VERSION, F.lit(version)).write.parquet(f"{self.folders[version]}/fact")


def current_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact over all committed batches: for each order, the rows of the last batch that renewed it."""
    folders = [r["location"] for r in commits(spark, f"{target}/_commits")]
    last = _read(spark, folders, "renewed").groupBy("order_id").agg(F.max(VERSION).alias(VERSION))
    return _read(spark, folders, "fact").join(last, ["order_id", VERSION]).select(*FACT_COLUMNS)


def keep_fact(
    spark: SparkSession, arrived: dict[str, DataFrame], sellers: DataFrame, products: DataFrame, translation: DataFrame, target: str, batches: list[str]
) -> DataFrame:
    """Add those ``batches`` to the fact in ``target`` that it doesn't have yet, in the order given; returns the fact.

    ``arrived`` holds ``orders``, ``items``, ``reviews`` and ``payments``, each
    with the column ``arrival``. Sellers, products and the translation must be
    complete. Repeated rows multiply, in one batch or in several. What a batch
    writes depends on arrivals only, so several waiting batches are worked out
    side by side; they are committed one by one, in their order.
    """
    log = f"{target}/_commits"
    done = commits(spark, log)
    names = [r["batch"] for r in done]
    waiting = [batch for batch in batches if batch not in names]
    if waiting:
        counts = arrived["orders"].where(F.col(ARRIVAL).isin(*waiting)).groupBy(ARRIVAL, month().alias("month")).agg(*[F.count(c).alias(c) for c in STAGE_DATES])
        found: dict[str, dict] = {batch: {} for batch in waiting}
        for r in counts.collect():
            found[r[ARRIVAL]][r["month"]] = [c for c in STAGE_DATES if r[c]]
        folders = [attempt_path(f"{target}/{batch}") for batch in waiting]
        all_batches = Batches(arrived, names + waiting, [r["location"] for r in done] + folders, [json.loads(r["detail"]) for r in done] + list(found.values()))
        products = materialize(spark, clean_products(products), "clean_products")
        versions = range(len(done), len(done) + len(waiting))
        with ThreadPoolExecutor(THREADS) as pool:
            list(pool.map(all_batches.write_renewed, versions))
            all_batches.gather_rows(versions)
            facts = pool.map(lambda version: all_batches.write_fact(version, sellers, products, translation), versions)
            for batch, folder, _ in zip(waiting, folders, facts):
                commit(spark, log, batch, json.dumps(found[batch]), folder)
    return current_fact(spark, target)


def arrivals_by_month(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Arrival tables as if each month had brought its orders with their items and payments, and the reviews written in it."""
    t, folder = load_tables(spark, root), new_run_dir(spark, "arrivals")
    bought = t.orders.select("order_id", month().alias(ARRIVAL))
    landed = {
        "orders": t.orders.withColumn(ARRIVAL, month()),
        "items": t.items.join(bought, "order_id"),
        "payments": t.payments.join(bought, "order_id"),
        "reviews": t.reviews.withColumn(ARRIVAL, month("review_creation_date")),
    }
    for name, df in landed.items():
        df.hint("rebalance", ARRIVAL).write.partitionBy(ARRIVAL).parquet(f"{folder}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in landed.items()}


def sales_fact_upkeep(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the fact in ``target`` (a new folder by default) up to date month by month; returns it after the last one."""
    t, arrived = load_tables(spark, root), arrivals_by_month(spark, root)
    months = reduce(DataFrame.unionAll, [df.select(ARRIVAL) for df in arrived.values()]).distinct().collect()
    target = target or new_run_dir(spark, "sales_fact_upkeep")
    return keep_fact(spark, arrived, t.sellers, t.products, t.translation, target, sorted(r[ARRIVAL] for r in months))
