"""Refresh every report and map table from one sales fact.

The fact is built once and written to ``target/sales_fact``; every fact
report then reads that table, so the joins and cleaning run once and the
reports' lineage starts at the written files. Reports are written to
``target/reports/<name>``. They are independent Spark jobs, submitted from
a few driver threads so that small reports do not leave the cluster idle
while a large one runs. Any failed report fails the whole refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.functions.text import default_stop_words
from marketlens.operators import geo as G
from marketlens.operators import reports as R
from marketlens.operators import text as X
from marketlens.operators.fact import build_sales_fact
from marketlens.session import new_run_dir, write_table
from marketlens.sources.tables import MarketTables, load_tables

Report = Callable[[DataFrame, MarketTables], DataFrame]


def report_catalog(stop_words: Iterable[str]) -> dict[str, Report]:
    """Report name -> builder from (written fact, source tables)."""
    stop = list(stop_words)
    return {
        "top_categories": lambda f, t: R.top_categories(f),
        "sales_by_category": lambda f, t: R.sales_by_category(f),
        "orders_per_customer": lambda f, t: R.orders_per_customer(f),
        "top_customers": lambda f, t: R.top_customers(f),
        "status_counts": lambda f, t: R.status_counts(f),
        "satisfaction_shares": lambda f, t: R.satisfaction_shares(f),
        "avg_score_by_customer": lambda f, t: R.avg_score_by_customer(f),
        "avg_score_by_category": lambda f, t: R.avg_score_by_category(f),
        "top_rated_categories": lambda f, t: R.top_rated_categories(f),
        "customers_by_state": lambda f, t: R.customers_by_state(t.customers),
        "sellers_by_state": lambda f, t: R.sellers_by_state(t.sellers),
        "items_by_seller": lambda f, t: R.items_by_seller(f),
        "top_sellers": lambda f, t: R.top_sellers(f),
        "payment_type_counts": lambda f, t: R.payment_type_counts(t.payments),
        "monthly_sales": lambda f, t: R.monthly_sales(f),
        "sales_by_weekday": lambda f, t: R.sales_by_weekday(f),
        "orders_by_weekday": lambda f, t: R.orders_by_weekday(t.orders),
        "orders_by_time_of_day": lambda f, t: R.orders_by_time_of_day(t.orders),
        "review_word_counts": lambda f, t: X.review_word_counts(t.reviews, stop),
        "customer_choropleth": lambda f, t: G.state_choropleth(
            t.boundaries, R.customers_by_state(t.customers), "customers"
        ),
        "seller_choropleth": lambda f, t: G.state_choropleth(t.boundaries, R.sellers_by_state(t.sellers), "sellers"),
        "order_density_heatmap": lambda f, t: G.order_density(t.orders, t.customers, t.geolocation),
        "price_heatmap": lambda f, t: G.price_heatmap(t.orders, t.customers, t.geolocation, t.items),
    }


RESULT = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("rows", T.LongType())])


def refresh_reports(
    spark: SparkSession,
    root: str,
    target: str,
    stop_words: Iterable[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write the fact and every report under a new ``target``; return (report_name, rows written)."""
    tables = load_tables(spark, root)
    fact = write_table(build_sales_fact(tables), f"{target}/sales_fact")
    catalog = report_catalog(stop_words if stop_words is not None else default_stop_words(spark))

    def run(item: tuple[str, Report]) -> tuple[str, int]:
        name, build = item
        path = f"{target}/reports/{name}"
        build(fact, tables).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, catalog.items()))
    return spark.createDataFrame(counts, RESULT)


def marketplace_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_reports(spark, root, new_run_dir(spark, "report_refresh"))


def written_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A report table written by :func:`refresh_reports`."""
    return spark.read.parquet(f"{target}/reports/{name}")

