"""Properties of the forward fill, schema checks on load, and the shape of physical plans."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.cleaning import forward_fill
from marketlens.plans import fact, profiling, reports, text
from marketlens.sources.tables import SchemaMismatch, read_source
from tables import write_tables

rows_strategy = st.lists(
    st.tuples(st.integers(0, 400), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=60
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, partitions=st.integers(1, 5), ranges=st.integers(1, 12))
def test_forward_fill_equals_pandas_ffill_under_any_partitioning(spark, rows, partitions, ranges):
    base = datetime(2018, 1, 1)
    # Few distinct times within one second, so many rows tie on the timestamp and the id decides.
    data = [(f"{(7 * i) % 97:02x}o{i:03d}", base + timedelta(milliseconds=37 * (t % 9)), v) for i, (t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "order_id string, t timestamp_ntz, v int").repartition(partitions)
    got = forward_fill(df, ["t", "order_id"], ranges=ranges).toPandas().sort_values(["t", "order_id"])
    ref = pd.DataFrame(data, columns=["order_id", "t", "v"]).sort_values(["t", "order_id"])
    expected = ref["v"].astype("Int64").ffill()
    assert got["v"].astype("Int64").tolist() == expected.tolist()


def test_missing_or_mistyped_column_fails_the_load(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = write_tables()
    pq.write_table(pa.table({"seller_id": ["s1"], "seller_state": [1]}), f"{root}/sellers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column seller_city"):
        read_source(spark, root, "sellers")
    with pytest.raises(SchemaMismatch, match="seller_state is bigint"):
        read_source(spark, root, "sellers")


def test_load_validate_writes_typed_copies_and_tagged_quarantine(spark, scratch):
    root = write_tables(
        order_reviews=[
            dict(review_id="r1", order_id="o1", review_score=7.0),
            dict(review_id="r2", order_id=None, review_score=float("nan")),
            dict(review_id="r3", order_id="o3", review_score=5.0),
        ],
        sellers=[dict(seller_id="s1", seller_zip_code_prefix="1037", seller_city="x", seller_state="SP")],
        order_items=[dict(order_id="o1", order_item_id=1, product_id="p", seller_id="s", price=-1.0, freight_value=0.0)],
    )
    counts = {r["table_name"]: (r["rows_read"], r["rows_flagged"])
              for r in profiling.load_validate(spark, root, scratch).collect()}
    assert counts["order_reviews"] == (3, 2)
    assert counts["sellers"] == (1, 1)
    assert counts["order_items"] == (1, 1)
    assert counts["customers"] == (0, 0)
    tags = {r["review_id"]: r["broken_rules"] for r in spark.read.parquet(f"{scratch}/quarantine/order_reviews").collect()}
    assert tags == {"r1": ["bad_score"], "r2": ["null_id"]}
    typed = spark.read.parquet(f"{scratch}/typed/order_reviews")
    assert typed.where("review_id = 'r2'").first()["review_score"] is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_text_run_without_python_workers(spark, sf0001):
    for df in (
        reports.top_categories(spark, sf0001),
        reports.satisfaction_shares(spark, sf0001),
        text.review_word_counts(spark, sf0001),
        fact.sales_fact(spark, sf0001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_comment_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(text.commented_reviews(spark, sf0001))
    assert "PushedFilters: [IsNotNull(review_comment_message), Not(EqualTo(review_comment_message,No Comment))]" in plan


def test_top_words_limit_each_task_before_the_shuffle(spark, sf0001):
    plan = _plan(text.top_review_words(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_forward_fill_has_no_window_over_all_orders(spark, sf0001):
    from marketlens.sources.tables import load_tables

    orders = load_tables(spark, sf0001).orders
    plan = _plan(forward_fill(orders, ["order_purchase_timestamp", "order_id"]))
    specs = re.findall(r"last\((\w+)#\d+, true\) windowspecdefinition\(([^,]+),", plan)
    over_rows = [first for col, first in specs if not col.startswith("__last_")]
    over_ranges = [first for col, first in specs if col.startswith("__last_")]
    # Windows over order rows are partitioned by range; only the small table
    # of one row per range is ordered without a partition.
    assert over_rows and all(re.fullmatch(r"__range#\d+", first) for first in over_rows)
    assert over_ranges and all(first.startswith("__range") and "ASC" in first for first in over_ranges)


def test_one_hot_instant_is_filled_over_many_ranges(spark):
    hot = datetime(2017, 11, 24, 12)
    rows = [(hashlib.md5(f"hot{i}".encode()).hexdigest(), hot, i if i % 9 == 0 else None) for i in range(6000)]
    rows += [(hashlib.md5(f"calm{i}".encode()).hexdigest(), hot + timedelta(milliseconds=i), None) for i in range(500)]
    filled = forward_fill(spark.createDataFrame(rows, "order_id string, t timestamp_ntz, v int"), ["t", "order_id"], ranges=20)
    ref = pd.DataFrame(rows, columns=["order_id", "t", "v"]).sort_values(["t", "order_id"])
    got = filled.toPandas().sort_values(["t", "order_id"])
    assert got["v"].astype("Int64").tolist() == ref["v"].astype("Int64").ffill().tolist()


def test_reports_that_read_no_stage_date_run_no_job_for_them(spark, sf0001):
    def jobs() -> int:
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))

    reports.top_categories(spark, sf0001)  # reads the files' footers once
    spark.sparkContext.setJobGroup("planning", "jobs run while a report is planned")
    plan = _plan(reports.top_categories(spark, sf0001))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert "order_approved_at" not in plan and "__range" not in plan
    assert jobs() <= 7  # one per table to read its schema


class _static_plans:
    """Plan without broadcasts or adaptive re-planning, as on data too big to broadcast."""

    def __init__(self, spark):
        self.spark = spark
        self.saved = {}

    def __enter__(self):
        for key, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")):
            self.saved[key] = self.spark.conf.get(key)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            self.spark.conf.set(key, value)


def test_fact_order_level_joins_share_one_partitioning(spark, sf0001):
    with _static_plans(spark):
        plan = _plan(fact.report_fact(spark, sf0001))
    # orders, enriched items, reviews and payments: one exchange each on order_id.
    assert plan.count("Exchange hashpartitioning(order_id") == 4
    assert plan.count("SortMergeJoin [order_id") == 3


def test_referential_checks_shuffle_each_parent_column_once(spark, sf0001):
    from marketlens.sources.tables import load_tables

    with _static_plans(spark):
        plan = _plan(profiling.referential_checks(spark, sf0001))
    parents = [line for line in plan.split("\n") if "Scan parquet" in line or "FileScan" in line]
    assert sum("order_purchase" not in line and "shop_orders" in line for line in parents) <= 2
