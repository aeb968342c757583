"""Jobs that write in batches: streams, the review upsert, the monthly fact and the refresh."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import fact, refresh, reports, restart, upsert
from marketlens.plans.commits import committed
from marketlens.schemas import ORDER_ITEMS, ORDER_REVIEWS, SHOP_ORDERS
from marketlens.streaming import counts as S
from marketlens.streaming import jobs as J
from tables import arrow_schema


def _land(folder: str, name: str, schema, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    arrow = arrow_schema(schema)
    pq.write_table(pa.table({f.name: [r.get(f.name) for r in rows] for f in arrow}, schema=arrow), f"{folder}/{name}")


def _orders(statuses, start=0):
    return [
        dict(order_id=f"o{start + i}", customer_id="c", order_status=s,
             order_purchase_timestamp=datetime(2018, 1, 1) + timedelta(hours=start + i))
        for i, s in enumerate(statuses)
    ]


def test_status_stream_resumes_without_loss_or_double_counting(spark, scratch):
    landing, target = f"{scratch}/landing", f"{scratch}/status"
    _land(landing, "part-0.parquet", SHOP_ORDERS, _orders(["delivered", "shipped"]))
    _land(landing, "part-1.parquet", SHOP_ORDERS, _orders(["delivered"], start=10))
    stream = S.read_stream(spark, landing, SHOP_ORDERS, files_per_batch=1)
    S.run_to_table(S.running_counts(stream, ["order_status"], "orders"), target, f"{target}/_checkpoint")
    first = {r["order_status"]: r["orders"] for r in S.current_counts(spark, target, ["order_status"], "orders").collect()}
    assert first == {"delivered": 2, "shipped": 1}

    _land(landing, "part-2.parquet", SHOP_ORDERS, _orders(["canceled", "delivered"], start=20))
    for _ in range(2):  # the second run finds nothing new and must change nothing
        stream = S.read_stream(spark, landing, SHOP_ORDERS, files_per_batch=1)
        S.run_to_table(S.running_counts(stream, ["order_status"], "orders"), target, f"{target}/_checkpoint")
    final = {r["order_status"]: r["orders"] for r in S.current_counts(spark, target, ["order_status"], "orders").collect()}
    assert final == {"delivered": 3, "shipped": 1, "canceled": 1}


def test_replayed_epoch_is_read_once(spark, scratch):
    batch = spark.createDataFrame([("delivered", 2)], "order_status string, orders long")
    writer = S._epoch_writer(scratch)
    writer(batch, 0)
    writer(batch, 0)
    writer(spark.createDataFrame([("delivered", 5)], "order_status string, orders long"), 1)
    out = S.current_counts(spark, scratch, ["order_status"], "orders").collect()
    assert [(r["order_status"], r["orders"]) for r in out] == [("delivered", 5)]


def _items(day: int, n: int, tag: str) -> list[dict]:
    return [
        dict(order_id=f"{tag}{i}", order_item_id=1, product_id="p", seller_id="s", price=1.0, freight_value=0.0,
             shipping_limit_date=datetime(2018, 1, day, 8))
        for i in range(n)
    ]


def test_compaction_keeps_the_table_and_bounds_the_reads(spark, scratch):
    writer = S._epoch_writer(scratch)
    for epoch, (status, n) in enumerate([("a", 1), ("b", 2), ("a", 3), ("c", 1)]):
        writer(spark.createDataFrame([(status, n)], "order_status string, orders long"), epoch)
    before = sorted(map(tuple, S.current_counts(spark, scratch, ["order_status"], "orders").collect()))
    assert not S.compact(spark, scratch, ["order_status"], "orders", min_epochs=5)
    assert S.compact(spark, scratch, ["order_status"], "orders", min_epochs=4)
    assert S.pending_epochs(spark, scratch) == 0
    writer(spark.createDataFrame([("b", 7)], "order_status string, orders long"), 4)
    after = sorted(map(tuple, S.current_counts(spark, scratch, ["order_status"], "orders").collect()))
    assert before == [("a", 3), ("b", 2), ("c", 1)]
    assert after == [("a", 3), ("b", 7), ("c", 1)]


def test_daily_items_stream_reads_only_its_table(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, "order_items.parquet", ORDER_ITEMS, _items(1, 2, "a") + _items(5, 1, "b"))
    # The table is one file; a second file in the folder must not be read.
    _land(landing, "other.parquet", ORDER_ITEMS, _items(9, 7, "z"))
    out = J.stream_daily_item_counts(spark, landing, f"{scratch}/daily")
    assert {(r["ds"].day, r["items"]) for r in out.collect()} == {(1, 2), (5, 1)}


def _reviews():
    """(review_id, order_id, score, title, message, created, answered) versions of three reviews.

    The r1 version created last was answered at the same time as the one
    before it, so the later creation date decides.
    """
    base = datetime(2018, 1, 1)
    day = timedelta(days=1)
    return [
        ("r1", "o1", 3.0, None, None, base, base + day),
        ("r1", "o1", 5.0, None, None, base + 2 * day, base + 3 * day),
        ("r1", "o1", 4.0, None, None, base + 4 * day, base + 3 * day),
        ("r2", "o2", 1.0, None, None, base + day, base + day),
        ("r2", "o9", 2.0, None, None, base + day, base + day),
    ]


LATEST = {("r1", "o1", 4.0), ("r2", "o2", 1.0), ("r2", "o9", 2.0)}


def _versions(table) -> set:
    return {(r[0], r[1], r[2]) for r in table.collect()}


def test_upsert_keeps_latest_version_whatever_the_batches(spark, scratch):
    reviews = spark.createDataFrame(_reviews(), ORDER_REVIEWS)
    assert _versions(upsert.apply_daily_batches(spark, reviews, f"{scratch}/a")) == LATEST
    assert set(upsert.applied_days(spark, f"{scratch}/a")) == {"2018-01-01", "2018-01-02", "2018-01-03", "2018-01-05"}
    for days in (5, 2, 1, 3):  # the days arrive one after the other, in any order
        upsert.apply_daily_batches(spark, reviews.where(F.dayofmonth("review_creation_date") == days), f"{scratch}/b")
    assert _versions(upsert.current_table(spark, f"{scratch}/b")) == LATEST


def test_upsert_takes_late_rows_of_a_logged_day_and_nothing_twice(spark, scratch):
    first = spark.createDataFrame(_reviews(), ORDER_REVIEWS)
    upsert.apply_daily_batches(spark, first, scratch)
    folders = upsert._unfolded(spark, scratch)
    upsert.apply_daily_batches(spark, first, scratch)
    assert upsert._unfolded(spark, scratch) == folders
    late = ("r3", "o3", 5.0, None, None, datetime(2018, 1, 2), datetime(2018, 1, 2))
    more = spark.createDataFrame([*_reviews(), late], ORDER_REVIEWS)
    assert _versions(upsert.apply_daily_batches(spark, more, scratch)) == LATEST | {("r3", "o3", 5.0)}
    # The second batch holds the rows of the one day that changed.
    (new,) = set(upsert._unfolded(spark, scratch)) - set(folders)
    assert spark.read.parquet(new).count() == 3
    upsert.fold(spark, scratch)
    assert len(upsert._unfolded(spark, scratch)) == 1
    assert _versions(upsert.current_table(spark, scratch)) == LATEST | {("r3", "o3", 5.0)}


def test_registered_jobs_go_on_in_a_given_target(spark, sf0001, scratch):
    jobs = {
        "status": (J.orders_status_stream, lambda t: f"{t}/_epochs"),
        "daily": (J.daily_items_stream, lambda t: f"{t}/_epochs"),
        "words": (J.review_word_count_stream, lambda t: f"{t}/_epochs"),
        "reviews": (upsert.review_latest_upsert, lambda t: f"{t}/_commits"),
    }
    for name, (job, log) in jobs.items():
        target = f"{scratch}/{name}"
        first = sorted(map(str, job(spark, sf0001, target).collect()))
        entries = committed(spark, log(target))
        assert entries and sorted(map(str, job(spark, sf0001, target).collect())) == first, name
        assert committed(spark, log(target)) == entries, name


def test_only_a_missing_log_counts_as_empty(spark, scratch):
    assert committed(spark, f"{scratch}/none") == {}
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        committed(spark, f"{scratch}/broken")


def test_monthly_fact_resumes_after_stops(spark, sf0001, scratch):
    target = f"{scratch}/fact"
    stops = 0
    while True:
        try:
            restart.build_fact_by_month(spark, sf0001, target, stop_after=7)
            break
        except restart.StopRequested:
            stops += 1
            if stops == 2:
                break
    out = restart.sales_fact_restart(spark, sf0001, target)
    assert stops == 2
    stage = restart.stage_inputs(spark, sf0001, target)
    staged = spark.read.parquet(f"{stage}/orders").select("purchase_month").distinct().count()
    assert len(committed(spark, f"{target}/_commits")) == staged
    expected = fact.sales_fact(spark, sf0001)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_uncommitted_month_is_rewritten_not_doubled(spark, sf0001, scratch):
    target = f"{scratch}/fact"
    with pytest.raises(restart.StopRequested):
        restart.build_fact_by_month(spark, sf0001, target, stop_after=1)
    stage = restart.stage_inputs(spark, sf0001, target)
    staged = restart.open_stage(spark, stage)
    pending = sorted(set(r["purchase_month"] for r in staged["orders"].select("purchase_month").distinct().collect())
                     - set(committed(spark, f"{target}/_commits")))
    month = pending[0]
    # A stop after writing a month's rows (twice, say) but before its marker.
    partial = restart.month_fact(staged, month)
    partial.write.parquet(f"{target}/fact/{month}/attempt-stopped")
    partial.write.mode("append").parquet(f"{target}/fact/{month}/attempt-stopped")
    out = restart.build_fact_by_month(spark, sf0001, target)
    expected = fact.sales_fact(spark, sf0001)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_refresh_writes_every_report_with_its_row_count(spark, sf0001, scratch):
    out = {r["report_name"]: r["rows"] for r in refresh.refresh_reports(spark, sf0001, scratch, stop_words=["de"]).collect()}
    assert len(out) == 23
    assert out["top_categories"] == reports.top_categories(spark, sf0001).count()
    assert out["orders_by_weekday"] == reports.orders_by_weekday(spark, sf0001).count()
    written = refresh.written_report(spark, scratch, "sales_by_category")
    assert written.agg(F.sum("sales")).first()[0] == spark.read.parquet(f"{scratch}/sales_fact").count()


def test_status_job_resumes_on_a_folder_table_and_snapshots_each_run(spark, scratch):
    table = f"{scratch}/root/shop_orders.parquet"
    _land(table, "part-0.parquet", SHOP_ORDERS, _orders(["delivered", "shipped"]))
    first = J.stream_order_status_counts(spark, f"{scratch}/root", f"{scratch}/out")
    assert sorted(map(tuple, first.collect())) == [("delivered", 1), ("shipped", 1)]
    _land(table, "part-1.parquet", SHOP_ORDERS, _orders(["delivered", "canceled"], start=10))
    second = J.stream_order_status_counts(spark, f"{scratch}/root", f"{scratch}/out")
    assert sorted(map(tuple, second.collect())) == [("canceled", 1), ("delivered", 2), ("shipped", 1)]
    assert len(committed(spark, f"{scratch}/out/_snapshots")) == 2
    assert S.pending_epochs(spark, f"{scratch}/out") == 0
