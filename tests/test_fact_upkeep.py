"""The sales fact kept up to date by batches equals a full build after every batch, whatever arrives when."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_products, clean_reviews, forward_fill_orders
from marketlens.operators.fact import join_sales_fact
from marketlens.plans import upkeep
from marketlens.plans.commits import commits
from marketlens.sources.tables import load_tables
from oracle import rows_of


def test_every_batch_leaves_the_fact_of_all_rows_so_far(spark, sf0001, scratch, monkeypatch):
    t = load_tables(spark, sf0001)
    # Rows are dealt out at random: orders come after their items, reviews before their orders, copies apart.
    arrived = {
        name: df.withColumn(upkeep.ARRIVAL, F.concat(F.lit("b"), F.pmod(F.xxhash64(F.lit(name), *df.columns), F.lit(3)).cast("string")))
        for name, df in (("orders", t.orders), ("items", t.items.unionAll(t.items.limit(5))), ("reviews", t.reviews), ("payments", t.payments))
    }
    arrived = {name: upkeep.materialize(spark, df, name) for name, df in arrived.items()}
    batches = ["b2", "b0", "b1"]
    for n in (1, 2, 3):
        got = upkeep.keep_fact(spark, arrived, t.sellers, t.products, t.translation, scratch, batches[:n])
        now = {name: df.where(F.col(upkeep.ARRIVAL).isin(*batches[:n])).drop(upkeep.ARRIVAL) for name, df in arrived.items()}
        expected = join_sales_fact(
            forward_fill_orders(now["orders"]), now["items"], t.sellers, clean_products(t.products), clean_reviews(now["reviews"]), t.translation, now["payments"]
        )
        assert got.columns == expected.columns and rows_of(got.toPandas()) == rows_of(expected.toPandas())
    assert [r["batch"] for r in commits(spark, f"{scratch}/_commits")] == batches


def test_a_stopped_run_goes_on_and_renews_affected_orders_only(spark, sf0001, scratch, monkeypatch):
    t, arrived = load_tables(spark, sf0001), upkeep.arrivals_by_month(spark, sf0001)
    months = sorted(r[0] for r in arrived["orders"].select(upkeep.ARRIVAL).distinct().collect())[:4]
    write = upkeep.Batches.write_fact

    def fail_late(self, version, *rest):
        if version == 2:
            raise RuntimeError("stopped")
        write(self, version, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(upkeep.Batches, "write_fact", fail_late)
        with pytest.raises(RuntimeError, match="stopped"):
            upkeep.keep_fact(spark, arrived, t.sellers, t.products, t.translation, scratch, months)
    log = f"{scratch}/_commits"
    assert [r["batch"] for r in commits(spark, log)] == months[:2]
    upkeep.keep_fact(spark, arrived, t.sellers, t.products, t.translation, scratch, months)
    last = commits(spark, log)[3]
    renewed = {r[0] for r in spark.read.parquet(f"{last['location']}/renewed").select("order_id").collect()}
    new = {r[0] for name in ("orders", "reviews") for r in arrived[name].where(F.col(upkeep.ARRIVAL) == months[3]).select("order_id").collect()}
    assert renewed == new, "months in order leave the dates of earlier orders alone"


def test_waiting_batches_share_one_pass_over_the_arrived_details(spark, sf0001, scratch, monkeypatch):
    t, arrived = load_tables(spark, sf0001), upkeep.arrivals_by_month(spark, sf0001)
    months = sorted(r[0] for r in arrived["orders"].select(upkeep.ARRIVAL).distinct().collect())[:3]
    read, so_far = [], upkeep.Batches.so_far
    monkeypatch.setattr(upkeep.Batches, "so_far", lambda self, name, version: read.append(name) or so_far(self, name, version))
    upkeep.keep_fact(spark, arrived, t.sellers, t.products, t.translation, scratch, months)
    assert sorted(name for name in read if name != "orders") == sorted(upkeep.DETAILS)


def test_months_to_fill_reach_to_the_next_whole_month():
    every = list(upkeep.STAGE_DATES)
    known = {"2017-01": every, "2017-02": every, "2017-03": every[:1], "2017-04": every, "2017-05": every}
    assert upkeep.months_to_fill(known, {"2017-02"}) == ({"2017-02", "2017-03", "2017-04"}, {"2017-01", "2017-02", "2017-03", "2017-04"})
    assert upkeep.months_to_fill(known, {"2017-05"}) == ({"2017-05"}, {"2017-04", "2017-05"})
    assert upkeep.months_to_fill(known, set()) == (set(), set())
