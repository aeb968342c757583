"""Queries without a SQL statement, checked against an exact computation of the same thing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import cleaning, reports, text
from marketlens.schemas import PRODUCT_MEASURES
from marketlens.sources.tables import load_tables
from tables import write_tables


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_wide_monthly_sales_is_the_long_table_pivoted(spark, root):
    long = {(r["year"], r["month"]): (r["month_name"], r["sales"]) for r in reports.monthly_sales(spark, root).collect()}
    wide = reports.monthly_sales_wide(spark, root)
    years = sorted({y for y, _ in long})
    assert wide.columns == ["month", "month_name", *[f"y{y}" for y in years]]
    for r in wide.collect():
        for y in years:
            cell = long.get((y, r["month"]))
            assert r[f"y{y}"] == (cell[1] if cell else None)
            if cell:
                assert r["month_name"] == cell[0]
    assert wide.count() == len({m for _, m in long})


def test_approximate_distinct_buyers_are_within_five_percent(spark, root):
    t = load_tables(spark, root)
    exact = {
        r["customer_state"]: r["n"]
        for r in t.orders.join(t.customers, "customer_id")
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    }
    approx = {r["state"]: r["buyers"] for r in reports.distinct_buyers_by_state_approx(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_approximate_median_fill_respects_the_rank_bound(spark, root):
    products = load_tables(spark, root).products
    filled = cleaning.product_median_fill_approx(spark, root)
    exact = cleaning.clean_products(spark, root)
    raw = {r["product_id"]: r for r in products.collect()}
    out = {r["product_id"]: r for r in filled.collect()}
    ref = {r["product_id"]: r for r in exact.collect()}
    assert out.keys() == raw.keys()
    for c in PRODUCT_MEASURES:
        values = [r[c] for r in raw.values() if r[c] is not None and r[c] == r[c]]
        fills = {out[k][c] for k, r in raw.items() if r[c] is None or r[c] != r[c]}
        assert len(fills) <= 1
        for v in fills:
            assert sum(x <= v for x in values) >= 0.49 * len(values)
            assert sum(x >= v for x in values) >= 0.49 * len(values)
        for k, r in raw.items():
            if r[c] is not None and r[c] == r[c]:
                assert out[k][c] == r[c]
    assert all(out[k]["product_category_name"] == ref[k]["product_category_name"] for k in out)


def test_every_text_table_round_trips_through_csv_exports(spark, sf0001, scratch):
    from marketlens.functions.values import normalise_nans
    from marketlens.schemas import SOURCE_TABLES
    from marketlens.sources.csv_io import write_csv
    from marketlens.sources.tables import read_source_csv

    tables = load_tables(spark, sf0001)
    for name in SOURCE_TABLES:
        if name == "state_boundaries":  # WKB bytes have no CSV form; read as a table
            continue
        original = tables.table(name)
        write_csv(original.select(*reversed(original.columns)), f"{scratch}/{name}")
        back = read_source_csv(spark, f"{scratch}/{name}", name)
        assert back.columns == original.columns
        a, b = normalise_nans(original), normalise_nans(back)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("scores", [(1, 5), (3,), (3, 5)])
def test_predicted_classes_are_those_of_the_scores_at_hand(spark, scores):
    # Made-up comments, with a word of their own for each score.
    rows = [dict(review_id=f"r{i}", order_id=f"o{i}", review_score=float(scores[i % len(scores)]), review_comment_message=f"word{scores[i % len(scores)]} item") for i in range(60)]
    got = text.review_class_prediction(spark, write_tables(order_reviews=rows)).collect()
    names = {1: "Mala", 3: "Buena", 5: "Excelente!"}
    assert len(got) == 60 and all(r.predicted_class == names[int(r.review_score)] for r in got)
