"""Running sales profile, phrases of a review stream, late-delivery risk and forecast bounds against plain computations."""

from __future__ import annotations

import os
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators import lateness
from marketlens.plans import forecast, insights
from marketlens.plans.commits import committed_locations
from marketlens.schemas import ORDER_REVIEWS
from marketlens.sources.tables import load_tables
from marketlens.streaming import phrases
from tables import arrow_schema, write_tables


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


# ------------------------------------------------------------------ sales profile


# ------------------------------------------------------------------ phrases


def phrase_counts(reviews: pd.DataFrame) -> dict[int, Counter]:
    counts: dict[int, Counter] = {5: Counter(), 4: Counter(), 1: Counter()}
    for score, text in zip(reviews["review_score"], reviews["review_comment_message"]):
        if score in counts and isinstance(text, str) and text != "No Comment":
            words = text.translate(str.maketrans("", "", string.punctuation)).split()
            counts[int(score)].update(f"{a} {b}".lower() for a, b in zip(words, words[1:]))
    return counts


def check_phrases(got: pd.DataFrame, counts: dict[int, Counter]) -> None:
    found = {(row.score, row.phrase): row.occurrences for row in got.itertuples()}
    assert len(found) == len(got)
    for score, true in counts.items():
        total = sum(true.values())
        assert {phrase for phrase, n in true.items() if n >= total / 1000} <= {phrase for s, phrase in found if s == score}
        for (s, phrase), n in found.items():
            assert s != score or (true[phrase] >= total / 2000 and abs(n - true[phrase]) <= total / 2000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_phrases_are_those_of_a_full_count(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    check_phrases(phrases.review_phrases_stream(spark, root).toPandas(), phrase_counts(table(root, "order_reviews")))


def test_phrases_stay_right_when_the_sketch_forgets_and_the_stream_stops(spark, scratch, monkeypatch):
    """Made-up comments: far more rare phrases than are tracked, and a stop between writing and committing."""
    rng = np.random.default_rng(4)
    folder, parts = os.path.join(scratch, "order_reviews.parquet"), []
    os.mkdir(folder)

    def arrive(n: int) -> None:
        usual = rng.zipf(1.3, (4000, 12)) % 50_000
        rows = [{"review_score": 5.0, "review_comment_message": " ".join(f"w{i}" for i in line)} for line in usual]
        parts.append(pd.DataFrame(rows))
        schema = arrow_schema(ORDER_REVIEWS)
        columns = {f.name: [row.get(f.name) for row in rows] for f in schema}
        pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"part-{n}.parquet"))

    monkeypatch.setattr(phrases, "TRACKED", 12_000)
    target = os.path.join(scratch, "target")
    arrive(0), arrive(1)
    phrases.stream_review_phrases(spark, scratch, target, files_per_batch=1)
    arrive(2)
    with monkeypatch.context() as patch:
        patch.setattr(phrases, "commit", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            phrases.stream_review_phrases(spark, scratch, target, files_per_batch=1)
    got = phrases.stream_review_phrases(spark, scratch, target, files_per_batch=1).toPandas()
    counts = phrase_counts(pd.concat(parts))
    assert len(counts[5]) > 2 * phrases.TRACKED
    check_phrases(got, counts)
    assert len(committed_locations(spark, f"{target}/_epochs")) == 3


def test_phrases_need_two_words(spark):
    rows = [(None, None, 5.0, None, text, None, None) for text in ("", "!!!", "um", "Um  DOIS", "um\ndois três", None)]
    got = phrases.review_phrases(spark.createDataFrame(rows, ORDER_REVIEWS)).collect()
    assert sorted(map(tuple, got)) == [(5, "dois três"), (5, "um dois"), (5, "um dois")]


# ------------------------------------------------------------------ late deliveries


def outcomes(root: str, risk: pd.DataFrame) -> pd.DataFrame:
    """Orders with their risk, and the late share of the orders delivered before their month."""
    orders = table(root, "shop_orders").merge(risk, on="order_id")
    orders["late"] = (orders["order_delivered_customer_date"] > orders["order_estimated_delivery_date"]).astype(float)
    start = orders["order_purchase_timestamp"].dt.to_period("M").dt.start_time
    ended = orders[["order_purchase_timestamp", "order_delivered_customer_date"]].max(axis=1, skipna=False)
    orders["share"] = start.map({month: orders.loc[ended < month, "late"].mean() for month in start.unique()})
    return orders


def test_risk_beats_the_late_share_and_is_null_only_without_earlier_deliveries(spark, sf001):
    orders = outcomes(sf001, insights.late_delivery_risk(spark, sf001).toPandas())
    assert len(orders) == len(table(sf001, "shop_orders"))
    assert (orders["late_probability"].isna() == orders["share"].isna()).all() and orders["late_probability"].dropna().between(0, 1).all()
    judged = orders[orders["order_delivered_customer_date"].notna() & orders["share"].notna()]
    assert ((judged["late_probability"] - judged["late"]) ** 2).mean() < 0.9 * ((judged["share"] - judged["late"]) ** 2).mean()


def test_risk_knows_nothing_of_later_events(spark, sf0001):
    t, month = load_tables(spark, sf0001), "2017-09-01"
    then = F.lit(month).cast("timestamp_ntz")
    # As of the month's start: later deliveries have not happened, later orders are not there.
    seen = t.orders.where(F.col("order_purchase_timestamp") < F.add_months(F.lit(month), 1)).withColumns(
        {"order_delivered_customer_date": F.when(F.col("order_delivered_customer_date") < then, F.col("order_delivered_customer_date")), "order_status": F.lit("created")}
    )
    rest = t.items, t.customers, t.sellers
    got, early = (lateness.late_delivery_risk(orders, *rest).toPandas().set_index("order_id")["late_probability"] for orders in (t.orders, seen))
    ids = table(sf0001, "shop_orders").query("'2017-09-01' <= order_purchase_timestamp < '2017-10-01'")["order_id"]
    assert len(ids) > 5 and np.allclose(got[ids], early[ids], atol=1e-9)


def test_terms_that_say_nothing_leave_the_plain_share():
    rng = np.random.default_rng(2)
    x = np.c_[np.ones(4000), rng.random((4000, 6)) < 0.3]
    late = (rng.random(4000) < 0.1 + 0.3 * x[:, 2]).astype(float)
    base, weights = lateness.fit_terms(x.T @ x, x.T @ late)
    assert weights[1] == pytest.approx(0.3, abs=0.05) and np.abs(np.delete(weights, 1)).max() < 0.05 and base == pytest.approx(0.1, abs=0.04)
    # The counts hold all that a fit of the single orders needs.
    centred, share = x[:, 1:] - x[:, 1:].mean(axis=0), late.mean()
    fits = [np.linalg.solve(centred.T @ centred + share * (1 - share) / scale**2 * np.eye(6), centred.T @ (late - share)) for scale in lateness.SCALES]
    assert min(np.abs(fit - weights).max() for fit in fits) < 1e-9
    assert lateness.fit_terms(np.array([[5.0]]), np.array([2.0]))[0] == 0.4
    assert not lateness.fit_terms(np.array([[5.0, 5.0], [5.0, 5.0]]), np.array([0.0, 0.0]))[1].any()


# ------------------------------------------------------------------ forecast bounds


def test_bounds_hold_most_days_and_cost_less_than_quantiles_of_the_past(spark, sf001):
    got = forecast.forecast_bounds_test(spark, sf001).toPandas()
    series = forecast.forecast_series(spark, sf001).toPandas()
    assert len(got) == 360 and got.notna().all(axis=None) and (got["lower"] <= got["upper"]).all()
    assert 0.7 <= got["items"].between(got["lower"], got["upper"]).mean() <= 0.9
    past = {cutoff: series.loc[series["ds"] <= cutoff, "y"].quantile([0.1, 0.9]).tolist() for cutoff in got["cutoff"].unique()}

    def cost(lower, upper):
        return (upper - lower + 10 * np.maximum(0, np.maximum(lower - got["items"], got["items"] - upper))).mean()

    assert cost(got["lower"], got["upper"]) < 0.9 * cost(*(got["cutoff"].map(lambda cutoff: past[cutoff][i]) for i in (0, 1)))


def test_later_items_leave_earlier_bounds_alone(spark, sf0001):
    t = load_tables(spark, sf0001)
    got = forecast.forecast_bounds_test(spark, sf0001).toPandas()
    cutoff = sorted(got["cutoff"].unique())[1]
    kept = table(sf0001, "order_items").query("shipping_limit_date < @end", local_dict={"end": pd.Timestamp(cutoff) + pd.Timedelta(days=1)})
    root = write_tables(order_items=kept.to_dict("records"), shop_orders=[{"order_purchase_timestamp": t.orders.agg(F.max("order_purchase_timestamp")).first()[0]}])
    early = forecast.forecast_bounds_test(spark, root).toPandas()
    chosen = [frame[frame["cutoff"] <= cutoff].sort_values(["cutoff", "ds"])[["cutoff", "ds", "lower", "upper"]].reset_index(drop=True) for frame in (got, early)]
    pd.testing.assert_frame_equal(*chosen)
