"""How likely an order is to arrive later than promised, judged at its purchase.

Every calendar month has a model of its own, learned from the orders that had
been bought and delivered before it began. Orders are described by terms such
as the length of the promise or the buyer's state. All that a linear model
needs to know of its orders is how often each two terms meet and how often each
comes with a late delivery. These numbers are counted once, by the month from
which an order's outcome is known, and added up for each model, so the orders
are read once for all months.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit runs in Python workers, where the package itself may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The term that every order has.
ANY = "any"
#: Promises are told apart by steps of this many days, up to the longest.
PROMISE_STEP, LONGEST_PROMISE = 3, 90
#: How much a term may change the probability; the counts decide which of these fits them best.
SCALES = (0.003, 0.01, 0.03, 0.1, 0.3)


def order_terms(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """``orders`` with ``month``, that of the purchase, and ``terms``, all that the purchase fixes.

    There are at most a few hundred terms. Orders without items or with an
    unknown buyer have fewer of them.
    """
    placed = items.select("order_id", "seller_id").join(sellers.select("seller_id", F.upper("seller_state").alias("from")), "seller_id", "left")
    sent = placed.groupBy("order_id").agg(F.collect_set("from").alias("from"), F.count_distinct("seller_id").alias("senders"))
    buyers = customers.select("customer_id", F.upper("customer_state").alias("to"))
    days = F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")
    step = F.floor(F.greatest(F.least(days, F.lit(LONGEST_PROMISE)), F.lit(0)) / PROMISE_STEP)
    single: list[Column] = [
        F.lit(ANY),
        F.concat(F.lit("promise "), step.cast("string")),
        F.concat(F.lit("weekday "), F.weekday("order_purchase_timestamp").cast("string")),
        F.concat(F.lit("to "), F.col("to")),
        F.when(F.array_contains("from", F.col("to")), "within a state"),
        F.when(F.col("senders") > 1, "several sellers"),
    ]
    origins = F.transform(F.coalesce("from", F.array().cast("array<string>")), lambda state: F.concat(F.lit("from "), state))
    terms = F.array_compact(F.concat(F.array(*single), origins))
    joined = orders.join(buyers, "customer_id", "left").join(sent, "order_id", "left")
    return joined.withColumns({"month": F.trunc("order_purchase_timestamp", "month"), "terms": terms}).select(*orders.columns, "month", "terms")


def term_counts(described: DataFrame) -> DataFrame:
    """Delivered orders with both terms ``a`` and ``b``, and the late ones among them, by the month from which that is ``known``."""
    ended = F.greatest("order_purchase_timestamp", "order_delivered_customer_date")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    delivered = described.where(F.col("order_delivered_customer_date").isNotNull())
    first = delivered.select(F.add_months(F.trunc(ended, "month"), 1).alias("known"), late.cast("long").alias("late"), "terms", F.explode("terms").alias("a"))
    pairs = first.select("known", "late", "a", F.explode("terms").alias("b")).where("a <= b")
    return pairs.groupBy("known", "a", "b").agg(F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late"))


def fit_terms(together: np.ndarray, late: np.ndarray) -> tuple[float, np.ndarray]:
    """Late share where no term speaks, and what each term adds to it.

    ``together[i, j]`` counts the orders with terms i and j, ``late[i]`` the
    late ones with term i; term 0 is in every order. Terms have a normal prior.
    Its scale is the one of ``SCALES`` that makes the counts most likely, or 0
    where none beats the plain share.
    """
    n, share = together[0, 0], late[0] / together[0, 0]
    held = together[0, 1:] / n
    noise = max(share * (1 - share), 1e-9)
    values, axes = np.linalg.eigh(together[1:, 1:] - n * np.outer(held, held))
    values, along = np.maximum(values, 0), axes.T @ (late[1:] - n * share * held)
    gains = {scale: (scale**2 / noise * along**2 / (1 + scale**2 / noise * values)).sum() / noise - np.log1p(scale**2 / noise * values).sum() for scale in SCALES}
    scale = max(gains, key=gains.get)
    if not len(values) or gains[scale] <= 0:
        return share, np.zeros(len(held))
    weights = axes @ (along / (values + noise / scale**2))
    return share - held @ weights, weights


def _fit_month(counts: pd.DataFrame) -> pd.DataFrame:
    terms = [ANY, *sorted({*counts["a"], *counts["b"]} - {ANY})]
    at = {term: i for i, term in enumerate(terms)}
    a, b = counts["a"].map(at).to_numpy(), counts["b"].map(at).to_numpy()
    together = np.zeros((len(terms), len(terms)))
    together[a, b] = together[b, a] = counts["orders"]
    late = np.zeros(len(terms))
    late[a[a == b]] = counts["late"].to_numpy()[a == b]
    base, weights = fit_terms(together, late)
    return pd.DataFrame({"month": counts["month"].iloc[0], "term": terms, "weight": [base, *weights]})


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each order, the probability that it arrives later than promised; null where no order had arrived before its month."""
    described = order_terms(orders, items, customers, sellers)
    # One row per calendar month.
    months = described.select("month").distinct()
    so_far = term_counts(described).join(F.broadcast(months), F.col("known") <= F.col("month"))
    totals = so_far.groupBy("month", "a", "b").agg(F.sum("orders").alias("orders"), F.sum("late").alias("late"))
    fitted = totals.groupBy("month").applyInPandas(_fit_month, "month date, term string, weight double")
    models = fitted.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"))
    added = F.aggregate("terms", F.lit(0.0), lambda total, term: total + F.coalesce(F.col("weights")[term], F.lit(0.0)))
    risk = F.when(F.col("weights").isNotNull(), F.greatest(F.least(added, F.lit(1.0)), F.lit(0.0)))
    return described.join(F.broadcast(models), "month", "left").select("order_id", risk.alias("late_probability"))
