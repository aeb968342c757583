"""Outlines, map markers, fills within buyers and sparse trends against plain comparisons."""

from __future__ import annotations

import random
import struct
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from marketlens.operators import outlines, trend
from marketlens.operators.cleaning import forward_fill
from marketlens.operators.markers import clusters_by_distance
from marketlens.schemas import CUSTOMERS, SELLERS, STATE_BOUNDARIES


def wkb(*rings, order: str = "<") -> bytes:
    parts = [struct.pack(f"{order}I", len(ring)) + b"".join(struct.pack(f"{order}2d", *point) for point in ring) for ring in rings]
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + b"".join(parts)


def multi(*polygons) -> bytes:
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def place(spark, shapes: dict, points: list) -> dict:
    """Customers in each outline, one at every point; the number of a customer's point is the zip prefix."""
    boundaries = spark.createDataFrame([(s, s, g) for s, g in shapes.items()], STATE_BOUNDARIES)
    customers = spark.createDataFrame([(str(i), str(i), str(i), "x", "A") for i in range(len(points))] + [("n", "n", "none", "x", "A")], CUSTOMERS)
    sellers = spark.createDataFrame([("s", "0", "x", "B")], SELLERS)
    centres = spark.createDataFrame([(str(i), float(y), float(x)) for i, (x, y) in enumerate(points)], "zip string, lat double, lng double")
    rows = outlines.places_by_outline(boundaries, customers, sellers, centres).collect()
    assert {r.state: r.geometry and bytes(r.geometry) for r in rows} == shapes | {None: None}
    return {r.state: (r.customers, r.sellers, r.misplaced) for r in rows}


def test_borders_belong_to_an_outline_and_holes_do_not(spark):
    square, hole = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]
    shapes = {"A": wkb(square, hole), "B": multi(wkb([(4, 4), (9, 4), (4, 9), (4, 4)], order=">"), wkb([(-2, -2), (-1, -2), (-1, -1), (-2, -2)])), "C": wkb([(50, 0), (51, 0), (51, 1), (50, 0)])}
    points = [(0.5, 0.5), (2, 2), (1, 2), (4, 4), (0, 0), (6.5, 6.5), (6.6, 6.5), (-1.2, -1.9), (4, 2), (2, 4.0001)]
    # In A: the corners and the edge of the hole; (4, 4) lies in both; (6.5, 6.5) on the slope of B.
    assert place(spark, shapes, points) == {"A": (5, 1, 1), "B": (3, 0, 3), "C": (0, 0, 0), None: (4, 0, None)}


def test_outlines_equal_a_test_of_every_point_against_every_outline(spark):
    rng = random.Random(3)
    shapes, paths = {}, {}
    for name in "ABCDE":
        x, y, n = rng.uniform(-5, 5), rng.uniform(-5, 5), 25
        ring = [(x + rng.uniform(0.3, 4) * np.cos(2 * np.pi * i / n), y + rng.uniform(0.3, 4) * np.sin(2 * np.pi * i / n)) for i in range(n)]
        paths[name], shapes[name] = ring, wkb([*ring, ring[0]])
    points = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(400)]

    def holds(ring, x, y):
        turns = 0.0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            turns += np.angle(complex(x2 - x, y2 - y) / complex(x1 - x, y1 - y))
        return abs(turns) > 3

    got = place(spark, shapes, points)
    assert {name: got[name][0] for name in shapes} == {name: sum(holds(ring, *point) for point in points) for name, ring in paths.items()}


def test_markers_by_tiles_equal_those_by_rounds_over_all_points(spark):
    rng = random.Random(3)
    points = [(rng.gauss(-20, 9), rng.gauss(-50, 9), rng.randrange(1, 9)) for _ in range(700)]
    weights = spark.createDataFrame(points, "lat double, lng double, w long")
    by_rounds, mixed, by_tiles = (sorted(map(tuple, clusters_by_distance(weights, max_zoom=8, crowd=crowd).collect())) for crowd in (0, 150, 700))
    assert by_rounds == mixed == by_tiles and len(by_rounds) > 700


@pytest.mark.parametrize("ranges", [1, 7])
def test_fill_within_keys_equals_pandas_even_for_a_key_in_many_ranges(spark, ranges):
    rng = random.Random(ranges)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), f"o{i:03d}", datetime(2018, 1, 1) + timedelta(hours=rng.randrange(50)), rng.choice([None, None, None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "buyer string, id string, t timestamp_ntz, v int")
    got = forward_fill(df, ["t", "id"], ["v"], ranges=ranges, partition_by=["buyer"]).toPandas().set_index("id")["v"]
    ordered = pd.DataFrame(rows, columns=["buyer", "id", "t", "v"]).sort_values(["t", "id"]).set_index("id")
    expected = ordered.groupby("buyer")["v"].ffill().where(ordered["buyer"].notna(), ordered["v"])
    assert got.reindex(expected.index).astype("Int64").equals(expected.astype("Int64"))


# ------------------------------------------------------------------ slope changes


def objective(y: np.ndarray, first: int, c: np.ndarray, noise: float) -> float:
    """What the fit minimises, with the line and the waves at their best for these changes."""
    n, (terms, precision) = len(y), trend.smooth_terms(len(y), first)
    t = np.linspace(0, 1, n)
    left = y - np.maximum(0, t[:, None] - t[trend.candidate_days(n)]) @ c
    b = np.linalg.solve(terms.T @ terms + noise**2 * np.diag(precision), terms.T @ left)
    return n * np.log(noise) + np.sum((left - terms @ b) ** 2) / (2 * noise**2) + 2 * noise**2 + 20 * np.abs(c).sum() + np.sum(precision * b**2) / 2


def test_only_the_planted_slope_changes_are_found():
    rng, n, first = np.random.default_rng(5), 700, 17_000
    t, days = np.linspace(0, 1, n), trend.candidate_days(n)
    y = 0.2 + 0.5 * t + 2 * np.maximum(0, t - t[days[7]]) - 3 * np.maximum(0, t - t[days[17]]) + 0.05 * np.sin(2 * np.pi * np.arange(first, first + n) / 7)
    y = (y + rng.normal(0, 0.05, n)) / y.max()
    found = trend.slope_changes(y, first)
    large = np.flatnonzero(np.abs(found) > 0.1)
    assert {7, 17} <= set(large)
    assert (np.abs(large[:, None] - [7, 17]).min(axis=1) <= 1).all() and (found == 0).sum() >= 20
    noises = np.geomspace(0.005, 0.5, 400)
    best = min(objective(y, first, found, s) for s in noises)
    # No other set of changes does better: neither near ones nor none at all.
    for _ in range(200):
        other = found + rng.normal(0, 0.01, len(found)) * (rng.random(len(found)) < 0.2)
        assert min(objective(y, first, other, s) for s in noises[::10]) > best - 0.01
    assert objective(y, first, np.zeros(len(found)), 0.05) > best


def test_minimum_of_a_penalised_square_meets_its_conditions():
    rng = np.random.default_rng(9)
    for _ in range(50):
        x = rng.normal(size=(40, 12)).cumsum(axis=1)
        a, b, rate = x.T @ x, x.T @ rng.normal(size=40) * 5, rng.uniform(1, 60)
        found = trend.sparse_minimum(a, b, rate, np.zeros(12))
        slope = b - a @ found
        assert (np.abs(slope[found == 0]) <= rate * 1.0001).all() and np.allclose(slope[found != 0], rate * np.sign(found[found != 0]), rtol=1e-5)


def test_short_and_empty_series_have_no_changes(spark):
    rows = [(date(2020, 1, 1), 3.0, "one")] + [(date(2020, 1, 1) + timedelta(i), 0.0, "zeros") for i in range(40)]
    got = trend.trend_changes(spark.createDataFrame(rows, "ds date, y double, k string"), ["k"]).collect()
    assert {r.k for r in got} == {"zeros"} and {r.slope_change for r in got} == {0.0}
