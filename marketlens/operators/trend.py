"""Slope changes of a daily series, exactly zero where the slope stays.

The model is the additive one of Taylor and Letham (2018) with its own priors:
a line with slope changes at evenly spread days, weekly and yearly waves, and
normal noise. The Laplace prior on the changes makes most of them vanish, which
a squared penalty never does. For a given noise level this is a convex problem
with a small active set, solved exactly by following the signs of the changes
that take part; the noise level itself is searched for in one dimension.

A series has one row per day, so its fit is small whatever the sales behind it;
many series are fitted side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fits run in Python workers; pickling this module's functions by value
# lets them run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATES, PART = 25, 0.8
#: Precisions of the normal priors (slope and offset, waves) and rate of the Laplace prior.
LINE, WAVE, RATE = 1 / 25, 1 / 100, 20.0


def candidate_days(n: int) -> np.ndarray:
    """The days, counted from 0, at which the slope may change."""
    last = int(PART * n) - 1
    return np.unique(np.round(np.arange(1, CANDIDATES + 1) * last / CANDIDATES).astype(int)) if last >= 0 else np.zeros(0, int)


def smooth_terms(n: int, first_day: int) -> tuple[np.ndarray, np.ndarray]:
    """Offset, slope and waves of n days from ``first_day`` (days since 1970), with the precision of each one's prior."""
    t, day = np.linspace(0, 1, n), np.arange(first_day, first_day + n)
    waves = [(7, k) for k in range(1, 4)] + [(365.25, k) for k in range(1, 11) if n > 730]
    columns = [wave(2 * np.pi * k * day / period) for period, k in waves for wave in (np.sin, np.cos)]
    return np.stack([np.ones(n), t, *columns], axis=1), np.array([LINE] * 2 + [WAVE] * len(columns))


def sparse_minimum(a: np.ndarray, b: np.ndarray, rate: float, start: np.ndarray) -> np.ndarray:
    """The x that minimises x'ax / 2 - b'x + rate * sum|x|, from a start near it.

    Solves for the values that aren't zero as if their signs were known, stops
    where the first of them would change its sign, and lets in the value whose
    gradient exceeds the rate most, until none does.
    """
    x = start.copy()
    signs = np.sign(x)
    for _ in range(50 * len(b)):
        on = signs != 0
        if on.any():
            goal = np.zeros_like(x)
            goal[on] = np.linalg.lstsq(a[np.ix_(on, on)], b[on] - rate * signs[on], rcond=None)[0]
            turns = on & (goal * signs < 0)
            if turns.any():
                step = np.where(turns, x / np.where(turns, x - goal, 1), np.inf)
                x = x + max(0.0, step.min()) * (goal - x)
                x[np.argmin(step)] = signs[np.argmin(step)] = 0
                continue
            x = goal
        slope = b - a @ x
        slope[on] = 0
        most = int(np.argmax(np.abs(slope)))
        if abs(slope[most]) <= rate * (1 + 1e-9):
            break
        signs[most] = np.sign(slope[most])
    return x


def slope_changes(y: np.ndarray, first_day: int) -> np.ndarray:
    """The most likely slope change at each candidate day, for t from 0 to 1 and y in parts of its maximum."""
    n, days = len(y), candidate_days(len(y))
    terms, precision = smooth_terms(n, first_day)
    t = np.linspace(0, 1, n)
    hinges = np.maximum(0, t[:, None] - t[days])
    both, cross, own = terms.T @ terms, terms.T @ hinges, hinges.T @ hinges
    with_y, hinges_y, scaled = terms.T @ y, hinges.T @ y, np.zeros(len(days))

    def fit(noise: float, start: np.ndarray) -> tuple[float, np.ndarray]:
        """The objective at its best for this noise level, and the changes there."""
        v = noise**2
        ridge = both + v * np.diag(precision)
        solved = np.linalg.solve(ridge, np.column_stack([cross, with_y]))
        c = sparse_minimum((own - cross.T @ solved[:, :-1]) / v, (hinges_y - cross.T @ solved[:, -1]) / v, RATE, start)
        rest = solved[:, -1] - solved[:, :-1] @ c
        error = np.sum((y - terms @ rest - hinges @ c) ** 2)
        return n * np.log(noise) + error / (2 * v) + 2 * v + RATE * np.abs(c).sum() + np.sum(precision * rest**2) / 2, c

    levels = np.geomspace(1e-3, 2, 60)
    scores = []
    for level in levels[::-1]:
        score, scaled = fit(level, scaled)
        scores.append((score, level, scaled))
    _, best, scaled = min(scores, key=lambda each: each[0])
    low, high = best / (levels[1] / levels[0]), best * (levels[1] / levels[0])
    for _ in range(40):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if fit(a, scaled)[0] < fit(b, scaled)[0] else (a, high)
    return fit((low + high) / 2, scaled)[1]


def trend_changes(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``ds`` and ``slope_change`` (in y per day, per day) for each candidate day of each series.

    ``series`` has one row per day without gaps, as ``ds`` and ``y``. Series of
    a single day, or with nothing but zeros, have no changes.
    """
    names = list(keys)

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("ds")
        y = days["y"].to_numpy(float)
        if len(y) < 2:
            return pd.DataFrame(columns=[*names, "ds", "slope_change"])
        at, top = candidate_days(len(y)), np.abs(y).max()
        first = (pd.Timestamp(days["ds"].iloc[0]) - pd.Timestamp(0)).days
        changes = slope_changes(y / top, first) * top / (len(y) - 1) if top else np.zeros(len(at))
        return pd.DataFrame({**{k: days[k].iloc[0] for k in names}, "ds": days["ds"].to_numpy()[at], "slope_change": changes})

    schema = T.StructType([*[series.schema[k] for k in names], T.StructField("ds", T.DateType()), T.StructField("slope_change", T.DoubleType())])
    keyed = series.select(*names, "ds", "y").withColumn("__series", F.lit("all"))
    return keyed.groupBy("__series", *names).applyInPandas(fit, schema)
