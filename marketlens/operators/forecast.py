"""Additive daily forecasts: piecewise-linear trend plus weekly and yearly seasonality.

The model family is the one of Taylor and Letham, "Forecasting at Scale"
(The American Statistician 72(1), 2018): ``y(t) = g(t) + s_week(t) +
s_year(t) + noise``, where ``g`` is linear with slope changes at
changepoints in the first 80% of the history, and the seasonal terms are
Fourier series of order 3 (period 7 days) and 10 (365.25 days).

A few stray dates far behind the others must not bend the forecast, so the
history is measured by what was counted rather than by the calendar
(:func:`history_ranges`): its body ends where 98% of the total is reached,
changepoints are spread over the total, and days count by how busy their
surroundings are. After the body the trend goes on at its mean slope.

How the work is split:

* the daily series, the calendar and the design features are Spark
  expressions (aggregate, ``sequence``/``explode``, ``sin``/``cos``/
  ``greatest``), built once by :func:`design` and shared by fit and
  prediction;
* the fit is a small penalised least-squares solve per series, run with
  ``groupBy(series).applyInPandas``; a group holds one row per day of that
  series, so its size is bounded by the calendar span, not by data volume,
  and many series fit in parallel;
* prediction, bounds and components are dot products of the feature array
  with the coefficient array (``zip_with`` + ``aggregate``) after joining the
  one-row-per-series coefficient table.

Differences from the paper's published implementation, so values will not
equal it: changepoint slopes get a Gaussian (ridge) penalty with the
variance of the paper's Laplace prior instead of the Laplace prior itself;
the noise variance is estimated from residuals instead of sampled; the
uncertainty band is analytic, the residual variance plus the variance of
future slope changes that occur at the historical rate with the historical
mean size, instead of simulated. Far from the history the band is
therefore only indicative.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# The per-series fit runs in Python workers; pickling this module's functions
# by value lets it run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCH = "1970-01-01"
SERIES = "__series"


@dataclass(frozen=True)
class ModelSpec:
    """Shape and priors of the additive model (defaults follow the paper)."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    weekly_order: int = 3
    yearly_order: int = 10
    seasonality_prior_scale: float = 10.0
    interval_width: float = 0.8
    weekly_min_days: int = 14
    yearly_min_days: int = 730
    scaled_time: bool = True
    penalised: bool = True

    @property
    def trend_names(self) -> list[str]:
        return ["intercept", "trend"] + [f"changepoint_{j}" for j in range(1, self.n_changepoints + 1)]

    @property
    def weekly_names(self) -> list[str]:
        return [f"weekly_{f}_{k}" for k in range(1, self.weekly_order + 1) for f in ("sin", "cos")]

    @property
    def yearly_names(self) -> list[str]:
        return [f"yearly_{f}_{k}" for k in range(1, self.yearly_order + 1) for f in ("sin", "cos")]

    @property
    def names(self) -> list[str]:
        return self.trend_names + self.weekly_names + self.yearly_names

    def prior_variances(self) -> np.ndarray:
        """Per-feature prior variance; infinite means unpenalised."""
        cp_var = 2.0 * self.changepoint_prior_scale**2  # variance of Laplace(0, scale)
        s_var = self.seasonality_prior_scale**2
        return np.array(
            [np.inf, np.inf]
            + [cp_var] * self.n_changepoints
            + [s_var] * (len(self.weekly_names) + len(self.yearly_names))
        )


ADDITIVE_MODEL = ModelSpec()
# Linear trend plus Fourier seasonality, no changepoints, ordinary least squares.
SEASONAL_OLS = ModelSpec(n_changepoints=0, weekly_min_days=0, scaled_time=False, penalised=False)
# Share of a series' total at which its body ends.
BODY = 0.98
# Days before and after a date that tell how busy its surroundings are, and the share
# of the usual level at which a date has a quarter of the full weight.
NEAR, QUIET = 14, 0.3


def _z(interval_width: float) -> float:
    # Two-sided normal quantile by bisection (no SciPy needed).
    target = 0.5 + interval_width / 2.0
    lo, hi = 0.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * (1.0 + math.erf(mid / math.sqrt(2.0))) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


# ------------------------------------------------------------------ series


def daily_counts(df: DataFrame, ts: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (keys, calendar date of ``ts``), as (keys, ds, y double)."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, F.to_date(ts).alias("ds"))
        .agg(F.count(F.lit(1)).cast("double").alias("y"))
    )


def series_range(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last date of each series: one row per series."""
    return series.groupBy(*keys).agg(F.min("ds").alias("ds_start"), F.max("ds").alias("ds_end"))


def history_ranges(series: DataFrame, spec: ModelSpec, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`series_range` with ``ds_body``, where the body of the series ends, and ``knots``, its changepoints.

    Both are quantiles of the total count; knots are in days from the start.
    """
    day, total = F.datediff("ds", F.lit(EPOCH).cast("date")), F.col("y").cast("long")
    shares = [spec.changepoint_range * j / spec.n_changepoints for j in range(1, spec.n_changepoints + 1)]
    found = series.groupBy(*keys).agg(
        F.min("ds").alias("ds_start"),
        F.max("ds").alias("ds_end"),
        F.percentile(day, [*shares, BODY], total).alias("__at"),
    )
    body = F.date_add(F.lit(EPOCH).cast("date"), F.ceil(F.element_at("__at", -1)).cast("int"))
    first = F.datediff("ds_start", F.lit(EPOCH).cast("date"))
    knots = F.transform(F.slice("__at", 1, len(shares)), lambda at: at - first)
    return found.select(*keys, "ds_start", "ds_end", F.coalesce(body, "ds_end").alias("ds_body"), knots.alias("knots"))


def with_weights(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``w``: near 1 for days in the midst of others with counts, near 0 for stray ones."""
    day = F.datediff("ds", F.lit(EPOCH).cast("date"))
    whole = Window.partitionBy(*(keys or [F.lit(0)]))
    before, after = (F.avg("y").over(whole.orderBy(day).rangeBetween(*days)) for days in ((-NEAR, 0), (0, NEAR)))
    near = F.least(before, after)
    usual = F.sum(F.col("y") * F.col("y")).over(whole) / F.sum("y").over(whole)
    return series.withColumn("w", F.coalesce(F.pow(near / (near + QUIET * usual), 2), F.lit(1.0)))


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if keys:
        return left.join(right, list(keys))
    return left.crossJoin(F.broadcast(right))


def fill_days(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every date from each series' first to last date, y = 0 where there are no rows."""
    rng = series_range(counts, keys)
    days = rng.select(*keys, F.explode(F.sequence("ds_start", "ds_end")).alias("ds"))
    on = [*keys, "ds"]
    return days.join(counts, on, "left").select(*keys, "ds", F.coalesce(F.col("y"), F.lit(0.0)).alias("y"))


def future_calendar(dates: DataFrame, horizon: int = 900, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct history dates (``history`` true) plus ``horizon`` days after the last one."""
    history = dates.select(*keys, "ds").distinct().withColumn("history", F.lit(True))
    last = dates.groupBy(*keys).agg(F.max("ds").alias("__last"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", horizon))).alias("ds"),
    ).withColumn("history", F.lit(False))
    return history.unionByName(future)


# ------------------------------------------------------------------ design


def _end(spec: ModelSpec) -> str:
    """The column with the last date that the trend is fitted to."""
    return "ds_body" if spec.n_changepoints else "ds_end"


def _features(spec: ModelSpec) -> list[Column]:
    span = F.datediff(_end(spec), "ds_start")
    unit = F.greatest(span, F.lit(1)).cast("double")
    days_in = F.datediff("ds", "ds_start").cast("double")
    t = days_in / unit if spec.scaled_time else days_in
    d = F.datediff(F.col("ds"), F.lit(EPOCH).cast("date")).cast("double")
    weekly_on = F.when(span >= spec.weekly_min_days, 1.0).otherwise(0.0)
    yearly_on = F.when(span >= spec.yearly_min_days, 1.0).otherwise(0.0)
    cols = [F.lit(1.0), t]
    for j in range(spec.n_changepoints):
        # A slope change that leaves both ends of the body where they are.
        knot = F.coalesce(F.get("knots", F.lit(j)) / unit, F.lit(1.0))
        left = F.lit(1.0) - knot
        cols.append(F.least(F.greatest(t - knot, F.lit(0.0)), left) - left * F.least(t, F.lit(1.0)))
    for period, order, on in ((7.0, spec.weekly_order, weekly_on), (365.25, spec.yearly_order, yearly_on)):
        for k in range(1, order + 1):
            angle = F.lit(2.0 * math.pi * k / period) * d
            cols += [F.sin(angle) * on, F.cos(angle) * on]
    return cols


def design(frame: DataFrame, ranges: DataFrame, spec: ModelSpec, keys: Sequence[str] = ()) -> DataFrame:
    """``frame`` (keys, ds, ...) with ``x``, the model's feature array for each date."""
    joined = _join_keys(frame, ranges, keys)
    return joined.withColumn("x", F.array(*_features(spec)))


# --------------------------------------------------------------------- fit


def _solve(x: np.ndarray, y: np.ndarray, w: np.ndarray, prior_var: np.ndarray, penalised: bool):
    """Weighted least squares with a Gaussian prior on each coefficient (MAP).

    The noise variance is estimated from residuals and the solve repeated,
    so the prior's weight is relative to the fitted noise level.
    """
    active = np.any(x != 0.0, axis=0)
    sw = np.sqrt(w)
    xa, ya = x[:, active] * sw[:, None], y * sw
    beta = np.zeros(x.shape[1])
    pv = prior_var[active]
    finite = np.isfinite(pv)
    sigma2 = 1.0
    for _ in range(3 if penalised and finite.any() else 1):
        if penalised and finite.any():
            pen = np.zeros((int(finite.sum()), xa.shape[1]))
            pen[np.arange(pen.shape[0]), np.flatnonzero(finite)] = np.sqrt(sigma2 / pv[finite])
            a, b = np.vstack([xa, pen]), np.concatenate([ya, np.zeros(pen.shape[0])])
        else:
            a, b = xa, ya
        coef, *_ = np.linalg.lstsq(a, b, rcond=None)
        resid = ya - xa @ coef
        dof = max(float(w.sum()) - xa.shape[1], 1.0)
        sigma2 = max(float(resid @ resid) / dof, 1e-12)
    beta[active] = coef
    return beta, math.sqrt(sigma2)


def fit_schema(keys_schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(keys_schema.fields)
        + [
            T.StructField("coefficients", T.ArrayType(T.DoubleType())),
            T.StructField("sigma", T.DoubleType()),
            T.StructField("changepoint_scale", T.DoubleType()),
            T.StructField("y_scale", T.DoubleType()),
            T.StructField("n_days", T.LongType()),
        ]
    )


def _fitter(spec: ModelSpec, key_names: list[str]):
    prior_var = spec.prior_variances()
    n_trend = len(spec.trend_names)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["x"].to_numpy()).astype(float)
        y = pdf["y"].to_numpy(dtype=float)
        w = pdf["w"].to_numpy(dtype=float) if "w" in pdf else np.ones_like(y)
        scale = float(np.max(np.abs(y))) if len(y) and np.max(np.abs(y)) > 0 else 1.0
        beta, sigma = _solve(x, y / scale, w, prior_var, spec.penalised)
        deltas = beta[2:n_trend]
        cp_scale = float(np.mean(np.abs(deltas))) if len(deltas) else 0.0
        row = {k: pdf[k].iloc[0] for k in key_names}
        row.update(
            coefficients=[float(v * scale) for v in beta],
            sigma=sigma * scale,
            changepoint_scale=cp_scale * scale,
            y_scale=scale,
            n_days=len(y),
        )
        return pd.DataFrame([row])

    return fit_group


def fit(designed: DataFrame, spec: ModelSpec, keys: Sequence[str] = ()) -> DataFrame:
    """One row per series: coefficients (in ``spec.names`` order), noise sigma, slope-change scale."""
    keyed = designed if keys else designed.withColumn(SERIES, F.lit("all"))
    key_names = list(keys) or [SERIES]
    cols = [*key_names, "x", "y"] + (["w"] if "w" in designed.columns else [])
    schema = fit_schema(T.StructType([keyed.schema[k] for k in key_names]))
    out = keyed.select(*cols).groupBy(*key_names).applyInPandas(_fitter(spec, key_names), schema)
    return out if keys else out.drop(SERIES)


# ----------------------------------------------------------------- predict


def _dot(x: Column, b: Column, start: int, length: int) -> Column:
    if length == 0:
        return F.lit(0.0)
    xs, bs = F.slice(x, start + 1, length), F.slice(b, start + 1, length)
    return F.aggregate(F.zip_with(xs, bs, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)


def predict(designed: DataFrame, model: DataFrame, spec: ModelSpec, keys: Sequence[str] = ()) -> DataFrame:
    """Add trend, weekly, yearly, yhat and the uncertainty band to designed calendar rows.

    Beyond the last history date the band widens with the variance of future
    slope changes: rate ``n_changepoints`` per history length, mean absolute
    size from the fitted changepoints.
    """
    joined = _join_keys(designed, model, keys)
    nt, nw, ny = len(spec.trend_names), len(spec.weekly_names), len(spec.yearly_names)
    x, b = F.col("x"), F.col("coefficients")
    span = F.greatest(F.datediff(_end(spec), "ds_start"), F.lit(1)).cast("double")
    ahead = F.greatest(F.datediff("ds", _end(spec)).cast("double") / span, F.lit(0.0))
    trend_var = F.lit(2.0 * spec.n_changepoints / 3.0) * F.pow(F.col("changepoint_scale"), 2) * F.pow(ahead, 3)
    half = F.lit(_z(spec.interval_width)) * F.sqrt(F.pow(F.col("sigma"), 2) + trend_var)
    out = joined.withColumns(
        {
            "trend": _dot(x, b, 0, nt),
            "weekly": _dot(x, b, nt, nw),
            "yearly": _dot(x, b, nt + nw, ny),
        }
    ).withColumn("yhat", F.col("trend") + F.col("weekly") + F.col("yearly"))
    return out.withColumns({"yhat_lower": F.col("yhat") - half, "yhat_upper": F.col("yhat") + half})
