"""The additive model recovers a planted signal; its OLS form equals NumPy's least squares."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import forecast as M
from marketlens.plans import forecast as plans


def _planted(spark, days=900, keys=("a",)):
    start = date(2016, 1, 4)
    rows = []
    for key in keys:
        level = 20.0 if key == "a" else 5.0
        for i in range(days):
            d = start + timedelta(days=i)
            epoch = (d - date(1970, 1, 1)).days
            y = level + 0.02 * i + 3.0 * math.sin(2 * math.pi * epoch / 7) + 2.0 * math.cos(2 * math.pi * epoch / 365.25)
            rows.append((key, d, y))
    return spark.createDataFrame(rows, "k string, ds date, y double")


def test_ols_form_equals_numpy_lstsq(spark):
    series = _planted(spark, keys=("a",)).drop("k")
    ranges = M.series_range(series)
    designed = M.design(series, ranges, M.SEASONAL_OLS)
    out = M.predict(designed, M.fit(designed, M.SEASONAL_OLS), M.SEASONAL_OLS).orderBy("ds").toPandas()
    d = np.array([(x - date(1970, 1, 1)).days for x in out.ds], dtype=float)
    t = d - d.min()
    cols = [np.ones_like(t), t]
    for period, order in ((7.0, 3), (365.25, 10)):
        for k in range(1, order + 1):
            cols += [np.sin(2 * math.pi * k * d / period), np.cos(2 * math.pi * k * d / period)]
    x = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(x, out.y.to_numpy(), rcond=None)
    assert np.max(np.abs(x @ beta - out.yhat.to_numpy())) < 1e-8


def test_changepoint_model_recovers_planted_signal_per_series(spark):
    series = _planted(spark, keys=("a", "b"))
    ranges = M.history_ranges(series, M.ADDITIVE_MODEL, ["k"])
    model = M.fit(M.design(series, ranges, M.ADDITIVE_MODEL, ["k"]), M.ADDITIVE_MODEL, ["k"])
    calendar = M.future_calendar(series.select("k", "ds"), 30, ["k"])
    pred = M.predict(M.design(calendar, ranges, M.ADDITIVE_MODEL, ["k"]), model, M.ADDITIVE_MODEL, ["k"])
    joined = pred.join(series, ["k", "ds"], "left").toPandas()
    hist = joined[joined.history]
    assert np.max(np.abs(hist.yhat - hist.y)) < 0.2
    assert np.max(np.abs(hist.trend + hist.weekly + hist.yearly - hist.yhat)) < 1e-9
    assert (joined.yhat_lower <= joined.yhat).all() and (joined.yhat <= joined.yhat_upper).all()
    future = joined[~joined.history].sort_values("ds")
    width = (future.yhat_upper - future.yhat_lower).to_numpy()
    assert np.all(np.diff(width[future.k.to_numpy() == "a"]) >= -1e-12)
    assert len(future) == 60


def test_yearly_terms_need_two_years(spark):
    series = _planted(spark, days=400, keys=("a",)).drop("k")
    ranges = M.history_ranges(series, M.ADDITIVE_MODEL)
    designed = M.design(series, ranges, M.ADDITIVE_MODEL)
    model = M.fit(designed, M.ADDITIVE_MODEL).first()
    yearly = model["coefficients"][-len(M.ADDITIVE_MODEL.yearly_names):]
    assert all(c == 0.0 for c in yearly)
    assert designed.select(F.slice("x", -1, 1)[0]).distinct().collect()[0][0] == 0.0


def _series(spark, days: int, extra=()):
    rows = [(date(2017, 1, 2) + timedelta(days=i), 20.0 + i / 20 - 5 * (i % 7 == 6)) for i in range(days)]
    counts = spark.createDataFrame(rows + [(day, 1.0) for day in extra], "ds date, y double")
    return M.fill_days(counts)


def test_stray_dates_do_not_bend_the_forecast(spark):
    after = spark.createDataFrame([(date(2017, 1, 2) + timedelta(days=500 + i), False) for i in range(900)], "ds date, history boolean")
    stray = [date(2017, 1, 2) + timedelta(days=500 + 540 + i) for i in (0, 3, 20, 44)]
    plain, bent = (
        [r.yhat for r in plans._forecast(series, after).orderBy("ds").collect()] for series in (_series(spark, 500), _series(spark, 500, stray))
    )
    assert max(abs(a / b - 1) for a, b in zip(plain[:30], bent[:30])) < 0.1
    assert min(bent) > 0


def test_no_future_day_is_negative(spark, sf001):
    future = plans.forecast_predict(spark, sf001).where("not history")
    assert future.count() == 900 and future.where("yhat < 0").count() == 0


def test_short_series_keep_their_weekly_terms_in_the_seasonal_fit(spark):
    series = _series(spark, 12)
    designed = M.design(series, M.series_range(series), M.SEASONAL_OLS)
    out = M.predict(designed, M.fit(designed, M.SEASONAL_OLS), M.SEASONAL_OLS)
    assert out.where("abs(y - yhat) > 1e-6").count() == 0


def test_backtest_beats_the_mean_and_ignores_later_items(spark, sf001):
    out = plans.forecast_backtest(spark, sf001).toPandas()
    assert len(out) == 360 and out.yhat.notna().all() and not out.duplicated(["cutoff", "ds"]).any()
    series = plans.forecast_series(spark, sf001).toPandas()
    means = {cutoff: series.y[series.ds <= cutoff].mean() for cutoff in out.cutoff.unique()}
    assert ((out.yhat - out["items"]) ** 2).sum() < ((out.cutoff.map(means) - out["items"]) ** 2).sum()
