"""Sales forecast jobs over the items' shipping-limit dates.

The series is items per day by ``shipping_limit_date``, every day from the
first to the last date (0 where no item falls). The series the original
analysis fitted, the day of month of each item's date, is kept as
:func:`forecast_series_day_of_month` in weighted daily form: fitting its
daily rows with the item count as weight equals fitting one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import forecast as M
from marketlens.operators.bounds import bounds_from_errors
from marketlens.operators.trend import trend_changes
from marketlens.plans.fact import report_fact
from marketlens.session import materialize
from marketlens.sources.tables import load_tables

HORIZON = 900
DATE_COLUMN = "shipping_limit_date"


def item_series(items: DataFrame) -> DataFrame:
    """Items per calendar day, every day from the first to the last, as (ds, y)."""
    return M.fill_days(M.daily_counts(items, DATE_COLUMN))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    return item_series(load_tables(spark, root).items)


def _written_series(spark: SparkSession, root: str) -> DataFrame:
    """The item series written once: fit, calendar and prediction all read it."""
    return materialize(spark, forecast_series(spark, root), "item_series")


def forecast_series_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Dates with items: y = the day of month, weight = items on that date."""
    items = load_tables(spark, root).items
    daily = items.groupBy(F.to_date(DATE_COLUMN).alias("ds")).agg(F.count(F.lit(1)).alias("weight"))
    return daily.where(F.col("ds").isNotNull()).select(
        "ds", F.dayofmonth("ds").cast("double").alias("y"), "weight"
    )


def _history_dates(spark: SparkSession, root: str) -> DataFrame:
    items = load_tables(spark, root).items
    return items.where(F.col(DATE_COLUMN).isNotNull()).select(F.to_date(DATE_COLUMN).alias("ds")).distinct()


def future_calendar(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    return M.future_calendar(_history_dates(spark, root), horizon)


def trend_fit(series: DataFrame) -> DataFrame:
    """Least-squares line of y on days since the first date (SQL ``regr_*`` aggregates)."""
    start = series.agg(F.min("ds").alias("__start"))
    t = F.datediff("ds", "__start").cast("double")
    return (
        series.crossJoin(F.broadcast(start))
        .agg(
            F.regr_slope("y", t).alias("slope"),
            F.regr_intercept("y", t).alias("intercept"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def forecast_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return trend_fit(forecast_series(spark, root))


def seasonal_fit_values(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values of trend + weekly + yearly Fourier terms by ordinary least squares."""
    series = _written_series(spark, root)
    ranges = M.series_range(series)
    designed = M.design(series, ranges, M.SEASONAL_OLS)
    model = M.fit(designed, M.SEASONAL_OLS)
    return M.predict(designed, model, M.SEASONAL_OLS).select("ds", "y", "yhat")


def _fitted(series: DataFrame, keys=()):
    ranges = M.history_ranges(series, M.ADDITIVE_MODEL, keys)
    model = M.fit(M.design(M.with_weights(series, keys), ranges, M.ADDITIVE_MODEL, keys), M.ADDITIVE_MODEL, keys)
    return ranges, model


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model: one row with the terms and their coefficients."""
    series = _written_series(spark, root)
    ranges, model = _fitted(series)
    names = F.array(*[F.lit(n) for n in M.ADDITIVE_MODEL.names])
    return model.crossJoin(ranges).select(
        "ds_start", "ds_end", "ds_body", "n_days", "sigma", "changepoint_scale", "y_scale",
        names.alias("terms"), "coefficients",
    )


def _forecast(series: DataFrame, calendar: DataFrame, keys=()) -> DataFrame:
    ranges, model = _fitted(series, keys)
    designed = M.design(calendar, ranges, M.ADDITIVE_MODEL, keys)
    predicted = M.predict(designed, model, M.ADDITIVE_MODEL, keys)
    return predicted.join(series.select(*keys, "ds", "y"), [*keys, "ds"], "left")


def forecast_predict(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """yhat and its band for every date of :func:`future_calendar`."""
    series = _written_series(spark, root)
    calendar = future_calendar(spark, root, horizon)
    return _forecast(series, calendar).select("ds", "history", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Trend, weekly and yearly parts of each forecast; they sum to yhat."""
    series = _written_series(spark, root)
    calendar = future_calendar(spark, root, horizon)
    return _forecast(series, calendar).select("ds", "history", "trend", "weekly", "yearly", "yhat")


def category_series(fact: DataFrame) -> DataFrame:
    """Sales-fact rows per English category and shipping-limit day, gaps filled with 0."""
    counts = M.daily_counts(fact.withColumnRenamed("product_category_name_english", "category"), DATE_COLUMN, ["category"])
    return M.fill_days(counts.where(F.col("category").isNotNull()), ["category"])


def forecast_by_category(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """One forecast per English category; the fits run in parallel, one group per category.

    The daily category series (categories x days, small) is written once, so
    the sales fact behind it is built once although fit, calendar and
    prediction all read the series.
    """
    series = materialize(spark, category_series(report_fact(spark, root)), "category_series")
    calendar = M.future_calendar(series.select("category", "ds"), horizon, ["category"])
    return _forecast(series, calendar, ["category"]).select(
        "category", "ds", "history", "y", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly"
    )


def past_quarters(spark: SparkSession, root: str, quarters: int, days: int = 90) -> DataFrame:
    """What the forecast would have said before each of the last quarters, from how many days, with its band, beside the items that came.

    Cut-offs lie 90, 180, ... days before the last purchase. Each model sees
    only the days up to its cut-off; the fits run side by side.
    """
    series = _written_series(spark, root)
    last = load_tables(spark, root).orders.agg(F.to_date(F.max("order_purchase_timestamp")).alias("last"))
    back = F.explode(F.sequence(F.lit(days), F.lit(quarters * days), F.lit(days)))
    cutoffs = last.select(F.col("last"), back.alias("back")).select(F.date_sub("last", F.col("back")).alias("cutoff"))
    begun = cutoffs.crossJoin(F.broadcast(series.agg(F.min("ds").alias("first")))).where("first <= cutoff")
    # Days without items up to the cut-off count as 0, whether or not items follow later.
    passed = begun.select("cutoff", F.explode(F.sequence("first", "cutoff")).alias("ds"))
    known = passed.join(series, "ds", "left").select("cutoff", "ds", F.coalesce("y", F.lit(0.0)).alias("y"))
    known = materialize(spark, known, "known_series")
    ahead = F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", days)))
    calendar = known.select("cutoff").distinct().select("cutoff", ahead.alias("ds"))
    ranges, model = _fitted(known, ["cutoff"])
    designed = M.design(calendar, ranges, M.ADDITIVE_MODEL, ["cutoff"])
    predicted = M.predict(designed, model, M.ADDITIVE_MODEL, ["cutoff"])
    items = F.coalesce(F.col("y"), F.lit(0.0)).cast("long").alias("items")
    history = F.datediff("cutoff", "ds_start").alias("history")
    return predicted.join(series, "ds", "left").select("cutoff", history, "ds", items, "yhat", "yhat_lower", "yhat_upper")


def forecast_backtest(spark: SparkSession, root: str, quarters: int = 4) -> DataFrame:
    """The forecast of each of the last quarters from earlier days only, beside the items that came."""
    return past_quarters(spark, root, quarters).select("cutoff", "ds", "items", "yhat")


def forecast_bounds_test(spark: SparkSession, root: str, quarters: int = 4, learn_from: int = 12) -> DataFrame:
    """80% bounds for each of the last quarters, from the errors of up to ``learn_from`` quarters before them, beside the items that came."""
    tried = materialize(spark, past_quarters(spark, root, quarters + learn_from), "past_quarters")
    latest = tried.select("cutoff").distinct().orderBy(F.desc("cutoff")).limit(quarters)
    return bounds_from_errors(tried, learn_from).join(F.broadcast(latest), "cutoff").select("cutoff", "ds", "items", "lower", "upper")


def sales_trend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days at which the slope of the daily sales may have changed, and by how many items per day, per day: 0 where it didn't."""
    return trend_changes(forecast_series(spark, root))


FORECAST_SERIES_SQL = (
    "WITH d AS (SELECT CAST(shipping_limit_date AS DATE) AS ds, count(*) AS n FROM order_items "
    "WHERE shipping_limit_date IS NOT NULL GROUP BY 1), "
    "r AS (SELECT min(ds) AS a, max(ds) AS b FROM d) "
    "SELECT CAST(g.ds AS DATE) AS ds, CAST(coalesce(d.n, 0) AS DOUBLE) AS y "
    "FROM r, generate_series(r.a, r.b, INTERVAL 1 DAY) g(ds) LEFT JOIN d ON CAST(g.ds AS DATE) = d.ds"
)
FORECAST_SERIES_DAY_OF_MONTH_SQL = (
    "SELECT CAST(shipping_limit_date AS DATE) AS ds, CAST(day(CAST(shipping_limit_date AS DATE)) AS DOUBLE) AS y, "
    "count(*) AS weight FROM order_items WHERE shipping_limit_date IS NOT NULL GROUP BY 1, 2"
)
FUTURE_CALENDAR_SQL = (
    "WITH h AS (SELECT DISTINCT CAST(shipping_limit_date AS DATE) AS ds FROM order_items "
    "WHERE shipping_limit_date IS NOT NULL) "
    "SELECT ds, true AS history FROM h UNION ALL "
    f"SELECT CAST((SELECT max(ds) FROM h) + CAST(i AS INTEGER) AS DATE) AS ds, false AS history FROM range(1, {HORIZON + 1}) r(i)"
)
FORECAST_TREND_FIT_SQL = (
    f"WITH s AS ({FORECAST_SERIES_SQL}) "
    "SELECT regr_slope(y, CAST(ds - (SELECT min(ds) FROM s) AS DOUBLE)) AS slope, "
    "regr_intercept(y, CAST(ds - (SELECT min(ds) FROM s) AS DOUBLE)) AS intercept, count(*) AS days FROM s"
)
