"""Forecast bounds from the errors that earlier forecasts made.

A model's own band only knows how well it fits the days that it has seen.
How far it goes wrong in the months after shows when past quarters are
predicted from earlier days only. The bounds of a quarter are quantiles of
the errors of the quarters before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share by which a whole quarter may lie off its forecast, beside the chance spread of daily counts.
DRIFT = 0.2


def usual_error(yhat: Column) -> Column:
    """How errors grow with the level: as the root of small counts, in proportion to large ones."""
    level = F.greatest(yhat, F.lit(0.0)) + 0.5
    return F.sqrt(level + F.pow(DRIFT * level, 2))


def bounds_from_errors(tried: DataFrame, quarters: int, width: float = 0.8) -> DataFrame:
    """Adds ``lower`` and ``upper``, which items should lie between with probability ``width``.

    ``tried`` has forecasts (cutoff, history, ds, items, yhat, yhat_lower,
    yhat_upper) of quarters that follow one another. A cut-off learns from the
    ``quarters`` before it, all of whose days have passed by then, except those
    predicted from fewer days than they have. Without any, it takes the model's
    band. Bounds are whole numbers, like items, and not below 0.
    """
    error = (F.col("items") - F.col("yhat")) / usual_error(F.col("yhat"))
    errors = tried.select(F.col("cutoff").alias("tried"), "history", error.alias("error"))
    cutoffs = tried.groupBy("cutoff").agg(F.datediff(F.max("ds"), "cutoff").alias("days"))
    before = F.datediff("cutoff", "tried").between(1, F.col("days") * quarters)
    earlier = errors.join(F.broadcast(cutoffs), before & (F.col("history") >= F.col("days")))
    tail = (1.0 - width) / 2.0
    spread = earlier.groupBy("cutoff").agg(F.percentile("error", [tail, 1.0 - tail]).alias("spread"))
    learned = [F.col("yhat") + F.get("spread", F.lit(i)) * usual_error(F.col("yhat")) for i in (0, 1)]
    bounds = [F.greatest(F.round(F.coalesce(found, F.col(band))), F.lit(0.0)) for found, band in zip(learned, ("yhat_lower", "yhat_upper"))]
    return tried.join(F.broadcast(spread), "cutoff", "left").withColumns({"lower": bounds[0], "upper": bounds[1]})
