"""Column helpers for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, NULL included, is unchanged.

    Spark orders NaN above every number (so ``NaN >= 4`` is true), which
    would misclassify a missing score; turning it into NULL first keeps
    comparisons three-valued.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is NULL, or NaN for floating columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def normalise_nans(df: DataFrame) -> DataFrame:
    """Turn every NaN of every floating column into NULL, keeping column order."""
    doubles = set(double_columns(df))
    if not doubles:
        return df
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])
