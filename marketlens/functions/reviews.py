"""Review score classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.values import nan_to_null

# Satisfaction class labels: score >= 4, score == 3, anything else.
EXCELLENT, GOOD, BAD = "Excelente!", "Buena", "Mala"


def review_class(score: Column | str) -> Column:
    """'Excelente!' for >= 4, 'Buena' for exactly 3, else 'Mala' (null, NaN, 3.5 included)."""
    s = nan_to_null(score)
    return F.when(s >= 4, F.lit(EXCELLENT)).when(s == 3, F.lit(GOOD)).otherwise(F.lit(BAD))
