"""Review-text expressions: punctuation removal, word splitting, stop words.

All steps are native column expressions (``translate``, ``split``,
``lower``, higher-order ``filter``), so tokenising runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters that are deleted (no space is left behind).
ASCII_PUNCTUATION = string.punctuation

# Runs of white space: Unicode white space (no-break space included) plus the
# four ASCII separator controls that Python's str.split also breaks on.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def default_stop_words(spark: SparkSession, language: str = "portuguese") -> list[str]:
    """Spark ML's built-in stop-word list for ``language`` (203 words for Portuguese)."""
    from pyspark.ml.feature import StopWordsRemover

    spark.sparkContext  # the list is loaded through the active JVM
    return list(StopWordsRemover.loadDefaultStopWords(language))


def strip_punctuation(text: Column | str) -> Column:
    """Delete ASCII punctuation: 'bem-feito' -> 'bemfeito'; '¡', '…' and emoji stay."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(c, ASCII_PUNCTUATION, "")


def words(text: Column | str) -> Column:
    """Lower-cased words split on white-space runs, empty pieces dropped."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(c), WHITESPACE_RUN), lambda w: w != F.lit(""))


def tokens(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Words of ``text`` after punctuation removal, without stop words.

    Order and repeats are kept (``array_except`` would de-duplicate).
    """
    stop = sorted({w.lower() for w in stop_words})
    base = words(strip_punctuation(text))
    if not stop:
        return base
    return F.filter(base, lambda w: ~w.isin(stop))
