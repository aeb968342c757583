"""Calendar expressions over time-zone-free timestamps.

Names come from Spark's English pattern letters, so they do not depend on
the JVM locale. Weekdays count from Monday = 0, as pandas does; Spark's own
``dayofweek`` starts at Sunday = 1 and is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bucket labels (Spanish, first one spelled as the original
# report spells it), for right-closed hour bins 0-6, 7-12, 13-18, 19-23.
TIME_OF_DAY_LABELS = ("Madrugrada", "Mañana", "Tarde", "Noche")
TIME_OF_DAY_UPPER_HOURS = (6, 12, 18, 23)

# Short Spanish weekday labels, Monday first.
SPANISH_WEEKDAY_LABELS = ("Lun", "Mar", "Mier", "Jue", "Vier", "Sab", "Dom")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def month_name(ts: Column | str, short: bool = False) -> Column:
    """English month name: 'January', or 'Jan' when ``short``."""
    return F.date_format(_col(ts), "MMM" if short else "MMMM")


def day_name(ts: Column | str, short: bool = False) -> Column:
    """English weekday name: 'Monday', or 'Mon' when ``short``."""
    return F.date_format(_col(ts), "EEE" if short else "EEEE")


def time_of_day_bucket(hour: Column) -> Column:
    """Ordinal 0-3 of the right-closed hour bins (0-6], (6-12], (12-18], (18-23]."""
    expr = None
    for i, upper in enumerate(TIME_OF_DAY_UPPER_HOURS[:-1]):
        expr = F.when(hour <= upper, F.lit(i)) if expr is None else expr.when(hour <= upper, F.lit(i))
    return expr.when(hour.isNotNull(), F.lit(len(TIME_OF_DAY_UPPER_HOURS) - 1))


def label_of(ordinal: Column, labels: tuple[str, ...]) -> Column:
    """Label at a 0-based ordinal; the label follows the key, never a rank."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), ordinal + 1)


def time_of_day(ts: Column | str) -> Column:
    return label_of(time_of_day_bucket(F.hour(_col(ts))), TIME_OF_DAY_LABELS)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end`` (negative when end is earlier).

    Unlike ``datediff`` this is elapsed time, not a count of midnights.
    """
    return F.timestamp_diff("SECOND", _col(start), _col(end))
