"""Cleaning steps applied before the sales fact is built.

* :func:`clean_reviews` fills missing titles and messages with fixed text
  and turns NaN scores into NULL.
* :func:`clean_products` fills missing categories with ``'otros'`` and
  missing measures with a per-column median (exact or approximate).
* :func:`forward_fill` replaces each NULL with the last non-null value
  above it in a total row order, without a single-partition window over
  the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.values import nan_to_null
from marketlens.schemas import PRODUCT_MEASURES
from marketlens.session import materialize

# Fill values for missing review text and product category.
NO_TITLE = "None"
NO_COMMENT = "No Comment"
OTHER_CATEGORY = "otros"
# Dates of the stages that an order may not have reached.
STAGE_DATES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with NULL title -> 'None', NULL message -> 'No Comment', NaN score -> NULL.

    One row per input row; empty or white-space-only text is left alone.
    """
    return reviews.withColumns(
        {
            "review_score": nan_to_null("review_score"),
            "review_comment_title": F.coalesce(F.col("review_comment_title"), F.lit(NO_TITLE)),
            "review_comment_message": F.coalesce(F.col("review_comment_message"), F.lit(NO_COMMENT)),
        }
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """One-row frame with the median of each column over its non-null, non-NaN values.

    ``exact`` uses Spark's ``median`` (mean of the two middle values for an
    even count), which keeps each column's distinct values in the
    aggregation buffer; that suits bounded measures such as product sizes.
    ``exact=False`` uses ``percentile_approx`` (rank error about
    n / ``accuracy``) for columns with too many distinct values.
    """
    if exact:
        aggs = [F.median(nan_to_null(c)).alias(c) for c in columns]
    else:
        aggs = [F.percentile_approx(nan_to_null(c), 0.5, accuracy).cast("double").alias(c) for c in columns]
    return df.agg(*aggs)


def fill_with_medians(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Replace NULL and NaN in ``columns`` with the column's median; other values unchanged.

    The medians form a one-row frame, so the cross join is a broadcast of a
    single row and does not shuffle ``df``.
    """
    med = column_medians(df, columns, exact=exact, accuracy=accuracy)
    med = med.select(*[F.col(c).alias(f"__median_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(med))
    return joined.select(
        *[
            F.coalesce(nan_to_null(c), F.col(f"__median_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def clean_products(
    products: DataFrame,
    measures: Sequence[str] = PRODUCT_MEASURES,
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Products with NULL category -> 'otros' and missing measures -> table-wide medians."""
    filled = products.withColumn(
        "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(OTHER_CATEGORY))
    )
    return fill_with_medians(filled, list(measures), exact=exact, accuracy=accuracy)


def forward_fill(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    ranges: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fill each NULL with the nearest earlier non-null value in the same column.

    ``order_by`` must give a total order, such as a timestamp and an id.
    Leading NULLs stay NULL and non-null values never change. ``columns``
    defaults to every column not in ``order_by`` or ``partition_by``. With
    ``partition_by``, values stay within rows that are equal in those columns,
    and rows with a NULL there are left as they are.

    A plain ``last(ignorenulls)`` over an unpartitioned window would send the
    whole table, or all rows of a frequent key, through one task. Instead rows
    are dealt into ``ranges`` contiguous ranges of the key and the order (as
    many as there are shuffle partitions by default), so a hot key or timestamp
    is split too. They are written once with the number of their range, since
    sampled range bounds may differ if they are worked out again:

    1. within each range, a window fills from above;
    2. each range's last non-null value per column is found, with its key;
    3. a window over those, one row per range, carries them to later ranges,
       where they fill what step 1 left, if the key is still the same.
    """
    keys = list(partition_by)
    columns = [c for c in df.columns if c not in (*order_by, *keys)] if columns is None else list(columns)
    if not columns:
        return df
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(ranges, *keys, *order_by).withColumn("__range", F.spark_partition_id())
    rows = materialize(spark, dealt, "ordered_rows")

    within = Window.partitionBy("__range", *keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumns({f"__filled_{c}": F.last(c, ignorenulls=True).over(within) for c in columns})

    place, key = F.struct(*keys, *order_by), F.struct(F.lit(True).alias("__any"), *keys)
    lasts = rows.groupBy("__range").agg(
        *[F.max_by(F.struct(F.col(c).alias("value"), key.alias("key")), F.when(F.col(c).isNotNull(), place)).alias(f"__last_{c}") for c in columns]
    )
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carries = lasts.select("__range", *[F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in columns])
    known = reduce(and_, [F.col(k).isNotNull() for k in keys], F.lit(True))

    def fill(c: str) -> Column:
        carried = F.when(F.col(f"__carry_{c}.key") == key, F.col(f"__carry_{c}.value"))
        return F.when(known, F.coalesce(f"__filled_{c}", carried)).otherwise(F.col(c)).alias(c)

    return filled.join(carries, "__range").select(*[fill(c) if c in columns else F.col(c) for c in df.columns])


def forward_fill_orders(orders: DataFrame) -> DataFrame:
    """Orders with missing stage dates filled from above in (purchase timestamp, order id) order.

    The other columns of an order are never null.
    """
    return forward_fill(orders, ["order_purchase_timestamp", "order_id"], STAGE_DATES)


def fill_orders_by_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their buyer; missing stage dates come from the same buyer's nearest earlier order that has them.

    A buyer is a ``customer_unique_id``. Orders of unknown buyers stay as they are.
    """
    ids = ["order_id", "customer_id", "customer_unique_id"]
    known = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    known = known.select(*ids, *[c for c in orders.columns if c not in ids])
    return forward_fill(known, ["order_purchase_timestamp", "order_id"], STAGE_DATES, partition_by=["customer_unique_id"])
