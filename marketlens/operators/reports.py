"""Report tables: counts, means, shares and top-k lists.

Every report is a lazy ``DataFrame -> DataFrame`` transformation. Group
keys that are NULL are dropped before grouping. Top-k lists order by the
measure descending, then the key ascending, so ties are deterministic;
Catalyst plans ``orderBy(...).limit(k)`` as ``TakeOrderedAndProject``,
which keeps only k rows per task before the final merge.

Counts and means over the sales fact are weighted by its fan-out (one row
per item x review x payment); that is the fact's grain, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates
from marketlens.functions.reviews import review_class
from marketlens.functions.values import nan_to_null


def count_by(df: DataFrame, key: str, measure: str, alias: str | None = None) -> DataFrame:
    """Rows per non-null ``key``; output columns ``alias or key`` and ``measure`` (long)."""
    out = alias or key
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out)).agg(F.count(F.lit(1)).alias(measure))


def top_k(df: DataFrame, measure: str, key: str, k: int, ascending_measure: bool = False) -> DataFrame:
    """The k rows with the highest ``measure``; ties by ``key`` ascending."""
    order = F.col(measure).asc() if ascending_measure else F.col(measure).desc()
    return df.orderBy(order, F.col(key).asc()).limit(k)


def by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Order a small report by ``measure`` descending, then ``key``, for display."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc())


def ranked_top_k(df: DataFrame, measure: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """:func:`top_k` with a 1..k ``rank`` column first; ranks a k-row result only."""
    top = top_k(df, measure, key, k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


# ---------------------------------------------------------------- fact reports


def sales_by_category(fact: DataFrame) -> DataFrame:
    """Fact rows per English category, most sold first (one row per category)."""
    return by_measure(count_by(fact, "product_category_name_english", "sales", "category"), "sales", "category")


def top_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(sales_by_category(fact), "sales", "category", k)


def first_categories(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling categories with their 1..k rank."""
    return ranked_top_k(sales_by_category(fact), "sales", "category", k)


def orders_per_customer(fact: DataFrame) -> DataFrame:
    """Fact rows per customer_id ('Total Ordered'); not distinct orders."""
    return count_by(fact, "customer_id", "total_ordered")


def top_customers(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(orders_per_customer(fact), "total_ordered", "customer_id", k)


def status_counts(fact: DataFrame) -> DataFrame:
    return count_by(fact, "order_status", "rows")


def with_review_class(df: DataFrame, score: str = "review_score", out: str = "review_class") -> DataFrame:
    return df.withColumn(out, review_class(score))


def satisfaction_shares(fact: DataFrame) -> DataFrame:
    """Fact rows and share of all fact rows per satisfaction class.

    The share divides by a total over the grouped result, which has at most
    three rows, so its unpartitioned window is trivially small.
    """
    counts = count_by(with_review_class(fact), "review_class", "rows")
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("review_class", "rows", (F.col("rows") / total).alias("share"))


def avg_score_by_customer(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.avg("review_score").alias("avg_score"))
    )


def avg_score_by_category(fact: DataFrame) -> DataFrame:
    """Mean score (NULL scores ignored) and fact rows per English category."""
    return (
        fact.where(F.col("product_category_name_english").isNotNull())
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.avg("review_score").alias("avg_score"), F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("avg_score").desc_nulls_last(), "category")
    )


def top_rated_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean score first, with no minimum number of rows."""
    scored = avg_score_by_category(fact).where(F.col("avg_score").isNotNull())
    return top_k(scored.select("category", "avg_score"), "avg_score", "category", k)


def items_by_seller(fact: DataFrame) -> DataFrame:
    """Fact rows per seller. A seller holding a large share is handled by the
    partial (map-side) count, which leaves one row per seller per task."""
    return count_by(fact, "seller_id", "items")


def top_sellers(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_k(items_by_seller(fact), "items", "seller_id", k)


def delivery_time(fact: DataFrame) -> DataFrame:
    """Per fact row: delivered minus purchased, in whole seconds (may be negative)."""
    return fact.select(
        "order_id",
        dates.elapsed_seconds("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_seconds"),
    )


def monthly_sales(fact: DataFrame, after_year: int = 2016) -> DataFrame:
    """Fact rows per (year, month) of purchase, for purchases after ``after_year``.

    The year filter is a timestamp range, which Catalyst can push toward the
    scan where the plan allows it.
    """
    start = F.lit(f"{after_year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.col("order_purchase_timestamp")
    return (
        fact.where(ts >= start)
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.first(dates.month_name(ts)).alias("month_name"))
        .select("year", "month", "month_name", "sales")
        .orderBy("year", "month")
    )


def pivot_years(monthly: DataFrame, years: list[int]) -> DataFrame:
    """One row per month, one ``y<year>`` column per year (NULL where empty)."""
    wide = monthly.groupBy("month", "month_name").pivot("year", years).agg(F.sum("sales"))
    return wide.select("month", "month_name", *[F.col(str(y)).alias(f"y{y}") for y in years])


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return (
        fact.where(ts.isNotNull())
        .groupBy(dates.weekday(ts).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("sales"), F.first(dates.day_name(ts)).alias("day_name"))
        .select("weekday", "day_name", "sales")
        .orderBy("weekday")
    )


# --------------------------------------------------------------- table reports


def customers_by_state(customers: DataFrame) -> DataFrame:
    return by_measure(count_by(customers, "customer_state", "customers", "state"), "customers", "state")


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    return by_measure(count_by(sellers, "seller_state", "sellers", "state"), "sellers", "state")


def payment_type_counts(payments: DataFrame) -> DataFrame:
    return by_measure(count_by(payments, "payment_type", "payments"), "payments", "payment_type")


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders per purchase weekday (Monday = 0) with the Spanish label of that weekday."""
    wd = dates.weekday("order_purchase_timestamp")
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(wd.alias("weekday")).count()
    return counted.select(
        "weekday",
        dates.label_of(F.col("weekday"), dates.SPANISH_WEEKDAY_LABELS).alias("label"),
        F.col("count").alias("orders"),
    ).orderBy("weekday")


def orders_by_time_of_day(orders: DataFrame) -> DataFrame:
    bucket = dates.time_of_day_bucket(F.hour("order_purchase_timestamp"))
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(bucket.alias("bucket")).count()
    return counted.select(
        "bucket",
        dates.label_of(F.col("bucket"), dates.TIME_OF_DAY_LABELS).alias("time_of_day"),
        F.col("count").alias("orders"),
    ).orderBy("bucket")


def purchase_date_parts(orders: DataFrame) -> DataFrame:
    """Calendar attributes of each order's purchase timestamp."""
    ts = F.col("order_purchase_timestamp")
    return orders.select(
        "order_id",
        F.year(ts).alias("order_purchase_year"),
        F.month(ts).alias("order_purchase_month"),
        dates.month_name(ts, short=True).alias("order_purchase_month_name"),
        F.date_format(ts, "yyyyMM").alias("order_purchase_year_month"),
        F.date_format(ts, "yyyyMMdd").alias("order_purchase_date"),
        F.dayofmonth(ts).alias("order_purchase_day"),
        dates.weekday(ts).alias("order_purchase_dayofweek"),
        dates.day_name(ts, short=True).alias("order_purchase_dayofweek_name"),
        F.hour(ts).alias("order_purchase_hour"),
        dates.time_of_day(ts).alias("order_purchase_time_day"),
    )


def orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and first / last purchase per customer_unique_id."""
    joined = orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return (
        joined.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def distinct_buyers_by_state_approx(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer persons per state among customers with an order.

    HyperLogLog++ sketches (``approx_count_distinct``) merge per task, so no
    state's id set is ever gathered in one place; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    buyers = customers.join(orders.select("customer_id"), "customer_id", "left_semi")
    return (
        buyers.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers"))
    )


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late deliveries per customer state (raw orders)."""
    delivered = F.col("order_delivered_customer_date")
    purchased = F.col("order_purchase_timestamp")
    joined = orders.where(delivered.isNotNull() & purchased.isNotNull()).join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    return (
        joined.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(dates.elapsed_seconds(purchased, delivered) / 86400.0).alias("avg_delivery_days"),
            F.count_if(delivered > F.col("order_estimated_delivery_date")).alias("late_orders"),
        )
    )


def delivery_promise_accuracy(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, those later than promised, and mean days late (early is negative)."""
    ts, delivered, promised = (F.col(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    per_month = orders.where(delivered.isNotNull()).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
    late = F.count_if(delivered > promised)
    return per_month.agg(
        F.count(F.lit(1)).alias("orders"),
        late.alias("late_orders"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.avg(dates.elapsed_seconds(promised, delivered) / 86400.0).alias("avg_days_late"),
    )


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers who ordered, and their share of the cohort.

    Orders shrink to one row per buyer and month before anything else.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    active = orders.join(customers, "customer_id").select("customer_unique_id", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id")).alias("cohort_month")
    dated = active.select("month", cohort)
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = dated.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("buyers"))
    won = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("buyers") / won)


def monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows, price total and freight total per purchase (year, month)."""
    ts = F.col("order_purchase_timestamp")
    joined = items.select("order_id", "price", "freight_value").join(
        orders.select("order_id", "order_purchase_timestamp"), "order_id"
    )
    return (
        joined.where(ts.isNotNull())
        .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def review_classes(reviews: DataFrame) -> DataFrame:
    """Every review with its NaN-free score and satisfaction class."""
    return reviews.select(
        "review_id", "order_id", nan_to_null("review_score").alias("review_score"), review_class("review_score").alias("review_class")
    )


def untranslated_categories(products: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Categories with no English name, with their product and item counts.

    The items side is reduced to the products of those categories by a
    join before counting, so only lost items are shuffled.
    """
    cat = "product_category_name"
    lost = products.where(F.col(cat).isNotNull()).join(F.broadcast(translation.select(cat)), cat, "left_anti")
    product_counts = lost.groupBy(cat).agg(F.count(F.lit(1)).alias("products"))
    item_counts = (
        items.select("product_id").join(lost.select("product_id", cat), "product_id").groupBy(cat).agg(
            F.count(F.lit(1)).alias("items")
        )
    )
    return product_counts.join(item_counts, cat, "left").select(
        cat, "products", F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items")
    )


# ------------------------------------------------------------ seller and buyer


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, over item rows whose order reached the carrier (raw, unfilled orders):
    items handed over, items handed over after their shipping limit, and mean days
    from approval to hand-over (items with an approval time). A seller with a large
    share of items is one partial-aggregate row per task."""
    carrier, approved = F.col("order_delivered_carrier_date"), F.col("order_approved_at")
    handed = items.select("order_id", "seller_id", "shipping_limit_date").join(
        orders.select("order_id", "order_approved_at", "order_delivered_carrier_date").where(carrier.isNotNull()),
        "order_id",
    )
    return (
        handed.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items_handed_over"),
            F.count_if(carrier > F.col("shipping_limit_date")).alias("late_handovers"),
            F.avg(dates.elapsed_seconds(approved, carrier) / 86400.0).alias("avg_handover_days"),
        )
    )


def category_revenue_share(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item price total per English category and purchase month, and its share of the month.

    Item grain (each item row once, repeats kept), not the fact's fan-out.
    Items of products without an English category are left out of both the
    category rows and the month totals. The share divides by a month total
    over the (category x month) table, a window partitioned by month.
    """
    cat = "product_category_name"
    en = products.select("product_id", cat).join(F.broadcast(translation), cat)
    ts = F.col("order_purchase_timestamp")
    rows = (
        items.select("order_id", "product_id", "price")
        .join(orders.select("order_id", "order_purchase_timestamp").where(ts.isNotNull()), "order_id")
        .join(en.select("product_id", F.col("product_category_name_english").alias("category")), "product_id")
    )
    per = rows.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "category").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.select("year", "month", "category", "items", "revenue", F.try_divide("revenue", month_total).alias("share"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per integer review score: reviews and mean hours from creation to answer."""
    score = nan_to_null("review_score")
    return (
        reviews.where(score.isNotNull())
        .groupBy(score.cast("int").alias("score"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(dates.elapsed_seconds("review_creation_date", "review_answer_timestamp") / 3600.0).alias(
                "avg_answer_hours"
            ),
        )
    )


def repeat_buyer_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: buyer persons with an order, those with two or more
    distinct orders, and their share. Orders are first counted per (state,
    person), so no person's orders are gathered in one place."""
    joined = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    per_person = (
        joined.where(F.col("customer_state").isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return per_person.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        (F.count_if(F.col("orders") >= 2) / F.count(F.lit(1))).alias("repeat_rate"),
    )


def seller_rating_vs_lateness(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, the share handed over after the
    shipping limit, and the mean review score of its items' orders.

    Scores are averaged over item x review rows (an order's review counts once
    per item of the seller in it); NaN scores are ignored. Reviews are first
    reduced to a score sum and count per order, so the join does not fan out.
    """
    carrier = F.col("order_delivered_carrier_date")
    score = nan_to_null("review_score")
    per_order = (
        reviews.where(score.isNotNull())
        .groupBy("order_id")
        .agg(F.sum(score).alias("__score_sum"), F.count(F.lit(1)).alias("__scored"))
    )
    handed = items.select("order_id", "seller_id", "shipping_limit_date").join(
        orders.select("order_id", "order_delivered_carrier_date").where(carrier.isNotNull()), "order_id"
    )
    rated = handed.join(per_order, "order_id", "left")
    return (
        rated.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("items_handed_over"),
            (F.count_if(carrier > F.col("shipping_limit_date")) / F.count(F.lit(1))).alias("late_share"),
            (F.sum("__score_sum") / F.sum("__scored")).alias("avg_score"),
        )
    )


def freight_ratio_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: item rows, price and freight totals, and freight over price."""
    joined = (
        items.select("order_id", "price", "freight_value")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    return (
        joined.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        .withColumn("freight_ratio", F.try_divide("freight", "revenue"))
    )
