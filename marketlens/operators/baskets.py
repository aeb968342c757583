"""What was sold together, where and by whom: item totals over every choice of dimensions, products bought in one order, and sellers by their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.payments import single_items

DIMENSIONS = ("month", "state", "category")


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders, items, revenue and freight per month, buyer state and category, with every subtotal.

    One pass gives all eight levels. Items are first added up per order and
    category. An order has one month and one state, so it counts once where
    the category isn't told apart: at its first category only. That leaves
    plain sums, which are added up before the shuffle.
    """
    named = products.join(F.broadcast(translation), "product_category_name").select("product_id", F.col("product_category_name_english").alias("category"))
    sold = single_items(items).join(named, "product_id", "left").groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    bought = orders.select("order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"))
    placed = bought.join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left")
    rows = sold.withColumn("first", first.cast("long")).join(placed, "order_id", "left")
    by_category = F.grouping("category") == 0
    totals = rows.cube(*DIMENSIONS).agg(
        *[F.grouping(name).alias(f"all_{name}") for name in DIMENSIONS],
        F.when(by_category, F.count(F.lit(1))).otherwise(F.sum("first")).alias("orders"),
        *[F.sum(name).alias(name) for name in ("items", "revenue", "freight")],
    )
    chosen = F.concat_ws("+", *[F.when(F.col(f"all_{name}") == 0, F.lit(name)) for name in DIMENSIONS])
    return totals.select(F.when(chosen == "", F.lit("all")).otherwise(chosen).alias("level"), *DIMENSIONS, "orders", "items", "revenue", "freight")


def products_bought_together(items: DataFrame, most: int = 10) -> DataFrame:
    """For each product, the ``most`` others found in most of its orders, ties by id."""
    held = items.select("order_id", "product_id").distinct()
    others = held.withColumnRenamed("product_id", "other_product_id")
    pairs = held.join(others, "order_id").where("product_id != other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_product_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).select("product_id", "rank", "other_product_id", "orders")


def seller_cohort_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of a seller's first sale and months since: sellers with a sale, and their revenue without freight.

    Sales shrink to one row per seller and month before anything else.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    sales = single_items(items).select("order_id", "seller_id", "price").join(orders.select("order_id", month), "order_id")
    active = sales.groupBy("seller_id", "month").agg(F.sum("price").alias("revenue"))
    dated = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("seller_id")))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return dated.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("revenue"))
