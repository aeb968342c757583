"""Data-quality profiles of the source tables.

Each profile is one aggregate pass per table (a partial aggregate on every
task, then a tiny merge), unpivoted into long form and unioned, so its
cost is one scan per table however many columns there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.values import is_missing, nan_to_null
from marketlens.schemas import PRODUCT_MEASURES


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, null_count) for every column; NaN counts as missing."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    return long.select(F.lit(name).alias("table_name"), F.lower("column_name").alias("column_name"), "null_count")


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([null_profile(n, df) for n, df in tables.items()])


def schema_profile(name: str, df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """(stage, table_name, column_name, data_type, row_count, non_null_count) per column.

    ``stages`` lists the stage labels this frame stands for, so a table that
    cleaning leaves unchanged is scanned once for both stages.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~is_missing(df, c)).alias(c) for c in df.columns],
    )
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = agg.unpivot(["__rows"], df.columns, "column_name", "non_null_count")
    return long.select(
        F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"),
        F.lit(name).alias("table_name"),
        F.col("column_name"),
        types[F.col("column_name")].alias("data_type"),
        F.col("__rows").alias("row_count"),
        "non_null_count",
    )


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (NULL = NULL, NaN = NaN), repeats and distinct first-column values.

    Grouping by every column is one shuffle of the table; the groups are then
    counted with no further pass over the rows.
    """
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(first).alias("distinct_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "distinct_keys",
    )


def _tagged_keys(df: DataFrame, parent: int, column: str) -> DataFrame:
    """Non-null values of ``column`` as strings, tagged with the number of a parent column."""
    keys = df.select(F.lit(parent).alias("__parent"), F.col(column).cast("string").alias("__k"))
    return keys.where(F.col("__k").isNotNull())


# Foreign-key relations among the source tables: (child, column, parent, column).
RELATIONS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("customers", "customer_state", "state_boundaries", "sigla"),
    ("sellers", "seller_state", "state_boundaries", "sigla"),
)


def referential_checks(tables: Mapping[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Child rows with a non-null key and orphan rows, for every relation, in one pass.

    Keys are tagged with the parent column that they refer to. Child keys are
    counted per relation and key in one partial aggregate, so a key held by a
    third of a table becomes a single row; each parent column is shuffled
    once, whatever the number of relations to it. One join then marks the
    orphans. Relations without child rows still get a row, from the small
    literal list of relations.
    """
    parent_columns = list(dict.fromkeys((p, pc) for _, _, p, pc in relations))
    children = _union(
        [
            _tagged_keys(tables[c], parent_columns.index((p, pc)), cc).withColumn("__rel", F.lit(i))
            for i, (c, cc, p, pc) in enumerate(relations)
        ]
    )
    parents = _union([_tagged_keys(tables[p], i, pc) for i, (p, pc) in enumerate(parent_columns)]).distinct()
    counts = children.groupBy("__parent", "__k", "__rel").agg(F.count(F.lit(1)).alias("__n"))
    joined = counts.join(parents.withColumn("__found", F.lit(True)), ["__parent", "__k"], "left")
    per_relation = joined.groupBy("__rel").agg(
        F.sum("__n").alias("child_rows"),
        F.sum(F.when(F.col("__found").isNull(), F.col("__n")).otherwise(0)).alias("orphan_rows"),
    )
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame(
        [(i, f"{c}.{cc}", f"{p}.{pc}") for i, (c, cc, p, pc) in enumerate(relations)],
        "__rel int, child string, parent string",
    )
    return names.join(per_relation, "__rel", "left").select(
        "child",
        "parent",
        F.coalesce(F.col("child_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
    )


# ------------------------------------------------------------- validation rules

# Columns whose negative values break the rules.
NON_NEGATIVE = ("price", "freight_value", "payment_value", *PRODUCT_MEASURES)
VALID_SCORES = (1.0, 2.0, 3.0, 4.0, 5.0)


def rule_checks(df: DataFrame) -> dict[str, Column]:
    """Rule name -> condition that is true when a row breaks the rule."""
    rules: dict[str, Column] = {}
    ids = [c for c in df.columns if c.endswith("_id") or c == "sigla"]
    if ids:
        rules["null_id"] = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ids])
    zips = [c for c in df.columns if c.endswith("zip_code_prefix")]
    if zips:
        rules["bad_zip"] = reduce(
            lambda a, b: a | b, [F.coalesce(~F.col(c).rlike(r"^[0-9]{5}\z"), F.lit(True)) for c in zips]
        )
    if "review_score" in df.columns:
        s = nan_to_null("review_score")
        rules["bad_score"] = F.coalesce(s.isNotNull() & ~s.isin(list(VALID_SCORES)), F.lit(False))
    negs = [c for c in df.columns if c in NON_NEGATIVE]
    if negs:
        rules["negative_amount"] = reduce(
            lambda a, b: a | b, [F.coalesce(nan_to_null(c) < 0, F.lit(False)) for c in negs]
        )
    return rules


def flag_rows(df: DataFrame) -> DataFrame:
    """``df`` plus ``broken_rules`` (array of rule names, empty when the row is clean)."""
    rules = rule_checks(df)
    if not rules:
        return df.withColumn("broken_rules", F.array().cast("array<string>"))
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.withColumn("broken_rules", tags)
